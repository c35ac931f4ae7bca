"""Write small data folders for job-level tests (all values invented)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import types as T

from holdfast.schemas import FX_QUOTES_SCHEMA, QUOTES_SCHEMA, TRADES

D = dt.date.fromisoformat


def _dec(value):
    return None if value is None else Decimal(str(value))


def quote_rows(rows):
    """(symbol, date, close, volume, ingest_date) -> full quote rows."""
    return [
        (s, D(d), _dec(c), _dec(c), _dec(c), _dec(c), v, D(i)) for s, d, c, v, i in rows
    ]


def write_folder(spark, tables: dict[str, object]) -> str:
    """Write DataFrames as <folder>/<name>.parquet and return the folder."""
    folder = tempfile.mkdtemp(prefix="holdfast-data-")
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def quotes_frame(spark, rows):
    schema = T.StructType([*QUOTES_SCHEMA.fields, T.StructField("ingest_date", T.DateType())])
    return spark.createDataFrame(quote_rows(rows), schema)


def fx_frame(spark, rows):
    """(date, close, ingest_date) rows of USD to EUR."""
    schema = T.StructType([*FX_QUOTES_SCHEMA.fields, T.StructField("ingest_date", T.DateType())])
    data = [("USD", "EUR", D(d), _dec(c), _dec(c), _dec(c), _dec(c), D(i)) for d, c, i in rows]
    return spark.createDataFrame(data, schema)


def trades_frame(spark, rows):
    data = [
        (s, D(d), _dec(p), _dec(a), _dec(f), c, _dec(r), b) for s, d, p, a, f, c, r, b in rows
    ]
    return spark.createDataFrame(data, TRADES.schema)
