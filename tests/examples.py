"""Small hand-made inputs for worked examples (invented values)."""

import datetime as dt
from decimal import Decimal

from holdfast.schemas import FX_QUOTES_SCHEMA, QUOTES_SCHEMA, TRADES

D = dt.date.fromisoformat


def quotes_df(spark, rows):
    """rows: (symbol, date, close, volume) with open/high/low equal to close."""
    data = [
        (s, D(d), None if c is None else Decimal(str(c)), None if c is None else Decimal(str(c)),
         None if c is None else Decimal(str(c)), None if c is None else Decimal(str(c)), v)
        for s, d, c, v in rows
    ]
    cols = ["symbol", "date", "open", "high", "low", "close", "volume"]
    df = spark.createDataFrame(data, QUOTES_SCHEMA).select(*cols)
    from pyspark.sql import functions as F

    return df.withColumn("ingest_date", F.col("date"))


def fx_df(spark, rows, pair=("USD", "EUR")):
    data = [(pair[0], pair[1], D(d), Decimal(str(c)), Decimal(str(c)), Decimal(str(c)), Decimal(str(c))) for d, c in rows]
    from pyspark.sql import functions as F

    return spark.createDataFrame(data, FX_QUOTES_SCHEMA).withColumn("ingest_date", F.col("date"))


def trades_df(spark, rows):
    """rows: (symbol, date_bought, price, amount, fee, currency, rate, broker)."""
    data = [
        (s, D(d), Decimal(str(p)), Decimal(str(a)), Decimal(str(f)), c, Decimal(str(r)), b)
        for s, d, p, a, f, c, r, b in rows
    ]
    return spark.createDataFrame(data, TRADES.schema)
