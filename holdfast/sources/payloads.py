"""Provider payload documents stored as JSON files.

Raw bodies can also be kept the way the provider delivers them: one indented
JSON document per series and landing day, under
``<root>/<category>/<series>/year=Y/month=M/day=D/<yyyy-MM-dd>_<series>.json``.
The readers parse such files with the fixed payload schemas (never inferred) and
give the same columns as parsing a body column.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import responses as rs


def landing_day_glob(root: str, category: str, day: dt.date) -> str:
    """Glob of one category's documents of one landing day, across all series.

    Directory numbers are not zero-padded in this layout."""
    return f"{root.rstrip('/')}/{category}/*/year={day.year}/month={day.month}/day={day.day}/*.json"


def payload_file(root: str, category: str, series: str, day: dt.date) -> str:
    """Path of one series' document of one landing day."""
    name = quote(series, safe=" ")
    return f"{root}/{category}/{name}/year={day.year}/month={day.month}/day={day.day}/{day}_{name}.json"


def write_payload_files(bodies: DataFrame, root: str) -> None:
    """Write every landed body (one per category, series and ingest day) to a
    file of its own, replacing the file that is there.

    The executors write the files, each under a hidden name first, so that a lost
    or repeated task leaves no half-written document.
    """

    def write(rows: Iterator[Row]) -> None:
        files, base = FileSystem.from_uri(root)
        for row in rows:
            path = payload_file(base, row["category"], row["series"], row["ingest_date"])
            folder = path.rpartition("/")[0]
            files.create_dir(folder, recursive=True)
            unfinished = f"{folder}/.{uuid.uuid4().hex}"
            with files.open_output_stream(unfinished) as out:
                out.write(row["body"].encode())
            files.move(unfinished, path)

    bodies.select("category", "series", "ingest_date", "body").foreachPartition(write)


def payload_day(source_file: Column) -> Column:
    """Landing day of a document, from its file name."""
    return F.to_date(F.regexp_extract(source_file, r"([0-9-]{10})_[^/]*$", 1))


def _read(spark: SparkSession, path: str, schema, since: dt.date | None) -> DataFrame:
    reader = spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE")
    files = reader.option("recursiveFileLookup", True).json(path)
    if since:  # compares names only, so files of earlier days are not opened
        files = files.where(F.col("_metadata.file_name") >= since.isoformat())
    return files.withColumn("source_file", F.input_file_name())


def _as_body_columns(parsed: DataFrame, header: dict, series_key: str, bars: dict) -> DataFrame:
    meta = F.col("`Meta Data`")
    series = F.transform_values(
        F.col(f"`{series_key}`"),
        lambda _, v: F.struct(*[v.getField(src).alias(dst) for dst, src in bars.items()]),
    )
    return parsed.select(
        "source_file",
        *[meta.getField(src).alias(dst) for dst, src in header.items()],
        series.alias("series"),
    )


def scan_quote_payload_files(spark: SparkSession, path: str, since: dt.date | None = None) -> DataFrame:
    """Parsed price documents of the JSON files at ``path`` (a folder or glob):
    header fields as text and ``series`` as a map of date to text leaves. With
    ``since`` only documents of that landing day and later ones are read."""
    parsed = _read(spark, path, rs.PRICE_PAYLOAD_SCHEMA, since)
    return _as_body_columns(
        parsed, rs.PRICE_HEADER_FIELDS, rs.PRICE_SERIES_KEY, rs.PRICE_BAR_FIELDS
    )


def scan_fx_payload_files(spark: SparkSession, path: str, since: dt.date | None = None) -> DataFrame:
    """Parsed currency-pair documents of the JSON files at ``path``."""
    parsed = _read(spark, path, rs.FX_PAYLOAD_SCHEMA, since)
    return _as_body_columns(parsed, rs.FX_HEADER_FIELDS, rs.FX_SERIES_KEY, rs.FX_BAR_FIELDS)
