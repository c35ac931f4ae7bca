"""Input tables of a holdings data folder.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``):
the market data deliveries (``quotes``, ``fx_quotes``), the purchase ledger
(``trades``), the raw purchase form entries, provider and search responses and
the instrument dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "exchanges",
    "instruments",
    "listings",
    "quotes",
    "fx_quotes",
    "trades",
    "purchase_entries",
    "provider_responses",
    "search_responses",
)


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder as it is stored."""
    if name not in INPUT_TABLES:
        raise ValueError(f"unknown input table {name!r}; expected one of {INPUT_TABLES}")
    return spark.read.parquet(input_path(data_dir, name))
