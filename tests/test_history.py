"""Past states of revised prices against a recomputation from the deliveries known then."""

import datetime as dt
import re

import pytest
from datasets import quotes_frame, trades_frame
from pyspark.sql import functions as F

from holdfast.operators import history


def test_month_end_sees_only_what_was_delivered(spark):
    """Invented bars: one revised later, one revised to nothing, one late."""
    quotes = quotes_frame(
        spark,
        [
            ("A", "2024-01-10", 10, 1, "2024-01-11"),
            ("A", "2024-01-30", 12, 1, "2024-01-31"),
            ("A", "2024-01-30", None, 1, "2024-02-10"),
            ("B", "2024-01-31", 5, 1, "2024-02-01"),
        ],
    )
    trades = trades_frame(spark, [(s, "2024-01-15", 1, 2, 0, "EUR", 1, "b") for s in "ABC"])
    rows = history.restated_month_ends(trades, quotes, dt.date(2024, 2, 29)).orderBy("month_end").collect()
    assert [tuple(map(int, row[1:])) for row in rows] == [(24, 30, 6, 2), (30, 30, 0, 0)]


def test_audit_compares_the_rows_of_a_key_by_their_other_columns(spark):
    """Invented rows: copies, rows that differ, and nulls in and outside the key."""
    rows = [("A", 1, 5, None), ("A", 1, 5, None), ("B", 1, None, 2), ("B", 1, 2, None), (None, 1, 1, 1), (None, 1, 1, 1), ("A", None, 1, 1)]
    audited = lambda rows: history.key_audit("t", spark.createDataFrame(rows, "symbol string, day int, x int, y int"), ["symbol", "day"], F.col("symbol").isNull())
    assert [tuple(row) for row in audited(rows).collect()] == [("t", 7, 3, 3, 1, 2)]
    assert [tuple(row) for row in audited([]).collect()] == [("t", 0, 0, 0, 0, 0)]
    compared = re.findall(r"(?:min|max)\(struct\(([^)]*)", audited(rows)._jdf.queryExecution().optimizedPlan().toString())
    assert compared and not any("symbol" in columns or "day" in columns for columns in compared)


def test_audit_of_a_table_that_is_all_key(spark):
    """Invented listings, one of them there twice."""
    listings = spark.createDataFrame([("A", "X"), ("A", "X"), ("B", "Y")], "io string, exchange string")
    assert [tuple(row) for row in history.key_audit("t", listings, ["io", "exchange"]).collect()] == [("t", 3, 0, 1, 0, None)]
