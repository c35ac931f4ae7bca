"""Calendar tables for reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import calendar_date_id


def dim_date(spark: SparkSession, as_of: dt.date | str, years: int = 20) -> DataFrame:
    """Days from ``as_of`` through 31 December ``years`` years later, with
    ``year``, ``month_number``, ``day`` and the ``yyyyMMdd`` key ``date_id``.

    The size is fixed by ``years`` (about 365 rows per year).
    """
    start = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    end = dt.date(start.year + years, 12, 31)
    days = (end - start).days + 1
    return (
        spark.range(days)
        .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
        .select(
            "date",
            F.year("date").alias("year"),
            F.month("date").alias("month_number"),
            F.dayofmonth("date").alias("day"),
            calendar_date_id("date").alias("date_id"),
        )
    )


def date_hierarchy(df: DataFrame, date_column: str) -> DataFrame:
    """Calendar of whole years spanning a date column (nulls ignored).

    One row per day from 1 January of the smallest year to 31 December of the
    greatest, with year, month number and English name, quarter number and
    ``Qtr n`` label, and day of month. Its size is bounded by the span of
    years, not by the number of rows of ``df``.
    """
    bounds = df.agg(
        F.min(F.year(date_column)).alias("first_year"),
        F.max(F.year(date_column)).alias("last_year"),
    ).where(F.col("first_year").isNotNull())
    days = bounds.select(
        F.explode(
            F.sequence(
                F.make_date("first_year", F.lit(1), F.lit(1)),
                F.make_date("last_year", F.lit(12), F.lit(31)),
            )
        ).alias("date")
    )
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month_no"),
        F.date_format("date", "MMMM").alias("month"),
        F.quarter("date").alias("quarter_no"),
        F.concat(F.lit("Qtr "), F.quarter("date").cast("string")).alias("quarter"),
        F.dayofmonth("date").alias("day"),
    )
