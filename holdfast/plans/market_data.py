"""Market data jobs: delivery resolution, gap-free series and price measures.

Every job reads the raw deliveries of a data folder (``quotes``,
``fx_quotes``) and resolves repeated and revised bars itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import calendar_date_id, fact_date_id
from holdfast.operators import measures as ms
from holdfast.operators import timeseries as ts
from holdfast.plans import REPORT_AS_OF
from holdfast.sources.inputs import read_input

# Target date of the as-of close lookup job.
ASOF_TARGET = dt.date(2021, 12, 31)


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "quotes")


def _dense(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    return ts.densify_quotes(_quotes(spark, data_dir), as_of)


def _closes(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    return ts.densify_closes(_quotes(spark, data_dir), as_of)


def latest_quote_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest delivered bar per symbol and date."""
    return ts.latest_quote_per_day(_quotes(spark, data_dir))


def first_valid_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """First date with a non-null close per symbol."""
    return ts.first_valid_date(ts.latest_quote_per_day(_quotes(spark, data_dir)))


def latest_date_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest bar date per symbol, whatever the bar's values."""
    return ts.latest_date_per_key(_quotes(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Every calendar day of each series from its first valid close to as_of,
    with the day's bar or nulls."""
    bars = ts.latest_quote_per_day(_quotes(spark, data_dir))
    return ts.date_spine(bars, as_of)


def forward_fill(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """The date spine with open, high, low and close carried forward."""
    spine = date_spine(spark, data_dir, as_of)
    return ts.forward_fill(spine, ["symbol"], list(ts.PRICE_COLUMNS))


def zero_fill_volume(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Spine volumes with weekends and missing days set to zero."""
    return ts.zero_fill_volume(date_spine(spark, data_dir, as_of)).select("symbol", "date", "volume")


def densify_quotes(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Gap-free daily OHLCV per symbol."""
    return _dense(spark, data_dir, as_of)


def densify_fx(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Gap-free daily OHLC per currency pair."""
    return ts.densify_fx(read_input(spark, data_dir, "fx_quotes"), as_of)


def add_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both integer date keys for every quote date."""
    dates = _quotes(spark, data_dir).select("date").distinct()
    return dates.select(
        "date",
        fact_date_id("date").alias("fact_date_id"),
        calendar_date_id("date").alias("calendar_date_id"),
    )


def trailing_window(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Dense closes of the trailing five years ending at as_of."""
    return ts.trailing_window(_closes(spark, data_dir, as_of), as_of).select("symbol", "date", "close")


def price_history(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Close per symbol and date over the trailing five years, for the price chart."""
    return ms.price_history(_closes(spark, data_dir, as_of), as_of)


def distinct_symbols(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Symbols with a dense price series."""
    return ms.distinct_symbols(_closes(spark, data_dir, as_of))


def boundary_values(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Pooled close on the first and last priced dates."""
    return ms.boundary_values(_closes(spark, data_dir, as_of))


def lookback_values(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Pooled close six months and five years before the latest date."""
    return ms.lookback_values(_closes(spark, data_dir, as_of))


def asof_close(spark: SparkSession, data_dir: str, target: dt.date = ASOF_TARGET) -> DataFrame:
    """Each symbol's close as of the target date, else its earliest close."""
    bars = ts.latest_quote_per_day(_quotes(spark, data_dir))
    return ms.asof_close(bars, target)


def cagr_all_time(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """All-time compound growth per symbol."""
    return ms.cagr_all_time(_closes(spark, data_dir, as_of))


def cagr_trailing(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """One-year and five-year compound growth per symbol."""
    return ms.cagr_trailing(_closes(spark, data_dir, as_of))


def cagr_pooled(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Growth rates of all symbols pooled."""
    return ms.cagr_pooled(_closes(spark, data_dir, as_of))


def percent_label(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Five-year growth per symbol as a percent label and the rate it shows."""
    return ms.percent_labels(cagr_trailing(spark, data_dir, as_of), "cagr_5y")


def options_overview(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Per-symbol growth cards with labels."""
    return ms.options_overview(_closes(spark, data_dir, as_of))
