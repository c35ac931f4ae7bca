"""Report measures over the daily result fact and the dense price series.

Each measure is a function of DataFrames whose caller applies any selection
(symbols, dates) first. Per-date totals are computed with a grouped aggregate;
a single portfolio-wide date (the latest fact date, for instance) enters the
next step as a scalar subquery, so no step gathers a fact-sized input into one
partition. Once reduced to one row per date, inputs are bounded by the
calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import month_steps
from holdfast.functions.labels import percent_label, percent_label_rate
from holdfast.operators.joins import join_bounded
from holdfast.operators.timeseries import trailing_window

TOTAL_COLUMNS = ("total_value", "product_profit", "currency_profit", "unrealized_total_profit")
SUM_TYPE = "decimal(38,10)"

# Instrument dimensions grow slowly with the data (hundreds per unit of
# scale); a selection of at most this many rows is broadcast to the facts.
INSTRUMENT_BROADCAST_MAX_ROWS = 1_000_000


def _sum(column: str) -> Column:
    return F.sum(column).cast(SUM_TYPE).alias(column)


def _date_lit(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def current_totals(daily_result: DataFrame) -> DataFrame:
    """Portfolio totals on the latest fact date of the selection.

    One row: that date and the sums of value and the three profits over the
    facts dated on it. A symbol whose facts end earlier contributes nothing.
    """
    latest = daily_result.select(F.max("date")).scalar()
    return (
        daily_result.where(F.col("date") == latest)
        .groupBy("date")
        .agg(*[_sum(c) for c in TOTAL_COLUMNS])
    )


def current_totals_by_symbol(daily_result: DataFrame) -> DataFrame:
    """Per symbol: its own latest fact date and that day's value and profits."""
    last = F.max(F.struct("date", *TOTAL_COLUMNS)).alias("_last")
    return daily_result.groupBy("symbol").agg(last).select(
        "symbol",
        F.col("_last.date").alias("date"),
        *[F.col(f"_last.{c}").cast(SUM_TYPE).alias(c) for c in TOTAL_COLUMNS],
    )


def profit_over_time(daily_result: DataFrame) -> DataFrame:
    """Portfolio product, currency and total profit per date (nulls skipped)."""
    return daily_result.groupBy("date").agg(
        *[_sum(c) for c in ("product_profit", "currency_profit", "unrealized_total_profit")]
    )


def price_history(prices: DataFrame, as_of: dt.date | str, years: int = 5) -> DataFrame:
    """Close per date and symbol over the trailing window ending at ``as_of``."""
    return (
        trailing_window(prices, as_of, years)
        .groupBy("date", "symbol")
        .agg(F.sum("close").cast("decimal(30,10)").alias("close_sum"))
    )


def distinct_symbols(df: DataFrame) -> DataFrame:
    """Symbols available for slicing, compared as stored."""
    return df.select("symbol").distinct()


def daily_close_sums(prices: DataFrame) -> DataFrame:
    """S(d): sum of close over all symbols per date, where at least one is non-null."""
    return (
        prices.groupBy("date")
        .agg(F.sum("close").cast(SUM_TYPE).alias("value"))
        .where(F.col("value").isNotNull())
    )


def boundary_values(prices: DataFrame) -> DataFrame:
    """Pooled close on the first and on the last date that has one."""
    sums = daily_close_sums(prices)
    return sums.agg(
        F.min(F.struct("date", "value")).alias("_first"),
        F.max(F.struct("date", "value")).alias("_last"),
    ).select(
        F.col("_first.date").alias("earliest_date"),
        F.col("_first.value").alias("earliest_value"),
        F.col("_last.date").alias("latest_date"),
        F.col("_last.value").alias("latest_value"),
    )


def lookback_values(prices: DataFrame, months: Sequence[int] = (6, 60)) -> DataFrame:
    """Pooled close some months before the latest date.

    For each ``m`` the value is S on the greatest date at or before the latest
    date shifted back ``m`` calendar months (day clamped to the month's end);
    null when the history does not reach that far back.
    """
    sums = daily_close_sums(prices)
    latest = sums.select(F.max("date")).scalar()
    picks = [
        F.max(F.when(F.col("date") <= F.add_months(latest, -m), F.struct("date", "value"))).alias(
            f"_m{m}"
        )
        for m in months
    ]
    names = {6: "value_6_months_ago", 60: "value_5_years_ago"}
    return sums.agg(F.max("date").alias("latest_date"), *picks).select(
        "latest_date",
        *[F.col(f"_m{m}.value").alias(names.get(m, f"value_{m}_months_ago")) for m in months],
    )


def asof_close(bars: DataFrame, target: dt.date | str, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Backward as-of lookup per group: the close on the last date at or before
    ``target``, or on the group's earliest date when none is that early.

    Only bars with a non-null close count; ties on a date take the largest close.
    """
    t = _date_lit(target)
    x = _daily_extreme(bars, by)
    found = x.groupBy(*by).agg(
        F.max(F.when(F.col("date") <= t, F.struct("date", "x"))).alias("_before"),
        F.min(F.struct("date", "x")).alias("_first"),
    )
    pick = F.coalesce(F.col("_before"), F.col("_first"))
    return found.select(*by, pick.date.alias("found_date"), pick.x.alias("close"))


def _daily_extreme(prices: DataFrame, by: Sequence[str]) -> DataFrame:
    """X(d): the largest non-null close per group and date."""
    return (
        prices.groupBy(*by, "date")
        .agg(F.max("close").alias("x"))
        .where(F.col("x").isNotNull())
    )


def _growth(pv: Column, fv: Column, months: Column) -> Column:
    ok = (pv > 0) & (months > 0)
    ratio = fv.cast("double") / pv.cast("double")
    return F.when(ok, F.pow(ratio, F.lit(12.0) / months) - 1)


def _with_group_latest(x: DataFrame, by: Sequence[str]) -> DataFrame:
    if by:
        return x.withColumn("_latest", F.max("date").over(Window.partitionBy(*by)))
    return x.withColumn("_latest", x.select(F.max("date")).scalar())


def growth_rates(
    prices: DataFrame, by: Sequence[str] = ("symbol",), months: Sequence[int] = (12, 60)
) -> DataFrame:
    """Compound annual growth rates per group, all-time and trailing.

    PV and FV are the largest close on the start and the last date; n counts
    month boundaries between them; rate = (FV/PV)^(12/n) - 1, null unless
    PV > 0 and n > 0. The all-time start is the first date. A trailing start is
    the greatest date at or before the last date minus ``m`` months, else the
    first date. With ``by=()`` all symbols pool into one series.
    """
    x = _with_group_latest(_daily_extreme(prices, by), by)
    picks = [
        F.max(F.when(F.col("date") <= F.add_months("_latest", -m), F.struct("date", "x"))).alias(
            f"_s{m}"
        )
        for m in months
    ]
    agg = x.groupBy(*by).agg(
        F.min(F.struct("date", "x")).alias("_first"),
        F.max(F.struct("date", "x")).alias("_last"),
        *picks,
    )
    cols = [
        *by,
        F.col("_first.date").alias("first_date"),
        F.col("_last.date").alias("last_date"),
        month_steps("_first.date", "_last.date").alias("months"),
        _growth(F.col("_first.x"), F.col("_last.x"), month_steps("_first.date", "_last.date")).alias(
            "cagr_all_time"
        ),
    ]
    for m in months:
        start_date = F.coalesce(F.col(f"_s{m}.date"), F.col("_first.date"))
        start_value = F.coalesce(F.col(f"_s{m}.x"), F.col("_first.x"))
        steps = month_steps(start_date, F.col("_last.date"))
        cols.append(_growth(start_value, F.col("_last.x"), steps).alias(_rate_name(m)))
    return agg.select(*cols)


def _rate_name(m: int) -> str:
    return f"cagr_{m // 12}y" if m % 12 == 0 else f"cagr_{m}m"


def cagr_all_time(prices: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """All-time growth per group: first to last date, counting month boundaries."""
    rates = growth_rates(prices, by, months=())
    return rates.select(*by, "first_date", "last_date", "months", F.col("cagr_all_time").alias("cagr"))


def cagr_trailing(
    prices: DataFrame, months: Sequence[int] = (12, 60), by: Sequence[str] = ("symbol",)
) -> DataFrame:
    """One-year and five-year growth per group, start looked up as of the
    last date minus the period."""
    rates = growth_rates(prices, by, months)
    return rates.select(*by, *[_rate_name(m) for m in months])


def cagr_pooled(prices: DataFrame) -> DataFrame:
    """Growth rates of all selected symbols pooled: the largest close of any
    symbol at each end, possibly from different symbols."""
    return growth_rates(prices, by=(), months=(12, 60)).select(
        "cagr_all_time", "cagr_1y", "cagr_5y"
    )


def percent_labels(df: DataFrame, rate: str, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """A rate as its two-decimal percent label and the four-place rate it shows."""
    return df.select(
        *keys,
        percent_label(rate).alias("label"),
        percent_label_rate(rate).alias("rate_rounded"),
    )


def options_overview(prices: DataFrame) -> DataFrame:
    """Per-symbol growth cards: all-time, one-year and five-year rates and labels."""
    rates = growth_rates(prices, ("symbol",), (12, 60))
    return rates.select(
        "symbol",
        "cagr_all_time",
        "cagr_1y",
        "cagr_5y",
        percent_label("cagr_all_time").alias("label_all_time"),
        percent_label("cagr_1y").alias("label_1y"),
        percent_label("cagr_5y").alias("label_5y"),
    )


def filter_by_instrument(
    facts: DataFrame,
    instruments: DataFrame,
    predicate: Column,
    broadcast_max_rows: int = INSTRUMENT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Keep facts whose symbol is an instrument meeting ``predicate``.

    A semi join, so a repeated instrument row never repeats a fact; facts of
    unregistered symbols are dropped.
    """
    chosen = instruments.where(predicate).select("symbol").distinct()
    return join_bounded(facts, chosen, ["symbol"], "left_semi", broadcast_max_rows)
