"""Compound-growth forecasts of the current portfolio value.

The current value V and its date L come from :func:`current_totals` (one row).
Horizon forecasts are V x (1 + r)^years; curve forecasts give, for each
calendar day d after L, V x (1 + r)^((d - L) / 365).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.labels import percent_label_rate
from holdfast.operators.measures import cagr_pooled, current_totals, current_totals_by_symbol

FIXED_RATES = (0.05, 0.07)


def _grow(value: Column, rate: Column, years: Column) -> Column:
    return value.cast("double") * F.pow(F.lit(1.0) + rate, years)


def pooled_label_rate(prices: DataFrame) -> Column:
    """Scalar column: the pooled five-year growth rate as its label shows it
    (four places), or null."""
    return cagr_pooled(prices).select(percent_label_rate("cagr_5y")).scalar()


def _rates_column(rates: Sequence[float]) -> Column:
    return F.explode(F.array(*[F.lit(float(r)) for r in rates]))


def forecast_horizon(
    daily_result: DataFrame, rates: Sequence[float] = FIXED_RATES, years: int = 20
) -> DataFrame:
    """One row per rate: the current value and its value after ``years`` years."""
    totals = current_totals(daily_result)
    return totals.select(_rates_column(rates).alias("rate"), "total_value").select(
        "rate",
        F.col("total_value").alias("current_value"),
        _grow(F.col("total_value"), F.col("rate"), F.lit(float(years))).alias("forecast"),
    )


def forecast_horizon_cagr(daily_result: DataFrame, prices: DataFrame, years: int = 20) -> DataFrame:
    """As :func:`forecast_horizon`, at the pooled five-year rate rounded as its
    label shows it; null when the rate or the value is null."""
    rate = pooled_label_rate(prices)
    return current_totals(daily_result).select(
        rate.alias("rate"),
        F.col("total_value").alias("current_value"),
        _grow(F.col("total_value"), rate, F.lit(float(years))).alias("forecast"),
    )


def _curve(totals: DataFrame, calendar: DataFrame) -> DataFrame:
    # ``totals`` holds one row per rate (a handful), so it is broadcast and the
    # calendar is filtered against it; no pairs beyond days x rates arise.
    days = calendar.select(F.col("date").alias("day"))
    joined = days.join(F.broadcast(totals), F.col("day") > F.col("last_date"), "inner")
    elapsed = F.datediff("day", "last_date").cast("double") / 365.0
    return joined.select(
        F.col("day").alias("date"),
        "rate",
        _grow(F.col("value"), F.col("rate"), elapsed).alias("forecast"),
    )


def forecast_curve(
    daily_result: DataFrame, calendar: DataFrame, rates: Sequence[float] = FIXED_RATES
) -> DataFrame:
    """For each calendar day strictly after the last fact date and each rate:
    the value grown at that yearly rate for the elapsed days / 365."""
    totals = current_totals(daily_result).select(
        F.col("date").alias("last_date"),
        F.col("total_value").alias("value"),
        _rates_column(rates).alias("rate"),
    )
    return _curve(totals, calendar)


def forecast_curve_cagr(daily_result: DataFrame, prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """As :func:`forecast_curve`, at the rounded pooled five-year rate."""
    totals = current_totals(daily_result).select(
        F.col("date").alias("last_date"),
        F.col("total_value").alias("value"),
        pooled_label_rate(prices).alias("rate"),
    )
    return _curve(totals, calendar).select("date", "rate", "forecast")


def future_value_by_symbol(
    daily_result: DataFrame, prices: DataFrame, years: int = 20
) -> DataFrame:
    """Per symbol: its current value and twenty-year forecasts at 5%, 7% and the
    pooled custom rate (selecting a symbol does not change that rate)."""
    rate = pooled_label_rate(prices)
    n = F.lit(float(years))
    value = F.col("total_value")
    return current_totals_by_symbol(daily_result).select(
        "symbol",
        value.alias("current_value"),
        _grow(value, F.lit(0.05), n).alias("forecast_5pct_20y"),
        _grow(value, F.lit(0.07), n).alias("forecast_7pct_20y"),
        _grow(value, rate, n).alias("forecast_custom_20y"),
    )
