"""Portfolio jobs: positions, valuation and the daily result fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import calendars as cal
from holdfast.operators import forecast as fc
from holdfast.operators import measures as ms
from holdfast.operators import positions as pos
from holdfast.operators import timeseries as ts
from holdfast.operators import valuation as val
from holdfast.plans import BASE_CURRENCY, REPORT_AS_OF
from holdfast.sources.inputs import read_input


def dense_prices(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Gap-free daily OHLCV per symbol of a data folder."""
    return ts.densify_quotes(read_input(spark, data_dir, "quotes"), as_of)


def dense_fx(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Gap-free daily OHLC per currency pair of a data folder."""
    return ts.densify_fx(read_input(spark, data_dir, "fx_quotes"), as_of)


def dense_closes(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Gap-free daily close per symbol: all that valuation and growth read."""
    return ts.densify_closes(read_input(spark, data_dir, "quotes"), as_of)


def dense_fx_closes(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Gap-free daily close per currency pair."""
    return ts.densify_closes(read_input(spark, data_dir, "fx_quotes"), as_of, ts.FX_KEYS)


def daily_result(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF, money: str = val.MONEY
) -> DataFrame:
    """Value every held symbol on every calendar day and split its unrealized
    profit into a price part and a currency part. ``money`` is the type of the amounts."""
    trades = read_input(spark, data_dir, "trades")
    return val.daily_result(
        trades,
        dense_closes(spark, data_dir, as_of),
        dense_fx_closes(spark, data_dir, as_of),
        as_of,
        BASE_CURRENCY,
        money=money,
    )


def daily_positions(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Units and costs per symbol and day over the lots bought so far."""
    return pos.daily_positions(read_input(spark, data_dir, "trades"), as_of)


def current_facts(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """The daily result of ``as_of`` alone, which is the latest fact date of every
    held symbol, with amounts wide enough for totals. Sums lots and picks last
    closes; no day is expanded."""
    return val.value_positions(
        pos.positions_on(read_input(spark, data_dir, "trades"), as_of),
        ts.closes_on(read_input(spark, data_dir, "quotes"), as_of),
        ts.closes_on(read_input(spark, data_dir, "fx_quotes"), as_of, ts.FX_KEYS),
        BASE_CURRENCY,
        money=val.WIDE_MONEY,
    )


def lot_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local cost, base cost and rate weight of every lot."""
    return pos.lot_costs(read_input(spark, data_dir, "trades"))


def expand_lot_days(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """One row per lot per day held."""
    return pos.expand_lot_days(read_input(spark, data_dir, "trades"), as_of)


def average_costs(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Average buy price and purchase rate per symbol and day."""
    return pos.average_costs(daily_positions(spark, data_dir, as_of))


def attach_fx(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Daily positions with the day's rate into the base currency."""
    positions = daily_positions(spark, data_dir, as_of)
    return val.attach_fx(positions, dense_fx_closes(spark, data_dir, as_of), BASE_CURRENCY).select(
        "symbol", "date", "currency", "currency_exchange_rate"
    )


def attach_price(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Daily positions with the symbol's dense close."""
    positions = daily_positions(spark, data_dir, as_of)
    return val.attach_price(positions, dense_closes(spark, data_dir, as_of)).select(
        "symbol", "date", "value_single_io"
    )


def profit_decomposition(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Value and price, currency and total profit of every daily position."""
    positions = daily_positions(spark, data_dir, as_of)
    valued = val.attach_price(
        val.attach_fx(positions, dense_fx_closes(spark, data_dir, as_of), BASE_CURRENCY),
        dense_closes(spark, data_dir, as_of),
    )
    money = "decimal(20,10)"
    return val.profit_decomposition(valued).select(
        "symbol",
        "date",
        *[
            F.col(c).cast(money).alias(c)
            for c in ("total_value", "product_profit", "currency_profit", "unrealized_total_profit")
        ],
    )


def current_totals(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Portfolio value and profits on the latest fact date."""
    return ms.current_totals(current_facts(spark, data_dir, as_of))


def current_totals_by_symbol(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Value and profits per symbol on its latest fact date."""
    return ms.current_totals_by_symbol(current_facts(spark, data_dir, as_of))


def profit_over_time(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Portfolio profits per date, for the profit chart."""
    return ms.profit_over_time(daily_result(spark, data_dir, as_of, val.WIDE_MONEY))


def filter_by_instrument(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Facts of the ETF instruments."""
    instruments = read_input(spark, data_dir, "instruments")
    kept = ms.filter_by_instrument(daily_result(spark, data_dir, as_of), instruments, F.col("type") == "ETF")
    return kept.select("symbol", "date", "total_value", "unrealized_total_profit")


def order_results(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """The fact in presentation order: date descending, then symbol descending."""
    facts = daily_result(spark, data_dir, as_of)
    return facts.select("date", "symbol", "total_value").orderBy(F.desc("date"), F.desc("symbol"))


def forecast_horizon(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Twenty-year value of the portfolio at 5% and 7% a year."""
    return fc.forecast_horizon(current_facts(spark, data_dir, as_of))


def forecast_horizon_cagr(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Twenty-year value at the rounded pooled five-year growth rate."""
    return fc.forecast_horizon_cagr(current_facts(spark, data_dir, as_of), dense_closes(spark, data_dir, as_of))


def forecast_curve(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Daily forecast after the last fact date at 5% and 7% a year."""
    calendar = cal.dim_date(spark, as_of)
    return fc.forecast_curve(current_facts(spark, data_dir, as_of), calendar)


def forecast_curve_cagr(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Daily forecast after the last fact date at the rounded pooled rate."""
    calendar = cal.dim_date(spark, as_of)
    return fc.forecast_curve_cagr(
        current_facts(spark, data_dir, as_of), dense_closes(spark, data_dir, as_of), calendar
    )


def future_value_by_symbol(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Twenty-year forecasts per symbol at 5%, 7% and the pooled rate."""
    return fc.future_value_by_symbol(current_facts(spark, data_dir, as_of), dense_closes(spark, data_dir, as_of))


def date_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar of whole years spanning the purchase dates."""
    return cal.date_hierarchy(read_input(spark, data_dir, "trades"), "date_bought")


def portfolio_measures_snapshot(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Every scalar report measure of the whole portfolio in one row."""
    facts = current_facts(spark, data_dir, as_of)
    prices = dense_closes(spark, data_dir, as_of)
    bounds = ms.boundary_values(prices).select(F.struct("*")).scalar()
    back = ms.lookback_values(prices).select(F.struct("*")).scalar()
    pooled = ms.cagr_pooled(prices).select(F.struct("*")).scalar()
    rate = fc.pooled_label_rate(prices)
    value = F.col("total_value")
    years = F.lit(20.0)
    grow = lambda r: value.cast("double") * F.pow(F.lit(1.0) + r, years)
    return ms.current_totals(facts).select(
        *ms.TOTAL_COLUMNS,
        bounds.earliest_value.alias("earliest_value"),
        bounds.latest_value.alias("latest_value"),
        back.value_6_months_ago.alias("value_6_months_ago"),
        back.value_5_years_ago.alias("value_5_years_ago"),
        pooled.cagr_all_time.alias("cagr_all_time"),
        pooled.cagr_1y.alias("cagr_1y"),
        pooled.cagr_5y.alias("cagr_5y"),
        grow(F.lit(0.05)).alias("forecast_5pct_20y"),
        grow(F.lit(0.07)).alias("forecast_7pct_20y"),
        grow(rate).alias("forecast_custom_20y"),
    )
