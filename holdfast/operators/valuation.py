"""Valuation of daily positions and the daily result fact.

Prices are taken to be quoted in the base currency: a position's value is its
close times its units, and only its cost is converted. The currency part of
the profit is the change in the cost's base value between purchase and the
day's rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import times_rate
from holdfast.functions.dates import fact_date_id
from holdfast.operators.joins import join_bounded
from holdfast.operators.positions import daily_positions, unit_average

# Rows of a dense rate table for one base currency grow with currencies x days
# (about 180 ISO currencies x 365 days a year); below this many rows the table
# is broadcast to the position rows, above it the join shuffles both sides.
FX_BROADCAST_MAX_ROWS = 300_000

# Working type for money in profit arithmetic: 22 integer digits and 14
# decimals, so sums and differences of two such values stay exact.
WORK = "decimal(36,14)"

# Money of the stored fact. A position of ten billion or more does not fit and
# raises; totals are taken from facts with WIDE_MONEY.
MONEY = "decimal(20,10)"
WIDE_MONEY = "decimal(38,10)"


def attach_fx(
    positions: DataFrame,
    fx_rates: DataFrame,
    base: str = "EUR",
    broadcast_max_rows: int = FX_BROADCAST_MAX_ROWS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Add ``currency_exchange_rate``: the dense close of (currency, ``base``)
    on the position's date, or 1 when there is none.

    Only pairs into ``base`` take part, so a second target currency cannot
    duplicate positions. Base-currency positions, days before a pair's first
    rate and unknown currencies all get 1. ``broadcast`` gives a size decision
    the caller has already made; otherwise the rates are counted first.
    """
    rates = fx_rates.where(F.col("to_currency") == F.lit(base)).select(
        F.col("from_currency").alias("currency"),
        "date",
        F.col("close").alias("_fx_close"),
    )
    joined = join_bounded(
        positions, rates, ["currency", "date"], "left", broadcast_max_rows, broadcast
    )
    rate = F.coalesce(F.col("_fx_close"), F.lit(1).cast("decimal(38,19)"))
    return joined.withColumn("currency_exchange_rate", rate.cast("decimal(38,19)")).drop(
        "_fx_close"
    )


def attach_price(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``value_single_io``: the symbol's dense close that day, else null.

    Both sides are shuffled by symbol and day, which also spreads a symbol of
    many days.
    """
    closes = prices.select("symbol", "date", F.col("close").alias("value_single_io"))
    return positions.join(closes, ["symbol", "date"], "left")


def profit_decomposition(valued: DataFrame) -> DataFrame:
    """Split unrealized profit into a price part and a currency part.

    total_value = close x units; product profit = value - local cost x day's
    rate; currency profit = local cost x day's rate - base cost; total profit =
    value - base cost. Without a close the value and both value-based profits
    are null while the currency profit is still defined.
    """
    local_at_rate = times_rate(F.col("local_cost").cast("decimal(33,17)"), F.col("currency_exchange_rate"), WORK)
    value = F.col("value_single_io") * F.col("units").cast("decimal(24,10)")
    work = {
        "total_value": value.cast(WORK),
        "_local_at_rate": local_at_rate,
        "_base": F.col("base_cost").cast(WORK),
    }
    return (
        valued.withColumns(work)
        .withColumns(
            {
                "product_profit": F.col("total_value") - F.col("_local_at_rate"),
                "currency_profit": F.col("_local_at_rate") - F.col("_base"),
                "unrealized_total_profit": F.col("total_value") - F.col("_base"),
            }
        )
        .drop("_local_at_rate", "_base")
    )


def daily_result(
    trades: DataFrame,
    prices: DataFrame,
    fx_rates: DataFrame,
    as_of: dt.date | str,
    base: str = "EUR",
    broadcast_rates: bool | None = None,
    money: str = MONEY,
) -> DataFrame:
    """The daily result fact: one row per held symbol per calendar day from its
    first lot through ``as_of``, valued and with profit split into price and
    currency parts. ``money`` is the type of its amounts.

    ``prices`` and ``fx_rates`` are dense daily series (see
    :func:`holdfast.operators.timeseries.densify_quotes` and ``densify_fx``).
    """
    return value_positions(daily_positions(trades, as_of), prices, fx_rates, base, broadcast_rates, money)


def value_positions(
    positions: DataFrame,
    prices: DataFrame,
    fx_rates: DataFrame,
    base: str = "EUR",
    broadcast_rates: bool | None = None,
    money: str = MONEY,
) -> DataFrame:
    """The fact rows of ``positions``."""
    with_rates = attach_fx(positions, fx_rates, base, broadcast=broadcast_rates)
    return fact_columns(profit_decomposition(attach_price(with_rates, prices)), money=money)


def fact_columns(valued: DataFrame, *more: str, money: str = MONEY) -> DataFrame:
    """The fact's 14 columns from valued positions, its amounts as ``money``, and ``more``."""
    return valued.select(
        fact_date_id("date").alias("date_id"),
        "date",
        "symbol",
        "currency",
        "currency_exchange_rate",
        F.col("base_cost").cast(money).alias("total_investment"),
        F.col("local_cost").cast(money).alias("local_total_investment"),
        F.col("total_value").cast(money).alias("total_value"),
        F.col("units").cast(money).alias("number_owned"),
        unit_average("base_cost").cast(money).alias("avg_buy_price"),
        F.col("value_single_io").cast(money).alias("value_single_io"),
        F.col("product_profit").cast(money).alias("product_profit"),
        F.col("currency_profit").cast(money).alias("currency_profit"),
        F.col("unrealized_total_profit").cast(money).alias("unrealized_total_profit"),
        *more,
    )
