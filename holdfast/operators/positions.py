"""Lots, lot costs and daily positions.

A lot is one purchase row of the ledger. Positions are per symbol and calendar
day: the units and costs of every lot bought on or before that day.

Daily positions come from running sums rather than from expanding every lot
over every day it is held: lots are summed per (symbol, purchase date), the
sums accumulate along each symbol's purchase dates, and each accumulated row is
exploded only up to the day before the symbol's next purchase. The output size
is symbols x days, whatever the number of lots, and the partial aggregate per
(symbol, date) absorbs a symbol that holds a large share of all lots before
anything is shuffled by symbol.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import times_rate

# Working decimal types for lot arithmetic. The operands are narrowed so that
# products stay exact well below the reported 10 decimals:
#  - local cost (price x amount) keeps up to 16 integer digits,
#  - exchange rates below 10,000 keep all 19 decimals (see times_rate).
LOCAL_COST = "decimal(33,17)"
SUM_TYPE = "decimal(38,16)"


def _as_of_lit(as_of: dt.date | str) -> Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def lot_cost_columns() -> dict[str, Column]:
    """Per-lot local cost, base cost and rate weight (fees are left out)."""
    local = (F.col("price") * F.col("amount")).cast(LOCAL_COST)
    rate = F.col("exchange_rate")
    return {
        "local_cost": local,
        "base_cost": times_rate(local, rate, SUM_TYPE),
        "rate_weight": times_rate(F.col("amount"), rate, SUM_TYPE),
    }


def lot_costs(trades: DataFrame) -> DataFrame:
    """One row per lot: local cost = price x amount; base cost = local cost x
    exchange rate; rate weight = exchange rate x amount. Nulls propagate."""
    costs = lot_cost_columns()
    return trades.select(
        "symbol",
        "date_bought",
        "currency",
        "amount",
        costs["local_cost"].cast("decimal(38,10)").alias("local_cost"),
        costs["base_cost"].cast("decimal(38,10)").alias("base_cost"),
        costs["rate_weight"].cast("decimal(38,10)").alias("rate_weight"),
    )


def held_lots(trades: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Lots bought on or before ``as_of``; later lots are ignored."""
    return trades.where(F.col("date_bought") <= _as_of_lit(as_of))


def expand_lot_days(trades: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per lot per calendar day held, purchase day and ``as_of`` included.

    This is the lot-level view; its size is the sum of holding periods, so
    aggregate positions use :func:`daily_positions` instead. A lot becomes up to
    thousands of rows, so the lots, which may lie in one small file, are dealt out
    to all cores first.
    """
    tasks = 4 * trades.sparkSession.sparkContext.defaultParallelism
    lots = held_lots(trades, as_of).select("symbol", "date_bought", "price", "amount", "broker").repartition(tasks)
    return lots.select(
        "symbol",
        "date_bought",
        "price",
        "amount",
        "broker",
        F.explode(F.sequence(F.col("date_bought"), _as_of_lit(as_of))).alias("date"),
    )


def lot_day_sums(trades: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per symbol and purchase date: summed units, costs and rate weights of
    the lots held at ``as_of``, and the day's smallest currency code.

    Sums from separate batches of lots add up, so these rows can be kept and
    combined incrementally.
    """
    costs = lot_cost_columns()
    return (
        held_lots(trades, as_of)
        .groupBy("symbol", F.col("date_bought").alias("date"))
        .agg(
            F.sum("amount").alias("units"),
            F.sum(costs["local_cost"]).alias("local_cost"),
            F.sum(costs["base_cost"]).alias("base_cost"),
            F.sum(costs["rate_weight"]).alias("rate_weight"),
            F.min("currency").alias("day_currency"),
        )
    )


def combine_day_sums(day_sums: DataFrame) -> DataFrame:
    """Add up day sums that repeat a (symbol, date)."""
    return day_sums.groupBy("symbol", "date").agg(
        F.sum("units").alias("units"),
        F.sum("local_cost").alias("local_cost"),
        F.sum("base_cost").alias("base_cost"),
        F.sum("rate_weight").alias("rate_weight"),
        F.min("day_currency").alias("day_currency"),
    )


def position_stretches(per_day: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per symbol and purchase date from per-(symbol, purchase date) sums:
    the running sums, which hold from ``date`` to ``until``, the day before the
    next purchase (``as_of`` for the last)."""
    w = Window.partitionBy("symbol").orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_purchase = F.lead("date").over(w)
    return per_day.select(
        "symbol",
        "date",
        F.coalesce(F.date_sub(next_purchase, 1), _as_of_lit(as_of)).alias("until"),
        F.first("day_currency").over(running).alias("currency"),
        F.sum("units").over(running).cast("decimal(30,10)").alias("units"),
        F.sum("local_cost").over(running).cast("decimal(38,10)").alias("local_cost"),
        F.sum("base_cost").over(running).cast("decimal(38,10)").alias("base_cost"),
        F.sum("rate_weight").over(running).cast("decimal(38,10)").alias("rate_weight"),
    )


def positions_from_day_sums(per_day: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Daily positions from per-(symbol, purchase date) sums."""
    return position_stretches(per_day, as_of).select(
        "symbol",
        F.explode(F.sequence(F.col("date"), F.col("until"))).alias("date"),
        "currency",
        "units",
        "local_cost",
        "base_cost",
        "rate_weight",
    )


def daily_positions(trades: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per symbol and calendar day from its first lot to ``as_of``: units, local
    cost, base cost and rate weight summed over the lots bought so far.

    ``currency`` is the currency of the symbol's earliest lot, ties going to the
    smallest code. Repeated ledger rows count once each.
    """
    return positions_from_day_sums(lot_day_sums(trades, as_of), as_of)


def positions_on(trades: DataFrame, day: dt.date | str) -> DataFrame:
    """The rows of :func:`daily_positions` for ``day`` alone: sums per symbol,
    without expanding any day."""
    first = F.min(F.struct("date", "day_currency"))["day_currency"]
    return (
        lot_day_sums(trades, day)
        .groupBy("symbol")
        .agg(
            first.alias("currency"),
            F.sum("units").cast("decimal(30,10)").alias("units"),
            F.sum("local_cost").cast("decimal(38,10)").alias("local_cost"),
            F.sum("base_cost").cast("decimal(38,10)").alias("base_cost"),
            F.sum("rate_weight").cast("decimal(38,10)").alias("rate_weight"),
        )
        .withColumn("date", _as_of_lit(day))
    )


def average_costs(positions: DataFrame) -> DataFrame:
    """Unit-weighted averages per position row: buy price = base cost / units,
    purchase rate = rate weight / units; null when units are zero."""
    return positions.select(
        "symbol",
        "date",
        unit_average("base_cost").cast("decimal(20,10)").alias("avg_buy_price"),
        unit_average("rate_weight").cast("decimal(38,19)").alias("avg_rate"),
    )


def unit_average(total: str, units: str = "units") -> Column:
    """``total / units`` with ten decimals, null when units are zero.

    The numerator is narrowed to 18 integer digits so that Spark's decimal
    division keeps ten decimals instead of falling back to six.
    """
    u = F.col(units)
    return F.when(u != 0, F.col(total).cast("decimal(28,10)") / u)
