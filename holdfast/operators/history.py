"""Versions of revised bars, and checks of stored tables against their keys."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.positions import lot_day_sums, position_stretches

BAR = ("open", "high", "low", "close", "volume")


def price_versions(quotes: DataFrame) -> DataFrame:
    """Every version of each bar with the days on which it was the latest.

    A version begins with a bar's first delivery and with each one that differs from the
    delivery before it. It is valid from that delivery on and up to, but not on,
    the day on which the next version begins; ``valid_to`` of the last one is null.
    """
    deliveries = quotes.select("symbol", "date", *BAR, "ingest_date").dropDuplicates(["symbol", "date", "ingest_date"])
    in_order = Window.partitionBy("symbol", "date").orderBy("ingest_date")
    bar = F.struct(*BAR)
    begins = F.lag("ingest_date").over(in_order).isNull() | ~bar.eqNullSafe(F.lag(bar).over(in_order))
    versions = deliveries.withColumn("_begins", begins).where("_begins").drop("_begins")
    until = F.lead("ingest_date").over(in_order)
    return versions.select("symbol", "date", *BAR, F.col("ingest_date").alias("valid_from"), until.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def key_audit(name: str, rows: DataFrame, keys: Sequence[str], orphan: Column | None = None) -> DataFrame:
    """One row on how the content of a table keeps to its key.

    Counts its rows, those with a null in the key, those beyond one per key, the keys
    whose rows differ, and the rows for which ``orphan`` holds (null without it). Keys
    and rows compare null-safe, text as it is stored.
    """
    # Rows of one key can differ in the other columns only; the 0 is for tables without any.
    values = F.struct(F.lit(0), *[column for column in rows.columns if column not in keys])
    has_null = reduce(or_, [F.col(key).isNull() for key in keys])
    by_key = rows.withColumn("_orphan", F.lit(False) if orphan is None else orphan).groupBy(*keys).agg(
        F.count("*").alias("n"), F.min(values).alias("least"), F.max(values).alias("greatest"), F.count_if("_orphan").alias("orphans")
    )
    total = lambda own: F.coalesce(F.sum(own), F.lit(0)).cast("long")
    orphans = F.lit(None).cast("long") if orphan is None else total("orphans")
    return by_key.agg(
        F.lit(name).alias("table_name"),
        total("n").alias("row_count"),
        total(F.when(has_null, F.col("n"))).alias("null_key_rows"),
        total(F.col("n") - 1).alias("surplus_rows"),
        F.count_if(~F.col("least").eqNullSafe(F.col("greatest"))).alias("conflicting_keys"),
        orphans.alias("orphan_rows"),
    )


def with_reference(rows: DataFrame, column: str, known: DataFrame, known_column: str, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether ``column`` is none of the values of ``known_column``."""
    values = known.select(F.col(known_column).alias(column)).distinct().withColumn(flag, F.lit(False))
    return rows.join(values, column, "left").withColumn(flag, F.coalesce(flag, F.lit(True)))


KNOWN_CLOSES = "symbol string, month_end date, close_then decimal(20,10), close_now decimal(20,10)"


def known_closes(deliveries: pd.DataFrame, last: dt.date) -> pd.DataFrame:
    """For every month end up to ``last``: the latest close by then as it was known on
    that day, and as it is known now.

    ``deliveries`` are all bars (date, close, ingest_date) of one symbol, so their
    number is bounded by the calendar and its revisions. A revision to no close at all
    lets the bar before it count again.
    """
    deliveries = deliveries.sort_values("ingest_date", kind="stable")
    days = lambda column: pd.to_datetime(deliveries[column]).to_numpy().astype("datetime64[D]").astype(np.int64)
    day, ingested, close = days("date"), days("ingest_date"), deliveries["close"].to_numpy()
    ends = pd.date_range(pd.Timestamp(int(day.min()), unit="D"), last, freq="ME")
    limits = ends.to_numpy().astype("datetime64[D]").astype(np.int64)
    order = np.where([value is None for value in close], -1, np.arange(len(close)))
    origin, known = day.min(), np.full(max(day.max(), limits.max(initial=0)) - day.min() + 1, -1)

    def latest(limit: int) -> object:
        found = np.flatnonzero(known[: limit - origin + 1] >= 0)
        return close[known[found[-1]]] if len(found) else None

    then, start = [], 0
    for limit in limits:
        stop = int(np.searchsorted(ingested, limit, side="right"))
        # Of repeated days the last assignment, the latest delivery, stays.
        known[day[start:stop] - origin] = order[start:stop]
        then.append(latest(limit))
        start = stop
    known[day[start:] - origin] = order[start:]
    now = [latest(limit) for limit in limits]
    symbol = deliveries["symbol"].iloc[0]
    return pd.DataFrame({"symbol": symbol, "month_end": ends.date, "close_then": then, "close_now": now})


def restated_month_ends(trades: DataFrame, quotes: DataFrame, as_of: dt.date) -> DataFrame:
    """The portfolio's value at every month end as it was known on that day and as it
    is known now, and how many held symbols have another close today.

    A symbol without a close adds nothing; a value is null if no held symbol has one.
    """
    stretches = position_stretches(lot_day_sums(trades, as_of), as_of)
    first_days = F.sequence(F.trunc("date", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))
    held = stretches.select("symbol", "units", "date", "until", F.explode(first_days).alias("month_end"))
    held = held.withColumn("month_end", F.last_day("month_end")).where("month_end between date and until")
    closes = quotes.select("symbol", "date", "close", "ingest_date").groupBy("symbol")
    closes = closes.applyInPandas(lambda bars: known_closes(bars, as_of), KNOWN_CLOSES)
    worth = lambda close: F.sum(F.col("units").cast("decimal(24,10)") * F.col(close)).cast("decimal(38,10)")
    months = held.join(closes, ["symbol", "month_end"], "left").groupBy("month_end")
    found = months.agg(
        worth("close_then").alias("value_reported"),
        worth("close_now").alias("value_now"),
        F.count_if(~F.col("close_then").eqNullSafe(F.col("close_now"))).alias("restated_symbols"),
    )
    change = (F.col("value_now") - F.col("value_reported")).cast("decimal(38,10)")
    return found.select("month_end", "value_reported", "value_now", change.alias("restatement"), "restated_symbols")
