"""Daily time series: delivery resolution, gap filling and windows.

Market data arrives as sparse trading-day bars, some delivered more than once
or revised later. These operators resolve the deliveries and turn each series
into one row per calendar day from its first valid close to ``as_of``.

Gap filling works on the sparse rows: each bar is forward-filled over the
series' own bars, then exploded to the day before the next bar. No calendar
spine is joined in, and every window partitions by series and holds at most
one row per day, so a long or heavily traded series costs no more than its
calendar length.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import is_weekend

PRICE_COLUMNS = ("open", "high", "low", "close")
QUOTE_KEYS = ("symbol",)
FX_KEYS = ("from_currency", "to_currency")


def _date_lit(value: dt.date | str | Column) -> Column:
    """A date literal, or the column itself when a per-row date is given."""
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_by`` value.

    Rows sharing key and ``order_by`` must be identical (exact repeats), so the
    choice is unique. The row is taken whole: nulls in the winning row stay
    null. Runs as one hash aggregate with a map-side partial step, so repeated
    deliveries shrink before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in (columns or df.columns) if c not in keys and c != order_by]
    winner = F.max(F.struct(F.col(order_by), *[F.col(c) for c in rest])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in rest], F.col(f"_w.{order_by}").alias(order_by)
    )


def latest_quote_per_day(quotes: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the delivery with the latest ``ingest_date``."""
    cols = ["symbol", "date", *PRICE_COLUMNS, "volume", "ingest_date"]
    return latest_per_key(quotes.select(*cols), ["symbol", "date"], "ingest_date")


def latest_fx_per_day(fx_quotes: DataFrame) -> DataFrame:
    """One bar per (from_currency, to_currency, date): the latest delivery."""
    cols = [*FX_KEYS, "date", *PRICE_COLUMNS, "ingest_date"]
    return latest_per_key(fx_quotes.select(*cols), [*FX_KEYS, "date"], "ingest_date")


def first_valid_date(bars: DataFrame, keys: Sequence[str] = QUOTE_KEYS) -> DataFrame:
    """First date with a non-null close per series; series without one vanish."""
    first = F.min(F.when(F.col("close").isNotNull(), F.col("date")))
    return (
        bars.groupBy(*keys)
        .agg(first.alias("first_date"))
        .where(F.col("first_date").isNotNull())
    )


def latest_date_per_key(
    df: DataFrame, keys: Sequence[str] = QUOTE_KEYS, date_column: str = "date"
) -> DataFrame:
    """High-water date of each series."""
    return df.groupBy(*keys).agg(F.max(date_column).alias("latest_date"))


def _series_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("date")


def _running(keys: Sequence[str]) -> Window:
    return _series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _from_first_close(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop each series' bars before its first non-null close."""
    seen = F.count("close").over(_running(keys))
    return bars.withColumn("_closes_seen", seen).where(F.col("_closes_seen") > 0).drop(
        "_closes_seen"
    )


def expand_to_next(
    df: DataFrame,
    keys: Sequence[str],
    as_of: dt.date | str,
    carried: Sequence[str],
    own_day: Sequence[tuple[str, Column]] = (),
) -> DataFrame:
    """Explode each row to every day up to the day before the series' next row
    (``as_of`` for the last row).

    ``carried`` columns repeat on every generated day. Each ``own_day`` entry
    (name, value on generated days) keeps the row's own value on its date and
    takes the given value on the generated days after it.
    """
    w = _series_window(keys)
    stretch_end = F.coalesce(F.date_sub(F.lead("date").over(w), 1), _date_lit(as_of))
    own_names = [name for name, _ in own_day]
    staged = df.withColumn("_stretch_end", stretch_end).select(
        *keys,
        F.col("date").alias("_bar_date"),
        F.explode(F.sequence(F.col("date"), F.col("_stretch_end"))).alias("date"),
        *carried,
        *own_names,
    )
    on_bar_day = F.col("date") == F.col("_bar_date")
    return staged.select(
        *keys,
        "date",
        *carried,
        *[F.when(on_bar_day, F.col(n)).otherwise(generated).alias(n) for n, generated in own_day],
    )


def _bounded(bars: DataFrame, as_of: dt.date | str) -> DataFrame:
    return bars.where(F.col("date") <= _date_lit(as_of))


def date_spine(
    bars: DataFrame,
    as_of: dt.date | str,
    keys: Sequence[str] = QUOTE_KEYS,
    value_columns: Sequence[str] = (*PRICE_COLUMNS, "volume"),
) -> DataFrame:
    """Every calendar day of each series from its first valid close to ``as_of``.

    ``bars`` holds one row per series and date. A day's value columns are those
    of the bar dated that day, or null when there is none; bars before the first
    valid close or after ``as_of`` do not appear.
    """
    started = _from_first_close(_bounded(bars, as_of), keys)
    own = [(c, F.lit(None).cast(bars.schema[c].dataType)) for c in value_columns]
    return expand_to_next(started, keys, as_of, carried=(), own_day=own)


def forward_fill(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order_by: str = "date"
) -> DataFrame:
    """Carry the last non-null value of each column forward within each series,
    each column on its own and with no age limit."""
    w = Window.partitionBy(*keys).orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = {c: F.last(c, ignorenulls=True).over(w) for c in columns}
    return df.withColumns(filled)


def weekday_volume(date: Column, volume: Column) -> Column:
    """Volume with weekends forced to 0 (even when one was reported) and
    missing volumes as 0."""
    return F.when(is_weekend(date), F.lit(0).cast("bigint")).otherwise(
        F.coalesce(volume, F.lit(0).cast("bigint"))
    )


def zero_fill_volume(df: DataFrame) -> DataFrame:
    """Apply :func:`weekday_volume` to a dense series' ``volume`` column."""
    return df.withColumn("volume", weekday_volume(F.col("date"), F.col("volume")))


def densify(
    bars: DataFrame,
    as_of: dt.date | str,
    keys: Sequence[str],
    filled_columns: Sequence[str] = PRICE_COLUMNS,
    volume_column: str | None = None,
) -> DataFrame:
    """Gap-free daily series from each series' first valid close to ``as_of``.

    ``bars`` holds one row per series and date. Each filled column carries its
    latest non-null value among bars dated from the first valid close up to the
    day, so a filled day repeats the earlier bar rather than flattening it at
    the close; bars before the first valid close seed nothing. The optional
    volume is the day's own (0 on weekends, when missing and on filled days).
    """
    started = _from_first_close(_bounded(bars, as_of), keys)
    filled = forward_fill(started, keys, filled_columns)
    own: list[tuple[str, Column]] = []
    if volume_column:
        filled = filled.withColumn(
            volume_column, weekday_volume(F.col("date"), F.col(volume_column))
        )
        own.append((volume_column, F.lit(0).cast("bigint")))
    return expand_to_next(filled, keys, as_of, carried=list(filled_columns), own_day=own)


def densify_quotes(quotes: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Gap-free daily OHLCV per symbol from raw deliveries.

    Resolves repeated and revised deliveries (latest ``ingest_date`` wins),
    ignores bars after ``as_of`` and fills every calendar day, weekends and
    holidays included. Running it on its own output returns the same rows.
    """
    bars = latest_quote_per_day(_bounded(_with_ingest(quotes), as_of))
    return densify(bars, as_of, QUOTE_KEYS, PRICE_COLUMNS, volume_column="volume")


def densify_closes(quotes: DataFrame, as_of: dt.date | str, keys: Sequence[str] = QUOTE_KEYS) -> DataFrame:
    """Gap-free daily close per series: the ``close`` column of
    :func:`densify_quotes` (or ``densify_fx`` with the pair keys).

    Each column is filled on its own, so the closes do not depend on the
    other prices; resolving and filling only the close reads and shuffles a
    third of the data valuation and growth measures would otherwise move.
    """
    cols = [*keys, "date", "close", "ingest_date"]
    bars = latest_per_key(
        _bounded(_with_ingest(quotes), as_of).select(*cols), [*keys, "date"], "ingest_date"
    )
    return densify(bars, as_of, keys, ("close",))


def closes_on(quotes: DataFrame, day: dt.date | str, keys: Sequence[str] = QUOTE_KEYS) -> DataFrame:
    """The rows of :func:`densify_closes` for ``day`` alone: each series' last
    close by then. Series without one do not appear."""
    cols = [*keys, "date", "close", "ingest_date"]
    bars = latest_per_key(_bounded(_with_ingest(quotes), day).select(*cols), [*keys, "date"], "ingest_date")
    last = F.max(F.struct("date", "close")).alias("_last")
    closes = bars.where(F.col("close").isNotNull()).groupBy(*keys).agg(last)
    return closes.select(*keys, _date_lit(day).alias("date"), F.col("_last.close").alias("close"))


def densify_fx(fx_quotes: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Gap-free daily OHLC per currency pair from raw deliveries."""
    bars = latest_fx_per_day(_bounded(_with_ingest(fx_quotes), as_of))
    return densify(bars, as_of, FX_KEYS, PRICE_COLUMNS)


def _with_ingest(df: DataFrame) -> DataFrame:
    # Already-resolved series (such as stored silver tables) carry no delivery
    # date; every row then counts as one delivery.
    if "ingest_date" in df.columns:
        return df
    return df.withColumn("ingest_date", F.lit(None).cast("date"))


def trailing_window(df: DataFrame, as_of: dt.date | str, years: int = 5) -> DataFrame:
    """Keep dates from (``as_of`` + 1 day) minus ``years`` years through ``as_of``.

    For ``as_of`` 2024-01-09 and five years the window starts 2019-01-10.
    """
    end = _date_lit(as_of)
    start = F.add_months(F.date_add(end, 1), -12 * years)
    return df.where(F.col("date").between(start, end))
