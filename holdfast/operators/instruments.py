"""Instrument search matches, dimensions and request planning."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdfast.functions.keys import split_ticker
from holdfast.operators.joins import join_bounded
from holdfast.operators.timeseries import latest_date_per_key

# Provider field names of one search match, in response order.
MATCH_FIELDS = {
    "symbol": "1. symbol",
    "name": "2. name",
    "type": "3. type",
    "region": "4. region",
    "market_open": "5. marketOpen",
    "market_close": "6. marketClose",
    "timezone": "7. timezone",
    "currency": "8. currency",
}
SEARCH_SCHEMA = T.StructType(
    [
        T.StructField(
            "bestMatches",
            T.ArrayType(
                T.StructType([T.StructField(f, T.StringType(), True) for f in MATCH_FIELDS.values()])
            ),
            True,
        )
    ]
)

# Request parameters of the provider's daily price, FX and search endpoints.
DAILY_PRICES_FUNCTION = "TIME_SERIES_DAILY"
DAILY_FX_FUNCTION = "FX_DAILY"
SEARCH_FUNCTION = "SYMBOL_SEARCH"
FULL = "full"
COMPACT = "compact"

# Listings per instrument are few (a handful of exchanges), so the table of
# primary listings grows with instruments; up to this many rows it is broadcast.
DIMENSION_BROADCAST_MAX_ROWS = 1_000_000


def flatten_search_matches(responses: DataFrame) -> DataFrame:
    """One row per match of every successful search response, in response
    order (``position`` counts from 0); text kept as decoded from JSON.

    Responses without a ``bestMatches`` list give no rows.
    """
    ok = responses.where(F.col("http_status") == 200).where(
        F.json_object_keys("body").isNotNull()
    )
    parsed = ok.select(
        "search_id",
        "requested_at",
        F.from_json("body", SEARCH_SCHEMA).getField("bestMatches").alias("_matches"),
    )
    exploded = parsed.select(
        "search_id", "requested_at", F.posexplode("_matches").alias("position", "_m")
    )
    return exploded.select(
        "search_id",
        "requested_at",
        F.col("position").cast("int").alias("position"),
        *[F.col("_m").getField(src).alias(dst) for dst, src in MATCH_FIELDS.items()],
    )


def split_tickers(matches: DataFrame) -> DataFrame:
    """Instrument and exchange code of every match's ticker."""
    instrument, exchange = split_ticker(F.col("symbol"))
    return matches.select(
        "search_id", "position", "symbol", instrument.alias("instrument"), exchange.alias("exchange")
    )


def _latest_choice(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values of the match from the latest request, then the
    largest search id, then the earliest position."""
    order = F.struct(
        F.col("requested_at"), F.col("search_id"), F.negative("position").alias("_neg_pos"),
        *[F.col(v) for v in values],
    )
    return df.groupBy(*keys).agg(F.max(order).alias("_w")).select(
        *keys, *[F.col(f"_w.{v}").alias(v) for v in values]
    )


def instrument_dimensions(matches: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split chosen matches into instrument, listing and exchange rows.

    Instruments are keyed by the ticker's instrument part, exchanges by (code,
    region) and listings by (instrument, exchange); a ticker without an
    exchange gives no listing or exchange row. The time zone is discarded.
    Where a key repeats, the latest request's match wins.
    """
    instrument, exchange = split_ticker(F.col("symbol"))
    m = matches.select(
        "search_id",
        "requested_at",
        "position",
        instrument.alias("instrument"),
        exchange.alias("exchange_symbol"),
        "name",
        "type",
        "region",
        "market_open",
        "market_close",
        "currency",
    )
    instruments = _latest_choice(m, ["instrument"], ["name", "type"]).withColumnRenamed(
        "instrument", "symbol"
    )
    with_exchange = m.where(F.col("exchange_symbol").isNotNull())
    exchanges = _latest_choice(
        with_exchange,
        ["exchange_symbol", "region"],
        ["market_open", "market_close", "currency"],
    ).withColumnRenamed("exchange_symbol", "symbol")
    listings = with_exchange.select(
        F.col("instrument").alias("io_symbol"), "exchange_symbol"
    ).distinct()
    return instruments.select("symbol", "name", "type"), listings, exchanges.select(
        "symbol", "region", "market_open", "market_close", "currency"
    )


def listing_view(instruments: DataFrame, listings: DataFrame, exchanges: DataFrame) -> DataFrame:
    """One row per listing with its instrument's and exchange's attributes."""
    ex = exchanges.select(
        F.col("symbol").alias("exchange_symbol"), "region", "market_open", "market_close", "currency"
    )
    ins = instruments.select(F.col("symbol").alias("io_symbol"), "name", "type")
    return (
        listings.join(ins, "io_symbol", "left")
        .join(ex, "exchange_symbol", "left")
        .select(
            F.col("io_symbol").alias("symbol"),
            "name",
            "type",
            "exchange_symbol",
            "region",
            "market_open",
            "market_close",
            "currency",
        )
    )


def primary_listing(listings: DataFrame) -> DataFrame:
    """One exchange per instrument: the greatest code in binary string order."""
    return listings.groupBy("io_symbol").agg(F.max("exchange_symbol").alias("exchange_symbol"))


def refresh_mode(
    listings: DataFrame, bars: DataFrame, as_of: dt.date | str, max_gap_days: int = 90
) -> DataFrame:
    """History size to request per listed instrument: ``full`` without stored
    bars or when the latest is more than ``max_gap_days`` old, else ``compact``."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    symbols = listings.select(F.col("io_symbol").alias("symbol")).distinct()
    latest = latest_date_per_key(bars.select("symbol", "date"))
    gap = F.datediff(F.lit(day), F.col("latest_date"))
    return symbols.join(latest, "symbol", "left").select(
        "symbol",
        "latest_date",
        F.when(F.col("latest_date").isNull() | (gap > max_gap_days), F.lit(FULL))
        .otherwise(F.lit(COMPACT))
        .alias("output_size"),
    )


def _params(*pairs: tuple[str, Column]) -> Column:
    """``name=value`` pairs joined with ``&``; null values are left out."""
    return F.concat_ws("&", *[F.when(v.isNotNull(), F.concat(F.lit(f"{k}="), v)) for k, v in pairs])


def plan_daily_requests(
    instruments: DataFrame,
    listings: DataFrame,
    bars: DataFrame,
    as_of: dt.date | str,
    fx_pair: tuple[str, str] = ("USD", "EUR"),
    max_gap_days: int = 90,
) -> DataFrame:
    """One day's provider requests: each registered, listed instrument at its
    primary exchange with a compact or full history, plus one full request for
    the currency pair. No API key appears in the table."""
    registered = instruments.select("symbol").distinct()
    listed = join_bounded(
        listings.withColumnRenamed("io_symbol", "symbol"),
        registered,
        ["symbol"],
        "left_semi",
        DIMENSION_BROADCAST_MAX_ROWS,
    ).withColumnRenamed("symbol", "io_symbol")
    primary = primary_listing(listed).withColumnRenamed("io_symbol", "symbol")
    modes = refresh_mode(listed, bars, as_of, max_gap_days).select("symbol", "output_size")
    series = primary.join(modes, "symbol").select(
        "symbol",
        "exchange_symbol",
        "output_size",
        _params(
            ("function", F.lit(DAILY_PRICES_FUNCTION)),
            ("symbol", F.concat_ws(".", "symbol", "exchange_symbol")),
            ("outputsize", F.col("output_size")),
        ).alias("request"),
    )
    spark = instruments.sparkSession
    base, quote = fx_pair
    fx = spark.createDataFrame(
        [(f"{base}_{quote}", None, FULL)],
        "symbol string, exchange_symbol string, output_size string",
    ).select(
        "symbol",
        "exchange_symbol",
        "output_size",
        _params(
            ("function", F.lit(DAILY_FX_FUNCTION)),
            ("from_symbol", F.lit(base)),
            ("to_symbol", F.lit(quote)),
            ("outputsize", F.col("output_size")),
        ).alias("request"),
    )
    return series.unionByName(fx)


def request_manifest(keywords: DataFrame) -> DataFrame:
    """One symbol-search request per distinct keyword, exactly as typed."""
    distinct = keywords.select("keywords").distinct()
    return distinct.select(
        "keywords", F.concat(F.lit(f"function={SEARCH_FUNCTION}&keywords="), "keywords").alias("request")
    )
