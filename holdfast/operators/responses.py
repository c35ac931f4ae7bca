"""Provider responses: classification, payload parsing and flattening.

Leaf text that is not a number becomes null rather than failing the batch:
one bad bar from a provider must not stop a day's load.

Responses are rows of ``response_id, category, name, ingest_date, fetched_at,
http_status, body`` where ``body`` is the provider's JSON text. Parsing uses
fixed schemas and Spark's JSON functions, never inference, so a malformed or
truncated body costs one null rather than a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdfast.functions.keys import split_ticker

PRICE_CATEGORY = "investment_options"
FX_CATEGORY = "exchange_rate"

# Text of the provider's "Information" note when the daily request quota is used up.
RATE_LIMIT_PHRASE = "our standard API rate limit is 25 requests per day"

# Response status labels, in the order the checks are applied.
HTTP_ERROR = "http_error"
UNPARSABLE = "unparsable"
RATE_LIMITED = "rate_limited"
ERROR_MESSAGE = "error_message"
OK = "ok"

# Provider field names of the price payload header and bars.
PRICE_HEADER_FIELDS = {
    "information": "1. Information",
    "symbol": "2. Symbol",
    "last_refreshed": "3. Last Refreshed",
    "output_size": "4. Output Size",
    "time_zone": "5. Time Zone",
}
PRICE_BAR_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}
PRICE_SERIES_KEY = "Time Series (Daily)"

# Provider field names of the currency-pair payload header and bars.
FX_HEADER_FIELDS = {
    "information": "1. Information",
    "from_symbol": "2. From Symbol",
    "to_symbol": "3. To Symbol",
    "last_refreshed": "4. Last Refreshed",
    "output_size": "5. Output Size",
    "time_zone": "6. Time Zone",
}
FX_BAR_FIELDS = {"open": "1. open", "high": "2. high", "low": "3. low", "close": "4. close"}
FX_SERIES_KEY = "Time Series FX (Daily)"


def _text_struct(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def _payload_schema(header: dict, bars: dict, series_key: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField("Meta Data", _text_struct(header.values()), True),
            T.StructField(
                series_key, T.MapType(T.StringType(), _text_struct(bars.values())), True
            ),
        ]
    )


PRICE_PAYLOAD_SCHEMA = _payload_schema(PRICE_HEADER_FIELDS, PRICE_BAR_FIELDS, PRICE_SERIES_KEY)
FX_PAYLOAD_SCHEMA = _payload_schema(FX_HEADER_FIELDS, FX_BAR_FIELDS, FX_SERIES_KEY)


def response_status(http_status: Column, body: Column) -> Column:
    """Status of one response, first matching check wins: a non-2xx HTTP code,
    a body that is not a JSON object, the rate-limit note, an ``Error Message``
    key, else ok. Other ``Information`` notes are ok."""
    keys = F.json_object_keys(body)
    information = F.get_json_object(body, "$.Information")
    return (
        F.when(~http_status.between(200, 299) | http_status.isNull(), F.lit(HTTP_ERROR))
        .when(keys.isNull(), F.lit(UNPARSABLE))
        .when(F.coalesce(information.contains(RATE_LIMIT_PHRASE), F.lit(False)), F.lit(RATE_LIMITED))
        .when(F.array_contains(keys, "Error Message"), F.lit(ERROR_MESSAGE))
        .otherwise(F.lit(OK))
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``status`` to every response; repeated fetches are classified separately."""
    return responses.withColumn("status", response_status(F.col("http_status"), F.col("body")))


def ingest_run_summary(classified: DataFrame) -> DataFrame:
    """Per ingest day: requests attempted, ok, failed and whether the run fails."""
    ok = F.count_if(F.col("status") == OK)
    return (
        classified.groupBy("ingest_date")
        .agg(F.count(F.lit(1)).alias("requests"), ok.alias("ok"))
        .select(
            "ingest_date",
            "requests",
            "ok",
            (F.col("requests") - F.col("ok")).alias("failed"),
            (F.col("requests") > F.col("ok")).alias("run_failed"),
        )
    )


def series_name(category: Column, name: Column) -> Column:
    """Landing series of a response: the name, except outside the price
    category where it is the text before the first dot."""
    return F.when(category == PRICE_CATEGORY, name).otherwise(F.substring_index(name, ".", 1))


def latest_fetch(responses: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the response with the latest ``fetched_at`` (then the largest
    ``response_id``); the row is kept whole."""
    rest = [c for c in responses.columns if c not in keys]
    order = F.struct("fetched_at", "response_id", *[c for c in rest if c not in ("fetched_at", "response_id")])
    return responses.groupBy(*keys).agg(F.max(order).alias("_w")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in rest]
    )


def landed_bodies(classified: DataFrame) -> DataFrame:
    """Bodies to land: ok responses only, one per (category, series, ingest
    day) - the latest fetch."""
    ok = classified.where(F.col("status") == OK).withColumn(
        "series", series_name(F.col("category"), F.col("name"))
    )
    return latest_fetch(ok, ["category", "series", "ingest_date"])


def _renamed(struct_col: Column, fields: dict) -> Column:
    return F.struct(*[struct_col.getField(src).alias(dst) for dst, src in fields.items()])


def parse_price_payloads(df: DataFrame, body: str = "body") -> DataFrame:
    """Parse price bodies with the fixed payload schema: header fields as text
    and ``series`` as a map from date text to its five text leaves (null when
    the map is missing)."""
    parsed = F.from_json(F.col(body), PRICE_PAYLOAD_SCHEMA)
    header = parsed.getField("Meta Data")
    series = F.transform_values(
        parsed.getField(PRICE_SERIES_KEY), lambda _, v: _renamed(v, PRICE_BAR_FIELDS)
    )
    keep = [c for c in df.columns if c != body]
    return df.select(
        *keep,
        *[header.getField(src).alias(dst) for dst, src in PRICE_HEADER_FIELDS.items()],
        series.alias("series"),
    )


def parse_fx_payloads(df: DataFrame, body: str = "body") -> DataFrame:
    """Parse currency-pair bodies with the fixed FX payload schema."""
    parsed = F.from_json(F.col(body), FX_PAYLOAD_SCHEMA)
    header = parsed.getField("Meta Data")
    series = F.transform_values(
        parsed.getField(FX_SERIES_KEY), lambda _, v: _renamed(v, FX_BAR_FIELDS)
    )
    keep = [c for c in df.columns if c != body]
    return df.select(
        *keep,
        *[header.getField(src).alias(dst) for dst, src in FX_HEADER_FIELDS.items()],
        series.alias("series"),
    )


def scan_quote_payloads(classified: DataFrame) -> DataFrame:
    """Parsed price payloads of every ok price response."""
    ok = classified.where(
        (F.col("category") == PRICE_CATEGORY) & (F.col("status") == OK)
    ).select("response_id", "body")
    return parse_price_payloads(ok)


def scan_fx_payloads(classified: DataFrame) -> DataFrame:
    """Parsed currency-pair payloads of every ok FX response."""
    ok = classified.where(
        (F.col("category") == FX_CATEGORY) & (F.col("status") == OK)
    ).select("response_id", "body")
    return parse_fx_payloads(ok)


def flatten_quotes(payloads: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One typed OHLCV row per map entry: the symbol without its exchange
    suffix, the entry key as the date. A null or empty map gives no rows."""
    instrument, _ = split_ticker(F.col("symbol"))
    bars = payloads.select(
        *keep, instrument.alias("symbol"), F.explode("series").alias("_day", "_bar")
    )
    money = "decimal(20,10)"
    return bars.select(
        *keep,
        "symbol",
        F.try_to_date("_day", "yyyy-MM-dd").alias("date"),
        *[F.col(f"_bar.{c}").try_cast(money).alias(c) for c in ("open", "high", "low", "close")],
        F.col("_bar.volume").try_cast("bigint").alias("volume"),
    )


def flatten_fx(payloads: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One typed OHLC row per pair and map entry, with no volume."""
    bars = payloads.select(
        *keep,
        F.col("from_symbol").alias("from_currency"),
        F.col("to_symbol").alias("to_currency"),
        F.explode("series").alias("_day", "_bar"),
    )
    rate = "decimal(38,19)"
    return bars.select(
        *keep,
        "from_currency",
        "to_currency",
        F.try_to_date("_day", "yyyy-MM-dd").alias("date"),
        *[F.col(f"_bar.{c}").try_cast(rate).alias(c) for c in ("open", "high", "low", "close")],
    )
