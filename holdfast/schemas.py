"""Declared schemas and keys of the stored tables.

Each table is declared once, as a :class:`TableSpec`, and always matched by
column name. Money is ``decimal(20,10)`` and rates are ``decimal(38,19)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 10)
RATE = T.DecimalType(38, 19)
LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class TableSpec:
    """A stored table: layer, name, schema and key columns."""

    layer: str
    name: str
    schema: T.StructType
    keys: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.layer not in LAYERS:
            raise ValueError(f"layer must be one of {LAYERS}, got {self.layer!r}")
        missing = [k for k in self.keys if k not in self.schema.fieldNames()]
        if missing:
            raise ValueError(f"keys {missing} are not columns of {self.name}")

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def relative_path(self) -> str:
        return f"{self.layer}/{self.name}"


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S = T.StringType()
D = T.DateType()

INSTRUMENTS = TableSpec(
    "silver", "instruments", _schema(("symbol", S), ("name", S), ("type", S)), ("symbol",)
)
LISTINGS = TableSpec(
    "silver",
    "listings",
    _schema(("io_symbol", S), ("exchange_symbol", S)),
    ("io_symbol", "exchange_symbol"),
)
EXCHANGES = TableSpec(
    "silver",
    "exchanges",
    _schema(
        ("symbol", S), ("region", S), ("market_open", S), ("market_close", S), ("currency", S)
    ),
    ("symbol", "region"),
)
PRICES = TableSpec(
    "silver",
    "prices",
    _schema(
        ("symbol", S),
        ("date", D),
        ("open", MONEY),
        ("high", MONEY),
        ("low", MONEY),
        ("close", MONEY),
        ("volume", T.LongType()),
    ),
    ("symbol", "date"),
)
TRADES = TableSpec(
    "silver",
    "trades",
    _schema(
        ("symbol", S),
        ("date_bought", D),
        ("price", MONEY),
        ("amount", MONEY),
        ("cost_of_buy", MONEY),
        ("currency", S),
        ("exchange_rate", RATE),
        ("broker", S),
    ),
    ("symbol", "date_bought", "price", "broker"),
)
FX_RATES = TableSpec(
    "silver",
    "fx_rates",
    _schema(
        ("from_currency", S),
        ("to_currency", S),
        ("date", D),
        ("open", RATE),
        ("high", RATE),
        ("low", RATE),
        ("close", RATE),
    ),
    ("from_currency", "to_currency", "date"),
)
DAILY_RESULT = TableSpec(
    "gold",
    "daily_result",
    _schema(
        ("date_id", T.IntegerType()),
        ("date", D),
        ("symbol", S),
        ("currency", S),
        ("currency_exchange_rate", RATE),
        ("total_investment", MONEY),
        ("local_total_investment", MONEY),
        ("total_value", MONEY),
        ("number_owned", MONEY),
        ("avg_buy_price", MONEY),
        ("value_single_io", MONEY),
        ("product_profit", MONEY),
        ("currency_profit", MONEY),
        ("unrealized_total_profit", MONEY),
    ),
    ("symbol", "date"),
)

# Outcome of each day's provider requests.
DAILY_RUNS = TableSpec(
    "bronze",
    "daily_runs",
    _schema(
        ("ingest_date", D),
        ("requests", T.LongType()),
        ("ok", T.LongType()),
        ("failed", T.LongType()),
        ("run_failed", T.BooleanType()),
    ),
    ("ingest_date",),
)

#: What the daily fact is made of, on the days on which a part of it changes: a null
#: position, close or rate goes on from the day before.
DAILY_RESULT_STRETCHES = TableSpec(
    "gold",
    "daily_result_stretches",
    _schema(
        ("symbol", S),
        ("date", D),
        (
            "position",
            _schema(
                ("currency", S),
                ("units", T.DecimalType(30, 10)),
                ("local_cost", T.DecimalType(38, 10)),
                ("base_cost", T.DecimalType(38, 10)),
            ),
        ),
        ("close", MONEY),
        ("rate", RATE),
    ),
    ("symbol", "date"),
)

QUOTE_BARS = TableSpec(
    "silver",
    "quote_bars",
    _schema(
        ("symbol", S),
        ("date", D),
        ("open", MONEY),
        ("high", MONEY),
        ("low", MONEY),
        ("close", MONEY),
        ("volume", T.LongType()),
        ("ingest_date", D),
    ),
    ("symbol", "date"),
)
PRICE_VERSIONS = TableSpec(
    "silver",
    "price_versions",
    T.StructType(
        [
            *QUOTE_BARS.schema.fields[:7],
            T.StructField("valid_from", D),
            T.StructField("valid_to", D),
            T.StructField("is_current", T.BooleanType()),
        ]
    ),
    ("symbol", "date", "valid_from"),
)
FX_BARS = TableSpec(
    "silver",
    "fx_bars",
    _schema(
        ("from_currency", S),
        ("to_currency", S),
        ("date", D),
        ("open", RATE),
        ("high", RATE),
        ("low", RATE),
        ("close", RATE),
        ("ingest_date", D),
    ),
    ("from_currency", "to_currency", "date"),
)
POSITIONS = TableSpec(
    "gold",
    "daily_positions",
    _schema(
        ("symbol", S),
        ("date", D),
        ("currency", S),
        ("units", T.DecimalType(30, 10)),
        ("local_cost", T.DecimalType(38, 10)),
        ("base_cost", T.DecimalType(38, 10)),
        ("rate_weight", T.DecimalType(38, 10)),
    ),
    ("symbol", "date"),
)
PURCHASE_QUARANTINE = TableSpec(
    "silver",
    "purchase_quarantine",
    _schema(
        ("entry_id", T.LongType()),
        ("entered_at", T.TimestampType()),
        ("symbol", S),
        ("quantity", S),
        ("purchase_price", S),
        ("purchase_date", S),
        ("cost_of_buy", S),
        ("currency", S),
        ("exchange_rate", S),
        ("broker", S),
        ("reject_reason", S),
    ),
    ("entry_id",),
)
INGEST_HEALTH = TableSpec(
    "bronze",
    "ingest_health",
    _schema(
        ("ingest_date", D),
        ("requests", T.LongType()),
        ("ok", T.LongType()),
        ("rate_limited", T.LongType()),
    ),
    ("ingest_date",),
)

STORED_TABLES = (INSTRUMENTS, LISTINGS, EXCHANGES, PRICES, TRADES, FX_RATES, DAILY_RESULT)

# Declared schemas of the raw input tables, used to check delivered files.
QUOTES_SCHEMA = _schema(
    ("symbol", S),
    ("date", D),
    ("open", MONEY),
    ("high", MONEY),
    ("low", MONEY),
    ("close", MONEY),
    ("volume", T.LongType()),
)
FX_QUOTES_SCHEMA = _schema(
    ("from_currency", S),
    ("to_currency", S),
    ("date", D),
    ("open", RATE),
    ("high", RATE),
    ("low", RATE),
    ("close", RATE),
)
DECLARED_INPUTS: dict[str, T.StructType] = {
    "exchanges": EXCHANGES.schema,
    "instruments": INSTRUMENTS.schema,
    "listings": LISTINGS.schema,
    "quotes": QUOTES_SCHEMA,
    "fx_quotes": FX_QUOTES_SCHEMA,
    "trades": TRADES.schema,
}
