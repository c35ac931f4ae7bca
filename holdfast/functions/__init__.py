"""Column expressions shared by the operators.

Everything here builds a :class:`pyspark.sql.Column` from built-in Spark
functions, so it compiles into whole-stage code and never calls Python per row.
"""

from holdfast.functions.dates import (
    calendar_date_id,
    fact_date_id,
    is_weekend,
    month_steps,
)
from holdfast.functions.keys import hash_key, key_text, split_ticker
from holdfast.functions.labels import percent_label, percent_label_rate
from holdfast.functions.numbers import round_half_even, parse_decimal

__all__ = [
    "calendar_date_id",
    "fact_date_id",
    "hash_key",
    "is_weekend",
    "key_text",
    "month_steps",
    "parse_decimal",
    "percent_label",
    "percent_label_rate",
    "round_half_even",
]
