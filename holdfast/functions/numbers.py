"""Decimal parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or scientific decimal number, optionally signed.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(text: Column | str, precision: int = 38, scale: int = 20) -> Column:
    """Decimal value of text with surrounding blanks trimmed; null when it is
    not a number (decimal commas, empty text, words). A number that does not
    fit the type raises."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast(f"decimal({precision},{scale})"))


def round_half_even(value: Column, precision: int, scale: int) -> Column:
    """Round half-to-even to ``scale`` places and type as decimal(precision, scale).

    A plain cast would round half-up; banker's rounding keeps
    1.00000000005 at 1.0000000000 and takes 1.00000000015 to 1.0000000002.
    """
    return F.bround(value, scale).cast(f"decimal({precision},{scale})")


def times_rate(amount: Column, rate: Column, result: str) -> Column:
    """``amount`` x ``rate`` as decimal type ``result``.

    Rates below 10,000 keep all 19 decimals in one product. Larger ones are
    split into a whole and a fractional part, whose products fit each.
    """
    exact = amount * rate.cast("decimal(23,19)")
    whole = F.floor(rate).cast("decimal(12,0)")
    parts = (amount * whole).cast(result) + (amount * (rate - whole).cast("decimal(20,19)")).cast(result)
    return F.when(F.abs(rate) < 10_000, exact.cast(result)).otherwise(parts.cast(result))
