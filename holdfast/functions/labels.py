"""Percent labels for growth rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rounded_percent(rate: Column) -> Column:
    # Round half away from zero to two decimals; adding 0.0 turns -0.0 into 0.0
    # so a rate that rounds to zero is never labelled "-0.00%".
    return F.round(rate.cast("double") * 100, 2) + F.lit(0.0)


def percent_label(rate: Column | str) -> Column:
    """Format a rate as a two-decimal percent label: 0.118427 gives ``11.84%``."""
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.when(r.isNotNull(), F.format_string("%.2f%%", _rounded_percent(r)))


def percent_label_rate(rate: Column | str) -> Column:
    """The rate a label shows, parsed back: 0.118427 gives 0.1184.

    Reports that reuse a formatted growth rate in a forecast work with this
    four-place value rather than the full-precision rate.
    """
    r = F.col(rate) if isinstance(rate, str) else rate
    return _rounded_percent(r) / 100
