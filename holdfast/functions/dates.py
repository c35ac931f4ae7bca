"""Date expressions: integer date keys, month steps and weekend tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fact_date_id(date: Column | str) -> Column:
    """Date key of the daily fact table: year, then day, then month.

    2024-01-09 gives 20240901. The key is unique per date but does not sort
    by time; join and sort on the date itself.
    """
    d = _col(date)
    return (F.year(d) * 10000 + F.dayofmonth(d) * 100 + F.month(d)).cast("int")


def calendar_date_id(date: Column | str) -> Column:
    """Date key of the calendar table: year, month, day (2024-01-09 gives 20240109)."""
    d = _col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_steps(start: Column | str, end: Column | str) -> Column:
    """Number of month boundaries between two dates: 12 * years + months.

    31 January to 1 February counts as one month, unlike ``months_between``.
    """
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def is_weekend(date: Column | str) -> Column:
    """True on Saturday and Sunday (``dayofweek`` is 1 for Sunday, 7 for Saturday)."""
    return F.dayofweek(_col(date)).isin(1, 7)
