"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_bounded(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    broadcast_max_rows: int,
    broadcast: bool | None = None,
) -> DataFrame:
    """Join ``right`` into ``left``, broadcasting ``right`` only when it is
    proven small.

    The right side is counted first (one small job); it is broadcast when it
    holds at most ``broadcast_max_rows`` rows and joined by a shuffle join
    otherwise. Use it for dimension-like inputs whose size is bounded by a
    domain (currencies x days, exchanges, instruments) rather than by the
    fact data. A caller that has already checked the size passes
    ``broadcast`` to skip the count.
    """
    if broadcast is None:
        broadcast = right.count() <= broadcast_max_rows
    if broadcast:
        right = F.broadcast(right)
    return left.join(right, list(on), how)
