"""Keyed upsert of a batch into existing rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.timeseries import latest_per_key


class RepeatedKeyError(ValueError):
    """A batch holds two rows with one key and no ordering column to choose."""


def reduce_batch(batch: DataFrame, keys: Sequence[str], order_by: str | Sequence[str] | None) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` value(s).

    Without ``order_by`` a repeated key raises :class:`RepeatedKeyError`
    (checked with one aggregate job over the batch).
    """
    if order_by:
        orders = [order_by] if isinstance(order_by, str) else list(order_by)
        rest = [c for c in batch.columns if c not in keys and c not in orders]
        winner = F.max(F.struct(*orders, *rest)).alias("_w")
        return batch.groupBy(*keys).agg(winner).select(
            *keys, *[F.col(f"_w.{c}").alias(c) for c in (*orders, *rest)]
        ).select(*batch.columns)
    repeated = batch.groupBy(*keys).count().where(F.col("count") > 1)
    if not repeated.isEmpty():
        example = repeated.first()
        raise RepeatedKeyError(f"batch repeats key {example.asDict()}; give an ordering column")
    return batch


def upsert(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: str | Sequence[str] | None = None,
    batch_is_reduced: bool = False,
) -> DataFrame:
    """Replace existing rows whose key is in the batch, whole, and insert the
    rest; nothing is deleted. Keys compare null-safe. ``batch_is_reduced``
    states that the batch already holds one row per key.

    Both sides are shuffled on the key once (sort-merge anti join); the batch
    is not assumed small.
    """
    keys = list(keys)
    batch = batch.select(*existing.columns)
    if not batch_is_reduced:
        batch = reduce_batch(batch, keys, order_by)
    batch_keys = batch.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    condition = reduce(
        lambda a, b: a & b, [existing[k].eqNullSafe(batch_keys[f"_k_{k}"]) for k in keys]
    )
    kept = existing.join(batch_keys, condition, "left_anti")
    return kept.unionByName(batch)
