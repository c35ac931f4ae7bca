"""The keyed table store: stored silver and gold tables on Parquet.

A table lives at ``<root>/<layer>/<name>``. Every merge writes its rows to a new
folder, with one partition per batch, and changes no file that is there already.
Reading takes, for each key, the row of the latest batch. A folder counts once it
has its ``_SUCCESS`` mark, so a merge that stops halfway loses nothing, and
merging a batch again changes nothing. Merging is single-writer. Each stored row
carries ``id``, the hex hash of its key.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdfast.functions.keys import hash_key
from holdfast.operators.merge import reduce_batch
from holdfast.operators.timeseries import latest_per_key
from holdfast.schemas import TableSpec
from holdfast.sources.storage import child_names, path_exists, write_text

MARK = "_SUCCESS"


class TableStore:
    """Stored keyed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, hash_algo: str = "md5"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.hash_algo = hash_algo

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.relative_path}"

    def _merges(self, spec: TableSpec) -> list[str]:
        """The folders of all finished merges."""
        folders = [f"{self.path(spec)}/{name}" for name in child_names(self.spark, self.path(spec))]
        return [folder for folder in folders if path_exists(self.spark, f"{folder}/{MARK}")]

    def _batches(self, merges: list[str]) -> list[int]:
        names = [name for folder in merges for name in child_names(self.spark, folder)]
        return [int(name.partition("=")[2]) for name in names if name.startswith("_batch=")]

    def last_batch(self, spec: TableSpec) -> int | None:
        """Number of the table's latest batch."""
        return max(self._batches(self._merges(spec)), default=None)

    def _read(self, spec: TableSpec, merges: list[str]) -> DataFrame:
        own = [T.StructField("id", T.StringType()), *spec.schema.fields, T.StructField("_batch", T.LongType())]
        if not merges:
            return self.spark.createDataFrame([], T.StructType(own))
        reader = self.spark.read.schema(T.StructType(own)).option("basePath", self.path(spec))
        return reader.parquet(*merges)

    def read(self, spec: TableSpec, with_id: bool = True) -> DataFrame:
        """The table's rows (``id`` first, then the declared columns); a table
        that does not exist yet reads as empty with its declared schema.

        ``id`` follows from the key. Without it the same rows are read, but far
        less is moved to find the latest batch of each key.
        """
        merges = self._merges(spec)
        rows = self._read(spec, merges)
        ids = ["id"] if with_id else []
        if len(self._batches(merges)) > 1:
            rows = latest_per_key(rows, [*ids, *spec.keys], "_batch", [*spec.columns, "_batch"])
        return rows.select(*ids, *spec.columns)

    def merge(
        self,
        rows: DataFrame,
        spec: TableSpec,
        order_by: str | Sequence[str] | None = None,
        unique_keys: bool = False,
        batch: Column | None = None,
    ) -> None:
        """Upsert ``rows`` into the table: rows with a stored key are replaced
        whole, new keys are inserted, nothing is deleted.

        Without ``batch`` the rows are one batch, later than all before it.
        ``batch`` numbers the rows' batches instead, so that many of them are
        merged by one job, in any order; a table is merged either way, not both.
        Keys repeated within a batch need ``order_by`` (the greatest value wins)
        and raise otherwise; ``unique_keys`` skips that check for batches that
        hold one row per key by construction.
        """
        merges = self._merges(spec)
        number = F.lit(len(merges) + 1) if batch is None else batch
        orders = [order_by] if isinstance(order_by, str) else list(order_by or ())
        present = set(rows.columns)
        typed = rows.select(
            *[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in spec.schema],
            *[name for name in orders if name not in spec.columns],
            number.cast("long").alias("_batch"),
        )
        keys = [*spec.keys, "_batch"]
        if orders:
            typed = reduce_batch(typed, keys, orders)
        folder = f"{self.path(spec)}/_merge={uuid.uuid4().hex[:12]}"
        written = typed.select(hash_key(typed, spec.keys, self.hash_algo).alias("id"), *spec.columns, "_batch")
        unmarked = written.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        unmarked.partitionBy("_batch").parquet(folder)
        if not (orders or unique_keys) and self._batches([folder]):
            reduce_batch(self._read(spec, [folder]), keys, None)
        write_text(self.spark, f"{folder}/{MARK}", "")
