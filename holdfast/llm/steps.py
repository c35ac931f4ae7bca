"""Written intermediate tables.

Operators that read a costly result more than once write it as Parquet under
the shared folder of the session. Losing an executor then costs a reread, not
a recomputation, and plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.sources.storage import remove_own_folder, run_folder


class Steps:
    """The tables of one run of an operator, each in a folder of its own."""

    def __init__(self, spark, operator: str):
        self.spark = spark
        self.root = run_folder(spark, operator)
        self.count = 0
        self.written: dict[str, str] = {}

    def keep(self, name: str, rows: DataFrame, compression: str = "zstd") -> DataFrame:
        """Write ``rows`` and return the written table."""
        self.count += 1
        path = f"{self.root}/{self.count}-{name}"
        rows.write.option("compression", compression).parquet(path)
        self.written[name] = path
        return self.spark.read.schema(rows.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that ``keep`` wrote and that nothing will read again."""
        remove_own_folder(self.spark, self.written[name])
