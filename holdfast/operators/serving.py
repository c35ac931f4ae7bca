"""Reporting views of stored tables and schema checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def serving_view(table: DataFrame) -> DataFrame:
    """The table with decimals as doubles and ints as 64-bit; names, order,
    dates and strings unchanged."""
    cols = []
    for field in table.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DecimalType):
            c = c.cast("double")
        elif isinstance(field.dataType, (T.IntegerType, T.ShortType, T.ByteType)):
            c = c.cast("bigint")
        cols.append(c.alias(field.name))
    return table.select(*cols)


def publish_serving_views(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Register a serving view per stored table under the table's name."""
    views = {}
    for name, table in tables.items():
        view = serving_view(table)
        view.createOrReplaceTempView(name)
        views[name] = view
    return views


def schema_differences(
    spark: SparkSession, declared: dict[str, T.StructType], actual: dict[str, T.StructType]
) -> DataFrame:
    """One row per (table, column) in either schema: declared and actual type
    and ``ok``, ``missing``, ``extra`` or ``type_mismatch``; order is ignored.

    Schemas are metadata of a handful of tables, so the comparison is built
    from them directly.
    """
    rows = []
    for table in sorted(set(declared) | set(actual)):
        want = {f.name: f.dataType.simpleString() for f in declared.get(table, T.StructType()).fields}
        have = {f.name: f.dataType.simpleString() for f in actual.get(table, T.StructType()).fields}
        for column in sorted(set(want) | set(have)):
            w, h = want.get(column), have.get(column)
            if w is None:
                status = "extra"
            elif h is None:
                status = "missing"
            elif w != h:
                status = "type_mismatch"
            else:
                status = "ok"
            rows.append((table, column, w, h, status))
    schema = "table_name string, column_name string, declared_type string, actual_type string, status string"
    return spark.createDataFrame(rows, schema)
