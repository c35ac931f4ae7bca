"""Whitening of embeddings: project vectors on their principal components and
scale each component to variance 1.

The centred vectors become the rows of a distributed block matrix. Its transpose
times itself gives the scatter matrix, small enough for the driver to decompose;
a second block product projects every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from holdfast.llm.steps import Steps

#: Numbers in a block of the matrix (8 MB).
BLOCK_CELLS = 1 << 20
#: Blocks of one partial product.
BLOCKS_AT_ONCE = 16
INDEX = "_row"
#: Components whose variance is a smaller share of the greatest are rounding errors.
LEAST_VARIANCE = 1e-12


@dataclass
class Whitened:
    """``rows`` has the columns of the vectors but for ``vector``, and ``whitened`` (one
    value per component, by falling variance). ``explained`` is each component's share of the variance and ``identity_error`` the
    largest difference between the covariance of the whitened vectors and the identity."""

    rows: DataFrame
    explained: list[float]
    identity_error: float


def complete_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``vector`` is neither null nor empty and has finite entries only."""
    found = vectors.where(F.size("vector") > 0)
    if has_whole_numbers(vectors):
        return found.where(F.forall("vector", lambda x: x.isNotNull()))
    # NaN is greater than infinity.
    return found.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def has_whole_numbers(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)


def dimension_sums(vectors: DataFrame) -> tuple[int, list]:
    """The number of vectors and their sums per dimension, exact for whole numbers;
    all have the same length."""
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    count, *sums = vectors.agg(F.count("*"), *[F.sum(F.col("vector")[i]) for i in range(size)]).first()
    return count, sums


def number_rows(rows: DataFrame, steps: Steps) -> DataFrame:
    """``rows`` with their number from 0 on, without gaps and in no special order."""
    place = F.monotonically_increasing_id()
    written = steps.keep("vectors", rows.select("*", F.shiftright(place, 33).alias("_part"), place.alias("_place")))
    # One row per part file.
    parts = written.groupBy("_part").agg(F.count("*").alias("size"), F.min("_place").alias("first"))
    before = F.sum("size").over(Window.orderBy("_part")) - F.col("size")
    offsets = parts.select("_part", (before - F.col("first")).alias("_offset"))
    number = (F.col("_place") + F.col("_offset")).alias(INDEX)
    return written.join(F.broadcast(offsets), "_part").select(*rows.columns, number)


def block_product(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """``left`` times ``right``, the sums over their common side taken in ``splits`` parts."""
    java = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(java, left.rowsPerBlock, right.colsPerBlock)


def whiten(vectors: DataFrame, components: int = 32) -> Whitened:
    """Whiten ``vectors`` (vector: an array of numbers, and any other columns).

    All complete vectors take part in the fit and in the result. Rows with a null
    or empty vector, one with null or infinite entries or one that is shorter than the
    longest are left out. Repeated rows count each time, whatever their ids. Directions in which the vectors do not differ give no
    component, so one vector, or equal ones, are whitened to nothing. An empty table
    gives an empty one.
    """
    spark = vectors.sparkSession
    found = complete_vectors(vectors)
    size = found.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = number_rows(found.where(F.size("vector") == size), Steps(spark, "whitening"))
    others = [name for name in vectors.columns if name != "vector"]
    count, sums = dimension_sums(rows)
    nothing = rows.select(*others, F.array().cast("array<double>").alias("whitened"))
    if count < 2:
        return Whitened(nothing, [], 0.0)

    # Whole numbers stay whole when centred on whole numbers, which keeps their sums
    # exact and lets them compress well; the small rest of the mean is set right below.
    whole = has_whole_numbers(vectors)
    centre = [round(total / count) if whole else total / count for total in sums]
    rest = np.array([(total - count * own) / count for total, own in zip(sums, centre)])
    centred = F.zip_with("vector", F.lit(centre), lambda x, c: x - c)
    indexed = rows.select(INDEX, array_to_vector(centred).alias("vector"))
    height = max(1, BLOCK_CELLS // size)
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), count, size).toBlockMatrix(height, size)
    splits = -(-count // (height * BLOCKS_AT_ONCE))
    scatter = block_product(matrix.transpose(), matrix, splits).toLocalMatrix().toArray()

    variances, directions = np.linalg.eigh(scatter / count - np.outer(rest, rest))
    variances, directions = variances[::-1], directions[:, ::-1]
    kept = min(components, int(np.sum(variances > LEAST_VARIANCE * variances[0]))) if variances[0] > 0 else 0
    if not kept:
        return Whitened(nothing, [], 0.0)
    scaled = directions[:, :kept] / np.sqrt(variances[:kept])
    block = ((0, 0), DenseMatrix(size, kept, scaled.ravel(order="F")))
    whitening = BlockMatrix(spark.sparkContext.parallelize([block], 1), size, kept, size, kept)
    projected = matrix.multiply(whitening).toIndexedRowMatrix()

    covariance = projected.toRowMatrix().computeCovariance().toArray() * (count - 1) / count
    values = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    shift = F.lit((rest @ scaled).tolist())
    whitened = F.zip_with(vector_to_array("vector"), shift, lambda value, own: value - own)
    values = values.select(F.col("index").alias(INDEX), whitened.alias("whitened"))
    return Whitened(
        rows.select(*others, INDEX).join(values, INDEX).drop(INDEX),
        (variances[:kept] / variances.sum()).tolist(),
        float(np.abs(covariance - np.eye(kept)).max()),
    )
