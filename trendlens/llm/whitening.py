"""Whitening of embeddings: rotated and scaled so that components are uncorrelated and of equal spread.

The centred vectors form a matrix that Spark MLlib holds in distributed blocks.
Its transpose times itself is the scatter matrix, which is as small as the vectors
are long; its eigenvectors are found on the driver, and the blocks times the
whitening matrix are the result.  Components are whole numbers (fixed point), so
that sums and distances are exact and no offset common to all vectors costs precision.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.llm.written import written

#: Numbers in a block of the matrix: 1 MB.
BLOCK_CELLS = 1 << 17
#: Blocks that one task multiplies.
TASK_BLOCKS = 8
#: Directions with a smaller part of the largest variance than this hold rounding errors only.
NO_SPREAD = 1e-12
#: Larger components are no use in fixed point.
MOST = float(1 << 50)


def fixed_point(vectors: DataFrame, steps: int = 1 << 20) -> DataFrame:
    """``vec_id, embedding``: each component in ``steps`` of a unit, rounded to a whole number.

    Components that are null, non-finite or huge become null.
    """

    def whole(c):
        scaled = c.cast("double") * steps
        return F.when(F.abs(scaled) < MOST, F.round(scaled).cast("bigint"))

    return vectors.select("vec_id", F.transform("embedding", whole).alias("embedding"))


def _blocks(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """``rows`` (``index``, and ``values`` as array of doubles) as blocks that hold whole rows."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("values").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(max(1, BLOCK_CELLS // width), width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix.

    All blocks add to one small result.  Left to itself, the product would take them
    to one task; the number of splits, which only the JVM's method has, spreads them.
    """
    turned = matrix.transpose()
    splits = max(1, -(-int(matrix.numRows()) // (matrix.rowsPerBlock * TASK_BLOCKS)))
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _numbered(rows: DataFrame) -> DataFrame:
    """Written rows, whose ``place`` holds task and row, with an ``index`` from 0 without gaps."""
    task = F.shiftright("place", 33)
    counts = rows.groupBy(task.alias("task")).agg(F.count("*").alias("_rows"), F.min("place").alias("_least"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each task that wrote vectors, which is little for the driver.
    first = F.broadcast(counts.select("task", (before - F.col("_least")).alias("_shift")))
    return rows.withColumn("task", task).join(first, "task").withColumn("index", F.col("place") + F.col("_shift")).drop("task", "_shift")


def _deviation(n: int, sums: Column) -> Column:
    apart = F.transform("embedding", lambda x, k: (n * x - sums[k]).cast("decimal(19,0)"))
    return F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """``vectors`` (``vec_id``, ``embedding`` as array of bigint) by whitened components, up to ``most``.

    Returns a row for each vector and component: ``vec_id, component`` (from 1, by
    falling variance), ``n`` (vectors), ``deviation`` (decimal, exact: the squared distance
    of n times the vector from the sum of all), ``whitened``, ``explained`` (the component's part
    of all variance) and ``identity_error`` (how far the covariance of the result is from
    the identity, at most).  Components without spread are left out, so a single vector,
    or equal ones, give no rows.  Null, empty or partly null vectors are left out,
    and those of another length than most (of equally many: the longer).
    Repeated rows count, and are returned, as often as they come.
    """
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda c: c.isNotNull())
    rows = vectors.where(usable).select("vec_id", "embedding")
    lengths = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    n, width = (lengths["count"], lengths["width"]) if lengths else (0, 1)
    placed = written(rows.where(F.size("embedding") == width).withColumn("place", F.monotonically_increasing_id()), "vectors")
    each = placed.select(F.posexplode("embedding").alias("k", "x")).groupBy("k").agg(F.sum("x").alias("s"))
    sums = F.array(*[F.lit(r.s).cast("bigint") for r in each.orderBy("k").collect()]).cast("array<bigint>")

    placed = _numbered(placed)
    centred = placed.select("index", F.transform("embedding", lambda x, k: (n * x - sums[k]) / float(max(n, 1))).alias("values"))
    values, basis, trace = np.zeros(0), np.zeros((width, 0)), 1.0
    if n > 1:
        matrix = _blocks(centred, n, width).persist(StorageLevel.MEMORY_AND_DISK)
        values, basis = np.linalg.eigh(_scatter(matrix) / n)
        trace = float(values.sum())
        kept = [k for k in np.argsort(-values, kind="stable")[:most] if values[k] > max(NO_SPREAD * values.max(), 0)]
        values, basis = values[kept], basis[:, kept]
    if not len(values):
        kinds = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], kinds).withColumn("vec_id", F.col("vec_id").cast(vectors.schema["vec_id"].dataType))

    turn = Matrices.dense(width, len(values), (basis / np.sqrt(values)).ravel(order="F"))
    turn = BlockMatrix(vectors.sparkSession.sparkContext.parallelize([((0, 0), turn)], 1), width, len(values))
    product = matrix.multiply(turn)
    projected = callMLlibFunc("getIndexedRows", product.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = written(projected.select("index", vector_to_array("vector").alias("values")), "whitened")
    matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)
    error = float(np.abs(_scatter(_blocks(projected, n, len(values))) / n - np.eye(len(values))).max())

    explained = F.array(*[F.lit(float(v / trace)) for v in values])
    measured = placed.select("vec_id", "index", _deviation(n, sums).alias("deviation")).join(projected, "index")
    return measured.select("vec_id", "deviation", F.posexplode("values").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        explained[F.col("k")].alias("explained"), F.lit(error).alias("identity_error"),
    )
