"""Whitening of embeddings: uncorrelated components of unit variance, with distributed block matrices.

Centred vectors become a matrix of row blocks. The product of its transpose with itself, summed over
blocks, is the scatter matrix, as wide as a vector is long; its eigenvectors are found locally. The
blocks times the whitening matrix are the whitened vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.llm.common import written

#: monotonically_increasing_id puts the partition above this bit and counts rows below it.
ROW_BITS = 33
#: Eigenvalues below this share of the largest are rounding errors, not variance.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What the fit found. ``sums`` are those of each dimension over the ``n`` vectors, ``variances``
    the eigenvalues of the kept components in falling order, ``total`` the variance of all dimensions
    together, and ``identity_error`` the largest deviation of the whitened covariance from the identity."""

    n: int
    sums: list[int]
    variances: list[float]
    total: float
    identity_error: float


def _numbered(vectors: DataFrame) -> DataFrame:
    """``vectors`` with a column ``index`` that counts rows from 0 without gaps."""
    rows = written(vectors.withColumn("place", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("place", ROW_BITS)
    counts = sorted(map(tuple, rows.groupBy(part).count().collect()))  # one row for each written partition
    starts = np.cumsum([0, *[n for _, n in counts]]).tolist()
    offsets = rows.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(counts, starts)], "part long, offset long")
    index = F.col("offset") + F.col("place") % F.lit(1 << ROW_BITS)
    return rows.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn("index", index).drop("part", "offset", "place")


def _blocks(rows: DataFrame, n: int, width: int, block_rows: int) -> BlockMatrix:
    """Row blocks of a table (index, vector as array of double)."""
    table = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("vector").alias("vector")), "vector")
    return IndexedRowMatrix(table, n, width).toBlockMatrix(block_rows, width)


def _scatter(spark: SparkSession, blocks: BlockMatrix) -> np.ndarray:
    """Transpose times matrix. The products of blocks are summed in many tasks; without a number of
    splits, which the Python method doesn't take, one task would get all blocks of a narrow matrix."""
    splits, width = min(blocks.numRowBlocks, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))), blocks.colsPerBlock
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 8, block_rows: int = 4096) -> tuple[DataFrame, Whitening]:
    """``vectors`` (id, vector: array of long) with ``whitened``, an array of up to ``components`` values.

    Vectors that are null, empty or hold a null take no part, nor do those of another length than the
    commonest (of several, the longest). Repeated rows count as often as they occur. Components
    without variance are left out, so equal vectors only give empty arrays. Without any vector the
    result is empty.
    """
    usable = vectors.where(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0)).select("id", "vector")
    sizes = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if sizes is None:
        return usable.withColumn("whitened", F.array().cast("array<double>")), Whitening(0, [], [], 0.0, 0.0)
    (width, n), spark = sizes, vectors.sparkSession
    rows = _numbered(usable.where(F.size("vector") == width))
    totals = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect()
    sums = [s for _, s in sorted(map(tuple, totals))]
    means = F.array(*[F.lit(s / n) for s in sums])
    blocks = _blocks(rows.select("index", F.zip_with("vector", means, lambda x, m: x - m).alias("vector")), n, width, block_rows)
    values, axes = np.linalg.eigh(_scatter(spark, blocks) / n)
    kept = [i for i in range(width - 1, -1, -1) if values[i] > max(NO_VARIANCE * values[-1], 0)][:components]
    if not kept:
        return rows.select("id", "vector", F.array().cast("array<double>").alias("whitened")), Whitening(n, sums, [], 0.0, 0.0)
    matrix = axes[:, kept] / np.sqrt(values[kept])
    local = spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, len(kept), matrix.ravel(order="F").tolist()))], 1)
    product = blocks.multiply(BlockMatrix(local, width, len(kept)))
    table = callMLlibFunc("getIndexedRows", product.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    whitened = written(table.select("index", vector_to_array("vector").alias("vector")), "whitened")
    error = np.abs(_scatter(spark, _blocks(whitened, n, len(kept), block_rows)) / n - np.eye(len(kept))).max()
    result = rows.join(whitened.withColumnRenamed("vector", "whitened"), "index").select("id", "vector", "whitened")
    return result, Whitening(n, sums, values[kept].tolist(), float(values.sum()), float(error))
