"""Whitened embeddings from Spark MLlib's distributed block matrices.

The centred rows are indexed into blocks; the transpose times the matrix itself
gives the scatter of the distinct vectors, whose eigenvectors are found locally
(one small square matrix); a second product with the whitening matrix projects
every row.  Equal vectors count once in the fit, so copies do not tilt the axes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiograph.llm.batches import free_name
from regiograph.operators.ordering import number_rows
from regiograph.session import Stager

COMPONENTS = 16
#: Rows of one block: 2 MB at 64 dimensions.
BLOCK_ROWS = 4096
#: Directions with a smaller share of the largest variance have none but rounding errors.
LEAST_SHARE = 1e-12


class Whitening(NamedTuple):
    """What the fit found: ``axes`` has a unit eigenvector in each column."""

    count: int
    sums: list
    axes: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float


def _blocks(rows: DataFrame, height: int, width: int) -> BlockMatrix:
    """A distributed matrix from rows (index, array of doubles); missing rows are zero."""
    index, values = (F.col(c) for c in rows.columns)
    vectors = MLUtils.convertVectorColumnsFromML(rows.select(index.alias("index"), array_to_vector(values).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, height, width).toBlockMatrix(BLOCK_ROWS, max(width, 1))


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """Transpose times matrix.  Each pair of blocks is multiplied in a task of its own
    and only the small products are added up; ``BlockMatrix.multiply`` of the Python
    API lacks this argument and would bring all blocks to one task."""
    turned = matrix.transpose()
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, max(matrix.numRowBlocks, 1))
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _projected(spark: SparkSession, matrix: BlockMatrix, weights: np.ndarray) -> BlockMatrix:
    """The matrix times a small local one of a row for each dimension."""
    rows = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(weights)], "index BIGINT, row ARRAY<DOUBLE>")
    index, values = (F.col(c) for c in rows.columns)
    vectors = MLUtils.convertVectorColumnsFromML(rows.select(index, array_to_vector(values).alias("vector")), "vector")
    return matrix.multiply(IndexedRowMatrix(vectors, *weights.shape).toBlockMatrix(matrix.colsPerBlock, weights.shape[1]))


def _centred(vector: Column, count: int, sums: list) -> Column:
    """``count`` times the distance from the mean: exact for whole numbers."""
    return F.zip_with(vector, F.lit(sums), lambda x, s: F.lit(count) * x - s)


def whiten(rows: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """Add ``whitened``, the row on the strongest axes in units of their deviation.

    ``vector`` is an array of whole numbers (BIGINT) or doubles.  ``deviation`` is
    added too: the sum of squares of count times the distance from the mean, as
    DECIMAL(38,0), exact for whole numbers.  Axes are those of the covariance of
    the distinct vectors (divisor: their count), by falling variance; their signs
    are arbitrary but the same for all rows.  Axes without variance are left out, so
    with fewer than two distinct vectors there are none and ``whitened`` is empty.

    Rows without a vector, or of another length than most (the longest of equally
    common lengths), are left out.  Without any row the second result is None.
    Columns named ``whitened`` or ``deviation`` are replaced."""
    spark = rows.sparkSession
    rows = rows.drop("whitened", "deviation")
    lengths = rows.groupBy(F.size(vector).alias("length")).count().where("length > 0")
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return rows.limit(0).withColumns({"deviation": F.lit(None).cast("decimal(38,0)"), "whitened": F.array().cast("array<double>")}), None
    width, total = usual["length"], usual["count"]
    place = free_name(rows, "place")
    numbered = number_rows(rows.where(F.size(vector) == width), [F.col(key)], place, start=0)

    # Equal vectors count once, under the place of the first of them.
    distinct = Stager(spark, "whitening")(numbered.groupBy(F.col(vector).alias("x")).agg(F.min(place).alias("at")), "distinct")
    count, *sums = distinct.agg(F.count(F.lit(1)), *(F.sum(F.get("x", F.lit(i))) for i in range(width))).first()

    def centred(c: Column) -> Column:
        return F.transform(_centred(c, count, sums), lambda d: d.cast("double") / count)

    fitted = _blocks(distinct.select("at", centred(F.col("x"))), total, width).cache()  # read by both products
    covariance = _scatter(fitted) / count
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, axes = variances[::-1], axes[:, ::-1]
    kept = np.flatnonzero(variances[:components] > LEAST_SHARE * max(variances[0], 0))
    found = Whitening(count, sums, axes[:, kept], variances[kept], float(np.trace(covariance)), 0.0)
    squares = F.aggregate(_centred(F.col(vector), count, sums), F.lit(0).cast("decimal(38,0)"),
                          lambda total, d: (total + (d.cast("decimal(19,0)") * d.cast("decimal(19,0)"))).cast("decimal(38,0)"))
    if not len(kept):
        return numbered.withColumns({"deviation": squares, "whitened": F.array().cast("array<double>")}).drop(place), found

    weights = found.axes / np.sqrt(found.variances)
    spread = _scatter(_projected(spark, fitted, weights)) / count
    found = found._replace(identity_error=float(np.abs(spread - np.eye(len(kept))).max()))
    every = _projected(spark, _blocks(numbered.select(place, centred(F.col(vector))), total, width), weights).toIndexedRowMatrix()
    # The rows as a DataFrame; the ``rows`` of the Python API would pass them through Python.
    flat = callMLlibFunc("getIndexedRows", every._java_matrix_wrapper._java_model)
    projected = flat.select(F.col("index").alias(place), vector_to_array("vector").alias("whitened"))
    return numbered.withColumn("deviation", squares).join(projected, place).drop(place), found


def usable(vector: Column) -> Column:
    """True where a vector is there and all of its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on its 16 strongest axes, one row for each.

    Entries are taken in steps of 1/64, so sums and deviations are exact; a
    deviation beyond the range of BIGINT is NULL."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("bigint") + 1_000_000)
    rows, fit = whiten(table.select("vec_id", steps.alias("x")), "vec_id", "x")
    shares = [float(v / fit.trace) for v in fit.variances] if fit else []
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.count if fit else 0).cast("bigint").alias("n"),
                    F.col("deviation").try_cast("bigint").alias("deviation"), "whitened",
                    F.get(F.lit(shares).cast("array<double>"), F.col("at")).alias("explained"),
                    F.lit(fit.identity_error if fit else 0.0).alias("identity_error")))
