"""Whitened embeddings: principal components with unit variance.

The centred vectors are rows of a distributed block matrix.  Its transpose times itself
is the scatter matrix, which is as small as a vector is long and is decomposed on Spark's
driver; a second product projects all rows on the components, each divided by its standard
deviation.  The covariance of the result is measured, not assumed.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRow, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ordering import numbered
from .storage import write_once

COMPONENTS = 32
ROWS_PER_BLOCK = 1024
#: Row blocks whose products one task adds up.
BLOCKS_PER_TASK = 64
#: Entries become whole numbers ``floor(SCALE * entry) + OFFSET``, so that their sums are exact.
SCALE, OFFSET = 64, 1_000_000
#: Greater scaled entries, of either sign, count as this.
LARGEST = 1e12
#: Components with less than this share of the variance are rounding errors of constant vectors.
LEAST_SHARE = 1e-12


def usable(vectors: DataFrame, embedding: str) -> DataFrame:
    """Rows whose vector has only finite entries, and the most frequent length (of several, the longest)."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(embedding).isNotNull() & (F.size(embedding) > 0) & finite)
    lengths = rows.groupBy(F.size(embedding).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(embedding) == (lengths["length"] if lengths else 0))


def _cross_product(rows: BlockMatrix) -> np.ndarray:
    """The transpose of ``rows`` times ``rows``."""
    splits = 1 + rows.numRowBlocks // BLOCKS_PER_TASK
    # BlockMatrix.multiply would add up all row blocks in one task; only the Java method takes the number of splits
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def _block_matrix(rows: DataFrame, width: int) -> BlockMatrix:
    """Blocks from ``position`` (from 1) and the array ``centred``."""
    indexed = rows.select((F.col("position") - 1).alias("index"), array_to_vector("centred").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), 0, width).toBlockMatrix(ROWS_PER_BLOCK, width)


def whiten(vectors: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Per vector and component (1 for the largest variance): ``vec_id``, ``component``, ``n`` vectors,
    ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``deviation`` is the exact sum of ``(n * x - sum of x) ** 2`` over a vector's whole numbers ``x`` (NULL beyond 63
    bits), ``explained`` the component's share of the variance, and ``identity_error`` how far the covariance of
    all whitened rows is from the identity at most.  Vectors that are NULL, empty, or hold NULL or non-finite
    entries are left out, as are those of another than the usual length.  Components without variance do not
    exist, so equal vectors alone give no rows.  Repeated rows count and return once each.
    """
    spark = vectors.sparkSession
    whole = F.transform(embedding, lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), SCALE * c.cast("double")))) + OFFSET)
    rows = numbered(usable(vectors, embedding).select(F.col(vec_id).alias("id"), whole.alias("x")), F.col("id"), F.col("x"), name="whole-vectors")
    rows = write_once(rows, "numbered-vectors")
    sums = [r.total for r in rows.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).orderBy("pos").collect()]  # one number per dimension
    result = f"`{vec_id}` {dict(rows.dtypes)['id']}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not sums:
        return spark.createDataFrame([], result)
    n, width = rows.count(), len(sums)

    means = F.array(*(F.lit(int(s) / n) for s in sums))
    exact = F.array(*(F.lit(s).cast("decimal(38,0)") for s in sums))
    away = F.zip_with("x", exact, lambda x, s: (x.cast("decimal(19,0)") * F.lit(n).cast("decimal(18,0)") - s).cast("decimal(38,0)"))
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    centred = _block_matrix(rows.withColumn("centred", F.zip_with("x", means, lambda x, m: x - m)), width)

    values, directions = np.linalg.eigh(_cross_product(centred) / n)
    order = [i for i in np.argsort(-values)[:components] if values[i] > LEAST_SHARE * values.sum()]
    if not order:
        return spark.createDataFrame([], result)
    scaled = directions[:, order] / np.sqrt(values[order])
    column = spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, len(order), scaled.ravel(order="F")))], 1)
    white = centred.multiply(BlockMatrix(column, width, len(order), width, len(order)))
    error = float(np.abs(_cross_product(white) / n - np.eye(len(order))).max())

    def plain(row: IndexedRow) -> tuple[int, list[float]]:
        return row.index + 1, row.vector.toArray().tolist()

    projected = spark.createDataFrame(white.toIndexedRowMatrix().rows.map(plain), "position long, white array<double>")
    shares = F.array(*(F.lit(float(v)) for v in values[order] / values.sum()))
    found = rows.withColumn("deviation", deviation).join(projected, "position")
    return found.select(F.col("id").alias(vec_id), "deviation", F.posexplode("white").alias("at", "whitened")).select(
        vec_id, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored embeddings on their 32 strongest components."""
    return whiten(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
