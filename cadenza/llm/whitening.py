"""Whitened embeddings: centred, turned to their main directions and scaled to equal spread."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import hash_pair
from cadenza.session import checkpointed, new_run_id, work_path

#: Entries are rounded down to multiples of 1 / SCALE, so that equal vectors and sums are exact.
SCALE, COMPONENTS = 256, 4
#: Most bytes of a matrix block, most columns in one, and rows that one task multiplies for the scatter matrix.
BLOCK_BYTES, BLOCK_COLUMNS, TASK_ROWS = 1 << 22, 1024, 1 << 16
#: Directions with less than this part of the greatest spread have none but rounding errors.
NO_SPREAD = 1e-12


def _whole_vectors(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """`vectors` with x: the entries times `scale`, rounded down.  Only vectors of the commonest length without gaps stay."""
    entries = F.col(vector_col).cast("array<double>")
    number = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    whole = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & F.forall(entries, number))
    lengths = whole.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    return whole.where(F.size(vector_col) == length).withColumn("x", F.transform(entries, lambda c: F.floor(c * scale)))


@dataclass
class Fit:
    """What the distinct vectors tell: how many there are, the sum of each dimension and the whitening matrix."""

    n: int
    sums: np.ndarray
    spread: np.ndarray
    total_spread: float
    matrix: np.ndarray


def _sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors x and the exact sum of each dimension."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            if len(batch):
                n, sums = n + len(batch), sums + batch.column(0).flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64()), "sums": pa.array([sums.tolist()], pa.list_(pa.int64()))})

    each = rows.select("x").mapInArrow(of_task, "n long, sums array<long>")
    found = each.select("n", F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).orderBy("at").collect()
    return (found[0]["n"] if found else 0), np.array([r["sum"] for r in found], np.int64)


def _product(left: BlockMatrix, right: BlockMatrix, parts: int) -> np.ndarray:
    """left x right as a local array; the rows that both sum over are dealt to `parts` tasks.

    Spark's Python method lacks that number, and gives a small product one task whatever its rows.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock).toLocalMatrix().toArray()


def _blocks(rows: DataFrame, mean: np.ndarray, block_rows: int) -> BlockMatrix:
    """The centred vectors x, each in the row that `index` names.  Rows that have no vector are zero."""
    centred = F.zip_with("x", F.lit(mean.tolist()), lambda x, m: x - m)
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(indexed).toBlockMatrix(block_rows, min(BLOCK_COLUMNS, len(mean)))


def _directions(scatter: np.ndarray, n: int, components: int) -> tuple[np.ndarray, float, np.ndarray]:
    """(spread, total spread, whitening matrix) for the directions of greatest spread."""
    covariance = scatter / n
    spread, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    spread, vectors = spread[::-1][:components], vectors[:, ::-1][:, :components]
    real = spread > NO_SPREAD * max(spread[0], 0)
    return spread[real], float(np.trace(covariance)), vectors[:, real] / np.sqrt(spread[real])


def _projected(centred: BlockMatrix, matrix: np.ndarray, spark: SparkSession) -> DataFrame:
    """(index, whitened) for every row of `centred`."""
    step, width = centred.colsPerBlock, matrix.shape[1]
    parts = [((k // step, 0), Matrices.dense(len(m := matrix[k : k + step]), width, m.T.ravel().tolist())) for k in range(0, len(matrix), step)]
    whitening = BlockMatrix(spark.sparkContext.parallelize(parts, 1), step, width)
    size = centred.rowsPerBlock
    rows = centred.multiply(whitening).blocks.flatMap(lambda b: ((b[0][0] * size + k, row) for k, row in enumerate(b[1].toArray().tolist())))
    return spark.createDataFrame(rows, "index long, whitened array<double>")


def _distinct(points: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Each vector x once, with its place `index` in a matrix, and the number of rows in a block of that matrix.

    The vectors are stored before they are numbered, so that a task that runs again numbers them alike.
    Every stored part begins a block of its own.
    """
    spark = points.sparkSession
    points.select("x").distinct().select("x", hash_pair(F.col("x")).alias("key"), F.monotonically_increasing_id().alias("at")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    longest, width = rows.agg(F.max(place) + 1, F.max(F.size("x"))).first()
    block_rows = max(1, min(longest or 1, BLOCK_BYTES // (8 * (width or 1))))
    blocks = -(-(longest or 1) // block_rows)
    return rows.select("x", "key", (part * blocks * block_rows + place).alias("index")), block_rows


def _identity_error(whitened: DataFrame, width: int) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    found = whitened.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def _deviation(fit_n: int, sums: np.ndarray) -> Column:
    """The sum over all dimensions of (n * x - sum)^2, exact: n^2 x.x - 2n x.sum + sum.sum."""
    dot = lambda other: F.aggregate(F.zip_with("x", other, lambda a, b: a * b), F.lit(0).cast("long"), lambda a, b: a + b).cast("decimal(19,0)")
    squares = sum(int(s) ** 2 for s in sums)
    return (F.lit(Decimal(fit_n**2)) * dot(F.col("x")) - F.lit(Decimal(2 * fit_n)) * dot(F.lit(sums.tolist())) + F.lit(Decimal(squares))).cast("decimal(38,0)")


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) for every usable row of `vectors`.

    whitened holds the vector's place along the `components` directions of greatest spread, centred
    and in units of that spread; explained is each direction's part of the total spread.  Both are
    measured over the n distinct vectors, each counted once, so copies don't pull the directions.
    deviation is n^2 times the squared distance from the mean, exact, in steps of 1 / `scale`.
    identity_error tells how far the covariance of the result is from the identity.

    Vectors that are null or empty, hold a null, NaN or infinite entry, or have another length than
    most (of equally many, the longest) are left out.  Repeated rows and ids stay.  Directions without
    any spread are left out, so vectors that are all alike give empty lists.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    points = _whole_vectors(vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")), "vector", scale)
    distinct, block_rows = _distinct(points, work_path(spark, "whitening", new_run_id()))
    n, sums = _sums(distinct)
    if not n:
        return spark.createDataFrame([], "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double")
    centred = _blocks(distinct, sums / n, block_rows)
    scatter = _product(centred.transpose(), centred, -(-n // TASK_ROWS))
    spread, total, matrix = _directions(scatter, n, components)
    if len(spread):
        places = distinct.select("index", "key").join(_projected(centred, matrix, spark), "index").select("key", "whitened")
        places = checkpointed(places)
        error = _identity_error(places, len(spread))
    else:
        places, error = distinct.select("key", F.array().cast("array<double>").alias("whitened")), 0.0
    return (
        points.select("vec_id", hash_pair(F.col("x")).alias("key"), _deviation(n, sums).alias("deviation")).join(places, "key")
        .select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.lit((spread / total).tolist() if len(spread) else []).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
    )


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for every embedding and main direction."""
    rows = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return rows.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"), F.get("explained", F.col("at")).alias("explained"), "identity_error",
    )
