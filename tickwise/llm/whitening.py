"""Whitening of embedding vectors with distributed block matrices.

Whitened vectors have uncorrelated components of variance one, so distances
between them aren't ruled by the few directions in which all vectors vary. The
rows are indexed into blocks of a MLlib ``BlockMatrix``, centred on the exact
means. The matrix times itself transposed is the scatter, whose eigenvectors are
found on the driver: it has a row and a column for each dimension, however many
vectors there are. A second product projects all rows.

Components count as floor(64 * x). A constant added to all of them would cancel
in the centring. Vectors that are null, or hold null or non-finite components, take
no part; where lengths differ, missing components count as zero. Rows that
repeat a vec_id, or have none, are rows like any other. Components along which nothing
varies can't be scaled to variance one: their coordinates are null. An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import read_table, stored
from tickwise.llm.vectors import blocks, finite_rows

SCALE = 64
COMPONENTS = 32
#: Rows of a matrix block. Blocks with fewer vectors end in rows of zeros, which add nothing to a scatter.
ROWS = 1024
#: Largest value of a 64-bit column; squared deviations stop there.
MOST = 2 ** 63 - 1

_BLOCKS = "part int, place long, ids array<long>, width int, numbers binary, sums array<long>"
_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def _block_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    for place, (rows, numbers) in enumerate(blocks(batches, ROWS, SCALE)):
        yield pa.RecordBatch.from_pylist([{
            "part": part, "place": place, "ids": rows.column("vec_id").to_pylist(), "width": numbers.shape[1],
            "numbers": numbers.tobytes(), "sums": numbers.sum(axis=0).tolist()}],
            pa.schema([("part", pa.int32()), ("place", pa.int64()), ("ids", pa.list_(pa.int64())), ("width", pa.int32()),
                       ("numbers", pa.binary()), ("sums", pa.list_(pa.int64()))]))


def indexed_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of up to ``ROWS`` vectors, numbered from 0 in ``block``, in shared files."""
    rows = stored(finite_rows(vectors, F.col("vec_id").cast("long").alias("vec_id")).mapInArrow(_block_rows, _BLOCKS), "vector-blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.count("*").alias("blocks"))  # one row for each file written
             .select("part", F.coalesce(F.sum("blocks").over(before), F.lit(0)).alias("first")))
    return rows.join(F.broadcast(parts), "part").withColumn("block", (F.col("first") + F.col("place")).cast("int"))


def _numbers(row: dict | Row, width: int) -> np.ndarray:
    """A block's rows, with zeros for the dimensions that its vectors lack."""
    found = np.frombuffer(row["numbers"], np.int64).reshape(len(row["ids"]), row["width"])
    return np.pad(found, [(0, 0), (0, width - row["width"])])


def _products(rows: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact sums of ``rows * other`` over the columns, as integers of any size."""
    largest = max((abs(int(x)) for x in (rows.max(initial=0), rows.min(initial=0))), default=0)
    if largest * max((abs(int(x)) for x in other.flat), default=0) * max(1, rows.shape[1]) > MOST:
        rows = rows.astype(object)
    return (rows * other).sum(axis=1).astype(object)


def squared_deviations(numbers: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """Sum over the dimensions of (n * x - sum)^2 for each row, exact up to ``MOST``."""
    totals = np.array(sums, np.int64 if max(map(abs, sums), default=0) <= MOST else object)
    found = n * n * _products(numbers, numbers) - 2 * n * _products(numbers, totals) + sum(s * s for s in sums)
    return [min(MOST, int(x)) for x in found]


def block_matrix(rows: DataFrame, values: Callable[[Row], np.ndarray], width: int) -> BlockMatrix:
    """A matrix of the blocks that ``values`` makes of ``rows``, placed by their ``block``."""
    def block(row: Row) -> tuple[tuple[int, int], DenseMatrix]:
        found = values(row)
        full = np.pad(found, [(0, ROWS - len(found)), (0, 0)])
        return (row["block"], 0), DenseMatrix(ROWS, width, full.ravel(order="F"))

    return BlockMatrix(rows.rdd.map(block), ROWS, width)


def scatter(matrix: BlockMatrix, width: int, tasks: int) -> np.ndarray:
    """The transposed matrix times itself: one row and column for each dimension.

    The product is a single block. Adding it up in one task would pull all rows
    there, so their blocks are dealt over ``tasks`` first; Python's own
    ``multiply`` lacks that parameter of the method.
    """
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of each vector along the main components, from the one that varies most.

    Columns: vec_id; component, from 1; n, the number of vectors; deviation, the
    sum over dimensions of (n * x - sum of x)^2; whitened; explained, the
    component's share of the variance; identity_error, the largest difference between
    the covariance of all coordinates and the identity.
    """
    spark = vectors.sparkSession
    rows = indexed_blocks(vectors)
    n, width = rows.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0)), F.coalesce(F.max("width"), F.lit(0))).first()
    if n == 0 or width == 0:
        return spark.createDataFrame([], f"{_RESULT}, identity_error double")
    # One sum for each dimension.
    found = dict(rows.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)"))).collect())
    sums = [int(found.get(i, 0)) for i in range(width)]
    means = np.array([s / n for s in sums])
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    centred = block_matrix(rows.select("block", "ids", "width", "numbers"), lambda row: _numbers(row, width) - means, width)
    variances, directions = np.linalg.eigh(scatter(centred, width, tasks) / n)
    total, order = variances.sum(), np.argsort(-variances)[:components]
    variances, directions = variances[order], directions[:, order]
    varies = variances > 1e-13 * max(total, 0)
    scaled = np.where(varies, directions / np.sqrt(np.where(varies, variances, 1)), 0)
    kept = len(order)

    # One block as tall as the table is wide: every block of rows meets it once.
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, kept, scaled.ravel(order="F")))], 1), width, kept)
    projected = spark.createDataFrame(centred.multiply(projection).blocks.map(lambda b: (b[0][0], b[1].toArray().tobytes())), "block int, found binary")

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]], pa.int32()), pa.array([row["ids"]], pa.list_(pa.int64())),
                     pa.array([squared_deviations(_numbers(row, width), n, sums)], pa.list_(pa.int64()))], names=["block", "ids", "deviations"])

    about = rows.select("block", "ids", "width", "numbers").mapInArrow(described, "block int, ids array<long>, deviations array<long>")
    result = stored(about.join(projected, "block"), "whitened-blocks")
    covariance = scatter(block_matrix(result, lambda row: np.frombuffer(row["found"]).reshape(-1, kept)[:len(row["ids"])], kept), kept, tasks) / n
    error = float(np.abs(covariance - np.eye(kept))[np.ix_(varies, varies)].max(initial=0))
    shares = variances / total if total > 0 else np.zeros(kept)

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size = len(row["ids"])
                each = np.repeat(np.arange(size), kept)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["ids"], pa.int64()).take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * kept, n)), pa.array(np.array(row["deviations"], np.int64)[each]),
                    pa.array(np.frombuffer(row["found"])[:size * kept], mask=np.tile(~varies, size)), pa.array(np.tile(shares, size)),
                ], names=["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return result.mapInArrow(listed, _RESULT).withColumn("identity_error", F.lit(error))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` table along its ``COMPONENTS`` main components."""
    return whitened(read_table(spark, folder, "embeddings"))
