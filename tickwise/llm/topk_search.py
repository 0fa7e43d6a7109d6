"""Exact top-k search over vectors with an impact-ordered index.

Components count as floor(256 * x), and a candidate's score is the integer inner
product with the query. The index holds postings (row, dimension, impact) in
blocks of rows; an impact is a component cut to 32 levels. Postings are processed in
segments of descending impact. After each segment, every row's score is known up
to a bound: the length of what is left of its vector times the query's length. Search
stops as soon as the bounds prove that few rows can still be among the best, or
at the last segment; rows that can are scored exactly.

Queries come in blocks too, and each block of queries meets each block of the
index once. Vectors that are null, or hold null or non-finite components, take no
part. A vector isn't a candidate for queries with its own vec_id. Where lengths
differ, missing components count as zero. Rows that repeat a vec_id are
candidates each, but ask once: the lowest vector does. Scores beyond 64 bits are
cut to the nearest 64-bit integer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import read_table, stored

K = 5
SCALE = 256
INDEX_ROWS, QUERY_ROWS = 2048, 256
LEVELS, SEGMENTS = 32, 4
#: Search ends early when on average this many rows per result can still be members.
FEW = 8
#: Every so many ids, one is a query.
QUERY_EVERY = 50

_INDEX = ("ids binary, n_dims int, vectors binary, rows binary, dims binary, impacts binary, ends array<int>, rest binary")
_QUERIES = "query_ids binary, query_dims int, query_vectors binary"


def _blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scaled components of up to ``size`` rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            ids, vectors = (c.slice(at, size) for c in batch.columns)
            lengths = vectors.value_lengths().to_numpy().astype(int)
            out = np.zeros((len(ids), lengths.max(initial=0)))
            out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy())
            yield ids.to_numpy(), out


def _indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, vectors in _blocks(batches, INDEX_ROWS):
        width = max(1.0, np.ceil((np.abs(vectors).max(initial=0) + 1) / LEVELS))
        level = np.abs(vectors) // width
        rows, dims = np.unravel_index(np.argsort(-level, axis=None, kind="stable"), vectors.shape)
        impacts = np.where(vectors < 0, -1, 1) * (level * width + (width - 1) / 2)
        ends = [vectors.size * (i + 1) // SEGMENTS for i in range(SEGMENTS)]
        left, rest = vectors.copy(), []
        for start, end in zip([0, *ends], ends):
            at = rows[start:end], dims[start:end]
            left[at] -= impacts[at]
            rest.append(np.sqrt((left ** 2).sum(axis=1)))
        arrays = (rows.astype(np.int16), dims.astype(np.int32), impacts[rows, dims])
        yield pa.RecordBatch.from_arrays([
            pa.array([ids.tobytes()]), pa.array([vectors.shape[1]], pa.int32()), pa.array([vectors.tobytes()]),
            *(pa.array([a.tobytes()]) for a in arrays), pa.array([ends], pa.list_(pa.int32())), pa.array([np.array(rest).tobytes()]),
        ], names=["ids", "n_dims", "vectors", "rows", "dims", "impacts", "ends", "rest"])


def _asked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, vectors in _blocks(batches, QUERY_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([vectors.shape[1]], pa.int32()), pa.array([vectors.tobytes()])],
                                         names=["query_ids", "query_dims", "query_vectors"])


def _takes_part(vector: str) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & ~bad


def build_index(vectors: DataFrame) -> DataFrame:
    """Index blocks of ``vectors`` (vec_id and embedding, an array of numbers), stored in shared files."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(_takes_part("embedding"))
    return stored(rows.mapInArrow(_indexed, _INDEX), "impact-index")


def _exact(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products of matching rows, as 64-bit integers."""
    most = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * max(1, vectors.shape[1])
    if most < 2.0 ** 52:
        return np.einsum("ij,ij->i", vectors, queries).astype(np.int64)
    limit = 2 ** 63 - 1
    return np.array([max(-limit - 1, min(limit, sum(int(a) * int(b) for a, b in zip(v, q)))) for v, q in zip(vectors, queries)], np.int64)


def best_of_block(index: dict, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query position, vec_id and score of each query's best rows in one index block."""
    ids, n_dims = np.frombuffer(index["ids"], np.int64), index["n_dims"]
    vectors = np.frombuffer(index["vectors"]).reshape(len(ids), n_dims)
    shared = min(n_dims, queries.shape[1])
    vectors, queries = vectors[:, :shared], queries[:, :shared]
    rows, dims, impacts = (np.frombuffer(index[c], t) for c, t in (("rows", np.int16), ("dims", np.int32), ("impacts", np.float64)))
    rest = np.frombuffer(index["rest"]).reshape(SEGMENTS, len(ids))
    length, start = np.sqrt((queries ** 2).sum(axis=1)), 0
    scores = np.zeros((len(ids), len(queries)))
    own = ids[:, None] == query_ids
    for end, left in zip(index["ends"], rest):
        segment = np.zeros((len(ids), n_dims))
        segment[rows[start:end], dims[start:end]] = impacts[start:end]
        scores += segment[:, :shared] @ queries.T
        # The small part covers rounding in the sums so far.
        bound = left[:, None] * length + 1e-9 * (np.abs(scores) + left[:, None] * length) + 1e-6
        if len(ids) > k:
            sure = np.partition(np.where(own, -np.inf, scores - bound), len(ids) - k, axis=0)[len(ids) - k]
            possible = (scores + bound >= sure) & ~own
        else:
            possible = ~own
        start = end
        if possible.sum() <= FEW * k * len(queries):
            break
    row, query = np.nonzero(possible)
    exact = np.concatenate([np.zeros(0, np.int64), *(_exact(vectors[row[i:i + 65536]], queries[query[i:i + 65536]]) for i in range(0, len(row), 65536))])
    order = np.lexsort([ids[row], -exact.astype(np.float64), query]) if len(exact) and np.abs(exact.astype(float)).max() < 2 ** 52 else np.array(
        sorted(range(len(exact)), key=lambda i: (query[i], -int(exact[i]), ids[row[i]])), int)
    row, query, exact = row[order], query[order], exact[order]
    first = np.r_[0, np.flatnonzero(query[1:] != query[:-1]) + 1] if len(query) else np.zeros(0, int)
    place = np.arange(len(query)) - np.repeat(first, np.diff(np.r_[first, len(query)]))
    return query[place < k], ids[row[place < k]], exact[place < k]


def search(index: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` highest scores, ties to the smaller vec_id."""
    spark = index.sparkSession
    asked = (queries.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(_takes_part("embedding"))
             .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).mapInArrow(_asked, _QUERIES))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Queries are copied for each shard, which Spark's estimate of their size leaves out. So it would take
    # many for few, and send all copies through the driver to broadcast them.
    pairs = (index.withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards))).hint("merge")
             .join(asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))), "shard").drop("shard"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = np.frombuffer(row["query_ids"], np.int64)
                asked_vectors = np.frombuffer(row["query_vectors"]).reshape(len(ids), row["query_dims"])
                query, vec_ids, scores = best_of_block(row, ids, asked_vectors, k)
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(vec_ids), pa.array(scores)], names=["query_id", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (pairs.mapInArrow(compare, "query_id long, vec_id long, score long")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches in ``embeddings`` of every vector whose id is a multiple of ``QUERY_EVERY``."""
    vectors = read_table(spark, folder, "embeddings")
    return search(build_index(vectors), vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
