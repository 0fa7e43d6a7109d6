"""Mix the sources of a corpus to target weights, in shuffled output shards.

Each source gets a share of all words by its weight, but at most three times its
own size; the excess is shared out again among the others. Documents are dealt
into blocks by a hash, and a source's blocks are permuted and taken in that
order, pass after pass, until their words come nearest to the target.

A splitting tree deals the block draws out to shards. At each node, the numbers
of draws of each source going left follow a multivariate hypergeometric
distribution, so every shard is a random sample of the mixture and all draws
are used exactly once. A shard finds its own draws by walking down from the
root, with random numbers that depend on the node alone; nothing but one count
per source has to be shared, and reruns agree.

Sizes count words between white space; a null text has none. Sources are ordered
by code point, a null source last. Documents without words ride along with their
block. Rows that repeat another in full share its block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import read_table, stored, unused_name

WEIGHTS = (1.0, 2.0, 3.0)
MOST_PASSES = 3
#: Blocks have about this many words, but a source has at least LEAST_BLOCKS if it has the documents.
BLOCK_WORDS = 1_000_000
LEAST_BLOCKS = 512
SHARD_WORDS = 10_000_000
SEED = 7

SOURCES = "source string, source_no int, source_size long, target double, n_blocks long"


class Mix(NamedTuple):
    sizes: DataFrame
    """doc_id, size, key, source_no, source_size, target and block of every document."""
    sources: DataFrame
    """A row of ``SOURCES`` for each source."""
    draws: DataFrame
    """source_no, block, and the shards that take it, one entry for each time."""
    n_shards: int


def targets(sizes: list[int], weights: list[float], most: float = MOST_PASSES) -> list[float]:
    """Shares of the total by weight, none above ``most`` times its size."""
    found, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            found[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(found[i] for i in full)
        open_ = open_ - full if full else set()
    return found


def shard_draws(draws: np.ndarray, shard: int, n_shards: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """First position and number of the draws of each source that ``shard`` takes."""
    first, low, high = np.zeros_like(draws), 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(draws, int(draws.sum()) * (middle - low) // (high - low), method="marginals")
        if shard < middle:
            draws, high = left, middle
        else:
            first, draws, low = first + left, draws - left, middle
    return first, draws


def _word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _key() -> Column:
    return F.xxhash64("doc_id", "source", "text", F.lit(SEED))


def _block() -> Column:
    return F.pmod("key", "n_blocks")


def mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shard_words: int = SHARD_WORDS) -> Mix:
    """Decide how often each block is taken, and by which shards.

    ``weights`` repeat over the sources in order. The table of sources, one row
    for each, is small enough for the driver: a mixture weighs them one by one.
    """
    spark = docs.sparkSession
    sizes = stored(docs.select("doc_id", F.col("source").cast("string"), _word_count("text").alias("size"), _key().alias("key")), "sizes")
    rows = sizes.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    rows.sort(key=lambda r: (r[0] is None, (r[0] or "").encode()))
    wanted = targets([r[1] for r in rows], [w for _, w in zip(rows, cycle(weights))])
    sources = spark.createDataFrame([
        (name, i, size, target, min(n, max(LEAST_BLOCKS, -(-size // BLOCK_WORDS))))
        for i, ((name, size, n), target) in enumerate(zip(rows, wanted))], SOURCES)
    sizes = (sizes.join(F.broadcast(sources), sizes["source"].eqNullSafe(sources["source"]))
             .select("doc_id", "size", "key", "source_no", "source_size", "target", _block().alias("block")))

    order = Window.partitionBy("source_no").orderBy(F.xxhash64("block", "source_no"), "block")
    words = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words") / 2
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - whole * F.col("source_size")
    blocks = stored(
        sizes.groupBy("source_no", "source_size", "target", "block").agg(F.sum("size").alias("words"))
        .select("source_no", "block", "words", F.row_number().over(order).alias("place"), F.count("*").over(
            Window.partitionBy("source_no")).alias("n"), (whole + F.when((rest > 0) & (words <= rest), 1).otherwise(0)).alias("times")),
        "blocks")
    taken = {r[0]: (r[1], r[2]) for r in blocks.groupBy("source_no").agg(F.sum("times"), F.sum(F.col("times") * F.col("words"))).collect()}
    quota = np.array([taken[i][0] for i in range(len(rows))], np.int64)
    n_shards = max(1, -(-sum(int(words) for _, words in taken.values()) // shard_words))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                first, count = shard_draws(quota, shard, n_shards)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(quota), dtype=np.int32)), pa.array(first), pa.array(count),
                                                  pa.array(np.full(len(quota), shard))], names=["source_no", "first", "count", "shard"])

    dealt = (spark.range(n_shards).mapInArrow(deal, "source_no int, first long, count long, shard long").where("count > 0")
             .select("source_no", "shard", F.explode(F.sequence("first", F.expr("first + count - 1"))).alias("draw")))
    draws = (blocks.where("times > 0")
             .select("source_no", "block", F.explode(F.expr("transform(sequence(0, times - 1), i -> i * n + place - 1)")).alias("draw"))
             .join(dealt, ["source_no", "draw"]).groupBy("source_no", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards")))
    return Mix(sizes, sources, draws, n_shards)


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The mixture itself: rows of ``docs``, repeated as often as taken, shuffled within each shard."""
    mix = mixture(docs, weights, shard_words)
    own = unused_name(docs, "row")
    sources = mix.sources.withColumnRenamed("source", "its_source")
    rows = docs.select(F.struct("*").alias(own), F.col("source").cast("string").alias("source"), _key().alias("key"))
    placed = (rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("its_source")))
              .select(own, "key", "source_no", _block().alias("block")).join(mix.draws, ["source_no", "block"])
              .select(own, "key", F.posexplode("shards").alias("copy", "shard")))
    return (placed.repartition(mix.n_shards, "shard").sortWithinPartitions("shard", F.xxhash64("key", "copy", "shard"))
            .select(f"{own}.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its size, its source's size and target, and the words the mix takes of it."""
    mix = mixture(read_table(spark, folder, "documents"))
    times = F.coalesce(F.size("shards"), F.lit(0))
    return (mix.sizes.join(mix.draws, ["source_no", "block"], "left")
            .select("doc_id", "size", "source_size", "target",
                    F.when(F.col("shards").isNull(), 0).otherwise(F.col("size") * times).cast("long").alias("taken")))
