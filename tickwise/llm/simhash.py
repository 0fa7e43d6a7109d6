"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits; each is set when it is set in over half of the
hashes of the text's word shingles. Two fingerprints link when they differ in at
most 3 bits, and linked documents form components.

Distances to reference fingerprints (pivots) are computed once per fingerprint.
Two fingerprints' distances to any pivot differ by no more than the distance
between the two, so a pair whose largest difference is over the limit is
discarded unseen; survivors are compared bit by bit. To keep that from running
over all pairs, fingerprints meet only where they agree on three of six blocks
of bits: 3 differing bits leave at least three blocks untouched, so no link is
missed. Where more than ``LONG_RUN`` fingerprints meet, the bits they may still
differ in are cut into six blocks again, and they meet in smaller groups.

Documents with equal fingerprints are one node. A text without words (null,
empty or white space) has fingerprint zero and links like any other. A null
``doc_id`` belongs to its component but never names it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.components import components
from tickwise.llm.tables import read_table, stored, unused_name

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = 16
#: Runs up to this many fingerprints are compared pair by pair, all runs at once.
SHORT_RUN = 32
#: Runs of more are split by further bits, so that no task holds or compares a long one.
LONG_RUN = 4096

_BLOCKS = [((1 << n) - 1) << at for n, at in ((11, 53), (11, 42), (11, 31), (11, 20), (10, 10), (10, 0))]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _finer(mask: int) -> list[int]:
    """``mask`` with each choice of three blocks out of six that the other bits are dealt to."""
    others = [1 << b for b in range(64) if not mask >> b & 1]
    return [mask | sum(sum(others[i::6]) for i in three) for three in combinations(range(6), 3)]


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one text."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8", len(words) - n + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[start:start + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit integer."""
    @F.arrow_udf(T.LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_signed(fingerprint_of(t.as_py(), shingle_words)) for t in texts], pa.int64())

    return of(text.cast("string"))


def _pivot_distances(prints: np.ndarray) -> np.ndarray:
    """A row of distances to the reference fingerprints for each of ``prints``."""
    pivots = np.random.default_rng(PIVOTS).integers(0, 1 << 64, PIVOTS, np.uint64)
    return np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)


def _near(a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray, max_bits: int) -> np.ndarray:
    """Indexes of the pairs within ``max_bits``: the pivot tables discard, a comparison decides."""
    left = np.flatnonzero(np.abs(to_a - to_b).max(axis=1) <= max_bits)
    return left[np.bitwise_count((a if a.ndim == 0 else a[left]) ^ b[left]) <= max_bits]


def _short_runs(prints: np.ndarray, run: np.ndarray, longest: int, max_bits: int) -> Iterator[np.ndarray]:
    table = _pivot_distances(prints)
    for k in range(1, longest):
        i = np.flatnonzero(run[k:] == run[:-k])
        i = i[_near(prints[i], prints[i + k], table[i], table[i + k], max_bits)]
        yield np.stack([prints[i], prints[i + k]])


def _long_run(prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links that connect all linked fingerprints of one run, without listing all its pairs.

    Each fingerprint reached is compared with those not reached yet.
    """
    table, left, queue = _pivot_distances(prints), np.arange(len(prints)), []
    while len(left):
        if not queue:
            queue, left = [left[-1]], left[:-1]
        x = queue.pop()
        near = _near(prints[x], prints[left], table[x], table[left], max_bits)
        if len(near):
            yield np.stack([np.full(len(near), prints[x]), prints[left[near]]])
            queue.extend(left[near])
            left = np.delete(left, near)


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links within runs of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    run, size = np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes, sizes)
    short = (size > 1) & (size <= SHORT_RUN)
    if short.any():
        yield from _short_runs(prints[short], run[short], int(size[short].max()), max_bits)
    for i in np.flatnonzero(sizes > SHORT_RUN):
        yield from _long_run(prints[starts[i]:starts[i] + sizes[i]], max_bits)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of column ``fingerprint``.

    Fingerprints linked through others may lack a direct link; none that are
    connected come apart. ``max_bits`` is at most 3, which the blocks allow for.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    masks = [a | b | c for a, b, c in combinations(_BLOCKS, 3)]
    keys = lambda of: F.array(*(F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))) for mask in of))
    met = prints.select("fingerprint").distinct().select("fingerprint", F.posexplode(keys(masks)).alias("blocks", "key"))
    found = stored(_compared(met, max_bits, LONG_RUN), "links")
    # Fingerprints of long runs come back without a partner. At most 18 bits tell those of a finer run apart.
    long = found.where("b is null").select(F.col("a").alias("fingerprint"), "blocks")
    finer = F.element_at(F.array(*(F.array(*(F.lit(_signed(m)) for m in _finer(mask))) for mask in masks)), F.col("blocks") + 1)
    again = (long.select("fingerprint", "blocks", F.posexplode(finer).alias("part", "mask"))
             .select("fingerprint", (F.col("blocks") * 20 + F.col("part")).alias("blocks"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")))
    return found.where("b is not null").select("a", "b").union(_compared(again, max_bits).select("a", "b"))


def _compared(met: DataFrame, max_bits: int, longest: int | None = None) -> DataFrame:
    """Links (a, b) among the fingerprints that share ``blocks`` and ``key``.

    Those of runs over ``longest`` are returned as they are, in a, with their ``blocks``.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # rows of the run that the last batch ended in
        passed = None  # key of a long run that is being returned
        for batch in batches:
            rows = np.rec.fromarrays([c.to_numpy() for c in batch.columns], names="blocks,key,fingerprint")
            if passed is not None:
                more = int((rows[["blocks", "key"]] == passed).sum())
                yield from postponed(rows[:more])
                rows = rows[more:]
            if not len(rows):
                continue
            passed, key = None, rows[["blocks", "key"]]
            if held and key[0] != held[-1][["blocks", "key"]][-1]:
                yield from emit(np.concatenate(held))
                held = []
            changes = np.flatnonzero(key[1:] != key[:-1]) + 1
            if len(changes):
                yield from emit(np.concatenate([*held, rows[:changes[-1]]]))
                held = [rows[changes[-1]:]]
            else:
                held.append(rows)
            if longest and sum(map(len, held)) > longest:
                yield from postponed(np.concatenate(held))
                held, passed = [], key[-1]
        if held:
            yield from emit(np.concatenate(held))

    def emit(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if longest:
            key = rows[["blocks", "key"]]
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sizes = np.diff(np.r_[starts, len(rows)])
            long = np.repeat(sizes > longest, sizes)
            yield from postponed(rows[long])
            rows = rows[~long]
        if len(rows):
            for a, b in _links(rows[["blocks", "key"]], rows["fingerprint"].astype(np.int64).view(np.uint64), max_bits):
                yield from batch_of(a.view(np.int64), pa.array(b.view(np.int64)), pa.nulls(len(a), pa.int32()))

    def postponed(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        return batch_of(rows["fingerprint"], pa.nulls(len(rows), pa.int64()), pa.array(rows["blocks"].astype(np.int32)))

    def batch_of(a: np.ndarray, b: pa.Array, blocks: pa.Array) -> Iterator[pa.RecordBatch]:
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(a)), b, blocks], names=["a", "b", "blocks"])

    return (met.select("blocks", "key", "fingerprint").repartition("blocks", "key")
            .sortWithinPartitions("blocks", "key", "fingerprint").mapInArrow(compare, "a bigint, b bigint, blocks int"))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """doc_id, text_hash, fingerprint, root (a fingerprint that names the component) and component_id."""
    prints = stored(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                                fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    roots = components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    named = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
             .join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    names = named.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return prints.join(named.join(names, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (signed) and component_id: the smallest doc_id reachable over links."""
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each component, with the columns of ``docs``: that of the smallest doc_id.

    Rows without an id stand for a group only when no other member has one. Of
    rows that repeat the id with other texts, the one whose text hashes lowest stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    chosen = (_grouped(docs, shingle_words, max_bits).groupBy("root").agg(first)
              .select(F.col("first.doc_id").alias("chosen_id"), F.col("first.text_hash").alias("chosen_hash")))
    text_hash = unused_name(docs, "text_hash")
    docs = docs.withColumn(text_hash, F.xxhash64("text"))
    match = docs["doc_id"].eqNullSafe(chosen["chosen_id"]) & (docs[text_hash] == chosen["chosen_hash"])
    return docs.join(chosen, match, "left_semi").dropDuplicates(["doc_id", text_hash]).drop(text_hash)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document of ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
