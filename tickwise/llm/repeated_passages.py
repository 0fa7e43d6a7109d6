"""Remove passages of 100 bytes or more that occurred earlier in the corpus.

Texts are UTF-8 bytes. A byte goes when it lies in a 100-byte string that also
starts earlier: in a document with a smaller id, or earlier in the same one.
Strings are judged on the texts as given, and never cross documents.

The method is a suffix array cut down to what can repeat. Range partitioning
with sampled splitters deals the sorted order out to buckets; each bucket is
sorted key by key, and neighbours with equal leading keys are repeats. A run of
equal rows may cross from one bucket into the next, so each bucket's first and
last rows are compared once more across the boundaries. It runs twice:

1. Every 100-byte string has an anchor, its 50-byte substring with the lowest
   hash, and equal strings have equal anchors. Neighbouring strings with the
   same anchor form one row, so there is a row for about 25 suffixes, sorted by
   anchor and content. Later rows of equal content are repeats as a whole.
2. Where one anchor has several contents, as at the edges of a copied passage,
   their strings are sorted one by one.

A passage in a third of all documents is sorted by content, then by place, so it
spreads over many buckets. Keys are 128-bit digests (108-bit for anchors).

A null text counts as empty. A null doc_id comes before all others. Rows that
share an id but not a text are told apart by a digest of the text, and rows that
repeat both are one document, each returned with its result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.tables import read_table, stored, unused_name

LENGTH = 100
ANCHOR = 50
#: Bytes handled at once; a longer document is taken in overlapping pieces.
PIECE_BITS = 18
#: A place holds a digest of the text, the first string's start, and the number of strings.
START_BIT, TEXT_BIT = 7, 47
NO_ID = -(1 << 63)

ROWS = "anchor bigint, content bigint, doc bigint, place bigint"


class _Digests:
    """Digests of any substring of some bytes, from running sums."""

    _factor = 0x9E3779B97F4A7C15
    _powers = np.cumprod(np.r_[np.uint64(1), np.full(1 << PIECE_BITS, _factor, np.uint64)])
    _inverses = np.cumprod(np.r_[np.uint64(1), np.full(1 << PIECE_BITS, pow(_factor, -1, 1 << 64), np.uint64)])
    _values = np.random.default_rng(LENGTH).integers(0, 1 << 64, (2, 256), np.uint64)

    def __init__(self, data: np.ndarray, which: int = 0):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[which][data] * self._powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self._inverses[starts]
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(29)
        return x


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (width - span)], x[width - span:]) if width > span else x


def _anchored(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: anchor, content, first and last string's start.

    ``data`` holds several texts, which begin at ``begins``.
    """
    digests, n = _Digests(data), len(data) - LENGTH + 1
    low = np.uint64((1 << PIECE_BITS) - 1)
    anchors = digests.of(slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, None)) & ~low
    anchors |= np.arange(len(anchors), dtype=np.uint64)  # of equal ones, the leftmost
    anchors = _lowest(anchors, LENGTH - ANCHOR + 1)
    inside = np.zeros(n + 1, np.int8)
    whole = sizes >= LENGTH
    inside[begins[whole]] += 1
    inside[begins[whole] + sizes[whole] - LENGTH + 1] -= 1
    inside = np.cumsum(inside[:n], dtype=np.int8).astype(bool)
    changes = np.flatnonzero((anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])) + 1
    first = np.r_[0, changes]
    last = np.r_[changes, n] - 1
    first, last = first[inside[first]], last[inside[first]]
    return (anchors[first] >> np.uint64(PIECE_BITS)).view(np.int64), digests.of(first, last + LENGTH).view(np.int64), first, last


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts (columns doc, text_digest, text) joined up to the size of a piece.

    Gives the bytes, and each text's begin and size in them, doc, digest and offset.
    """
    most, held, size = 1 << PIECE_BITS, [], 0

    def joined() -> tuple[np.ndarray, ...]:
        sizes = np.array([len(x[0]) for x in held])
        return (np.concatenate([x[0] for x in held]), np.cumsum(sizes) - sizes, sizes,
                *(np.array([x[i] for x in held], np.int64) for i in (1, 2, 3)))

    for batch in batches:
        docs, digests = (c.to_numpy() for c in batch.columns[:2])
        for doc, digest, text in zip(docs, digests, batch.column(2)):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.as_buffer().size >= LENGTH else ()
            for at in range(0, len(data) - LENGTH + 1, most - LENGTH + 1):
                part = data[at:at + most]
                if size + len(part) > most:
                    yield joined()
                    held, size = [], 0
                held.append((part, doc, digest, at))
                size += len(part)
    if held:
        yield joined()


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "content", "doc", "place"])


def _place(digest: np.ndarray, start: np.ndarray, strings: np.ndarray | int) -> np.ndarray:
    return (digest << TEXT_BIT) | (start << START_BIT) | strings


def _anchor_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for data, begins, sizes, docs, digests, offsets in _pieces(batches):
        anchor, content, first, last = _anchored(data, begins, sizes)
        i = np.searchsorted(begins, first, "right") - 1
        yield _batch(anchor, content, docs[i], _place(digests[i], offsets[i] + first - begins[i], last - first + 1))


@F.arrow_udf(T.BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    """Texts for a shuffle: entropy coding takes a third off what Spark's own compression leaves."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array([pack(text.as_buffer()) for text in texts], pa.binary())


def _unpacked(text: pa.BinaryScalar) -> np.ndarray:
    import zstandard

    return np.frombuffer(zstandard.ZstdDecompressor().decompress(text.as_buffer()), np.uint8)


def _string_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each string of the runs listed in column ``places``."""
    for batch in batches:
        docs, digests = (c.to_numpy() for c in batch.columns[:2])
        for doc, digest, text, places in zip(docs, digests, batch.column(2), batch.column(3)):
            places, data = places.values.to_numpy(), _unpacked(text)
            starts, counts = (places >> START_BIT) & ((1 << TEXT_BIT - START_BIT) - 1), places & ((1 << START_BIT) - 1)
            starts = np.unique(np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()))
            step = (1 << PIECE_BITS) - LENGTH
            for k in np.unique(starts // step):
                own = starts[starts // step == k] - k * step
                part = data[k * step:k * step + (1 << PIECE_BITS)]
                keys = [_Digests(part, which).of(own, own + LENGTH).view(np.int64) for which in (0, 1)]
                yield _batch(*keys, np.full(len(own), doc), _place(digest, own + k * step, 1))


def _compare(all_of_an_anchor: bool):
    """Neighbours in sorted order: rows whose two keys occurred before are repeats.

    The first and last distinct keys of a bucket come out as open rows, to be
    compared with those of other buckets. With ``all_of_an_anchor``, so do the first rows of
    all contents that share their anchor with another.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, at_start = np.zeros((4, 0), np.int64), np.zeros((4, 0), np.int64), True
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            if not rows.shape[1]:
                continue
            # The row before each: rows that repeat a place are one.
            before = np.concatenate([last if last.size else ~rows[:, :1], rows[:, :-1]], axis=1)
            last = rows[:, -1:]
            equal = rows == before
            fresh = ~(equal[0] & equal[1])
            yield _flagged(rows[:, ~fresh & ~(equal[2] & equal[3])], False)
            firsts = np.concatenate([held, rows[:, fresh]], axis=1)
            if firsts.shape[1] < 2:
                held = firsts
                continue
            same = firsts[0, 1:] == firsts[0, :-1] if all_of_an_anchor else np.zeros(firsts.shape[1] - 1, bool)
            opens = np.r_[at_start, same] | np.r_[same, True]
            # The last one waits for its right neighbour; it is open already if it equals the left one.
            yield _flagged(firsts[:, :-1][:, opens[:-1]], True)
            held = firsts[:, -1:]
            at_start = bool(same[-1])
        if held.size:
            yield _flagged(held, True)

    return compare


def _flagged(rows: np.ndarray, is_open: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.array(np.full(rows.shape[1], is_open))],
                                      names=["anchor", "content", "doc", "place", "open"])


def _compared(rows: DataFrame, all_of_an_anchor: bool) -> DataFrame:
    keys = ["anchor", "content", "doc", "place"]
    return stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .mapInArrow(_compare(all_of_an_anchor), f"{ROWS}, open boolean"), "repeated-passages")


def _by_text(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("doc", F.shiftright("place", TEXT_BIT).alias("text_digest"))
            .agg(F.collect_list("place").alias("places")))


def repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc, text_digest, places): the repeated strings of each text that has some.

    ``docs`` has columns doc, text_digest and text (binary).
    """
    runs = _compared(docs.mapInArrow(_anchor_rows, ROWS), True)
    contested = _by_text(runs.where("open"))
    strings = (docs.withColumn("text", _packed("text")).join(contested, ["doc", "text_digest"])
               .select("doc", "text_digest", "text", "places")
               .mapInArrow(_string_rows, ROWS))
    single = _compared(strings, False)
    # Across buckets: a few rows from each.
    order = F.row_number().over(Window.partitionBy("anchor", "content").orderBy("doc", "place"))
    edges = single.where("open").distinct().withColumn("order", order).where("order > 1")
    return _by_text(runs.where("not open").select("doc", "place")
                    .union(single.where("not open").select("doc", "place")).union(edges.select("doc", "place")))


@F.arrow_udf(T.StructType().add("kept", T.BinaryType()).add("n_removed", T.LongType()).add("n_spans", T.LongType()))
def _cut(texts: pa.Array, places: pa.Array) -> pa.Array:
    kept, removed, spans = [], [], []
    for text, found in zip(texts, places):
        data = _unpacked(text)
        if not found.is_valid:
            kept.append(data.tobytes())
            removed.append(0)
            spans.append(0)
            continue
        found = found.values.to_numpy()
        starts = (found >> START_BIT) & ((1 << TEXT_BIT - START_BIT) - 1)
        depth = np.bincount(starts, minlength=len(data) + 1) - np.bincount(
            starts + (found & ((1 << START_BIT) - 1)) + LENGTH - 1, minlength=len(data) + 1)
        gone = np.cumsum(depth[:-1]) > 0
        kept.append(data[~gone].tobytes())
        removed.append(int(gone.sum()))
        spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                       pa.array(spans, pa.int64())], names=["kept", "n_removed", "n_spans"])


def without_repeated_passages(docs: DataFrame, column: str = "passages") -> DataFrame:
    """``docs`` with a struct: kept (the remaining bytes), n_removed and n_spans.

    ``column`` must not be a column of ``docs``. A cut may fall inside a
    multi-byte character, so ``kept`` is binary.
    """
    names = {name: unused_name(docs, name) for name in ("doc", "text_digest", "bytes", "places")}
    doc, digest, data, places = names.values()
    keyed = (docs.withColumn(doc, F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)))
             .withColumn(digest, F.xxhash64("text").bitwiseAND((1 << 15) - 1))
             .withColumn(data, F.coalesce(docs["text"].cast("string").cast("binary"), F.lit(b""))))
    found = repeated_strings(keyed.select(F.col(doc).alias("doc"), F.col(digest).alias("text_digest"), F.col(data).alias("text")))
    found = found.select(F.col("doc").alias(doc), F.col("text_digest").alias(digest), F.col("places").alias(places))
    return keyed.withColumn(data, _packed(data)).join(found, [doc, digest], "left").select(*(docs.columns), _cut(data, places).alias(column))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document of ``documents``, as counts and a digest."""
    cut = without_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", (F.octet_length("passages.kept") + F.col("passages.n_removed")).alias("n_bytes"),
                      "passages.n_removed", "passages.n_spans", F.sha2("passages.kept", 256).alias("kept_sha256"))
