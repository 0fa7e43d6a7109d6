"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Scores are integer inner products of floor(256 * x) components, found with
tables instead of multiplications. For each group of eight dimensions, an anchor has
a table with the sum of every subset of its eight components. The other rows
are split into bit planes: a byte holds one bit of eight components and is the
place of a subset's sum. Added up over the groups, and shifted and added over the
planes, these sums are the full exact score. Every pair of an anchor and
a row is scored once: with rows of its own label to find the positives,
then with the others to find negatives for them.

Ties go to the smaller vec_id. Rows without a vec_id or label, or whose vector is null or holds
null or non-finite components, take no part; where lengths differ, missing
components count as zero. Rows that repeat a vec_id take part each, but one of
them (the lowest label, then vector) is the anchor, and a row never meets an
anchor of its own vec_id. Scores beyond 64 bits are cut to the nearest 64-bit integer.
An anchor without positives, or a positive without negatives, has no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import stored
from tickwise.llm.vectors import blocks, finite_rows

SCALE = 256
#: Every so many ids, one is an anchor.
ANCHOR_EVERY = 100
POSITIVES, NEGATIVES = 5, 5
#: A negative scores at least this many hundredths of the positive.
NEAREST_PERCENT = 80

GROUP = 8
ANCHOR_ROWS, BLOCK_ROWS, CHUNK_ROWS = 128, 8192, 2048
MOST = 2 ** 63 - 1

_PLANES = "ids array<long>, labels array<long>, groups int, planes binary"
_ANCHORS = "anchors binary, anchor_labels binary, places binary, limits binary, dims int, vectors binary"


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Bytes by plane, group of eight columns, and row: bit i of a byte belongs to column i of the group.

    The planes run from the sign down, in two's complement, as many as the largest number takes.
    """
    largest = max(int(numbers.max(initial=0)), -int(numbers.min(initial=0)) - 1)
    numbers = np.pad(numbers, [(0, 0), (0, -numbers.shape[1] % GROUP)])
    planes = [np.packbits((numbers >> bit & 1).astype(np.uint8), axis=1, bitorder="little").T for bit in range(largest.bit_length(), -1, -1)]
    return np.ascontiguousarray(planes)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of each anchor's components: by group of eight, subset and anchor."""
    anchors = np.pad(anchors, [(0, 0), (0, -anchors.shape[1] % GROUP)])
    groups = anchors.reshape(len(anchors), -1, GROUP).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 1, len(anchors)), anchors.dtype)
    for i in range(GROUP):
        sums = np.concatenate([sums, sums + groups[:, i:i + 1]], axis=1)
    return sums


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of rows given as ``bit_planes`` (first axis) with ``anchors``, in the smallest type that holds them."""
    n_planes, n_groups, n_rows = planes.shape
    # No sum over dimensions in a plane passes ``in_plane``, and no score ``in_all``.
    in_plane = max([sum(abs(int(x)) for x in row) for row in anchors], default=0)
    in_all = in_plane << n_planes
    small, large = (next((t for t in (np.int16, np.int32, np.int64) if most <= np.iinfo(t).max), object) for most in (in_plane, in_all))
    tables = subset_sums(anchors.astype(small))[:n_groups]
    found = np.zeros((n_rows, len(anchors)), large)
    for i, plane in enumerate(planes):
        sums = np.zeros((n_rows, len(anchors)), small)
        for table, subset in zip(tables, plane):
            sums += table.take(subset, axis=0)
        found = found * 2 + (sums if i else -sums)  # the sign's plane counts negatively
    return found


def _first_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each group's ``k`` highest scores, ties to smaller ids."""
    order = np.lexsort([ids, ~score, group])  # ~ turns the order round without overflow
    ordered = group[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, int)
    place = np.arange(len(ordered)) - np.repeat(starts, np.diff(np.r_[starts, len(ordered)]))
    return order[place < k]


def _plane_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, numbers in blocks(batches, BLOCK_ROWS, SCALE):
        planes = bit_planes(numbers)
        yield pa.RecordBatch.from_arrays([
            pa.array([rows.column("vec_id").to_pylist()], pa.list_(pa.int64())), pa.array([rows.column("label").to_pylist()], pa.list_(pa.int64())),
            pa.array([planes.shape[1]], pa.int32()), pa.array([planes.tobytes()])], names=["ids", "labels", "groups", "planes"])


def _anchor_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, numbers in blocks(batches, ANCHOR_ROWS, SCALE):
        columns = [rows.column(c).to_numpy().tobytes() for c in ("vec_id", "label")]
        held = rows.column("positives") if "positives" in rows.schema.names else pa.array([[]] * len(rows), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([
            *(pa.array([c]) for c in columns), pa.array([np.repeat(np.arange(len(rows)), held.value_lengths().to_numpy()).tobytes()]),
            pa.array([held.flatten().to_numpy().tobytes()]), pa.array([numbers.shape[1]], pa.int32()), pa.array([numbers.tobytes()]),
        ], names=["anchors", "anchor_labels", "places", "limits", "dims", "vectors"])


def _met(rows: DataFrame, anchors: DataFrame, look: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """What ``look`` finds in each block of ``rows`` for each block of ``anchors``.

    Rows are dealt over as many tasks as a shuffle has; anchors, of which there
    are far fewer, go to all of them. They are shuffled there, not broadcast: Spark's
    estimate of their size leaves out the copies, which would all pass through the driver.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (rows.withColumn("task", F.pmod(F.xxhash64("ids"), F.lit(tasks))).repartition(tasks, "task").hint("merge")
             .join(anchors.mapInArrow(_anchor_blocks, _ANCHORS)
                   .withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)).cast("array<long>"))).repartition(tasks, "task"), "task"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = batch.slice(i, 1)
                row = {c: pair.column(c)[0].as_py() for c in pair.schema.names if c not in ("ids", "labels")}
                ids, labels = (pair.column(c).flatten().to_numpy() for c in ("ids", "labels"))
                own, own_labels, places, limits = (np.frombuffer(row[c], np.int64) for c in ("anchors", "anchor_labels", "places", "limits"))
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(own), row["dims"])
                planes = np.frombuffer(row["planes"], np.uint8).reshape(-1, row["groups"], len(ids))
                shared = min(row["groups"] * GROUP, row["dims"])
                planes, vectors = planes[:, :-(-shared // GROUP)], vectors[:, :shared]
                for columns in look(ids, labels, planes, own, own_labels, vectors, places, limits):
                    yield pa.RecordBatch.from_arrays([pa.array(np.asarray(c, np.int64)) for c in columns], names=schema.replace(" long", "").split(", "))

    return pairs.select("ids", "labels", "groups", "planes", *_ANCHORS.replace(" int", "").replace(" binary", "").split(", ")).mapInArrow(compare, schema)


def _cut(found: np.ndarray) -> np.ndarray:
    return np.clip(found, -MOST - 1, MOST).astype(np.int64)


def _chunks(wanted: np.ndarray) -> Iterator[np.ndarray]:
    for at in range(0, len(wanted), CHUNK_ROWS):
        yield wanted[at:at + CHUNK_ROWS]


def _same_label(k: int) -> Callable[..., Iterator[tuple]]:
    def look(ids, labels, planes, own, own_labels, vectors, places, limits):
        for label in np.unique(own_labels):
            asking, parts = np.flatnonzero(own_labels == label), []
            for at in _chunks(np.flatnonzero(labels == label)):
                found = _cut(scores(vectors[asking], planes[:, :, at]))
                row, anchor = np.nonzero(ids[at][:, None] != own[asking])
                best = _first_of_each(anchor, found[row, anchor], ids[at][row], k)
                parts.append((asking[anchor[best]], ids[at][row[best]], found[row, anchor][best]))
            if parts:
                anchor, row, score = map(np.concatenate, zip(*parts))
                best = _first_of_each(anchor, score, row, k)
                yield own[anchor[best]], row[best], score[best]
    return look


def _other_labels(k: int, percent: int) -> Callable[..., Iterator[tuple]]:
    def look(ids, labels, planes, own, own_labels, vectors, places, limits):
        # In Python's integers: a hundred times a score may pass 64 bits.
        least = np.array([-(-percent * int(x) // 100) for x in limits], np.int64)
        parts = []
        for label in np.unique(own_labels):
            asking = np.flatnonzero(own_labels == label)
            column = np.full(len(own), -1)
            column[asking] = np.arange(len(asking))
            held = np.flatnonzero(column[places] >= 0)
            for at in _chunks(np.flatnonzero(labels != label)):
                found = _cut(scores(vectors[asking], planes[:, :, at]))
                for positive in held:
                    score = found[:, column[places[positive]]]
                    row = np.flatnonzero((score <= limits[positive]) & (score >= least[positive]) & (ids[at] != own[places[positive]]))
                    best = _first_of_each(np.zeros(len(row), int), score[row], ids[at][row], k)
                    parts.append((np.full(len(best), positive), ids[at][row[best]], score[row[best]]))
        if parts:
            positive, row, score = map(np.concatenate, zip(*parts))
            best = _first_of_each(positive, score, row, k)
            positive = positive[best]
            # Which of its anchor's positives this is, counted from 1.
            first = np.searchsorted(places, places[positive])
            yield own[places[positive]], positive - first + 1, row[best], score[best]
    return look


def hard_negatives(vectors: DataFrame, anchor_every: int = ANCHOR_EVERY, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, percent: int = NEAREST_PERCENT) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding. Anchors are the rows whose vec_id is a multiple
    of ``anchor_every``. An anchor's positives are the rows of its label that score
    highest; a positive's negatives are the highest of other labels that score no more
    than it and at least ``percent`` hundredths of it.
    """
    usable = (finite_rows(vectors, F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"))
              .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()))
    rows = stored(usable.mapInArrow(_plane_blocks, _PLANES), "bit-planes")
    anchors = (usable.where(F.col("vec_id") % anchor_every == 0).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("first"))
               .select("vec_id", "first.*"))

    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    chosen = stored(_met(rows, anchors, _same_label(positives), "anchor_id long, vec_id long, score long")
                    .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= positives), "positives")
    with_scores = anchors.join(
        chosen.groupBy(F.col("anchor_id").alias("vec_id"))  # up to ``positives`` rows each
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "score"))), lambda p: p["score"]).alias("positives")), "vec_id")

    nearest = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    found = (_met(rows, with_scores, _other_labels(negatives, percent), "anchor_id long, place long, vec_id long, score long")
             .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= negatives)
             .select("anchor_id", "place", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")))
    return (found.join(chosen.select("anchor_id", F.col("place").cast("long"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                       ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
