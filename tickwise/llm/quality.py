"""Score documents with two classifiers that teach each other (co-training).

A document is good when it is labelled of quality and not toxic. One classifier
sees its words, the other its metadata: language, length, and how the page is
laid out (shares of capitals, digits, signs, spaces and lines, and how much
repeats). The source is left out: one without labels would pass for a bad one,
as the documents that are surest to be bad teach most. In each round, either labels the unlabelled documents that it is
confident about, and the other learns from them too. At the end, both scores are
calibrated together on labelled documents kept apart, and all documents are
scored.

About ``LABELLED`` labelled documents are learnt from, of which each language gets
an equal share as far as it has them. The words are the ``WORDS`` that tell good from
bad documents best in that sample, where near copies count once, lest the words of a
text copied often pass for telling ones. Everything else covers all documents: each
round is one pass over all unlabelled ones, whose tasks add up what a fit needs of
them. However many they are, together they weigh no more than the labelled ones, so
that what one view cannot see (metadata show no insults) isn't unlearnt by the other.

Insults of a language with few labels, or in many inflected forms, are too rare
for that one by one. So each language also has marks of toxic documents: words,
and beginnings that many words of a document share. Two features tell whether a
document has marks of either sort, with weights learnt from all languages.

A null text has no words and a length of zero. Labels with a null, and labels
that contradict each other for an id, aren't used. Without labels of both kinds
nothing can be learnt: every document then scores 1 and is kept.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.tables import read_table, stored, unused_name

LABELLED = 20_000
WORDS = 384
ROUNDS = 3
CONFIDENT = 0.95
#: A document labelled by the other view weighs this much at most.
TAUGHT_WEIGHT = 0.3
KEEP_FROM = 0.5
#: A telling word changes the log odds by this much at least, and by so many standard errors.
LEAST_ODDS, LEAST_Z = 2.0, 3.0
#: Bytes of word beginnings, which count where at least one word in ``COMMON`` has them.
STEMS, COMMON = (4, 5, 6, 7, 8, 10, 12), 100
#: At least this share of the documents with a mark are toxic.
TOXIC_SHARE = 0.9

_SPLIT = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
_CAPITALS, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,")
_LANGUAGES = 8


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_SPLIT).split()


def words_of(text: str | None) -> set[bytes]:
    """Distinct words, lower-cased (A to Z), without signs: those are for the other view."""
    return set(_split(text))


def traits_of(words: list[bytes]) -> set[bytes]:
    """What can mark a toxic document: its words, and common beginnings (with a hyphen, which no word has)."""
    out, least = set(words), len(words) / COMMON
    for n in STEMS:
        counts = Counter([w[:n] for w in words if len(w) >= n])
        common = {stem for stem, k in counts.items() if k >= least}
        words = [w for w in words if w[:n] in common]
        out |= {stem + b"-" for stem in common}
    return out


def _bucket(value: str | None, n: int) -> int:
    return zlib.crc32((value or "").encode("utf-8", "surrogatepass")) % n


def metadata_of(text: str | None, lang: str | None, n_distinct: int) -> np.ndarray:
    data = (text or "").encode("utf-8", "surrogatepass")
    n, one_hot = len(data) + 1, np.zeros(_LANGUAGES)
    one_hot[_bucket(lang, _LANGUAGES)] = 1
    share = lambda letters: (len(data) - len(data.translate(None, letters))) / n
    spaces = data.count(b" ") + data.count(b"\n")
    layout = [np.log(n) / 10, share(_CAPITALS) * 5, share(_DIGITS) * 10, share(_SIGNS) * 10, spaces / n * 5,
              data.count(b"\n") / n * 50, n_distinct / (spaces + 1), n_distinct / np.sqrt(spaces + 1) / 10]
    # Steps let a linear model single out values far from the usual ones.
    steps = [x > limit for x, limit in ((layout[1], 1), (layout[3], 0.2), (layout[3], 1), (layout[2], 1))]
    return np.r_[layout, steps, one_hot]


class Model(NamedTuple):
    words: dict[bytes, int]
    marks: dict[str | None, set[bytes]]
    by_text: np.ndarray
    by_metadata: np.ndarray
    combined: np.ndarray


def features(text: str | None, lang: str | None, words: dict[bytes, int],
             marks: dict[str | None, set[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """What either classifier sees of a document."""
    every = _split(text)
    found = set(every)
    has = np.zeros(len(words) + 2)
    has[[words[w] for w in words.keys() & found]] = 1
    if lang in marks:
        marked = marks[lang] & traits_of(every)
        stems = sum(mark.endswith(b"-") for mark in marked)
        has[-2:] = len(marked) > stems, 3 * (stems > 0)  # so large that few examples do for its weight
    return has, metadata_of(text, lang, len(found))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((*x.shape[:-1], 1), x.dtype)], axis=-1)


def fitted(x: np.ndarray, good: np.ndarray, lesson: np.ndarray | None = None, start: np.ndarray | None = None) -> np.ndarray:
    """Logistic regression with a ridge penalty, by Newton's method; the last coefficient is constant.

    ``lesson`` adds documents labelled by the other view, as summed up by ``lessons`` at the model ``start``.
    """
    x = _with_one(x)
    ridge = np.diag(np.r_[np.ones(x.shape[1] - 1), 1e-3])
    found = np.zeros(x.shape[1]) if start is None else start
    curve, slope, weight = np.zeros_like(ridge), np.zeros(x.shape[1]), 0.0
    if lesson is not None:
        curve, slope = lesson[:-2], lesson[-2]
        weight = min(TAUGHT_WEIGHT, len(x) / max(lesson[-1, -1], 1))
    for _ in range(12):
        p = _chance(np.clip(x @ found, -30, 30))
        taught = slope - curve @ (found - start) if lesson is not None else slope
        step = np.linalg.solve((x * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ x + ridge + weight * curve,
                               x.T @ (good - p) - ridge @ found + weight * taught)
        found = found + step
        if np.abs(step).max() < 1e-3:
            break
    # Sums over tasks differ in their last bits from run to run; rounded models don't.
    return np.round(found, 4)


def _odds(x: np.ndarray, model: np.ndarray) -> np.ndarray:
    return np.clip(_with_one(x) @ model, -12, 12)


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


def lessons(views: list[np.ndarray], models: list[np.ndarray], scales: list[np.ndarray]) -> list[np.ndarray]:
    """What each view learns from the documents that the other is confident about, as sums over documents.

    Rows of a sum: the curvature of a parabola that bounds the loss around the view's model, its slope there,
    and the features, of which the constant one counts documents. ``scales`` turn a view's odds into chances.
    """
    out = []
    for i, view in enumerate(views):
        chance = _chance(_odds(_odds(views[1 - i], models[1 - i])[:, None], scales[1 - i]))
        sure = np.abs(chance - 0.5) >= CONFIDENT - 0.5
        x = _with_one(view[sure]).astype(float)
        odds = np.clip(x @ models[i], -30, 30)
        far = np.maximum(np.abs(odds), 1e-6)
        curve = (x * (np.tanh(far / 2) / (2 * far))[:, None]).T @ x
        out.append(np.vstack([curve, x.T @ (np.round(chance[sure]) - _chance(odds)), x.sum(axis=0)]))
    return out


def co_trained(views: list[np.ndarray], good: np.ndarray, apart: np.ndarray, rounds: int = ROUNDS,
               pool: Callable[[list[np.ndarray], list[np.ndarray]], list[np.ndarray]] | None = None) -> list[np.ndarray]:
    """Models of both views and of their combination.

    ``good`` is 1, 0 or NaN where unlabelled; labelled rows marked in ``apart`` only calibrate.
    ``pool`` gives the ``lessons`` of unlabelled documents that are stored elsewhere, instead of those in ``views``.
    """
    learn, check, open_ = ~np.isnan(good) & ~apart, ~np.isnan(good) & apart, np.isnan(good)
    pool = pool or (lambda *now: lessons([view[open_] for view in views], *now))
    models = [fitted(view[learn], good[learn]) for view in views]
    for _ in range(rounds):
        scales = [fitted(_odds(view[check], model)[:, None], good[check]) for view, model in zip(views, models)]
        models = [fitted(view[learn], good[learn], lesson, model) for view, model, lesson in zip(views, models, pool(models, scales))]
    scores = np.stack([_odds(view, model) for view, model in zip(views, models)], axis=1)
    return [*models, fitted(scores[check], good[check])]


def stored_lessons(pool: DataFrame, split: int, width: int) -> Callable[[list[np.ndarray], list[np.ndarray]], list[np.ndarray]]:
    """``lessons`` over all rows of ``pool``: features ``x``, of which the first ``split`` of ``width`` are of the first view.

    Tasks emit their sums by line, and lines are added up apart, so the driver gets one sum however many tasks there are.
    """
    schema = "line int, sums array<double>"
    lines = lambda numbers, sums: pa.RecordBatch.from_arrays(
        [pa.array(numbers, pa.int32()), pa.array(list(sums), pa.list_(pa.float64()))], names=["line", "sums"])

    def over_all(models: list[np.ndarray], scales: list[np.ndarray]) -> list[np.ndarray]:
        def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, width)
                    new = lessons([x[:, :split], x[:, split:]], models, scales)
                    total = new if total is None else [a + b for a, b in zip(total, new)]
            if total is not None:
                rows = [row for part in total for row in part]
                yield lines(range(len(rows)), rows)

        def added(table: pa.Table) -> pa.Table:
            sums = table.column("sums").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
            return pa.Table.from_batches([lines([table.column("line")[0].as_py()], [sums.sum(axis=0)])])

        found = {r.line: r.sums for r in pool.mapInArrow(of_task, schema).groupBy("line").applyInArrow(added, schema).collect()}
        sizes = [split + 1, width - split + 1]
        first = [0, sizes[0] + 2]
        return [np.array([found.get(at + i, np.zeros(n)) for i in range(n + 2)]) for at, n in zip(first, sizes)]

    return over_all


def _sketch():
    """A number that near copies of a text mostly share: the two lowest hashes of its word triples."""
    @F.arrow_udf(T.LongType())
    def sketch(texts: pa.Array) -> pa.Array:
        words = [_split(t.as_py()) for t in texts]
        lowest = [sorted({zlib.crc32(b" ".join(three)) for three in zip(w, w[1:] or w, w[2:] or w)})[:2] for w in words]
        return pa.array([sum(h << 31 * i for i, h in enumerate(two)) for two in lowest], pa.int64())

    return sketch


def _telling_words(sample: DataFrame) -> list[str]:
    """The words whose presence tells good from bad documents best."""
    @F.arrow_udf(T.ArrayType(T.StringType()))
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array([[w.decode("utf-8", "replace") for w in words_of(t.as_py()) if len(w) < 60] for t in texts], pa.list_(pa.string()))

    totals = sample.agg(F.sum("good"), F.sum(1 - F.col("good"))).first()
    with_word = sample.select("good", F.explode(distinct_words("text")).alias("word"))
    counts = with_word.groupBy("word").agg(F.sum("good").alias("g"), F.sum(1 - F.col("good")).alias("b")).where("g + b >= 5")
    cells = [F.col("g") + 0.5, totals[0] - F.col("g") + 0.5, F.col("b") + 0.5, totals[1] - F.col("b") + 0.5]
    odds = F.abs(F.log(cells[0] / cells[1] / (cells[2] / cells[3]))).alias("odds")
    found = (counts.select("word", odds, F.sqrt(sum((1 / c for c in cells), F.lit(0.0))).alias("error"))
             .where((F.col("odds") >= LEAST_ODDS) & (F.col("odds") >= LEAST_Z * F.col("error"))))
    return [r.word for r in found.orderBy(F.desc(F.col("odds") / F.col("error")), "word").limit(WORDS).collect()]


def toxic_marks(sample: DataFrame) -> dict[str | None, set[bytes]]:
    """Traits of toxic documents by language, from columns text, lang and toxic.

    Chance alone would give a language less than one such trait: the bound on the
    odds of so many toxic documents among those with a trait is below one in the
    number of traits tried. A trait gives way to a shorter beginning that marks more
    documents, as single forms of a word also turn up elsewhere.
    """
    @F.arrow_udf(T.ArrayType(T.BinaryType()))
    def traits(texts: pa.Array) -> pa.Array:
        return pa.array([[w for w in traits_of(_split(t.as_py())) if len(w) < 60] for t in texts], pa.list_(pa.binary()))

    shares = {r.lang: r.share for r in sample.groupBy("lang").agg(F.avg("toxic").alias("share")).collect() if 0 < r.share < 1}
    counts = stored(sample.select("lang", "toxic", F.explode(traits("text")).alias("trait")).groupBy("lang", "trait")
                    .agg(F.count("*").alias("n"), F.sum("toxic").alias("k")).where("n >= 3"), "traits")
    tried = {r.lang: r["count"] for r in counts.groupBy("lang").count().collect()}
    found: dict[str | None, dict[bytes, int]] = {}
    for r in counts.where(F.col("k") >= TOXIC_SHARE * F.col("n")).toLocalIterator():
        if r.lang in shares:
            share, others = shares[r.lang], r.n - r.k
            surprise = r.k * np.log(r.k / r.n / share) + (others * np.log(others / r.n / (1 - share)) if others else 0)
            if r.k / r.n > share and surprise >= np.log(tried[r.lang]):
                found.setdefault(r.lang, {})[bytes(r.trait)] = r.k
    beginnings = lambda trait: [trait[:n] + b"-" for n in STEMS if n < len(trait.rstrip(b"-"))]
    return {lang: {trait for trait, k in of.items() if all(of.get(b, 0) <= k for b in beginnings(trait))} for lang, of in found.items()}


def spread_over_languages(ids: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of ``ids`` (doc_id, lang, ...): all of small languages, equal numbers of others."""
    group = F.pmod(F.xxhash64("lang"), F.lit(1024))
    sizes = {r.language: r["count"] for r in ids.groupBy(group.alias("language")).count().collect()}
    left, each = most, most
    for i, size in enumerate(sorted(sizes.values())):
        each = left / (len(sizes) - i)
        if size > each:
            break
        left, each = left - size, most
    large = [(g, each / size) for g, size in sizes.items() if size > each]
    if not large:
        return ids
    share = F.create_map(*(F.lit(x) for pair in large for x in pair))[group]
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    return ids.where(F.coalesce(share, F.lit(1.0)) > place)


def trained(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Fit both classifiers; None when the labels are all of one kind."""
    good = F.when((F.col("quality") == 1) & (F.col("toxic") == 0), 1).otherwise(0)
    known = (labels.where("doc_id is not null and quality is not null and toxic is not null").select("doc_id", "toxic", good.alias("good"))
             .groupBy("doc_id").agg(F.min("good").alias("good"), F.max("good").alias("most"), F.max(F.when(F.col("toxic") == 0, 0).otherwise(1)).alias("toxic"))
             .where("good = most").drop("most"))
    ids = docs.groupBy("doc_id").agg(F.min("lang").alias("lang"))
    chosen = stored(spread_over_languages(ids.join(known, "doc_id"), LABELLED).select("doc_id", "good", "toxic"), "sample-ids")
    # About LABELLED ids are broadcast.
    sample = stored(docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
                    .withColumn("sketch", _sketch()("text")).dropDuplicates(["sketch", "good"]), "sample")
    if sample.select("good").distinct().count() < 2:
        return None
    words = {w.encode(): i for i, w in enumerate(_telling_words(sample))}
    marks = toxic_marks(sample)

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def seen(texts: pa.Array, langs: pa.Array) -> pa.Array:
        return pa.array([np.concatenate(features(t.as_py(), l.as_py(), words, marks)).astype(np.float32)
                         for t, l in zip(texts, langs)], pa.list_(pa.float32()))

    rows = sample.select("doc_id", "good", seen("text", "lang").alias("x")).orderBy("doc_id").toArrow()
    x = rows.column("x").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    label = rows.column("good").to_numpy().astype(float)
    apart = np.zeros(len(label), bool)
    for kind in (0, 1):  # a quarter of either kind; with one row of a kind, it serves for both
        apart[np.flatnonzero(label == kind)[::4]] = True
    if any((label[~apart] == kind).sum() == 0 for kind in (0, 1)):
        return None
    # Texts stay out of the shuffle, and documents that look the same to both views count once.
    pool = stored(docs.select("doc_id", seen("text", "lang").alias("x")).join(known.select("doc_id"), "doc_id", "left_anti")
                  .select("x").distinct(), "unlabelled")
    split = len(words) + 2
    return Model(words, marks, *co_trained([x[:, :split], x[:, split:]], label, apart, pool=stored_lessons(pool, split, x.shape[1])))


def with_scores(docs: DataFrame, labels: DataFrame, column: str = "scores") -> DataFrame:
    """``docs`` with a struct: text and metadata (odds in either view) and score, the chance of being good.

    ``column`` must not be a column of ``docs``.
    """
    kind = T.StructType([T.StructField(name, T.DoubleType()) for name in ("text", "metadata", "score")])
    model = trained(docs, labels)
    if model is None:
        return docs.withColumn(column, F.struct(F.lit(0.0).alias("text"), F.lit(0.0).alias("metadata"), F.lit(1.0).alias("score")))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(kind)
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        m = shared.value
        for texts, langs in batches:
            x = [features(t.as_py(), l.as_py(), m.words, m.marks) for t, l in zip(texts, langs)]
            odds = [_odds(np.stack([row[i] for row in x]), part) for i, part in enumerate((m.by_text, m.by_metadata))] if x else [np.zeros(0)] * 2
            scores = _chance(_odds(np.stack(odds, axis=1), m.combined))
            yield pa.StructArray.from_arrays([pa.array(v, pa.float64()) for v in (*odds, scores)], names=["text", "metadata", "score"])

    return docs.withColumn(column, score(*(F.col(c).cast("string") for c in ("text", "lang"))))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score ``KEEP_FROM`` or more, with their own columns."""
    scores = unused_name(docs, "scores")
    return with_scores(docs, labels, scores).where(F.col(f"{scores}.score") >= KEEP_FROM).drop(scores)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document of ``documents``, learnt from ``labels``, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    scored = with_scores(docs, read_table(spark, folder, "labels"))
    return scored.select("doc_id", F.col("scores.text").alias("text_odds"), F.col("scores.metadata").alias("metadata_odds"),
                         "scores.score", (F.col("scores.score") >= KEEP_FROM).alias("keep"))
