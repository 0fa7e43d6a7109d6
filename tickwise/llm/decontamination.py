"""Find benchmark passages in documents with one Aho-Corasick automaton.

Texts are lower-cased (A to Z) and cut into words: runs of digits, letters and
characters beyond ASCII. A window is 13 consecutive words of a benchmark item,
or all words of a shorter one. The automaton holds every window, written with
one character per known word, so a document is scanned once, word by word, and
matches map back to character offsets of the original text.

A null text has no words, and an item without words has no window. Every
document row gives one result row, repeated ones too. Without benchmark items
nothing is hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.tables import read_table, stored, unused_name

WINDOW = 13
#: A document is contaminated when at least one word in this many is hit.
HIT_SHARE = 20
#: Characters of benchmark text in one automaton, which then takes up to about
#: 200 MB in a Python worker. A larger benchmark is scanned for in several passes.
AUTOMATON_CHARS = 2_000_000

FOUND = ("struct<n_words:bigint, spans:array<struct<first_word:bigint, end_word:bigint, start:bigint, end:bigint>>,"
         " items:array<bigint>>")
#: A word before lower-casing.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_AS_WORDS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_AS_WORDS).split()


class WindowFinder:
    """All windows of some benchmark items in one automaton over words."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        import ahocorasick

        self.letters: dict[bytes, str] = {}
        owners: dict[str, set[int | None]] = {}
        for item_id, text in items:
            coded = "".join([self._letter(word) for word in words(text)])
            for i in range(max(1, len(coded) - window + 1) if coded else 0):
                owners.setdefault(coded[i:i + window], set()).add(item_id)
        self.automaton = ahocorasick.Automaton()
        for coded, ids in owners.items():
            self.automaton.add_word(coded, (len(coded), ids - {None}))
        self.automaton.make_automaton()
        self.empty = not owners

    def _letter(self, word: bytes) -> str:
        n = len(self.letters) + 1
        return self.letters.setdefault(word, chr(n if n < 0xD800 else n + 0x800))

    def find(self, text: str | None, spans: list[dict], items: list[int]) -> dict:
        """Merge the windows found in ``text`` with spans and items found before."""
        found = words(text)
        new: list[tuple[int, int]] = []
        ids = set(items)
        if not self.empty:
            for last, (length, owners) in self.automaton.iter("".join(map(self.letters.get, found, repeat("\0")))):
                first, end = last - length + 1, last + 1
                while new and first <= new[-1][1]:
                    first = min(first, new.pop()[0])
                new.append((first, end))
                ids |= owners
        merged = _union([*new, *((s["first_word"], s["end_word"]) for s in spans)])
        if merged:
            at = [m.span() for m in _WORD.finditer(text)]
            merged = [{"first_word": a, "end_word": b, "start": at[a][0], "end": at[b - 1][1]} for a, b in merged]
        return {"n_words": len(found), "spans": merged, "items": sorted(ids)}


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _finder(spark: SparkSession, items: list[tuple[int | None, str | None]], window: int):
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        finder = WindowFinder(shared.value, window)
        kind = None
        for texts, spans, ids in batches:
            kind = kind or pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct(
                [(n, pa.int64()) for n in ("first_word", "end_word", "start", "end")]))), ("items", pa.list_(pa.int64()))])
            yield pa.array([finder.find(t.as_py(), s.as_py(), i.as_py()) for t, s, i in zip(texts, spans, ids)], kind)

    return find


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str | None]]]:
    """The benchmark's items in groups, each within the size of one automaton.

    A group is read when its turn comes. It joins parts that items are dealt to by
    hash, so only a part that is too large by itself makes a larger group.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    size = F.length(F.coalesce("text", F.lit("")))
    total = items.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    if total <= AUTOMATON_CHARS:
        yield [tuple(r) for r in items.collect()]
        return
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(16 * (total // AUTOMATON_CHARS + 1)))
    dealt = stored(items.withColumn("part", part), "benchmark-parts")
    groups: list[list[int]] = [[]]
    room = AUTOMATON_CHARS
    for number, chars in dealt.groupBy("part").agg(F.sum(size)).orderBy("part").collect():
        if chars > room and groups[-1]:
            groups.append([])
            room = AUTOMATON_CHARS
        groups[-1].append(number)
        room -= chars
    for numbers in groups:
        yield [tuple(r) for r in dealt.where(F.col("part").isin(numbers)).drop("part").collect()]


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, column: str = "benchmark_hits",
                        window: int = WINDOW) -> DataFrame:
    """``docs`` with a struct: number of words, hit spans (in words and characters), item ids.

    ``column`` must not be a column of ``docs``; all others pass unchanged.
    """
    nothing = F.expr("array()").cast("array<struct<first_word:bigint, end_word:bigint, start:bigint, end:bigint>>")
    found: tuple[Column, Column] = (nothing, F.expr("array()").cast("array<bigint>"))
    for k, items in enumerate(_passes(benchmark)):
        docs = stored(docs, "benchmark-hits") if k else docs
        docs = docs.withColumn(column, _finder(docs.sparkSession, items, window)(F.col("text").cast("string"), *found))
        found = (F.col(f"{column}.spans"), F.col(f"{column}.items"))
    return docs


def hit_words(hits: str) -> Column:
    return F.aggregate(f"{hits}.spans", F.lit(0).cast("long"), lambda n, s: n + s.end_word - s.first_word)


def is_contaminated(hits: str) -> Column:
    """At least one word and at least one in ``HIT_SHARE`` lies in a benchmark window."""
    return (hit_words(hits) > 0) & (HIT_SHARE * hit_words(hits) >= F.col(f"{hits}.n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with their own columns."""
    hits = unused_name(docs, "benchmark_hits")
    return with_benchmark_hits(docs, benchmark, hits).where(~is_contaminated(hits)).drop(hits)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its words, those in windows of ``benchmark`` items, and the items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_benchmark_hits(docs, read_table(spark, folder, "benchmark"), "hits")
    ids = F.array_sort(F.transform("hits.items", lambda i: i.cast("string")))
    return found.select("doc_id", "hits.n_words", hit_words("hits").alias("n_hit"),
                        F.size("hits.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
                        is_contaminated("hits").alias("contaminated"))
