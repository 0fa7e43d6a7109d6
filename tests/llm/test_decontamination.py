import hashlib
import re

import pytest

from tickwise.llm import decontamination
from tickwise.llm.decontamination import benchmark_overlap, with_benchmark_hits, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items, window=13):
    """Every window of every item compared with every place in every document."""
    out = []
    for doc_id, text in docs:
        w, hit, found = plain_words(text), set(), set()
        places = {}
        for n in {min(window, len(plain_words(t))) for _, t in items} - {0}:
            for i in range(len(w) - n + 1):
                places.setdefault(tuple(w[i:i + n]), []).append(i)
        for item_id, item in items:
            v = plain_words(item)
            n = min(window, len(v))
            for j in range(len(v) - n + 1 if v else 0):
                for i in places.get(tuple(v[j:j + n]), []):
                    hit |= set(range(i, i + n))
                    found.add(item_id)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


LONG = " ".join(f"w{i}" for i in range(40))
# Made-up rows: null and empty texts, overlapping windows, a one-word item, accents, repeated rows.
DOCS = [(1, None), (2, ""), (3, f"Before, {LONG.upper()}! after"), (4, "Über und über: ÜBER"), (5, "x " * 20_000 + LONG),
        (6, " ".join(LONG.split()[5:17])), (3, f"Before, {LONG.upper()}! after"), (7, "only... seven")]
ITEMS = [(10, LONG), (9, "über"), (11, None), (12, "..."), (8, " ".join(LONG.split()[20:36])), (13, "Only seven")]


@pytest.mark.parametrize("limit", [decontamination.AUTOMATON_CHARS, 60])
def test_hits_equal_a_plain_search(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", limit)
    spark.createDataFrame(DOCS, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted((tuple(r) for r in benchmark_overlap(spark, str(tmp_path)).collect()), key=str) == expected(DOCS, ITEMS)


def test_spans_map_to_the_original_text(spark):
    docs = spark.createDataFrame([(1, "Née; the Quick, brown FOX.")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "the quick brown fox")], "item_id long, text string")
    span = with_benchmark_hits(docs, items).first().benchmark_hits.spans[0]
    assert docs.first().text[span.start:span.end] == "the Quick, brown FOX"


def test_clean_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in DOCS], "doc_id long, text string, benchmark_hits string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = without_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in expected(DOCS, ITEMS) if not r[5])


def test_no_documents_and_no_items(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert without_contaminated(docs, none).count() == len(DOCS)
    assert without_contaminated(docs.limit(0), none).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_documents(spark, data_root, folder):
    read = lambda t: [tuple(r)[:2] for r in spark.read.parquet(f"{data_root}/{folder}/{t}.parquet").collect()]
    got = sorted((tuple(r) for r in benchmark_overlap(spark, f"{data_root}/{folder}").collect()), key=str)
    assert got == expected(read("documents"), read("benchmark"))


def test_large_benchmarks_are_read_group_by_group(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", 1000)
    items = [(i, f"item {i:03} " * 3) for i in range(200)]
    passes = decontamination._passes(spark.createDataFrame(items, "item_id long, text string"))
    groups = [next(passes), *passes]
    assert sorted(item for group in groups for item in group) == items
    assert all(sum(len(text) for _, text in group) <= 1000 for group in groups) and len(groups) < 12
