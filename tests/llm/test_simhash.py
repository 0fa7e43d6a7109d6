import numpy as np
import pytest
import xxhash

from tickwise.llm import simhash
from tickwise.llm.components import components
from tickwise.llm.simhash import document_groups, fingerprint_links, first_of_each_group, near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=3):
    """Smallest reachable position of each print, comparing every pair."""
    root = list(range(len(prints)))
    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return [top(i) for i in range(len(prints))]


def expected(docs):
    docs = sorted(docs, key=lambda r: (r[0] is None, r[0] or 0))
    prints = [plain_fingerprint(t) for _, t in docs]
    return sorted(((d, f"{p:016x}", docs[r][0]) for (d, _), p, r in zip(docs, prints, plain_components(prints))), key=str)


# Made-up rows: null, empty and blank texts, equal texts in other cases, a repeated id, a missing id, a long text.
ROWS = [(4, None), (2, ""), (9, " \n\t"), (5, "One two THREE four"), (3, "one two three four"), (7, "single"),
        (7, "another text altogether"), (None, "one  two three four"), (8, "long words " * 20_000), (6, "no-break space")]


def test_odd_rows(spark, tmp_path):
    spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, fingerprint int").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted((tuple(r) for r in document_groups(spark, str(tmp_path)).collect()), key=str) == expected(ROWS)


@pytest.mark.parametrize("short_run", [32, 2])
def test_links_connect_what_all_pairs_do(spark, monkeypatch, short_run):
    rng = np.random.default_rng(1)
    prints = [int(x) for x in rng.integers(0, 1 << 63, 60)]
    for _ in range(700):  # chains and clusters of a few flipped bits
        x = prints[rng.integers(0, len(prints))]
        for b in rng.integers(0, 64, rng.integers(1, 6)):
            x ^= 1 << int(b)
        prints.append(x)
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64)
    monkeypatch.setattr(simhash, "SHORT_RUN", short_run)
    found = [l for m in simhash.combinations(simhash._BLOCKS, 3) for l in _run_links(signed.view(np.uint64), sum(m))]
    position = {p: i for i, p in enumerate(prints)}
    root = list(range(len(prints)))
    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in found:
        assert (a ^ b).bit_count() <= 3
        x, y = sorted((top(position[a]), top(position[b])))
        root[y] = x
    assert [top(i) for i in range(len(prints))] == plain_components(prints)
    df = spark.createDataFrame([(int(x),) for x in signed], "fingerprint long")
    as_set = lambda pairs: {frozenset(p) for p in pairs}
    spark_links = [(int(np.int64(r.a).view(np.uint64)), int(np.int64(r.b).view(np.uint64))) for r in fingerprint_links(df).collect()]
    assert as_set(spark_links) >= as_set(found) if short_run == 32 else spark_links


@pytest.mark.parametrize("long_run", [5, 300])
def test_long_runs_are_split_without_losing_links(spark, monkeypatch, long_run):
    """All share their upper half; many differ by a few bits of the lower one."""
    monkeypatch.setattr(simhash, "LONG_RUN", long_run)
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 1 << 31, 300)]
    for _ in range(700):
        x = prints[rng.integers(0, len(prints))]
        for b in rng.integers(0, 31, rng.integers(1, 5)):
            x ^= 1 << int(b)
        prints.append(x)
    prints = sorted({x | 0x5A5A5A5A << 32 for x in prints})
    links = fingerprint_links(spark.createDataFrame([(x,) for x in prints], "fingerprint long"))
    assert links.where("bit_count(a ^ b) > 3").count() == 0
    found = {r.node: r.root for r in components(links).collect()}
    want = plain_components(prints)
    assert [found.get(x, x) for x in prints] == [prints[i] for i in want]


def _run_links(prints, mask):
    order = np.argsort(prints & np.uint64(mask), kind="stable")
    return [(int(a), int(b)) for links in simhash._links((prints & np.uint64(mask))[order], prints[order], 3) for a, b in links.T]


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(*r, "x", 1) for r in [*ROWS, ROWS[4]]], "doc_id long, text string, text_hash string, root int")
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    groups = {r[2] if r[0] != 7 else (r[1], 7) for r in expected(ROWS)}
    assert kept.count() == len(groups)
    assert first_of_each_group(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_documents(spark, data_root, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = document_groups(spark, f"{data_root}/{folder}").collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows)
