import hashlib
import random

import pytest

from tickwise.llm import repeated_passages
from tickwise.llm.repeated_passages import unrepeated_documents, without_repeated_passages


def expected(docs):
    """Every 100-byte string looked up among all that start earlier. ids are distinct."""
    seen, out = set(), []
    for doc_id, text in sorted(docs, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            string = data[i:i + 100]
            if string in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def some_documents(rng):
    """Made-up texts that share passages of all lengths around the limit."""
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [letters(n) for n in (60, 95, 99, 100, 101, 130, 160, 400)]
    docs = [(0, None), (1, ""), (2, "a" * 99), (3, "a" * 350), (4, "ab" * 120), (5, "a" * 100), (6, letters(3000))]
    docs += [(i, "".join(letters(rng.randint(0, 70)) + rng.choice(shared) for _ in range(rng.randint(1, 5)))) for i in range(7, 90)]
    docs += [(100 + i, shared[2] + letters(3)) for i in range(40)] + [(150 + i, docs[40][1]) for i in range(10)]
    return docs


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_equals_a_plain_search(spark, tmp_path, partitions):
    docs = some_documents(random.Random(partitions))
    spark.createDataFrame(docs, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert sorted(tuple(r) for r in unrepeated_documents(spark, str(tmp_path)).collect()) == expected(docs)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_texts_longer_than_a_piece(spark):
    rng = random.Random(5)
    once = "".join(rng.choices("abcdefgh ", k=1 << repeated_passages.PIECE_BITS))
    docs = [(1, once + "x" + once[:5000]), (2, "y" + once[-3000:] + "z")]
    got = without_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).select("doc_id", "passages.*").collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in got} == {
        1: ((once + "x").encode(), 5000, 1), 2: (b"yz", 3000, 1)}


def test_odd_rows_and_clashing_names(spark):
    # Made-up rows: missing and repeated ids, repeated rows.
    text, other = "".join(map(str, range(80))), "other " * 5
    rows = [(None, text, "p"), (3, text, "q"), (3, other, "r"), (3, text, "q"), (2, "x" + text, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places string")
    out = without_repeated_passages(docs)
    assert out.columns == ["doc_id", "text", "places", "passages"]
    got = sorted(((r.doc_id or 0, r.text, bytes(r.passages.kept)) for r in out.collect()))
    assert got == sorted([(0, text, text.encode()), (3, text, b""), (3, text, b""), (3, other, other.encode()), (2, "x" + text, b"x")])
    assert without_repeated_passages(docs.limit(0)).count() == 0
