from collections import Counter

import numpy as np
import pytest

from tickwise.llm import source_mixing
from tickwise.llm.source_mixing import mixed, shard_draws, source_mix, targets


def test_targets_share_the_excess_again():
    assert targets([100, 10, 10], [1, 2, 3]) == [60, 30, 30]
    assert targets([60, 60, 60], [1, 2, 3]) == [30, 60, 90]
    assert targets([0, 0], [1, 2]) == [0, 0]
    assert targets([], []) == []


@pytest.mark.parametrize("n_shards", [1, 2, 7, 64])
def test_shards_split_all_draws(n_shards):
    draws = np.array([1000, 0, 17, 333])
    parts = [shard_draws(draws, s, n_shards) for s in range(n_shards)]
    assert (sum(count for _, count in parts) == draws).all()
    for source in range(len(draws)):
        at = 0
        for first, count in parts:
            assert first[source] == at
            at += count[source]
    sizes = [count.sum() for _, count in parts]
    assert max(sizes) - min(sizes) <= 6


def rows():
    """Made-up documents: sources of very different sizes, a missing source, texts without words."""
    out = [(i, "w " * (1 + i % 17), f"s{i % 40 % 9 % 4}", 0) for i in range(3000)]
    return out + [(5000 + i, "a b c", None, 0) for i in range(30)] + [(6000, None, "s0", 0), (6001, " \n", "é", 0), (6002, "x", "é", 0), (None, "y", "é", 0)]


def test_taken_words_come_near_the_targets(spark, tmp_path):
    spark.createDataFrame(rows(), "doc_id long, text string, source string, size int").write.parquet(f"{tmp_path}/documents.parquet")
    got = source_mix(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((r[0], len((r[1] or "").split())) for r in rows())
    assert all(r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size for r in got)
    source = {r[0]: r[2] for r in rows()}
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    assert [target[s] for s in names] == pytest.approx(targets([sizes[s] for s in names], [1, 2, 3] * 2))
    assert all(abs(taken[s] - target[s]) <= 60 for s in names)
    assert {r.source_size for r in got} == set(sizes.values())
    assert sorted(map(str, source_mix(spark, str(tmp_path)).collect())) == sorted(map(str, got))


def test_the_mix_holds_what_was_taken(spark, monkeypatch):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string, row int")
    out = mixed(docs, shard_words=2000)
    assert out.columns == docs.columns
    times = Counter(r.doc_id for r in out.collect())
    mix = source_mixing.mixture(docs, shard_words=2000)
    assert mix.n_shards > 5
    wanted = mix.sizes.join(mix.draws, ["source_no", "block"]).collect()
    assert times == Counter({r.doc_id: len(r.shards) for r in wanted})


def test_no_documents(spark):
    assert mixed(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
