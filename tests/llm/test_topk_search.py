import math

import numpy as np
import pytest


from tickwise.llm.topk_search import build_index, nearest_vectors, search


def expected(rows, every=50, k=5):
    """Every query scored against every row in whole numbers."""
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    asks = {}
    for i, v in whole:
        if i % every == 0:
            asks[i] = min(v, asks.get(i, v))
    cut = lambda x: max(-2 ** 63, min(2 ** 63 - 1, x))
    out = []
    for q, v in asks.items():
        best = sorted((-cut(sum(a * b for a, b in zip(v, w))), i) for i, w in whole if i != q)[:k]
        out += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    return sorted(out)


def test_odd_vectors(spark, tmp_path):
    # Made-up vectors: ties, copies, repeated ids, missing parts, other lengths, huge components.
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 8)]) for i in range(300)]
    rows += [(400 + i, rows[50][1]) for i in range(20)] + [(100, rows[3][1]), (450, None), (451, [1.0, None]), (452, [float("nan")] * 8),
             (453, [float("inf")] * 8), (None, [1.0] * 8), (500, []), (550, [0.5]), (600, [1e300] * 8), (601, [-1e300] * 8)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(tuple(r) for r in nearest_vectors(spark, str(tmp_path)).collect()) == expected(rows)


@pytest.mark.parametrize("n", [3, 5000])
def test_blocks_and_small_tables(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i, [float(x) for x in v / np.linalg.norm(v)]) for i, v in enumerate(rng.normal(0, 1, (n, 16)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(2)
    assert sorted(tuple(r) for r in search(build_index(df), df.where("vec_id % 500 = 0")).collect()) == expected(rows, 500)


def test_empty(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert search(build_index(none), none).count() == 0


def test_shared_vectors(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(tuple(r) for r in nearest_vectors(spark, odd).collect()) == expected(rows)


def test_queries_are_not_broadcast(spark):
    rows = [(i, [i / 100, 1 - i / 100]) for i in range(100)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search(build_index(df), df.where("vec_id % 50 = 0"))
    assert len(found.collect()) == 10
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
