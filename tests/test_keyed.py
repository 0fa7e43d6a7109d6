"""Keyed aggregates: literal pairs with known answers, odd values, and reference SQL."""

import math

import pytest

from tests.compare import assert_same, duck
from tickwise.operators import keyed
from tickwise.plans import keyed_queries as q
from tickwise.sources.lines import from_pairs


def _rows(df, key="key"):
    return {r[key]: r for r in df.collect()}


def test_mean_of_literal_pairs(spark):
    pairs = from_pairs(spark, [("a1", 30.0), ("b1", 30.0), ("a1", 40.0), ("a1", 20.0), ("b1", 50.0)])
    report = _rows(keyed.mean_report(pairs))
    assert report["a1"].average == 30.0 and report["b1"].average == 40.0
    assert report["a1"].line == "Key=a1 Average=30.0"
    sums = _rows(keyed.key_sum_count(pairs))
    assert (sums["a1"].total, sums["a1"].n) == (90.0, 3)


def test_gain_loss_and_rsi_of_literal_pairs(spark):
    pairs = from_pairs(spark, [("a1", v) for v in (30.0, -30.0, 40.0, -20.0, 50.0)])
    row = keyed.keyed_rsi(pairs).collect()[0]
    assert (row.gain, row.loss) == (120.0, 50.0)
    assert row.rsi == pytest.approx(70.58823529411765, rel=1e-15)
    lines = sorted(r.line for r in keyed.gain_loss_report(pairs).collect())
    assert lines == ["a1 - 120.0", "a1 - 50.0"]


def test_single_loss_sign(spark):
    # (gain, lone loss) pairs with their RSI with and without the sign quirk.
    pairs = from_pairs(spark, [("x", 3.0), ("x", -1.0), ("y", 1.0), ("y", -3.0),
                               ("z", 2.0), ("z", -2.0), ("w", 5.0), ("w", -1.0), ("w", -2.0)])
    plain = _rows(keyed.keyed_rsi(pairs))
    compat = _rows(keyed.keyed_rsi(pairs, compat=True))
    assert plain["x"].rsi == pytest.approx(75.0) and compat["x"].rsi == pytest.approx(150.0)
    assert plain["y"].rsi == pytest.approx(25.0) and compat["y"].rsi == pytest.approx(-50.0)
    assert plain["z"].rsi == pytest.approx(50.0) and compat["z"].rsi == float("-inf")
    assert plain["w"].loss == 3.0 and compat["w"].loss == 3.0


def test_odd_values(spark):
    rows = [("k", float("nan")), ("k", 1.0), ("n", None), ("n", None), ("z", 0.0), ("z", -0.0),
            ("i", float("inf")), ("i", float("-inf")), ("", 2.0), (" k", -1.0), ("K", 4.0)]
    pairs = spark.createDataFrame(rows, "key string, value double")
    sums = _rows(keyed.key_sum_count(pairs))
    assert math.isnan(sums["k"].total) and sums["n"].total is None and sums["n"].n == 0
    assert math.isnan(sums["i"].total)
    assert set(_rows(keyed.gain_totals(pairs))) == {"k", "i", "", "K"}
    assert _rows(keyed.gain_totals(pairs))["k"].gain == 1.0
    assert set(_rows(keyed.loss_totals(pairs))) == {"i", " k"}
    assert _rows(keyed.loss_totals(pairs))["i"].loss == float("inf")
    assert "n" not in _rows(keyed.mean_by_key(pairs))
    lines = {(r.key, r.kind): r.line for r in keyed.gain_loss_report(pairs).collect()}
    assert lines[("i", "gain")] == "i - Infinity"


def test_mean_times_count_equals_sum(spark, sf001):
    means = _rows(q.mean_by_key(spark, sf001))
    for row in q.key_sum_count(spark, sf001).collect():
        if row.n == 0:
            assert row.key not in means
        elif math.isfinite(row.total):
            assert means[row.key].mean * row.n == pytest.approx(row.total, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("name", ["key_sum_count", "mean_by_key", "gain_totals", "loss_totals",
                                  "loss_totals_compat", "keyed_rsi", "keyed_rsi_compat"])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    assert_same(getattr(q, name)(spark, folder), duck(folder, getattr(q, f"{name.upper()}_SQL")), ["key"])
