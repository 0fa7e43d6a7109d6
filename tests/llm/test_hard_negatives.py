"""Hard negatives against a search through all pairs with Python's integers."""

import math
import random

import numpy as np
import pytest

from tickwise.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<double>, label int"


def _usable(row):
    vec_id, vector, label = row
    return None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector)


def _searched(rows, every):
    found = []
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in filter(_usable, rows)]
    for anchor, vector, label in {i: (i, v, y) for i, v, y in reversed(rows) if i % every == 0}.values():
        scored = [(-max(-2 ** 63, min(2 ** 63 - 1, sum(a * b for a, b in zip(vector, v)))), i, y) for i, v, y in rows if i != anchor]
        for p, positive, _ in sorted(s for s in scored if s[2] == label)[:5]:
            near = sorted(s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p)[:5]
            found += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(found)


def _mined(spark, rows, every):
    return sorted(map(tuple, mining.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), every).collect()))


@pytest.mark.parametrize("dims,scale", [(19, 0.3), (8, 1e6)])
def test_equals_a_search_through_all_pairs(spark, monkeypatch, dims, scale):
    monkeypatch.setattr(mining, "CHUNK_ROWS", 16)
    r = random.Random(3)
    centre = [r.gauss(0, scale) for _ in range(dims)]
    rows = [(i, [c + r.gauss(0, scale / 3) for c in centre], r.choice([0, 0, 0, 1, 2, -5])) for i in range(400)]
    got = _mined(spark, rows, 20)
    assert got == _searched(rows, 20) and len(got) > 100


def test_ties_and_odd_rows(spark):
    nan = float("nan")
    rows = [(i, [1.0, 0.5], i % 2) for i in range(30)]  # equal vectors: every score ties
    rows += [(30, None, 0), (31, [nan, 1.0], 1), (32, [None, 1.0], 1), (33, [1.0, 0.5], None), (None, [1.0, 0.5], 1)]
    rows += [(40, [0.9], 1), (41, [0.9, 0.5, 7.0], 1), (42, [], 1), (50, [-1.0, -1.0], 3), (51, [-1.0, -1.0], 3), (60, [1.0, 1.0], 9)]
    got = _mined(spark, rows, 10)
    assert got == _searched(rows, 10) and got


def test_repeated_ids_take_part_each(spark):
    rows = [(10, [1.0], 0), (10, [1.0], 0), (11, [1.0], 0), (11, [1.0], 0), (12, [0.9], 1), (12, [0.9], 1)]
    assert _mined(spark, rows, 10) == sorted([(10, 11, rank, 12, 65536, 58880) for rank in (1, 2)] * 2)


def test_empty_table(spark):
    assert _mined(spark, [], 10) == []


@pytest.mark.parametrize("bits", [1, 9, 31, 50])
def test_scores_of_any_size(bits):
    random_numbers = np.random.default_rng(bits)
    rows, anchors = (random_numbers.integers(-2 ** bits, 2 ** bits, (n, 21)) for n in (40, 6))
    want = rows.astype(object) @ anchors.T.astype(object)
    assert (mining.scores(anchors, mining.bit_planes(rows)) == want).all()
