"""Whitening against numpy on whole matrices."""

import numpy as np
import pytest

from tickwise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def _expected(vectors):
    """n, exact deviations, eigenvalues, components and coordinates, from Python integers and numpy."""
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)) + 1_000_000
    whole = [[int(v) for v in row] for row in x]
    n, sums = len(whole), [sum(column) for column in zip(*whole)]
    deviations = [sum((n * v - s) ** 2 for v, s in zip(row, sums)) for row in whole]
    centred = x - np.array(sums) / n
    e, v = np.linalg.eigh(centred.T @ centred / n)
    return n, deviations, e[::-1], centred @ v[:, ::-1] / np.sqrt(np.maximum(e[::-1], 1e-300))


def _coordinates(rows, kept):
    out = {}
    for r in rows:
        out.setdefault(r.vec_id, [None] * kept)[r.component - 1] = r.whitened
    return out


@pytest.mark.parametrize("size,dims", [(3000, 40), (50, 7)])
def test_equals_numpy(spark, size, dims):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(size, dims)) @ random.normal(size=(dims, dims)) / dims + 3).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA).repartition(3)
    rows = whitening.whitened(table).collect()
    kept = min(dims, whitening.COMPONENTS)
    n, deviations, e, coordinates = _expected(vectors)
    assert len(rows) == size * kept
    assert {r.n for r in rows} == {n} and len({r.identity_error for r in rows}) == 1
    assert rows[0].identity_error < 1e-6
    assert all(r.deviation == deviations[r.vec_id] for r in rows)
    assert all(r.explained == pytest.approx(e[r.component - 1] / e.sum(), rel=1e-9) for r in rows)
    found = _coordinates(rows, kept)
    got, want = np.array([found[i] for i in range(size)]), coordinates[:, :kept]
    want = want * np.sign((got * want).sum(axis=0))  # a component may point either way
    assert np.abs(got - want).max() < 1e-6


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0, 2.0], 1), (1, [1.0, 0.0, 2.0], 1), (None, [0.0, 1.0], None), (3, [0.5, 0.25, 2.0], 0),
            (4, None, 0), (5, [nan, 0.0, 0.0], 0), (6, [inf, 0.0, 0.0], 0), (7, [None, 0.0, 0.0], 0)]
    found = whitening.whitened(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.n for r in found} == {4}
    assert sorted(str(r.vec_id) for r in found if r.component == 1) == ["1", "1", "3", "None"]


def test_what_never_varies_has_no_coordinate(spark):
    rows = [(i, [float(i), 5.0], 0) for i in range(10)]
    found = whitening.whitened(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all((r.whitened is None) == (r.component == 2) for r in found)
    same = whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0], 0)], SCHEMA)).collect()
    assert [(r.deviation, r.whitened, r.explained) for r in same] == [(0, None, 0.0)] * 2


def test_empty_table(spark):
    empty = whitening.whitened(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert empty.count() == 0


def test_deviations_of_any_size():
    numbers = np.array([[2 ** 52, -2 ** 52], [3, 4]])
    assert whitening.squared_deviations(numbers, 2, [2 ** 52 + 3, 4 - 2 ** 52]) == [whitening.MOST] * 2
    assert whitening.squared_deviations(np.array([[1, 2], [3, 5]]), 2, [4, 7]) == [4 + 9, 4 + 9]
