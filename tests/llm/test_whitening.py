"""Whitening against numpy's eigenvectors, on small vectors made up for the tests, odd ones included."""

import math

import numpy as np
import pytest

from summitry.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


@pytest.mark.parametrize("spectrum", [[5, 4, 3, 2, 1, 0.5], [3, 3, 3, 1, 1, 1], [7, 7 - 1e-12, 7 - 2e-12, 1e-3, 1e-9, 0], [2, 0, 0, 0, 0, 0]])
def test_components_equal_those_of_the_matrix(spectrum):
    draw = np.random.default_rng(3)
    turn = np.linalg.qr(draw.standard_normal((6, 6)))[0]
    matrix = turn.T @ np.diag(spectrum) @ turn
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_components(matrix, 4)
    want = [x for x in spectrum[:4] if x > 1e-10]
    assert np.allclose(values, want, atol=1e-13, rtol=1e-13)
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-13)


@pytest.mark.parametrize("size", [1, 2, 3, 64])
def test_components_of_any_size(size):
    draw = np.random.default_rng(size)
    x = draw.standard_normal((100, size)) * 50
    matrix = np.cov(x.T, bias=True).reshape(size, size)
    values, vectors = leading_components(matrix, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], rtol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-10)


def test_whitened_vectors_equal_a_plain_computation(spark):
    draw = np.random.default_rng(5)
    good = (draw.standard_normal((80, 8)) * draw.uniform(0.1, 2, 8)).astype(np.float32)
    rows = [(i, [float(v) for v in x], "own") for i, x in enumerate(good)]
    rows += rows[:1] * 30 + [(7, rows[3][1], None)]
    odd = [(100, None, ""), (101, [1.0] * 7 + [None], ""), (102, [math.nan] * 8, ""), (103, [math.inf] * 8, ""), (104, [], "")]
    other = [(200, [1.0, 2.0], ""), (201, [3.0, 5.0], ""), (300, [9.0], "")]
    found = whiten(spark.createDataFrame(rows + odd + other, SCHEMA).repartition(4)).collect()
    x = {tuple(math.floor(256 * v) for v in v2) for _, v2, _ in rows}
    fit = np.array(sorted(x), dtype=np.int64)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1].T
    mine = [r for r in found if r.vec_id < 100]
    assert len(mine) == 4 * len(rows)
    signs = {}
    vector_of = {i: v for i, v, _ in rows[:80]}
    for r in mine:
        if r.vec_id == 7:
            continue
        own = np.floor(256 * np.array(vector_of[r.vec_id])).astype(np.int64)
        want = (own - total / n) @ vectors[r.component - 1] / math.sqrt(values[r.component - 1])
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))
        assert abs(sign * want - r.whitened) < 1e-9
        assert (r.n, int(r.deviation)) == (n, int(((n * own - total) ** 2).sum()))
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-9
    # Two vectors of another length lie on one line; a single one varies along none.
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in found if r.vec_id >= 100) == [(200, 1, 1.0), (201, 1, 1.0)]


def test_nothing_to_whiten(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, ""), (2, [1.0, 2.0], "")], SCHEMA)).count() == 0


def test_large_entries_have_exact_deviations(spark):
    rows = spark.createDataFrame([(1, [3e9, 0.0], ""), (2, [0.0, 1.0], ""), (3, [0.0, 0.0], "")], SCHEMA)
    far = {r.vec_id: int(r.deviation) for r in whiten(rows).collect()}
    x = np.array([[3_000_000_000 * 256, 0], [0, 256], [0, 0]], dtype=object)
    assert far == {i + 1: sum((3 * a - b) ** 2 for a, b in zip(v, x.sum(axis=0))) for i, v in enumerate(x)}
