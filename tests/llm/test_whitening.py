from __future__ import annotations

import math

import numpy as np
import pytest

from tidemark.llm import whitening


@pytest.fixture()
def vectors(spark):
    def make(rows):
        return spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, component int")

    return make


@pytest.mark.parametrize("values", [[9, 5, 2, 1], [4, 4, 4, 1], [3, 3 - 1e-9, 1, 0], [2, 0, 0, 0], [1e6, 1, 1e-2, 1e-2], [0, 0, 0, 0]])
def test_components_equal_a_full_decomposition(values):
    random = np.random.default_rng(3)
    turn = np.linalg.qr(random.normal(size=(40, 40)))[0][:4]
    matrix = turn.T @ np.diag(values) @ turn
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 6)
    expected = [v for v in sorted(values, reverse=True) if v > 1e-9]
    assert len(found) == len(expected) and np.allclose(found, expected, rtol=1e-6)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-7)
    assert np.abs(matrix @ vectors.T - vectors.T * found).max(initial=0) <= 1e-10 * max(values)


def test_pivots_count_positive_eigenvalues():
    random = np.random.default_rng(5)
    for size in (1, 2, 3, 8, 30):
        matrix = random.normal(size=(size, size))
        matrix += matrix.T
        assert whitening.positive_pivots(matrix) == (np.linalg.eigvalsh(matrix) > 0).sum()
    assert whitening.positive_pivots(np.array([[0.0, 1.0], [1.0, 0.0]])) == 1


def test_whitening_equals_a_plain_version(vectors):
    random = np.random.default_rng(1)
    own = (random.normal(size=(200, 6)) * [3, 2, 1, 1, 0.5, 0] + 7).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(own)] + [(200, own[0].tolist()), (200, own[0].tolist()), (None, [0.0] * 6)]
    odd = [(300, None), (301, [1.0, None]), (302, [math.nan] * 6), (303, [math.inf] * 6), (304, [1.0]), (305, [])]
    result = whitening.whiten(vectors(rows + odd), k=4).collect()
    assert len(result) == 4 * len(rows) and {r.component for r in result} == {1, 2, 3, 4}
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in rows])
    centred = x - x.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / len(x))
    expected = {}
    for (vec_id, _), row, c in zip(rows, x.tolist(), centred):
        deviation = sum((len(x) * a - b) ** 2 for a, b in zip(row, x.sum(axis=0).tolist()))
        expected[vec_id] = deviation, np.abs(c @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    for r in result:
        deviation, whitened = expected[r.vec_id]
        assert (r.n, r.deviation) == (len(x), deviation)
        assert abs(r.whitened) == pytest.approx(whitened[r.component - 1], abs=1e-8)
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum()) and r.identity_error < 1e-9


def test_vectors_without_variance_give_no_rows(vectors):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        assert whitening.whiten(vectors(rows), k=2).count() == 0


def test_large_entries_keep_their_exact_distance():
    fitted = whitening.Whitener(3, [3 * 10**12, 0], np.zeros(0), np.zeros((0, 2)), 0.0)
    assert fitted.deviations(np.array([[10**12, 5], [0, 0]])) == [225, None]
