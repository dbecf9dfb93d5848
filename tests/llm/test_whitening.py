"""Whitening against a covariance that is built in full."""

from __future__ import annotations

import math

import numpy as np
import pytest

from orderlens.llm.whitening import leading_eigenvectors, minres, whiten

SCHEMA = "vec_id bigint, embedding array<float>, n string"


def random_rows(rows: int, width: int) -> list[tuple]:
    draw = np.random.default_rng(5)
    spread = np.linspace(3, 1, width)
    return [(i, v.tolist(), "x") for i, v in enumerate((draw.standard_normal((rows, width)) * spread + 7).astype(np.float32))]


@pytest.mark.parametrize("width", [1, 3, 20, 150])
def test_solver_finds_the_leading_eigenpairs(width):
    draw = np.random.default_rng(width)
    rows = draw.standard_normal((3 * width, width))
    matrix = rows.T @ rows
    vectors, values = leading_eigenvectors(lambda block: matrix @ block, width)
    exact = np.linalg.eigvalsh(matrix)[::-1][: len(values)]
    assert len(values) == min(4, width)
    assert np.allclose(values, exact, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_minres_solves_indefinite_systems_column_by_column():
    matrix = np.diag([-3.0, -1.0, 2.0, 5.0, 7.0])
    right = np.random.default_rng(1).standard_normal((5, 3))
    assert np.allclose(matrix @ minres(lambda x: matrix @ x, right, 8, 1e-14), right)


def test_equals_a_direct_computation(spark):
    rows = random_rows(300, 6)
    rows += [(7, rows[7][1], "copy"), (900, rows[3][1], "same vector"), (None, rows[5][1], None)]
    bad = [(901, None, ""), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0], ""), (903, [math.nan] * 6, ""), (904, [math.inf] * 6, "")]
    found = whiten(spark.createDataFrame(rows + bad, SCHEMA).repartition(4)).collect()

    grid = np.floor(np.array([r[1] for r in rows], float) * 256).astype(np.int64)
    fitted = np.unique(grid, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * len(rows) and {r.n for r in found} == {n}
    deviation = {(r[0], int(((n * x - sums) ** 2).sum())) for r, x in zip(rows, grid)}
    assert {(r.vec_id, r.deviation) for r in found} == deviation
    place = {r[0]: x for r, x in zip(rows, grid)}
    signs = {}
    for r in found:
        vector, value = vectors[:, -r.component], values[-r.component]
        expected = (place[r.vec_id] - sums / n) @ vector / math.sqrt(value)
        sign = signs.setdefault(r.component, math.copysign(1, expected * r.whitened))
        assert r.whitened == pytest.approx(sign * expected, abs=1e-8)
        assert r.explained == pytest.approx(value / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_few_directions_give_few_components(spark):
    line = [(i, [float(i), 2.0 * i, 0.0], "") for i in range(9)]
    found = whiten(spark.createDataFrame(line, SCHEMA)).collect()
    assert {r.component for r in found} == {1} and len(found) == 9
    assert found[0].explained == pytest.approx(1)
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)).count() == 0


def test_short_vectors_end_in_zeros_and_far_ones_stay_exact(spark):
    rows = [(1, [1.0], ""), (2, [1.0, 0.0], ""), (3, [], ""), (4, [5.0, 1e12], "")]
    found = {(r.vec_id, r.component): r for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1, 1].whitened == found[2, 1].whitened and found[1, 1].n == 3
    assert found[4, 1].deviation is None and (3, 1) in found


def test_no_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
