"""Whitening against a dense eigenvalue solver and exact integers."""

from __future__ import annotations

import numpy as np
import pytest

from beatline.llm import whitening


@pytest.mark.parametrize("shape", ["random", "repeated", "blocks", "one", "two"])
def test_components_are_eigenvectors(shape):
    draw = np.random.default_rng(3)
    size = {"one": 1, "two": 2}.get(shape, 40)
    basis = np.linalg.qr(draw.standard_normal((size, size)))[0]
    values = np.sort(draw.random(size))[::-1] + 0.1
    if shape == "repeated":
        values[3:9], values[30:] = values[3], 0
    matrix = np.diag(values) if shape == "blocks" else basis @ np.diag(values) @ basis.T
    variances, vectors = whitening.leading_components((matrix + matrix.T) / 2, 32)
    wanted = np.linalg.eigvalsh(matrix)[::-1][:32]
    wanted = wanted[wanted > 1e-9]
    assert np.allclose(variances, wanted, rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(variances)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * variances, atol=1e-13)


def test_whitened_table(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.standard_normal((300, 12)) @ draw.standard_normal((12, 12)) / 5).astype(np.float32)
    odd = [None, [], [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), 1)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation int").repartition(5)
    model = whitening.fit(table, components=8, offset=1_000_000)
    got = whitening.whiten(table, model)
    assert got.columns == ["vec_id", "embedding", "whitened", "deviation"]
    got = sorted(got.collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in got] == [0, *range(300)]

    whole = [[int(np.floor(64 * float(c))) + 1_000_000 for c in vectors[r.vec_id]] for r in got]
    sums = [sum(column) for column in zip(*whole, strict=True)]
    assert [r.deviation for r in got] == [sum((301 * x - s) ** 2 for x, s in zip(v, sums, strict=True)) for v in whole]

    centred = np.array(whole, float) - np.array(sums) / 301
    variances, basis = np.linalg.eigh(centred.T @ centred / 301)
    wanted = centred @ basis[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    found = np.array([r.whitened for r in got])
    assert np.allclose(np.abs(found), np.abs(wanted), atol=1e-9)
    assert np.allclose(model.explained, variances[::-1][:8] / variances.sum())
    assert whitening.identity_error(table, model) < 1e-10


def test_tables_without_any_spread(spark):
    schema = "vec_id long, embedding array<double>"
    equal = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], schema)
    model = whitening.fit(equal)
    assert [(r.whitened, r.deviation) for r in whitening.whiten(equal, model).collect()] == [([], 0)] * 3
    assert whitening.identity_error(equal, model) == 0
    empty = equal.limit(0)
    assert whitening.whiten(empty, whitening.fit(empty)).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(i, [v]) for i, v in enumerate([0.0, 1e9, 2e9, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {r.deviation for r in whitening.whiten(table, whitening.fit(table)).collect()} == {None}
