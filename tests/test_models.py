"""Model laws: cut trees, the seasonal model and the kernel regression solver."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatline.operators import svr, tree


@pytest.fixture(scope="module")
def grid_rows(spark):
    rng = np.random.default_rng(3)
    # made-up cells: two categorical slots and a day number, label with noise
    rows = []
    for i in range(600):
        a = int(rng.integers(0, 2))
        day = float(rng.integers(1, 29))
        label = float(3 * a + (day % 7) + rng.normal())
        rows.append(([float(a), float(1 - a), day], label))
    return spark.createDataFrame(rows, "features array<double>, label double")


def test_train_error_never_rises_with_depth(spark, grid_rows):
    nodes = tree.fit_deep_tree(spark, grid_rows)
    scored = grid_rows.withColumn("g", F.lit(0)).withColumn("tag", F.lit("train"))
    errors = tree.grid_errors(scored, {0: nodes}, list(range(1, 12)), [2]).orderBy("max_depth").collect()
    mses = [r["mse"] for r in errors]
    assert all(b <= a + 1e-12 for a, b in zip(mses, mses[1:]))


def test_unbounded_tree_predicts_cell_means(spark, grid_rows):
    nodes = tree.fit_deep_tree(spark, grid_rows)
    pdf = grid_rows.toPandas()
    x = np.stack(pdf["features"].to_numpy())
    preds = tree.cut_predictions(nodes.paths(x), tree.MAX_DEPTH, 2)
    cells = pdf.assign(key=[tuple(v) for v in pdf["features"]]).groupby("key")["label"].transform("mean")
    assert np.allclose(preds, cells.to_numpy())
    assert preds.min() >= pdf["label"].min() - 1e-9 and preds.max() <= pdf["label"].max() + 1e-9


def test_min_split_size_stops_small_nodes(spark, grid_rows):
    nodes = tree.fit_deep_tree(spark, grid_rows)
    x = np.stack(grid_rows.toPandas()["features"].to_numpy())
    paths = nodes.paths(x)
    huge = tree.cut_predictions(paths, tree.MAX_DEPTH, 10_000)
    assert np.allclose(huge, nodes.prediction[0])


def _objective(coef, phi, y, c, eps):
    r = y - phi @ coef
    return 0.5 * float(coef[:-1] @ coef[:-1]) + c * np.maximum(np.abs(r) - eps, 0.0).sum()


def test_svr_reaches_the_minimum(spark):
    rng = np.random.default_rng(5)
    # made-up regression rows
    x = rng.normal(size=(300, 2))
    y = 2 * x[:, 0] - x[:, 1] ** 2 + 0.3 * rng.normal(size=300)
    rows = spark.createDataFrame([(0, [float(a), float(b)], float(t)) for (a, b), t in zip(x, y)], "grp int, x array<double>, label double")
    fmap = svr.FeatureMap("poly", 2, gamma=0.5, coef0=1.0, degree=2)
    coef = svr.fit_many(rows, {0: fmap}, {0: 10.0}, tolerance=1e-6)[0]
    phi = np.hstack([fmap.transform(x), np.ones((len(y), 1))])
    best = _objective(coef, phi, y, 10.0, svr.EPSILON)
    for _ in range(200):
        step = rng.normal(size=coef.shape) * 1e-3
        assert _objective(coef + step, phi, y, 10.0, svr.EPSILON) >= best * (1 - 1e-5)


def _exact_values(gram, y, c, eps):
    """f at each row for the exact dual solution: move weight between the two rows that gain most."""
    n = len(y)
    sign, row = np.repeat([1.0, -1.0], n), np.tile(np.arange(n), 2)
    weight, score = np.zeros(2 * n), np.tile(y, 2) - sign * eps
    while True:
        i = np.argmax(np.where(np.where(sign > 0, weight < c, weight > 0), score, -np.inf))
        j = np.argmin(np.where(np.where(sign > 0, weight > 0, weight < c), score, np.inf))
        if score[i] - score[j] < 1e-5:
            return gram @ (weight[:n] - weight[n:]) + (score[i] + score[j]) / 2
        a, b = row[i], row[j]
        curve = max(gram[a, a] + gram[b, b] - 2 * gram[a, b], 1e-12)
        room = min(c - weight[i] if sign[i] > 0 else weight[i], weight[j] if sign[j] > 0 else c - weight[j])
        move = min((score[i] - score[j]) / curve, room)
        weight[i] += sign[i] * move
        weight[j] -= sign[j] * move
        score -= move * (gram[row, a] - gram[row, b])


@pytest.mark.parametrize("kernel, c, closeness", [("poly", 1.0, 0.02), ("poly", 100.0, 0.02), ("rbf", 1.0, 0.05), ("rbf", 100.0, 0.05)])
def test_errors_are_close_to_exact_fits(spark, kernel, c, closeness):
    rng = np.random.default_rng(3)
    # made-up counts that depend on three features
    x = rng.normal(size=(150, 3))
    y = np.round(6 + 2 * x[:, 0] + x[:, 1] * x[:, 2] + 2 * rng.standard_exponential(150))
    rows = spark.createDataFrame([(0, [float(v) for v in r], float(t)) for r, t in zip(x, y)], "grp int, x array<double>, label double")
    fmap = svr.FeatureMap(kernel, 3, gamma=1 / 3, coef0=3.0, degree=2, landmarks=x)
    phi = fmap.transform(x)
    coef = svr.fit_many(rows, {0: fmap}, {0: c})[0]
    found, exact = (np.abs(y - f) for f in (phi @ coef[:-1] + coef[-1], _exact_values(phi @ phi.T, y, c, svr.EPSILON)))
    assert found.mean() == pytest.approx(exact.mean(), rel=closeness)
    assert (found**2).mean() == pytest.approx((exact**2).mean(), rel=closeness)


def test_large_labels_take_no_more_rounds(spark):
    rng = np.random.default_rng(4)
    # made-up daily counts of a large city
    x = rng.normal(size=(1000, 3))
    y = np.round(300 * np.exp(0.8 * x[:, 0] + 0.5 * x[:, 1]) * rng.standard_exponential(1000))
    rows = spark.createDataFrame([(0, [float(v) for v in r], float(t)) for r, t in zip(x, y)], "grp int, x array<double>, label double")
    fmap = svr.FeatureMap("poly", 3, gamma=1 / 3, coef0=3.0, degree=3)
    coef = svr.fit_many(rows, {0: fmap}, {0: 100.0}, rounds=30)[0]
    assert np.isfinite(coef).all()


def test_equal_labels_are_fitted_and_unfinished_fits_are_errors(spark):
    rows = spark.createDataFrame([(0, [float(v)], 4.0) for v in range(20)], "grp int, x array<double>, label double")
    fmap = svr.FeatureMap("poly", 1, gamma=0.01, coef0=1.0, degree=2)
    coef = svr.fit_many(rows, {0: fmap}, {0: 10.0})[0]
    assert np.allclose(fmap.transform(np.arange(20.0)[:, None]) @ coef[:-1] + coef[-1], 4.0, atol=svr.EPSILON + 0.01)
    with pytest.raises(RuntimeError, match="didn't converge"):
        svr.fit_many(rows, {0: fmap}, {0: 10.0}, rounds=2)


def test_few_rounds_reach_the_minimum(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3))
    y = 40 * np.abs(x[:, 0]) + rng.exponential(20, 300)
    rows = spark.createDataFrame([(0, a.tolist(), float(b)) for a, b in zip(x, y)], "grp int, x array<double>, label double")
    fmap = svr.FeatureMap("poly", 3, gamma=1 / 3, coef0=3.0, degree=3)
    coef = svr.fit_many(rows, {0: fmap}, {0: 100.0}, rounds=10)[0]
    assert np.isfinite(coef).all()


def test_disk_use_does_not_grow_with_the_rounds(spark):
    rows = spark.createDataFrame([(0, [float(v)], float(v * v % 7)) for v in range(40)], "grp int, x array<double>, label double")
    fmap = svr.FeatureMap("poly", 1, gamma=0.01, coef0=1.0, degree=2)

    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    def left_after(rounds):
        before = shuffle_files()
        with pytest.raises(RuntimeError, match="didn't converge"):
            svr.fit_many(rows, {0: fmap}, {0: 10.0}, tolerance=0.0, rounds=rounds)
        time.sleep(1)  # files are deleted in the background
        return len(shuffle_files() - before)

    assert left_after(6) <= left_after(1)


def test_poly_features_reproduce_the_kernel():
    rng = np.random.default_rng(9)
    a, b = rng.normal(size=(5, 4)), rng.normal(size=(6, 4))
    fmap = svr.FeatureMap("poly", 4, gamma=0.3, coef0=3.0, degree=3)
    assert np.allclose(fmap.transform(a) @ fmap.transform(b).T, (0.3 * a @ b.T + 3.0) ** 3)


def test_span_reduced_poly_features_keep_the_kernel(spark):
    rng = np.random.default_rng(13)
    # made-up rows: a one-hot block of three categories plus two numbers
    cats = rng.integers(0, 3, size=200)
    x = np.hstack([np.eye(3)[cats], rng.normal(size=(200, 2))])
    x = (x - x.mean(0)) / x.std(0)
    rows = spark.createDataFrame([(0, [float(v) for v in r]) for r in x], "grp int, x array<double>")
    raw = svr.FeatureMap("poly", 5, gamma=0.2, coef0=1.0, degree=3)
    basis = svr.span_bases(rows, {0: raw})[0]
    assert basis.shape[1] < len(raw.terms)
    fmap = svr.FeatureMap("poly", 5, gamma=0.2, coef0=2.0, degree=3)
    reduced = svr.reduce_poly(fmap, basis)
    z = raw.raw(x) @ basis
    phi = reduced.transform(z)
    assert np.allclose(phi @ phi.T, (0.2 * x @ x.T + 2.0) ** 3, rtol=1e-8, atol=1e-6)


def _plain_error(x, y, depth):
    """Squared error of the greedy tree, grown by trying every split."""
    if depth == 0 or len(set(y)) == 1 or len(set(map(tuple, x))) == 1:
        return ((y - y.mean()) ** 2).sum()
    cuts = []
    for f in range(x.shape[1]):
        for low, high in zip(np.unique(x[:, f]), np.unique(x[:, f])[1:], strict=False):
            left = x[:, f] <= (low + high) / 2
            error = sum(((y[s] - y[s].mean()) ** 2).sum() for s in (left, ~left))
            cuts.append((round(error, 9), f, low, left))
    _, _, _, left = min(cuts, key=lambda c: c[:3])
    return _plain_error(x[left], y[left], depth - 1) + _plain_error(x[~left], y[~left], depth - 1)


@pytest.mark.parametrize("task_cells", [3, 4096])
def test_trees_match_trying_every_split(spark, task_cells):
    rng = np.random.default_rng(11)
    # made-up rows of two trees, with repeated feature vectors
    x, y = rng.integers(0, 4, (120, 3)).astype(float), rng.integers(0, 50, 120).astype(float)
    rows = spark.createDataFrame([(i % 2, x[i].tolist(), float(y[i])) for i in range(120)], "g int, features array<double>, label double")
    trees = tree.grow_trees(rows, task_cells=task_cells)
    for g in (0, 1):
        mine = x[g::2], y[g::2]
        for depth in (0, 1, 2, 3, 5, tree.MAX_DEPTH):
            error = ((mine[1] - trees[g].predict(mine[0], depth)) ** 2).sum()
            assert error == pytest.approx(_plain_error(*mine, min(depth, 50)))
            assert np.allclose(trees[g].predict(mine[0], depth, 9), tree.cut_predictions(trees[g].paths(mine[0]), depth, 9))


@pytest.mark.parametrize("task_cells", [1, 4096])
def test_exclusive_or_is_learnt_at_depth_two(spark, task_cells):
    rows = spark.createDataFrame([(0, [float(a), float(b)], float(a != b)) for a in (0, 1) for b in (0, 1)] * 2, "g int, features array<double>, label double")
    nodes = tree.grow_trees(rows, task_cells=task_cells)[0]
    assert nodes.depth == 2
    assert nodes.predict(np.array([[0, 0], [0, 1], [1, 0], [1, 1]], float)).tolist() == [0, 1, 1, 0]


def test_trees_grow_as_deep_as_needed(spark):
    rows = spark.createDataFrame([(0, [float(i)], float(3**i)) for i in range(33)], "g int, features array<double>, label double")
    nodes = tree.grow_trees(rows)[0]
    assert nodes.depth == 32
    assert nodes.predict(np.arange(33.0)[:, None]).tolist() == [float(3**i) for i in range(33)]
