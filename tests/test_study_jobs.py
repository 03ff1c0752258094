"""The study's searches and reports on small made-up rows, against plain NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from beatline.operators import tree
from beatline.plans import study


@pytest.fixture
def made_up(spark, monkeypatch):
    rng = np.random.default_rng(21)
    x = rng.normal(size=(90, 3)) * [1, 30, 0.1]
    label = np.round(3 * (x[:, 0] > 0) + x[:, 1] / 10 + rng.normal(size=90), 3)
    split = np.where(np.arange(90) % 3 == 0, "test", "train")
    fold = np.arange(90) // 3 % 5
    rows = [
        ("current", "D", dt.date(2020, 1, 1) + dt.timedelta(days=i), x[i].tolist(), float(label[i]), i, str(split[i]), int(fold[i]) if split[i] == "train" else None)
        for i in range(90)
    ]
    schema = "feed string, police_district string, event_date date, features array<double>, label double, h bigint, split string, fold int"
    frame = spark.createDataFrame(rows, schema)
    monkeypatch.setattr(study, "split_rows", lambda *_: (frame, ["a", "b", "c"]))
    monkeypatch.setattr(study, "KNN_K", [1, 2, 3])
    monkeypatch.setattr(study, "TREE_DEPTHS", [1, 2, 3])
    monkeypatch.setattr(study, "TREE_SPLITS", [2, 9])
    return x, label, split, fold


def neighbours(x, y, new, k, weights, p):
    apart = np.abs(new[:, None] - x[None])
    distance = apart.sum(axis=2) if p == 1 else np.sqrt((apart**2).sum(axis=2))
    near = np.argsort(np.round(distance, 9), axis=1, kind="stable")[:, :k]
    d = np.take_along_axis(distance, near, axis=1)
    w = np.ones_like(d) if weights == "uniform" else np.where((d == 0).any(axis=1, keepdims=True), d == 0, 1 / np.maximum(d, 1e-300))
    return (w * y[near]).sum(axis=1) / w.sum(axis=1)


def test_neighbour_search_scales_anew_for_each_fold(spark, made_up):
    x, y, split, fold = made_up
    table = study.select_knn_model(spark, "").collect()
    assert len(table) == 12
    for r in table:
        errors = []
        for f in range(5):
            fits, val = (split == "train") & (fold != f), (split == "train") & (fold == f)
            mean, std = x[fits].mean(axis=0), x[fits].std(axis=0)
            found = neighbours((x[fits] - mean) / std, y[fits], (x[val] - mean) / std, r.k, r.weights, r.p)
            errors.append(np.abs(found - y[val]).mean())
        assert r.mean_val_mae == pytest.approx(np.mean(errors))
        assert r.std_val_mae == pytest.approx(np.std(errors))
        assert r.rank_mae == 1 + sum(o.mean_val_mae < r.mean_val_mae for o in table)
        assert (r.test_mae is not None) == (r.rank_mae == 1)

    best = study.best_configs(spark, "").collect()
    for metric, column in (("val", "mean_val_mae"), ("train", "mean_train_mae")):
        wanted = sorted(table, key=lambda r: (r[column], r.k, r.weights != "uniform", r.p))[:5]
        got = sorted((r for r in best if r.metric == metric), key=lambda r: r["rank"])
        assert [(r.k, r.weights, r.p, r.mae) for r in got] == [(r.k, r.weights, r.p, r[column]) for r in wanted]


def plain_tree(x, y, depth, least):
    """A function from rows to predictions, grown by ``best_split`` alone."""
    found = tree.best_split(x, np.ones(len(y)), y) if depth and len(y) >= least and len(set(y)) > 1 else None
    if found is None:
        return lambda new: np.full(len(new), y.mean())
    left = x[:, found[0]] <= found[1]
    below, above = plain_tree(x[left], y[left], depth - 1, least), plain_tree(x[~left], y[~left], depth - 1, least)
    return lambda new: np.where(new[:, found[0]] <= found[1], below(new), above(new))


def test_tree_search_and_its_curve(spark, made_up):
    x, y, split, fold = made_up
    table = {(r.max_depth, r.min_samples_split): r for r in study.select_tree_model(spark, "").collect()}
    curve = {(r.max_depth, r.min_samples_split): r for r in study.validation_curve(spark, "").collect()}
    assert len(table) == len(curve) == 6
    for setting, r in table.items():
        errors = []
        for f in range(5):
            fits, val = (split == "train") & (fold != f), (split == "train") & (fold == f)
            model = plain_tree(x[fits], y[fits], *setting)
            errors.append([np.abs(model(x[rows]) - y[rows]).mean() for rows in (fits, val)])
        train, val = np.mean(errors, axis=0)
        assert (r.mean_train_mae, r.mean_val_mae) == pytest.approx((train, val))
        assert (curve[setting].train_mae, curve[setting].val_mae) == (r.mean_train_mae, r.mean_val_mae)


def test_single_split_sweep_is_unscaled(spark, made_up):
    x, y, split, _ = made_up
    fits, test = split == "train", split == "test"
    rows = study.holdout_sweep(spark, "").collect()
    assert len(rows) == 6 + 38
    for r in rows:
        if r.family == "tree":
            found = plain_tree(x[fits], y[fits], r.max_depth, r.min_samples_split)(x[test])
        else:
            found = neighbours(x[fits], y[fits], x[test], r.k, r.weights, 2)
        assert r.test_mae == pytest.approx(np.abs(found - y[test]).mean())


def test_leaderboard_reports_each_familys_best(spark, small_dir, tmp_path, monkeypatch):
    tables = {
        "select_tree_model": ([(3, 2, 0.5, None), (4, 2, 0.4, 0.45)], "max_depth int, min_samples_split int, mean_val_mae double, test_mae double"),
        "select_svr_model": ([("poly", 0.3, 0.35), ("rbf", 0.6, None)], "kernel string, mean_val_mae double, test_mae double"),
        "select_knn_model": ([(7, "uniform", 1, 0.2, 0.25)], "k int, weights string, p int, mean_val_mae double, test_mae double"),
    }
    for name, (rows, schema) in tables.items():
        monkeypatch.setattr(study, name, lambda *_, rows=rows, schema=schema: spark.createDataFrame(rows, schema))
    got = {r.family: tuple(r)[1:] for r in study.model_leaderboard(spark, small_dir, str(tmp_path)).collect()}
    assert got == {
        "tree": ("max_depth=4,min_samples_split=2", 0.4, 0.45),
        "svr": ("kernel=poly", 0.3, 0.35),
        "knn": ("k=7,p=1,weights=uniform", 0.2, 0.25),
    }
