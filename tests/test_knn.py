"""Exact neighbour search against brute force, including distance ties."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from beatline.operators import knn

TRAIN = [((0.0, 0.0), 10.0), ((1.0, 0.0), 20.0), ((0.0, 2.0), 30.0), ((3.0, 3.0), 40.0)]


def _frame(spark, points, tag=None):
    rows = [
        (0, "current", "D", dt.date(2020, 1, 1) + dt.timedelta(days=i), [float(v) for v in x], float(y), tag or "q")
        for i, (x, y) in enumerate(points)
    ]
    return spark.createDataFrame(
        rows, "g int, feed string, police_district string, event_date date, x array<double>, label double, tag string"
    )


def _predict(spark, query, k, weights, p):
    refs = _frame(spark, TRAIN).drop("tag")
    queries = _frame(spark, [(query, 0.0)])
    preds = knn.predictions_by_k(knn.neighbor_candidates(queries, refs, k, (p,)))
    return preds.where(f"k = {k} and weights = '{weights}'").first()["prediction"]


def test_uniform_l2(spark):
    assert _predict(spark, (1.0, 1.0), 2, "uniform", 2) == pytest.approx(15.0)


def test_distance_weighted_l1(spark):
    assert _predict(spark, (1.0, 1.0), 2, "distance", 1) == pytest.approx(16.666667, abs=1e-6)


def test_zero_distance_takes_all_weight(spark):
    assert _predict(spark, (0.0, 0.0), 3, "distance", 2) == pytest.approx(10.0)


@pytest.mark.parametrize("p", [1, 2])
def test_matches_brute_force_with_ties(spark, p):
    rng = np.random.default_rng(7)
    # made-up integer grid points, so that many distances tie exactly
    ref_x = rng.integers(0, 4, size=(300, 3)).astype(float)
    q_x = rng.integers(0, 4, size=(40, 3)).astype(float)
    refs = _frame(spark, [(tuple(x), float(i)) for i, x in enumerate(ref_x)]).drop("tag")
    queries = _frame(spark, [(tuple(x), 0.0) for x in q_x]).withColumn("feed", knn.F.lit("query"))
    got = knn.neighbor_candidates(queries, refs, 7, (p,), chunk_rows=64, query_blocks=3).collect()
    by_query = {}
    for r in got:
        by_query.setdefault(r["q_date"], []).append((r["rank"], r["nb_event_date"]))
    dates = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(len(ref_x))]
    for qi, x in enumerate(q_x):
        dist = np.abs(ref_x - x).sum(1) if p == 1 else np.sqrt(((ref_x - x) ** 2).sum(1))
        order = sorted(range(len(ref_x)), key=lambda j: (round(dist[j], 9), dates[j]))[:7]
        expected = [dates[j] for j in order]
        assert [d for _, d in sorted(by_query[dt.date(2020, 1, 1) + dt.timedelta(days=qi)])] == expected


def test_error_sums_match_neighbour_lists(spark):
    rng = np.random.default_rng(11)
    # made-up points with integer coordinates and labels
    ref_pts = [((float(a), float(b)), float(c)) for a, b, c in rng.integers(0, 5, size=(120, 3))]
    q_pts = [((float(a), float(b)), float(c)) for a, b, c in rng.integers(0, 5, size=(30, 3))]
    refs = _frame(spark, ref_pts).drop("tag")
    queries = _frame(spark, q_pts).withColumn("feed", knn.F.lit("query"))
    fast = {(r["p"], r["k"], r["weights"]): r["mae"] for r in knn.neighbor_errors(queries, refs, 6, (1, 2)).collect()}
    preds = knn.predictions_by_k(knn.neighbor_candidates(queries, refs, 6, (1, 2)))
    slow = knn.error_by_setting(preds, ["p", "k", "weights"]).collect()
    assert len(fast) == 24
    for r in slow:
        assert fast[(r["p"], r["k"], r["weights"])] == pytest.approx(r["mae"])
