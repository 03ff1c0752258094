"""Forecasts by the study's models for districts and dates outside its training rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from beatline.plans import forecasting, study


BEST = Row(k=3, weights="distance", p=1)


@pytest.fixture(autouse=True)
def no_searches(monkeypatch):
    monkeypatch.setattr(study, "_knn_search_table", lambda rows: None)
    monkeypatch.setattr(study, "_best_knn", lambda table: BEST)
    monkeypatch.setattr(study, "_tree_search_table", lambda rows: None)
    monkeypatch.setattr(study, "_best_tree", lambda table: Row(max_depth=6, min_samples_split=3))
    setting = {"kernel": "poly", "c": 1.0, "coef0": 3.0, "degree": 2}
    monkeypatch.setattr(study, "_svr_search", lambda rows, settings: (rows.sparkSession.createDataFrame([(0,)], "setting int"), [setting]))
    monkeypatch.setattr(study, "_best_svr", lambda table: Row(setting=0))


def test_neighbours_of_the_scoring_grid(spark, small_dir):
    got = forecasting.forecast_with_study_model(spark, small_dir).collect()
    grid = forecasting.scoring_grid(spark, small_dir).collect()
    assert {(r.police_district, r.event_date) for r in got} == {(r.police_district, r.event_date) for r in grid}

    rows, names = study.split_rows(spark, small_dir)
    best = BEST
    train = rows.where("split = 'train'").orderBy("feed", "police_district", "event_date").toPandas()
    x, labels = np.stack(train["features"]), train["label"].to_numpy()
    scale = np.where(x.std(axis=0) == 0, 1, x.std(axis=0))
    totals = {}
    for r in got:
        day = r.event_date
        new = np.array([float(name == r.police_district) for name in names[:-3]] + [day.year, day.month, day.day])
        apart = np.abs((x - new) / scale)
        distance = apart.sum(axis=1) if best.p == 1 else np.sqrt((apart**2).sum(axis=1))
        near = np.argsort(np.round(distance, 9), kind="stable")[: best.k]
        weights = np.ones(best.k) if best.weights == "uniform" else np.where(distance[near] == 0, 1e300, 1 / np.maximum(distance[near], 1e-300))
        assert r.prediction == int(round(np.average(labels[near], weights=weights), 6))
        totals.setdefault(day, []).append(r)
    assert all({r.city_total for r in day} == {sum(r.prediction for r in day)} for day in totals.values())


@pytest.mark.parametrize("family", ["tree", "svr"])
def test_other_families_predict_what_they_were_scored_with(spark, small_dir, family):
    model = study.best_model(spark, small_dir, family)
    rows, _ = study.split_rows(spark, small_dir)
    test = rows.where("split = 'test' and feed = 'current'")
    found = model.predict(test).join(test.select("police_district", "event_date", "label"), ["police_district", "event_date"])
    mine = found.agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
    plain = test.agg(F.avg(F.abs(F.col("label") - F.lit(test.agg(F.avg("label")).first()[0])))).first()[0]
    assert mine < 1.2 * plain
    # A district that wasn't seen in training has no indicator set.
    new = spark.createDataFrame([("Made-up district", dt.date(2021, 1, 5))], "police_district string, event_date date")
    assert np.isfinite(model.predict(new).first()["prediction"])
