"""Scalar expressions, split hashing, scaling and forecast truncation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from beatline.functions.columns import sentence_case, split_hash, truncate_to_long, week_end
from beatline.operators import features, forecast


def test_sentence_case_is_not_initcap(spark):
    df = spark.createDataFrame([("OUT OF SF",), ("LARCENY/THEFT",), (None,)], "s string")
    assert [r[0] for r in df.select(sentence_case("s")).collect()] == ["Out of sf", "Larceny/theft", None]


def test_truncation_happens_before_the_sum(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1), 2.5), (dt.date(2021, 1, 1), 3.75)], "event_date date, v double")
    preds = df.select("event_date", truncate_to_long("v").alias("prediction"))
    assert forecast.forecast_total(preds).first()["forecast"] == 5


def test_split_hash_of_known_key(spark):
    df = spark.createDataFrame([("current", "Central", dt.date(2021, 1, 4))], "feed string, police_district string, event_date date")
    row = features.assign_split(df).first()
    assert row["h"] == 2494955727 and row["split"] == "test" and row["fold"] is None


def test_split_ignores_partitioning(spark):
    rows = [("current", f"D{i % 7}", dt.date(2020, 1, 1) + dt.timedelta(days=i)) for i in range(500)]
    df = spark.createDataFrame(rows, "feed string, police_district string, event_date date")
    a = {tuple(r) for r in features.assign_split(df).select("police_district", "event_date", "split", "fold").collect()}
    b = {tuple(r) for r in features.assign_split(df.repartition(5)).select("police_district", "event_date", "split", "fold").collect()}
    assert a == b
    splits = [r[2] for r in a]
    assert 0.2 < splits.count("test") / len(splits) < 0.4


def test_scaling_uses_population_std(spark):
    df = spark.createDataFrame([([float(i)],) for i in range(1, 32)], "features array<double>")
    row = features.scaling_stats(df, ["day"]).first()
    assert row["mean"] == 16.0 and round(row["scale"], 6) == 8.944272


def test_constant_feature_scales_by_one(spark):
    df = spark.createDataFrame([([1.0],), ([1.0],)], "features array<double>")
    assert features.scaling_stats(df, ["c"]).first()["scale"] == 1.0


def test_week_end_is_the_closing_sunday(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2021, 1, 4),), (dt.date(2021, 1, 10),)], "d date")
    got = [r[0] for r in df.select(week_end("d")).collect()]
    assert got == [dt.date(2021, 1, 3), dt.date(2021, 1, 10), dt.date(2021, 1, 10)]


def test_trim_recent_drops_last_ten_days(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, i),) for i in range(1, 21)], "event_date date")
    kept = features.trim_recent(df).agg(F.max("event_date")).first()[0]
    assert kept == dt.date(2021, 1, 10)
