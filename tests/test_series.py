"""Series operators on small hand-built incident rows, including NULL keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from beatline.operators import dashboard, series
from beatline.operators.clean import complete_records
from beatline.operators.ranking import latest_n, top_k_counts

ROWS = [
    (1, "2021-01-02 22:00:00", "Central", "Theft", 37.79),
    (2, "2021-01-03 23:59:59", "Central", "Theft", 37.79),
    (3, "2021-01-04 00:00:00", "Central", "Assault", 37.79),
    (4, "2021-01-04 09:00:00", "Mission", "Theft", 37.76),
    (5, "2021-01-06 12:00:00", "Mission", None, 37.76),
    (6, "2021-01-10 18:00:00", "Mission", "Assault", 37.76),
    (7, "2021-01-10 19:00:00", "Out of SF", "Vehicle", None),
    (8, "2021-01-10 20:00:00", None, "Theft", 37.77),
    (9, "2021-01-11 08:00:00", "Mission", "Fraud", 37.76),
    (10, "2021-01-18 10:00:00", "Central", "Fraud", 37.79),
    (11, "2021-01-18 11:00:00", "Central", "Theft", 37.79),
]


@pytest.fixture(scope="module")
def incidents(spark):
    df = spark.createDataFrame(
        ROWS, "row_id bigint, ts string, police_district string, incident_category string, latitude double"
    )
    return df.select(
        "row_id",
        F.col("ts").cast("timestamp_ntz").alias("incident_datetime"),
        "police_district",
        "incident_category",
        "latitude",
    )


def d(day: int) -> dt.date:
    return dt.date(2021, 1, day)


def test_daily_totals_keep_null_district_and_drop_first_day(incidents):
    axis = series.drop_first_day(series.daily_totals(incidents))
    got = {r["event_date"]: r["n"] for r in axis.collect()}
    assert got == {d(3): 1, d(4): 2, d(6): 1, d(10): 3, d(11): 1, d(18): 2}


def test_rolling_mean_uses_rows_and_backfills(incidents):
    axis = series.drop_first_day(series.daily_totals(incidents))
    rolled = series.rolling_mean(axis).orderBy("event_date").collect()
    assert [round(r["moving_avg"], 6) for r in rolled] == [1.6, 1.6, 1.6, 1.6, 1.6, 1.8]
    assert [r["rolling_mean"] for r in rolled][:4] == [None] * 4


def test_rolling_mean_needs_a_full_window(spark):
    daily = spark.createDataFrame([(d(i), i) for i in range(1, 5)], "event_date date, n bigint")
    assert all(r["moving_avg"] is None for r in series.rolling_mean(daily).collect())


def test_daily_trend_appends_two_empty_dates(incidents):
    trend = dashboard.daily_trend(incidents).orderBy("event_date").collect()
    assert [r["event_date"] for r in trend][-2:] == [d(19), d(20)]
    assert trend[-1]["n"] is None and trend[-1]["moving_avg"] is None


def test_resample_weekly_sunday_edge_and_own_ranges(incidents):
    got = {(r["police_district"], r["week_end"]): r["n"] for r in series.resample_weekly(incidents).collect()}
    assert got == {
        ("Central", d(3)): 2, ("Central", d(10)): 1, ("Central", d(17)): 0, ("Central", d(24)): 2,
        ("Mission", d(10)): 3, ("Mission", d(17)): 1, ("Out of SF", d(10)): 1,
    }


def test_last_settled_week_fills_before_ranking(incidents):
    got = {(r["police_district"], r["week_end"], r["n"]) for r in dashboard.last_settled_weeks(incidents).collect()}
    assert got == {("Central", d(17), 0), ("Mission", d(10), 3)}


def test_top_categories_ties_by_name_and_skip_null(incidents):
    top = top_k_counts(series.category_counts(incidents), "incident_category", 10).orderBy("rank").collect()
    assert [(r["incident_category"], r["n"]) for r in top] == [("Theft", 5), ("Assault", 2), ("Fraud", 2), ("Vehicle", 1)]


def test_latest_n_total_order(incidents):
    assert [r["row_id"] for r in latest_n(incidents, 5).orderBy("rank").collect()] == [11, 10, 9, 8, 7]


def test_latest_n_keeps_all_rows_when_fewer(incidents):
    assert latest_n(incidents, 100).count() == len(ROWS)


def test_complete_records_and_resample_daily(incidents):
    kept = complete_records(incidents)
    assert sorted(r["row_id"] for r in kept.collect()) == [1, 2, 3, 4, 6, 9, 10, 11]
    daily = series.resample_daily(kept)
    per = {r["police_district"]: (r["rows"], r["total"]) for r in daily.groupBy("police_district").agg(
        F.count("*").alias("rows"), F.sum("n").alias("total")).collect()}
    assert per == {"Central": (17, 5), "Mission": (8, 3)}


def test_nan_latitude_counts_as_missing(spark):
    df = spark.createDataFrame(
        [(1, "Central", "Theft", float("nan")), (2, "Central", "Theft", 37.7)],
        "row_id bigint, police_district string, incident_category string, latitude double",
    )
    assert [r["row_id"] for r in complete_records(df).collect()] == [2]


def test_resampling_preserves_totals_under_repartition(incidents):
    a = series.resample_daily(incidents.repartition(7)).agg(F.sum("n")).first()[0]
    b = incidents.where(F.col("police_district").isNotNull()).count()
    assert a == b
