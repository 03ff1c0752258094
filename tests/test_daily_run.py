"""The daily job: publishing in one step, catching up, rerunning and resuming."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from beatline.operators.upsert import newest_versions
from beatline.plans import daily_run, dashboard, feeds, forecasting
from beatline.sources import publishing, tables
from support import normalized


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    pages = tables.feed_pages(spark, small_dir)
    days = [r[0] for r in pages.select(F.to_date("fetched_at").alias("d")).distinct().orderBy("d").limit(3).collect()]
    pages = pages.where(F.to_date("fetched_at").isin(days))
    return tables.incident_reports(spark, small_dir), pages, tables.district_shapes(spark, small_dir), days


@pytest.fixture(scope="module")
def at_once(spark, inputs, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("at-once"))
    reports, pages, shapes, days = inputs
    assert daily_run.run_days(spark, reports, pages, shapes, out) == days
    return out


def chart(spark, out):
    return normalized(daily_run.published_chart(spark, out).collect())


def until(pages, day):
    return pages.where(F.to_date("fetched_at") <= F.lit(day))


def test_each_day_shows_what_the_jobs_give_for_its_table(spark, inputs, at_once, small_dir, tmp_path):
    reports, pages, _, days = inputs
    day = days[1]
    records, rejected = feeds.ingest_feed(spark, until(pages, day), str(tmp_path / "feed"))
    merged = newest_versions(reports, records)
    merged.write.parquet(str(tmp_path / "incident_reports.parquet"))
    lines = forecasting.forecast_vs_actual(spark, str(tmp_path), day)
    trend = dashboard.daily_trend(spark, str(tmp_path)).drop("n")
    wanted = lines.join(trend, "event_date", "left").select(F.lit(day), "event_date", "n", "moving_avg", "forecast")
    assert [row for row in chart(spark, at_once) if row[0] == day] == normalized(wanted.collect())

    stored = daily_run.report_table(spark, f"{at_once}/reports", day)
    assert normalized(stored.collect()) == normalized(merged.collect())
    found = daily_run.quarantine(spark, f"{at_once}/reports").where(F.col("as_of") <= F.lit(day)).drop("as_of")
    assert normalized(found.collect()) == normalized(rejected.collect())


def test_day_by_day_and_after_a_stop(spark, inputs, at_once, tmp_path, monkeypatch):
    reports, pages, shapes, days = inputs
    out = str(tmp_path)
    assert daily_run.run_days(spark, reports, until(pages, days[0]), shapes, out) == days[:1]
    first = chart(spark, out)

    real = publishing._switch
    monkeypatch.setattr(publishing, "_switch", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError, match="stopped"):
        daily_run.run_days(spark, reports, until(pages, days[1]), shapes, out)
    assert chart(spark, out) == first
    monkeypatch.setattr(publishing, "_switch", real)

    assert daily_run.run_days(spark, reports, pages, shapes, out) == days[1:]
    assert chart(spark, out) == chart(spark, at_once)
    assert daily_run.run_days(spark, reports, pages, shapes, out) == []
    assert daily_run.run_days(spark, reports, pages, shapes, out, again=days[1:2]) == days[1:2]
    assert chart(spark, out) == chart(spark, at_once)


def test_readers_see_one_run_or_the_other(spark, tmp_path):
    day, root = dt.date(2021, 1, 1), str(tmp_path)
    one, two = (spark.createDataFrame([(v,)], "v int") for v in (1, 2))
    publishing.publish(spark, root, day, {"a": one, "b": one})
    seen = publishing.published(spark, root, "a")
    publishing.publish(spark, root, day, {"a": two, "b": two})
    assert [r.v for r in seen.collect()] == [1]
    assert [(r.v, r.as_of) for r in publishing.published(spark, root, "b").collect()] == [(2, day)]
