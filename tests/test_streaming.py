"""Streaming feed jobs: any batching and a restart give the batch answer."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from beatline.operators.upsert import latest_record_versions
from beatline.sources.feed import parse_bodies, typed_records
from beatline.sources.schemas import FEED_PAGES
from beatline.streaming import feed_stream


def _body(row_id, as_of, district, day, resolution="Open"):
    return json.dumps({
        "row_id": str(row_id), "incident_datetime": f"2021-01-{day:02d}T08:00:00", "data_as_of": as_of,
        "police_district": district, "resolution": resolution,
    })


# made-up fetches: record 1 moves district in a later fetch, record 2 arrives late
# for an old day, and one body per fetch is cut off
FETCHES = {
    1: [_body(1, "2021-01-11T06:00:00", "Central", 10), _body(3, "2021-01-11T06:00:00", None, 10), "{\"row_id\": "],
    2: [_body(1, "2021-01-12T06:00:00", "Mission", 10, "Closed"), _body(4, "2021-01-12T06:00:00", "Park", 11), "{"],
    3: [_body(2, "2021-01-13T06:00:00", "Park", 2), _body(1, "2021-01-11T06:00:00", "Central", 10), "[]"],
}


def _write_fetch(spark, folder, fetch_id):
    rows = [(fetch_id, dt.datetime(2021, 1, 10 + fetch_id, 10, 30), i, b) for i, b in enumerate(FETCHES[fetch_id])]
    spark.createDataFrame(rows, FEED_PAGES).coalesce(1).write.mode("overwrite").parquet(f"{folder}/fetch={fetch_id}")


def _batch_answer(spark, folder):
    pages = spark.read.schema(FEED_PAGES).parquet(f"{folder}/*")
    records = typed_records(parse_bodies(pages), ["fetch_id", "line_no"])
    return records, latest_record_versions(records)


def test_upsert_stream_survives_restart(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _write_fetch(spark, landing, 1)
    _write_fetch(spark, landing, 2)
    source = feed_stream.read_feed_stream(spark, f"{landing}/*", files_per_trigger=1)
    for q in feed_stream.start_feed_upsert(source, out):
        q.awaitTermination()
    _write_fetch(spark, landing, 3)
    source = feed_stream.read_feed_stream(spark, f"{landing}/*", files_per_trigger=1)
    for q in feed_stream.start_feed_upsert(source, out):
        q.awaitTermination()
    got = {r["row_id"]: (r["police_district"], r["resolution"], r["fetch_id"]) for r in feed_stream.read_upserted(spark, out).collect()}
    _, expected = _batch_answer(spark, landing)
    want = {r["row_id"]: (r["police_district"], r["resolution"], r["fetch_id"]) for r in expected.collect()}
    assert got == want
    assert got[1] == ("Mission", "Closed", 2)
    assert spark.read.parquet(f"{out}/quarantine").count() == 3


def test_daily_counts_stream_revises_days(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for f in FETCHES:
        _write_fetch(spark, landing, f)
    source = feed_stream.read_feed_stream(spark, f"{landing}/*", files_per_trigger=1)
    for q in feed_stream.start_daily_district_counts(source, out):
        q.awaitTermination()
    got = {(r["event_date"], r["police_district"]): r["n"] for r in feed_stream.read_daily_district_counts(spark, out).collect()}
    _, newest = _batch_answer(spark, landing)
    expected = newest.groupBy(F.to_date("incident_datetime").alias("d"), "police_district").count()
    want = {(r["d"], r["police_district"]): r["count"] for r in expected.collect()}
    assert got == want
    assert got[(dt.date(2021, 1, 10), "Mission")] == 1 and (dt.date(2021, 1, 10), "Central") not in got


def test_daily_counts_survive_restarts_snapshots_and_undated_versions(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # made-up versions of one record: the undated one never beats a dated one
    versions = [(None, "Park"), ("2021-01-11T06:00:00", "Central"), (None, "Mission"), ("2021-01-12T06:00:00", "Bayview"), (None, "Park")]
    for i, (as_of, district) in enumerate(versions, 1):
        rows = [(i, dt.datetime(2021, 1, 12, 10), 0, _body(1, as_of, district, 10)), (i, dt.datetime(2021, 1, 12, 10), 1, _body(10 + i, as_of, None, i))]
        spark.createDataFrame(rows, FEED_PAGES).coalesce(1).write.parquet(f"{landing}/fetch={i}")
        source = feed_stream.read_feed_stream(spark, f"{landing}/*", files_per_trigger=1)
        for q in feed_stream.start_daily_district_counts(source, out, snapshot_every=2):
            q.awaitTermination()
    rows = feed_stream.read_daily_district_counts(spark, out, snapshot_every=2).collect()
    got = {(r["event_date"].day, r["police_district"]): r["n"] for r in rows}
    assert got == {(10, "Bayview"): 1} | {(i, None): 1 for i in range(1, 6)}
    assert (tmp_path / "out" / "snapshots" / "upto=3").is_dir()
