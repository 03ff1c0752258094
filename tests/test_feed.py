"""Feed parsing, quarantine reasons, CSV round trips and keyed upserts."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from beatline.operators.upsert import newest_versions
from beatline.sources import csv_snapshot
from beatline.sources.feed import parse_bodies, rejected_rows, typed_records
from beatline.sources.schemas import INCIDENT_COLUMNS, INCIDENT_REPORTS


def _body(**kw):
    base = {"row_id": "5000", "incident_id": "5", "incident_datetime": "2021-01-10T12:12:00.000",
            "data_as_of": "2021-01-11T06:00:00.000", "police_district": "Central", "filed_online": True,
            "latitude": "37.7", "intersection": "A ST \\ B ST", "point": {"type": "Point", "coordinates": [1, 2]}}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not None})


def _pages(spark, bodies):
    rows = [(1, dt.datetime(2021, 1, 11, 10, 30), i, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id bigint, fetched_at timestamp_ntz, line_no bigint, body string")


def test_reasons_follow_check_order(spark):
    # made-up API bodies: valid, cut off, not an object, bad id, impossible date, missing date
    bodies = [
        _body(),
        _body()[:40],
        "[1, 2]",
        _body(row_id="12a"),
        _body(incident_datetime="2021-02-30T00:00:00"),
        _body(incident_datetime=None),
    ]
    parsed = parse_bodies(_pages(spark, bodies))
    reasons = {r["line_no"]: r["reason"] for r in rejected_rows(parsed, ["line_no"]).collect()}
    assert reasons == {1: "not_json", 2: "not_json", 3: "no_row_id", 4: "bad_datetime", 5: "bad_datetime"}
    good = typed_records(parsed, ["line_no"]).collect()
    assert len(good) == 1
    row = good[0]
    assert row["row_id"] == 5000 and row["filed_online"] is True and row["incident_date"] == dt.date(2021, 1, 10)
    assert row["intersection"] == "A ST \\ B ST" and row["latitude"] == 37.7


def test_every_line_lands_once(spark):
    bodies = [_body(row_id=str(i)) for i in range(20)] + ["{", "null", _body(row_id=None)]
    parsed = parse_bodies(_pages(spark, bodies))
    ok = {r[0] for r in typed_records(parsed, ["line_no"]).select("line_no").collect()}
    bad = {r[0] for r in rejected_rows(parsed, ["line_no"]).select("line_no").collect()}
    assert ok.isdisjoint(bad) and ok | bad == set(range(len(bodies)))


def _report(spark, rows):
    extra = [c for c in ("_fetch", "_line") if any(c in r for r in rows)]
    schema = StructType(INCIDENT_REPORTS.fields + [StructField(c, LongType()) for c in extra])
    full = []
    for r in rows:
        values = dict.fromkeys(INCIDENT_COLUMNS + extra)
        values.update(r)
        full.append(tuple(values[c] for c in INCIDENT_COLUMNS + extra))
    return spark.createDataFrame(full, schema)


def test_csv_round_trip_keeps_odd_values(spark, tmp_path):
    # made-up text with quotes, backslashes, commas, newlines, trailing spaces and empty strings
    odd = ['He said "stop", then left', "A ST \\ B ST", "line one\nline two", "Drug Offense ", "", None, "ÁLAMO $ > <"]
    rows = [
        {"row_id": i, "incident_description": text, "latitude": float("nan") if i == 2 else 37.0 + i,
         "incident_datetime": dt.datetime(2021, 1, 1, 12, 0, 0, 123456), "filed_online": True if i % 2 else None}
        for i, text in enumerate(odd)
    ]
    df = _report(spark, rows + rows[:2])
    path = str(tmp_path / "csv")
    csv_snapshot.write_csv_snapshot(df, path)
    back = csv_snapshot.read_csv_snapshot(spark, path, INCIDENT_REPORTS)

    def key(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)

    assert sorted(map(key, back.collect()), key=repr) == sorted(map(key, df.collect()), key=repr)


def test_csv_snapshots_are_cut_into_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_snapshot, "FILE_RECORDS", 4, raising=False)
    df = _report(spark, [{"row_id": i} for i in range(10)]).coalesce(1)
    csv_snapshot.write_csv_snapshot(df, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 3
    back = csv_snapshot.read_csv_snapshot(spark, str(tmp_path / "csv"), INCIDENT_REPORTS)
    assert sorted(r.row_id for r in back.collect()) == list(range(10))


def test_upsert_precedence_and_idempotence(spark):
    t1 = dt.datetime(2021, 1, 1, 10)
    t2 = dt.datetime(2021, 1, 2, 10)
    target = _report(spark, [
        {"row_id": 1, "resolution": "Open", "data_as_of": t1},
        {"row_id": 1, "resolution": "Open", "data_as_of": t1},
        {"row_id": 2, "resolution": "Open", "data_as_of": t2},
        {"row_id": 3, "resolution": "Old", "data_as_of": None},
    ])
    src_rows = [
        (1, 0, {"row_id": 1, "resolution": "Closed", "data_as_of": t2}),
        (1, 1, {"row_id": 2, "resolution": "Same time, source wins", "data_as_of": t2}),
        (2, 0, {"row_id": 2, "resolution": "Later fetch wins", "data_as_of": t2}),
        (2, 1, {"row_id": 3, "resolution": "Dated", "data_as_of": t1}),
        (2, 2, {"row_id": 4, "resolution": "New", "data_as_of": t1}),
    ]
    src = _report(spark, [dict(r, _fetch=f, _line=ln) for f, ln, r in src_rows])
    source = src.withColumn("fetch_id", F.col("_fetch")).withColumn("line_no", F.col("_line"))
    merged = newest_versions(target, source)
    got = {r["row_id"]: r["resolution"] for r in merged.collect()}
    assert got == {1: "Closed", 2: "Later fetch wins", 3: "Dated", 4: "New"}
    again = {r["row_id"]: r["resolution"] for r in newest_versions(merged, source).collect()}
    assert again == got


def test_only_json_booleans_are_booleans(spark):
    # made-up API bodies with text and numbers where a boolean belongs
    values = [True, False, "yes", "true", 1, None]
    bodies = [_body(row_id=str(i), filed_online=v) for i, v in enumerate(values)]
    got = typed_records(parse_bodies(_pages(spark, bodies)), ["line_no"]).orderBy("line_no").collect()
    assert [r["filed_online"] for r in got] == [True, False, None, None, None, None]
