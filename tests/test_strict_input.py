"""Feed bodies that look like records but aren't, and districts seen only in the last days."""

from __future__ import annotations

import datetime as dt

from beatline.plans.forecasting import training_rows
from beatline.sources.feed import parse_bodies

# A made-up feed record, then deliberately damaged copies of it.
RECORD = '{"row_id":"5","incident_datetime":"2020-01-01T10:00:00.123456789","filed_online":true,"point":{"coordinates":[1.5,2]}}'
BODIES = {
    RECORD: None,
    f"\n{RECORD}\n": None,
    f"{RECORD} xyz": "not_json",
    RECORD + RECORD: "not_json",
    f"{RECORD},{RECORD}": "not_json",
    RECORD.replace('"', "'"): "not_json",
    RECORD.replace("true", "NaN"): "not_json",
    RECORD.replace('"5"', '"5\\n"'): "no_row_id",
    RECORD.replace('789"', '789\\n"'): "bad_datetime",
}


def test_only_whole_json_objects_pass(spark):
    rows = parse_bodies(spark.createDataFrame([(b,) for b in BODIES], "body string")).select("body", "reason").collect()
    assert {r.body: r.reason for r in rows} == BODIES


def test_district_of_the_last_days_has_an_indicator(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [(start + dt.timedelta(days=i), "Park", "Theft", 37.7) for i in range(30)]
    rows.append((start + dt.timedelta(days=29), "Mission", "Theft", 37.7))
    names = "incident_datetime timestamp_ntz, police_district string, incident_category string, latitude double"
    training = training_rows(spark.createDataFrame(rows, names)).collect()
    assert {r.police_district for r in training} == {"Park"}
    assert all(len(r.features) == 4 for r in training)  # two districts, month and day
