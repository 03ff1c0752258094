"""Record versions and past states, and estimates of totals that are still growing."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from beatline.operators.nowcast import settled_totals
from beatline.operators.upsert import newest_versions, restored, version_history
from beatline.plans import feeds
from beatline.sources import tables
from beatline.sources.schemas import INCIDENT_COLUMNS, INCIDENT_REPORTS

T = [dt.datetime(2021, 1, day, 6) for day in range(1, 8)]


def _states(spark, rows, places=()):
    schema = StructType(INCIDENT_REPORTS.fields + [StructField(c, LongType()) for c in places])
    names = [*INCIDENT_COLUMNS, *places]
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], schema)


@pytest.fixture(scope="module")
def inputs(spark):
    # Made-up states: repeated, undated, unchanged, and NaN beside NULL.
    target = [
        {"row_id": 1, "data_as_of": T[0], "resolution": "Open"},
        {"row_id": 1, "data_as_of": T[0], "resolution": "Open"},
        {"row_id": 2, "data_as_of": None, "resolution": "Open", "latitude": math.nan},
        {"row_id": 3, "data_as_of": T[2], "resolution": None},
    ]
    source = [
        {"row_id": 1, "data_as_of": T[1], "resolution": "Open", "fetch_id": 1, "line_no": 0},
        {"row_id": 1, "data_as_of": T[3], "resolution": "Open ", "cnn": 5, "fetch_id": 2, "line_no": 0},
        {"row_id": 1, "data_as_of": T[4], "resolution": "Open", "cnn": 5, "fetch_id": 3, "line_no": 0},
        {"row_id": 2, "data_as_of": T[1], "resolution": "Open", "latitude": math.nan, "fetch_id": 1, "line_no": 1},
        {"row_id": 2, "data_as_of": T[2], "resolution": "Open", "latitude": None, "fetch_id": 1, "line_no": 2},
        {"row_id": 3, "data_as_of": T[2], "resolution": "Loses to a later line", "fetch_id": 1, "line_no": 3},
        {"row_id": 3, "data_as_of": T[2], "resolution": "Counts", "fetch_id": 1, "line_no": 4},
    ]
    return _states(spark, target), _states(spark, source, ("fetch_id", "line_no"))


def test_versions_open_with_changed_values_only(inputs):
    history = version_history(*inputs)
    got = [(r.row_id, r.version, r.valid_from, r.valid_to, r.changed, r.resolution) for r in history.orderBy("row_id", "version").collect()]
    assert got == [
        (1, 1, T[0], T[3], [], "Open"),
        (1, 2, T[3], T[4], ["resolution", "cnn"], "Open "),
        (1, 3, T[4], None, ["resolution"], "Open"),
        (2, 1, None, T[2], [], "Open"),
        (2, 2, T[2], None, ["latitude"], "Open"),
        (3, 1, T[2], None, [], "Counts"),
    ]


def test_past_states_are_restored(inputs):
    history = version_history(*inputs)
    then = {r.row_id: (r.resolution, r.data_as_of) for r in restored(history, T[3]).collect()}
    assert then == {1: ("Open ", T[3]), 2: ("Open", T[2]), 3: ("Counts", T[2])}
    assert {r.row_id for r in restored(history, T[0]).collect()} == {1, 2}


def test_last_versions_are_the_merged_table(spark, small_dir):
    history = feeds.record_history(spark, small_dir)
    records = feeds.ingest_feed_records(spark, small_dir)
    merged = newest_versions(tables.incident_reports(spark, small_dir), records).drop("data_as_of")
    last = history.where(F.col("valid_to").isNull()).select(merged.columns)
    assert last.exceptAll(merged).count() == merged.exceptAll(last).count() == 0
    assert history.where("version > 1").count() > 0


def _published(spark, counts):
    """Rows for (date, delay in days): count; dates are days of January."""
    rows = []
    for (day, delay), n in counts.items():
        rows += [(dt.datetime(2021, 1, day, 12), dt.datetime(2021, 1, day, 18) + dt.timedelta(days=delay))] * n
    return spark.createDataFrame(rows, "incident_datetime timestamp_ntz, data_as_of timestamp_ntz")


def test_totals_grow_as_older_dates_did(spark):
    # By hand: the last complete day is the 4th. One day of delay took dates up to the 3rd from 4 + 4 + 2 to 14 records,
    # two days took those up to the 2nd from 6 + 6 to 15.
    counts = {(1, 0): 4, (1, 1): 2, (1, 2): 3, (2, 0): 4, (2, 1): 2, (3, 0): 2, (4, 0): 5, (4, 1): 1}
    got = {r.event_date.day: r for r in settled_totals(_published(spark, counts)).collect()}
    assert {day: r.n for day, r in got.items()} == {1: 9, 2: 6, 3: 2, 4: 5}
    one, two = 14 / 10, 15 / 12
    assert [got[day].settled_share for day in (1, 2, 3, 4)] == pytest.approx([1, 1, 1 / two, 1 / two / one])
    assert got[4].expected_n == pytest.approx(5 * one * two)


def test_no_published_records(spark):
    empty = _published(spark, {(1, 0): 1}).limit(0)
    assert settled_totals(empty).count() == 0
