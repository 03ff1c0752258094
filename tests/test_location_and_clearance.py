"""Records placed inside boundaries, and how long incidents stay open."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from beatline.operators.clearance import clearance_curves
from beatline.operators.locate import locate_records
from beatline.sources.schemas import DISTRICT_SHAPES


def test_points_are_placed_by_rings_and_holes(spark):
    # Made-up boundaries: a square with a hole, two separate squares, one overlapping the first, a point.
    shapes = spark.createDataFrame(
        [
            (0, "Feature", ("PARK", None, None), '{"type":"Polygon","coordinates":[[[0,0],[4,0],[4,4],[0,4],[0,0]],[[1,1],[2,1],[2,2],[1,2],[1,1]]]}'),
            (1, "Feature", ("BAY", None, None), '{"type":"MultiPolygon","coordinates":[[[[5,0],[6,0],[6,1],[5,1],[5,0]]],[[[3,3],[7,3],[7,7],[3,7],[3,3]]]]}'),
            (2, "Feature", ("SPOT", None, None), '{"type":"Point","coordinates":[0.5,0.5]}'),
            (3, "Feature", (None, None, None), '{"type":"Polygon","coordinates":[[[0,0],[9,0],[9,9],[0,9],[0,0]]]}'),
        ],
        DISTRICT_SHAPES,
    )
    points = [
        (1, "Park", 0.5, 0.5), (1, "Park", 0.5, 0.5), (2, None, 1.5, 1.5), (3, None, 5.5, 0.5), (4, "Spot", 3.5, 3.5),
        (5, None, 3.5, 3.5), (6, "Bay", 0.5, 0.5), (7, "Elsewhere", 8.0, 8.0), (8, "Bay", math.nan, 0.5), (9, None, None, None),
    ]
    events = spark.createDataFrame(points, "row_id bigint, police_district string, longitude double, latitude double")
    got = [tuple(r) for r in locate_records(events, shapes).orderBy("row_id").collect()]
    assert got == [
        (1, "PARK", ["PARK"], "PARK", True),
        (2, None, [], None, None),
        (3, None, ["BAY"], "BAY", None),
        (4, "SPOT", ["BAY", "PARK"], "SPOT", False),
        (5, None, ["BAY", "PARK"], None, None),
        (6, "BAY", ["PARK"], "BAY", False),
        (7, "ELSEWHERE", [], "ELSEWHERE", None),
        (8, "BAY", None, "BAY", None),
        (9, None, None, None, None),
    ]
    assert locate_records(events.limit(0), shapes).count() == 0
    assert locate_records(events, shapes.limit(0)).where(F.size("located_in") > 0).count() == 0


def test_open_incidents_count_for_as_long_as_they_were_followed(spark):
    def day(n):
        return dt.datetime(2021, 1, n, 12)

    # Made-up versions: incident, record, report time, valid from, resolution, category.
    versions = [
        (1, 10, day(1), day(1), "Open or Active", "Theft"), (1, 10, day(1), day(3), "Unfounded", "Fraud"),
        (1, 10, day(1), day(4), "Open or Active", "Theft"),
        (2, 20, day(1), day(2), None, "Theft"), (2, 21, day(2), day(6), "Closed", None),
        (3, 30, day(8), day(9), "Open or Active", "Theft"),
        (4, 40, day(9), day(9), "Open or Active", "Theft"),
        (5, 50, day(9), day(8), "Closed", "Theft"),
        (6, 60, day(1), day(11), "Closed", None),
        (7, 70, day(1), None, "Closed", "Theft"),
    ]
    schema = "incident_id bigint, row_id bigint, report_datetime timestamp_ntz, valid_from timestamp_ntz, resolution string, incident_category string"
    got = clearance_curves(spark.createDataFrame(versions, schema)).orderBy("day").collect()
    # Durations: cleared after 0, 2 and 5 days; still open after 2 and 3.
    assert [(r.incident_category, r.day, r.at_risk, r.cleared) for r in got] == [("Theft", 0, 5, 1), ("Theft", 2, 4, 1), ("Theft", 5, 1, 1)]
    assert [round(r.open_share, 9) for r in got] == [0.8, 0.6, 0.0]
