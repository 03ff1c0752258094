"""Declared schemas of the input tables; no reader infers types."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


# The current feed: one row per report record.
INCIDENT_REPORTS = _fields(
    [
        ("row_id", LongType()),
        ("incident_id", LongType()),
        ("incident_number", StringType()),
        ("incident_datetime", TimestampNTZType()),
        ("incident_date", DateType()),
        ("incident_time", StringType()),
        ("incident_day_of_week", StringType()),
        ("report_datetime", TimestampNTZType()),
        ("data_as_of", TimestampNTZType()),
        ("report_type", StringType()),
        ("filed_online", BooleanType()),
        ("incident_category", StringType()),
        ("incident_subcategory", StringType()),
        ("incident_description", StringType()),
        ("resolution", StringType()),
        ("intersection", StringType()),
        ("cnn", LongType()),
        ("police_district", StringType()),
        ("latitude", DoubleType()),
        ("longitude", DoubleType()),
    ]
)

INCIDENT_COLUMNS = [f.name for f in INCIDENT_REPORTS.fields]

# The older feed, with its own column names and upper-case values.
LEGACY_REPORTS = _fields(
    [
        ("pdid", LongType()),
        ("incidntnum", StringType()),
        ("category", StringType()),
        ("descript", StringType()),
        ("dayofweek", StringType()),
        ("date", StringType()),
        ("time", StringType()),
        ("pddistrict", StringType()),
        ("resolution", StringType()),
        ("address", StringType()),
        ("x", DoubleType()),
        ("y", DoubleType()),
        ("meta_zone", LongType()),
        ("meta_tract", LongType()),
    ]
)

# Raw API fetches: one JSON object text per returned record.
FEED_PAGES = _fields(
    [
        ("fetch_id", LongType()),
        ("fetched_at", TimestampNTZType()),
        ("line_no", LongType()),
        ("body", StringType()),
    ]
)

# District boundaries as GeoJSON features; geometry stays opaque text.
DISTRICT_SHAPES = StructType(
    [
        StructField("feature_no", LongType(), True),
        StructField("type", StringType(), True),
        StructField(
            "properties",
            StructType(
                [
                    StructField("DISTRICT", StringType(), True),
                    StructField("COMPANY", StringType(), True),
                    StructField("AREA_SQMI", DoubleType(), True),
                ]
            ),
            True,
        ),
        StructField("geometry", StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "incident_reports": INCIDENT_REPORTS,
    "legacy_reports": LEGACY_REPORTS,
    "feed_pages": FEED_PAGES,
    "district_shapes": DISTRICT_SHAPES,
}
