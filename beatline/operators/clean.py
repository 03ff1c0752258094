"""Cleaning steps: completeness filters and conforming the legacy feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.functions.columns import is_present_number, sentence_case
from beatline.sources.feed import iso_timestamp

# Legacy column name -> current feed name. x becomes latitude and y longitude,
# as in the original study, although x holds longitudes.
LEGACY_RENAMES = {
    "category": "incident_category",
    "dayofweek": "incident_day_of_week",
    "date": "incident_datetime",
    "time": "incident_time",
    "pddistrict": "police_district",
    "x": "latitude",
    "y": "longitude",
}

LEGACY_SERVICE_COLUMNS = ("meta_zone", "meta_tract")

CONFORMED_COLUMNS = [
    "pdid",
    "incidntnum",
    "incident_category",
    "descript",
    "incident_day_of_week",
    "incident_datetime",
    "incident_time",
    "police_district",
    "resolution",
    "address",
    "latitude",
    "longitude",
    "feed",
]


def is_complete() -> Column:
    """Whether a record has a category, a real latitude and a district."""
    return (
        F.col("incident_category").isNotNull()
        & is_present_number("latitude")
        & F.col("police_district").isNotNull()
    )


def complete_records(events: DataFrame) -> DataFrame:
    """Rows with a category, a real latitude and a district (NaN is missing)."""
    return events.where(is_complete())


def drop_prefixed_columns(df: DataFrame, prefix: str = ":") -> DataFrame:
    """Drop service columns whose names start with ``prefix``."""
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])


def conform_legacy(legacy: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Legacy rows under current names and casing, plus ``_date_ok``.

    The date text is parsed as an ISO local timestamp (the time of day is not
    merged in); ``_date_ok`` is false where it does not parse, so callers can
    route those rows to a quarantine.
    """
    renames = renames or LEGACY_RENAMES
    df = drop_prefixed_columns(legacy).drop(*[c for c in LEGACY_SERVICE_COLUMNS if c in legacy.columns])
    parsed = iso_timestamp(F.col("date"))
    df = df.withColumn("_date_ok", parsed.isNotNull()).withColumn("date", parsed)
    df = df.withColumnsRenamed(renames)
    df = df.withColumn("police_district", sentence_case("police_district")).withColumn(
        "incident_category", sentence_case("incident_category")
    )
    return df.withColumn("feed", F.lit("legacy")).select(*CONFORMED_COLUMNS, "_date_ok")
