"""Ingest and conform jobs: feed pages, the legacy feed, CSV extracts, shapes.

Jobs that must write (records, quarantines, merged tables, extracts) take an
``output_dir``; when it is omitted a fresh folder under the session's
checkpoint folder is used. Each job returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators import series
from beatline.operators.clean import complete_records, conform_legacy
from beatline.operators.upsert import newest_versions, version_history
from beatline.session import scratch_path
from beatline.sources import tables
from beatline.sources.csv_snapshot import read_csv_snapshot, write_csv_snapshot
from beatline.sources.feed import parse_bodies, typed_columns, typed_records
from beatline.sources.schemas import INCIDENT_REPORTS
from beatline.sources.shapes import feature_ids, read_geojson, write_geojson

FEED_KEYS = ["fetch_id", "line_no"]


def _out(spark: SparkSession, output_dir: str | None, purpose: str) -> str:
    return output_dir.rstrip("/") if output_dir else scratch_path(spark, purpose)


def ingest_feed(spark: SparkSession, pages: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse and write pages once, apart by validity; return the records and the quarantine."""
    parsed = parse_bodies(pages)
    typed = typed_columns(FEED_KEYS)
    rejected = F.when(F.col("reason").isNotNull(), F.col("body")).alias("body")
    rows = parsed.select(F.col("reason").isNull().alias("valid"), *typed, "reason", rejected)
    rows.write.mode("overwrite").partitionBy("valid").parquet(output_dir)
    stored = spark.read.schema(rows.schema).parquet(output_dir)
    return stored.where("valid").drop("valid", "reason", "body"), stored.where("not valid").select(*FEED_KEYS, "reason", "body")


def ingest_feed_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed incident records of every valid fetch line (invalid ones quarantined)."""
    return ingest_feed(spark, tables.feed_pages(spark, data_dir), _out(spark, output_dir, "feed-ingest"))[0]


def feed_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fetch lines that cannot be ingested, with the first failing check."""
    return ingest_feed(spark, tables.feed_pages(spark, data_dir), _out(spark, output_dir, "feed-ingest"))[1]


def upsert_feed_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The report table with each row_id at its newest published version."""
    out = _out(spark, output_dir, "feed-upsert")
    records, _ = ingest_feed(spark, tables.feed_pages(spark, data_dir), f"{out}/feed")
    merged = newest_versions(tables.incident_reports(spark, data_dir), records)
    merged.write.mode("overwrite").parquet(f"{out}/reports")
    return spark.read.schema(INCIDENT_REPORTS).parquet(f"{out}/reports")


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every record with its period of validity.

    ``operators.upsert.restored`` gives the table of any past moment from it.
    """
    records = typed_records(parse_bodies(tables.feed_pages(spark, data_dir)), FEED_KEYS)
    return version_history(tables.incident_reports(spark, data_dir), records)


def conform_legacy_feed(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Legacy rows under current names, casing and types; bad dates quarantined."""
    out = _out(spark, output_dir, "legacy-conform")
    conformed = conform_legacy(tables.legacy_reports(spark, data_dir)).persist()
    try:
        conformed.where(~F.col("_date_ok")).drop("_date_ok").write.mode("overwrite").parquet(f"{out}/quarantine")
        conformed.where(F.col("_date_ok")).drop("_date_ok").write.mode("overwrite").parquet(f"{out}/rows")
    finally:
        conformed.unpersist()
    return spark.read.parquet(f"{out}/rows")


def conformed_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed legacy rows with a parseable date, without writing anything."""
    return conform_legacy(tables.legacy_reports(spark, data_dir)).where(F.col("_date_ok")).drop("_date_ok")


def csv_snapshot_roundtrip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the report table as header CSV and read it back with the declared schema."""
    path = f"{_out(spark, output_dir, 'csv-snapshot')}/incident_reports_csv"
    write_csv_snapshot(tables.incident_reports(spark, data_dir), path)
    return read_csv_snapshot(spark, path, INCIDENT_REPORTS)


def load_district_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_ids(tables.district_shapes(spark, data_dir))


def boundary_file_roundtrip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the district boundaries as a GeoJSON file, as map tools read it, and load it back unchanged."""
    path = f"{_out(spark, output_dir, 'boundaries')}/districts.geojson"
    write_geojson(tables.district_shapes(spark, data_dir), path)
    return read_geojson(spark, path)


def feed_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled district-day counts of both feeds, stacked with a ``feed`` tag."""
    current = series.resample_daily(complete_records(tables.incident_reports(spark, data_dir)))
    legacy = series.resample_daily(complete_records(conformed_legacy(spark, data_dir)))
    return current.withColumn("feed", F.lit("current")).unionByName(
        legacy.withColumn("feed", F.lit("legacy"))
    ).select("feed", "police_district", "event_date", "n")


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_daily_counts(spark, data_dir)
