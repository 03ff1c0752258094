"""The daily job end to end: take in fetches, update the report table, publish the dashboard.

The report table is kept as the snapshot it began with plus the valid records
of each fetch day. A day's state is put together when it is read: only stored
rows whose ids were fetched again take part in the merge, so a day costs no
copy of the table and any earlier state can still be had. A day counts as done
once its datasets are published; a run takes up whatever days are missing, so
catching up and resuming after a stop need nothing special.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators.upsert import newest_versions
from beatline.plans.dashboard import RECENT_N, publish_refresh
from beatline.plans.feeds import FEED_KEYS
from beatline.session import scratch_path
from beatline.sources import tables
from beatline.sources.feed import parse_bodies, typed_columns
from beatline.sources.publishing import current_runs, exists, published
from beatline.sources.schemas import INCIDENT_COLUMNS

#: Days whose datasets are computed at the same time.
DAYS_AT_ONCE = 4


def begin_table(spark: SparkSession, reports: DataFrame, store: str) -> None:
    """Store the snapshot that the report table begins with, one row per ``row_id``; once only."""
    if exists(spark, f"{store}/snapshot/_SUCCESS"):
        return
    values = F.max_by(F.struct(*INCIDENT_COLUMNS), F.struct(F.col("data_as_of").isNotNull(), "data_as_of"))
    reports.groupBy("row_id").agg(values.alias("r")).select("r.*").write.mode("overwrite").parquet(f"{store}/snapshot")


def take_in(pages: DataFrame, store: str) -> None:
    """Parse fetched pages and store them by day, rejected ones with their reason; a day taken in again is replaced."""
    parsed = parse_bodies(pages)
    rejected = F.when(F.col("reason").isNotNull(), F.col("body")).alias("body")
    rows = parsed.select(F.to_date("fetched_at").alias("as_of"), *typed_columns(FEED_KEYS), "reason", rejected)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(f"{store}/fetches")


def report_table(spark: SparkSession, store: str, as_of: dt.date | None = None) -> DataFrame:
    """The report table after all fetches up to the end of ``as_of``, or after all of them."""
    snapshot = spark.read.parquet(f"{store}/snapshot")
    if not exists(spark, f"{store}/fetches"):
        return snapshot
    records = spark.read.parquet(f"{store}/fetches").where("reason is null")
    if as_of is not None:
        records = records.where(F.col("as_of") <= F.lit(as_of))
    # Catalyst broadcasts the fetched ids while they are few, and shuffles both sides beyond that.
    fetched = records.select("row_id").distinct()
    merged = newest_versions(snapshot.join(fetched, "row_id", "left_semi"), records)
    return snapshot.join(fetched, "row_id", "left_anti").select(*INCIDENT_COLUMNS).unionByName(merged)


def quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Fetched lines that weren't taken in, by day, with the reason."""
    return spark.read.parquet(f"{store}/fetches").where("reason is not null").select("as_of", *FEED_KEYS, "reason", "body")


def run_days(
    spark: SparkSession, reports: DataFrame, pages: DataFrame, shapes: DataFrame, output_dir: str, again: Iterable[dt.date] = (), n: int = RECENT_N
) -> list[dt.date]:
    """Take in and publish every fetch day that isn't finished yet, and those to do ``again``; return them.

    All their pages are stored before the first dataset is computed. Days
    don't depend on each other from there on, so several run at once. ``pages``
    may hold finished days as well; they are left alone.
    """
    store = f"{output_dir}/reports"
    begin_table(spark, reports, store)
    day = F.to_date("fetched_at")
    fetched = {row[0] for row in pages.select(day).distinct().collect()}
    open_days = sorted((fetched - set(current_runs(spark, f"{output_dir}/published"))) | (fetched & set(again)))
    if not open_days:
        return []
    take_in(pages.where(day.isin(open_days)), store)

    def refresh(as_of: dt.date) -> None:
        publish_refresh(spark, report_table(spark, store, as_of), shapes, f"{output_dir}/published", as_of, n)

    with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
        list(pool.map(refresh, open_days))
    return open_days


def published_chart(spark: SparkSession, output_dir: str) -> DataFrame:
    """The main chart as published on each day: totals, moving average and forecast by date."""
    root = f"{output_dir}/published"
    trend = published(spark, root, "daily_trend").select("as_of", "event_date", "moving_avg")
    lines = published(spark, root, "forecast_vs_actual").join(trend, ["as_of", "event_date"], "left")
    return lines.select("as_of", "event_date", "n", "moving_avg", "forecast")


def feed_to_dashboard(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring table and dashboard up to date with all fetches; return the main chart of every day."""
    out = (output_dir or scratch_path(spark, "daily-run")).rstrip("/")
    reports, pages, shapes = (read(spark, data_dir) for read in (tables.incident_reports, tables.feed_pages, tables.district_shapes))
    run_days(spark, reports, pages, shapes, out)
    return published_chart(spark, out)
