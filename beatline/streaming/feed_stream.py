"""Structured Streaming jobs over fetched feed pages.

Both jobs parse and validate each page row exactly as the batch ingest does
and write invalid rows to a quarantine file sink (exactly once through the
sink's commit log).

The newest version per ``row_id`` is kept in Spark's state store by a
streaming ``max_by`` aggregation in update mode; each micro-batch's changed
keys are written by ``foreachBatch`` to a folder named after the batch id, so
a batch replayed after a restart overwrites its own output instead of adding
to it. Readers take, per key, the row of the latest batch. Every
``SNAPSHOT_EVERY`` batches the whole table is written as well, and readers
start from there, so a read doesn't grow with the age of the stream.

The upsert keeps whole records. The daily counts keep only each record's date
and district and count them on reading, so late records revise old days and
nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.session import scratch_path
from beatline.sources.feed import parse_bodies, rejected_rows, typed_records
from beatline.sources.schemas import FEED_PAGES, INCIDENT_COLUMNS

FEED_KEYS = ["fetch_id", "line_no"]
SNAPSHOT_EVERY = 50


def read_feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Feed pages (Parquet files under ``path``) as a streaming DataFrame."""
    reader = spark.readStream.schema(FEED_PAGES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _start_quarantine(parsed: DataFrame, out: str, trigger: dict):
    return (
        rejected_rows(parsed, FEED_KEYS)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoints/quarantine")
        .option("path", f"{out}/quarantine")
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def _newest_rows(spark: SparkSession, out: str, before: int | None, every: int) -> DataFrame:
    """For each ``row_id``, its row from the latest batch (of those before ``before``)."""
    updates = spark.read.parquet(f"{out}/updates")
    if before is not None:
        updates = updates.where(F.col("batch_id") < before)
    last = updates.agg(F.max("batch_id")).first()[0] or 0
    # The first batch after a snapshot is written only once the snapshot is complete.
    whole = last // every * every - 1
    if whole > 0:
        snapshot = spark.read.parquet(f"{out}/snapshots/upto={whole}")
        updates = updates.where(F.col("batch_id") > whole).unionByName(snapshot)
    latest = F.row_number().over(Window.partitionBy("row_id").orderBy(F.col("batch_id").desc()))
    return updates.withColumn("_r", latest).where(F.col("_r") == 1).drop("_r")


def _batch_writer(out: str, every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 1 and batch_id % every == 0:
            table = _newest_rows(batch.sparkSession, out, batch_id, every)
            table.write.mode("overwrite").parquet(f"{out}/snapshots/upto={batch_id - 1}")
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    return write


def _start_newest(records: DataFrame, values: list[str], out: str, trigger: dict, every: int):
    """Keep ``values`` of the newest version of each record up to date under ``out``."""
    precedence = F.struct(
        F.col("data_as_of").isNotNull(), F.col("data_as_of"), F.col("fetch_id"), F.col("line_no")
    )
    newest = records.groupBy("row_id").agg(F.max_by(F.struct(*values), precedence).alias("w")).select(
        "row_id", *[F.col("w")[c].alias(c) for c in values]
    )
    return (
        newest.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoints/newest")
        .foreachBatch(_batch_writer(out, every))
        .trigger(**trigger)
        .start()
    )


def start_feed_upsert(pages: DataFrame, out: str, trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY):
    """Start the quarantine and upsert queries; returns both handles."""
    trigger = trigger or {"availableNow": True}
    parsed = parse_bodies(pages)
    values = [c for c in INCIDENT_COLUMNS if c != "row_id"] + FEED_KEYS
    upsert = _start_newest(typed_records(parsed, FEED_KEYS), values, out, trigger, snapshot_every)
    return _start_quarantine(parsed, out, trigger), upsert


def read_upserted(spark: SparkSession, out: str, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """The upsert table; ``snapshot_every`` as given when the stream was started."""
    return _newest_rows(spark, out, None, snapshot_every).select(*INCIDENT_COLUMNS, *FEED_KEYS)


def start_daily_district_counts(
    pages: DataFrame, out: str, trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY
):
    """Start the quarantine query and the one that places each record; returns both handles."""
    trigger = trigger or {"availableNow": True}
    parsed = parse_bodies(pages)
    records = typed_records(parsed, FEED_KEYS).withColumn("event_date", F.to_date("incident_datetime"))
    places = _start_newest(records, ["event_date", "police_district"], out, trigger, snapshot_every)
    return _start_quarantine(parsed, out, trigger), places


def read_daily_district_counts(spark: SparkSession, out: str, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Records per (event_date, police_district), each in its newest version."""
    places = _newest_rows(spark, out, None, snapshot_every)
    return places.groupBy("event_date", "police_district").agg(F.count(F.lit(1)).alias("n"))


def feed_landing_pattern(data_dir: str) -> str:
    """Files of fetched pages in a data folder: ``feed_pages*.parquet``.

    A glob, because the file stream source watches directories or
    patterns; later fetches dropped beside the first (for example
    ``feed_pages-15.parquet``) are picked up by the same pattern.
    """
    return f"{data_dir.rstrip('/')}/feed_pages*.parquet"


def _run(handles) -> None:
    for q in handles:
        q.awaitTermination()


def stream_feed_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the fetched pages into the upsert table and return it."""
    out = output_dir or scratch_path(spark, "feed-stream-upsert")
    source = read_feed_stream(spark, feed_landing_pattern(data_dir))
    _run(start_feed_upsert(source, out))
    return read_upserted(spark, out)


def stream_daily_district_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the fetched pages into per-day, per-district counts and return them."""
    out = output_dir or scratch_path(spark, "feed-stream-counts")
    source = read_feed_stream(spark, feed_landing_pattern(data_dir))
    _run(start_daily_district_counts(source, out))
    return read_daily_district_counts(spark, out)
