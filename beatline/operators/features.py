"""Training tables, reproducible splits and feature scaling.

Training rows are district-day cells, so their number is set by the calendar
and the district vocabulary, not by the number of records: aggregation
happens before any modelling step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.functions.columns import iso_date, split_hash

DISTRICT = "police_district"
SEED = 42
TEST_PERCENT = 30
FOLDS = 5


def district_vocabulary(df: DataFrame, group: str = DISTRICT) -> list[str]:
    """Sorted distinct non-NULL group names (binary order), as an encoder fit does."""
    names = [r[0] for r in df.where(F.col(group).isNotNull()).select(group).distinct().collect()]
    return sorted(names, key=lambda s: s.encode("utf-8"))


def trim_recent(df: DataFrame, days: int = 10, date_col: str = "event_date") -> DataFrame:
    """Drop rows dated after (latest date - ``days``), for every group."""
    latest = df.agg(F.max(date_col)).first()[0]
    if latest is None:
        return df
    return df.where(F.col(date_col) <= F.date_sub(F.lit(latest), days))


def indicator_features(vocab: list[str], calendar: list[Column], group: str = DISTRICT) -> Column:
    """One 0/1 slot per vocabulary entry, then the calendar columns, as doubles."""
    slots = [F.when(F.col(group) == F.lit(name), F.lit(1.0)).otherwise(F.lit(0.0)) for name in vocab]
    return F.array(*slots, *[c.cast("double") for c in calendar])


def feature_names(vocab: list[str], calendar: list[str]) -> list[str]:
    return [*vocab, *calendar]


def calendar_columns(calendar: list[str], date_col: str = "event_date") -> list[Column]:
    parts = {"year": F.year(date_col), "month": F.month(date_col), "day": F.dayofmonth(date_col)}
    return [parts[c] for c in calendar]


def build_training_rows(daily: DataFrame, vocab: list[str], calendar: list[str]) -> DataFrame:
    """``feed, police_district, event_date, features, label`` from daily counts."""
    return daily.select(
        "feed",
        DISTRICT,
        "event_date",
        indicator_features(vocab, calendar_columns(calendar)).alias("features"),
        F.col("n").cast("double").alias("label"),
    )


def assign_split(rows: DataFrame, seed: int = SEED, feed: Column | None = None) -> DataFrame:
    """Add ``h``, ``split`` ('train'/'test') and ``fold`` (train rows only).

    The hash of the row's key decides, so the split does not depend on
    partitioning, ordering or which other rows exist.
    """
    feed_col = F.col("feed") if feed is None else feed
    h = split_hash(seed, feed_col, F.col(DISTRICT), iso_date("event_date"))
    out = rows.withColumn("h", h)
    is_test = (F.col("h") % 100) < TEST_PERCENT
    return out.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).withColumn(
        "fold", F.when(~is_test, (F.floor(F.col("h") / 100) % FOLDS).cast("int"))
    )


def scaling_stats(rows: DataFrame, names: list[str], features: str = "features") -> DataFrame:
    """Per position: mean and population standard deviation (1 when it is 0)."""
    width = len(names)
    aggs = []
    for i in range(width):
        x = F.col(features)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    wide = rows.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("feature_index"),
                    F.lit(names[i]).alias("feature"),
                    F.col(f"m{i}").alias("mean"),
                    F.when((F.col(f"s{i}") == 0) | F.col(f"s{i}").isNull(), F.lit(1.0))
                    .otherwise(F.col(f"s{i}"))
                    .alias("scale"),
                )
                for i in range(width)
            ]
        )
    )
    return wide.select(stacked.alias("s")).select("s.*")
