"""Replays: what the dashboard and the forecast showed on each past day.

A record is visible on day d when its ``data_as_of`` is at or before 10:00
on d. Records are first counted per (group, event date, first visible day);
only those counts, never records, are expanded to the replayed days. So the
work grows with the calendar and the number of replayed days, not with the
number of records times days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.columns import event_date, truncate_to_long
from beatline.operators import series

PUBLISH_TIME = "10:00:00"


def visible_from(as_of_col: str | Column = "data_as_of", publish_time: str = PUBLISH_TIME) -> Column:
    """First day whose publication (at ``publish_time``) includes the record."""
    ts = F.col(as_of_col) if isinstance(as_of_col, str) else as_of_col
    day = F.to_date(ts)
    after = F.date_format(ts, "HH:mm:ss.SSSSSS") > F.lit(publish_time + ".000000")
    return F.when(after, F.date_add(day, 1)).otherwise(day)


def visible_counts(events: DataFrame, first: dt.date | None, last: dt.date, keys: list[str]) -> DataFrame:
    """Rows visible on each replay day ``as_of`` in [first, last], per ``keys`` and event date.

    Without ``first`` the replay begins on the first day that has visible rows.
    """
    counts = events.groupBy(
        *keys, event_date("incident_datetime").alias("event_date"), visible_from().alias("_vis")
    ).agg(F.count(F.lit(1)).alias("_c"))
    days = F.sequence(F.greatest(F.col("_vis"), F.lit(first).cast("date")), F.lit(last))
    expanded = counts.where(F.col("_vis") <= F.lit(last)).select(
        *keys, "event_date", "_c", F.explode(days).alias("as_of")
    )
    return expanded.groupBy("as_of", *keys, "event_date").agg(F.sum("_c").cast("bigint").alias("n"))


def trend_replay(events: DataFrame, first: dt.date | None, last: dt.date, n: int = 15000, window: int = 5, horizon: int = 2) -> DataFrame:
    """The daily trend as published on each day from ``first`` to ``last``.

    The newest-n slice's earliest date is dropped, and every later date is
    whole in the slice, so each day's trend follows from visible daily totals:
    the cutoff is the date of the n-th newest visible row.
    """
    daily = visible_counts(events, first, last, [])
    newest_first = Window.partitionBy("as_of").orderBy(F.col("event_date").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    whole = Window.partitionBy("as_of")
    ranked = daily.withColumn("_cum", F.sum("n").over(newest_first)).withColumn(
        "_cut", F.coalesce(F.max(F.when(F.col("_cum") >= n, F.col("event_date"))).over(whole), F.min("event_date").over(whole))
    )
    axis = ranked.where(F.col("event_date") > F.col("_cut")).select("as_of", "event_date", "n")
    rolled = series.rolling_mean(axis, window, by=["as_of"]).select("as_of", "event_date", "n", "moving_avg")
    return series.extend_horizon(rolled, horizon, by=["as_of"]).select(
        "as_of", "event_date", F.col("n").cast("bigint"), F.col("moving_avg").cast("double")
    )


def forecast_replay(complete: DataFrame, actual_daily: DataFrame, first: dt.date | None, last: dt.date, holdout: int = 10) -> DataFrame:
    """Each day's seasonal forecast from the records visible that day, next to
    the final daily totals: ``as_of, event_date, forecast, actual, abs_error``."""
    district = "police_district"
    visible = visible_counts(complete, first, last, [district])
    filled = series.gap_fill(visible, ["as_of", district], "event_date", 1)
    latest = F.max("event_date").over(Window.partitionBy("as_of"))
    training = filled.withColumn("_m", latest).where(F.col("event_date") <= F.date_sub("_m", holdout)).select(
        "as_of", district, "event_date", F.col("n").cast("double").alias("label"),
        F.month("event_date").alias("month"), F.dayofmonth("event_date").alias("day"),
    ).persist()
    cells = training.groupBy("as_of", district, "month", "day").agg(F.avg("label").alias("mean_n"))
    by_month = training.groupBy("as_of", district, "month").agg(F.avg("label").alias("_mm"))
    overall = training.groupBy("as_of", district).agg(F.avg("label").alias("_dm"))
    span = F.sequence(F.date_sub("as_of", holdout), F.date_add("as_of", 1))
    grid = training.select("as_of", district).distinct().select("as_of", district, F.explode(span).alias("event_date"))
    grid = grid.withColumn("month", F.month("event_date")).withColumn("day", F.dayofmonth("event_date"))
    scored = (
        grid.join(cells, ["as_of", district, "month", "day"], "left")
        .join(by_month, ["as_of", district, "month"], "left")
        .join(overall, ["as_of", district], "left")
    )
    pred = truncate_to_long(F.coalesce("mean_n", "_mm", "_dm"))
    totals = scored.groupBy("as_of", "event_date").agg(F.sum(pred).cast("bigint").alias("forecast"))
    joined = totals.join(actual_daily.select("event_date", F.col("n").alias("actual")), "event_date", "left")
    return joined.select(
        "as_of", "event_date", "forecast", F.col("actual").cast("bigint"),
        F.abs(F.col("forecast") - F.col("actual")).cast("bigint").alias("abs_error"),
    )
