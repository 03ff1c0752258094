"""Dashboard jobs over the report snapshot.

Each job reads the data folder's tables with declared schemas, takes the
recent slice (the newest N records by incident time) where the dashboard
needs it, and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators import dashboard as dash
from beatline.operators.ranking import bounds_of_daily
from beatline.operators.ranking import latest_n as take_latest
from beatline.operators.series import day_cells
from beatline.sources import tables

RECENT_N = 15000


def recent_slice(spark: SparkSession, data_dir: str, n: int = RECENT_N) -> DataFrame:
    return take_latest(tables.incident_reports(spark, data_dir), n)


def latest_n(spark: SparkSession, data_dir: str, n: int = RECENT_N) -> DataFrame:
    """The newest ``n`` records, all columns, ranked 1..n."""
    return recent_slice(spark, data_dir, n)


def daily_trend(spark: SparkSession, data_dir: str, n: int = RECENT_N, window: int = 5, horizon: int = 2) -> DataFrame:
    """Daily totals of the recent slice, five-row moving average, two empty days."""
    return dash.daily_trend(recent_slice(spark, data_dir, n), window, horizon)


def group_trends(spark: SparkSession, data_dir: str, n: int = RECENT_N) -> DataFrame:
    """Zero-filled district lines on the trend's observed dates."""
    return dash.group_trends(recent_slice(spark, data_dir, n))


def top_categories(spark: SparkSession, data_dir: str, n: int = RECENT_N, k: int = 10) -> DataFrame:
    return dash.top_categories(recent_slice(spark, data_dir, n), k)


def top_groups(spark: SparkSession, data_dir: str, n: int = RECENT_N, k: int = 3) -> DataFrame:
    return dash.top_groups(dash.group_trends(recent_slice(spark, data_dir, n)), k)


def weekly_region_counts(spark: SparkSession, data_dir: str, n: int = RECENT_N) -> DataFrame:
    return dash.weekly_region_counts(recent_slice(spark, data_dir, n), tables.district_shapes(spark, data_dir))


def latest_records(spark: SparkSession, data_dir: str, n: int = RECENT_N, k: int = 5) -> DataFrame:
    return dash.latest_records(recent_slice(spark, data_dir, n), k)


def _series_rows(trend: DataFrame, groups: DataFrame, forecast: DataFrame) -> DataFrame:
    """Long form (series, event_date, value) of every dashboard chart line."""
    total = trend.select(F.lit("total").alias("series"), "event_date", F.col("n").cast("double").alias("value"))
    mean = trend.select(F.lit("moving_avg").alias("series"), "event_date", F.col("moving_avg").alias("value"))
    lines = groups.select(F.col("police_district").alias("series"), "event_date", F.col("n").cast("double").alias("value"))
    fc = forecast.select(F.lit("forecast").alias("series"), "event_date", F.col("forecast").cast("double").alias("value"))
    return total.unionByName(mean).unionByName(lines).unionByName(fc)


def series_arrays_from(trend: DataFrame, groups: DataFrame, forecast: DataFrame) -> DataFrame:
    """One row per chart line: date-ordered dates and values, NULLs kept in place.

    Each array holds one line's dates, bounded by the calendar span shown.
    """
    points = F.array_sort(F.collect_list(F.struct("event_date", "value")))
    packed = _series_rows(trend, groups, forecast).groupBy("series").agg(points.alias("pts"))
    return packed.select(
        "series",
        F.transform("pts", lambda p: p["event_date"]).alias("event_dates"),
        F.transform("pts", lambda p: p["value"]).alias("values"),
    )


def series_arrays(spark: SparkSession, data_dir: str, n: int = RECENT_N) -> DataFrame:
    """The chart series of the dashboard as arrays: totals, mean, districts, forecast."""
    from beatline.plans.forecasting import forecast_vs_actual_rows, resolve_as_of

    events = tables.incident_reports(spark, data_dir)
    cells = day_cells(events)
    slice_df = take_latest(events, n, bounds=bounds_of_daily(cells, n))
    trend = dash.daily_trend(slice_df)
    groups = dash.group_trends(slice_df)
    forecast = forecast_vs_actual_rows(cells, slice_df, resolve_as_of(cells, None))
    return series_arrays_from(trend, groups, forecast)


def publish_refresh(spark: SparkSession, events: DataFrame, shapes: DataFrame, root: str, as_of=None, n: int = RECENT_N) -> dict[str, DataFrame]:
    """Compute every dashboard dataset for one as_of date and publish them together under ``root``."""
    from beatline.plans.forecasting import forecast_vs_actual_rows, resolve_as_of
    from beatline.sources.publishing import publish

    cells = day_cells(events)
    day = resolve_as_of(cells, as_of)
    slice_df = take_latest(events, n, bounds=bounds_of_daily(cells, n))
    trend = dash.daily_trend(slice_df).persist()
    groups = dash.group_trends(slice_df).persist()
    forecast = forecast_vs_actual_rows(cells, slice_df, day).persist()
    datasets = {
        "daily_trend": trend,
        "group_trends": groups,
        "weekly_region_counts": dash.weekly_region_counts(slice_df, shapes),
        "top_categories": dash.top_categories(slice_df),
        "latest_records": dash.latest_records(slice_df),
        "top_groups": dash.top_groups(groups),
        "forecast_vs_actual": forecast,
        "series_arrays": series_arrays_from(trend, groups, forecast),
    }
    try:
        return publish(spark, root, day, datasets)
    finally:
        for table in (forecast, groups, trend, slice_df, cells):
            table.unpersist()


def daily_refresh(spark: SparkSession, data_dir: str, as_of=None, output_dir: str | None = None, n: int = RECENT_N) -> DataFrame:
    """Compute and publish every dashboard dataset for one as_of date.

    ``sources.publishing.published`` reads them. A rerun, also after a stop
    midway, replaces that as_of's datasets in one step and leaves other dates
    untouched. Returns each dataset's row count, read back from what was written.
    """
    from beatline.session import scratch_path

    out = (output_dir or scratch_path(spark, "daily-refresh")).rstrip("/")
    written = publish_refresh(spark, tables.incident_reports(spark, data_dir), tables.district_shapes(spark, data_dir), out, as_of, n)
    return spark.createDataFrame([(name, rows.count()) for name, rows in written.items()], "dataset string, rows bigint")


def trend_backfill(spark: SparkSession, data_dir: str, first=None, last=None, n: int = RECENT_N, window: int = 5, horizon: int = 2) -> DataFrame:
    """The daily trend as published on each day from ``first`` to ``last``.

    By default every day from the first one with visible records to the next
    publication day after the last observed date.
    """
    import datetime as dt

    from beatline.operators.replay import trend_replay
    from beatline.plans.forecasting import default_as_of

    events = tables.incident_reports(spark, data_dir)
    last = dt.date.fromisoformat(last) if isinstance(last, str) else last
    first = dt.date.fromisoformat(first) if isinstance(first, str) else first
    if last is None:
        last = default_as_of(day_cells(events), n)
    return trend_replay(events, first, last, n, window, horizon)
