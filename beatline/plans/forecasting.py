"""Production forecast jobs: training rows, seasonal model, scoring and alignment.

``as_of`` defaults to the trend's last observed date plus one day, taken from
the data rather than the wall clock, so a rerun gives the same forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions.columns import truncate_to_long
from beatline.operators import dashboard as dash
from beatline.operators import features as feat
from beatline.operators import forecast as fc
from beatline.operators import series
from beatline.operators.clean import complete_records
from beatline.operators.ranking import latest_n as take_latest
from beatline.operators.ranking import bounds_of_daily
from beatline.plans.dashboard import RECENT_N
from beatline.sources import tables

CALENDAR = ["month", "day"]
HOLDOUT_DAYS = 10


def training_rows(events: DataFrame) -> DataFrame:
    """Complete records, resampled per district, last ten days held out, encoded."""
    return training_rows_of(series.day_cells(events))


def training_rows_of(cells: DataFrame) -> DataFrame:
    """Training rows from the table's day cells."""
    complete = cells.where("complete").select("police_district", "event_date", "n")
    daily = series.gap_fill(complete, "police_district", "event_date").withColumn("feed", F.lit("current"))
    vocab = feat.district_vocabulary(daily)
    return feat.build_training_rows(feat.trim_recent(daily, HOLDOUT_DAYS), vocab, CALENDAR)


def default_as_of(cells: DataFrame, n: int = RECENT_N) -> dt.date | None:
    last = bounds_of_daily(cells, n).last_observed
    return None if last is None else last + dt.timedelta(days=1)


def resolve_as_of(cells: DataFrame, as_of: dt.date | str | None) -> dt.date:
    """The given day, or the one after the trend's last observed date."""
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if as_of is None:
        found = default_as_of(cells)
        if found is None:
            raise ValueError("the table has no observed trend dates to anchor the forecast")
        return found
    return as_of


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(tables.incident_reports(spark, data_dir))


def seasonal_cell_means(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = fc.cell_means(training_table(spark, data_dir))
    return cells.select(
        "police_district", F.col("month").cast("int"), F.col("day").cast("int"), "mean_n", "rows"
    )


def scoring_grid(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    cells = series.day_cells(tables.incident_reports(spark, data_dir))
    return fc.scoring_grid(training_rows_of(cells), resolve_as_of(cells, as_of))


def _predictions(cells: DataFrame, as_of: dt.date) -> DataFrame:
    training = training_rows_of(cells).persist()
    return fc.predict_cells(fc.scoring_grid(training, as_of), training)


def predict_by_group(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, model=None) -> DataFrame:
    """Whole records forecast for each district and scoring date.

    ``model`` is anything whose ``predict`` takes districts and dates and
    returns them with a ``prediction``, such as ``study.best_model``; by
    default the seasonal means.
    """
    cells = series.day_cells(tables.incident_reports(spark, data_dir))
    day = resolve_as_of(cells, as_of)
    if model is None:
        return _predictions(cells, day)
    found = model.predict(fc.scoring_grid(training_rows_of(cells), day))
    # Rounded first, so that 7.9999999999 from a sum in another order is 8.
    return found.select("police_district", "event_date", truncate_to_long(F.round("prediction", 6)).alias("prediction"))


def forecast_with_study_model(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, family: str = "knn") -> DataFrame:
    """The daily forecast by the study's best model of a family, with each date's total over all districts."""
    from beatline.plans.study import best_model

    found = predict_by_group(spark, data_dir, as_of, best_model(spark, data_dir, family))
    return found.withColumn("city_total", F.sum("prediction").over(Window.partitionBy("event_date")))


def forecast_total(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    cells = series.day_cells(tables.incident_reports(spark, data_dir))
    return fc.forecast_total(_predictions(cells, resolve_as_of(cells, as_of)))


def forecast_vs_actual_rows(cells: DataFrame, slice_df: DataFrame, as_of: dt.date) -> DataFrame:
    totals = fc.forecast_total(_predictions(cells, as_of))
    anchor = as_of - dt.timedelta(days=HOLDOUT_DAYS + 1)
    return fc.align_forecast(dash.observed_axis(slice_df), totals, anchor)


def forecast_vs_actual(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, n: int = RECENT_N) -> DataFrame:
    events = tables.incident_reports(spark, data_dir)
    cells = series.day_cells(events)
    slice_df = take_latest(events, n, bounds=bounds_of_daily(cells, n))
    return forecast_vs_actual_rows(cells, slice_df, resolve_as_of(cells, as_of))


def backcast(spark: SparkSession, data_dir: str, n: int = RECENT_N) -> DataFrame:
    events = tables.incident_reports(spark, data_dir)
    cells = series.day_cells(events)
    trend = dash.daily_trend(take_latest(events, n, bounds=bounds_of_daily(cells, n)))
    return fc.backcast(training_rows_of(cells).persist(), trend.select("event_date"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feat.assign_split(training_table(spark, data_dir), feed=F.lit("current"))
    return fc.holdout_errors(rows).select("split", "rows", "mae", "mse")


def forecast_backtest(spark: SparkSession, data_dir: str, first=None, last=None) -> DataFrame:
    """Replay the daily forecast of each past day from the data visible then,
    next to the final daily totals of the forecast dates.

    By default every day from the first one with visible records to the default as_of.
    """
    from beatline.operators.replay import forecast_replay

    events = tables.incident_reports(spark, data_dir)
    last = dt.date.fromisoformat(last) if isinstance(last, str) else last
    first = dt.date.fromisoformat(first) if isinstance(first, str) else first
    if last is None:
        last = resolve_as_of(series.day_cells(events), None)
    return forecast_replay(complete_records(events), series.daily_totals(events), first, last, HOLDOUT_DAYS)
