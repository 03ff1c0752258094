"""Jobs over the whole report table: totals, gap-filled series, weekly maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from beatline.operators import clearance, series
from beatline.operators import dashboard as dash
from beatline.operators.clean import complete_records
from beatline.operators.locate import locate_records
from beatline.operators.nowcast import settled_totals
from beatline.plans.feeds import record_history
from beatline.sources import tables


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.category_counts(tables.incident_reports(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_totals(tables.incident_reports(spark, data_dir))


def nowcast_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date's total so far and what it will probably come to, so that the trend doesn't seem to fall at its end."""
    return settled_totals(tables.incident_reports(spark, data_dir))


def daily_counts_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_counts_by_group(tables.incident_reports(spark, data_dir)).select(
        "event_date", "police_district", "n"
    )


def rolling_mean(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    daily = series.daily_totals(tables.incident_reports(spark, data_dir))
    return series.rolling_mean(daily, window).select("event_date", "n", "rolling_mean", "moving_avg")


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.resample_daily(tables.incident_reports(spark, data_dir))


def resample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.resample_weekly(tables.incident_reports(spark, data_dir))


def last_settled_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.last_settled_weeks(tables.incident_reports(spark, data_dir))


def weekly_region_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.weekly_region_history(
        tables.incident_reports(spark, data_dir), tables.district_shapes(spark, data_dir)
    )


def weekly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts behind the map's category filter, over the whole history."""
    return dash.weekly_category_trend(
        tables.incident_reports(spark, data_dir), tables.district_shapes(spark, data_dir)
    )


def clearance_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each category's incidents still open so many days after their report."""
    return clearance.clearance_curves(record_history(spark, data_dir))


def locate_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's district by its coordinates, beside the recorded one."""
    return locate_records(tables.incident_reports(spark, data_dir), tables.district_shapes(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_records(tables.incident_reports(spark, data_dir)).select(
        "row_id", "incident_datetime", "incident_day_of_week", "police_district", "incident_category"
    )
