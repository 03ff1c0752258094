"""The production seasonal forecast.

An unbounded regression tree over (district indicators, month, day of
month) predicts, for any seen feature cell, the mean label of that cell:
rows with equal features cannot be split apart, and a split only separates
cells. So the fitted model is a grouped mean, computed with one aggregation
and applied with an equi-join instead of a tree walk. Cells never seen in
training fall back to the district's mean for that month, then to the
district's overall mean.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.columns import truncate_to_long
from beatline.operators import series

DISTRICT = "police_district"
CELL = [DISTRICT, "month", "day"]


def with_cell(df: DataFrame, date_col: str = "event_date") -> DataFrame:
    return df.withColumn("month", F.month(date_col)).withColumn("day", F.dayofmonth(date_col))


def cell_means(training: DataFrame) -> DataFrame:
    """``police_district, month, day, mean_n, rows`` over the training rows."""
    return with_cell(training).groupBy(*CELL).agg(
        F.avg("label").alias("mean_n"), F.count(F.lit(1)).alias("rows")
    )


def scoring_dates(as_of: dt.date, before: int = 10, after: int = 1) -> list[dt.date]:
    return [as_of + dt.timedelta(days=d) for d in range(-before, after + 1)]


def scoring_grid(training: DataFrame, as_of: dt.date, before: int = 10, after: int = 1) -> DataFrame:
    """Every trained district on every date from as_of - before to as_of + after."""
    span = F.sequence(F.date_sub(F.lit(as_of), before), F.date_add(F.lit(as_of), after))
    grid = training.select(DISTRICT).distinct().select(DISTRICT, F.explode(span).alias("event_date"))
    return with_cell(grid).select(DISTRICT, "event_date", F.col("month").cast("int"), F.col("day").cast("int"))


def predict_cells(grid: DataFrame, training: DataFrame) -> DataFrame:
    """Truncated seasonal prediction for each (district, event_date) of ``grid``."""
    means = cell_means(training).select(*CELL, "mean_n")
    by_month = with_cell(training).groupBy(DISTRICT, "month").agg(F.avg("label").alias("_month_mean"))
    overall = training.groupBy(DISTRICT).agg(F.avg("label").alias("_district_mean"))
    keyed = with_cell(grid.select(DISTRICT, "event_date"))
    scored = (
        keyed.join(means, CELL, "left")
        .join(by_month, [DISTRICT, "month"], "left")
        .join(overall, [DISTRICT], "left")
    )
    value = F.coalesce("mean_n", "_month_mean", "_district_mean")
    return scored.select(DISTRICT, "event_date", truncate_to_long(value).alias("prediction"))


def forecast_total(predictions: DataFrame) -> DataFrame:
    """City-wide forecast per date: truncation already happened per district."""
    return predictions.groupBy("event_date").agg(F.sum("prediction").cast("bigint").alias("forecast"))


def align_forecast(axis: DataFrame, totals: DataFrame, anchor: dt.date) -> DataFrame:
    """Full outer join of observed counts and forecast on date; the anchor date
    takes the observed count so that the two lines meet."""
    joined = axis.select("event_date", "n").join(totals.select("event_date", "forecast"), "event_date", "full")
    at_anchor = (F.col("event_date") == F.lit(anchor)) & F.col("n").isNotNull()
    return joined.select(
        "event_date",
        F.col("n").cast("bigint").alias("n"),
        F.when(at_anchor, F.col("n")).otherwise(F.col("forecast")).cast("bigint").alias("forecast"),
    )


def backcast(training: DataFrame, trend_dates: DataFrame) -> DataFrame:
    """City-wide seasonal prediction for every date of ``trend_dates``."""
    grid = series.group_date_grid(training.select(DISTRICT), DISTRICT, trend_dates)
    return forecast_total(predict_cells(grid, training))


def holdout_errors(rows_with_split: DataFrame) -> DataFrame:
    """Train and test error of train-only cell means; unseen cells are not scored."""
    train = rows_with_split.where(F.col("split") == "train")
    means = cell_means(train).select(*CELL, "mean_n")
    scored = with_cell(rows_with_split).join(means, CELL, "inner")
    err = F.col("label") - F.col("mean_n")
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse")
    )
