"""Dashboard series computed from the recent slice of records.

The slice is bounded by its row limit, so everything here works on at most
``n`` records; the heavy part, selecting the slice, lives in
``ranking.latest_n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.columns import event_date, week_end
from beatline.operators import regions, series
from beatline.operators.features import district_vocabulary
from beatline.operators.ranking import top_k_counts
from beatline.sources.shapes import feature_ids

DISTRICT = "police_district"
CATEGORY = "incident_category"
OUT_OF_AREA = ("Out of SF",)

# Source column -> heading in the dashboard's table of latest records.
LATEST_RECORD_HEADINGS = {
    "incident_datetime": "Incident Date",
    "police_district": "District",
    "incident_category": "Incident Category",
    "incident_subcategory": "Subcategory",
    "incident_description": "Description",
    "resolution": "Resolution",
    "intersection": "Intersection",
}


def observed_axis(slice_df: DataFrame) -> DataFrame:
    """Daily totals of the slice without its earliest, partial date."""
    return series.drop_first_day(series.daily_totals(slice_df))


def daily_trend(slice_df: DataFrame, window: int = 5, horizon: int = 2) -> DataFrame:
    """``event_date, n, moving_avg`` with ``horizon`` empty dates appended."""
    rolled = series.rolling_mean(observed_axis(slice_df), window).select("event_date", "n", "moving_avg")
    return series.extend_horizon(rolled, horizon).select(
        "event_date", F.col("n").cast("bigint").alias("n"), F.col("moving_avg").cast("double")
    )


def group_trends(slice_df: DataFrame, exclude: tuple[str, ...] = OUT_OF_AREA, axis: DataFrame | None = None) -> DataFrame:
    """Zero-filled per-district counts on every observed axis date."""
    axis = observed_axis(slice_df) if axis is None else axis
    kept = slice_df.where(F.col(DISTRICT).isNotNull() & ~F.col(DISTRICT).isin(*exclude))
    counts = series.daily_counts_by_group(kept, DISTRICT)
    bounds = axis.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return counts.limit(0).select(DISTRICT, "event_date", "n")
    days = F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))
    grid = (
        kept.select(DISTRICT).distinct()
        .select(DISTRICT, F.explode(days).alias("event_date"))
        .join(axis.select("event_date"), "event_date", "inner")
    )
    return grid.join(counts, [DISTRICT, "event_date"], "left").select(
        DISTRICT, "event_date", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def top_categories(slice_df: DataFrame, k: int = 10) -> DataFrame:
    return top_k_counts(series.category_counts(slice_df, CATEGORY), CATEGORY, k)


def top_groups(group_trend_rows: DataFrame, k: int = 3) -> DataFrame:
    totals = group_trend_rows.groupBy(DISTRICT).agg(F.sum("n").cast("bigint").alias("n"))
    return top_k_counts(totals, DISTRICT, k)


def latest_records(slice_df: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` records of a ranked slice, under the table's headings."""
    shown = [F.col(name).alias(heading) for name, heading in LATEST_RECORD_HEADINGS.items()]
    return slice_df.where(F.col("rank") <= k).select("rank", *shown)


def last_settled_weeks(events: DataFrame) -> DataFrame:
    """Each district's second-to-last week, chosen after zero filling."""
    return series.nth_latest(series.resample_weekly(events, DISTRICT), DISTRICT, "week_end", 2)


def weekly_region_counts(slice_df: DataFrame, shapes: DataFrame) -> DataFrame:
    """Last settled week per mapped district, the scale maximum and geometry."""
    kept = regions.with_max_over(last_settled_weeks(slice_df))
    return regions.join_regions(kept, shapes).select(
        "region_id", "week_end", F.col("n").cast("bigint"), F.col("max_n").cast("bigint"), "geometry"
    )


def weekly_region_history(events: DataFrame, shapes: DataFrame) -> DataFrame:
    """Weekly counts per mapped district with the week's maximum over all districts."""
    weekly = regions.with_max_over(series.resample_weekly(events, DISTRICT), by=["week_end"])
    return regions.join_regions(weekly, shapes).select(
        "region_id", "week_end", F.col("n").cast("bigint"), F.col("max_n").cast("bigint"), "geometry"
    )


def weekly_category_trend(events: DataFrame, shapes: DataFrame) -> DataFrame:
    """Weekly counts per category and mapped district, 0 where a category has none.

    Every category of the table gets every week from a district's first to its
    last one with records of any kind. Records without a category only extend
    that range.
    """
    region, week = F.upper(DISTRICT).alias("region_id"), week_end(event_date("incident_datetime")).alias("week_end")
    counts = events.groupBy(region, week, CATEGORY).agg(F.count(F.lit(1)).alias("n")).persist()
    mapped = counts.join(feature_ids(shapes), F.col("region_id") == F.col("id"), "left_semi")
    weeks = series.gap_fill(mapped.groupBy("region_id", "week_end").agg(F.sum("n").alias("n")), "region_id", "week_end", 7)
    names = F.array(*[F.lit(name) for name in district_vocabulary(counts, CATEGORY)]).cast("array<string>")
    grid = weeks.select("region_id", "week_end", F.explode(names).alias(CATEGORY))
    return grid.join(mapped, ["region_id", "week_end", CATEGORY], "left").select(
        CATEGORY, "region_id", "week_end", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
