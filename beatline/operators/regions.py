"""Matching district counts to map regions by key (not by location)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.sources.shapes import feature_ids


def join_regions(counts: DataFrame, shapes: DataFrame, group: str = "police_district") -> DataFrame:
    """Inner-join counts to features whose id equals the upper-cased group.

    Features with a NULL id never match. The boundary table is tiny, so
    Catalyst's size estimate lets it broadcast; counts never move.
    """
    regions = feature_ids(shapes).where(F.col("id").isNotNull()).select(
        F.col("id").alias("region_id"), "geometry"
    )
    keyed = counts.withColumn("region_id", F.upper(F.col(group)))
    return keyed.join(regions, "region_id", "inner")


def with_max_over(df: DataFrame, value: str = "n", by: list[str] | None = None, name: str = "max_n") -> DataFrame:
    """Attach the largest ``value`` per ``by`` group (over all rows when None)."""
    window = Window.partitionBy(*(by or []))
    return df.withColumn(name, F.max(value).over(window))
