"""Placing points inside region boundaries.

Boundaries are cut into horizontal bands, and each band lists the ring edges
that pass through it. A point looks up its band once and counts the edges
east of it, ring by ring, so points are never paired with regions and need no
shuffle of their own beyond that lookup. The lookup table's size follows the
detail of the boundaries, not the number of points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.functions.columns import is_present_number
from beatline.sources.shapes import feature_ids

#: Band height in degrees, about 100 m.
BAND = 0.001


def _band(latitude: str | Column) -> Column:
    return F.floor((F.col(latitude) if isinstance(latitude, str) else latitude) / BAND)


def boundary_bands(shapes: DataFrame) -> DataFrame:
    """``band, rings``: the named features' ring edges that cross each band.

    Polygons and multipolygons count; other geometry holds no points. Repeated
    features count once.
    """
    named = feature_ids(shapes).where("id IS NOT NULL").select("feature_no", "id", "geometry_type", "geometry").distinct()
    coordinates = F.get_json_object("geometry", "$.coordinates")
    parts = F.when(
        F.col("geometry_type") == "Polygon", F.array(F.from_json(coordinates, "array<array<array<double>>>"))
    ).when(F.col("geometry_type") == "MultiPolygon", F.from_json(coordinates, "array<array<array<array<double>>>>"))
    rings = named.select("feature_no", "id", F.posexplode(parts).alias("part", "part_rings")).select(
        "feature_no", "id", "part", F.posexplode("part_rings").alias("ring", "points")
    )

    def edge(point: Column, place: Column) -> Column:
        following = F.col("points")[((place + 1) % F.size("points")).cast("int")]
        return F.struct(point[0].alias("x1"), point[1].alias("y1"), following[0].alias("x2"), following[1].alias("y2"))

    edges = rings.select("feature_no", "id", "part", "ring", F.explode(F.transform("points", edge)).alias("edge"))
    south, north = F.least("edge.y1", "edge.y2"), F.greatest("edge.y1", "edge.y2")
    banded = edges.where(south < north).withColumn("band", F.explode(F.sequence(_band(south), _band(north))))
    per_ring = banded.groupBy("band", "feature_no", "id", "part", "ring").agg(F.collect_list("edge").alias("edges"))
    ring = F.struct("id", F.struct("feature_no", "part").alias("part"), (F.col("ring") > 0).alias("hole"), "edges")
    return per_ring.groupBy("band").agg(F.collect_list(ring).alias("rings"))


def _regions_around(x: Column, y: Column, rings: Column) -> Column:
    """Names of the features around a point: inside an outer ring and in none of its holes."""

    def east(e: Column) -> Column:
        crosses = (e["y1"] > y) != (e["y2"] > y)
        return F.when(crosses, x < e["x1"] + (y - e["y1"]) / (e["y2"] - e["y1"]) * (e["x2"] - e["x1"])).otherwise(False)

    around = F.filter(rings, lambda r: F.size(F.filter(r["edges"], east)) % 2 == 1)
    holes = F.transform(F.filter(around, lambda r: r["hole"]), lambda r: r["part"])
    outer = F.filter(around, lambda r: ~r["hole"] & ~F.array_contains(holes, r["part"]))
    return F.array_sort(F.array_distinct(F.transform(outer, lambda r: r["id"])))


def locate_records(events: DataFrame, shapes: DataFrame, key: str = "row_id", group: str = "police_district") -> DataFrame:
    """Per record: the region it names, those its coordinates lie in, and whether they agree.

    ``located_in`` is NULL without coordinates and empty outside all regions.
    ``region_id`` is the recorded region or, where there is none, the only one
    around the point. ``agrees`` is NULL where either side is missing or the
    recorded region has no boundary. Repeated records count once.
    """
    records = events.select(key, F.upper(group).alias("recorded_region"), "latitude", "longitude").dropDuplicates([key])
    present = is_present_number("latitude") & is_present_number("longitude")
    names = feature_ids(shapes).where("id IS NOT NULL").select(F.col("id").alias("recorded_region"), F.lit(True).alias("mapped")).distinct()
    placed = (
        records.withColumn("band", F.when(present, _band("latitude")))
        .join(boundary_bands(shapes), "band", "left")
        .join(names, "recorded_region", "left")
    )
    around = F.coalesce(_regions_around(F.col("longitude"), F.col("latitude"), F.col("rings")), F.array().cast("array<string>"))
    located = placed.withColumn("located_in", F.when(present, around))
    only = F.when(F.size("located_in") == 1, F.get("located_in", F.lit(0)))
    return located.select(
        key,
        "recorded_region",
        "located_in",
        F.coalesce("recorded_region", only).alias("region_id"),
        F.when(F.col("mapped"), F.array_contains("located_in", F.col("recorded_region"))).alias("agrees"),
    )
