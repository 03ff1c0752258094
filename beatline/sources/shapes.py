"""District boundary features (GeoJSON) as rows.

Features may come from a GeoJSON FeatureCollection file or from a table with
one row per feature. Geometry is carried as opaque JSON text so that
polygons and multipolygons share one column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from beatline.sources.schemas import DISTRICT_SHAPES

_COLLECTION = StructType(
    [
        StructField("type", StringType(), True),
        StructField(
            "features",
            ArrayType(
                StructType(
                    [
                        StructField("type", StringType(), True),
                        StructField("properties", DISTRICT_SHAPES["properties"].dataType, True),
                        StructField("geometry", StringType(), True),
                    ]
                )
            ),
            True,
        ),
    ]
)


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read FeatureCollection files into the ``district_shapes`` layout.

    Features are numbered from 0 through all files, in order of their names.
    """
    doc = spark.read.schema(_COLLECTION).json(path, multiLine=True)
    found = doc.select(F.col("_metadata.file_path").alias("file"), F.posexplode("features").alias("place", "f"))
    return found.select(
        (F.row_number().over(Window.orderBy("file", "place")) - 1).cast("bigint").alias("feature_no"),
        F.col("f.type").alias("type"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry").alias("geometry"),
    )


def write_geojson(shapes: DataFrame, path: str) -> None:
    """Write boundary features as one FeatureCollection file, in the order of ``feature_no``."""
    feature = F.concat(
        F.lit('{"type":'), F.to_json(F.array("type")).substr(F.lit(2), F.length(F.to_json(F.array("type"))) - 2),
        F.lit(',"properties":'), F.coalesce(F.to_json("properties", {"ignoreNullFields": "false"}), F.lit("null")),
        F.lit(',"geometry":'), F.coalesce("geometry", F.lit("null")), F.lit("}"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("feature_no", feature.alias("text"))))
    texts = F.array_join(F.transform(ordered, lambda f: f["text"]), ",")
    collection = F.concat(F.lit('{"type":"FeatureCollection","features":['), texts, F.lit("]}"))
    shapes.agg(collection.alias("value")).write.mode("overwrite").text(path)


def feature_ids(shapes: DataFrame) -> DataFrame:
    """Promote ``properties.DISTRICT`` to the feature id; read the geometry type."""
    return shapes.select(
        "feature_no",
        F.col("properties.DISTRICT").alias("id"),
        F.get_json_object("geometry", "$.type").alias("geometry_type"),
        "geometry",
    )
