"""Publish a day's datasets together, so that readers never see a mixture.

Each run writes to a folder of its own. Only when all its datasets are there
does one small file, the day's pointer, switch to that folder. A reader that
follows the pointer sees the old datasets or the new ones, also while a run is
under way or after one has stopped midway. A day with a pointer is finished.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

POINTER = "current"


def _located(spark: SparkSession, path: str):
    """A path and its file system, as Hadoop objects."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, files = _located(spark, path)
    return files.exists(place)


def _switch(spark: SparkSession, pointer: str, text: str) -> None:
    """Replace a small file in one step: written beside it, then renamed over it."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    (new, files), (old, _) = _located(spark, f"{pointer}.{uuid.uuid4().hex}"), _located(spark, pointer)
    out = files.create(new)
    out.write(bytearray(text.encode()))
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(new), files.makeQualified(old), options)


def publish(spark: SparkSession, root: str, day: dt.date, datasets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write all datasets of ``day``, then make them current; return them, read back."""
    run = f"run=r{uuid.uuid4().hex}"
    folder = f"{root}/as_of={day.isoformat()}"
    for name, rows in datasets.items():
        rows.write.parquet(f"{folder}/{run}/{name}")
    _switch(spark, f"{folder}/{POINTER}", run)
    return {name: spark.read.schema(rows.schema).parquet(f"{folder}/{run}/{name}") for name, rows in datasets.items()}


def current_runs(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """The folder with the current datasets of every finished day."""
    pattern, files = _located(spark, f"{root}/as_of=*/{POINTER}")
    found = {}
    for status in files.globStatus(pattern) or []:
        place = status.getPath()
        stream = files.open(place)
        run = bytes(stream.readAllBytes()).decode()
        stream.close()
        folder = place.getParent().toString()
        found[dt.date.fromisoformat(re.search(r"as_of=([\d-]+)$", folder)[1])] = f"{folder}/{run}"
    return found


def published(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """One dataset of all finished days, with its ``as_of`` date."""
    runs = current_runs(spark, root)
    if not runs:
        raise ValueError(f"nothing has been published under {root}")
    rows = spark.read.option("basePath", root).parquet(*[f"{run}/{dataset}" for _, run in sorted(runs.items())])
    return rows.withColumn("as_of", rows["as_of"].cast("date")).drop("run")
