"""Intermediate tables in the shared work folder, and how texts reach Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.session import scratch_path, ship_package

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPARKS_DEFAULT = "67108864b"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    The result no longer depends on the plan that made it: later steps
    neither repeat that work nor need the executors that did it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ready_for_texts(spark: SparkSession) -> None:
    """Ship the package, and have texts sent to Python workers 4 MB at a time.

    Every task holds a batch several times over, in the JVM and in its worker.
    A limit that the session sets itself is kept.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES) == _SPARKS_DEFAULT:
        spark.conf.set(_BATCH_BYTES, "4m")
