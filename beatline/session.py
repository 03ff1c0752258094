"""Session construction and the shared work folder.

Jobs that write intermediate tables, CSV extracts, model files or streaming
checkpoints put them under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which must be a shared file system on a cluster.
Only in local mode, and only when the setting is absent, a fresh folder is
created for the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state on local disk with changelogs, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # One BLAS thread per Python worker: Spark already runs one worker per core.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}

# Applies only when this call starts the JVM (local mode).
LOCAL_DRIVER_MEMORY = "8g"


def build_session(
    app_name: str = "beatline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, read from the session.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint folder. When
    neither is set and the session runs in local mode, a fresh local folder
    is created and installed as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ABFS, ...) reachable by every executor"
        )
    folder = tempfile.mkdtemp(prefix="beatline-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the work folder for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file-system form of ``path``, or None for remote schemes."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else os.path.abspath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Pandas UDFs need the package on the executors. It is
    zipped on the driver and distributed with ``addPyFile``, so nothing has
    to be installed on the cluster beforehand.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shutil
    from pathlib import Path

    package_dir = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="beatline-pkg-")
    archive = shutil.make_archive(
        os.path.join(folder, "beatline"), "zip", root_dir=package_dir.parent, base_dir=package_dir.name
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
