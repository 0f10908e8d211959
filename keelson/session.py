"""Session construction and shared storage locations.

Jobs never invent machine-local scratch paths on a cluster: checkpoints and
job outputs live under the folder the cluster names in
``spark.checkpoint.dir`` (or ``spark.keelson.workDir`` when a deployment wants
outputs elsewhere).  Only a local master may leave both unset; it gets a fresh
temporary folder, recorded in the session.  A cluster without either is refused.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.keelson.workDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "keelson",
    shuffle_partitions: int = 8,
    extra: dict | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """A session tuned for the library: AQE on, UTC clock, UI off.

    ``driver_memory`` only takes effect when this call starts the JVM (local
    runs); on a cluster the submit command sets it.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set to a private temp folder only if unset."""
    current = spark.sparkContext.getCheckpointDir() or _conf(spark, CHECKPOINT_CONF)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="keelson-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    try:
        spark.conf.set(CHECKPOINT_CONF, local)
    except Exception:
        # Some deployments refuse runtime changes of core settings; the
        # context's checkpoint directory above is what checkpoint() uses.
        pass
    return spark.sparkContext.getCheckpointDir() or local


def work_dir(spark: SparkSession) -> str:
    """Root folder for job outputs, model stores and stream checkpoints."""
    configured = _conf(spark, WORK_DIR_CONF)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    root = f"{base}/keelson-work"
    spark.conf.set(WORK_DIR_CONF, root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work dir for one job run."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check that works for local and Hadoop-compatible stores."""
    if is_local_path(path):
        return os.path.exists(local_fs_path(path))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
