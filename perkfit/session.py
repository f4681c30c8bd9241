"""Spark session defaults and the shared working folder.

Jobs that write tables, checkpoints or streaming progress put them under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be on
shared storage (HDFS, S3, ...) so that the work survives a lost executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "perkfit",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with the settings these jobs are written for.

    Adaptive execution stays on so that joins can switch strategy at run
    time, small shuffle partitions are coalesced and skewed join partitions
    are split.  The session time zone is UTC; all input times are
    time-zone-free timestamps, so nothing depends on it, but exports are
    easier to read.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if driver_memory:
        # Takes effect only when this call starts the JVM (local mode runs tasks in the driver).
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_work_dir(spark)
    return spark


def ensure_work_dir(spark: SparkSession) -> str:
    """Return the shared working folder, creating a local one only in local mode.

    On a cluster the folder must be configured: a machine-local temporary
    folder would vanish with its executor.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {WORK_DIR_CONF} to a folder on shared storage before running perkfit jobs")
    local = tempfile.mkdtemp(prefix="perkfit-")
    spark.conf.set(WORK_DIR_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared working folder."""
    root = ensure_work_dir(spark)
    return f"{root}/perkfit/{job}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, base: str) -> str:
    """The folder that every run of ``job`` over the inputs in ``base`` uses, so that runs replace or resume each other."""
    inputs = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{ensure_work_dir(spark)}/perkfit/{job}-of-{inputs}"
