"""Session helpers: a local session for command-line use and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "catalog-analytics", cores: str = "*") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach; jobs
    write their tables and stream checkpoints below it. Only a local session
    without the setting gets a fresh temporary folder, set once for the session.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            f"{CHECKPOINT_DIR_KEY} is not set; name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="catalog-analytics-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/catalog-analytics/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point the context at the shared root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
