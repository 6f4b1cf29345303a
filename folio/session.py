"""Session helpers: building a local session and locating the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "folio") -> SparkSession:
    """A local session configured like the cluster one: UTC, AQE on, no web UI."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path. When the session names none
    (a local test run), a fresh local folder is created and set, never reused.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder: executors cannot share a local one")
    # spark.checkpoint.dir cannot change once the session runs; the context's
    # checkpoint folder can, and later calls find it through getCheckpointDir.
    folder = tempfile.mkdtemp(prefix="folio-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex}")
