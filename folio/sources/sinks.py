"""Writing job outputs: always to a new location, never over an input."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession


def _norm(path: str) -> str:
    """Comparable form of a path: local paths without their scheme, others as URIs."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return os.path.normpath(parsed.path)
    return path.rstrip("/")


def in_order(df: DataFrame, *order: Column) -> DataFrame:
    """Rows dealt into files by ranges of ``order`` and sorted within each, so that a filter on it skips most files."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def write_new_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=()) -> str:
    """Write ``df`` to ``path``, which must not exist and must not hold any of df's inputs.

    Parquet tables cannot be updated in place: a merged, trimmed or rescored table is
    written next to the old one, and readers switch over once the write has committed.
    """
    target = _norm(path)
    for f in df.inputFiles():
        src = _norm(f)
        if src == target or src.startswith(target + "/") or target.startswith(src + "/"):
            raise ValueError(f"refusing to write over an input of the job: {path}")
    df.write.mode("errorifexists").format(fmt).partitionBy(*partition_by).save(path)
    return path


def finished_output(spark: SparkSession, folder: str) -> str | None:
    """The complete output below ``folder`` that ``write_once`` left there, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(root))
    done = [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(folder, n), "_SUCCESS"))]
    return os.path.join(folder, done[0]) if done else None


def write_once(spark: SparkSession, build: Callable[[], DataFrame], folder: str) -> str:
    """Write what ``build`` returns below ``folder``, unless an earlier attempt finished; return its path.

    Every attempt has a folder of its own, so one that was stopped half-way neither blocks
    the next nor is read, and a step that is repeated keeps its first result.
    """
    path = finished_output(spark, folder)
    if path is None:
        path = os.path.join(folder, f"attempt={uuid.uuid4().hex}")
        build().write.mode("errorifexists").parquet(path)
    return path
