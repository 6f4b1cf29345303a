"""Tables kept by micro-batches, on any Hadoop-compatible file system."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from folio.sources.sinks import finished_output, write_once


def _epochs(spark: SparkSession, root: str) -> list[int]:
    """Micro-batches with a folder ``<root>/epoch=<N>``, finished or not, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(s.getPath().getName().removeprefix("epoch=")) for s in fs.listStatus(path)) if fs.exists(path) else []


def _finished(spark: SparkSession, root: str, epochs: Iterable[int]) -> Iterator[tuple[int, str]]:
    """Those of ``epochs`` that have a finished output under ``root``, with its path, looked up one by one."""
    found = ((n, finished_output(spark, os.path.join(root, f"epoch={n}"))) for n in epochs)
    return ((n, path) for n, path in found if path)


class ChangedTable:
    """A table with one row per ``key``, to which each micro-batch adds only the rows that it changed.

    Reading takes the newest full copy and, per key, the last change since. A full copy is
    written every ``full_every`` micro-batches, and folders before it are not looked at, so neither
    writing nor reading grows with the length of the stream. A repeated micro-batch finds its own changes written and keeps them.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame, key: str = "id", full_every: int = 20):
        self.spark = spark
        self.root = root
        self.base = base
        self.key = key
        self.full_every = full_every

    def _folder(self, kind: str) -> str:
        return os.path.join(self.root, kind)

    def read(self, epoch: int) -> DataFrame:
        """The table as micro-batch ``epoch`` left it; -1 is the table that the stream started from."""
        every = self.full_every
        copies = range((epoch + 1) // every * every - 1, -1, -every)
        start, path = next(_finished(self.spark, self._folder("full"), copies), (-1, None))
        table = self.spark.read.parquet(path) if path else self.base
        changes = [self.spark.read.parquet(p).withColumn("_epoch", F.lit(n))
                   for n, p in _finished(self.spark, self._folder("changes"), range(start + 1, epoch + 1))]
        if not changes:
            return table
        rows = reduce(DataFrame.unionByName, changes)
        whole = F.struct(*[c for c in rows.columns if c != "_epoch"])
        last = rows.groupBy(self.key).agg(F.max_by(whole, "_epoch").alias("_row")).select("_row.*")
        kept = table.join(rows.select(self.key), self.key, "left_anti")
        return last.unionByName(kept, allowMissingColumns=True)

    def write(self, changed: DataFrame, epoch: int) -> None:
        """Store the rows that micro-batch ``epoch`` changed, one per key."""
        write_once(self.spark, lambda: changed, os.path.join(self._folder("changes"), f"epoch={int(epoch)}"))
        if (epoch + 1) % self.full_every == 0:
            write_once(self.spark, lambda: self.read(epoch), os.path.join(self._folder("full"), f"epoch={int(epoch)}"))

    def versions(self) -> list[int]:
        """The micro-batches whose changes are stored, ascending."""
        root = self._folder("changes")
        return [n for n, _ in _finished(self.spark, root, _epochs(self.spark, root))]

    def latest(self) -> DataFrame:
        """The table after the newest micro-batch, without bookkeeping columns."""
        root = self._folder("changes")
        newest, _ = next(_finished(self.spark, root, reversed(_epochs(self.spark, root))), (-1, None))
        return self.read(newest).drop("_order")


class EpochLog:
    """Append-only output of a stream: the rows of micro-batch N, written once under ``<root>/epoch=<N>``.

    ``schema`` is that of its rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def write(self, df: DataFrame, epoch: int) -> None:
        write_once(self.spark, lambda: df, os.path.join(self.root, f"epoch={int(epoch)}"))

    def read(self) -> DataFrame:
        """All rows so far, with the ``epoch`` that wrote them; none before the first input arrives."""
        paths = [p for _, p in _finished(self.spark, self.root, _epochs(self.spark, self.root))]
        if not paths:
            return self.spark.createDataFrame([], StructType([*self.schema.fields, StructField("epoch", IntegerType())]))
        return self.spark.read.option("basePath", self.root).parquet(*paths).drop("attempt")
