"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from folio.session import scratch_path


#: Bytes that writers and readers hold of a table whose rows take megabytes, about.
LARGE_ROWS = 16 << 20


def stored(df: DataFrame, label: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so that a lost
    executor costs a few tasks, and costly columns are computed once. With ``large_rows``, files are
    written in small row groups, since a task holds a whole one in memory.
    """
    path = scratch_path(df.sparkSession, label)
    groups = {"parquet.block.size": LARGE_ROWS, "parquet.page.size.row.check.min": 1} if large_rows else {}
    df.write.options(compression="zstd", **groups).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
