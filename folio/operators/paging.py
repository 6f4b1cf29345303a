"""Pages at any depth of a stored table, by opening only the files that hold them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.config import DEFAULT_PAGE_SIZE
from folio.operators.catalog import page_size
from folio.schema import PUBLIC_COLUMNS


def count_file_rows(pages: DataFrame) -> DataFrame:
    """Per file of a table stored newest first: file, rows, and before, the rows in all files ahead of it.

    The running count goes through one task, which sorts one short row per file, as many as
    a scan of the table lists anyway.
    """
    place = F.struct(F.col("updated_at").isNull(), -F.unix_micros("updated_at"), "id")
    files = pages.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(place).alias("first"), F.max(place).alias("last"))
    ahead = Window.orderBy("first", "last", "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "rows", F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("before"))


def stored_page(spark: SparkSession, path: str, files: DataFrame, limit: int | None = DEFAULT_PAGE_SIZE, offset: int | None = 0) -> DataFrame:
    """The page that ``list_papers`` gives, from the table stored newest first at ``path``.

    ``files`` is what ``count_file_rows`` found there. Only files that hold rows of the page are
    read, so a page a million rows down costs what the first one does.
    """
    offset, n = int(offset or 0), page_size(limit)
    if offset < 0:
        raise ValueError("offset must be >= 0")
    # A page has a hundred rows at most, so this is a hundred files at most.
    held = files.where((F.col("before") < offset + n) & (F.col("before") + F.col("rows") > offset)).collect()
    table = spark.read.parquet(*[os.path.join(path, f.file) for f in held]) if held else spark.read.parquet(path).where(F.lit(False))
    skipped = min((f.before for f in held), default=offset)
    order = F.desc("updated_at"), F.asc("id")
    page = table.orderBy(*order).offset(offset - skipped).limit(n)
    return page.select((F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("bigint").alias("rank"), *PUBLIC_COLUMNS)
