"""Which search queries still add papers to those that other queries find."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.session import scratch_path


def select_queries(found: DataFrame) -> DataFrame:
    """Queries in the order in which each adds the most papers to those before it; ties by name.

    ``found`` has (query, id). A query can be picked as soon as no other query that shares one
    of its open papers adds more: picks elsewhere do not change what it adds. So each pass
    picks many queries at once, and the order follows from what each pick added.
    """
    spark = found.sparkSession
    root = scratch_path(spark, "select-queries")
    found.select("query", "id").distinct().write.parquet(os.path.join(root, "open-0"))
    step = 0
    while True:
        left = spark.read.parquet(os.path.join(root, f"open-{step}"))
        if left.isEmpty():
            break
        adds = left.groupBy("query").agg(F.count(F.lit(1)).alias("added"))
        best = left.join(adds, "query").groupBy("id").agg(F.min(F.struct(-F.col("added"), F.col("query"))).alias("_b"))
        leads = best.groupBy(F.col("_b.query").alias("query")).agg(F.count(F.lit(1)).alias("_leads"))
        picked = leads.join(adds, "query").where(F.col("_leads") == F.col("added")).select("query", "added")
        picked.write.parquet(os.path.join(root, f"picked/step={step}"))
        covered = left.join(spark.read.parquet(os.path.join(root, f"picked/step={step}")), "query", "left_semi").select("id")
        left.join(covered, "id", "left_anti").write.parquet(os.path.join(root, f"open-{step + 1}"))
        step += 1
    if step == 0:
        return spark.createDataFrame([], "round int, query string, added bigint, covered bigint")
    # One row per picked query, so the running total stays small whatever the number of papers.
    order = Window.orderBy(F.desc("added"), F.asc("query"))
    return spark.read.parquet(os.path.join(root, "picked")).select(
        F.row_number().over(order).alias("round"), "query", "added",
        F.sum("added").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("covered"),
    )
