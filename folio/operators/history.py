"""Every state that a paper's metadata went through across deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUES = ["title", "abstract", "authors", "categories", "updated_at", "comments", "doi", "journal_ref", "links"]

# Batches that one task orders at once for one paper; a paper in every batch is so spread over tasks.
BLOCK_BATCHES = 256


def paper_history(entries: DataFrame, block_batches: int = BLOCK_BATCHES) -> DataFrame:
    """States of each paper in delivery order, from normalized entries with batch_id and position.

    A state begins at a paper's first entry and wherever a value differs from the entry before.
    Entries are dealt out once, by paper and block of batches, and compared within these blocks, so
    no task has to order all deliveries of a paper that every batch brings. Where a paper has
    a later block, the values that a block ends with are sent on to that one.
    """
    at = F.struct("batch_id", "position")
    block = F.coalesce(F.floor(F.col("batch_id") / block_batches), F.lit(-1)).alias("_block")
    rows = entries.select("id", block, at.alias("_at"), F.struct(*VALUES).alias("_now"))
    in_block, blocks = Window.partitionBy("id", "_block").orderBy("_at"), Window.partitionBy("id").orderBy("_block")

    ordered = rows.withColumns({"_last": F.lag("_now").over(in_block), "_previous": F.lag("_at").over(in_block), "_following": F.lead("_at").over(in_block)})
    later = entries.select("id", block).distinct().select("id", "_block", F.lead("_block").over(blocks).alias("_later"))
    ends = ordered.where(F.col("_following").isNull()).join(later.where(F.col("_later").isNotNull()), ["id", "_block"])
    ends = ends.select("id", F.col("_later").alias("_block"), F.col("_now").alias("_before"))
    once = ordered.where(~F.col("_previous").eqNullSafe(F.col("_at"))).drop("_previous", "_following")  # without copies
    seen = once.join(ends, ["id", "_block"], "left").withColumn("_last", F.coalesce("_last", "_before"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_now.{c}").eqNullSafe(F.col(f"_last.{c}")), F.lit(c)) for c in VALUES
    ]))
    changed = F.when(F.col("_last").isNull(), F.array().cast("array<string>")).otherwise(differing)
    states = seen.withColumn("changed", changed).where(F.col("_last").isNull() | (F.size("changed") > 0))

    starts = states.groupBy("id", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    starts = starts.select(
        "id", "_block", F.coalesce(F.sum("_n").over(blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.lead("_first").over(blocks).alias("_next"),
    )
    numbered = states.withColumns({"_i": F.row_number().over(in_block), "_until": F.lead("_at").over(in_block)})
    until = F.coalesce("_until", "_next")
    return numbered.join(starts, ["id", "_block"]).select(
        "id", (F.col("_earlier") + F.col("_i")).cast("bigint").alias("state"),
        F.col("_at.batch_id").alias("from_batch"), F.col("_at.position").alias("from_position"),
        until["batch_id"].alias("until_batch"), until["position"].alias("until_position"), "changed", "_now.*",
    )
