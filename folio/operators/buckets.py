"""The paper table stored in buckets by id, so that merging moves only what arrives.

Rows of one id are always in the bucket that its hash names. A merge deals the incoming rows
the same way and joins bucket by bucket: the stored rows are neither shuffled nor dealt anew.
Bucketed tables have names in the session's catalog, which on a cluster is its metastore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators.maintenance import last_write_per_id, merge_winners
from folio.operators.normalize import unscored

KEY = "id"


def _save(rows: DataFrame, name: str, path: str, buckets: int) -> DataFrame:
    rows.write.mode("errorifexists").bucketBy(buckets, KEY).sortBy(KEY).option("path", path).saveAsTable(name)
    return rows.sparkSession.table(name)


def store_in_buckets(papers: DataFrame, name: str, path: str, buckets: int) -> DataFrame:
    """Write ``papers`` to ``path`` as the new table ``name``, one file per bucket.

    Choose ``buckets`` so that each holds what one task can merge, some hundred megabytes.
    """
    return _save(papers.repartition(buckets, KEY), name, path, buckets)


def bucket_count(spark: SparkSession, name: str) -> int:
    """Into how many buckets the table ``name`` is dealt."""
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    if facts.get("Bucket Columns") != f"[`{KEY}`]":
        raise ValueError(f"{name} is not stored in buckets by {KEY}")
    return int(facts["Num Buckets"])


def merged_buckets(spark: SparkSession, name: str, incoming: DataFrame, order_cols=("batch_id", "position"), as_of=None) -> DataFrame:
    """The table ``name`` with ``incoming`` merged as ``upsert_papers`` does, joined bucket by bucket."""
    rows = incoming if "score" in incoming.columns else unscored(incoming)
    winners = last_write_per_id(rows, list(order_cols)).repartition(bucket_count(spark, name), KEY)
    return merge_winners(spark.table(name), winners, as_of)


def merge_buckets(spark: SparkSession, name: str, incoming: DataFrame, new_name: str, new_path: str, order_cols=("batch_id", "position"), as_of=None) -> DataFrame:
    """Write the merged table to ``new_path`` as ``new_name``, in as many buckets; ``name`` stays as it was.

    Every bucket comes in two files at most: rows left alone, and rows that arrived.
    """
    return _save(merged_buckets(spark, name, incoming, order_cols, as_of), new_name, new_path, bucket_count(spark, name))
