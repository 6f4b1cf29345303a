"""Maintaining the stored paper table: merge, delete, backfill, rescore and audits.

Parquet files cannot be updated in place, so every maintenance job returns the new
table as a DataFrame, to be written to a new location (see ``folio.sources.sinks``).
Merges are planned as the classic MERGE emulation: untouched rows come from an
anti join, touched rows from the incoming side, and created_at from a semi join. When
the incoming batch is small, adaptive execution turns those joins into broadcasts
and the stored table is streamed without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.config import as_of_literal
from folio.operators.quality import with_quality
from folio.schema import LATER_COLUMNS, PAPER_COLUMNS, STORED_COLUMNS, STORED_PAPER

PAYLOAD = [c for c in PAPER_COLUMNS if c != "id"]


def last_write_per_id(incoming: DataFrame, order_cols) -> DataFrame:
    """One row per id: the incoming row with the greatest ``order_cols``, plus ``rows`` per id.

    Planned as a max over a struct, which aggregates partially on the map side, so an
    id that makes up a large share of the input collapses before the shuffle instead
    of landing whole in one task.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    payload = F.struct(*[F.col(c) for c in PAYLOAD])
    agg = incoming.groupBy("id").agg(
        F.max(F.struct(order.alias("o"), payload.alias("p"))).alias("w"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select("id", *[F.col("w.p." + c).alias(c) for c in PAYLOAD], F.col("w.o").alias("_order"), "rows")


def _as_stored(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED_PAPER.fields])


def merge_winners(stored: DataFrame, winners: DataFrame, as_of=None) -> DataFrame:
    """Merge one-row-per-id ``winners`` into ``stored``: winners replace, created_at is kept."""
    ids = winners.select("id")
    untouched = stored.join(ids, "id", "left_anti")
    kept_created = stored.join(ids, "id", "left_semi").select("id", F.col("created_at").alias("_stored_created"))
    touched = winners.join(kept_created, "id", "left").withColumn(
        "created_at",
        F.when(F.col("_stored_created").isNotNull(), F.col("_stored_created")).otherwise(as_of_literal(as_of)),
    )
    return _as_stored(untouched).unionByName(_as_stored(touched))


def upsert_papers(stored: DataFrame, incoming: DataFrame, order_cols=("batch_id", "position"), as_of=None) -> DataFrame:
    """Merge incoming paper rows into the stored table by id; the last write wins.

    Among incoming rows of one id, the greatest ``order_cols`` wins, even when its
    update time is older or NULL. Stored rows of other ids stay unchanged, NULLs included.
    New ids get ``as_of`` as created_at.
    """
    if "score" not in incoming.columns:
        incoming = incoming.withColumns({"score": F.lit(0), "score_details": F.array().cast("array<string>")})
    winners = last_write_per_id(incoming, list(order_cols))
    return merge_winners(stored, winners, as_of)


def merged_rows(stored: DataFrame, incoming: DataFrame, order_cols, as_of=None) -> DataFrame:
    """The rows that merging changes or adds: per id, the one with the greatest order key seen so far.

    ``stored`` may carry an ``_order`` column from earlier merges (rows without one,
    such as the initial table, rank lowest). The result carries ``_order`` too, so the
    outcome does not depend on how input is split into batches or in which order the
    batches arrive, and merging a batch again changes nothing.
    """
    if "score" not in incoming.columns:
        incoming = incoming.withColumns({"score": F.lit(0), "score_details": F.array().cast("array<string>")})
    winners = last_write_per_id(incoming, list(order_cols))
    order_type = winners.schema["_order"].dataType
    if "_order" not in stored.columns:
        stored = stored.withColumn("_order", F.lit(None).cast(order_type))
    w, s = winners.alias("w"), stored.join(winners.select("id"), "id", "left_semi").alias("s")
    j = w.join(s, F.col("w.id") == F.col("s.id"), "left")
    exists = F.col("s.id").isNotNull()
    take_new = ~exists | F.col("s._order").isNull() | (F.col("w._order") > F.col("s._order"))
    cols = [F.col("w.id").alias("id")]
    cols += [F.when(take_new, F.col("w." + c)).otherwise(F.col("s." + c)).alias(c) for c in PAYLOAD]
    cols += [
        F.when(exists, F.col("s.created_at")).otherwise(as_of_literal(as_of)).alias("created_at"),
        F.when(take_new, F.col("w._order")).otherwise(F.col("s._order")).alias("_order"),
    ]
    return j.select(*cols).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED_PAPER.fields], "_order")


def upsert_stats(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """New and updated counts of merging ``incoming`` into ``stored``.

    A repeated new id counts once as new and then as updates, so ``papers_new`` is the
    number of distinct ids not yet stored and ``papers_updated`` the rest of the rows.
    """
    per_id = incoming.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    flagged = per_id.join(stored.select("id", F.lit(True).alias("_stored")), "id", "left")
    return flagged.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("papers_fetched"),
        F.count_if(F.col("_stored").isNull()).cast("bigint").alias("papers_new"),
    ).select(
        "papers_fetched", "papers_new", (F.col("papers_fetched") - F.col("papers_new")).alias("papers_updated")
    )


def papers_exist(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """For each distinct incoming id, whether the stored table already holds it (exact match)."""
    distinct_ids = ids.select("id").distinct()
    return distinct_ids.join(stored.select("id", F.lit(True).alias("_hit")), "id", "left").select(
        "id", F.coalesce(F.col("_hit"), F.lit(False)).alias("exists")
    )


def delete_papers(stored: DataFrame, requests: DataFrame, id_col: str = "paper_id") -> DataFrame:
    """The stored table without the rows named by removal requests (exact id match; NULL removes nothing)."""
    ids = requests.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull())
    return stored.join(ids, "id", "left_anti")


def unmatched_removals(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Removal requests whose paper id matches no stored paper, counted per id."""
    per_id = (
        requests.where(F.col("paper_id").isNotNull())
        .groupBy("paper_id")
        .agg(F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_requested_at"))
    )
    return per_id.join(stored.select(F.col("id").alias("paper_id")), "paper_id", "left_anti")


def backfill_schema(stored: DataFrame) -> DataFrame:
    """Bring rows written under the older schema to the current one; idempotent.

    Missing later columns are added, and NULLs in them become their defaults:
    '' for text, 0 for the score and [] for lists.
    """
    defaults = {
        "comments": F.lit(""),
        "doi": F.lit(""),
        "journal_ref": F.lit(""),
        "links": F.array().cast("array<struct<url:string,type:string,title:string>>"),
        "score": F.lit(0),
        "score_details": F.array().cast("array<string>"),
    }
    out = stored
    for c in LATER_COLUMNS:
        if c in out.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), defaults[c]))
        else:
            out = out.withColumn(c, defaults[c])
    return _as_stored(out)


def rescore_corpus(stored: DataFrame) -> DataFrame:
    """Every stored row with score and reasons recomputed; all other columns as stored."""
    q = with_quality(stored)
    return q.select(*STORED_COLUMNS)


def stale_scores(stored: DataFrame) -> DataFrame:
    """Stored rows whose stored score or reasons differ from today's rules (NULL always differs)."""
    renamed = stored.withColumnsRenamed({"score": "stored_score", "score_details": "stored_details"})
    q = with_quality(renamed)
    differs = (
        F.col("stored_score").isNull()
        | F.col("stored_details").isNull()
        | (F.col("stored_score") != F.col("score"))
        | (F.col("stored_details") != F.col("score_details"))
    )
    return q.where(differs).select("id", "stored_score", "score", "stored_details", "score_details")


def stale_overwrites(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming entries that would overwrite a stored paper with older (or missing) update times."""
    inc = incoming.select("batch_id", "position", "id", F.col("updated_at").alias("incoming_updated_at"))
    joined = inc.join(stored.select("id", F.col("updated_at").alias("stored_updated_at")), "id")
    stale = joined.where(
        F.col("incoming_updated_at").isNull() | (F.col("incoming_updated_at") < F.col("stored_updated_at"))
    )
    return stale.dropDuplicates(["batch_id", "position"]).select(
        "batch_id", "position", "id", "stored_updated_at", "incoming_updated_at"
    )


def batch_duplicate_ids(entries: DataFrame) -> DataFrame:
    """Ids delivered more than once within one batch, and the position a merge keeps."""
    content = F.struct(*[F.col(c) for c in PAPER_COLUMNS if c in entries.columns and c not in ("score", "score_details")])
    grouped = entries.groupBy("batch_id", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(content).alias("distinct_versions"),
        F.max("position").alias("winning_position"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "batch_id", "id", "copies", F.col("distinct_versions").cast("bigint"), F.col("winning_position").cast("int")
    )
