"""Upkeep of the stored paper table: refresh, question ingest, logged sync and database load.

Each job writes below ``out_dir``, one folder per step. A job that was stopped is run again
with the same inputs and folder: finished steps keep their results and the rest is done.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.config import as_of_literal
from folio.functions.timefmt import rfc3339_utc
from folio.operators import maintenance as M
from folio.operators.catalog import public_view
from folio.operators.normalize import normalize_entries, unscored
from folio.operators.paging import count_file_rows
from folio.plans import curation as P
from folio.schema import PAPER_COLUMNS, SYNC_LOG
from folio.sources.feeds import parse_feed_payloads
from folio.sources.sinks import in_order, write_once

# Runs that are numbered together when runs get their places in the log.
RUN_BLOCK = 100_000

# What the service's database holds at most, in characters.
ID_LENGTH, DOI_LENGTH = 50, 100
LOADED_TEXTS = ["id", "title", "abstract", "comments", "doi", "journal_ref"]
LOADED_LISTS = ["authors", "categories", "score_details"]


def _step(stored: DataFrame, out_dir: str, name: str, build) -> DataFrame:
    spark = stored.sparkSession
    return spark.read.parquet(write_once(spark, build, os.path.join(out_dir, name)))


def refresh_papers(stored: DataFrame, entries: DataFrame, requests: DataFrame, out_dir: str, as_of=None) -> dict[str, DataFrame]:
    """Merge normalized entries, remove requested papers, fill old rows and score every row anew.

    Returns ``papers`` in id order, for lookups; ``pages``, their public view, newest first, and
    ``page_files``, the rows in each of its files, from which ``stored_page`` reads any page;
    ``unmatched`` removal requests; and ``report`` with new, updated and removed counts.
    """
    merged = M.upsert_papers(stored, entries, as_of=as_of)
    papers = _step(stored, out_dir, "papers", lambda: in_order(
        M.rescore_corpus(M.backfill_schema(M.delete_papers(merged, requests))), F.col("id")))
    pages = _step(stored, out_dir, "pages", lambda: in_order(public_view(papers), F.desc("updated_at"), F.asc("id")))
    page_files = _step(stored, out_dir, "page-files", lambda: count_file_rows(pages))
    unmatched = _step(stored, out_dir, "unmatched", lambda: M.unmatched_removals(merged.select("id"), requests))
    named = requests.select(F.col("paper_id").alias("id"))
    removed = merged.select("id").join(named, "id", "left_semi").agg(F.count(F.lit(1)).alias("papers_removed"))
    # Both sides are one row of totals.
    report = _step(stored, out_dir, "report", lambda: M.upsert_stats(stored, entries).crossJoin(removed))
    return {"papers": papers, "pages": pages, "page_files": page_files, "unmatched": unmatched, "report": report}


def ingest_question_papers(questions: DataFrame, entries: DataFrame, stored: DataFrame, out_dir: str, as_of=None,
                           **limits) -> dict[str, DataFrame]:
    """Search delivered entries for what readers ask, and store the papers that pass, as ``store_question_papers`` does."""
    catalogue = _step(stored, out_dir, "catalogue", lambda: M.last_write_per_id(
        unscored(entries), ["batch_id", "position"]).select(*PAPER_COLUMNS))
    return store_question_papers(questions, catalogue, stored, out_dir, as_of, **limits)


def store_question_papers(questions: DataFrame, catalogue: DataFrame, stored: DataFrame, out_dir: str, as_of=None,
                          **limits) -> dict[str, DataFrame]:
    """Search ``catalogue``, one row per paper, for what readers ask, and merge the papers that pass into ``stored``.

    ``limits`` are those of ``question_matches``. Returns ``matches`` (which question found and
    kept which paper), ``counts`` of found, recent and kept papers per question, and ``papers``.
    """
    matches = _step(stored, out_dir, "matches", lambda: P.question_matches(questions, catalogue, as_of, **limits))
    found = matches.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("found"), F.count_if("recent").alias("recent"), F.count_if("kept").alias("kept"))
    counts = questions.select("question_id").join(found, "question_id", "left").na.fill(0, ["found", "recent", "kept"])
    kept = matches.where("kept").select("id", "score", "score_details").dropDuplicates(["id"])
    # Merging and putting rows in order read these few papers several times, so they are picked from the catalogue once.
    winners = _step(stored, out_dir, "kept", lambda: catalogue.drop("score", "score_details", "created_at").join(kept, "id"))
    papers = _step(stored, out_dir, "papers", lambda: in_order(M.merge_winners(stored, winners, as_of), F.col("id")))
    return {"matches": matches, "counts": counts, "papers": papers}


def _places(runs: DataFrame) -> DataFrame:
    """Each run's 1-based place in fetch_id order, counted within blocks of ids and then over the blocks."""
    block = F.floor(F.col("fetch_id") / RUN_BLOCK).alias("_block")
    ids = runs.select("fetch_id", block)
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = ids.groupBy("_block").agg(F.count(F.lit(1)).alias("_n")).select(
        "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_block").orderBy("fetch_id"))
    return ids.withColumn("_i", within).join(before, "_block").select("fetch_id", (F.col("_before") + F.col("_i")).alias("_place"))


def sync_with_log(fetches: DataFrame, stored: DataFrame, log: DataFrame, out_dir: str, as_of=None) -> dict[str, DataFrame]:
    """Store saved responses as a raw sync does, each response being one run of the sync log.

    Runs are first logged as running (``started``), then ``papers`` is written, then ``sync_log``
    with each run's outcome. A rejected response is a failed run and holds up no other. Counts
    are those of storing one response after the other: an id is new in its first response.
    """
    last_id = log.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_last"))
    runs = fetches.join(_places(fetches), "fetch_id").crossJoin(F.broadcast(last_id))  # one row
    none = F.lit(0)
    started = _step(stored, out_dir, "started", lambda: runs.select(
        "fetch_id", (F.col("_last") + F.col("_place")).alias("id"), "query", none.alias("papers_fetched"),
        none.alias("papers_new"), none.alias("papers_updated"), F.col("fetched_at").alias("started_at"),
        F.lit(None).cast("timestamp").alias("completed_at"), F.lit("running").alias("status")))
    papers = _step(stored, out_dir, "papers", lambda: in_order(P.sync_raw_feeds(stored, fetches, as_of), F.col("id")))

    def outcome() -> DataFrame:
        limit = P.sync_limit(F.col("max_results"))
        entries = normalize_entries(parse_feed_payloads(fetches, limit, keep_empty=True), keep=("fetch_id", "position"))
        fetched = entries.groupBy("fetch_id").agg(F.count("position").alias("_fetched"))
        first = entries.where(F.col("position").isNotNull()).groupBy("id").agg(F.min("fetch_id").alias("fetch_id"))
        new = first.join(stored, "id", "left_anti").groupBy("fetch_id").agg(F.count(F.lit(1)).alias("_new"))
        ended = started.join(fetched, "fetch_id", "left").join(new, "fetch_id", "left").na.fill(0, ["_new"])
        done = ended.withColumns({
            "status": F.when(F.col("_fetched").isNull(), "failed").otherwise("completed"),
            "papers_fetched": F.coalesce("_fetched", none), "papers_new": F.col("_new"),
            "papers_updated": F.coalesce("_fetched", none) - F.col("_new"), "completed_at": as_of_literal(as_of),
        })
        typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SYNC_LOG.fields]
        return log.select(*typed).unionByName(done.select(*typed))

    return {"started": started, "papers": papers, "sync_log": _step(stored, out_dir, "sync_log", outcome)}


def database_load(stored: DataFrame, entries: DataFrame, out_dir: str, as_of=None) -> dict[str, DataFrame]:
    """The merged paper table as the service's database takes it: ``accepted`` rows, and ``refused`` ones with reasons.

    Refused are ids and DOIs that are too long and any text with U+0000, which the database
    cannot hold. Times are text; a missing update time becomes the year 1, as stored there.
    """
    rows = M.backfill_schema(M.upsert_papers(stored, entries, as_of=as_of))
    nul = F.lit("\u0000")
    held = [F.contains(F.col(c), nul) for c in LOADED_TEXTS] + [
        F.contains(F.array_join(F.col(c), " "), nul) for c in LOADED_LISTS]
    limits = F.array_compact(F.array(
        F.when(F.length("id") > ID_LENGTH, F.lit("id_length")), F.when(F.length("doi") > DOI_LENGTH, F.lit("doi_length")),
        F.when(F.greatest(*[F.coalesce(h, F.lit(False)) for h in held]), F.lit("nul_character")),
    ))
    checked = _step(stored, out_dir, "checked", lambda: rows.drop("links").withColumns({
        "updated_at": F.coalesce(rfc3339_utc(F.col("updated_at")), F.lit("0001-01-01T00:00:00Z")),
        "created_at": rfc3339_utc(F.col("created_at")), "limits": limits,
    }))
    accepted = _step(stored, out_dir, "accepted", lambda: checked.where(F.size("limits") == 0).drop("limits"))
    refused = _step(stored, out_dir, "refused", lambda: checked.where(F.size("limits") > 0))
    return {"accepted": accepted, "refused": refused}
