"""Jobs that write their results: merged, trimmed, upgraded and rescored tables, exports.

Each job reads DataFrames, writes its outputs to new locations (never over an input)
and returns the small report it computed along the way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from folio.config import DEFAULT_MAX_AGE_DAYS, DEFAULT_MIN_SCORE
from folio.operators import catalog as C
from folio.operators import maintenance as M
from folio.operators import validation as V
from folio.operators.normalize import unscored
from folio.plans import curation as P
from folio.sources.feeds import decoded_rows
from folio.sources.sinks import write_new_table, write_once


def curation_job(fetches: DataFrame, stored: DataFrame, out_dir: str, as_of=None,
                 max_age_days: int = DEFAULT_MAX_AGE_DAYS, min_score: int = DEFAULT_MIN_SCORE,
                 skip_filter: bool = False) -> dict:
    """The whole curation job over saved responses.

    Responses are decoded and judged once, into ``entries`` under ``out_dir``, and counted on
    the way. From there come ``curated`` (kept rows), ``papers`` (the paper table with kept
    rows merged, greatest (fetch_id, position) winning), ``funnel`` (fetched, recent and
    passed per response), ``digest`` (report rows) and ``rejected`` (responses set aside
    whole, with the reason). Returns the paths and total counts.
    """
    spark = fetches.sparkSession
    totals = Observation("curation")
    judged = P.judged_entries(fetches, as_of, max_age_days, min_score)
    counted = judged.observe(totals, *[F.count_if(c).alias(c) for c in ("fetched", "recent", "passed")])
    judged = spark.read.parquet(write_new_table(counted, os.path.join(out_dir, "entries")))
    kept = judged.where("passed")
    if skip_filter:
        kept = unscored(judged.where("recent"))
    paths = {"curated": write_new_table(kept.select(*P.CURATED_COLUMNS), os.path.join(out_dir, "curated"))}
    curated = spark.read.parquet(paths["curated"])
    outputs = {
        "papers": P.store_curated(stored, curated, as_of),
        "funnel": P.funnel_counts(judged, "fetch_id").select("fetch_id", "fetched", "recent", "passed"),
        "digest": P.curation_digest(curated),
        "rejected": _set_aside(judged),
    }
    paths |= {name: write_new_table(rows, os.path.join(out_dir, name)) for name, rows in outputs.items()}
    return paths | {name: int(n) for name, n in totals.get.items()}


def _set_aside(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reject_reason").isNotNull()).select("fetch_id", "query", "fetched_at", F.col("reject_reason").alias("reason"))


def decode_job(fetches: DataFrame, out_path: str) -> dict[str, DataFrame]:
    """Decode saved responses once and store the outcome: entry rows in one folder, rejected responses in another.

    Returns ``entries`` (as ``parse_feed_payloads`` gives them) and ``rejected`` (responses that
    failed, with the reason), both read from ``out_path``.
    """
    rows = decoded_rows(fetches, carry=("query", "fetched_at")).withColumn("accepted", F.col("reject_reason").isNull())
    write_new_table(rows, out_path, partition_by=("accepted",))
    stored = fetches.sparkSession.read.schema(rows.schema).parquet(out_path)
    entries = stored.where("accepted and position is not null").drop("query", "fetched_at", "reject_reason", "accepted")
    return {"entries": entries, "rejected": _set_aside(stored.where("not accepted"))}


def upsert_job(stored: DataFrame, incoming: DataFrame, out_path: str, order_cols=("batch_id", "position"),
               as_of=None) -> dict:
    """Merge incoming rows into the paper table, write it to ``out_path``; report new and updated counts."""
    stats = M.upsert_stats(stored, incoming).collect()[0]
    write_new_table(M.upsert_papers(stored, incoming, order_cols, as_of), out_path)
    return {"papers": out_path, "papers_fetched": stats.papers_fetched, "papers_new": stats.papers_new,
            "papers_updated": stats.papers_updated}


def raw_sync_job(stored: DataFrame, fetches: DataFrame, out_path: str, as_of=None) -> dict:
    """Store every decoded entry without scoring (scores of touched papers reset to 0); report counts."""
    incoming = P.sync_raw_entries(fetches)
    return upsert_job(stored, incoming, out_path, order_cols=("fetch_id", "position"), as_of=as_of)


def removal_job(stored: DataFrame, requests: DataFrame, out_dir: str) -> dict:
    """Write the table without the requested papers, and the requests that matched nothing."""
    remaining = write_new_table(M.delete_papers(stored, requests), os.path.join(out_dir, "papers"))
    unmatched = write_new_table(M.unmatched_removals(stored, requests), os.path.join(out_dir, "unmatched"))
    return {"papers": remaining, "unmatched": unmatched}


def backfill_job(stored: DataFrame, out_path: str) -> str:
    """Write the table upgraded to the current schema."""
    return write_new_table(M.backfill_schema(stored), out_path)


def rescore_job(stored: DataFrame, out_path: str) -> str:
    """Write the table with scores and reasons recomputed by today's rules."""
    return write_new_table(M.rescore_corpus(stored), out_path)


def quarantine_job(papers: DataFrame, out_dir: str) -> dict:
    """Write valid rows as papers and invalid rows, with their errors, to a quarantine table."""
    valid, invalid = V.split_valid_papers(papers)
    return {
        "valid": write_new_table(valid, os.path.join(out_dir, "valid")),
        "quarantine": write_new_table(invalid, os.path.join(out_dir, "quarantine")),
    }


def export_job(papers: DataFrame, folder: str) -> str:
    """Write the public view of every paper as JSON lines."""
    C.write_json_lines(C.export_public_json(papers), folder)
    return folder


def replay_job(stored: DataFrame, entries: DataFrame, out_dir: str, as_of=None) -> DataFrame:
    """Apply entry batches in order: writes the final table below ``out_dir/papers`` and returns each batch's counts.

    After a stop, running it again with the same inputs and folder keeps what was finished:
    neither the table nor the counts change.
    """
    spark = stored.sparkSession
    write_once(spark, lambda: M.upsert_papers(stored, entries, as_of=as_of), os.path.join(out_dir, "papers"))
    return spark.read.parquet(write_once(spark, lambda: P.replay_batches(stored, entries), os.path.join(out_dir, "counts")))
