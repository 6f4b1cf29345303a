"""Curation jobs over saved feed responses and reader questions.

The curation job decodes responses, normalizes entries, keeps each response's first
``limit`` entries (before any filter), applies the recency filter and then the
quality gate and minimum score. From decoding to scoring it is one narrow stage per
input partition: no shuffle, no Python. Only storing the kept rows (a merge by id)
shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.config import (
    DEFAULT_FETCH_LIMIT,
    DEFAULT_MAX_AGE_DAYS,
    DEFAULT_MIN_SCORE,
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
)
from folio.operators.maintenance import upsert_papers, upsert_stats
from folio.operators.normalize import normalize_entries, unscored
from folio.operators.quality import digest_rows, recent_condition, with_quality
from folio.operators.questions import question_keywords
from folio.operators.topics import newest_matches, query_terms
from folio.schema import PAPER_COLUMNS
from folio.sources.feeds import decoded_rows, parse_feed_payloads

CURATED_COLUMNS = ["fetch_id", "position"] + PAPER_COLUMNS


def fetch_limit(max_results):
    """Entries kept per response by the curation job: the requested limit, or 10 when not positive."""
    return F.when(max_results > 0, max_results).otherwise(F.lit(DEFAULT_FETCH_LIMIT))


def sync_limit(max_results):
    """Entries kept per response by a raw sync: the requested limit within 1..100, else 20."""
    return F.when((max_results >= 1) & (max_results <= MAX_PAGE_SIZE), max_results).otherwise(
        F.lit(DEFAULT_PAGE_SIZE)
    )


def _entries_with_limit(fetches: DataFrame, limit_fn) -> DataFrame:
    entries = parse_feed_payloads(fetches, limit=limit_fn(F.col("max_results")))
    return normalize_entries(entries, keep=("fetch_id", "position"))


def _flagged(fetches: DataFrame, as_of, max_age_days: int, min_score: int) -> DataFrame:
    """Limited, normalized entries with recency and pass flags, scored by today's rules."""
    papers = _entries_with_limit(fetches, fetch_limit)
    q = with_quality(papers)
    recent = recent_condition(F.col("updated_at"), as_of, max_age_days)
    passed = F.col("gate_passed") & (F.col("score") >= F.lit(int(min_score)))
    return q.withColumns({"_recent": recent, "_passed": recent & passed})


def curate_feeds(
    fetches: DataFrame,
    as_of=None,
    max_age_days: int = DEFAULT_MAX_AGE_DAYS,
    min_score: int = DEFAULT_MIN_SCORE,
    skip_filter: bool = False,
) -> DataFrame:
    """Kept entries of the curation job, one row per (fetch_id, position), scored.

    Under ``skip_filter`` only the limit and recency filter apply, and rows carry score 0
    and no reasons. Repeated ids stay separate rows; storing them is ``store_curated``.
    """
    f = _flagged(fetches, as_of, max_age_days, min_score)
    if skip_filter:
        kept = f.where("_recent").withColumns(
            {"score": F.lit(0).cast("int"), "score_details": F.array().cast("array<string>")}
        )
    else:
        kept = f.where("_passed")
    return kept.select(*CURATED_COLUMNS)


def store_curated(stored: DataFrame, curated: DataFrame, as_of=None) -> DataFrame:
    """Merge curated rows into the paper table: the greatest (fetch_id, position) wins per id."""
    return upsert_papers(stored, curated, order_cols=("fetch_id", "position"), as_of=as_of)


def judged_entries(fetches: DataFrame, as_of=None, max_age_days: int = DEFAULT_MAX_AGE_DAYS,
                   min_score: int = DEFAULT_MIN_SCORE) -> DataFrame:
    """All that the curation job finds out about saved responses, decoding each of them once.

    One row per limited, normalized and scored entry, flagged as ``fetched``, ``recent`` and
    ``passed``. A response without entries has one row without flags, and so has a rejected
    one, with its ``reject_reason``.
    """
    keep = ("fetch_id", "query", "fetched_at", "reject_reason", "position")
    entries = decoded_rows(fetches, fetch_limit(F.col("max_results")), carry=("query", "fetched_at"))
    q = with_quality(normalize_entries(entries, keep=keep))
    there = F.col("position").isNotNull()
    recent = there & F.coalesce(recent_condition(F.col("updated_at"), as_of, max_age_days), F.lit(False))
    passed = recent & F.col("gate_passed") & (F.col("score") >= F.lit(int(min_score)))
    return q.select(*keep, *PAPER_COLUMNS, there.alias("fetched"), recent.alias("recent"), passed.alias("passed"))


def funnel_counts(judged: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``: accepted responses, entries fetched, recent and passed, and the passed entries' scores summed."""
    return judged.where(F.col("reject_reason").isNull()).groupBy(*keys).agg(
        F.count_if(F.coalesce(F.col("position"), F.lit(0)) == 0).alias("fetches"), F.count_if("fetched").alias("fetched"),
        F.count_if("recent").alias("recent"), F.count_if("passed").alias("passed"),
        F.sum(F.when(F.col("passed"), F.col("score"))).alias("score_sum"),
    )


def curation_funnel(
    fetches: DataFrame, as_of=None, max_age_days: int = DEFAULT_MAX_AGE_DAYS, min_score: int = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Per accepted response (empty ones included): entries fetched, recent and passed."""
    counts = funnel_counts(judged_entries(fetches, as_of, max_age_days, min_score), "fetch_id")
    return counts.select("fetch_id", "fetched", "recent", "passed")


def query_yield(
    fetches: DataFrame, as_of=None, max_age_days: int = DEFAULT_MAX_AGE_DAYS, min_score: int = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Per search query: accepted responses, entries fetched, rows passed and their mean score."""
    return funnel_counts(judged_entries(fetches, as_of, max_age_days, min_score), "query").select(
        "query", "fetches", "fetched", "passed",
        F.when(F.col("passed") > 0, F.col("score_sum") / F.col("passed")).cast("double").alias("mean_score"),
    )


def curation_digest(curated: DataFrame) -> DataFrame:
    """Digest rows of the curated papers, as they were kept and scored."""
    return digest_rows(curated)


def question_matches(
    questions: DataFrame,
    papers: DataFrame,
    as_of=None,
    limit: int = DEFAULT_FETCH_LIMIT,
    max_age_days: int = DEFAULT_MAX_AGE_DAYS,
    min_score: int = DEFAULT_MIN_SCORE,
    skip_filter: bool = False,
) -> DataFrame:
    """Each question's first ``limit`` matches among ``papers``: rank, score, and whether recent and kept."""
    asked = question_keywords(questions).select(
        "question_id", query_terms(F.col("query")).alias("_terms"), F.lit(int(limit)).alias("_limit")
    )
    found = with_quality(newest_matches(papers, asked, "question_id").join(papers.hint("merge"), "id"))
    recent = F.coalesce(recent_condition(F.col("updated_at"), as_of, max_age_days), F.lit(False))
    if skip_filter:
        passed, score, details = F.lit(True), F.lit(0), F.array().cast("array<string>")
    else:
        passed, score, details = F.col("gate_passed") & (F.col("score") >= min_score), F.col("score"), F.col("score_details")
    return found.select("question_id", "rank", "id", score.alias("score"), details.alias("score_details"),
                        recent.alias("recent"), (recent & passed).alias("kept"))


def curate_questions(questions: DataFrame, papers: DataFrame, as_of=None, **limits) -> DataFrame:
    """Questions to keyword queries, their first matches, then recency, gate and score (see ``question_matches``)."""
    return question_matches(questions, papers, as_of, **limits).where("kept").drop("recent", "kept")


def sync_raw_entries(fetches: DataFrame) -> DataFrame:
    """Entries a raw sync stores: decoded, normalized and limited per response, unscored."""
    return unscored(_entries_with_limit(fetches, sync_limit))


def sync_raw_feeds(stored: DataFrame, fetches: DataFrame, as_of=None) -> DataFrame:
    """Store every decoded entry without filtering or scoring; touched papers get score 0.

    This mirrors a raw sync: it resets stored scores of the papers it touches.
    """
    return upsert_papers(stored, sync_raw_entries(fetches), order_cols=("fetch_id", "position"), as_of=as_of)


def sync_raw_stats(stored: DataFrame, fetches: DataFrame) -> DataFrame:
    """Fetched, new and updated counts of a raw sync."""
    return upsert_stats(stored, sync_raw_entries(fetches))


def replay_batches(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """New and updated counts of every batch, as if batches were merged one by one in order.

    An id is new in a batch when it is not stored and no earlier batch delivered it,
    so each batch's counts follow from the first batch of every id: one aggregation,
    no sequential loop over batches.
    """
    per_batch = entries.groupBy("batch_id").agg(F.count(F.lit(1)).alias("papers_fetched"))
    first = entries.groupBy("id").agg(F.min("batch_id").alias("batch_id"))
    fresh = first.join(stored.select("id"), "id", "left_anti")
    new_per_batch = fresh.groupBy("batch_id").agg(F.count(F.lit(1)).alias("papers_new"))
    j = per_batch.join(new_per_batch, "batch_id", "left")
    new = F.coalesce(F.col("papers_new"), F.lit(0)).cast("bigint")
    return j.select(
        "batch_id", F.col("papers_fetched").cast("bigint"), new.alias("papers_new"),
        (F.col("papers_fetched") - new).cast("bigint").alias("papers_updated"),
    )
