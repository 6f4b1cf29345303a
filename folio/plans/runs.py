"""Ready-to-run jobs over a folder of stored tables.

Each function takes a SparkSession and the folder holding the tables (one Parquet
file or folder per table, named after the table) and returns the job's result as a
lazy DataFrame. Jobs that keep a table or a stream write their versions under a new
folder below the session's checkpoint directory (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.config import DEFAULT_AS_OF
from folio.operators import analytics as A
from folio.operators import catalog as C
from folio.operators import maintenance as M
from folio.operators import history as H
from folio.operators import quality as Q
from folio.operators import redundancy as R
from folio.operators import search as S
from folio.operators import synclog as L
from folio.operators import topics as T
from folio.operators import validation as V
from folio.operators.normalize import classify_entry_links, normalize_entries as _normalize
from folio.operators.questions import question_keywords as _question_keywords
from folio.plans import curation as P
from folio.plans import upkeep as U
from folio.plans import jobs as W
from folio.session import scratch_path
from folio.sources import feeds as FD
from folio.sources.tables import read_table, table_path
from folio.streaming import jobs as J

AS_OF = DEFAULT_AS_OF


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _entries(spark, base) -> DataFrame:
    return _normalize(_t(spark, base, "raw_entries"))


# Feeds and normalization


def normalize_entries(spark: SparkSession, base: str) -> DataFrame:
    return _entries(spark, base)


def parse_feed_payloads(spark: SparkSession, base: str) -> DataFrame:
    return W.decode_job(_t(spark, base, "feed_fetches"), scratch_path(spark, "decoded-feeds"))["entries"]


def rejected_feeds(spark: SparkSession, base: str) -> DataFrame:
    return FD.rejected_feeds(_t(spark, base, "feed_fetches"))


def classify_links(spark: SparkSession, base: str) -> DataFrame:
    return classify_entry_links(_t(spark, base, "raw_entries"))


# Paper table maintenance


def upsert_papers(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "upsert-papers")
    return spark.read.parquet(W.upsert_job(_t(spark, base, "papers"), _entries(spark, base), out, as_of=AS_OF)["papers"])


def upsert_stats(spark: SparkSession, base: str) -> DataFrame:
    return M.upsert_stats(_t(spark, base, "papers"), _entries(spark, base))


def replay_fetch_history(spark: SparkSession, base: str) -> DataFrame:
    return W.replay_job(_t(spark, base, "papers"), _entries(spark, base), scratch_path(spark, "replay"), AS_OF)


def delete_papers(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "delete-papers")
    return spark.read.parquet(W.removal_job(_t(spark, base, "papers"), _t(spark, base, "removal_requests"), out)["papers"])


def unmatched_removals(spark: SparkSession, base: str) -> DataFrame:
    return M.unmatched_removals(_t(spark, base, "papers"), _t(spark, base, "removal_requests"))


def backfill_schema(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(W.backfill_job(_t(spark, base, "papers"), scratch_path(spark, "backfill-schema")))


def papers_exist(spark: SparkSession, base: str) -> DataFrame:
    return M.papers_exist(_t(spark, base, "papers"), _entries(spark, base))


def rescore_corpus(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(W.rescore_job(_t(spark, base, "papers"), scratch_path(spark, "rescore-corpus")))


def stale_scores(spark: SparkSession, base: str) -> DataFrame:
    return M.stale_scores(_t(spark, base, "papers"))


def stale_overwrites(spark: SparkSession, base: str) -> DataFrame:
    return M.stale_overwrites(_t(spark, base, "papers"), _entries(spark, base))


def batch_duplicate_ids(spark: SparkSession, base: str) -> DataFrame:
    return M.batch_duplicate_ids(_entries(spark, base))


def paper_history(spark: SparkSession, base: str) -> DataFrame:
    return H.paper_history(_entries(spark, base))


def refresh_paper_store(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "refresh-paper-store")
    return U.refresh_papers(_t(spark, base, "papers"), _entries(spark, base), _t(spark, base, "removal_requests"), out,
                            AS_OF)["papers"]


def export_database_load(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "database-load")
    return U.database_load(_t(spark, base, "papers"), _entries(spark, base), out, AS_OF)["accepted"]


# Sync log


def build_sync_log(spark: SparkSession, base: str) -> DataFrame:
    return L.fold_events(_t(spark, base, "sync_log"), _t(spark, base, "sync_events"))


def latest_sync(spark: SparkSession, base: str) -> DataFrame:
    return L.latest_sync(_t(spark, base, "sync_log"))


def sync_history(spark: SparkSession, base: str) -> DataFrame:
    return L.sync_history(_t(spark, base, "sync_log"), 10)


def sync_run_summary(spark: SparkSession, base: str) -> DataFrame:
    return L.sync_run_summary(_t(spark, base, "sync_log"))


def stuck_runs(spark: SparkSession, base: str) -> DataFrame:
    return L.stuck_runs(_t(spark, base, "sync_log"), AS_OF)


def papers_since_last_sync(spark: SparkSession, base: str) -> DataFrame:
    return L.papers_since_last_sync(_t(spark, base, "papers"), _t(spark, base, "sync_log"))


def sync_feeds_with_log(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "sync-with-log")
    return U.sync_with_log(_t(spark, base, "feed_fetches"), _t(spark, base, "papers"), _t(spark, base, "sync_log"), out,
                           AS_OF)["sync_log"]


# Quality


def filter_recent(spark: SparkSession, base: str) -> DataFrame:
    return Q.filter_recent(_t(spark, base, "papers"), AS_OF, 365).select("id", "updated_at")


def quality_gate(spark: SparkSession, base: str) -> DataFrame:
    return Q.quality_gate(_t(spark, base, "papers"))


def quality_score(spark: SparkSession, base: str) -> DataFrame:
    return Q.quality_score(_t(spark, base, "papers"))


def filter_passed(spark: SparkSession, base: str) -> DataFrame:
    return Q.filter_passed(_t(spark, base, "papers"), 60).select("id", "score", "score_details")


def keyword_signals(spark: SparkSession, base: str) -> DataFrame:
    return Q.keyword_signals(_t(spark, base, "papers"))


def detect_code_links(spark: SparkSession, base: str) -> DataFrame:
    return Q.detect_code_links(_t(spark, base, "papers"))


def paper_versions(spark: SparkSession, base: str) -> DataFrame:
    return Q.paper_versions(_t(spark, base, "papers"))


def paper_digest(spark: SparkSession, base: str) -> DataFrame:
    return Q.paper_digest(_t(spark, base, "papers"), AS_OF, 365, 60)


# Validation


def validation_errors(spark: SparkSession, base: str) -> DataFrame:
    return V.validation_errors(_entries(spark, base))


def split_valid_papers(spark: SparkSession, base: str) -> DataFrame:
    out = W.quarantine_job(_entries(spark, base).dropDuplicates(["batch_id", "position"]), scratch_path(spark, "valid-papers"))
    valid, quarantined = V.validation_flags(spark.read.parquet(out["valid"])), V.validation_flags(spark.read.parquet(out["quarantine"]))
    return valid.unionByName(quarantined)


def validation_summary(spark: SparkSession, base: str) -> DataFrame:
    return V.validation_summary(_entries(spark, base))


def validation_by_query(spark: SparkSession, base: str) -> DataFrame:
    fetches = _t(spark, base, "feed_fetches")
    entries = _normalize(FD.parse_feed_payloads(fetches, carry=("query",)), keep=("query",))
    return V.validation_by_query(entries)


# Catalog reads


def lookup_papers(spark: SparkSession, base: str) -> DataFrame:
    return C.lookup_papers(_t(spark, base, "papers"), _t(spark, base, "removal_requests"), id_col="paper_id")


def search_papers(spark: SparkSession, base: str) -> DataFrame:
    return S.search_papers(_t(spark, base, "papers"), _t(spark, base, "topic_queries"))


def list_papers(spark: SparkSession, base: str) -> DataFrame:
    return C.list_papers(_t(spark, base, "papers"), 20, 0)


def corpus_stats(spark: SparkSession, base: str) -> DataFrame:
    return C.corpus_stats(_t(spark, base, "papers"))


def export_public_json(spark: SparkSession, base: str) -> DataFrame:
    lines = spark.read.text(W.export_job(_t(spark, base, "papers"), scratch_path(spark, "public-json")))
    return lines.select(F.get_json_object("value", "$.id").alias("id"), F.col("value").alias("json"))


# Statistics


def latest_versions(spark: SparkSession, base: str) -> DataFrame:
    return A.latest_versions(_t(spark, base, "papers"))


def version_history(spark: SparkSession, base: str) -> DataFrame:
    return A.version_history(_t(spark, base, "papers"))


def author_paper_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.author_paper_counts(_t(spark, base, "papers"))


def most_fetched_papers(spark: SparkSession, base: str) -> DataFrame:
    return A.most_fetched_papers(_entries(spark, base), 20)


def approx_distinct_papers(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_distinct_ids(_entries(spark, base))


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_score_quantiles(_t(spark, base, "papers"))


def approx_category_authors(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_category_authors(_t(spark, base, "papers"))


def reason_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return A.reason_frequencies(_t(spark, base, "papers"))


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    return A.score_histogram(_t(spark, base, "papers"))


def category_stats(spark: SparkSession, base: str) -> DataFrame:
    return A.category_stats(_t(spark, base, "papers"), AS_OF, 365, 60)


def monthly_update_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.monthly_update_counts(_t(spark, base, "papers"))


# Topics and questions


def topic_search(spark: SparkSession, base: str) -> DataFrame:
    return T.topic_search(_t(spark, base, "papers"), _t(spark, base, "topic_queries"))


def curate_presets(spark: SparkSession, base: str) -> DataFrame:
    return T.curate_presets(_t(spark, base, "papers"), _t(spark, base, "topic_presets"), AS_OF)


def preset_keyword_matches(spark: SparkSession, base: str) -> DataFrame:
    return T.preset_keyword_matches(_t(spark, base, "papers"), _t(spark, base, "topic_presets"), AS_OF)


def preset_match_counts(spark: SparkSession, base: str) -> DataFrame:
    return T.preset_match_counts(_t(spark, base, "papers"), _t(spark, base, "topic_presets"), AS_OF)


def question_keywords(spark: SparkSession, base: str) -> DataFrame:
    return _question_keywords(_t(spark, base, "reader_questions"))


# Curation jobs


def curate_feeds(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "curate-feeds")
    return spark.read.parquet(W.curation_job(_t(spark, base, "feed_fetches"), _t(spark, base, "papers"), out, AS_OF, 365, 60)["curated"])


def curation_funnel(spark: SparkSession, base: str) -> DataFrame:
    return P.curation_funnel(_t(spark, base, "feed_fetches"), AS_OF, 365, 60)


def query_yield(spark: SparkSession, base: str) -> DataFrame:
    return P.query_yield(_t(spark, base, "feed_fetches"), AS_OF, 365, 60)


def curate_questions(spark: SparkSession, base: str) -> DataFrame:
    papers = _t(spark, base, "papers")
    out = U.store_question_papers(_t(spark, base, "reader_questions"), papers, papers, scratch_path(spark, "questions"), AS_OF)
    return out["matches"].where("kept").drop("recent", "kept")


def ingest_question_papers(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "question-papers")
    return U.ingest_question_papers(_t(spark, base, "reader_questions"), _entries(spark, base), _t(spark, base, "papers"),
                                    out, AS_OF)["papers"]


def select_queries(spark: SparkSession, base: str) -> DataFrame:
    fetches = _t(spark, base, "feed_fetches")
    return R.select_queries(P.curate_feeds(fetches, AS_OF).join(fetches.select("fetch_id", "query"), "fetch_id"))


def sync_raw_feeds(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "sync-raw-feeds")
    return spark.read.parquet(W.raw_sync_job(_t(spark, base, "papers"), _t(spark, base, "feed_fetches"), out, AS_OF)["papers"])


# Streams: each runs to completion over what is available and returns its final result.


def _stream_input(spark: SparkSession, base: str, name: str):
    path = table_path(base, name)
    return J.read_stream(spark, path, spark.read.parquet(path).schema)


def stream_upsert_entries(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "stream-upsert-entries")
    table = J.upsert_entry_stream(spark, _stream_input(spark, base, "raw_entries"), _t(spark, base, "papers"), root)
    return table.latest()


def incremental_sync(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "incremental-sync")
    table, _ = J.incremental_sync(spark, _stream_input(spark, base, "feed_fetches"), _t(spark, base, "papers"), root)
    return table.latest()


def stream_curate(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "stream-curate")
    kept, _, _ = J.curate_stream(spark, _stream_input(spark, base, "feed_fetches"), _t(spark, base, "papers"), root,
                                 AS_OF, 365, 60)
    return kept.read().drop("epoch")


def stream_funnel(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "stream-funnel")
    _, funnel, _ = J.curate_stream(spark, _stream_input(spark, base, "feed_fetches"), _t(spark, base, "papers"), root,
                                   AS_OF, 365, 60)
    return funnel.read().drop("epoch")


def stream_validation_counts(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "stream-validation")
    return J.latest_totals(J.validation_count_stream(spark, _stream_input(spark, base, "raw_entries"), root))


def stream_sync_log(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "stream-sync-log")
    table = J.sync_log_stream(spark, _stream_input(spark, base, "sync_events"), _t(spark, base, "sync_log"), root)
    return table.latest()


def stream_topic_alerts(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "stream-topic-alerts")
    alerts = J.topic_alert_stream(spark, _stream_input(spark, base, "raw_entries"), _t(spark, base, "topic_presets"),
                                  root, AS_OF)
    return alerts.read().drop("epoch").dropDuplicates(["name", "batch_id", "position"])


def stream_lookup_papers(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "stream-lookup")
    return J.lookup_stream(spark, _stream_input(spark, base, "lookup_requests"), _t(spark, base, "papers"),
                           root).read().drop("epoch")
