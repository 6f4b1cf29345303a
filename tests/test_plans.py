"""Physical plans: the shapes the operators are designed to produce."""

from __future__ import annotations

import os

from folio.operators import catalog as C
from folio.operators import topics as T
from folio.operators.normalize import normalize_entries
from folio.operators.quality import filter_passed, filter_recent
from folio.plans import curation as P


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_to_score_is_one_narrow_stage(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "raw_entries.parquet"))
    kept = filter_passed(filter_recent(normalize_entries(raw), "2024-07-01T00:00:00Z", 365), 60)
    text = plan(kept)
    assert "Exchange" not in text
    assert "EvalPython" not in text
    fetches = spark.read.parquet(os.path.join(sf001, "feed_fetches.parquet"))
    curated = plan(P.curate_feeds(fetches))
    assert "Exchange" not in curated and "EvalPython" not in curated


def test_page_is_a_top_k(spark, sf001):
    papers = spark.read.parquet(os.path.join(sf001, "papers.parquet"))
    text = C.list_papers(papers, 20, 40)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in text


def test_lookup_reaches_the_scan(spark, sf001):
    papers = spark.read.parquet(os.path.join(sf001, "papers.parquet"))
    text = plan(C.get_paper(papers, "2301.00001v1"))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,2301.00001v1)]" in text


def test_request_tables_never_cross_join(spark, sf001):
    papers = spark.read.parquet(os.path.join(sf001, "papers.parquet"))
    found = T.topic_search(papers, spark.read.parquet(os.path.join(sf001, "topic_queries.parquet")))
    found.collect()
    assert "CartesianProduct" not in plan(found) and "BroadcastNestedLoopJoin" not in plan(found)
