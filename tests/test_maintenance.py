"""Merging, deleting, backfilling and auditing the stored paper table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from folio.operators import maintenance as M
from folio.operators.normalize import unscored
from tests.helpers import UTC, paper, papers_df

T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
AS_OF = dt.datetime(2024, 7, 1, tzinfo=UTC)


def incoming(spark, rows):
    """Normalized, unscored entry rows from (batch_id, position, paper) triples."""
    base = papers_df(spark, [r for _, _, r in rows]).drop("score", "score_details")
    cols = ["batch_id", "position"] + base.columns
    data = [tuple(dict(r, batch_id=b, position=p).get(c) for c in cols) for b, p, r in rows]
    schema = "batch_id bigint, position int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in base.schema.fields)
    return unscored(spark.createDataFrame(data, schema))


def test_repeated_new_id_counts_once_and_last_write_wins(spark):
    stored = papers_df(spark, [paper(id="a", created_at=T0, score=70, score_details=["x"])], stored=True)
    batch = incoming(spark, [(1, 0, paper(id="a", title="A2")), (1, 1, paper(id="b", title="B1")),
                             (1, 2, paper(id="b", title="B2"))])
    stats = M.upsert_stats(stored, batch).collect()[0]
    assert (stats.papers_fetched, stats.papers_new, stats.papers_updated) == (3, 1, 2)
    merged = {r.id: r for r in M.upsert_papers(stored, batch, as_of=AS_OF).collect()}
    assert merged["b"].title == "B2" and merged["b"].created_at == AS_OF.replace(tzinfo=None)
    assert merged["a"].title == "A2" and merged["a"].created_at == T0.replace(tzinfo=None)
    assert merged["a"].score == 0 and merged["a"].score_details == []


def test_older_row_overwrites_and_untouched_rows_stay(spark):
    stored = papers_df(spark, [paper(id="a", updated_at=T0, created_at=T0),
                               paper(id="z", comments=None, links=None, score=None, score_details=None, created_at=T0)],
                       stored=True)
    batch = incoming(spark, [(2, 0, paper(id="a", updated_at=T0 - dt.timedelta(days=900)))])
    merged = {r.id: r for r in M.upsert_papers(stored, batch, as_of=AS_OF).collect()}
    assert merged["a"].updated_at == (T0 - dt.timedelta(days=900)).replace(tzinfo=None)
    assert merged["z"].comments is None and merged["z"].score is None


def test_merge_is_idempotent(spark):
    stored = papers_df(spark, [paper(id="a", created_at=T0)], stored=True)
    batch = incoming(spark, [(1, 0, paper(id="a", title="new")), (1, 1, paper(id="c"))])
    once = M.upsert_papers(stored, batch, as_of=AS_OF)
    twice = M.upsert_papers(once, batch, as_of=AS_OF)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_delete_and_unmatched(spark):
    stored = papers_df(spark, [paper(id="a", created_at=T0), paper(id="b", created_at=T0)], stored=True)
    req = spark.createDataFrame([(1, "a", T0), (2, "a", T0), (3, " b", T0), (4, None, T0), (5, "", T0)],
                                "request_id bigint, paper_id string, requested_at timestamp")
    assert [r.id for r in M.delete_papers(stored, req).collect()] == ["b"]
    again = M.delete_papers(M.delete_papers(stored, req), req)
    assert again.count() == 1
    um = {r.paper_id: r.requests for r in M.unmatched_removals(stored, req).collect()}
    assert um == {" b": 1, "": 1}


def test_backfill_adds_missing_columns_and_is_idempotent(spark):
    old = papers_df(spark, [paper(id="a", created_at=T0)], stored=True).drop("doi", "links")
    old = old.withColumn("comments", F.lit(None).cast("string"))
    once = M.backfill_schema(old)
    r = once.collect()[0]
    assert (r.comments, r.doi, r.links) == ("", "", [])
    assert once.collect() == M.backfill_schema(once).collect()


def test_rescore_keeps_other_columns(spark):
    stored = papers_df(spark, [paper(id="a", abstract="evaluation benchmark dataset", comments=None, doi="10.1/x",
                                     created_at=T0, score=None, score_details=None)], stored=True)
    r = M.rescore_corpus(stored).collect()[0]
    assert r.comments is None and r.score == 45
    again = M.rescore_corpus(M.rescore_corpus(stored))
    assert again.collect() == M.rescore_corpus(stored).collect()
    assert M.stale_scores(M.rescore_corpus(stored)).count() == 0
    assert M.stale_scores(stored).count() == 1
