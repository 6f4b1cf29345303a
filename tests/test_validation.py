"""Validation checks: each rule on its own, white-space-only fields, blank ids and the zero time."""

from __future__ import annotations

import datetime as dt

from folio.operators import validation as V
from tests.helpers import UTC, paper, papers_df


def errors(spark, rows):
    out = V.with_errors(papers_df(spark, rows)).select("id", "errors")
    return {r.id: [e.field for e in r.errors] for r in out.collect()}


def test_each_check_on_known_cases(spark):
    rows = [
        paper(id="ok"),
        paper(id="", title="Empty id"),
        paper(id="noauth", authors=[]),
        paper(id="tabs", title="\t\t", authors=[""]),
        paper(id=" ", title="Title only", authors=[], updated_at=None),
        paper(id="zero", updated_at=dt.datetime(1, 1, 1, tzinfo=UTC)),
    ]
    got = errors(spark, rows)
    assert got["ok"] == [] and got[""] == ["ID"] and got["noauth"] == ["Authors"]
    assert got["tabs"] == ["Title"]
    assert got[" "] == ["ID", "Authors", "UpdatedAt"]
    assert got["zero"] == ["UpdatedAt"]


def test_summary_counts_papers_once(spark):
    rows = [paper(id="1"), paper(id=""), paper(id="2"), paper(id="", title="", authors=[])]
    s = V.validation_summary(papers_df(spark, rows)).collect()[0]
    assert (s.total, s.valid, s.invalid, s.errors) == (4, 2, 2, 4)
    valid, invalid = V.split_valid_papers(papers_df(spark, rows))
    assert valid.count() + invalid.count() == 4 and valid.count() == 2


def _keyed(spark, rows):
    """(batch_id, position, paper) triples as a keyed frame of normalized entries."""
    from pyspark.sql import functions as F

    frames = [
        papers_df(spark, [p]).select(F.lit(b).cast("bigint").alias("batch_id"), F.lit(i).cast("int").alias("position"),
                                      "*")
        for b, i, p in rows
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def test_errors_once_per_row_key(spark):
    bad = paper(id="", title="", authors=[])
    rows = [(1, 0, bad), (1, 0, bad), (1, 1, paper(id="ok")), (2, 0, paper(id="late", updated_at=None))]
    got = sorted((r.batch_id, r.position, r.field, r.message) for r in V.validation_errors(_keyed(spark, rows)).collect())
    assert got == [
        (1, 0, "Authors", "must have at least one author"),
        (1, 0, "ID", "cannot be empty"),
        (1, 0, "Title", "cannot be empty"),
        (2, 0, "UpdatedAt", "cannot be zero"),
    ]
    # Repeats still count in the summary: every row is reported.
    s = V.validation_summary(_keyed(spark, rows)).collect()[0]
    assert (s.total, s.valid, s.invalid, s.errors) == (4, 1, 3, 7)


def test_by_query_counts_each_check(spark):
    from pyspark.sql import functions as F

    rows = [paper(id="a"), paper(id="", authors=[]), paper(id="b", title=" ", updated_at=None)]
    entries = papers_df(spark, rows).withColumn("query", F.when(F.col("id") == "a", "cat:cs.LG").otherwise("all:x"))
    got = {r.query: r.asDict() for r in V.validation_by_query(entries).collect()}
    assert list(V.validation_by_query(entries).columns) == [
        "query", "entries", "invalid", "id_errors", "title_errors", "author_errors", "time_errors"]
    assert got["cat:cs.LG"] == dict(query="cat:cs.LG", entries=1, invalid=0, id_errors=0, title_errors=0,
                                    author_errors=0, time_errors=0)
    assert got["all:x"] == dict(query="all:x", entries=2, invalid=2, id_errors=1, title_errors=1,
                                author_errors=1, time_errors=1)
