"""Search patterns, topic matching rules and their laws on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from folio.operators import topics as T
from tests.helpers import UTC, paper, papers_df


def corpus(spark):
    rows = [
        paper(id="p1", title="aXb in title", abstract="nothing", updated_at=dt.datetime(2024, 1, 3, tzinfo=UTC)),
        paper(id="p2", title="plain", abstract="Graph Neural networks, 100% sure",
              updated_at=dt.datetime(2024, 1, 2, tzinfo=UTC), authors=["Ada Lovelace"], categories=["cs.LG"]),
        paper(id="p3", title="a_b literal", abstract="back\\slash and _sparse",
              updated_at=dt.datetime(2024, 1, 2, tzinfo=UTC), comments="graph", journal_ref="neural J."),
        paper(id="p4", title="x", abstract="y", updated_at=dt.datetime(2024, 1, 1, tzinfo=UTC)),
    ]
    return papers_df(spark, rows)


def topics(spark, queries):
    q = spark.createDataFrame([(i, text, lim) for i, (text, lim) in enumerate(queries)],
                              "query_id bigint, query string, max_results int")
    out = {}
    for r in T.topic_search(corpus(spark), q).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.id)
    return out


def test_topic_terms_may_hit_different_fields(spark):
    got = topics(spark, [("graph neural", 0), ("NEURAL\tgraph  graph", 5), ("lovelace cs.lg", 5), ("   ", 5),
                         (None, 5), ("a_b", 5), ("graph", 1)])
    assert got[0] == ["p2", "p3"] and got[1] == ["p2", "p3"]
    assert got[2] == ["p2"]
    assert 3 not in got and 4 not in got
    assert got[5] == ["p3"]
    assert got[6] == ["p2"]


def test_presets_match_and_limits(spark):
    presets = spark.createDataFrame(
        [("g", "graphs", ["graph neural", "Lovelace", "absent"], "graph", 0, 0),
         ("strict", "strict", ["graph"], "graph", 90, 30)],
        "name string, description string, keywords array<string>, query string, min_score int, max_age_days int",
    )
    c = corpus(spark)
    counts = {r.name: (r.matches, r.recent, r.passed) for r in T.preset_match_counts(c, presets).collect()}
    assert counts["g"][0] == 2 and counts["strict"] == (2, 0, 0)
    kw = {(r.name, r.id): r.matched for r in T.preset_keyword_matches(c, presets).collect()}
    assert kw == {}


def test_prebuilt_index_gives_the_same_matches(spark, sf001):
    from folio.operators import textmatch
    from folio.session import scratch_path
    from folio.sources.tables import read_table

    papers = read_table(spark, sf001, "papers")
    queries = read_table(spark, sf001, "topic_queries")
    path = textmatch.write_trigram_index(T.topic_index(papers), scratch_path(spark, "test-index"), 4)
    with_index = T.topic_search(papers, queries, index=spark.read.parquet(path))
    assert sorted(map(repr, with_index.collect())) == sorted(map(repr, T.topic_search(papers, queries).collect()))


def test_keyset_pages_follow_offset_pages(spark, sf001):
    from folio.operators import catalog as C
    from folio.sources.tables import read_table

    papers = read_table(spark, sf001, "papers")
    first = C.list_papers(papers, 20, 0).collect()
    second = C.list_papers(papers, 20, 20).collect()
    last = first[-1]
    after = C.list_papers_after(papers, last.updated_at, last.id, 20).collect()
    assert [r.id for r in after] == [r.id for r in second]


@pytest.mark.parametrize("count", [1, 64, 65, 500])
def test_scan_and_index_find_the_same(spark, count):
    papers = papers_df(spark, [paper(id="a", title="tides", journal_ref="AI\nML notes"), paper(id="b", title="ai", abstract="ml"), paper(id="c", title="xy")])
    words = ["ai\nml", "x", "xy", "tides", "ml", "none", "i\nm"]
    requests = spark.createDataFrame([(f"r{i}", [words[i % len(words)]]) for i in range(count)], "name string, terms array<string>")
    scanned, indexed = (sorted(map(tuple, T.match_topics(papers, requests, "name", "terms", scan=s).collect())) for s in (True, False))
    assert scanned == indexed and ("r0", "a") in scanned and ("r0", "b") not in scanned


def test_times_are_utc_where_clocks_change(spark):
    from folio.functions.timefmt import rfc3339_utc

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        moment = F.timestamp_seconds(F.lit(1699165800))  # in the hour that New York had twice
        assert spark.range(1).select(rfc3339_utc(moment).alias("t")).first().t == "2023-11-05T06:30:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_requests_that_fill_up_and_others_get_the_newest_papers(spark):
    import random

    rng = random.Random(8)
    words = ["tide", "ebb", "flood", "harbour"]
    rows = [paper(id=f"p{i:03}", title=" ".join(rng.sample(words, rng.randrange(4))), abstract="rare" if i % 97 == 0 else "",
                  updated_at=None if i % 50 == 7 else dt.datetime(2024, 1, 1 + rng.randrange(28), tzinfo=UTC)) for i in range(300)]
    asked = [(0, "tide", 3), (1, "TIDE", 200), (2, "ebb tide", 10), (3, "tide ebb", 40), (4, "rare", 10), (5, "none", 5), (6, " ", 5), (7, "b", 4)]
    queries = spark.createDataFrame(asked, "query_id long, query string, max_results int")
    got = {}
    for r in T.topic_search(papers_df(spark, rows), queries).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.id)
    in_order = sorted(rows, key=lambda r: (-(r["updated_at"].timestamp() if r["updated_at"] else 0), r["id"]))
    for number, query, limit in asked:
        terms = query.lower().split()
        want = [r["id"] for r in in_order if terms and all(any(t in r[c].lower() for c in ("title", "abstract")) or t in "a. author" or t in "cs.lg" for t in terms)]
        assert got.get(number, []) == want[:limit], query
