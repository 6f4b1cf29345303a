"""How large tables are joined. Their files can be small where texts repeat, so no join may go by that size."""

from __future__ import annotations

import re

import pytest

from folio.operators import topics
from folio.operators.history import paper_history
from folio.operators.normalize import normalize_entries
from tests.helpers import paper, papers_df


@pytest.fixture(scope="module")
def papers(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("papers") / "papers.parquet")
    papers_df(spark, [paper(id=str(i), abstract="eels and tides " * 50) for i in range(200)]).write.parquet(path)
    return spark.read.parquet(path)


def test_topic_matching_does_not_broadcast_papers_or_their_grams(spark, papers, capsys):
    requests = spark.createDataFrame([(1, ["eels", "tides"])], "query_id int, terms array<string>")
    topics.match_topics(papers, requests, "query_id", "terms").explain()
    plan = capsys.readouterr().out
    assert re.search(r"SortMergeJoin \[id#", plan) and re.search(r"SortMergeJoin \[gram#", plan)


def test_history_deals_out_all_values_once(spark, capsys):
    entry = "batch_id long, position int, id string, title string, summary string, updated timestamp, author array<struct<name: string>>, " \
            "category array<struct<_term: string>>, link array<struct<_href: string, _rel: string, _type: string, _title: string>>, comment string, doi string, journal_ref string"
    titles = ["a", "a", "b", "b", "b", "a"]
    rows = [(batch, 0, "x/abs/1", title, *[None] * 8) for batch, title in enumerate(titles)]
    entries = normalize_entries(spark.createDataFrame(rows + rows, entry))  # every row comes twice
    history = paper_history(entries, block_batches=2)
    got = sorted((r.state, r.from_batch, r.until_batch, r.title, r.changed) for r in history.collect())
    assert got == [(1, 0, 2, "a", []), (2, 2, 5, "b", ["title"]), (3, 5, None, "a", ["title"])]
    history.explain()
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert re.search(r"ReusedExchange \[id#\d+, _block#\d+L, _at#\d+, _now#\d+\], Exchange hashpartitioning\(id#\d+, _block#", final)


@pytest.mark.parametrize(("terms", "short"), [(["eels", "of"], False), (["of"], True)])
def test_short_grams_are_cut_only_for_requests_without_a_longer_term(spark, papers, capsys, terms, short):
    requests = spark.createDataFrame([(1, terms), (2, ["tides"])], "query_id int, terms array<string>")
    topics.match_topics(papers, requests, "query_id", "terms").explain()
    assert ("{2}" in capsys.readouterr().out) == short


def test_indexed_matches_with_short_missing_and_repeated_values(spark):
    titles = [("1", "Eels of the sea"), ("2", "eels"), ("3", "of"), ("4", None), (None, "eels of"), ("5", "of eels"), ("5", "of eels")]
    rows = papers_df(spark, [paper(id=i, title=t, authors=None, categories=None) for i, t in titles])
    terms = [["eels", "of"], ["of"], ["a", "sea"], ["eels", "zz"], ["zebra"], [""], [], None, ["of", None]]
    requests = spark.createDataFrame([*enumerate(terms)], "query_id int, terms array<string>")
    found = sorted(map(tuple, topics.match_topics(rows, requests, "query_id", "terms").collect()))
    # An id that comes twice is found once for each pair of its rows.
    assert found == [(0, "1"), *[(0, "5")] * 4, (1, "1"), (1, "3"), *[(1, "5")] * 4, (2, "1")]
