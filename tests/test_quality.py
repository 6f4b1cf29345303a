"""Gate and score on typical papers and on edge cases."""

from __future__ import annotations

import datetime as dt

from folio.operators import quality as Q
from tests.helpers import UTC, paper, papers_df

# Each rule: its points, and a paper just short of it and one that just meets it.
RULES = {
    "acceptance": (30, dict(comments="accept"), dict(comments="accepted")),
    "doi": (20, dict(doi=""), dict(doi="10.5555/a")),
    "journal": (20, dict(journal_ref=""), dict(journal_ref="J. Tides 4")),
    "strong evidence": (15, dict(abstract="metric, evaluation"), dict(abstract="metric, evaluation, experiment")),
    "ablation or baseline": (10, dict(abstract="metric"), dict(abstract="baseline")),
    "dataset or benchmark": (10, dict(abstract="metric"), dict(abstract="dataset")),
    "code link": (10, dict(abstract="https://example.org/u/r"), dict(abstract="https://github.com/u/r")),
    "limitations": (5, dict(abstract="limits"), dict(abstract="limitation")),
    "revised": (5, dict(id="2101.00001v1"), dict(id="2101.00001v2")),
    "hype": (-10, dict(title="the first"), dict(title="the first ever")),
    "framework without evaluation": (-25, dict(abstract="framework, metric"), dict(abstract="framework")),
}


def test_each_rule_adds_its_points(spark):
    rows = [row for _, short, met in RULES.values() for row in (paper(**short), paper(**met))]
    raw = [r.raw_score for r in Q.quality_score(papers_df(spark, rows).coalesce(1)).collect()]
    assert {name: raw[2 * i + 1] - raw[2 * i] for i, name in enumerate(RULES)} == {name: points for name, (points, _, _) in RULES.items()}


def test_gate_needs_evaluation_and_publication(spark):
    rows = [paper(id=i, abstract=words, comments=comments) for i, words, comments in [
        ("one keyword", "metric", "accepted"), ("two keywords", "metric dataset", "accepted"),
        ("two unpublished", "metric dataset", ""), ("three unpublished", "metric dataset ablation", "")]]
    passed = {r.id: r.passed for r in Q.quality_gate(papers_df(spark, rows)).collect()}
    assert passed == {"one keyword": False, "two keywords": True, "two unpublished": False, "three unpublished": True}


def test_scores_are_clamped_and_reasons_keep_their_order(spark):
    most = paper(id="x1v2", abstract="metric baseline dataset, limitation, https://gitlab.com/u/r", comments="to appear", journal_ref="J")
    least = paper(abstract="revolutionary perspective")
    r = {r.raw_score: r for r in Q.quality_score(papers_df(spark, [most, least])).collect()}
    assert r[105].score == 100 and r[-35].score == 0
    assert [d.split(" ")[0] for d in r[105].score_details] == ["+30", "+20", "+15", "+10", "+10", "+10", "+5", "+5"]
    assert [d.split(" ")[0] for d in r[-35].score_details] == ["-10", "-25"]


def test_substrings_repeats_and_case(spark):
    rows = [
        paper(id="a", abstract="asymmetric METRIC metric"),
        paper(id="b", abstract="Datasets and BASELİNE"),
        paper(id="c", abstract="x", comments="not accepted"),
        paper(id="d", abstract="x", comments="Camera-Ready"),
        paper(id="e", abstract="x", comments="cameraready"),
        paper(id="f", abstract="x", comments="camera  ready"),
    ]
    got = {r.id: (r.eval_keywords, r.accepted) for r in Q.quality_gate(papers_df(spark, rows)).collect()}
    assert got == {"a": (1, False), "b": (2, False), "c": (0, True), "d": (0, True), "e": (0, True), "f": (0, False)}


def test_nulls_count_as_empty(spark):
    row = paper(abstract=None, comments=None, doi=None, journal_ref=None, links=None, title=None)
    r = Q.with_quality(papers_df(spark, [row])).collect()[0]
    assert (r.eval_keywords, r.gate_passed, r.score, r.score_details) == (0, False, 0, [])


def test_journal_ref_without_doi_and_code_link_rules(spark):
    rows = [
        paper(id="j", abstract="evaluation benchmark", journal_ref="J. Test 1"),
        paper(id="w", abstract="see www.github.com/u/r and GitHub.com/u/r"),
        paper(id="h", abstract="code at http://gitlab.com/u"),
        paper(id="s", abstract="https://github.com/ only"),
        paper(id="l", abstract="x", links=[("https://example.org/r", "code", "")]),
    ]
    got = {r.id: r for r in Q.with_quality(papers_df(spark, rows)).collect()}
    assert got["j"].gate_passed and "+20 DOI/期刊引用" in got["j"].score_details
    code = {k: "+10 代码链接" in v.score_details for k, v in got.items()}
    assert code == {"j": False, "w": False, "h": True, "s": False, "l": True}


def test_min_score_boundary_kept(spark):
    row = paper(abstract="experiment evaluation benchmark baseline", comments="accepted")
    r = Q.with_quality(papers_df(spark, [row])).collect()[0]
    kept = Q.filter_passed(papers_df(spark, [row]), min_score=r.score).count()
    assert kept == 1
    assert Q.filter_passed(papers_df(spark, [row]), min_score=r.score + 1).count() == 0


def test_recency_is_strict_and_off_when_not_positive(spark):
    as_of = dt.datetime(2024, 1, 31, tzinfo=UTC)
    rows = [
        paper(id="at", updated_at=as_of - dt.timedelta(days=365)),
        paper(id="in", updated_at=as_of - dt.timedelta(days=364)),
        paper(id="null", updated_at=None),
    ]
    df = papers_df(spark, rows)
    assert sorted(r.id for r in Q.filter_recent(df, as_of, 365).collect()) == ["in"]
    assert Q.filter_recent(df, as_of, 0).count() == 3


def test_scores_stay_in_range(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    words = st.sampled_from(["evaluation", "framework", "groundbreaking", "ablation", "dataset", "limitation",
                             "metric", "perspective", "first ever", "plain", "accepted"])

    @settings(max_examples=25, deadline=None)
    @given(st.lists(words, max_size=8), st.booleans(), st.booleans())
    def check(ws, acc, doi):
        row = paper(abstract=" ".join(ws), comments="accepted" if acc else "", doi="10.1/x" if doi else "")
        r = Q.with_quality(papers_df(spark, [row])).collect()[0]
        assert 0 <= r.score <= 100
        assert -35 <= r.raw_score <= 105

    check()
