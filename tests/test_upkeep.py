"""Upkeep jobs, paper history and query redundancy against plain readings of their rules, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from folio.operators.history import VALUES, paper_history
from folio.operators.redundancy import select_queries
from folio.plans import upkeep as U
from folio.schema import PAPER, SYNC_LOG
from folio.session import scratch_path
from folio.sources.sinks import finished_output
from tests.helpers import UTC, paper, papers_df

STRONG = "An evaluation with a benchmark, an ablation and a baseline on one dataset."


def delivered(spark, rows):
    """Normalized entries from (batch_id, position, paper) triples."""
    schema = "batch_id bigint, position int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PAPER.fields)
    return spark.createDataFrame([(b, p, *[r.get(f.name) for f in PAPER.fields]) for b, p, r in rows], schema).drop(
        "score", "score_details")


@pytest.mark.parametrize("block", [1, 3, 256])
def test_history_lists_each_change(spark, block):
    rng = random.Random(5)
    rows = [(b, p, paper(id=rng.choice("aab"), title=rng.choice(["s", "t"]), doi=rng.choice([None, "d"])))
            for b in range(12) for p in range(3)]
    want = {}
    for b, p, r in rows:
        states = want.setdefault(r["id"], [])
        differing = [c for c in VALUES if states and r[c] != states[-1][1][c]]
        if not states or differing:
            states.append(((b, p), r, differing))
    expected = sorted(
        (i, n + 1, *s[0], *(states[n + 1][0] if n + 1 < len(states) else (None, None)), s[2], s[1]["title"], s[1]["doi"])
        for i, states in want.items() for n, s in enumerate(states))
    got = paper_history(delivered(spark, rows + rows[:5]), block).select(
        "id", "state", "from_batch", "from_position", "until_batch", "until_position", "changed", "title", "doi")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == expected


def test_queries_are_picked_as_one_by_one(spark):
    rng = random.Random(3)
    found = {f"q{i:02d}": {rng.randrange(60) for _ in range(rng.randrange(1, 14))} for i in range(25)}
    left, want, covered = dict(found), [], set()
    while any(ids - covered for ids in left.values()):
        best = min(left, key=lambda q: (-len(left[q] - covered), q))
        added = len(left.pop(best) - covered)
        covered |= found[best]
        want.append((len(want) + 1, best, added, len(covered)))
    rows = [(q, str(i)) for q, ids in found.items() for i in ids]
    df = spark.createDataFrame(rows + rows[:9], "query string, id string")
    assert sorted(map(tuple, select_queries(df).collect())) == want
    assert select_queries(df.limit(0)).count() == 0


def test_refresh_removes_fills_and_rescores(spark):
    stored = papers_df(spark, [paper(id=i, doi=None, links=None, score=None, created_at=dt.datetime(2020, 1, 1, tzinfo=UTC))
                               for i in ("old", "gone")], stored=True)
    entries = delivered(spark, [(1, 0, paper(id="new", abstract=STRONG, doi="10.1/x")), (1, 1, paper(id="gone"))])
    requests = spark.createDataFrame([(1, "gone"), (2, "never"), (3, None)], "request_id bigint, paper_id string").selectExpr(
        "*", "timestamp'2024-01-01' as requested_at")
    out = U.refresh_papers(stored, entries, requests, scratch_path(spark, "test-refresh"))
    got = {r.id: r for r in out["papers"].collect()}
    assert set(got) == {"old", "new"} and got["old"].doi == "" and got["old"].links == []
    assert got["new"].score > 0 and got["old"].created_at.year == 2020
    assert tuple(out["report"].first()) == (2, 1, 1, 1)
    assert [r.paper_id for r in out["unmatched"].collect()] == ["never"]
    again = U.refresh_papers(out["papers"], entries, requests, scratch_path(spark, "test-refresh"))["papers"]
    assert sorted(map(repr, again.collect())) == sorted(map(repr, got.values()))


def test_question_papers_are_stored_once(spark):
    good = paper(id="k", title="Tidal turbine wakes", abstract=STRONG + " Tidal.", comments="Accepted at a journal", doi="10.1/k",
                 updated_at=dt.datetime(2024, 6, 1, tzinfo=UTC))
    entries = delivered(spark, [(1, 0, dict(good, title="Turbine wakes")), (2, 0, good),
                                (2, 1, paper(id="weak", title="tidal", updated_at=dt.datetime(2024, 6, 2, tzinfo=UTC))),
                                (2, 2, paper(id="late", title="tidal", updated_at=None))])
    questions = spark.createDataFrame([(1, "What about tidal?"), (2, "tidal"), (3, "the")], "question_id bigint, text string")
    stored = papers_df(spark, [paper(id="s", doi=None, created_at=dt.datetime(2020, 1, 1, tzinfo=UTC))], stored=True)
    folder = scratch_path(spark, "test-questions")
    out = U.ingest_question_papers(questions, entries, stored, folder, min_score=40)
    assert [r.id for r in spark.read.parquet(finished_output(spark, folder + "/kept")).collect()] == ["k"]
    assert sorted(map(tuple, out["counts"].collect())) == [(1, 3, 2, 1), (2, 3, 2, 1), (3, 0, 0, 0)]
    assert {(r.question_id, r.rank, r.id) for r in out["matches"].collect()} == {
        (q, n, i) for q in (1, 2) for n, i in ((1, "weak"), (2, "k"), (3, "late"))}
    assert {(r.id, r.title, r.doi) for r in out["papers"].collect()} == {("k", good["title"], "10.1/k"), ("s", "Test Paper", None)}
    first = U.ingest_question_papers(questions, entries, stored, scratch_path(spark, "test-questions"), limit=1, min_score=40)
    assert {r.id for r in first["papers"].collect()} == {"s"}


def feed(*ids):
    entries = "".join(f"<entry><id>http://host.example/abs/{i}</id><updated>2024-01-02T03:04:05Z</updated></entry>" for i in ids)
    return f"<feed>{entries}</feed>"


def test_sync_logs_every_run_and_resumes(spark):
    when = dt.datetime(2024, 1, 5, tzinfo=UTC)
    # Feed responses made up for this test; the third is broken off.
    bodies = [(250_000, feed("a", "b", "a")), (7, feed("b", "s")), (9, "<feed><entry>"), (300_000, feed())]
    fetches = spark.createDataFrame([(i, f"q{i}", when, 200, 0, b) for i, b in bodies],
                                    "fetch_id bigint, query string, fetched_at timestamp, http_status int, max_results int, body string")
    stored = papers_df(spark, [paper(id="s", created_at=when)], stored=True)
    log = spark.createDataFrame([(41, "before", 1, 1, 0, when, when, "completed")], SYNC_LOG)
    folder = scratch_path(spark, "test-sync")
    out = U.sync_with_log(fetches, stored, log, folder)
    got = sorted((r.id, r.query, r.papers_fetched, r.papers_new, r.papers_updated, r.status) for r in out["sync_log"].collect())
    assert got == [(41, "before", 1, 1, 0, "completed"), (42, "q7", 2, 1, 1, "completed"), (43, "q9", 0, 0, 0, "failed"),
                   (44, "q250000", 3, 1, 2, "completed"), (45, "q300000", 0, 0, 0, "completed")]
    assert {r.status for r in out["started"].collect()} == {"running"}
    assert {r.id for r in out["papers"].collect()} == {"a", "b", "s"}
    before = finished_output(spark, folder + "/papers")
    U.sync_with_log(fetches, stored, log, folder)
    assert finished_output(spark, folder + "/papers") == before


def test_database_load_sets_rows_aside(spark):
    rows = [paper(id="i" * 50, updated_at=None), paper(id="j" * 51), paper(id="k", doi="é" * 101, authors=["x\u0000y"]),
            paper(id="l", doi="é" * 100)]
    stored = papers_df(spark, [paper(id="m", created_at=dt.datetime(2020, 1, 1, tzinfo=UTC))], stored=True)
    out = U.database_load(stored, delivered(spark, [(1, n, r) for n, r in enumerate(rows)]), scratch_path(spark, "test-load"))
    assert {r.id: r.updated_at for r in out["accepted"].collect()} == {
        "i" * 50: "0001-01-01T00:00:00Z", "l": "2024-01-01T00:00:00Z", "m": "2024-01-01T00:00:00Z"}
    assert {r.id[0]: r.limits for r in out["refused"].collect()} == {"j": ["id_length"], "k": ["doi_length", "nul_character"]}
