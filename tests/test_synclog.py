"""Folding run events into the sync log, and queries over it."""

from __future__ import annotations

import datetime as dt

from folio.operators import synclog as L

UTC = dt.timezone.utc


def t(h, m=0):
    return dt.datetime(2024, 3, 1, h, m, tzinfo=UTC)


LOG = [
    (1, "q1", 5, 3, 2, t(1), t(1, 1), "completed"),
    (2, "q2", 0, 0, 0, t(2), None, "running"),
    (3, "q3", 0, 0, 0, t(3), t(3, 5), "failed"),
]
# (event_id, run_id, kind, query, fetched, new, updated, time)
EVENTS = [
    (10, 2, "complete", None, 7, None, 4, t(2, 3)),
    (11, 2, "complete", None, 7, None, 4, t(2, 3)),
    (12, 9, "complete", None, 1, 1, 0, t(4)),
    (13, 9, "start", "late", None, None, None, t(5)),
    (14, 8, "start", None, None, None, None, t(6)),
    (15, 8, "start", "second", None, None, None, t(7)),
    (16, 3, "start", "ignored", None, None, None, t(8)),
    (17, 7, "fail", None, None, None, None, t(9)),
    (18, 1, "fail", None, None, None, None, t(10)),
    (19, 1, "complete", None, 9, 9, 0, t(9, 30)),
]


def frames(spark):
    log = spark.createDataFrame(LOG, "id bigint, query string, papers_fetched int, papers_new int, papers_updated int,"
                                     " started_at timestamp, completed_at timestamp, status string")
    ev = spark.createDataFrame(EVENTS, "event_id bigint, run_id bigint, kind string, query string, papers_fetched int,"
                                       " papers_new int, papers_updated int, event_time timestamp")
    return log, ev


def test_fold_events(spark):
    log, ev = frames(spark)
    got = {r.id: r for r in L.fold_events(log, ev).collect()}
    assert set(got) == {1, 2, 3, 8, 9}
    assert (got[2].status, got[2].papers_fetched, got[2].papers_new, got[2].papers_updated) == ("completed", 7, 0, 4)
    assert (got[9].status, got[9].query, got[9].papers_fetched) == ("running", "late", 0)
    assert (got[8].query, got[8].started_at) == ("", t(6).replace(tzinfo=None))
    assert got[3].query == "q3"
    assert (got[1].status, got[1].papers_fetched, got[1].completed_at) == ("failed", 9, t(10).replace(tzinfo=None))


def test_fold_ignores_arrival_order(spark):
    log, ev = frames(spark)
    shuffled = ev.orderBy("event_time", ascending=False).repartition(3)
    a = sorted(map(repr, L.fold_events(log, ev).collect()))
    b = sorted(map(repr, L.fold_events(log, shuffled).collect()))
    assert a == b


def test_latest_and_history(spark):
    log, _ = frames(spark)
    assert [r.id for r in L.latest_sync(log).collect()] == [1]
    assert [(r.rank, r.id) for r in L.sync_history(log, 2).collect()] == [(1, 3), (2, 2)]
    assert [r.id for r in L.stuck_runs(log, t(2, 1)).collect()] == []
    assert [(r.id, r.running_minutes) for r in L.stuck_runs(log, t(2, 3)).collect()] == [(2, 3)]
