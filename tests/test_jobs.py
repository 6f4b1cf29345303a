"""Jobs that write: outputs land in new locations and agree with the query results."""

from __future__ import annotations

import os

import pytest

from folio.operators.normalize import normalize_entries
from folio.plans import curation as P
from folio.plans import jobs as J
from folio.session import scratch_path
from folio.sources.sinks import finished_output, write_new_table
from folio.sources.tables import read_table


@pytest.fixture(scope="module")
def t(spark, sf001):
    return {n: read_table(spark, sf001, n) for n in ["papers", "feed_fetches", "raw_entries", "removal_requests"]}


def test_curation_job_writes_every_output(spark, t):
    out = scratch_path(spark, "test-curation-job")
    report = J.curation_job(t["feed_fetches"], t["papers"], out)
    curated = spark.read.parquet(report["curated"])
    assert curated.count() == report["passed"] == P.curate_feeds(t["feed_fetches"]).count()
    assert report["passed"] <= report["recent"] <= report["fetched"]
    assert spark.read.parquet(report["digest"]).count() == report["passed"]
    merged = spark.read.parquet(report["papers"])
    assert merged.count() >= t["papers"].count()
    assert spark.read.parquet(report["rejected"]).count() >= 1


def test_jobs_never_write_over_their_input(spark, sf001, t):
    with pytest.raises(ValueError):
        write_new_table(t["papers"], os.path.join(sf001, "papers.parquet"))
    out = scratch_path(spark, "test-upsert-job")
    report = J.upsert_job(t["papers"], normalize_entries(t["raw_entries"]), out)
    assert report["papers_new"] + report["papers_updated"] == report["papers_fetched"]
    assert spark.read.parquet(out).count() == t["papers"].count() + report["papers_new"]
    with pytest.raises(Exception):
        J.rescore_job(t["papers"], out)


def test_removal_quarantine_and_export(spark, t):
    out = scratch_path(spark, "test-removal-job")
    r = J.removal_job(t["papers"], t["removal_requests"], out)
    assert spark.read.parquet(r["papers"]).count() < t["papers"].count()
    q = J.quarantine_job(normalize_entries(t["raw_entries"]), scratch_path(spark, "test-quarantine"))
    assert spark.read.parquet(q["valid"]).count() + spark.read.parquet(q["quarantine"]).count() == t[
        "raw_entries"].count()
    folder = J.export_job(t["papers"], scratch_path(spark, "test-export"))
    assert spark.read.text(folder).count() == t["papers"].count()


def test_public_json_round_trip(spark, t):
    import datetime as dt
    import json

    from folio.operators.catalog import export_public_json

    stored = {r.id: r for r in t["papers"].collect()}
    for r in export_public_json(t["papers"]).collect():
        obj = json.loads(r.json)
        assert list(obj) == ["id", "title", "abstract", "authors", "categories", "updated_at"]
        p = stored[r.id]
        assert (obj["id"], obj["title"], obj["abstract"], obj["authors"], obj["categories"]) == (
            p.id, p.title, p.abstract, p.authors, p.categories)
        when = dt.datetime.fromisoformat(obj["updated_at"].replace("Z", "+00:00")).replace(tzinfo=None)
        assert when == p.updated_at and obj["updated_at"].endswith("Z")
        assert not any(ch in r.json for ch in "<>&\u2028\u2029")


def test_replay_goes_on_after_a_stop(spark, t):
    entries, out = normalize_entries(t["raw_entries"]), scratch_path(spark, "test-replay")
    t["papers"].limit(1).write.parquet(os.path.join(out, "papers", "attempt=half"))
    os.remove(os.path.join(out, "papers", "attempt=half", "_SUCCESS"))  # as an attempt that was stopped leaves it
    counts = sorted(map(tuple, J.replay_job(t["papers"], entries, out).collect()))
    assert counts == sorted(map(tuple, P.replay_batches(t["papers"], entries).collect()))
    table = spark.read.parquet(finished_output(spark, os.path.join(out, "papers")))
    assert table.count() == t["papers"].count() + sum(c[2] for c in counts)
    # A second run with other entries finds both steps finished and keeps them.
    assert sorted(map(tuple, J.replay_job(t["papers"], entries.limit(1), out).collect())) == counts


def test_responses_are_stored_by_outcome(spark, t):
    from folio.sources.feeds import parse_feed_payloads, rejected_feeds

    out = J.decode_job(t["feed_fetches"], scratch_path(spark, "test-decode"))
    entries, rejected = parse_feed_payloads(t["feed_fetches"]), rejected_feeds(t["feed_fetches"])
    assert out["entries"].columns == entries.columns and out["rejected"].columns == rejected.columns
    assert sorted(map(repr, out["entries"].collect())) == sorted(map(repr, entries.collect()))
    assert sorted(map(repr, out["rejected"].collect())) == sorted(map(repr, rejected.collect()))
    assert J.decode_job(t["feed_fetches"].limit(0), scratch_path(spark, "test-decode"))["entries"].count() == 0


def test_raw_sync_and_backfill_write_their_tables(spark, t):
    out = scratch_path(spark, "test-raw-sync")
    report = J.raw_sync_job(t["papers"], t["feed_fetches"], out)
    incoming = {r.id for r in P.sync_raw_entries(t["feed_fetches"]).select("id").collect()}
    stored = {r.id for r in t["papers"].select("id").collect()}
    assert report["papers_new"] >= len(incoming - stored) and report["papers_fetched"] == report["papers_new"] + report["papers_updated"]
    after = {r.id: r.score for r in spark.read.parquet(out).select("id", "score").collect()}
    assert set(after) == stored | incoming and all(after[i] == 0 for i in incoming)
    old = t["papers"].where("score is null").count()
    filled = spark.read.parquet(J.backfill_job(t["papers"], scratch_path(spark, "test-backfill")))
    assert old > 0 and filled.count() == t["papers"].count()
    assert filled.where("score is null or links is null or comments is null or score_details is null").count() == 0
