"""Streams: several micro-batches, restart from the checkpoint and replay of a batch."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from folio.operators import maintenance as M
from folio.operators import synclog as L
from folio.operators.normalize import normalize_entries
from folio.operators.validation import validation_summary
from folio.plans import curation as P
from folio.session import scratch_path
from folio.sources.tables import read_table
from folio.streaming import jobs as J
from folio.streaming.store import ChangedTable

PAPER_COLS = ["id", "title", "abstract", "authors", "categories", "updated_at", "comments", "doi", "journal_ref",
              "links", "score", "score_details"]


def split_by(df, key, folder, groups):
    """Write ``df`` as one Parquet file per group of ``key`` values, in key order."""
    keys = sorted(r[0] for r in df.select(key).distinct().collect())
    chunks = [sorted(keys)[i * len(keys) // groups:(i + 1) * len(keys) // groups] for i in range(groups)]
    for i, chunk in enumerate(chunks):
        df.where(F.col(key).isin(chunk)).coalesce(1).write.parquet(os.path.join(folder, f"part={i:03d}"))
    return [os.path.join(folder, f"part={i:03d}") for i in range(groups)]


def stage(spark, df, key, groups):
    staging = scratch_path(spark, "test-stream-staging")
    parts = split_by(df, key, staging, groups)
    return staging, parts


def feed_source(spark, staging, parts, upto, schema):
    """Copy the first ``upto`` staged parts into a source folder and return a stream over it."""
    source = os.path.join(staging, "source")
    os.makedirs(source, exist_ok=True)
    for i, part in enumerate(parts[:upto]):
        for f in glob.glob(os.path.join(part, "*.parquet")):
            dst = os.path.join(source, f"{i:03d}-" + os.path.basename(f))
            if not os.path.exists(dst):
                with open(f, "rb") as a, open(dst, "wb") as b:
                    b.write(a.read())
    return J.read_stream(spark, source, schema, max_files_per_trigger=1)


def rows(df, cols):
    return sorted(map(repr, df.select(*cols).collect()))


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return {n: read_table(spark, sf001, n) for n in ["raw_entries", "papers", "feed_fetches", "sync_log",
                                                     "sync_events"]}


def test_upsert_stream_restart_and_replay(spark, tables):
    entries, papers = tables["raw_entries"], tables["papers"]
    staging, parts = stage(spark, entries, "batch_id", 4)
    root = scratch_path(spark, "test-stream-upsert")
    J.upsert_entry_stream(spark, feed_source(spark, staging, parts, 2, entries.schema), papers, root)
    table = J.upsert_entry_stream(spark, feed_source(spark, staging, parts, 4, entries.schema), papers, root)
    assert table.versions() == [0, 1, 2, 3]
    want = M.upsert_papers(papers, normalize_entries(entries))
    assert rows(table.latest(), PAPER_COLS) == rows(want, PAPER_COLS)
    stored_ids = papers.select("id")
    old = table.latest().join(stored_ids, "id", "left_semi").select("id", "created_at")
    assert rows(old, ["id", "created_at"]) == rows(papers.join(old.select("id"), "id", "left_semi"),
                                                  ["id", "created_at"])
    before = rows(table.latest(), PAPER_COLS + ["created_at"])
    # Forget the last commit: the restarted stream replays micro-batch 3, whose changes are stored.
    for name in ("3", ".3.crc"):
        path = os.path.join(root, "checkpoint", "commits", name)
        if os.path.exists(path):
            os.remove(path)
    J.upsert_entry_stream(spark, feed_source(spark, staging, parts, 4, entries.schema), papers, root)
    assert rows(table.latest(), PAPER_COLS + ["created_at"]) == before


def test_changed_table_reads_any_micro_batch(spark):
    def frame(*pairs):
        return spark.createDataFrame(pairs, "id string, n int")

    table = ChangedTable(spark, scratch_path(spark, "test-changed"), frame(("a", 0), ("b", 0)), full_every=2)
    for epoch, change in enumerate([frame(("a", 1)), frame(("c", 2)), frame(("a", 3), ("d", 3))]):
        table.write(change, epoch)
    table.write(frame(("a", 9)), 2)  # a repeated micro-batch keeps its first result
    assert rows(table.read(0), ["id", "n"]) == rows(frame(("a", 1), ("b", 0)), ["id", "n"])
    assert rows(table.latest(), ["id", "n"]) == rows(frame(("a", 3), ("b", 0), ("c", 2), ("d", 3)), ["id", "n"])


def test_long_streams_look_at_few_folders(spark, monkeypatch):
    from folio.streaming import store

    looked = []
    monkeypatch.setattr(store, "finished_output", lambda spark, folder: looked.append(folder) or folder)
    monkeypatch.setattr(spark.read.__class__, "parquet", lambda self, *paths: spark.range(1).withColumn("n", F.lit(1)))
    table = ChangedTable(spark, "/nowhere", spark.range(0))
    for epoch in (25, 45, 205):
        looked.clear()
        table.read(epoch)
        assert len(looked) == 7


def test_validation_counts_stream(spark, tables):
    entries = tables["raw_entries"]
    staging, parts = stage(spark, entries, "batch_id", 3)
    root = scratch_path(spark, "test-stream-validation")
    log = J.validation_count_stream(spark, feed_source(spark, staging, parts, 3, entries.schema), root)
    assert rows(J.latest_totals(log), ["total", "valid", "invalid", "errors"]) == rows(
        validation_summary(normalize_entries(entries)), ["total", "valid", "invalid", "errors"])


def test_sync_log_stream_out_of_order(spark, tables):
    events, log = tables["sync_events"], tables["sync_log"]
    shuffled = events.withColumn("_part", F.pmod(F.col("event_id"), F.lit(3)))
    staging, parts = stage(spark, shuffled, "_part", 3)
    root = scratch_path(spark, "test-stream-sync-log")
    schema = shuffled.schema
    table = J.sync_log_stream(spark, feed_source(spark, staging, parts, 3, schema).drop("_part"), log, root)
    cols = log.columns
    assert rows(table.latest(), cols) == rows(L.fold_events(log, events), cols)
    assert os.listdir(root).count("events") == 0  # no event is kept to be read again


def test_curate_and_sync_streams_match_batch(spark, tables):
    fetches, papers = tables["feed_fetches"], tables["papers"]
    staging, parts = stage(spark, fetches, "fetch_id", 3)
    root = scratch_path(spark, "test-stream-curate")
    kept, funnel, _ = J.curate_stream(spark, feed_source(spark, staging, parts, 3, fetches.schema), papers, root)
    cols = P.CURATED_COLUMNS
    assert rows(kept.read(), cols) == rows(P.curate_feeds(fetches), cols)
    fcols = ["fetch_id", "fetched", "recent", "passed"]
    assert rows(funnel.read(), fcols) == rows(P.curation_funnel(fetches), fcols)

    root2 = scratch_path(spark, "test-stream-sync")
    table, synclog = J.incremental_sync(spark, feed_source(spark, staging, parts, 3, fetches.schema), papers, root2)
    assert rows(table.latest(), PAPER_COLS) == rows(P.sync_raw_feeds(papers, fetches), PAPER_COLS)
    counts = synclog.read().agg(F.sum("papers_fetched"), F.sum("papers_new")).collect()[0]
    stats = P.sync_raw_stats(papers, fetches).collect()[0]
    assert counts[1] == stats.papers_new


def test_lookup_stream_answers_each_request_once(spark, tables):
    papers = tables["papers"]
    known = [r.id for r in papers.select("id").orderBy("id").limit(3).collect()]
    asked = [(1, known[0]), (2, known[2]), (3, None), (4, "absent"), (5, known[0]), (6, known[1].upper() + " ")]
    requests = spark.createDataFrame(asked, "request_id bigint, paper_id string")
    staging, parts = stage(spark, requests, "request_id", 3)
    root = scratch_path(spark, "test-lookup")
    J.lookup_stream(spark, feed_source(spark, staging, parts, 1, requests.schema), papers, root)
    stream = feed_source(spark, staging, parts, 3, requests.schema)
    answers = J.lookup_stream(spark, stream, papers, root)
    for name in ("2", ".2.crc"):  # forget the last commit, so that its micro-batch is repeated
        os.remove(os.path.join(root, "checkpoint", "commits", name))
    J.lookup_stream(spark, stream, papers, root)
    got = {r.request_id: r for r in answers.read().collect()}
    assert answers.read().count() == len(asked) == len(got)
    assert {i for i, r in got.items() if r.found} == {1, 2, 5} and got[3].title is None
    assert got[2].title == papers.where(F.col("id") == known[2]).first().title


def test_alerts_follow_the_limits_of_each_preset(spark):
    # Entries and presets made up for this test.
    entry = "id string, title string, summary string, updated timestamp, author array<struct<name:string>>, " \
            "category array<struct<_term:string>>, link array<struct<_href:string,_rel:string,_type:string,_title:string>>, " \
            "comment string, doi string, journal_ref string"
    strong = "An evaluation with a benchmark, an ablation and a baseline on one dataset."
    def row(batch, position, title, summary, doi):
        return (batch, position, f"http://host.example/abs/{title}", title, summary, dt.datetime(2024, 6, 1), [], [], [], "", doi, "")
    entries = spark.createDataFrame(
        [row(1, 0, "kelp", strong, "10.1/a"), row(1, 0, "kelp", strong, "10.1/a"), row(2, 0, "kelp", "short", ""),
         row(2, 1, "moss", strong, "10.1/b")], "batch_id bigint, position int, " + entry)
    presets = spark.createDataFrame([("all kelp", "kelp", 0, 0), ("best kelp", "kelp", 100, 0), ("old", "moss", 0, 5)],
                                    "name string, query string, min_score int, max_age_days int")
    staging, parts = stage(spark, entries, "batch_id", 2)
    alerts = J.topic_alert_stream(spark, feed_source(spark, staging, parts, 2, entries.schema), presets,
                                  scratch_path(spark, "test-alerts"), "2024-07-01T00:00:00Z")
    assert [(r.name, r.batch_id, r.position, r.id) for r in alerts.read().collect()] == [("all kelp", 1, 0, "kelp")]


def test_streams_without_input_give_empty_tables(spark, tables):
    def nothing(name):
        folder = scratch_path(spark, "test-no-input")
        os.makedirs(folder)
        return J.read_stream(spark, folder, tables[name].schema)

    kept, funnel, papers = J.curate_stream(spark, nothing("feed_fetches"), tables["papers"], scratch_path(spark, "test-no-curate"))
    assert kept.read().drop("epoch").columns == P.CURATED_COLUMNS and kept.read().count() == funnel.read().count() == 0
    assert papers.latest().count() == tables["papers"].count()
    _, log = J.incremental_sync(spark, nothing("feed_fetches"), tables["papers"], scratch_path(spark, "test-no-sync"))
    assert log.read().count() == 0
