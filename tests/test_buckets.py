"""Merging into a table stored in buckets, against the merge of plain tables."""

from __future__ import annotations

import glob
import uuid

import pytest

from folio.operators import buckets as B
from folio.operators.maintenance import upsert_papers
from folio.operators.normalize import normalize_entries
from folio.session import scratch_path
from folio.sources.tables import read_table

AS_OF = "2024-07-01T00:00:00Z"


@pytest.fixture
def name(spark):
    names = [f"papers_{uuid.uuid4().hex}" for _ in range(3)]
    yield iter(names)
    for n in names:
        spark.sql(f"DROP TABLE IF EXISTS {n}")


def moved_scans(df, word):
    """Scans of bucketed tables that lie below a shuffle in the plan of ``df``."""
    found, above = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, moves) for d, moves in above if d < depth] + [(depth, "Exchange" in line)]
        if word in line:
            found.append(any(moves for _, moves in above))
    return found


def test_merges_leave_stored_rows_in_their_buckets(spark, sf001, name):
    papers, entries = read_table(spark, sf001, "papers"), normalize_entries(read_table(spark, sf001, "raw_entries"))
    first, second, third = name
    B.store_in_buckets(papers, first, scratch_path(spark, "test-buckets"), 6)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if too many rows arrived to send them everywhere
    try:
        scans = moved_scans(B.merged_buckets(spark, first, entries, as_of=AS_OF), "Bucketed: true")
        assert len(scans) >= 2 and not any(scans)
        path = scratch_path(spark, "test-buckets")
        half = entries.where("batch_id % 2 = 0")
        merged = B.merge_buckets(spark, first, half, second, path, as_of=AS_OF)
        again = B.merge_buckets(spark, second, entries, third, scratch_path(spark, "test-buckets"), as_of=AS_OF)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert len(glob.glob(f"{path}/*.parquet")) <= 12 and B.bucket_count(spark, second) == 6
    for got, incoming in ((merged, half), (again, entries)):
        want = upsert_papers(papers, incoming, as_of=AS_OF)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(*got.columns).collect()))


def test_other_tables_are_refused(spark, sf001, name):
    table = next(name)
    read_table(spark, sf001, "papers").limit(1).write.option("path", scratch_path(spark, "test-buckets")).saveAsTable(table)
    with pytest.raises(ValueError):
        B.bucket_count(spark, table)
