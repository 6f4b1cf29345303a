"""Every query that has an independent SQL statement gives the same rows in Spark and DuckDB."""

from __future__ import annotations

import glob
import os

import pytest

from folio.oracle import oracle_statements
from folio.plans import runs
from tests.compare import diff, duck_rows, multiset

STATEMENTS = oracle_statements()


def _duck(folder):
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, folder, name):
    df = getattr(runs, name)(spark, folder)
    got = df.collect()
    cols, want = duck_rows(_duck(folder), STATEMENTS[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert multiset(got) == multiset(want), diff(got, want)
