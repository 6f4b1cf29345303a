"""Pages read from the files that hold them, against pages of the whole table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folio.operators.catalog import list_papers, public_view
from folio.operators.paging import count_file_rows, stored_page
from folio.session import scratch_path
from folio.sources.sinks import in_order
from tests.helpers import UTC, paper, papers_df


def test_pages_equal_those_of_the_whole_table(spark):
    day = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [paper(id=f"p{i:03d}", updated_at=day + dt.timedelta(days=i // 40) if i % 9 else None) for i in range(230)]
    papers = papers_df(spark, rows + [paper(id=None, updated_at=day), paper(id=None, updated_at=None)])
    path = scratch_path(spark, "test-pages")
    order = F.desc("updated_at"), F.asc("id")
    public_view(papers).repartitionByRange(12, *order).sortWithinPartitions(*order).write.option("maxRecordsPerFile", 15).parquet(path)
    files = count_file_rows(spark.read.parquet(path)).persist()
    assert files.count() > 15 and files.agg(F.sum("rows")).first()[0] == 232
    for offset in (0, 7, 14, 15, 119, 225, 231, 232, 5000):
        page = stored_page(spark, path, files, 12, offset)
        assert page.collect() == list_papers(papers, 12, offset).collect()
        assert offset >= 232 or len(page.inputFiles()) <= 3
    assert stored_page(spark, path, files, None, None).count() == 20
    with pytest.raises(ValueError):
        stored_page(spark, path, files, 10, -1)


def test_an_empty_table_has_an_empty_page(spark):
    path = scratch_path(spark, "test-pages")
    in_order(public_view(papers_df(spark, [])), F.desc("updated_at"), F.asc("id")).write.parquet(path)
    assert stored_page(spark, path, count_file_rows(spark.read.parquet(path))).count() == 0
