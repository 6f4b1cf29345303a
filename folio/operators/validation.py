"""Validation of incoming papers: four independent checks, listed per paper.

A paper fails when its id or title is blank after trimming, when it has no author
(an author list holding one empty name passes) or when its update time is missing
or the zero instant 0001-01-01T00:00:00Z. The abstract and categories are not checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.text import is_blank

# The checks in order: field name and message of a failure.
CHECKS = [
    ("ID", "cannot be empty"),
    ("Title", "cannot be empty"),
    ("Authors", "must have at least one author"),
    ("UpdatedAt", "cannot be zero"),
]

ZERO_INSTANT = "0001-01-01 00:00:00+00:00"


def error_list() -> Column:
    """Array of (field, message) structs for every failed check, in check order."""
    zero = F.lit(ZERO_INSTANT).cast("timestamp")
    failed = {
        "ID": is_blank(F.col("id")),
        "Title": is_blank(F.col("title")),
        "Authors": F.coalesce(F.size(F.col("authors")) == 0, F.lit(True)),
        "UpdatedAt": F.col("updated_at").isNull() | (F.col("updated_at") == zero),
    }
    return F.array_compact(
        F.array(*[F.when(failed[f], F.struct(F.lit(f).alias("field"), F.lit(m).alias("message"))) for f, m in CHECKS])
    )


def with_errors(papers: DataFrame) -> DataFrame:
    """Add ``errors`` (array of field and message) to each paper row."""
    return papers.withColumn("errors", error_list())


def validation_errors(papers: DataFrame, keys=("batch_id", "position")) -> DataFrame:
    """One row per failed check of each distinct row key: the keys, id, field and message.

    Rows sharing a key are copies, so they give one set of failures. Only failing rows
    reach the de-duplicating shuffle; valid rows are dropped in the scan stage.
    """
    k = [c for c in keys if c in papers.columns]
    failed = with_errors(papers).where(F.size("errors") > 0).select(*k, "id", F.inline("errors"))
    return failed.dropDuplicates([*k, "field"]) if k else failed


def split_valid_papers(papers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with their errors): every row lands in exactly one."""
    e = with_errors(papers)
    return e.where(F.size("errors") == 0).drop("errors"), e.where(F.size("errors") > 0)


def validation_flags(papers: DataFrame, keys=("batch_id", "position")) -> DataFrame:
    """Per row: keys, id, number of failed checks and whether it is valid."""
    k = [c for c in keys if c in papers.columns]
    e = with_errors(papers)
    return e.select(*k, "id", (F.size("errors") == 0).alias("valid"), F.size("errors").cast("int").alias("errors"))


def validation_summary(papers: DataFrame) -> DataFrame:
    """Data-quality report: total, valid and invalid rows and the number of failed checks."""
    e = papers.select(F.size(error_list()).alias("n"))
    return e.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("n") == 0).alias("valid"),
        F.count_if(F.col("n") > 0).alias("invalid"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("errors"),
    )


def validation_by_query(entries: DataFrame) -> DataFrame:
    """Per search query: fetched entries, invalid ones and failures of each check.

    ``entries`` are normalized entries that carry their response's ``query``; the
    counts aggregate partially before the shuffle on the query.
    """
    e = with_errors(entries)
    names = {"ID": "id_errors", "Title": "title_errors", "Authors": "author_errors", "UpdatedAt": "time_errors"}
    return e.groupBy("query").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.size("errors") > 0).alias("invalid"),
        *[F.count_if(F.exists("errors", _field_is(f))).alias(names[f]) for f, _ in CHECKS],
    )


def _field_is(field: str):
    def test(err):
        return err["field"] == F.lit(field)

    return test
