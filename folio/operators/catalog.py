"""Read queries over the stored paper table: lookup, paging, statistics and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.config import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE
from folio.functions.timefmt import rfc3339_utc
from folio.schema import PUBLIC_COLUMNS


def page_size(limit) -> int:
    """Requested page size, replaced by the default when outside 1..100."""
    if limit is None or not (1 <= int(limit) <= MAX_PAGE_SIZE):
        return DEFAULT_PAGE_SIZE
    return int(limit)


def public_view(papers: DataFrame) -> DataFrame:
    """The six public columns of a paper; score, links and bookkeeping are never exposed."""
    return papers.select(*PUBLIC_COLUMNS)


def lookup_papers(papers: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Public view of the stored papers whose id equals one of the requested ids exactly."""
    wanted = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull())
    return public_view(papers.join(wanted, "id", "left_semi"))


def get_paper(papers: DataFrame, paper_id: str) -> DataFrame:
    """Public view of one paper; empty when absent. The equality reaches the Parquet scan."""
    return public_view(papers.where(F.col("id") == F.lit(paper_id)))


def list_papers(papers: DataFrame, limit=DEFAULT_PAGE_SIZE, offset: int = 0) -> DataFrame:
    """One page of the public view, newest update first, ties by id; rank is the place in the whole order.

    Planned as a top-k (TakeOrderedAndProject with an offset): each task keeps only
    offset+limit rows, so no full sort of the table happens.
    """
    if offset is None:
        offset = 0
    if offset < 0:
        raise ValueError("offset must be >= 0")
    n = page_size(limit)
    page = public_view(papers).orderBy(F.desc("updated_at"), F.asc("id")).offset(int(offset)).limit(n)
    w = Window.orderBy(F.desc("updated_at"), F.asc("id"))
    return page.select((F.row_number().over(w) + F.lit(int(offset))).cast("bigint").alias("rank"), *PUBLIC_COLUMNS)


def list_papers_after(papers: DataFrame, updated_at, paper_id: str, limit=DEFAULT_PAGE_SIZE) -> DataFrame:
    """The page that follows the row (updated_at, paper_id) in newest-first order (keyset paging).

    Unlike an offset, the position is a filter that reaches the scan, so deep pages cost
    the same as the first one: each task keeps only ``limit`` rows.
    """
    n = page_size(limit)
    after = (F.col("updated_at") < F.lit(updated_at)) | (
        (F.col("updated_at") == F.lit(updated_at)) & (F.col("id") > F.lit(paper_id))
    )
    return public_view(papers.where(after)).orderBy(F.desc("updated_at"), F.asc("id")).limit(n)


def corpus_stats(papers: DataFrame) -> DataFrame:
    """Row count and latest paper update time (NULL for an empty table)."""
    return papers.agg(F.count(F.lit(1)).alias("total_papers"), F.max("updated_at").alias("last_sync"))


def _escape_html_chars(js):
    # Characters a browser could misread in embedded JSON are written as \\u escapes.
    for ch, esc in (("&", "\\\\u0026"), ("<", "\\\\u003c"), (">", "\\\\u003e"),
                    ("\u2028", "\\\\u2028"), ("\u2029", "\\\\u2029")):
        js = F.regexp_replace(js, ch, esc)
    return js


def export_public_json(papers: DataFrame) -> DataFrame:
    """One JSON object per paper with keys id, title, abstract, authors, categories, updated_at.

    Lists are arrays ([] when empty); updated_at is RFC 3339 in UTC ending in Z;
    <, >, &, U+2028 and U+2029 are escaped so the text can be embedded safely.
    """
    obj = F.struct(
        F.coalesce(F.col("id"), F.lit("")).alias("id"),
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(F.col("abstract"), F.lit("")).alias("abstract"),
        F.coalesce(F.col("authors"), F.array().cast("array<string>")).alias("authors"),
        F.coalesce(F.col("categories"), F.array().cast("array<string>")).alias("categories"),
        rfc3339_utc(F.col("updated_at")).alias("updated_at"),
    )
    js = F.to_json(obj, {"ignoreNullFields": "false"})
    return papers.select("id", _escape_html_chars(js).alias("json"))


def write_json_lines(exported: DataFrame, folder: str) -> None:
    """Write the ``json`` column as JSON lines into a new folder."""
    exported.select("json").write.mode("errorifexists").text(folder)
