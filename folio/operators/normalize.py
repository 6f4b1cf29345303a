"""Map decoded feed entries to paper rows in one projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.links import classify_links
from folio.functions.text import clean_names, clean_text, extract_id, strip_ws

# Columns of a raw entry that normalization turns into paper columns.
ENTRY_COLUMNS = ["id", "title", "summary", "updated", "author", "category", "link", "comment", "doi", "journal_ref"]


def normalize_entries(entries: DataFrame, keep=("batch_id", "position")) -> DataFrame:
    """Paper rows from raw entries; one row per entry, repeats kept.

    Title, abstract and comments are cleaned; DOI and journal reference only stripped;
    the id is taken from the feed URL and never trimmed; author names and category
    terms are stripped with blanks dropped; links are typed. NULL text becomes '',
    NULL lists become [] and a missing update time stays NULL. ``keep`` lists the
    bookkeeping columns (batch, fetch, position) carried through unchanged.
    """
    carried = [c for c in keep if c in entries.columns]
    return entries.select(
        *carried,
        F.coalesce(extract_id(F.col("id")), F.lit("")).alias("id"),
        clean_text(F.col("title")).alias("title"),
        clean_text(F.col("summary")).alias("abstract"),
        clean_names(F.col("author"), "name").alias("authors"),
        clean_names(F.col("category"), "_term").alias("categories"),
        F.col("updated").cast("timestamp").alias("updated_at"),
        clean_text(F.col("comment")).alias("comments"),
        F.coalesce(strip_ws(F.col("doi")), F.lit("")).alias("doi"),
        F.coalesce(strip_ws(F.col("journal_ref")), F.lit("")).alias("journal_ref"),
        classify_links(F.col("link")).alias("links"),
    )


def unscored(papers: DataFrame) -> DataFrame:
    """Attach an empty score (0 and []) to normalized papers, as a raw store does."""
    return papers.withColumns(
        {"score": F.lit(0).cast("int"), "score_details": F.array().cast("array<string>")}
    )


def classify_entry_links(entries: DataFrame) -> DataFrame:
    """Every usable link of the raw entries with its kind, position in the list kept."""
    from folio.functions.links import link_type

    exploded = entries.select(
        "batch_id", "position", F.posexplode(F.col("link")).alias("ordinal", "l")
    )
    return exploded.where(F.col("l._href").isNotNull() & (F.col("l._href") != "")).select(
        "batch_id",
        "position",
        F.col("ordinal").cast("int").alias("ordinal"),
        F.col("l._href").alias("url"),
        link_type(F.col("l._href"), F.col("l._rel"), F.col("l._type")).alias("type"),
        F.coalesce(F.col("l._title"), F.lit("")).alias("title"),
    )
