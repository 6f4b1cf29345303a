"""Fixed schemas of the records the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

LINK = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

RAW_LINK = T.StructType(
    [
        T.StructField("_href", T.StringType()),
        T.StructField("_rel", T.StringType()),
        T.StructField("_type", T.StringType()),
        T.StructField("_title", T.StringType()),
    ]
)

# One decoded <entry> element, as the Atom reader sees it.
RAW_ENTRY_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("published", T.TimestampType()),
    T.StructField("updated", T.TimestampType()),
    T.StructField("author", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("category", T.ArrayType(T.StructType([T.StructField("_term", T.StringType())]))),
    T.StructField("link", T.ArrayType(RAW_LINK)),
    T.StructField("comment", T.StringType()),
    T.StructField("doi", T.StringType()),
    T.StructField("journal_ref", T.StringType()),
]
RAW_ENTRY = T.StructType(RAW_ENTRY_FIELDS)

# Paper columns in their stored order (without created_at).
PAPER_COLUMNS = [
    "id",
    "title",
    "abstract",
    "authors",
    "categories",
    "updated_at",
    "comments",
    "doi",
    "journal_ref",
    "links",
    "score",
    "score_details",
]

PAPER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("authors", T.ArrayType(T.StringType())),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("comments", T.StringType()),
        T.StructField("doi", T.StringType()),
        T.StructField("journal_ref", T.StringType()),
        T.StructField("links", T.ArrayType(LINK)),
        T.StructField("score", T.IntegerType()),
        T.StructField("score_details", T.ArrayType(T.StringType())),
    ]
)

STORED_PAPER = T.StructType(PAPER.fields + [T.StructField("created_at", T.TimestampType())])
STORED_COLUMNS = PAPER_COLUMNS + ["created_at"]

# The public view of a paper: what lookups, pages and exports return.
PUBLIC_COLUMNS = ["id", "title", "abstract", "authors", "categories", "updated_at"]

SYNC_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("papers_fetched", T.IntegerType()),
        T.StructField("papers_new", T.IntegerType()),
        T.StructField("papers_updated", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)
SYNC_LOG_COLUMNS = [f.name for f in SYNC_LOG.fields]

# Columns added to the paper table after its first release, with their defaults.
LATER_COLUMNS = ["comments", "doi", "journal_ref", "links", "score", "score_details"]
