"""Decoding saved Atom responses into raw entry rows.

A response is decoded with Spark's native XML parser (``from_xml``) against a fixed
schema, so no schema is inferred and no Python runs per row. Elements match by local
name (namespace prefixes ignored) and white space is kept, as the normalizer expects.

A response is all or nothing: a failed request, a malformed document or one bad
time value sets the whole response aside, mirroring a decoder that rejects the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Decoding schema of one response: times stay text until validated.
FEED_DECODE_SCHEMA = (
    "entry ARRAY<STRUCT<id: STRING, title: STRING, summary: STRING, published: STRING, "
    "updated: STRING, author: ARRAY<STRUCT<name: STRING>>, category: ARRAY<STRUCT<_term: STRING>>, "
    "link: ARRAY<STRUCT<_href: STRING, _rel: STRING, _type: STRING, _title: STRING>>, "
    "comment: STRING, doi: STRING, journal_ref: STRING>>, _corrupt_record STRING"
)
XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# Text of every published or updated element, wherever it sits in the document.
TIME_ELEMENT = r"<(?:[A-Za-z_][\w.\-]*:)?(?:published|updated)(?:\s[^>]*?)?(?:/>|>([^<]*)<)"
# RFC 3339 date-time with seconds and a zone; fractions and offsets allowed.
RFC3339 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])$"
RFC3339_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

ENTRY_FIELDS = ["id", "title", "summary", "published", "updated", "author", "category", "link",
                "comment", "doi", "journal_ref"]

# Reasons a response is set aside, in the order they are checked.
REJECT_REASONS = ["http_status", "no_body", "malformed", "bad_time"]


def parse_rfc3339(text: Column) -> Column:
    """Instant of an RFC 3339 date-time; NULL when the text is not one (bare or impossible dates).

    An offset is taken off the time itself, since a format reads none beyond 18 hours.
    """
    held = F.regexp_replace(text, r"(\.[0-9]{9})[0-9]+", "$1")  # more digits than a format can name
    local = F.try_to_timestamp(F.concat(held.substr(F.lit(1), F.length(held) - 6), F.lit("Z")), F.lit(RFC3339_FORMAT))
    hours, minutes = held.substr(F.length(held) - 4, F.lit(2)).cast("int"), F.right(held, F.lit(2)).cast("int")
    offset = F.make_dt_interval(hours=hours, mins=minutes)
    shifted = F.when(held.substr(F.length(held) - 5, F.lit(1)) == "+", local - offset).otherwise(local + offset)
    plain = F.try_to_timestamp(text, F.lit(RFC3339_FORMAT))
    with_zone = F.when(text.endswith("Z"), F.when(F.length(text) <= 30, plain).otherwise(F.try_to_timestamp(held, F.lit(RFC3339_FORMAT))))
    return F.when(text.rlike(RFC3339), with_zone.otherwise(shifted))


def _markup(body: Column) -> Column:
    """A document's elements and text: without comments and instructions, CDATA as plain text."""
    bare = F.regexp_replace(body, r"(?s)<!--.*?-->|<\?.*?\?>", "")
    plain = F.regexp_replace(F.regexp_replace(bare, r"<!\[CDATA\[([^<\]]*)\]\]>", "$1"), r"(?s)<!\[CDATA\[.*?\]\]>", "")
    has_any = body.contains("<!--") | body.contains("<![CDATA[") | (F.locate("<?", body, 2) > 0)
    return F.when(has_any, plain).otherwise(body)


def _one_root(markup: Column) -> Column:
    """Whether the document is one element, with nothing but white space after its end.

    Elements inside may have the root's name, so where several such end, all are followed from the first on.
    """
    root = F.regexp_extract(markup, r"<([A-Za-z_][\w.:\-]*)", 1)
    last = F.substring_index(markup, "</", -1)  # what follows the last end tag's opening
    tag = F.concat(F.lit("<(/?"), root, F.lit(r"""(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*+)>"""))

    def follow(depth: Column, found: Column) -> Column:  # -1 after the root's end, -2 when another one begins
        inner = F.when(found.startswith("/"), F.when(depth == 1, -1).otherwise(depth - 1))
        inner = inner.when(found.endswith("/"), F.when(depth == 0, -1).otherwise(depth)).otherwise(depth + 1)
        return F.when(depth < 0, -2).otherwise(inner)

    whole = F.aggregate(F.regexp_extract_all(markup, tag, F.lit(1)), F.lit(0), follow) == -1
    first_end = F.instr(markup, F.concat(F.lit("</"), root))
    only_end = first_end == F.length(markup) - F.length(last) - 1
    alone = markup.rlike(r"(?s)^\s*(<\?[^>]*\?>\s*)?(<![^>]*>\s*)?<[^>]*/>\s*$")
    return F.when(first_end == 0, alone).otherwise((F.regexp_replace(last, r"\s+", "") == F.concat(root, F.lit(">"))) & (only_end | whole))


def _times_valid(markup: Column) -> Column:
    texts = F.regexp_extract_all(markup, F.lit(TIME_ELEMENT), 1)
    return F.forall(texts, lambda t: parse_rfc3339(t).isNotNull())


def _computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later filters and projections read but never compute again.

    They pass through a generator with one row, which the optimizer does not look into.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def decode_bodies(df: DataFrame, body: str = "body", status: str | None = "http_status") -> DataFrame:
    """Replace ``body`` by ``_doc`` (the decoded feed) and ``reject_reason`` (NULL when accepted)."""
    b = F.col(body)
    reason = F.when(F.lit(False), F.lit(None).cast("string"))
    if status is not None:
        reason = reason.when(F.coalesce(F.col(status) != 200, F.lit(True)), F.lit("http_status"))
    reason = (
        reason.when(F.col("_markup").isNull(), F.lit("no_body"))
        .when(F.col("_doc._corrupt_record").isNotNull() | ~_one_root(F.col("_markup")), F.lit("malformed"))
        .when(~_times_valid(F.col("_markup")), F.lit("bad_time"))
    )
    parsed = _computed_once(df, _doc=F.from_xml(b, FEED_DECODE_SCHEMA, XML_OPTIONS), _markup=_markup(b)).drop(body)
    return _computed_once(parsed, reject_reason=reason).drop("_markup")


def _entry_columns(e: str = "e") -> list[Column]:
    cols = []
    for f in ENTRY_FIELDS:
        c = F.col(f"{e}.{f}")
        if f in ("published", "updated"):
            c = parse_rfc3339(c)
        elif f in ("author", "category", "link"):
            c = F.coalesce(c, F.array())
        cols.append(c.alias(f))
    return cols


def decoded_rows(fetches: DataFrame, limit: Column | None = None, carry=()) -> DataFrame:
    """Every response decoded once: a row for each entry, or one row with a NULL position where there is none.

    ``limit``, an expression over the response columns, keeps only each response's
    first entries; the list is cut before it is exploded, so no join is needed.
    ``carry`` names response columns (such as ``query``) copied onto every row. Rows of a
    rejected response have its ``reject_reason``.
    """
    d = decode_bodies(fetches)
    entries = F.when(F.col("reject_reason").isNull(), F.col("_doc.entry"))
    entries = entries if limit is None else F.slice(entries, 1, F.greatest(limit, F.lit(0)))
    rows = d.select("fetch_id", *carry, "reject_reason", F.posexplode_outer(entries).alias("position", "e"))
    return rows.select("fetch_id", *carry, "reject_reason", F.col("position").cast("int").alias("position"), *_entry_columns())


def parse_feed_payloads(fetches: DataFrame, limit: Column | None = None, carry=(), keep_empty: bool = False) -> DataFrame:
    """One raw entry row per entry element of each accepted response, with its 0-based position.

    See ``decoded_rows`` for ``limit`` and ``carry``. With ``keep_empty``, an accepted response
    without entries gives one row whose position is NULL.
    """
    kept = F.col("reject_reason").isNull() if keep_empty else F.col("position").isNotNull()
    return decoded_rows(fetches, limit, carry).where(kept).drop("reject_reason")


def rejected_feeds(fetches: DataFrame) -> DataFrame:
    """Responses that yield no entries, with the first failing check as reason."""
    d = decode_bodies(fetches.select("fetch_id", "query", "fetched_at", "http_status", "body"))
    return d.where(F.col("reject_reason").isNotNull()).select(
        "fetch_id", "query", "fetched_at", F.col("reject_reason").alias("reason")
    )


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of Atom files, one response per file, into raw entry rows.

    The fetch id is the number that ends the file's name, as in ``12.xml`` or ``feed-12.xml``.
    Each file is read whole and decoded with the fixed entry schema. Any malformed
    file or bad time value fails the whole read with an error instead of returning
    partial rows.
    """
    files = (
        spark.read.text(folder, wholetext=True)
        .select(
            F.regexp_extract("_metadata.file_name", r"([0-9]+)\.[^.]*$", 1).cast("bigint").alias("fetch_id"),
            F.col("value").alias("body"),
            F.col("_metadata.file_path").alias("file_path"),
        )
    )
    d = decode_bodies(files, status=None)
    checked = d.where(
        F.when(
            F.col("reject_reason").isNotNull(),
            F.raise_error(F.concat(F.lit("unreadable feed file ("), F.col("reject_reason"),
                                   F.lit("): "), F.col("file_path"))),
        ).otherwise(F.lit(True))
    )
    rows = checked.select("fetch_id", F.explode("_doc.entry").alias("e"))
    return rows.select("fetch_id", *_entry_columns())


def write_feed_files(responses: DataFrame, folder: str) -> None:
    """Write each response body unchanged as ``<fetch_id>.xml`` in ``folder``, from the tasks that hold it.

    A task that runs again writes the same files with the same content.
    """
    def write(batches):
        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(folder)
        fs.create_dir(root)
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_output_stream(f"{root}/{row['fetch_id']}.xml") as out:
                    out.write(row["body"].encode())
            yield batch.select(["fetch_id"])

    responses.select("fetch_id", "body").mapInArrow(write, "fetch_id bigint").write.format("noop").mode("overwrite").save()
