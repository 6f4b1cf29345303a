"""Substring matching of many requests against many documents, without a cross join.

Matching a table of requests (topic queries, search patterns, preset phrases) against
the paper table by substring would naively test every pair. Instead every request is
reduced to literal fragments, and each fragment to its character n-grams (up to three
characters). A document can only match when it contains every gram of every fragment,
so the join goes through an n-gram index:

1. explode the distinct grams of each document, keeping only grams some request
   uses (a semi join against a small, bounded gram set);
2. count documents per gram, and give each request its rarest gram;
3. equi-join requests to documents on that gram: these are the candidates;
4. verify the exact predicate on the candidates only.

Every step is a built-in join or aggregation: skewed grams are split by adaptive
skew-join handling, and the candidate set shrinks to the rarest gram's documents.
Documents and their grams are always joined by merging: their files can be so small that
Spark would broadcast them, and many times that size once read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import scratch_path

GRAM = 3

#: Where the slices of the papers end that requests are matched with, as shares counted from the newest paper.
SLICE_ENDS = (0.02, 0.15)

# Number of salt buckets used to spread one request's matches before its top-k.
TOPK_SALT = 32

# Stands between the fields of a document's text: no request holds it, so none matches across fields.
FIELD_END = "\u0000"


def _grams(text: Column, k: int) -> Column:
    # Overlapping k-character windows in one regex pass (a zero-width lookahead per position);
    # the character between fields never belongs to a gram.
    return F.regexp_extract_all(text, F.lit(f"(?=([^\\x00]{{{k}}}))"), 1)


def fragment_grams(fragment: Column) -> Column:
    """The grams of one folded fragment: its trigrams, or the fragment itself when shorter."""
    return F.when(F.length(fragment) >= GRAM, F.array_distinct(_grams(fragment, GRAM))).otherwise(
        F.array(fragment)
    )


def trigram_index(docs: DataFrame, doc_key: str, doc_text: str, sizes=(GRAM,)) -> DataFrame:
    """(gram, doc_key) for every distinct gram, of the given numbers of characters, of every document's folded text."""
    grams = [F.array_distinct(_grams(F.col(doc_text), size)) for size in sizes]
    return docs.select(F.explode(F.concat(*grams)).alias("gram"), doc_key)


def write_trigram_index(index: DataFrame, path: str, partitions: int) -> str:
    """Write an index sorted by gram, so lookups of a few grams skip most row groups.

    Build it once per corpus version and pass it to the matching functions for every
    batch of requests, instead of exploding the corpus text on each call.
    """
    index.repartitionByRange(partitions, "gram").sortWithinPartitions("gram").write.mode(
        "errorifexists"
    ).parquet(path)
    return path


def candidate_pairs(docs: DataFrame, doc_key: str, doc_text: str, requests: DataFrame, req_key: str,
                    fragments: str, index: DataFrame | None = None) -> DataFrame:
    """(req_key, doc_key) pairs whose document contains the request's rarest gram.

    ``docs`` has a folded text column; ``requests`` has an array of folded fragments.
    A document can only match when it contains every gram of every fragment, so the
    pairs are a superset of the matches; callers verify the exact predicate. Requests
    without fragments get no candidates; callers that need "match everything"
    semantics handle those separately.

    Documents are indexed by trigrams only, on the fly or from a prebuilt ``index``
    (see ``trigram_index``). Fragments of one or two characters are looked up only for
    requests that have no longer one; for those, documents are indexed by grams of that size too.
    """
    longest = F.array_max(F.transform(fragments, F.length))
    telling = F.filter(fragments, lambda fragment: F.length(fragment) >= F.least(longest, F.lit(GRAM)))
    req_grams = (
        requests.select(req_key, F.explode(telling).alias("_frag"))
        .where(F.length("_frag") > 0)
        .select(req_key, F.explode(fragment_grams(F.col("_frag"))).alias("gram"))
        .distinct()
    )
    needed = req_grams.select("gram").distinct()
    sizes = [r.size for r in needed.select(F.length("gram").alias("size")).distinct().collect()]  # up to GRAM
    if index is None:
        source = trigram_index(docs, doc_key, doc_text, sizes or [GRAM])
    else:
        source, short = index.select("gram", doc_key), [size for size in sizes if size < GRAM]
        if short:
            source = source.unionByName(trigram_index(docs, doc_key, doc_text, short))
    doc_grams = source.join(needed, "gram", "left_semi")
    # Gram counts aggregate partially before their shuffle. A request with a gram that no document has matches none.
    freq = doc_grams.groupBy("gram").agg(F.count(F.lit(1)).alias("_df"))
    choice = (
        req_grams.join(freq, "gram", "left")
        .select(req_key, F.struct(F.coalesce(F.col("_df"), F.lit(0)).alias("df"), F.col("gram").alias("g")).alias("_c"))
        .groupBy(req_key)
        .agg(F.min("_c").alias("_c"))
        .where(F.col("_c.df") > 0)
        .select(req_key, F.col("_c.g").alias("gram"))
    )
    # Stored, the chosen grams (one per request) have a known size, and Spark drops all others before the shuffle.
    path = scratch_path(docs.sparkSession, "chosen-grams")
    choice.write.parquet(path)
    choice = docs.sparkSession.read.parquet(path)
    chosen = source.join(choice.select("gram"), "gram", "left_semi")
    return chosen.hint("merge").join(choice, "gram").select(req_key, doc_key)


def top_per_request(matches: DataFrame, req_key: str, limit: str, order: list[Column], salt_key: str) -> DataFrame:
    """Rank each request's matches by ``order`` and keep its first ``limit`` rows, with ``rank``.

    Two-level top-k: rows are first ranked within (request, salt) buckets and cut to the
    limit, so a request matching a large share of the table is spread over many tasks
    before the final per-request ranking.
    """
    salted = matches.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(TOPK_SALT)))
    w1 = Window.partitionBy(req_key, "_salt").orderBy(*order)
    pre = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= F.col(limit))
    w2 = Window.partitionBy(req_key).orderBy(*order)
    ranked = pre.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= F.col(limit))
    return ranked.drop("_salt", "_r1")


def _slices(papers: DataFrame) -> list[DataFrame]:
    """The papers by time, newest first, in parts of growing size; papers without a time come last."""
    at = F.unix_micros("updated_at")
    found = papers.agg(F.percentile_approx(at, [1 - share for share in SLICE_ENDS]).alias("edges")).first().edges
    edges = sorted(set(found or []), reverse=True)
    newest = [papers.where(at >= edge) if above is None else papers.where((at >= edge) & (at < above))
              for above, edge in zip([None, *edges], edges, strict=False)]
    return [*newest, papers.where((at < edges[-1]) | at.isNull()) if edges else papers]


def newest_first(papers: DataFrame, requests: DataFrame, key: str, match: Callable[[DataFrame, DataFrame], DataFrame],
                 carry=()) -> DataFrame:
    """(key, rank, id, *carry) of the newest papers that match each request, up to its ``_most``; ties by id, NULL times last.

    ``match`` takes some of the papers and some of the requests, and returns key, id, updated_at and the
    ``carry`` columns of every match. Papers are searched in slices from the newest back, and a
    request is left out of the older slices once its limit is full, so common terms meet few
    papers. Each slice's answers are stored before the next one starts.
    """
    spark, out = papers.sparkSession, scratch_path(papers.sparkSession, "newest-matches")
    waiting = requests.withColumn("_before", F.lit(0).cast("long"))
    for number, part in enumerate(_slices(papers)):
        waiting.write.parquet(f"{out}/waiting/{number}")
        waiting = spark.read.parquet(f"{out}/waiting/{number}")
        if number and waiting.isEmpty():
            break
        limited = match(part, waiting).join(waiting.select(key, "_before", (F.col("_most") - F.col("_before")).alias("_left")), key)
        ranked = top_per_request(limited, key, "_left", [F.desc("updated_at"), F.asc("id")], "id")
        ranked.select(key, (F.col("_before") + F.col("rank")).alias("rank"), "id", *carry).write.parquet(f"{out}/found/slice={number}")
        new = spark.read.parquet(f"{out}/found/slice={number}").groupBy(key).agg(F.count(F.lit(1)).alias("_new"))
        counted = waiting.join(new, key, "left").withColumn("_before", F.col("_before") + F.coalesce("_new", F.lit(0)))
        waiting = counted.drop("_new").where(F.col("_before") < F.col("_most"))
    return spark.read.parquet(f"{out}/found").select(key, "rank", "id", *carry)
