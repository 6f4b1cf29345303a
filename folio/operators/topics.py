"""Topic matching: query tables, saved presets and keyword phrases against stored papers.

A paper matches a topic query when every white-space separated term occurs, ignoring
case, in its title, abstract, comments, journal reference, or one of its authors or
categories (terms may hit different fields). Matches are found through the n-gram
index of ``folio.operators.textmatch``; scores are computed once per paper and joined
to the matches, never once per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.config import DEFAULT_TOPIC_LIMIT, as_of_literal
from folio.functions.text import WHITE_SPACE, fold_case, strip_ws
from folio.operators.quality import with_quality
from folio.operators.textmatch import FIELD_END, candidate_pairs, newest_first, trigram_index


def topic_text(papers: DataFrame) -> Column:
    """Folded searchable text of a paper, its fields kept apart so that nothing matches across two of them."""
    return fold_case(
        F.concat_ws(
            FIELD_END,
            F.coalesce(F.col("title"), F.lit("")),
            F.coalesce(F.col("abstract"), F.lit("")),
            F.coalesce(F.col("comments"), F.lit("")),
            F.coalesce(F.col("journal_ref"), F.lit("")),
            F.array_join(F.coalesce(F.col("authors"), F.array().cast("array<string>")), FIELD_END),
            F.array_join(F.coalesce(F.col("categories"), F.array().cast("array<string>")), FIELD_END),
        )
    )


def query_terms(query: Column) -> Column:
    """Distinct folded terms of a query split on Unicode white space; [] for NULL or blank."""
    parts = F.split(strip_ws(F.coalesce(query, F.lit(""))), f"[{WHITE_SPACE}]+")
    folded = F.transform(F.filter(parts, lambda t: t != F.lit("")), lambda t: fold_case(t))
    return F.array_distinct(folded)


def match_topics(papers: DataFrame, requests: DataFrame, req_key: str, terms: str, key: str = "id",
                 carry=(), index: DataFrame | None = None, scan: bool = False) -> DataFrame:
    """(req_key, key, *carry) for every paper containing all of the request's terms.

    ``carry`` names paper columns to return with each match. Matches are found through the
    trigram index and then read back by ``key``. With ``scan``, every
    request is tested on every paper instead, in one pass: for short lists that people
    keep, such as saved presets. Both ways give the same rows.
    """
    carry = [c for c in carry if c != key]
    docs = papers.select(key, *carry, topic_text(papers).alias("_text"))
    reqs = requests.select(req_key, terms)
    every_term = F.forall(F.col(terms), lambda t: F.col("_text").contains(t))
    if scan:
        return docs.join(reqs, every_term).select(req_key, key, *carry)
    cands = candidate_pairs(docs.select(key, "_text"), key, "_text", reqs, req_key, terms, index)
    return cands.join(docs.hint("merge"), key).join(reqs, req_key).where(every_term).select(req_key, key, *carry)


def topic_index(papers: DataFrame) -> DataFrame:
    """Trigram index of the papers' searchable text, to build once and reuse across query batches."""
    return trigram_index(papers.select("id", topic_text(papers).alias("_text")), "id", "_text")


def newest_matches(papers: DataFrame, requests: DataFrame, req_key: str, index: DataFrame | None = None) -> DataFrame:
    """(req_key, rank, id) of the newest papers that hold all ``_terms``, up to ``_limit``; ties by id, NULL times last.

    Requests for the same terms, in any order, are answered once, up to the greatest of their limits.
    """
    asked = requests.withColumn("_asked", F.array_join(F.array_sort("_terms"), " ")).where(F.size("_terms") > 0)
    distinct = asked.groupBy("_asked").agg(F.first("_terms").alias("_terms"), F.max("_limit").alias("_most"))
    found = newest_first(papers, distinct, "_asked", lambda part, waiting: match_topics(
        part, waiting, "_asked", "_terms", carry=["updated_at"], index=index))
    answers = asked.select(req_key, "_asked", "_limit").join(found, "_asked")
    return answers.where(F.col("rank") <= F.col("_limit")).select(req_key, F.col("rank").cast("int").alias("rank"), "id")


def topic_search(papers: DataFrame, queries: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """For each query row, up to its limit of matching papers, newest first, ties by id.

    The limit is max_results when positive, else 10, with no upper cap. ``index`` is an
    optional prebuilt ``topic_index`` of the same papers.
    """
    reqs = queries.select(
        "query_id",
        query_terms(F.col("query")).alias("_terms"),
        F.when(F.col("max_results") > 0, F.col("max_results")).otherwise(F.lit(DEFAULT_TOPIC_LIMIT)).alias("_limit"),
    )
    return newest_matches(papers, reqs, "query_id", index)


def _age_ok(updated_at: Column, max_age_days: Column, as_of) -> Column:
    cutoff = as_of_literal(as_of) - F.make_interval(days=max_age_days)
    return (max_age_days <= 0) | F.coalesce(updated_at > cutoff, F.lit(False))


def preset_matches(papers: DataFrame, presets: DataFrame, as_of=None, key: str = "id", scan: bool = True) -> DataFrame:
    """All (preset, paper) query matches with the paper's score and the preset's limits checked.

    Columns: name, the paper ``key``, score, score_details, recent (age limit met) and
    kept (all limits met). ``key`` identifies a row when ids may repeat (a stream of entries).
    """
    reqs = presets.select("name", query_terms(F.col("query")).alias("_terms"), "min_score", "max_age_days").where(
        F.size("_terms") > 0
    )
    cols = [key] if key == "id" else [key, "id"]
    scored = with_quality(papers.select(*cols, *[c for c in papers.columns if c not in cols]))
    carry = ["updated_at", "gate_passed", "score", "score_details"]
    matches = match_topics(scored, reqs, "name", "_terms", key=key, carry=carry, scan=scan)
    j = matches.join(reqs.select("name", "min_score", "max_age_days"), "name")
    recent = _age_ok(F.col("updated_at"), F.col("max_age_days"), as_of)
    kept = recent & F.col("gate_passed") & (F.col("score") >= F.col("min_score"))
    return j.select("name", key, "score", "score_details", recent.alias("recent"), kept.alias("kept"))


def curate_presets(papers: DataFrame, presets: DataFrame, as_of=None) -> DataFrame:
    """Run every preset in one pass: kept papers per preset with score and reasons."""
    m = preset_matches(papers, presets, as_of)
    return m.where("kept").select("name", "id", "score", "score_details")


def preset_match_counts(papers: DataFrame, presets: DataFrame, as_of=None) -> DataFrame:
    """Per preset: query matches, how many are recent enough, and how many are kept."""
    m = preset_matches(papers, presets, as_of)
    counts = m.groupBy("name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if("recent").alias("recent"),
        F.count_if("kept").alias("passed"),
    )
    return presets.select("name").join(counts, "name", "left").select(
        "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("matches", "recent", "passed")],
    )


def preset_keyword_matches(papers: DataFrame, presets: DataFrame, as_of=None, scan: bool = True) -> DataFrame:
    """Papers matching any keyword phrase of a preset, with the preset's limits; phrases listed in order."""
    phrases = presets.select("name", "min_score", "max_age_days", F.posexplode("keywords").alias("_i", "_phrase"))
    phrases = phrases.where(F.col("_phrase").isNotNull() & (F.col("_phrase") != "")).select(
        F.concat_ws("\u0001", "name", F.col("_i").cast("string")).alias("_pk"),
        "name", "min_score", "max_age_days", "_i", "_phrase",
        F.array(fold_case(F.col("_phrase"))).alias("_frag"),
    )
    scored = with_quality(papers).select("id", "updated_at", "gate_passed", "score", topic_text(papers).alias("_text"))
    occurs = F.col("_text").contains(F.col("_frag")[0])
    if scan:
        pairs = scored.join(phrases, occurs)
    else:
        slim = scored.select("id", "_text")
        cands = candidate_pairs(slim, "id", "_text", phrases.select("_pk", "_frag"), "_pk", "_frag")
        pairs = cands.join(scored, "id").join(phrases, "_pk").where(occurs)
    kept = (
        _age_ok(F.col("updated_at"), F.col("max_age_days"), as_of)
        & F.col("gate_passed")
        & (F.col("score") >= F.col("min_score"))
    )
    hits = pairs.where(kept).select("name", "id", "score", "_i", "_phrase")
    grouped = hits.groupBy("name", "id", "score").agg(F.array_sort(F.collect_list(F.struct("_i", "_phrase"))).alias("_h"))
    return grouped.select(
        "name", "id", F.array_distinct(F.transform("_h", lambda h: h["_phrase"])).alias("matched"), "score"
    )
