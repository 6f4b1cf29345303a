"""Licences of files: from their own notices, else from the licence file of the nearest directory.

Notices are compared with known ones by the cosine of their weighted words. All steps are
joins and aggregations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.license_templates import CUES, NOTICES
from folio.llm.stored import stored

#: Names of files that put a directory under a licence.
LICENSE_FILE = r"(?i)^(un)?(licen[sc]e|copying|notice)(-\w+(\.\d+)*)*(\.(txt|md|rst|html|lesser))?$"
#: A line that belongs to the comment at the head of a source file; so do lines without letters or digits.
COMMENT_LINE = r"^\s*(#|//|/?\*|--|;|%|!|'|\.\.|dnl\b|REM\b)|^[^\p{L}\p{N}]*$"
#: Where a text falls into paragraphs, whatever comment marks stand on the lines between.
PARAGRAPH = r"\n[^\p{L}\p{N}\n]*+\n"
#: Where a paragraph falls into sentences, over the ends of lines.
SENTENCE = r"(?<=[\p{L}\p{N})\"'][.!?])[^\p{L}\p{N}]++(?=\p{Lu})"
IDENTIFIER = r"SPDX-License-Identifier:[ \t]*+(\(*[\w.+-]+\)*(?:[ \t]++(?:AND|OR|WITH)[ \t]++\(*[\w.+-]+\)*)*)"


def _terms(text: Column) -> Column:
    """Words and pairs of words, each as often as it occurs; comment marks are in none."""
    words = F.filter(F.split(F.lower(text), r"[^a-z0-9.]+|\.(?![0-9])"), lambda x: x != "")
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda x: x.isNotNull()))


def _templates(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The known notices (template, license), and each of their terms with its weight and its share of every notice."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(name).alias("license"), F.lit(text).alias("notice")) for i, (name, text) in enumerate(NOTICES)]
    known = spark.range(1).select(F.inline(F.array(*rows)))
    counts = known.select("template", F.explode(_terms(F.col("notice"))).alias("term")).groupBy("template", "term").agg(F.count("*").alias("tf"))
    idf = counts.groupBy("term").agg((1 + F.log((1 + len(NOTICES)) / (1 + F.count("*")))).alias("idf"))
    weighted = counts.join(F.broadcast(idf), "term").withColumn("w", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    shares = weighted.join(F.broadcast(norms), "template").groupBy("term").agg(
        F.first("idf").alias("idf"), F.collect_list(F.struct("template", (F.col("w") / F.col("norm")).alias("share"))).alias("uses"))
    return known.drop("notice"), shares


def compare_notices(notices: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """The licence that each distinct notice comes nearest to: key, license, similarity.

    ``notices`` has the notice and its key, the same for equal notices. A term weighs less the
    more of the known notices have it, and most if none has, so that a result depends on no other
    notice. Notices whose best cosine is below ``min_similarity`` are left out; of equal ones
    the first by name counts.
    """
    known, shares = _templates(notices.sparkSession)
    # Spread by key once; all that follows is grouped by key and stays in place.
    texts = notices.groupBy("key").agg(F.min("notice").alias("notice"))
    own = texts.select("key", F.explode(_terms(F.col("notice"))).alias("term")).groupBy("key", "term").agg(F.count("*").alias("tf"))
    own = own.join(F.broadcast(shares), "term", "left").withColumn("w", F.col("tf") * F.coalesce("idf", F.lit(1 + math.log(1 + len(NOTICES)))))
    itself = F.array(F.struct(F.lit(-1).alias("template"), F.col("w").alias("share")))
    products = own.select("key", "w", F.explode(F.concat(itself, F.coalesce("uses", F.array().cast("array<struct<template: int, share: double>>")))).alias("use"))
    products = products.groupBy("key", "use.template").agg(F.sum(F.col("w") * F.col("use.share")).alias("product"))
    named = products.join(F.broadcast(known), "template", "left")
    best = named.groupBy("key").agg(
        F.sqrt(F.max(F.when(F.col("template") < 0, F.col("product")))).alias("norm"),
        F.min(F.when(F.col("template") >= 0, F.struct((-F.round("product", 9)).alias("far"), "license"))).alias("best"))
    return best.select("key", "best.license", F.round(-F.col("best.far") / F.col("norm"), 6).alias("similarity")).where(F.col("similarity") >= min_similarity)


def _notices(text: Column, is_license: Column) -> Column:
    """Parts of a text that may state its licence, with their order of trust.

    First comes the whole text of a licence file, or the comment at the head of any other; then
    single sentences that speak of licences, joined over line ends; then such lines.
    """
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda x: ~x.rlike(COMMENT_LINE)), True)
    head = F.when(F.ltrim(text).startswith("/*"), F.substring_index(text, "*/", 1)).when(F.ltrim(text).startswith("<!--"), F.substring_index(text, "-->", 1))
    head = F.coalesce(head, F.array_join(F.when(code > 0, F.slice(lines, F.lit(1), (code - 1).cast("int"))).otherwise(lines), "\n"))
    sentences = F.flatten(F.transform(F.split(text, PARAGRAPH), lambda x: F.split(x, SENTENCE)))
    parts = (F.array(F.when(is_license, text).otherwise(head)), sentences, lines)
    kept = F.concat(*[F.transform(x, lambda x, i: F.struct(F.lit(order).alias("part"), i.alias("place"), F.trim(x).alias("notice"))) for order, x in enumerate(parts)])
    return F.filter(kept, lambda x: x["notice"].rlike(CUES))


def scan_licenses(files: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """The licence of every row of ``files`` (path, text, any other columns).

    A licence identifier in a text (``SPDX-License-Identifier:``) is taken as it stands. Else
    the comment at the head of a file, or the whole of a licence file, decides if it is like a
    known notice; then the sentence most like one does, and then the line, the first of equal ones.
    Files without any take the licence of the nearest directory at or above their own that has
    a licence file. A file's directories are the parts of ``path`` before each ``/``, and the
    top directory, whose name is empty. Of several licence files in a directory the first
    licence by name counts. Null paths have no directory, null and empty texts no notice;
    repeated rows are judged alike.

    Returns row (struct of the file's columns but for text), license (null if none),
    license_from (``identifier``, ``notice``, the directory, or null) and similarity (null but for notices).
    """
    others = [files[c] for c in files.columns if c != "text"]
    path, text = files["path"].cast("string"), F.coalesce(files["text"].cast("string"), F.lit(""))
    is_license = F.coalesce(F.regexp_extract(path, r"(?s)([^/]*)$", 1).rlike(LICENSE_FILE), F.lit(False))
    notices = F.transform(F.when(text.rlike(CUES), _notices(text, is_license)), lambda x: F.struct(x["part"], x["place"], F.xxhash64(x["notice"]).alias("key"), x["notice"]))
    units = stored(files.select(
        F.struct(*others).alias("row"), F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1).alias("directory"), is_license.alias("is_license"),
        F.nullif(F.regexp_extract(text, IDENTIFIER, 1), F.lit("")).alias("identifier"), notices.alias("notices"), F.monotonically_increasing_id().alias("file"),
    ), "licence-notices")
    open_units = units.where("identifier is null")
    found = compare_notices(open_units.select(F.inline("notices")).select("key", "notice"), min_similarity)
    stated = open_units.select("file", F.inline("notices")).drop("notice").join(found, "key")
    stated = stated.groupBy("file").agg(F.min(F.struct("part", (-F.col("similarity")).alias("far"), "place", "license", "similarity")).alias("own"))
    named = units.drop("notices").join(stated, "file", "left").withColumn("license", F.coalesce("identifier", "own.license"))
    roots = named.where("is_license and license is not null").groupBy(F.col("directory").alias("above")).agg(F.min("license").alias("inherited"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    climbs = units.where("directory is not null").select("directory").distinct().select("directory", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), above))).alias("above"))
    nearest = climbs.join(roots, "above").groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("up"))
    out = named.join(nearest, "directory", "left")
    source = F.when(F.col("identifier").isNotNull(), "identifier").when(F.col("own").isNotNull(), "notice").otherwise(F.col("up.above"))
    return out.select("row", F.coalesce("license", "up.inherited").alias("license"), source.alias("license_from"), "own.similarity")
