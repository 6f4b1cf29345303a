"""From raw documents to packed training sequences, in stages.

Each stage reads the documents that the one before it kept. ``run`` applies all of them
to the table ``documents`` of a folder, storing what each stage returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import decontamination, jaccard_join, language_mixture, quality_classifier, sequence_packing
from folio.llm.stored import stored
from folio.sources.tables import table_path

#: Texts that the known languages explain worse than this count as in none.
MIN_LANGUAGE_FIT = -5.0
MIN_QUALITY_SCORE = 0.7


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those in no known language.

    Texts in several known languages stay; repeated rows are all judged alike.
    """
    found = language_mixture.identify_languages(docs, language_mixture.fit_languages(docs))
    return found.where((F.col("lang_pred") != language_mixture.UNDETERMINED) & (F.col("fit") >= MIN_LANGUAGE_FIT)).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike those that the table ``labels`` marks as good; repeated rows are all judged alike."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    measured = quality_classifier.document_statistics(docs)
    known = stored(measured.select("row.doc_id", "features"), "text-statistics").join(labels, "doc_id")
    return quality_classifier.quality_scores(measured, quality_classifier.fit_quality(known)).where(F.col("score") >= MIN_QUALITY_SCORE).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of rows with four fifths of their five-word sequences in common, keep one with the smallest id.

    Rows are told apart by a key of their own, as ids can be null or repeated.
    """
    rows = stored(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("key")), "keyed-documents")
    groups = jaccard_join.link_documents(rows.select(F.col("key").alias("doc_id"), "row.text"), percent=80, width=5)
    placed = groups.select(F.col("doc_id").alias("key"), "component_id").join(rows.select("key", "row.doc_id"), "key")
    first = placed.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first"))
    copies = rows.select("key").join(first.select("first.key"), "key", "left_anti")
    return rows.join(copies, "key", "left_anti").select("row.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the table ``benchmark`` out of the texts."""
    return decontamination.remove_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of 1024 tokens."""
    return sequence_packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns what the last one gives."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
