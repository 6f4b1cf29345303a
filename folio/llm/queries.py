"""Ready-to-run jobs of this package over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import decontamination, interpolated_lm, jaccard_join, language_mixture, line_rules, personal_data, phrase_mining, quality_classifier, sequence_packing, site_style, url_filter
from folio.llm.stored import stored
from folio.sources.tables import table_path


#: Which sites the crawl takes: the longest rule that fits decides.
URL_RULES = (
    ("com/", url_filter.ALLOW),
    ("example.com/en/", url_filter.BLOCK),
    ("www.example.com/en/", url_filter.ALLOW),
    ("net/es/", url_filter.BLOCK),
    ("net/fr/", url_filter.BLOCK),
)
#: From this chance of being good on, a document counts as good.
GOOD_SCORE = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return sequence_packing.pack_documents(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat ten words in a row of a benchmark item, or a whole shorter item."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, folder, "benchmark"))
    return decontamination.contamination_report(found, F.col("row.doc_id").alias("doc_id"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document; a fifth of the documents is kept from learning."""
    docs = _table(spark, folder, "documents")
    held_out = language_mixture.fold_of(F.col("doc_id"), 5) == 0
    model = language_mixture.fit_languages(docs.where(~held_out))
    found = language_mixture.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", "languages")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl keeps, by the site rules and by what accepted URLs look like."""
    judged = url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a quarter of the documents is kept from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    measured = stored(quality_classifier.document_statistics(docs).select(F.col("row.doc_id").alias("doc_id"), "features"), "text-statistics")
    held_out = language_mixture.fold_of(F.col("doc_id"), 4) == 2
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit_quality(measured.where(~held_out).join(labels, "doc_id"))
    rows = measured.select(F.struct("doc_id", held_out.alias("held_out")).alias("row"), "features")
    scored = quality_classifier.quality_scores(rows, model).select("row.doc_id", "row.held_out", "score")
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def line_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat themselves, are too short, or are mostly lines that their source repeats."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    judged = line_rules.judge_lines(line_rules.text_profile(docs, "source"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("row.doc_id", *counts, "base_failed", "kept")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nine tenths of their three-word sequences in common."""
    return jaccard_join.link_documents(_table(spark, folder, "documents"), percent=90, width=3)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is by a word model; a seventh of the documents is kept from learning."""
    docs = _table(spark, folder, "documents")
    held_out = language_mixture.fold_of(F.col("doc_id"), 7) == 2
    scored = interpolated_lm.score_texts(docs.select("doc_id", "text", (~held_out).alias("training")))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without what the site puts around it."""
    found = site_style.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where all of it stands."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.size(personal_data.of_kinds("spans", kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.FORMS]
    fixed = personal_data.spans_text(personal_data.of_kinds("spans", *personal_data.FORMS))
    return found.select("row.doc_id", *counts, F.sha2(fixed, 256).alias("base_sha256"), personal_data.spans_text(F.col("spans")).alias("spans"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest set phrases of each language in the documents."""
    return phrase_mining.set_phrases(phrase_mining.frequent_phrases(_table(spark, folder, "documents")))
