"""Turning free-text reader questions into short keyword search queries.

The default extractor needs no language model: it keeps the first six distinct
tokens (runs of Unicode letters and digits in the lower-cased text) that are longer
than one character and not stop words. It does not translate: other languages keep
their words. ``ask_model`` puts the questions to a caller's own model instead.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.text import fold_case, strip_ws

# English question words and fillers dropped from questions.
STOP_WORDS = [
    "a", "an", "and", "any", "are", "as", "at", "be", "by", "can", "do", "does", "for", "from", "has", "have",
    "how", "in", "is", "it", "of", "on", "or", "that", "the", "these", "this", "to", "use", "what", "when",
    "where", "which", "who", "why", "with", "about", "there", "recent", "latest", "new", "paper", "papers", "work",
]
MAX_KEYWORDS = 6

TOKEN = r"[\p{L}\p{Nd}]+"


def keywords_of(text: Column) -> Column:
    """First six distinct non-stop-word tokens of a text, in order of first occurrence."""
    tokens = F.regexp_extract_all(fold_case(text), F.lit(TOKEN), 0)
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    kept = F.filter(tokens, lambda t: (F.length(t) > 1) & ~F.array_contains(stop, t))
    return F.slice(F.array_distinct(kept), 1, MAX_KEYWORDS)


def question_keywords(questions: DataFrame) -> DataFrame:
    """Per question: its keywords and the search query they form ('' when none)."""
    k = questions.select("question_id", keywords_of(F.col("text")).alias("keywords"))
    return k.select("question_id", "keywords", F.array_join("keywords", " ").alias("query"))


def ask_model(questions: DataFrame, model: Callable[[str], str | None], out_dir: str, texts_per_step: int = 10_000) -> DataFrame:
    """Search queries for reader questions from any model: a function from one text to its answer.

    Each distinct text is asked once, as it is stored, in tasks on the executors. Answers are
    kept below ``out_dir`` after every ``texts_per_step`` texts, so a run that was stopped, or a
    later one with the same folder, asks only the texts that have no answer yet. An error,
    or no answer at all, fails that text alone, and the next run asks it again. A text may be
    asked twice when the task that asked it is lost before its answers are stored.

    Returns question_id, query (the answer without outer white space; NULL when the model
    failed) and failed. A NULL text is not asked and counts as failed.
    """
    spark = questions.sparkSession
    answers, shape = os.path.join(out_dir, "answers"), "text string, answer string"
    spark.createDataFrame([], shape).write.mode("append").parquet(answers)
    known = spark.read.schema(shape).parquet(answers).dropDuplicates(["text"])
    waiting = questions.select("text").where(F.col("text").isNotNull()).distinct().join(known, "text", "left_anti")
    steps = 1 + waiting.count() // texts_per_step
    dealt = os.path.join(out_dir, f"waiting-{uuid.uuid4().hex}")
    waiting.withColumn("step", F.pmod(F.xxhash64("text"), F.lit(steps))).write.partitionBy("step").parquet(dealt)

    def ask(batches):
        for batch in batches:
            found = []
            for text in batch["text"]:
                try:
                    found.append(model(text))
                except Exception:  # whatever a model raises, the other questions go on
                    found.append(None)
            yield batch.assign(answer=found)[["text", "answer"]].dropna()

    for step in range(steps):
        part = spark.read.schema("text string, step long").parquet(dealt).where(F.col("step") == step).select("text")
        part.repartition(spark.sparkContext.defaultParallelism).mapInPandas(ask, shape).write.mode("append").parquet(answers)
    known = spark.read.schema(shape).parquet(answers).dropDuplicates(["text"])
    answered = questions.select("question_id", "text").join(known, "text", "left")
    return answered.select("question_id", strip_ws(F.col("answer")).alias("query"), F.col("answer").isNull().alias("failed"))
