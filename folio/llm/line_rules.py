"""Quality rules on repetition: inside a text, and of whole lines across the documents of a host.

Everything here is a Spark expression or a join; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.stored import stored

SPACE = r"[ \t\n\x0B\f\r]"
SYMBOLS = r"[#*$%&|<>]"


def text_profile(docs: DataFrame, host: str) -> DataFrame:
    """Counts that describe each text of ``docs`` (text, ``host``, any other columns).

    Returns row (struct of the document's columns but for text), host, text_hash, n_words,
    word_chars, n_symbols, n_dup_lines (lines with a word that repeat an earlier one),
    n_repeat_words (words in sequences of three that occur twice or more in the text) and
    lines (hash and word characters of each line with a word, after lower-casing and with
    single spaces). A null text has no words and no lines.
    """
    others = [docs[c] for c in docs.columns if c != "text"]
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    split = docs.select(
        F.struct(*others).alias("row"), F.coalesce(docs[host].cast("string"), F.lit("")).alias("host"), F.xxhash64(text).alias("text_hash"),
        F.array_remove(F.split(text, f"{SPACE}+"), "").alias("words"),
        (F.size(F.split(text, SYMBOLS, -1)) - 1).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^ \t\x0B\f\r]")).alias("lines"),
    )
    counted = split.select(
        "row", "host", "text_hash", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("lines", _line).alias("lines"),
        F.transform("words", lambda x: F.xxhash64(x)).alias("hashes"),
    )
    # A long for each window of three words: its hash, and in the lowest bits its place. Sorted, equal windows are neighbours.
    bits = counted.withColumn("bits", F.ceil(F.log2(F.size("hashes") + F.lit(2))).cast("int"))
    keyed = bits.withColumn("windows", F.expr("""
        sort_array(transform(slice(hashes, 1, greatest(size(hashes) - 2, 0)),
            (x, i) -> shiftleft(xxhash64(x, get(hashes, i + 1), get(hashes, i + 2)), bits) | i))"""))
    places = keyed.withColumn("places", F.expr("""
        sort_array(transform(filter(windows, (x, i) ->
                coalesce(shiftrightunsigned(x ^ get(windows, i - 1), bits) = 0, false)
                or coalesce(shiftrightunsigned(x ^ get(windows, i + 1), bits) = 0, false)),
            x -> x & (shiftleft(1L, bits) - 1)))"""))
    repeated = F.expr("aggregate(transform(places, (x, i) -> least(3L, coalesce(get(places, i + 1) - x, 3L))), 0L, (a, x) -> a + x)")
    return places.select(
        "row", "host", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"), "lines"
    )


def _line(line: Column) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(line), f"{SPACE}+", " "))
    return F.struct(F.xxhash64(plain).alias("hash"), F.length(plain).alias("chars"))


def judge_lines(profiles: DataFrame, max_documents: int = 20, min_left: float = 0.3, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Verdicts on documents given by ``text_profile``.

    A line goes if more than ``max_documents`` different texts of the same host have it;
    whole copies of a text count once, as they are a matter for deduplication. Returns
    the profile with base_failed (fewer than ``min_words`` words, or more than
    ``max_repeated`` of them in repeated sequences), removed (hashes of the document's
    lines that go) and kept: false if base_failed or if less than ``min_left`` of the text
    would remain.
    """
    numbered = profiles.withColumn("document", F.monotonically_increasing_id())
    numbered = stored(numbered, "text-profiles")
    hashes = F.array_distinct(F.transform("lines", lambda x: x["hash"]))
    texts = numbered.select("host", "text_hash", F.explode(hashes).alias("hash")).distinct()
    common = texts.groupBy("host", "hash").agg(F.count("*").alias("n")).where(F.col("n") > max_documents).select("host", "hash")
    lines = numbered.select("document", "host", F.explode("lines").alias("line")).select("document", "host", "line.hash", "line.chars")
    gone = lines.join(common, ["host", "hash"]).groupBy("document").agg(F.sum("chars").alias("gone"), F.collect_set("hash").alias("removed"))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda a, x: a + x["chars"])
    judged = numbered.join(gone, "document", "left")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed).withColumn("removed", F.coalesce("removed", F.array().cast("array<long>")))
    return judged.withColumn("kept", ~failed & (total - F.coalesce("gone", F.lit(0)) >= min_left * total)).drop("document", "gone", "text_hash")


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines whose hashes are in ``removed`` (as ``judge_lines`` gives them)."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda x: ~F.array_contains(removed, _line(x)["hash"])), "\n")
