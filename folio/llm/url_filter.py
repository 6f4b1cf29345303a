"""Judging URLs: by rules where one fits, else by what accepted and rejected URLs look like."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.words import blocks, column, mix, utf8

ALLOW, BLOCK = "allow", "block"
#: Contexts of up to so many characters; each length has ``SLOTS`` counts in either class.
ORDER, SLOTS = 5, 1 << 16


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(F.coalesce(url, F.lit("")), shape, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(F.coalesce(url, F.lit("")), shape, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` (``host/path``, verdict) that fits, and its verdict; null if none does.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):  # the longest is tested last and so wins
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def without_rule(url: Column, host: Column, rule: Column) -> Column:
    """``url`` without the end of its host and the start of its path by which ``rule`` fits.

    If none does, the last part of the host goes, as that is what the shortest rules name.
    """
    name = F.coalesce(F.substring_index(rule, "/", 1), F.substring_index(host, ".", -1))
    start = F.when(rule.isNull(), 0).otherwise(F.length(rule) - F.length(name))
    after = F.locate("://", url) + 3 + F.length(host)
    rest = F.concat(F.substring(url, F.lit(1), after - 1 - F.length(name)), F.lit("/"), F.substring(url, after + F.greatest(start, F.lit(1)), F.length(url)))
    return F.when(host == "", url).otherwise(rest)


@dataclass
class UrlModel:
    after: np.ndarray  # [class, context length, slot]: a context and the character after it
    contexts: np.ndarray  # the same for contexts alone
    threshold: float = 0.0


def _slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each character with its context, and of the context, for context lengths 0 to ORDER."""
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    context = np.zeros(len(data), np.uint64)
    after, contexts = [], []
    for length in range(ORDER + 1):
        if length:
            back = np.zeros(len(data), np.uint64)
            back[length:] = data[:-length]
            back[place < length] = 256  # before the start
            context = mix(context * np.uint64(257) + back + np.uint64(1))
        contexts.append((context >> np.uint64(48)).astype(np.int64))
        after.append((mix(context * np.uint64(257) + data + np.uint64(7)) >> np.uint64(48)).astype(np.int64))
    return np.array(after), np.array(contexts)


def _difference(data: np.ndarray, offsets: np.ndarray, model: UrlModel) -> np.ndarray:
    """Mean log-likelihood of each URL's characters under accepted less that under rejected URLs."""
    after, contexts = _slots(data, offsets)
    logs = []
    for side in range(2):
        p = np.full(len(data), 1 / 256)
        for length in range(ORDER + 1):  # each context length corrects what the shorter one says
            p = (model.after[side, length][after[length]] + 4 * p) / (model.contexts[side, length][contexts[length]] + 4)
        logs.append(np.log(np.minimum(p, 1)))
    total = np.concatenate(([0], np.cumsum(logs[0] - logs[1])))[offsets]
    return np.diff(total) / np.maximum(np.diff(offsets), 1)


def fit_urls(labelled: DataFrame, min_gain: float = 0.1) -> UrlModel:
    """Learn from all rows of ``labelled`` (url, verdict).

    Four fifths of the URLs give the counts, the rest the threshold that tells them apart
    with the fewest errors, both classes counting alike. The threshold lets everything pass
    without examples of both classes, and where it would block hardly more of the rejected
    URLs than of the accepted ones (a share larger by less than ``min_gain``): then their
    looks say nothing.
    """
    held_out = F.crc32("url") % 5 == 0
    examples = labelled.select("url", (F.col("verdict") == BLOCK).cast("int").alias("side")).where("url is not null and side is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * 2 * (ORDER + 1) * SLOTS, np.int64)
        for block in blocks(batches, "url", 500_000):
            data, offsets = utf8(block.column("url"))
            side = np.repeat(block.column("side").to_numpy(), np.diff(offsets))
            for kind, slots in enumerate(_slots(data, offsets)):
                for length in range(ORDER + 1):
                    place = ((kind * 2 + side) * (ORDER + 1) + length) * SLOTS + slots[length]
                    total += np.bincount(place, minlength=len(total))
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(total[filled], pa.int64())], ["slot", "n"])

    sums = examples.where(~held_out).mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * 2 * (ORDER + 1) * SLOTS, np.float32)
    counts[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    model = UrlModel(*counts.reshape(2, 2, ORDER + 1, SLOTS))
    bins = (
        url_scores(examples.where(held_out), model).groupBy("row.side", F.round("score", 2).alias("score")).count().toPandas().sort_values("score")
    )
    sizes = [max(1, bins.loc[bins.side == side, "count"].sum()) for side in (0, 1)]
    if bins.side.nunique() < 2:
        model.threshold = -np.inf
        return model
    change = np.where(bins.side == 1, bins["count"] / sizes[1], -bins["count"] / sizes[0])
    gains = np.cumsum(change)
    model.threshold = float(bins.score.to_numpy()[gains.argmax()]) + 0.005 if gains.max() >= min_gain else -np.inf
    return model


def url_scores(urls: DataFrame, model: UrlModel) -> DataFrame:
    """row (struct of all columns) and score: above the model's threshold where ``url`` looks accepted."""
    shared = urls.sparkSession.sparkContext.broadcast(model)
    inputs = urls.select(F.struct(*[urls[c] for c in urls.columns]).alias("row"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "url", 500_000):
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(_difference(*utf8(column(block, "url")), shared.value))], ["row", "score"])

    return inputs.mapInArrow(score, inputs.select("row", F.lit(0.0).alias("score")).schema)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """A verdict for every row of ``pages`` (url, any other columns).

    URLs that a rule decides keep its verdict and serve as examples for the rest, which
    are judged by the difference of two character models. These do not see the parts by
    which rules fit (see ``without_rule``): they say what the rules are, not what such URLs hold. A URL that is null, or has no
    ``://``, has an empty host and path, fits no rule and passes if its text does.

    Returns row (struct of the page's columns), host, path, rule, verdict and score.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("page"), F.col("url").cast("string").alias("url"), host.alias("host"), path.alias("path"))
    rule, says = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.select("page", "url", "host", "path", rule.alias("rule"), says.alias("verdict"))
    looks = ruled.withColumn("url", without_rule(F.col("url"), F.col("host"), F.col("rule")))
    model = fit_urls(looks.select("url", "verdict").where("verdict is not null"))
    scored = url_scores(looks, model)
    verdict = F.coalesce("row.verdict", F.when(F.col("score") > model.threshold, ALLOW).otherwise(BLOCK))
    return scored.select(F.col("row.page").alias("row"), "row.host", "row.path", "row.rule", verdict.alias("verdict"), "score")
