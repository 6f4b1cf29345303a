"""Language identification that allows for texts in several languages.

A text is taken as a mixture: each word comes from one of the known languages, with the
likelihood that the language's letter sequences give it. Expectation-maximisation finds
the languages' shares, and a penalty for each language decides how many a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.words import blocks, column, utf8

SLOTS = 1 << 16
UNDETERMINED = "und"

# Capital ASCII letters become small, all else in ASCII a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 0x20
_FOLD[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


@dataclass
class LanguageModel:
    languages: list[str]
    log_likelihood: np.ndarray  # for each slot of letter sequences and each language


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all sequences of three letters or word edges, and where each text's begin."""
    folded = _FOLD[data]
    latin = np.flatnonzero(data == 0xC3) + 1  # capitals from U+00C0 to U+00DE
    latin = latin[latin < len(data)]
    folded[latin[(data[latin] < 0x9F) & (data[latin] != 0x97)]] |= 0x20
    count = len(offsets) - 1
    padded = np.full(len(data) + 2 * count, 0x20, np.uint8)  # every text has a word edge before and after it
    padded[np.arange(len(data)) + 2 * np.repeat(np.arange(count), np.diff(offsets)) + 1] = folded
    bounds = offsets + 2 * np.arange(count + 1)
    keep = padded != 0x20
    keep[1:] |= padded[:-1] != 0x20
    keep[bounds[:-1]] = True
    text = padded[keep].astype(np.uint32)
    starts = np.concatenate(([0], np.cumsum(keep)))[bounds]
    if len(text) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    whole = np.ones(len(text), bool)  # sequences that end in the text in which they begin
    whole[np.maximum(starts[1:, None] - [1, 2], 0)] = False
    code = (text[:-2] << 16 | text[1:-1] << 8 | text[2:]) * np.uint32(2654435761)
    return (code >> np.uint32(16)).astype(np.int64)[whole[:-2]], np.concatenate(([0], np.cumsum(whole)))[starts]


def fit_languages(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn letter sequences from all rows of ``docs`` (text, lang) that have both.

    The model's size depends on the number of languages alone: ``SLOTS`` counts for each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for block in blocks(batches, "text"):
            grams, starts = _grams(*utf8(block.column("text")))
            names, of = np.unique(block.column("lang").to_pylist(), return_inverse=True)
            each = np.repeat(of, np.diff(starts)) * SLOTS + grams[starts[0] : starts[-1]]
            for name, row in zip(names.tolist(), np.bincount(each, minlength=len(names) * SLOTS).reshape(-1, SLOTS), strict=True):
                counts[name] = counts.get(name, 0) + row
        for name, row in counts.items():
            slots = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(slots), pa.string()), pa.array(slots, pa.int32()), pa.array(row[slots], pa.int64())], ["lang", "slot", "n"]
            )

    labelled = docs.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    total = labelled.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages, of = np.unique(np.array(total["lang"].to_pylist(), dtype=str), return_inverse=True)
    table = np.full((SLOTS, len(languages)), smoothing)
    table[total["slot"].to_numpy(), of] += total["n"].to_numpy()
    return LanguageModel(languages.tolist(), np.log(table / table.sum(axis=0)).astype(np.float32))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of rows; ``starts`` has one more entry than groups, none is empty."""
    return np.add.reduceat(values, starts[:-1], axis=0)


def mixtures(likelihood: np.ndarray, starts: np.ndarray, shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Improve each text's language shares by expectation-maximisation; also their log-likelihood."""
    sizes = np.diff(starts)
    for _ in range(rounds):
        joint = likelihood * np.repeat(shares, sizes, axis=0)
        joint /= joint.sum(axis=1, keepdims=True)
        shares = _sums(joint, starts) / sizes[:, None]
    joint = np.einsum("ij,ij->i", likelihood, np.repeat(shares, sizes, axis=0))
    return shares, _sums(np.log(joint), starts)


def infer(data: np.ndarray, offsets: np.ndarray, model: LanguageModel, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shares of all languages in each text (zero for texts without letters), how sure the main one is, and the fit.

    The fit is the log-likelihood of a text's letter sequences, on average, less what is usual for
    its languages: about 0 for texts in them, far below for texts in none.
    """
    count = len(model.languages)
    shares, sure, fit = np.zeros((len(offsets) - 1, count)), np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
    grams, text_start = _grams(data, offsets)
    texts = np.flatnonzero(np.diff(text_start) > 0)
    if not len(texts) or not count:
        return shares, sure, fit
    # Units of about one word: eight sequences in a row of the same text.
    sizes = np.diff(text_start)[texts]
    units = -(-sizes // 8)
    starts = np.concatenate(([0], np.cumsum(units)))
    at = np.arange(starts[-1]) - np.repeat(starts[:-1], units)
    first = np.repeat(text_start[texts], units) + 8 * at
    logs = model.log_likelihood[grams[: text_start[-1]]]
    by_unit = np.add.reduceat(logs, first, axis=0)
    alone = _sums(by_unit, starts)  # each language by itself
    best = by_unit.max(axis=1, keepdims=True)
    likelihood = np.exp(np.maximum(by_unit - best, -30))
    base = _sums(best[:, 0], starts)
    found, _ = mixtures(likelihood, starts, np.full((len(texts), count), 1 / count), 8)
    order = np.argsort(-found, axis=1)
    score = alone.max(axis=1)
    chosen = np.eye(count)[alone.argmax(axis=1)]
    for size in range(2, count + 1):  # the likeliest sets of two languages and more, where a second one has a part
        open_texts = np.flatnonzero(np.take_along_axis(found, order[:, size - 1 : size], 1)[:, 0] > 0.02)
        if not len(open_texts):
            break
        part = np.zeros((len(open_texts), count))
        np.put_along_axis(part, order[open_texts, :size], np.take_along_axis(found[open_texts], order[open_texts, :size], 1), 1)
        part /= part.sum(axis=1, keepdims=True)
        rows = np.repeat(np.isin(np.arange(len(texts)), open_texts), units)
        own = np.concatenate(([0], np.cumsum(units[open_texts])))
        part, gained = mixtures(likelihood[rows], own, part, 3)
        gained = gained + base[open_texts] - penalty * (size - 1) * np.log(units[open_texts] + 1)
        better = gained > score[open_texts]
        chosen[open_texts[better]], score[open_texts[better]] = part[better], gained[better]
    shares[texts] = chosen
    rivals = np.exp(np.clip((alone - alone.max(axis=1, keepdims=True)) / np.sqrt(sizes)[:, None], -50, 0))
    sure[texts] = 1 / rivals.sum(axis=1)
    fit[texts] = score / sizes - chosen @ (np.exp(model.log_likelihood) * model.log_likelihood).sum(axis=0)
    return shares, sure, fit


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 4.0) -> DataFrame:
    """Languages of every text of ``docs`` (text, any other columns).

    Returns row (struct of the document's columns), lang_pred (the main language), score
    (0 to 1: its share of the text, lowered where other languages explain the text nearly
    as well), fit (about 0 where these languages explain the text as well as any other in
    them, below -5 where they hardly do) and languages (the shares of all that the text has).
    Each text is judged by itself. One that is null or has no letter is ``und`` with score
    and fit 0 and no languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    inputs = docs.select(row, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages, dtype=object)
        for block in blocks(batches, "text"):
            shares, sure, fit = infer(*utf8(column(block, "text")), shared.value, penalty)
            known = block.column("letters").to_numpy(zero_copy_only=False) & (shares.sum(axis=1) > 0)
            main = shares.argmax(axis=1) if len(names) else np.zeros(len(known), int)
            score = np.where(known, shares.max(axis=1, initial=0) * sure, 0.0)
            languages = [
                {names[i]: float(s[i]) for i in np.flatnonzero(s > 0)} if k else {} for s, k in zip(shares, known, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("row"), pa.array([names[m] if k else UNDETERMINED for m, k in zip(main, known, strict=True)], pa.string()),
                    pa.array(score, pa.float64()), pa.array(np.where(known, fit, 0.0), pa.float64()), pa.array(languages, pa.map_(pa.string(), pa.float64())),
                ],
                ["row", "lang_pred", "score", "fit", "languages"],
            )

    schema = inputs.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("fit"), F.create_map(F.lit(""), F.lit(0.0)).alias("languages")).schema
    return inputs.mapInArrow(predict, schema)


def fold_of(key: Column, folds: int) -> Column:
    """A steady division of rows into folds by their key."""
    return F.crc32(key.cast("string")) % folds
