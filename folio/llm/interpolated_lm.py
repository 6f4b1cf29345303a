"""Scoring texts with an interpolated word model that the corpus itself gives.

The chance of a word mixes its frequency after the word before it, its frequency overall
and an equal chance for all words. The weights depend on how often the word before
occurs, and are learned by expectation-maximisation on documents kept from the counts.

Counts are exact and grow with the corpus, so no task holds them all. Documents are stored
in shards. Each shard sends its distinct words and pairs of words, sorted and cut by
ranges of their hashes, to the tasks that add up those ranges, and gets the totals back
in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.packed import cut_ranges, pack, pack_sorted, unpack, unpack_sorted
from folio.llm.stored import stored
from folio.llm.words import blocks, mix, utf8, words

#: The hash that stands for the end of a text, which is also what comes before its first word.
END = np.uint64(0x5EED0FE4D0F7E875)
#: Text in a shard, at most but for single longer documents.
SHARD_BYTES = 4_000_000
#: Distinct words and pairs that one task adds up, about.
RANGE_KEYS = 500_000
#: One training document in so many is kept from the counts to learn the weights.
TUNE_FOLDS = 16
#: Steps for each doubling when ratios of chances are counted for the weights.
STEPS = 4

SHARD = "shard long, tune boolean, doc_id array<long>, training array<boolean>, ends array<int>, vocabulary binary, tokens binary"


@dataclass
class Shard:
    """Tokens of some documents, each closed by END, as indices into their sorted distinct hashes."""

    number: int
    tune: bool
    ends: np.ndarray
    training: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Shard:
        return cls(row["shard"], row["tune"], np.array(row["ends"]), np.array(row["training"], bool), unpack_sorted(row["vocabulary"]), unpack(row["tokens"], np.uint32).astype(np.int64))

    def before(self) -> np.ndarray:
        """The token before each token."""
        out = np.empty_like(self.tokens)
        out[1:] = self.tokens[:-1]
        out[0] = np.searchsorted(self.vocabulary, END)
        return out

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct hashes of each token and the one before it, and each token's place there.

        Pairs are many and keep 48 bits of their hash: of a hundred million pairs, some thirty
        share a count with another.
        """
        hashes = self.vocabulary
        both = mix(hashes[self.before()] * np.uint64(0x9E3779B97F4A7C15) + hashes[self.tokens])
        return np.unique(both & ~np.uint64(0xFFFF), return_inverse=True)

    def counted(self) -> np.ndarray:
        """Whether each token is in a training document."""
        return np.repeat(self.training, np.diff(self.ends, prepend=0))


def _shards(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for block in blocks(batches, "text", SHARD_BYTES):
            for tune in (False, True):
                part = block.filter(pa.compute.equal(block.column("tune"), tune))
                if not part.num_rows:
                    continue
                found = words(*utf8(part.column("text")))
                ends = found.first[1:] + np.arange(1, part.num_rows + 1)
                hashes = np.full(ends[-1], END, np.uint64)
                inner = np.ones(len(hashes), bool)
                inner[ends - 1] = False
                hashes[inner] = found.hashes
                vocabulary, tokens = np.unique(hashes, return_inverse=True)
                yield pa.RecordBatch.from_pylist([{
                    "shard": number, "tune": tune, "doc_id": part.column("doc_id").to_pylist(), "training": part.column("training").to_pylist(),
                    "ends": ends.tolist(), "vocabulary": pack_sorted(vocabulary), "tokens": pack(tokens.astype(np.uint32)),
                }], pa.schema([
                    ("shard", pa.int64()), ("tune", pa.bool_()), ("doc_id", pa.list_(pa.int64())), ("training", pa.list_(pa.bool_())),
                    ("ends", pa.list_(pa.int32())), ("vocabulary", pa.binary()), ("tokens", pa.binary()),
                ]))
                number += 1

    return docs.mapInArrow(cut, SHARD)


def _totals(shards: DataFrame, ranges: int) -> DataFrame:
    """How often each shard's words (size 1) and pairs (size 2) occur in all training documents.

    Rows (shard, size, range, everywhere, fitted, distinct): counts in the order of the
    shard's sorted hashes, with and without the documents kept for the weights. distinct
    is the number of training words in a range, given once.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):  # one at a time: a shard takes megabytes
                shard = Shard.of(batch.slice(at, 1).to_pylist()[0])
                rows, counted = [], shard.counted()
                for size, (keys, place) in ((1, (shard.vocabulary, shard.tokens)), (2, shard.pairs())):
                    counts = np.bincount(place[counted], minlength=len(keys)).astype(np.uint32)
                    for part, start, end in cut_ranges(keys, ranges):
                        rows.append((shard.number, shard.tune, size, part, pack_sorted(keys[start:end]), pack(counts[start:end])))
                kinds = (pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["shard", "tune", "size", "range", "keys", "counts"])

    def add(group: pa.Table) -> pa.Table:
        keys = [unpack_sorted(x) for x in group["keys"].to_pylist()]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        counts = np.concatenate([unpack(x, np.uint32) for x in group["counts"].to_pylist()])
        fit = counts * np.repeat(~group["tune"].to_numpy(), [len(k) for k in keys])
        known, place = np.unique(np.concatenate(keys), return_inverse=True)
        everywhere, fitted = (np.bincount(place, weights=w, minlength=len(known)).astype(np.uint32) for w in (counts, fit))
        distinct = np.zeros(len(keys), np.int64)
        distinct[0] = np.count_nonzero(everywhere)
        return pa.table({
            "shard": group["shard"], "size": group["size"], "range": group["range"],
            "everywhere": pa.array([pack(x) for x in np.split(everywhere[place], ends)], pa.binary()),
            "fitted": pa.array([pack(x) for x in np.split(fitted[place], ends)], pa.binary()), "distinct": pa.array(distinct),
        })

    sent = shards.mapInArrow(send, "shard long, tune boolean, size int, range int, keys binary, counts binary")
    return sent.groupBy("size", "range").applyInArrow(add, "shard long, size int, range int, everywhere binary, fitted binary, distinct long")


def _counts(totals: pa.Table, column: str) -> list[np.ndarray]:
    """A shard's totals for words and for pairs, put together from all ranges."""
    totals = totals.sort_by([("size", "ascending"), ("range", "ascending")])
    sizes = totals["size"].to_numpy()
    parts = [unpack(x, np.uint32).astype(float) for x in totals[column].to_pylist()]
    return [np.concatenate([p for p, s in zip(parts, sizes, strict=True) if s == size]) for size in (1, 2)]


def _level(context: np.ndarray) -> np.ndarray:
    """Contexts that occur about equally often share their weights: one level for each doubling."""
    return np.log2(context + 1).astype(np.int64)


def _tune(shards: DataFrame, totals: DataFrame, tokens: int, distinct: int) -> np.ndarray:
    """Weights (pair, word, any) for each level of contexts."""

    def events(one: pa.Table, all_counts: pa.Table) -> pa.Table:
        if not one.num_rows:
            return pa.table({k: pa.array([], pa.int64()) for k in ("level", "pair", "word", "n")})
        shard = Shard.of(one.to_pylist()[0])
        single, pairs = _counts(all_counts, "fitted")
        context = single[shard.before()]
        use = shard.counted()
        with np.errstate(divide="ignore", invalid="ignore"):
            ratios = [pairs[shard.pairs()[1]] / context * (distinct + 1), single[shard.tokens] / tokens * (distinct + 1)]
            bins = [np.where(r > 0, np.round(np.log2(np.maximum(r, 1e-30)) * STEPS), -999).astype(np.int64)[use] for r in ratios]
        found, n = np.unique(np.stack([_level(context)[use], *bins]), axis=1, return_counts=True)
        return pa.table({"level": found[0], "pair": found[1], "word": found[2], "n": n})

    kept = shards.where("tune")
    both = kept.groupBy("shard").cogroup(totals.join(kept.select("shard"), "shard", "left_semi").groupBy("shard"))
    seen = both.applyInArrow(events, "level long, pair long, word long, n long").groupBy("level", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
    weights = np.tile([0.3, 0.5, 0.2], (64, 1))
    for level, rows in seen.groupby("level"):
        chances = np.stack([np.where(rows[c] > -999, 2.0 ** (rows[c] / STEPS), 0) for c in ("pair", "word")] + [np.ones(len(rows))])
        mixture = np.array([0.3, 0.5, 0.2])
        for _ in range(100):
            parts = chances * mixture[:, None]
            mixture = (parts / parts.sum(axis=0) * rows["n"].to_numpy()).sum(axis=1)
            mixture = (mixture + 1e-3) / (mixture + 1e-3).sum()
        weights[int(level)] = mixture
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, training) by a model of those in training.

    Words are separated by ASCII white space, A-Z count as small letters, and each text
    ends with a token of its own; a null text has that token alone. A null in training
    counts as false. Without any training text all words have the same chance.

    Returns doc_id, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (log10 chance by single words, each count raised by one) and score (log10
    chance by the interpolated model).
    """
    tune = F.col("training") & (F.pmod(F.xxhash64("doc_id"), F.lit(TUNE_FOLDS)) == 0)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"), F.coalesce("training", F.lit(False)).alias("training"))
    shards = stored(_shards(rows.withColumn("tune", F.coalesce(tune, F.lit(False)))), "text-shards")

    def size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = np.diff(np.array(row["ends"]), prepend=0)
                yield pa.RecordBatch.from_pydict({"tune": [row["tune"]], "tokens": [int(n.sum())], "training": [int(n[np.array(row["training"], bool)].sum())]})

    sizes = shards.select("tune", "ends", "training").mapInArrow(size, "tune boolean, tokens long, training long")
    all_tokens, tokens, fitted = (x or 0 for x in sizes.agg(F.sum("tokens"), F.sum("training"), F.sum(F.when(~F.col("tune"), F.col("training")))).first())
    totals = stored(_totals(shards, 1 + all_tokens // RANGE_KEYS), "word-totals")
    distinct = totals.where("size = 1").agg(F.sum("distinct")).first()[0] or 0
    weights = _tune(shards, totals, max(fitted, 1), distinct)

    def score(one: pa.Table, all_counts: pa.Table) -> pa.Table:
        shard = Shard.of(one.to_pylist()[0])
        single, pairs = _counts(all_counts, "everywhere")
        count, context = single[shard.tokens], single[shard.before()]
        weight = weights[_level(context)]
        chance = weight[:, 0] * pairs[shard.pairs()[1]] / np.maximum(context, 1) + weight[:, 1] * count / max(tokens, 1) + weight[:, 2] / (distinct + 1)
        starts = np.concatenate(([0], shard.ends[:-1]))
        return pa.table({
            "doc_id": one["doc_id"].combine_chunks().flatten(), "n_tokens": pa.array(shard.ends - starts, pa.int64()),
            "n_known": pa.array(np.add.reduceat((count > 0).astype(np.int64), starts)), "train_tokens": pa.array(np.full(len(starts), tokens, np.int64)),
            "base_score": np.add.reduceat(np.log10((count + 1) / (tokens + distinct + 1)), starts), "score": np.add.reduceat(np.log10(chance), starts),
        })

    shape = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return shards.groupBy("shard").cogroup(totals.groupBy("shard")).applyInArrow(score, shape)
