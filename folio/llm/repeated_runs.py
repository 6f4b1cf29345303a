"""Stretches of a text that repeat themselves word by word, such as loops that a generator fell into.

A run is a stretch of words with a smallest period, at least twice as long as that period.
Runs are found by block convolution. Texts are cut into blocks of 3, 6, 12 and more words;
the sums of squared differences between a block and every place in the window after it come
from one exact number-theoretic transform, and a sum of zero gives a distance at which the
block returns. Each distance is then extended to both sides as far as the words repeat.

A run whose period is at least twice a block's size, less one, holds a whole block together with
its repetition, so no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import blocks, column, mix, utf8, words

#: 15 * 2**27 + 1: products fit in 64 bits and transforms may have up to 2**27 places.
PRIME = 2013265921
_ROOT = 31  # a primitive root of PRIME
_FIRST_BLOCK = 3
#: Numbers that one transform holds at a time.
_CHUNK = 1 << 20

RUNS = "array<struct<start: long, length: long, period: long>>"


def _mod(x: np.ndarray) -> np.ndarray:
    return x - x // np.uint64(PRIME) * np.uint64(PRIME)


@lru_cache(maxsize=64)
def _twiddles(half: int, inverse: bool) -> np.ndarray:
    root = pow(_ROOT, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    out = np.ones(1, np.uint64)
    while len(out) < half:
        out = np.concatenate((out, _mod(out * np.uint64(pow(root, len(out), PRIME)))))
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; the results come in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        parts = rows.reshape(count, -1, 2, half)
        low, high = parts[:, :, 0], parts[:, :, 1]
        rows = np.stack((_mod(low + high), _mod((low + np.uint64(PRIME) - high) * _twiddles(half, False))), axis=2)
        half //= 2
    return rows.reshape(count, size)


def inverse(rows: np.ndarray) -> np.ndarray:
    """What ``transform`` was given."""
    count, size = rows.shape
    half = 1
    while half < size:
        parts = rows.reshape(count, -1, 2, half)
        low, high = parts[:, :, 0], _mod(parts[:, :, 1] * _twiddles(half, True))
        rows = np.stack((_mod(low + high), _mod(low + np.uint64(PRIME) - high)), axis=2)
        half *= 2
    return _mod(rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)))


def returns(values: np.ndarray, starts: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances from ``low`` to ``high`` at which blocks of ``size`` values occur again: block starts and distances.

    ``values`` are random residues, one for each word, so that a sum of squared differences
    modulo PRIME is zero for equal stretches, and for others once in two billion times.
    """
    width = high - low + size
    places = 1 << (width - 1).bit_length()
    found_starts, found_distances = [], []
    for at in range(0, len(starts), max(1, _CHUNK // places)):
        own = starts[at : at + max(1, _CHUNK // places)]
        block = np.zeros((len(own), places), np.uint64)
        block[:, :size] = values[own[:, None] + np.arange(size - 1, -1, -1)]
        window = np.zeros((len(own), places), np.uint64)
        window[:, :width] = values[own[:, None] + low + np.arange(width)]
        products = inverse(_mod(transform(block) * transform(window)))[:, size - 1 : width]
        squares = np.zeros((len(own), width + 1), np.uint64)
        np.cumsum(_mod(window[:, :width] ** 2), axis=1, out=squares[:, 1:])
        total = _mod(block**2).sum(axis=1, keepdims=True) + squares[:, size:] - squares[:, : width - size + 1]
        block_at, distance = np.nonzero(_mod(total) == _mod(2 * products))
        found_starts.append(own[block_at])
        found_distances.append(distance + low)
    return (np.concatenate(found_starts), np.concatenate(found_distances)) if found_starts else (starts[:0], starts[:0])


def _next_pair(hashes: np.ndarray) -> np.ndarray:
    """How far behind each pair of neighbouring words the same pair comes next."""
    pairs = mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])
    order = np.argsort(pairs, kind="stable")
    gaps = np.full(len(hashes), len(hashes))
    same = pairs[order[1:]] == pairs[order[:-1]]
    gaps[order[:-1][same]] = np.diff(order)[same]
    return gaps


def _around(known: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Of the runs (start, end, period) that begin at or before each place, the one that reaches furthest."""
    reach = np.maximum.accumulate(known[:, 1])
    furthest = np.maximum.accumulate(np.where(known[:, 1] == reach, np.arange(len(known)), 0))
    at = np.searchsorted(known[:, 0], places, "right") - 1
    return np.where(at[:, None] >= 0, known[furthest[at]], [0, 0, 1])


def _extend(hashes: np.ndarray, first: int, last: int, distance: int, size: int) -> Iterator[tuple[int, int, int]]:
    """Whole stretches (start, end, period) with period ``distance`` around blocks from ``first`` to ``last``."""
    low, high = max(0, first - size), min(len(hashes) - distance, last + 2 * size)
    different = np.flatnonzero(hashes[low:high] != hashes[low + distance : high + distance])
    edges = np.concatenate(([-1] if low == 0 else [], different)).astype(np.int64)
    for at in np.flatnonzero(np.diff(edges) > distance):
        yield low + int(edges[at]) + 1, low + int(edges[at + 1]) + distance, distance


def find_runs(hashes: np.ndarray, first: np.ndarray, min_length: int = 12) -> np.ndarray:
    """Runs of many texts, given the hashes of all their words and the place of each text's first word.

    Returns rows (text, start, length, period), by text, start and period. A run is at least
    ``min_length`` words long (nine or more) and twice its period, and cannot be extended.
    """
    if min_length < 9:
        raise ValueError("runs shorter than nine words are not looked for")
    sizes = np.diff(first)
    longest = int(sizes.max(initial=0))
    if longest < min_length:
        return np.zeros((0, 4), np.int64)
    # Texts stand in one row, with a word of its own after each and many after the last.
    count = len(hashes) + len(sizes)
    row = mix(np.arange(1, count + 2 * longest + 32, dtype=np.uint64))
    begin = first[:-1] + np.arange(len(sizes))
    row[np.arange(len(hashes)) + np.repeat(np.arange(len(sizes)), sizes)] = hashes
    values, gaps = _mod(row), _next_pair(row)
    known = np.zeros((0, 3), np.int64)  # start, end, period
    size, low = _FIRST_BLOCK, 1
    while 2 * low <= longest:
        high = 4 * size - 2
        # A block can return within the window only if each pair of its words does.
        may = gaps[: count // size * size].reshape(-1, size)[:, :-1].max(axis=1, initial=0) <= high
        starts = np.flatnonzero(may) * size
        if len(known):  # inside a longer run, only multiples of its period can be found
            run = _around(known, starts)
            starts = starts[(run[:, 2] > size) | (starts + high + size > run[:, 1])]
        starts, distances = returns(values, starts, size, low, high)
        order = np.lexsort((starts, distances))
        starts, distances = starts[order], distances[order]
        new = np.flatnonzero((np.diff(distances, prepend=-1) != 0) | (np.diff(starts, prepend=-1) != size))
        last = starts[np.append(new[1:], len(starts))[: len(new)] - 1]
        chains = np.stack((starts[new], last, distances[new]), axis=1)
        if len(known):
            run = _around(known, chains[:, 0])
            chains = chains[(chains[:, 2] % run[:, 2] != 0) | (chains[:, 1] + size + chains[:, 2] > run[:, 1])]
        found = [run for a, b, d in chains.tolist() for run in _extend(row, a, b, d, size) if run[1] - run[0] >= min_length]
        if found:
            known = np.concatenate((known, np.array(found, np.int64)))
            known = known[np.lexsort((known[:, 2], known[:, 1], known[:, 0]))]
            known = known[np.append(True, (np.diff(known[:, :2], axis=0) != 0).any(axis=1))]  # the smallest period of each stretch
        size, low = 2 * size, high + 1
    text = np.searchsorted(begin, known[:, 0], "right") - 1
    out = np.stack((text, known[:, 0] - begin[text], known[:, 1] - known[:, 0], known[:, 2]), axis=1)
    return out[np.lexsort((out[:, 3], out[:, 1], out[:, 0]))]


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Find all runs in every text of ``docs`` (text, any other columns) and keep one period of each.

    Words are separated by ASCII white space; case counts. Returns row (struct of the
    document's columns, with the kept words as its text, one space between them) and runs
    (start, length and period in words, by start and period). A word goes if it stands in any run
    after that run's first period. A null text counts as empty; repeated rows are all returned.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = column(block, "text")
            found = words(*utf8(texts), fold=False)
            runs = find_runs(found.hashes, found.first, min_length)
            cuts = np.searchsorted(runs[:, 0], np.arange(block.num_rows + 1))
            kept = []
            for i, text in enumerate(texts):
                own = (text.as_py() or "").encode().split()
                if cuts[i] < cuts[i + 1]:
                    change = np.zeros(len(own) + 1, np.int64)
                    _, start, length, period = runs[cuts[i] : cuts[i + 1]].T
                    np.add.at(change, start + period, 1)
                    np.add.at(change, start + length, -1)
                    own = compress(own, (np.cumsum(change) == 0).tolist())
                kept.append(b" ".join(own).decode())
            fields = block.schema.field("row").type
            values = [pa.array(kept, fields.field("text").type) if f.name == "text" else v for f, v in zip(fields, block.column("row").flatten(), strict=True)]
            lists = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [pa.StructArray.from_arrays(values, fields=list(fields)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), lists)], ["row", "runs"]
            )

    rows = docs.select(F.struct(*[docs[c].cast("string").alias(c) if c == "text" else docs[c] for c in docs.columns]).alias("row"))
    return rows.mapInArrow(collapse, rows.select("row", F.array().cast(RUNS).alias("runs")).schema)


def run_report(found: DataFrame) -> DataFrame:
    """One row for each document of ``collapse_runs`` (doc_id, text): its longest run, and digests of all runs and of the text kept.

    Of runs that are equally long the first counts, then the one with the smallest period;
    documents without runs have nulls there.
    """
    runs = F.col("runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    start, length, period = -longest["col2"], longest["length"], -longest["col3"]
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.select(
        "row.doc_id", F.size(runs).cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("row.text", 256).alias("collapsed_sha256"),
    )
