"""Words of many texts at once: boundaries and 64-bit hashes, straight from Arrow string buffers.

Texts are handled as one run of UTF-8 bytes, so a block of documents costs a few passes
over an array instead of a Python string for every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEGMENT = 1 << 17

#: Bytes that belong to a word: everything but ASCII white space.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that belong to a word: digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


# One random-looking value for each byte; where case is folded, capital ASCII letters share that of their small letter.
_CASED = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_VALUES = _CASED.copy()
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


@dataclass
class Words:
    """Words of a block of texts, in order. Byte positions count from the block's first byte."""

    hashes: np.ndarray  # uint64, equal for equal words, and for words equal but for the case of A-Z where it is folded
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the number of words at the end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row and the texts' offsets in them; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > len(_POWERS.get("up", ())):
        _POWERS.update(up=powers(_BASE, max(n, 2 * _SEGMENT)), down=powers(_INVERSE, max(n, 2 * _SEGMENT)))
    return _POWERS["up"], _POWERS["down"]


def words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NON_SPACE, fold: bool = True) -> Words:
    """Find and hash the words of a block; no word runs over the end of its text."""
    values = _VALUES if fold else _CASED
    inside = in_word[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[edges] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):  # in segments that end with a word, to bound the tables of powers
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + _SEGMENT, "right")))
        up, down = _power_tables(int(end[to - 1] - low) + 1)
        sums = np.zeros(end[to - 1] - low + 1, np.uint64)
        np.cumsum(values[data[low : end[to - 1]]] * up[: len(sums) - 1], out=sums[1:])
        hashes[at:to] = (sums[end[at:to] - low] - sums[start[at:to] - low]) * down[start[at:to] - low]
        at = to
    return Words(mix(hashes), start, end, np.searchsorted(start, offsets))


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A column of the batch, or else the field of that name in its column ``row``."""
    return batch.column(name) if name in batch.schema.names else pa.compute.struct_field(batch.column("row"), name)


def blocks(batches: Iterator[pa.RecordBatch], name: str, max_bytes: int = 2_000_000, max_rows: int = 4000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of one block hold at most ``max_bytes`` bytes, or one text."""
    for batch in batches:
        sizes = np.cumsum(np.diff(utf8(column(batch, name))[1]))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            to = min(at + max_rows, max(at + 1, int(np.searchsorted(sizes, before + max_bytes, "right"))))
            yield batch.slice(at, to - at)
            at = to
        del batch
        pa.default_memory_pool().release_unused()  # workers outlive their tasks
