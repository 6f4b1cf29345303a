"""Compact forms of number arrays for shuffles, and their division by ranges."""

from __future__ import annotations

import numpy as np


def pack(values: np.ndarray) -> bytes:
    """Numbers byte by byte, highest and lowest bytes apart: the zeros of small numbers then compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack_sorted(hashes: np.ndarray) -> bytes:
    """Sorted 64-bit hashes by their differences, which need fewer bits."""
    return pack(np.diff(hashes, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def cut_ranges(hashes: np.ndarray, ranges: int) -> list[tuple[int, int, int]]:
    """(range, start, end) of the parts of sorted hashes that lie in each of ``ranges`` equal ranges."""
    of = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(of, prepend=-1))
    return [(int(of[start]), int(start), int(end)) for start, end in zip(cuts, [*cuts[1:], len(hashes)][: len(cuts)], strict=True)]
