"""Packing documents into training sequences of a fixed number of tokens.

Best-fit decreasing: pieces are placed from the longest to the shortest, each into the
open sequence that it fills most tightly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.stored import stored
from folio.llm.tokens import default_vocabulary, encoder

#: Pieces packed together by one task.
GROUP_PIECES = 10_000
#: Sequences filled less than this are taken apart and packed once more, together with those of other groups.
WELL_FILLED = 0.95

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame, length: int = 1024, vocabulary: str | None = None, end_id: int = 2, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``length`` tokens.

    A document is its token ids and ``end_id``; a null or empty text is ``end_id`` alone.
    Only documents longer than a sequence are cut: their first piece takes what is left
    over and the others fill a sequence each. Rows that repeat a doc_id are packed as
    documents of their own. An empty table gives no rows; other columns are ignored.

    Returns one row per piece: doc_id, piece (from 0), start (tokens of the document
    before it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    sequence_id, and offset (its place in the sequence).
    """
    left = stored(document_pieces(docs, length, vocabulary, end_id), "token-pieces")
    count, number, full = left.count(), 0, None
    while True:
        groups = max(1, round(count / group_pieces))
        packed = _pack_groups(left, length, groups, number)
        if groups == 1:
            return packed.drop("filled") if full is None else full.unionByName(packed.drop("filled"))
        packed = stored(packed, "packed-pieces")
        rest = packed.where(F.col("filled") < WELL_FILLED * length).drop("sequence_id", "offset", "filled")
        before, count, number = count, rest.count(), number + groups
        if count > before / 2:  # pieces that fit together no better
            return packed.drop("filled") if full is None else full.unionByName(packed.drop("filled"))
        done = packed.where(F.col("filled") >= WELL_FILLED * length).drop("filled")
        full, left = done if full is None else full.unionByName(done), rest


def _pack_groups(pieces: DataFrame, length: int, groups: int, number: int) -> DataFrame:
    """Pack pieces in groups, numbered from ``number`` on; ``filled`` is the tokens in a piece's sequence."""

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = best_fit(group["length"].to_pylist(), length)
        filled = np.bincount(bins, weights=group["length"].to_numpy()).astype(np.int64)[bins]
        first = number + group["pack_group"][0].as_py() << 32
        group = group.drop_columns("pack_group").append_column("sequence_id", pa.array(np.array(bins, np.int64) + first))
        return group.append_column("offset", pa.array(offsets, pa.int64())).append_column("filled", pa.array(filled))

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("long"))
    return dealt.groupBy("pack_group").applyInArrow(pack, f"{PIECES}, sequence_id long, offset long, filled long")


def document_pieces(docs: DataFrame, length: int = 1024, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Tokenize documents and cut those longer than ``length``; columns as in ``PIECES``."""
    path = vocabulary or default_vocabulary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                ends = range(len(ids) % length or length, len(ids) + 1, length) if len(ids) > length else [len(ids)]
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start = end
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place items, given from the longest to the shortest: the bin and the offset of each.

    The leaves of a segment tree stand for the possible remaining capacities and every
    node counts the open bins below it, so the tightest bin that still takes an item is
    found in one way up and down the tree.
    """
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by remaining capacity
    bins, offsets, count = [], [], 0

    def add(room: int, change: int) -> None:
        node = leaves + room
        while node:
            tree[node] += change
            node >>= 1

    for size in lengths:
        node = leaves + size
        if not tree[node]:  # go up to the first right-hand neighbour with a bin, then down to its leftmost
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < leaves:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
        if node > 1:
            room = node - leaves
            add(room, -1)
            chosen = open_bins[room].pop()
        else:
            room, chosen, count = capacity, count, count + 1
        bins.append(chosen)
        offsets.append(capacity - room)
        if room > size:
            open_bins[room - size].append(chosen)
            add(room - size, 1)
    return bins, offsets
