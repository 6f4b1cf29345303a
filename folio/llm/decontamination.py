"""Benchmark passages in training documents: finding them and cutting them out.

Every task indexes its own share of the documents (a shard) as a full-text index over
words and searches it for all passages of the benchmark at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.fm_index import FmIndex
from folio.llm.words import ALPHANUMERIC, Words, blocks, column, utf8, words

#: Benchmark text that is searched for in one pass over the documents; more takes more passes.
PASS_CHARS = 8_000_000

SPANS = "array<struct<start: long, end: long>>"


@dataclass
class Passages:
    """Distinct windows of benchmark words, as symbols of the benchmark's own vocabulary."""

    vocabulary: np.ndarray  # sorted word hashes; symbol i + 1 stands for word i
    symbols: np.ndarray  # one row per window, padded with zeros
    lengths: np.ndarray
    owners: list[list[str]]  # the items that hold each window


def passages(items: pa.Table, window: int) -> Passages:
    """Windows of ``window`` words of each item (item_id, text); shorter items are one window."""
    found = words(*utf8(items["text"]), ALPHANUMERIC)
    vocabulary, symbols = np.unique(found.hashes, return_inverse=True)
    owners: dict[tuple, set[str]] = {}
    for item, start, end in zip(items["item_id"].cast(pa.string()).to_pylist(), found.first, found.first[1:], strict=False):
        for at in range(start, max(start, end - window) + 1 if end > start else start):
            owners.setdefault(tuple(symbols[at : min(end, at + window)] + 1), set()).update([item] if item is not None else [])
    table = np.zeros((len(owners), window), np.int64)
    for row, key in zip(table, owners, strict=True):
        row[: len(key)] = key
    return Passages(vocabulary, table, np.array([len(k) for k in owners], np.int64), [sorted(x) for x in owners.values()])


def occurrences(found: Words, wanted: Passages) -> tuple[np.ndarray, np.ndarray]:
    """All places of the passages in a shard's words: (first word, passage).

    The index leaves out words that no benchmark item has, and runs of other words too
    short for any passage: no occurrence can touch them.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(wanted.lengths) or not len(found.hashes):
        return none
    at = np.minimum(np.searchsorted(wanted.vocabulary, found.hashes), len(wanted.vocabulary) - 1)
    symbols = np.where(wanted.vocabulary[at] == found.hashes, at + 1, 0)
    known = symbols > 0
    text_start = np.zeros(len(known) + 1, bool)
    text_start[found.first] = True
    run_start = np.flatnonzero(known & (text_start[:-1] | ~np.concatenate(([False], known[:-1]))))
    run_end = np.flatnonzero(known & (text_start[1:] | ~np.concatenate((known[1:], [False])))) + 1
    long_enough = run_end - run_start >= wanted.lengths.min()
    run_start, sizes = run_start[long_enough], (run_end - run_start)[long_enough]
    if not len(sizes):
        return none
    ends = np.cumsum(sizes + 1)  # each run is followed by a zero
    word = np.arange(ends[-1]) + np.repeat(run_start - (ends - sizes - 1), sizes + 1)
    text = symbols[np.minimum(word, len(symbols) - 1)]
    text[ends - 1] = 0
    index = FmIndex(text)
    low, high = index.search(wanted.symbols, wanted.lengths)
    counts = high - low
    rows = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
    return word[index.locate(rows)], np.repeat(np.arange(len(counts)), counts)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, pass_chars: int = PASS_CHARS) -> DataFrame:
    """Where documents (text, any other columns) repeat passages of ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as
    small letters. A passage is ``window`` consecutive words of an item, or a whole item
    that has fewer. Texts and items without words, or null, match nothing.

    Returns a row for each document: row (struct of its columns), n_words, n_hit
    (words inside any passage), spans (merged places of these words, as byte positions in
    the UTF-8 text) and items (distinct ids of the items found, as strings, unordered).

    The benchmark may have any size: it is searched for in parts of about ``pass_chars``
    characters, each in a narrow pass over the documents that adds to the spans.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // pass_chars
    out = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    schema = out.schema
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where(F.col("text").isNotNull())
    for part in range(parts):
        wanted = passages(items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow(), window)
        shared = docs.sparkSession.sparkContext.broadcast(wanted)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for shard in blocks(batches, "text"):
                yield _search_shard(shard, shared.value)

        out = out.mapInArrow(search, schema)
    return out


def _search_shard(shard: pa.RecordBatch, wanted: Passages) -> pa.RecordBatch:
    data, offsets = utf8(column(shard, "text"))
    found = words(data, offsets, ALPHANUMERIC)
    place, passage = occurrences(found, wanted)
    depth = np.bincount(place, minlength=len(found.hashes) + 1) - np.bincount(
        place + wanted.lengths[passage], minlength=len(found.hashes) + 1
    ) if len(place) else np.zeros(len(found.hashes) + 1, np.int64)
    hit = np.cumsum(depth)[:-1] > 0
    text_of = np.searchsorted(found.first, place, "right") - 1
    spans, items = shard.column("spans"), shard.column("items")
    n_hit = np.diff(np.concatenate(([0], np.cumsum(hit)))[found.first])
    if len(place) or pa.compute.any(pa.compute.greater(pa.compute.list_value_length(spans), 0)).as_py():
        spans, items = spans.to_pylist(), items.to_pylist()
        n_hit = shard.column("n_hit").to_numpy().copy()
        for text, one in dict.fromkeys(zip(text_of.tolist(), passage.tolist(), strict=True)):
            items[text] = items[text] + wanted.owners[one]
        for text in np.unique(text_of):
            first, last = found.first[text], found.first[text + 1]
            own = np.concatenate(([False], hit[first:last], [False]))
            edge = np.flatnonzero(own[1:] != own[:-1])
            base = offsets[text]
            new = zip(found.start[first + edge[::2]] - base, found.end[first + edge[1::2] - 1] - base, strict=True)
            spans[text] = merged([*((s["start"], s["end"]) for s in spans[text]), *((int(a), int(b)) for a, b in new)])
            starts = found.start[first:last] - base
            n_hit[text] = sum(int(np.searchsorted(starts, s["end"]) - np.searchsorted(starts, s["start"])) for s in spans[text])
        items = [sorted(set(x)) for x in items]
    columns = {
        "row": shard.column("row"),
        "n_words": pa.array(np.diff(found.first), pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
        "spans": pa.array(spans, shard.schema.field("spans").type), "items": pa.array(items, shard.schema.field("items").type),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans in order, those that overlap joined to one."""
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def contamination_report(found: DataFrame, key: Column) -> DataFrame:
    """One row per document of ``find_passages``: counts, a digest of the items found and a verdict."""
    return found.select(
        key, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with benchmark passages cut out of the texts; documents that were nothing else go.

    All columns are kept as they are but for ``text``, and ``n_chars`` where there is one.
    """
    found = find_passages(docs, benchmark, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = batch.schema.field("row").type
            values = dict(zip((f.name for f in fields), batch.column("row").flatten(), strict=True))
            texts = values["text"].to_pylist()
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    raw = texts[i].encode()
                    ends = [0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(raw)]
                    texts[i] = b"".join(raw[a:b] for a, b in zip(*ends, strict=True)).decode()
            values["text"] = pa.array(texts, fields.field("text").type)
            yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(list(values.values()), fields=list(fields)), batch.column("n_hit")], ["row", "n_hit"])

    kept = found.select("row", "spans", "n_hit").mapInArrow(cut, found.select("row", "n_hit").schema)
    kept = kept.where((F.col("n_hit") == 0) | F.col("row.text").rlike(r"[\p{L}\p{N}]"))
    length = F.when(F.col("n_hit") > 0, F.length("row.text")).otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None
    return kept.select(*[(length if c == "n_chars" else F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
