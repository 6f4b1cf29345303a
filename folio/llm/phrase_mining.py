"""Finding set phrases: words that follow each other far more often than their parts would by chance.

Phrases are counted by length. A phrase can be frequent only if its first words and its last
words are, so each length looks only at places where two frequent phrases of the length
before overlap. Such a place is packed into one number: the ids of both.

Documents are stored in shards. Each shard counts its packed numbers in counting quotient
filters: an invertible permutation spreads the numbers evenly, the leading bits (range and
quotient) are told by a counter's place, and the remainder is kept in full, so counts are
exact and every number can be read back. The filters of one range are merged across all
shards, and each shard gets back the ids of the phrases that are frequent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.packed import pack, pack_sorted, unpack, unpack_sorted
from folio.llm.stored import stored
from folio.llm.words import blocks, mix, utf8, words
from folio.operators.textmatch import top_per_request

#: Text in a shard, at most but for single longer documents.
SHARD_BYTES = 4_000_000
#: Counters that one task merges, about.
RANGE_KEYS = 500_000

#: Bytes that end a piece of text; no phrase runs over them.
PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~PIECE_END
_IN_WORD[[0x20, 0x09]] = False

_SHARDS = "shard long, size long, ids binary"
_NAMES = "array<struct<lang: string, word: string>>"
_PHRASES = "array<struct<id: long, first: long, rest: long, f: long, lang: string, word: string>>"


def unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(pow(0xC4CEB9FE1A85EC53, -1, 1 << 64))
    x ^= x >> np.uint64(33)
    x *= np.uint64(pow(0xFF51AFD7ED558CCD, -1, 1 << 64))
    return x ^ (x >> np.uint64(33))


def write_filter(keys: np.ndarray, counts: np.ndarray, range_bits: int) -> dict[str, bytes]:
    """A counting quotient filter of sorted, distinct, permuted numbers that share their leading ``range_bits``."""
    bits = max(1, len(keys).bit_length() - 1)
    below = 64 - range_bits - bits
    quotients = (keys >> np.uint64(below)).astype(np.int64) & ((1 << bits) - 1)
    held = np.bincount(quotients, minlength=1 << bits).astype(np.uint32)
    return {"held": pack(held), "remainders": pack(keys & np.uint64((1 << below) - 1)), "counts": pack(counts.astype(np.uint32))}


def read_filter(part: int, range_bits: int, held: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The numbers, still permuted, and their counts."""
    places = unpack(held, np.uint32)
    below = 64 - range_bits - (len(places).bit_length() - 1)
    quotients = np.repeat(np.arange(len(places), dtype=np.uint64), places)
    leading = np.uint64(part << (64 - range_bits) if range_bits else 0)
    return leading | quotients << np.uint64(below) | unpack(remainders, np.uint64), unpack(counts, np.uint32)


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Stretches of a block's bytes as strings."""
    offsets = np.concatenate(([0], np.cumsum(end - start)))
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at].tobytes()))


def _small_letters(data: np.ndarray) -> np.ndarray:
    capital = (data >= ord("A")) & (data <= ord("Z"))
    return np.where(capital, data | 0x20, data)


def _word_shards(docs: DataFrame) -> DataFrame:
    """Shards of words as places in their sorted distinct hashes, from 1 on, zero between pieces.

    With them come those hashes, the words themselves, and how many words each language has.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for block in blocks(batches, "text", SHARD_BYTES):
            data, offsets = utf8(block.column("text"))
            found = words(data, offsets, _IN_WORD)
            if not len(found.hashes):
                continue
            langs, of_text = np.unique(block.column("lang").to_pylist(), return_inverse=True)
            salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in langs], np.uint64)
            lang = np.repeat(of_text, np.diff(found.first))
            vocabulary, one, place = np.unique(mix(found.hashes ^ salts[lang]), return_index=True, return_inverse=True)
            ends = np.concatenate(([0], np.cumsum(PIECE_END[data])))
            fresh = np.zeros(len(place), bool)
            fresh[1:] = ends[found.start[1:]] > ends[found.end[:-1]]
            fresh[found.first[:-1][np.diff(found.first) > 0]] = True
            tokens = np.zeros(len(place) + np.count_nonzero(fresh), np.uint32)
            tokens[np.arange(len(place)) + np.cumsum(fresh)] = place + 1
            names = pa.StructArray.from_arrays(
                [pa.array(langs.astype(object)[lang[one]], pa.string()), _strings(_small_letters(data), found.start[one], found.end[one])], ["lang", "word"]
            )
            sizes = dict(zip(langs.tolist(), np.bincount(lang, minlength=len(langs)).tolist(), strict=True))
            yield pa.RecordBatch.from_arrays([
                pa.array([number]), pa.array([len(tokens)]), pa.array([pack(tokens)], pa.binary()), pa.array([pack_sorted(vocabulary)], pa.binary()),
                pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names), pa.array([sizes], pa.map_(pa.string(), pa.int64())),
            ], ["shard", "size", "ids", "vocabulary", "names", "sizes"])
            number += 1

    return docs.mapInArrow(cut, f"{_SHARDS}, vocabulary binary, names {_NAMES}, sizes map<string, long>")


def _places(ids: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where two frequent phrases of a shard overlap, their sorted distinct permuted numbers, and each place's number among these."""
    tokens = unpack(ids, np.uint32).astype(np.uint64)
    at = np.flatnonzero((tokens[:-1] > 0) & (tokens[1:] > 0))
    return at, *np.unique(mix(tokens[at] << np.uint64(32) | tokens[at + 1]), return_inverse=True)


def _words(ids: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a shard stand, and each one's place among its distinct words."""
    tokens = unpack(ids, np.uint32)
    at = np.flatnonzero(tokens)
    return at, tokens[at] - 1


def _count(shards: DataFrame, length: int, min_count: int) -> DataFrame:
    """Merge the shards' filters: rows (shard, range, ids, phrases).

    ids are those of the shard's numbers in that range, in order, zero for rare ones. The
    frequent phrases of a range are listed once.
    """
    total = shards.agg(F.sum("size")).first()[0] or 0
    bits = (total // RANGE_KEYS).bit_length()
    named = length == 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # one at a time: a shard takes megabytes
                shard = batch.column("shard")[i].as_py()
                if named:
                    keys, place = unpack_sorted(batch.column("vocabulary")[i].as_py()), _words(batch.column("ids")[i].as_py())[1]
                else:
                    _, keys, place = _places(batch.column("ids")[i].as_py())
                if not len(keys):
                    continue
                counts = np.bincount(place)
                cuts = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else np.zeros(1, np.int64)
                cuts = np.append(cuts, len(keys))
                parts = np.flatnonzero(np.diff(cuts)).tolist()
                filters = [write_filter(keys[cuts[p] : cuts[p + 1]], counts[cuts[p] : cuts[p + 1]], bits) for p in parts]
                columns = {"range": pa.array(parts, pa.int32()), "shard": pa.array([shard] * len(parts), pa.int64())}
                columns |= {name: pa.array([f[name] for f in filters], pa.binary()) for name in ("held", "remainders", "counts")}
                if named:  # the list of a shard's words has the order of its keys
                    columns["names"] = pa.ListArray.from_arrays(pa.array([*cuts[parts], len(keys)], pa.int32()), batch.column("names")[i].values)
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    def merge(group: pa.Table) -> pa.Table:
        part = group["range"][0].as_py()
        filters = [read_filter(part, bits, *f) for f in zip(*(group[c].to_pylist() for c in ("held", "remainders", "counts")), strict=True)]
        keys = np.concatenate([k for k, _ in filters])
        order = np.argsort(keys, kind="stable")  # joins runs that are sorted already
        fresh = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
        totals = np.add.reduceat(np.concatenate([c for _, c in filters])[order].astype(np.int64), np.flatnonzero(fresh))
        frequent = totals >= min_count
        ids = np.zeros(len(totals), np.int64)
        ids[frequent] = (np.arange(np.count_nonzero(frequent)) << bits | part) + 1
        if ids.max(initial=0) >> 32:
            raise OverflowError(f"more than four billion phrases of {length} words are frequent; raise min_count")
        answers = np.empty(len(keys), np.uint32)
        answers[order] = np.repeat(ids, np.diff(np.append(np.flatnonzero(fresh), len(keys))))
        first = order[fresh][frequent]
        packed = unmix(keys[first])
        zero = np.zeros(len(first), np.int64)
        fields = {"id": ids[frequent], "first": zero if named else (packed >> np.uint64(32)).astype(np.int64), "rest": zero if named else (packed & np.uint64(0xFFFFFFFF)).astype(np.int64), "f": totals[frequent]}
        if named:
            names = group["names"].combine_chunks().flatten().take(pa.array(first))
            lang, word = names.flatten()
        else:
            lang = word = pa.nulls(len(first), pa.string())
        phrases = pa.StructArray.from_arrays([*map(pa.array, fields.values()), lang, word], [*fields, "lang", "word"])
        lists = pa.ListArray.from_arrays(pa.array([0] + [len(first)] * group.num_rows, pa.int32()), phrases)
        cuts = np.cumsum([len(k) for k, _ in filters])[:-1]
        return pa.table({"shard": group["shard"], "range": group["range"], "ids": pa.array([pack(a) for a in np.split(answers, cuts)], pa.binary()), "phrases": lists})

    sent = shards.mapInArrow(send, "range int, shard long, held binary, remainders binary, counts binary" + (f", names {_NAMES}" if named else ""))
    return sent.groupBy("range").applyInArrow(merge, f"shard long, range int, ids binary, phrases {_PHRASES}")


def _renumbered(shards: DataFrame, counted: DataFrame, length: int) -> DataFrame:
    """Shards of the ids of frequent phrases of ``length`` words, in order, zero where none follows."""

    def number(one: pa.Table, answers: pa.Table) -> pa.Table:
        ids = b""
        if one.num_rows and answers.num_rows:
            held = one["ids"][0].as_py()
            at, place = _words(held) if length == 1 else _places(held)[::2]
            known = np.concatenate([unpack(x, np.uint32) for x in answers.sort_by("range")["ids"].to_pylist()])
            tokens = np.zeros(at[-1] + 2, np.uint32)
            tokens[at] = known[place]
            ids = pack(tokens[(tokens > 0) | np.append(True, tokens[:-1] > 0)])  # one zero between stretches is enough
        return pa.table({"shard": one["shard"], "size": pa.array([len(ids) // 4] * one.num_rows, pa.int64()), "ids": pa.array([ids] * one.num_rows, pa.binary())})

    kept = shards.select("shard", "ids").groupBy("shard").cogroup(counted.select("shard", "range", "ids").groupBy("shard"))
    return kept.applyInArrow(number, _SHARDS).where("size > 1")


def frequent_phrases(docs: DataFrame, max_words: int = 5, min_count: int = 100) -> DataFrame:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times or more in texts of one language.

    ``docs`` has text and lang; a null language is ``und``. A-Z count as small letters, and
    phrases end at ``.,;:!?`` and line ends. Null and empty texts have no words; repeated
    rows count each time.

    Returns lang, words (array), f (how often the phrase occurs), n (all words of the
    language), firsts and rests (how often its first 1, 2, ... words occur, and what is left
    of it after them) and longer (the count of the most frequent phrase with one word more
    that holds it, or null).
    """
    texts = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    first = shards = stored(_word_shards(texts), "word-shards", large_rows=True)
    levels = []
    for length in range(1, max_words + 1):
        counted = stored(_count(shards, length, min_count), f"phrases-of-{length}")
        found = counted.select(F.explode("phrases").alias("p")).select("p.*")
        if length == 1:
            empty = F.array().cast("array<long>")
            levels.append(found.select("id", "lang", F.array("word").alias("words"), "f", empty.alias("firsts"), empty.alias("rests")))
        else:
            begin = levels[-1].select(F.col("id").alias("first"), "lang", F.col("words").alias("begin"), F.col("f").alias("begin_f"), "firsts")
            end = levels[-1].select(F.col("id").alias("rest"), F.element_at("words", -1).alias("last"), F.col("f").alias("rest_f"), "rests")
            joined = found.select("id", "first", "rest", "f").join(begin, "first").join(end, "rest")
            levels.append(stored(joined.select(
                "id", "first", "rest", "lang", F.concat("begin", F.array("last")).alias("words"), "f",
                F.concat("firsts", F.array("begin_f")).alias("firsts"), F.concat(F.array("rest_f"), "rests").alias("rests"),
            ), f"named-phrases-of-{length}"))
        if length < max_words:
            shards = stored(_renumbered(shards, counted, length), f"phrase-shards-{length}", large_rows=True)
    sizes = first.select(F.explode("sizes").alias("lang", "n")).groupBy("lang").agg(F.sum("n").alias("n"))
    out = None
    for level, longer in zip(levels, [*levels[1:], None], strict=True):
        if longer is None:
            level = level.withColumn("longer", F.lit(None).cast("long"))
        else:
            holders = longer.select(F.explode(F.array("first", "rest")).alias("id"), "f").groupBy("id").agg(F.max("f").alias("longer"))
            level = level.join(holders, "id", "left")
        level = level.select("lang", "words", "f", "firsts", "rests", "longer")
        out = level if out is None else out.unionByName(level)
    return out.join(F.broadcast(sizes), "lang")


def set_phrases(phrases: DataFrame, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language, of those that ``frequent_phrases`` returns.

    A phrase is as strong as its weakest cut in two: floor(1000 * a * n / (l * r)), with a, l
    and r the counts of the phrase and its two parts, and n all words of the language. A phrase
    that never occurs outside one longer phrase is left out. Ties go to the more frequent
    phrase, then by the phrase itself.

    Returns lang, rank, phrase, a, l, r, n and score.
    """
    whole = "cast({} as decimal(19, 0))".format
    cuts = f"""array_min(transform(arrays_zip(firsts, rests), (c, i) -> struct(
        1000BD * {whole('f')} * {whole('n')} div ({whole('c.firsts')} * {whole('c.rests')}) as score, i as cut, c.firsts as l, c.rests as r)))"""
    several = phrases.where((F.size("words") > 1) & (F.col("longer").isNull() | (F.col("longer") < F.col("f"))))
    scored = several.select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), "n", F.expr(cuts).alias("cut"), F.lit(most).alias("most"))
    rows = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "most")
    ranked = top_per_request(rows, "lang", "most", [F.desc("score"), F.desc("a"), F.asc("phrase")], "phrase")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
