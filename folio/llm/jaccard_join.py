"""Groups of documents whose sets of word sequences are nearly the same.

Each set is hashed into a sketch: the sequences are dealt over the words of the sketch
and those in one word are XORed together. A sequence that only one of two sets has
changes one word, so the number of words that differ is never more than the number of
sequences that differ. A sketch with more words than two linked sets of that size can
differ in leaves one word equal: joining on single words finds all linked pairs, which
are then checked on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.components import connected_components
from folio.llm.packed import cut_ranges, pack, pack_sorted, unpack, unpack_sorted
from folio.llm.stored import stored
from folio.llm.words import blocks, mix, utf8, words

HASH_BITS = np.uint64(52)
#: Sets of one group that a task compares with each other; larger groups are compared in pairs of parts.
PART = 4000
#: Texts looked at to find sequences that very many texts share.
SAMPLE = 20_000
#: Words of sketches that are matched together, about.
RANGE_KEYS = 1_000_000
#: Sets that one task checks, about, where groups are small.
TASK_SETS = 1000
#: Bit sketches that one task compares, about, where groups are small.
TASK_SKETCHES = 20_000
#: Size of the filter that picks the texts to check.
FILTER_BITS = 1 << 23


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct sequences of ``width`` words of each text, in order, and where each text's begin.

    A text with fewer words has one sequence, all its words; one without words has none.
    """
    found = words(data, offsets)
    count = np.diff(found.first)
    text = np.repeat(np.arange(len(count)), count)
    left = np.repeat(found.first[1:], count) - np.arange(len(text))  # words from here to the end of the text
    place = np.repeat(count, count) - left
    take = (left >= width) | (place == 0)
    at, text, size = np.flatnonzero(take), text[take], np.minimum(left[take], width)
    value = size.astype(np.uint64)
    for step in range(width):
        more = size > step
        value[more] = mix(value[more] * np.uint64(0x9E3779B97F4A7C15) + found.hashes[at[more] + step])
    keys = np.sort(text.astype(np.uint64) << HASH_BITS | value >> (np.uint64(64) - HASH_BITS))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    starts = np.searchsorted(keys, np.arange(len(count) + 1, dtype=np.uint64) << HASH_BITS)
    return keys & ((np.uint64(1) << HASH_BITS) - np.uint64(1)), starts


def allowed_difference(sizes: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many elements two sets of ``sizes`` together can differ in at a similarity of ``percent``."""
    return (100 - percent) * sizes // (100 + percent)


def band_edges(largest: int, percent: int) -> np.ndarray:
    """Sizes at which bands begin, the last two of them above ``largest``.

    Linked sets lie in one band or in neighbouring ones. An edge is the same whatever
    ``largest`` is, so that sets measured apart from each other get equal sketches.
    """
    edges = [1]
    while len(edges) < 2 or edges[-2] <= largest:
        edges.append(max(edges[-1] + 1, int(edges[-1] * max(1.4, 100 / percent)) + 1))
    return np.array(edges)


def sketch_words(values: np.ndarray, starts: np.ndarray, percent: int, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of each set: the words of its sketches, and which set each belongs to.

    ``sizes`` are those of the whole sets. ``values`` may leave out elements, the same of all
    sets: this can only make two sets differ less.

    A set has a sketch for its own band, and one for the next if it can be linked to larger
    sets there. Sketches have some words to spare, so that empty words need no key unless a
    set has more of them than that.
    """
    held = np.diff(starts)
    edges = band_edges(int(sizes.max(initial=0)), percent)
    own = np.searchsorted(edges, sizes, "right") - 1
    keys, sets = [], []
    for step in (0, 1):
        use = sizes > 0 if step == 0 else (sizes > 0) & (sizes * 100 >= percent * edges[own + 1])
        chosen = np.flatnonzero(use)
        if not len(chosen):
            continue
        band = own[chosen] + step
        most = allowed_difference(2 * (edges[band + 1] - 1), percent)
        spare = 2 + most // 8
        length = (most + 1 + spare).astype(np.uint64)
        element = np.repeat(use, held)
        member = np.repeat(np.arange(len(chosen)), held[chosen])
        value = values[element]
        slot = ((value >> np.uint64(20)) * length[member]) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate((np.ones(min(1, len(slot)), bool), (slot[1:] != slot[:-1]) | (member[1:] != member[:-1]))))
        word = np.bitwise_xor.reduceat(mix(value + np.uint64(1)), first) if len(first) else value
        seed = mix((band.astype(np.uint64) << np.uint64(40)) + np.uint64(11))
        keys.append(mix(mix(word + slot[first]) ^ seed[member[first]]))
        sets.append(chosen[member[first]])
        filled = np.bincount(member[first], minlength=len(chosen))
        for i in np.flatnonzero(length.astype(np.int64) - filled > spare):  # too many empty words: they count too
            empty = np.setdiff1d(np.arange(length[i], dtype=np.uint64), slot[first[member[first] == i]])
            keys.append(mix(mix(empty) ^ seed[i]))
            sets.append(np.full(len(empty), chosen[i]))
    return (np.concatenate(keys), np.concatenate(sets)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def set_ids(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64)))[starts]
    return mix(np.diff(sums) ^ np.diff(starts).astype(np.uint64)).view(np.int64)


def bit_sketches(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """For each set, which of its cells hold an odd number of elements, as bits.

    A set has a power of two of cells, as many as it has elements or more. Two sketches of
    one length differ in no more bits than their sets do in elements.
    """
    sizes = np.diff(starts)
    cells = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    begin = np.concatenate(([0], np.cumsum(cells)))
    place = np.repeat(np.arange(len(sizes)), sizes)
    at = begin[place] + (mix(values) & (cells[place] - 1).astype(np.uint64)).astype(np.int64)
    bits = np.packbits(np.bincount(at, minlength=begin[-1]) & 1, bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((begin // 8).astype(np.int32)), pa.py_buffer(bits)])


def _shortened(sketch: np.ndarray, length: int) -> np.ndarray:
    """The sketch that the same set has with fewer cells: its parts XORed together."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, length), axis=0)


def may_have_partner(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Which sets of a group can be linked to another one of it, as far as sizes and bit sketches tell."""
    found = np.zeros(len(sizes), bool)
    lengths = np.array([len(sketch) // 8 for sketch in sketches])
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        others = np.flatnonzero((lengths >= length) & (sizes * percent <= sizes[own].max() * 100))
        bits = np.stack([_shortened(np.frombuffer(sketches[i], np.uint64), length) for i in others])
        for i, row in zip(own, np.searchsorted(others, own), strict=True):
            open_ones = np.flatnonzero(~found[others]) if found[i] else np.arange(len(others))
            if len(open_ones):
                apart = np.bitwise_count(bits[open_ones] ^ bits[row]).sum(axis=1, dtype=np.int64)
                to = others[open_ones]
                apart = np.maximum(apart, np.abs(sizes[to] - sizes[i]))
                near = to[(apart <= allowed_difference(sizes[to] + sizes[i], percent)) & (to != i)]
                found[near] = True
                found[i] |= len(near) > 0
    return found


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values.view(np.int64), pa.int64()))


def link_documents(docs: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """Groups of ``docs`` (doc_id, text) linked by a Jaccard similarity of ``percent`` or more.

    Words are separated by ASCII white space and A-Z count as small letters; a document's
    set holds its distinct sequences of ``width`` words. Documents without words, or with a
    null text, are linked with nothing. Other columns are ignored.

    Returns doc_id, n_shingles (size of the set) and component_id (the smallest doc_id that
    links lead to, its own included).
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            values, starts = shingle_sets(*utf8(block.column("text")), width)
            columns = [block.column("doc_id"), pa.array(np.diff(starts), pa.int64()), pa.array(set_ids(values, starts)), bit_sketches(values, starts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "sketch"])

    sizes = stored(texts.mapInArrow(measure, "doc_id long, n_shingles long, set_id long, sketch binary"), "set-sizes")
    filled = sizes.where("n_shingles > 0")
    # Equal sets have equal sketches, so any of them will do.
    alike = filled.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("sketch").alias("sketch"))
    classes = stored(alike, "equal-sets")
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    ranges = 1 + allowed_difference(4 * total, percent) // RANGE_KEYS
    stars = _candidates(texts, percent, width, ranges, frequent_shingles(texts, width, sizes.count())).distinct()
    stars = stored(_merged_groups(_merged_groups(stored(stars, "sketch-groups"))), "candidate-groups")
    possible = stored(_possible_partners(stars, classes, percent), "possible-partners")
    groups = connected_components(_verified_links(texts, possible, classes, percent, width))
    members = classes.select("set_id", "first_id").join(groups, classes.set_id == groups.node)
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("set_id", "component_id")
    named = classes.join(named, "set_id", "left").select("set_id", F.coalesce("component_id", "first_id").alias("component_id"))
    out = sizes.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")).join(named, "set_id", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def frequent_shingles(texts: DataFrame, width: int, count: int) -> np.ndarray:
    """Hashes of sequences that a thousandth of a sample of ``SAMPLE`` texts has, or more.

    Sketches leave them out, so that texts are not compared for a line that very many
    share. Any choice gives the same links; a thousandth bounds the number.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found, n = np.unique(shingle_sets(*utf8(block.column("text")), width)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], ["value", "n"])

    share = min(1.0, SAMPLE / max(count, 1))
    sample = texts.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")
    least = max(8, int(share * count) // 1000)
    frequent = sample.mapInArrow(find, "value long, n long").groupBy("value").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.sort(frequent.select("value").toArrow()["value"].to_numpy().view(np.uint64))


def _merged_groups(stars: DataFrame) -> DataFrame:
    """Put groups whose hub is also in a group with a smaller hub into that one: most sets are then in one group."""
    top = stars.groupBy(F.col("set_id").alias("hub")).agg(F.min("hub").alias("top"))
    return stars.join(top, "hub").select(F.col("top").alias("hub"), "set_id").distinct()


def _candidates(texts: DataFrame, percent: int, width: int, ranges: int, frequent: np.ndarray) -> DataFrame:
    """Groups (hub, set_id) of different sets that share a word of their sketches; the hub is in its group.

    Sketch words are sent by ranges, sorted and packed. A range is read in a stream that
    remembers one set for each word, so a word that very many sets share takes no memory.
    """

    left_out = texts.sparkSession.sparkContext.broadcast(frequent)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", 4_000_000):
            values, starts = shingle_sets(*utf8(block.column("text")), width)
            ids = set_ids(values, starts)
            rare = np.ones(len(values), bool)
            if len(left_out.value):
                at = np.minimum(np.searchsorted(left_out.value, values), len(left_out.value) - 1)
                rare = left_out.value[at] != values
            keys, sets = sketch_words(values[rare], np.concatenate(([0], np.cumsum(rare)))[starts], percent, np.diff(starts))
            first = np.zeros(len(ids), bool)
            first[np.unique(ids, return_index=True)[1]] = True  # equal sets are sent once
            keys, sets = keys[first[sets]], sets[first[sets]]
            order = np.argsort(keys)
            keys, sets, rows = keys[order], sets[order], []
            for part, start, end in cut_ranges(keys, ranges):
                own, place = np.unique(sets[start:end], return_inverse=True)
                rows.append((part, pack_sorted(keys[start:end]), pack(place.astype(np.uint16)), pack(ids[own])))
            if rows:
                kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["range", "keys", "place", "sets"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known, hubs = -1, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            parts = batch.column("range").to_numpy()
            edges = np.flatnonzero(np.diff(parts, prepend=-1))
            for start, end in zip(edges, [*edges[1:], len(parts)], strict=True):
                if parts[start] != current:
                    current, known, hubs = parts[start], known[:0], hubs[:0]
                rows = batch.slice(start, end - start).to_pylist()
                keys = np.concatenate([known, *(unpack_sorted(r["keys"]) for r in rows)])
                sets = np.concatenate([hubs, *(unpack(r["sets"], np.int64)[unpack(r["place"], np.uint16)] for r in rows)])
                order = np.argsort(keys, kind="stable")  # a remembered set stays first
                keys, sets = keys[order], sets[order]
                new = np.concatenate(([True], keys[1:] != keys[:-1]))
                known, hubs = keys[new], sets[new]
                hub = hubs[np.cumsum(new) - 1]
                other = hub != sets
                pairs = np.unique(np.stack([hub[other], sets[other]]), axis=1)
                alone = np.unique(pairs[0])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([pairs[0], alone])), pa.array(np.concatenate([pairs[1], alone]))], ["hub", "set_id"])

    sent = texts.mapInArrow(send, "range int, keys binary, place binary, sets binary")
    return sent.repartition("range").sortWithinPartitions("range").mapInArrow(match, "hub long, set_id long")


def _slot(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS))


def _possible_partners(stars: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Sets of each candidate group (hub, set_id) that may be linked there: columns hub, part, set_id.

    Large groups are cut in parts, and every two parts meet once. Only bit sketches are
    compared, so that no more than the sets that are near each other need to be sent whole.
    """

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("hub", "ascending"), ("part", "ascending")]).combine_chunks()
        hub, part, sizes = (group[name].to_numpy() for name in ("hub", "part", "n_shingles"))
        edges = np.flatnonzero(np.concatenate(([True], (hub[1:] != hub[:-1]) | (part[1:] != part[:-1]), [True])))
        found = [may_have_partner(sizes[a:b], group["sketch"][a:b].to_pylist(), percent) for a, b in zip(edges, edges[1:], strict=False)]
        return group.select(["hub", "part", "set_id"]).filter(pa.array(np.concatenate(found)))

    size = stars.groupBy("hub").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    own = F.when(F.col("parts") == 1, 0).otherwise(F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
    placed = stars.join(size, "hub").withColumn("own", own)
    pairs = placed.select("hub", "set_id", "own", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    meets = (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).cast("long")
    rows = pairs.select("hub", "set_id", meets.alias("part")).join(classes.select("set_id", "n_shingles", "sketch"), "set_id")
    tasks = 1 + stars.count() // TASK_SKETCHES
    dealt = rows.withColumn("task", F.pmod(F.xxhash64("hub", "part"), F.lit(tasks)))
    return dealt.groupBy("task").applyInArrow(compare, "hub long, part long, set_id long")


def _verified_links(texts: DataFrame, possible: DataFrame, classes: DataFrame, percent: int, width: int) -> DataFrame:
    """Links (a, b) that join all truly linked sets within each part of a candidate group (hub, part, set_id)."""
    wanted = classes.join(possible.select("set_id").distinct(), "set_id", "left_semi").select(_slot("first_id").alias("slot"))
    # A filter of fixed size keeps most other texts from being read; what else it lets through finds no partner below.
    marks = wanted.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    filled = np.zeros(FILTER_BITS + 32768, bool)
    for mark in marks:
        at = (mark["bucket"] - 1) * 32768 + 1 if mark["bucket"] else 0
        bits = np.unpackbits(np.frombuffer(bytes(mark["bits"]), np.uint8), bitorder="little").astype(bool)
        filled[at : at + len(bits)] |= bits
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(filled))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_slots = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for block in blocks(iter([batch.filter(pa.array(open_slots[batch.column("slot").to_numpy()]))]), "text"):
                values, starts = shingle_sets(*utf8(block.column("text")), width)
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(values, starts)), _lists(values, starts)], ["set_id", "elements"])

    def verify(group: pa.Table) -> pa.Table:
        a, b = [], []
        group = group.sort_by([("hub", "ascending"), ("part", "ascending"), ("set_id", "ascending")]).combine_chunks()
        hub, part = group["hub"].to_numpy(), group["part"].to_numpy()
        edges = np.flatnonzero(np.concatenate(([True], (hub[1:] != hub[:-1]) | (part[1:] != part[:-1]), [True])))
        for start, end in zip(edges, edges[1:], strict=False):
            own = group.slice(start, end - start)
            ids, elements = own["set_id"].to_numpy(), own["elements"].combine_chunks()
            for one, other in linked(elements.flatten().to_numpy().view(np.uint64), np.concatenate(([0], np.cumsum(elements.value_lengths()))), percent):
                a.append(ids[one])
                b.append(ids[other])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    elements = texts.where("text is not null").select("text", _slot("doc_id").alias("slot")).mapInArrow(sets, "set_id long, elements array<long>")
    tasks = 1 + possible.count() // TASK_SETS
    dealt = possible.join(elements, "set_id").withColumn("task", F.pmod(F.xxhash64("hub", "part"), F.lit(tasks)))
    return dealt.groupBy("task").applyInArrow(verify, "a long, b long")


def linked(elements: np.ndarray, starts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all linked sets of a group, and no others.

    Sets are first compared with the group's first one; each set that this leaves open is
    compared with all others that may still be linked to it by their bit sketches.
    """
    sizes = np.diff(starts)
    common = np.add.reduceat(np.isin(elements, elements[: starts[1]]), starts[:-1])
    joined = common * 100 >= percent * (sizes + sizes[0] - common)
    component = np.where(joined, 0, np.arange(len(sizes)))
    links = [(0, int(i)) for i in np.flatnonzero(joined)[1:]]
    left = np.flatnonzero(~joined)
    if not len(left) or len(sizes) < 3:
        return links
    width = 1 << min(13, max(8, int(4 * np.median(sizes)).bit_length()))
    place = np.repeat(np.arange(len(sizes)), sizes)
    flat = place * width + (mix(elements) & np.uint64(width - 1)).astype(np.int64)
    bits = np.packbits(_odd_counts(flat, len(sizes), width), axis=1).view(np.uint64)
    for i in left:
        near = np.bitwise_count(bits ^ bits[i]).sum(axis=1, dtype=np.int64) <= allowed_difference(sizes + sizes[i], percent)
        for j in np.flatnonzero(near & (component != component[i])):
            if component[j] != component[i]:
                both = len(np.intersect1d(elements[starts[i] : starts[i + 1]], elements[starts[j] : starts[j + 1]], assume_unique=True))
                if both * 100 >= percent * (sizes[i] + sizes[j] - both):
                    component[component == component[j]] = component[i]
                    links.append((int(i), int(j)))
    return links


def _odd_counts(flat: np.ndarray, rows: int, width: int) -> np.ndarray:
    """Whether each cell occurs an odd number of times."""
    cells, counts = np.unique(flat, return_counts=True)
    out = np.zeros(rows * width, bool)
    out[cells[counts % 2 == 1]] = True
    return out.reshape(rows, width)
