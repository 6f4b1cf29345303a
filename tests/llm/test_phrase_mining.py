"""Set phrases against counts of every phrase of every text. All texts are made up for the tests."""

from __future__ import annotations

import glob
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from folio.llm import phrase_mining
from folio.llm.stored import LARGE_ROWS, stored
from folio.llm.words import mix


def all_phrases(rows, min_count, most, max_words=5):
    counts, total = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= own[p[i : i + k]]}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def test_phrases_equal_those_of_full_counts(spark):
    rng = random.Random(6)
    letters = ["Ebb", "ebb", "tide", "Flut", "é", "und", "x1", "the", "sea"]
    rows = [("".join(rng.choice(letters) + rng.choice([" "] * 9 + ["\t", ", ", "\n", ".", "  "]) for _ in range(rng.choice((0, 3, 60)))), rng.choice(["en", "de", None, "d\ne"])) for _ in range(200)]
    rows += [(None, "en"), ("", None), ("the open sea " * 30, "en"), ("the open sea " * 30, "en"), (". , \n", "xx")]
    frame = spark.createDataFrame([(t, l, i) for i, (t, l) in enumerate(rows)], "text string, lang string, n long").repartition(3)
    for min_count, most in ((3, 2000), (20, 5)):
        got = phrase_mining.set_phrases(phrase_mining.frequent_phrases(frame, min_count=min_count), most).collect()
        assert sorted(map(tuple, got)) == all_phrases(rows, min_count, most)
    assert phrase_mining.set_phrases(phrase_mining.frequent_phrases(frame.limit(0))).count() == 0


def test_filters_give_back_every_number():
    numbers = np.unique(mix(np.random.default_rng(3).integers(0, 1 << 63, 5000, dtype=np.uint64)))
    assert (mix(phrase_mining.unmix(numbers)) == numbers).all()
    for bits in (0, 1, 6):
        for part in range(1 << bits):
            own = numbers[(numbers >> np.uint64(63) >> np.uint64(0)) == part] if bits == 1 else numbers[numbers >> np.uint64(58) == part] if bits else numbers
            counts = np.arange(1, len(own) + 1)
            keys, read = phrase_mining.read_filter(part, bits, **phrase_mining.write_filter(own, counts, bits))
            assert (keys == own).all() and (read == counts).all()


def test_scores_are_exact_beyond_64_bits(spark):
    a, n = 10**9 + 7, 10**15 + 3
    row = [("en", ["open", "sea"], a, n, [3 * 10**9 + 1], [2 * 10**9 + 9], None)]
    frame = spark.createDataFrame(row, "lang string, words array<string>, f long, n long, firsts array<long>, rests array<long>, longer long")
    assert phrase_mining.set_phrases(frame).first().score == 1000 * a * n // ((3 * 10**9 + 1) * (2 * 10**9 + 9))


def test_tables_with_large_rows_have_small_row_groups(spark):
    rows = spark.range(0, 16, 1, 1).rdd.map(lambda r: (r.id, bytearray(os.urandom(3_000_000))))
    table = stored(spark.createDataFrame(rows, "id long, ids binary"), "large-rows", large_rows=True)
    folder = os.path.dirname(table.inputFiles()[0].removeprefix("file:"))
    groups = [f.row_group(i) for f in map(pq.read_metadata, glob.glob(f"{folder}/*.parquet")) for i in range(f.num_row_groups)]
    assert sum(g.num_rows for g in groups) == 16 and max(g.total_byte_size for g in groups) < 2 * LARGE_ROWS
