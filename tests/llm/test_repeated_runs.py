"""Repeated runs against a search that compares every word with every later one. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from folio.llm.repeated_runs import PRIME, collapse_runs, find_runs, inverse, run_report, transform


def all_runs(words, shortest=12):
    """(start, length, period) of every run, by trying all periods from the smallest."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end - start + period >= shortest:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_texts():
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "tide " * 12, "Tide tide " * 6, "ebb " * 11, "a b c " * 700]
    for _ in range(150):
        own = [f"w{rng.randrange(rng.choice((2, 3, 40)))}" for _ in range(rng.choice((13, 40, 150)))]
        if rng.random() < 0.7:
            at = rng.randrange(len(own))
            period = 1 + (len(own) - at) // rng.randrange(2, 7)
            own = [w if i < at else own[at + (i - at) % period] for i, w in enumerate(own)]
        texts.append(" ".join(own))
    short, long = ["a"], ["a", "b"]
    while len(long) < 300:  # a word in which runs with many periods overlap
        short, long = long, long + short
    return [*texts, " ".join(long), texts[20], texts[20]]


def test_transform_is_undone():
    rows = np.random.default_rng(1).integers(0, PRIME, (3, 64)).astype(np.uint64)
    assert (inverse(transform(rows)) == rows).all()


def test_runs_equal_those_of_all_periods(spark):
    texts = made_texts()
    frame = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = collapse_runs(frame)
    report = {r.doc_id: r for r in run_report(found).collect()}
    got = {r.row.doc_id: r for r in found.collect()}
    assert set(got) == set(range(len(texts)))
    for i, text in enumerate(texts):
        own = (text or "").split()
        runs = all_runs(own)
        assert [tuple(r) for r in got[i].runs] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i].row.text == " ".join(w for k, w in enumerate(own) if k not in gone)
        best = min(((-length, start, period) for start, length, period in runs), default=None)
        shown = (report[i].start, report[i].length, report[i].period, report[i].exponent_milli)
        assert shown == ((best[1], -best[0], best[2], -best[0] * 1000 // best[2]) if best else (None,) * 4)
        assert report[i].runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
    assert collapse_runs(frame.limit(0)).count() == 0


def test_very_long_runs():
    once = np.random.default_rng(2).integers(1, 1 << 60, 70_000, dtype=np.uint64)
    for period in (1, 7, 70_000):
        words = np.resize(once[:period], 200_000)
        assert find_runs(words, np.array([0, len(words)])).tolist() == [[0, 0, 200_000, period]]
    with pytest.raises(ValueError):
        find_runs(once, np.array([0, len(once)]), min_length=8)
