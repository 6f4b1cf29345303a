"""Text cleaning, ids, names, links and versions on exact inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from folio.functions.links import classify_links
from folio.functions.text import clean_names, clean_text, extract_id, paper_version


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).collect()[0].r


@pytest.mark.parametrize(
    "raw, want",
    [
        ("  low tide ", "low tide"),
        ("low\ntide", "low tide"),
        ("low   tide", "low tide"),
        ("\n one\n\n quay  of\nmany ", "one quay of many"),
        ("\ta\tb\n", "a\tb"),
        ("a\r\nb", "a\r b"),
        ("　wide ", "wide"),
        (None, ""),
    ],
)
def test_clean_text(spark, raw, want):
    assert one(spark, clean_text, raw) == want


def test_clean_text_is_idempotent(spark):
    df = spark.createDataFrame([(" a \n\n b\t c  ",), ("x  y",)], "v string")
    once = df.select(clean_text(F.col("v")).alias("v"))
    twice = once.select(clean_text(F.col("v")).alias("v"))
    assert once.collect() == twice.collect()


@pytest.mark.parametrize(
    "raw, want",
    [
        ("http://preprints.example.org/abs/1907.31415v3", "1907.31415v3"),
        ("https://preprints.example.org/abs/math/9912042", "math/9912042"),
        ("no path here", "no path here"),
        ("x/abs/y/abs/z", "x/abs/y/abs/z"),
        (" http://x/abs/1 ", "1 "),
    ],
)
def test_extract_id(spark, raw, want):
    assert one(spark, extract_id, raw) == want


@pytest.mark.parametrize(
    "pid, version",
    [
        ("2301.00001v1", 1), ("2301.00001v2", 2), ("2301.00001v10", 10), ("2301.00001", 1), ("cs/0001001v3", 3),
        ("solv-int/9901001", 9901001), ("av0", 1), ("av2v0", 20), ("av1.5", 15),
        ("v" + "9" * 30, 1),
    ],
)
def test_paper_version(spark, pid, version):
    assert one(spark, paper_version, pid) == version


def test_clean_names_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([([("Ilse Quay",), ("  Bo Marsh  ",), ("",), (None,), ("Ilse Quay",)],)],
                               "a array<struct<name:string>>")
    got = df.select(clean_names(F.col("a"), "name").alias("r")).collect()[0].r
    assert got == ["Ilse Quay", "Bo Marsh", "Ilse Quay"]


def test_classify_links_first_match_wins(spark):
    links = [
        ("https://github.com/u/r/paper.pdf", None, None, None),
        ("https://github.com/u/r", "alternate", None, "t"),
        ("https://gitlab.com/u/r", None, None, None),
        ("", "alternate", None, None),
        (None, None, None, None),
        ("http://x/abs/1", None, "application/pdf", None),
        ("http://x/other", "related", "text/html", None),
    ]
    df = spark.createDataFrame([(links,)], "l array<struct<_href:string,_rel:string,_type:string,_title:string>>")
    got = [tuple(r) for r in df.select(classify_links(F.col("l")).alias("r")).collect()[0].r]
    assert got == [
        ("https://github.com/u/r/paper.pdf", "pdf", ""),
        ("https://github.com/u/r", "abstract", "t"),
        ("https://gitlab.com/u/r", "code", ""),
        ("http://x/abs/1", "pdf", ""),
        ("http://x/other", "other", ""),
    ]
