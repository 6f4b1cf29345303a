"""Decoding saved Atom responses: entries, namespaces, white space and whole-feed rejection."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from folio.session import scratch_path
from folio.sources.feeds import parse_feed_payloads, parse_rfc3339, read_feed_files, rejected_feeds, write_feed_files
from folio.operators.normalize import normalize_entries

# Feeds below are made up for the tests.
GOOD = """<?xml version="1.0" encoding="UTF-8"?>
<feed xmlns="http://www.w3.org/2005/Atom" xmlns:px="http://preprints.example.org/terms">
  <entry>
    <id>http://preprints.example.org/abs/1907.31415v3</id>
    <published>2019-07-21T05:06:07Z</published>
    <updated>2020-02-29T23:59:01Z</updated>
    <title>Tide tables from harbour microphones</title>
    <summary>Waves are loud;
      we count them at night.</summary>
    <author><name>Ilse Quay</name></author>
    <author><name>Bo Marsh</name></author>
    <category term="physics.ao-ph"/>
    <category term="eess.AS"/>
  </entry>
  <entry>
    <id>http://preprints.example.org/abs/2002.27182v2</id>
    <updated>2023-01-16T10:00:00.5+02:00</updated>
    <title>  A &amp; B  </title>
    <summary/>
    <px:comment>  Accepted &lt;ICML&gt; </px:comment>
    <px:doi> 10.1/x </px:doi>
    <link href="http://preprints.example.org/pdf/2002.27182v2" rel="related" type="application/pdf" title="pdf"/>
    <link href="" rel="alternate"/>
  </entry>
</feed>"""
EMPTY = '<feed xmlns="http://www.w3.org/2005/Atom"></feed>'
TRUNCATED = GOOD[:400]
BARE_DATE = GOOD.replace("2020-02-29T23:59:01Z", "2020-02-29")
IMPOSSIBLE = GOOD.replace("2020-02-29T23:59:01Z", "2023-02-30T10:00:00Z")


@pytest.fixture(scope="module")
def fetches(spark):
    rows = [
        (1, "q", 10, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 200, GOOD),
        (2, "q", 10, dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), 200, EMPTY),
        (3, "q", 10, dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc), 200, TRUNCATED),
        (4, "q", 10, dt.datetime(2024, 1, 4, tzinfo=dt.timezone.utc), 200, BARE_DATE),
        (5, "q", 10, dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc), 503, "<html>busy</html>"),
        (6, "q", 10, dt.datetime(2024, 1, 6, tzinfo=dt.timezone.utc), 200, None),
        (7, "q", 10, dt.datetime(2024, 1, 7, tzinfo=dt.timezone.utc), 200, IMPOSSIBLE),
    ]
    return spark.createDataFrame(
        rows, "fetch_id bigint, query string, max_results int, fetched_at timestamp, http_status int, body string"
    )


def test_entries_in_document_order(spark, fetches):
    rows = parse_feed_payloads(fetches).orderBy("fetch_id", "position").collect()
    assert [(r.fetch_id, r.position) for r in rows] == [(1, 0), (1, 1)]
    first, second = rows
    assert first.id == "http://preprints.example.org/abs/1907.31415v3"
    assert first.summary == "Waves are loud;\n      we count them at night."
    assert [a.name for a in first.author] == ["Ilse Quay", "Bo Marsh"]
    assert [c._term for c in first.category] == ["physics.ao-ph", "eess.AS"]
    assert first.comment is None and first.link == []
    assert second.title == "  A & B  "
    assert second.comment == "  Accepted <ICML> " and second.doi == " 10.1/x "
    assert second.updated == dt.datetime(2023, 1, 16, 8, 0, 0, 500000)
    assert [(l._href, l._type) for l in second.link] == [("http://preprints.example.org/pdf/2002.27182v2", "application/pdf"),
                                                         ("", None)]


def test_rejections_with_first_failing_reason(spark, fetches):
    got = {r.fetch_id: r.reason for r in rejected_feeds(fetches).collect()}
    assert got == {3: "malformed", 4: "bad_time", 5: "http_status", 6: "no_body", 7: "bad_time"}


def test_normalized_mock_entry(spark, fetches):
    rows = normalize_entries(parse_feed_payloads(fetches), keep=("fetch_id", "position")).orderBy("position").collect()
    p = rows[0]
    assert (p.id, p.title, p.abstract) == ("1907.31415v3", "Tide tables from harbour microphones",
                                            "Waves are loud; we count them at night.")
    assert p.authors == ["Ilse Quay", "Bo Marsh"] and p.categories == ["physics.ao-ph", "eess.AS"]
    q = rows[1]
    assert (q.title, q.comments, q.doi, q.abstract) == ("A & B", "Accepted <ICML>", "10.1/x", "")
    assert [tuple(l) for l in q.links] == [("http://preprints.example.org/pdf/2002.27182v2", "pdf", "pdf")]


def test_read_feed_files_matches_payloads_and_fails_whole(spark, fetches):
    good = fetches.where(F.col("fetch_id").isin(1, 2))
    folder = scratch_path(spark, "test-feed-files")
    write_feed_files(good, folder)
    from_files = read_feed_files(spark, folder)
    from_table = parse_feed_payloads(good).drop("position")
    assert sorted(map(repr, from_files.collect())) == sorted(map(repr, from_table.select(from_files.columns).collect()))

    bad_folder = scratch_path(spark, "test-feed-files-bad")
    write_feed_files(fetches.where(F.col("fetch_id").isin(1, 4)), bad_folder)
    with pytest.raises(Exception, match="unreadable feed file"):
        read_feed_files(spark, bad_folder).collect()
    assert os.path.isdir(folder)


ENTRY = "<entry><id>x</id><updated>{}</updated></entry>"


@pytest.mark.parametrize(
    "body, reason",
    [
        (EMPTY + EMPTY, "malformed"),
        (EMPTY + " and more", "malformed"),
        (EMPTY + "\n<!-- the end -->\n", None),
        ("<feed/>", None),
        (f"<feed><!-- <updated>soon</updated> -->{ENTRY.format('2021-03-04T05:06:07Z')}</feed>", None),
        (f"<feed>{ENTRY.format('<![CDATA[2021-03-04T05:06:07Z]]>')}</feed>", None),
        (f"<feed>{ENTRY.format('<![CDATA[soon]]>')}</feed>", "bad_time"),
        (f"<feed>{ENTRY.format('2021-03-04T05:06:07.123456789012Z')}</feed>", None),
        (f"<feed>{ENTRY.format('2021-03-04T05:06:07+19:00')}</feed>", None),
        (f"<feed>{ENTRY.format('2021-03-04T05:06:07+24:00')}</feed>", "bad_time"),
        ("<feed><entry><feed a='>'>x</feed></entry><feed/></feed>\n", None),
        ("<feed><feed></feed></feed><feed></feed>", "malformed"),
        ("<feed></feed><x/><feed/>", "malformed"),
        ("<?xml version='1.0'?>\n<feed/>", None),
    ],
)
def test_what_counts_as_one_good_document(spark, body, reason):
    frame = spark.createDataFrame([(1, "q", None, 200, body)], "fetch_id long, query string, fetched_at timestamp, http_status int, body string")
    assert [r.reason for r in rejected_feeds(frame).collect()] == ([reason] if reason else [])


def test_offsets_are_taken_off_the_time(spark):
    times = {"2021-03-04T05:06:07+19:30": "2021-03-03 09:36:07", "2021-03-04T05:06:07.25-23:59": "2021-03-05 05:05:07.25",
             "2021-03-04T05:06:07Z": "2021-03-04 05:06:07", "2021-02-29T05:06:07+01:00": None, "soon": None, "": None}
    frame = spark.createDataFrame([(t,) for t in times], "t string").select("t", parse_rfc3339(F.col("t")).cast("string").alias("at"))
    assert {r.t: r["at"] for r in frame.collect()} == times


def test_each_body_is_parsed_once(spark, fetches):
    for frame in (parse_feed_payloads(fetches), rejected_feeds(fetches)):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_xml") + plan.count("xmltostructs") == 1, plan
