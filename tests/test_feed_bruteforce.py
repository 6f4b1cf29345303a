"""Feed decoding compared with an independent decoder built on Python's XML parser."""

from __future__ import annotations

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import pytest

from folio.sources.feeds import parse_feed_payloads, rejected_feeds
from folio.sources.tables import read_table

RFC3339 = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def instant(text):
    if text is None:
        return None
    if not RFC3339.match(text):
        raise ValueError(text)
    t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def decode(body):
    """(reason, entries) of one response body, following the decoding rules directly."""
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return "malformed", []
    try:
        for el in root.iter():
            if local(el.tag) in ("published", "updated"):
                instant(el.text or "")
    except ValueError:
        return "bad_time", []
    out = []
    for entry in [c for c in root if local(c.tag) == "entry"]:
        fields = {}
        authors, cats, links = [], [], []
        for c in entry:
            name = local(c.tag)
            if name == "author":
                names = [g.text or "" for g in c if local(g.tag) == "name"]
                authors.append(names[0] if names else None)
            elif name == "category":
                cats.append(c.get("term"))
            elif name == "link":
                links.append((c.get("href"), c.get("rel"), c.get("type"), c.get("title")))
            elif name in ("id", "title", "summary", "comment", "doi", "journal_ref", "published", "updated"):
                fields[name] = c.text or ""
        out.append((
            fields.get("id"), fields.get("title"), fields.get("summary"),
            instant(fields.get("published")), instant(fields.get("updated")),
            tuple(authors), tuple(cats), tuple(links),
            fields.get("comment"), fields.get("doi"), fields.get("journal_ref"),
        ))
    return None, out


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_decoder_matches_python_xml(spark, data_root, which):
    fetches = read_table(spark, os.path.join(data_root, which), "feed_fetches")
    want_rows, want_rejected = [], {}
    for r in fetches.collect():
        if r.http_status != 200:
            want_rejected[r.fetch_id] = "http_status"
            continue
        if r.body is None:
            want_rejected[r.fetch_id] = "no_body"
            continue
        reason, entries = decode(r.body)
        if reason:
            want_rejected[r.fetch_id] = reason
            continue
        want_rows += [(r.fetch_id, i) + e for i, e in enumerate(entries)]
    got_rows = []
    for r in parse_feed_payloads(fetches).collect():
        got_rows.append((r.fetch_id, r.position, r.id, r.title, r.summary, r.published, r.updated,
                         tuple(a.name for a in r.author), tuple(c._term for c in r.category),
                         tuple((l._href, l._rel, l._type, l._title) for l in r.link),
                         r.comment, r.doi, r.journal_ref))
    assert sorted(map(repr, got_rows)) == sorted(map(repr, want_rows))
    got_rejected = {r.fetch_id: r.reason for r in rejected_feeds(fetches).collect()}
    assert got_rejected == want_rejected
