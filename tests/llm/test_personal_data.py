"""Personal data against regular expressions that state each fixed form. All texts, numbers and secrets are made up for the tests."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from folio.llm.personal_data import FORMS, find_personal_data, find_spans, mask_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, value):
    number = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number)))
        return 12 <= len(number) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(number) <= 15


def by_patterns(text):
    found = [(m.start(), k, m.end()) for k, kind in enumerate(FORMS) for m in re.finditer(PATTERNS[kind], text) if fits(kind, m[0])]
    return [(FORMS[k], start, end) for start, k, end in sorted(found)]


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="a@.-+1205 ()_:/é", max_size=60) | st.lists(st.sampled_from(["4111 1111 1111 1111", "10.0.0.7", "+1 (555) 010-4477", "x.y@z.example", ".", "@", " ", "-", "3", "300."]), max_size=9).map("".join))
def test_fixed_forms_equal_their_patterns(text):
    assert [s for s in find_spans(text) if s[0] in FORMS] == by_patterns(text)


def test_cued_values():
    def found(text):
        return [(kind, text[start:end]) for kind, start, end in find_spans(text)]

    assert found('token = "ab12cd34ef56" and Password: tides4ever!') == [("secret", "ab12cd34ef56"), ("secret", "tides4ever!")]
    assert found("IBAN GB82 WEST 1234 5698 7654 32.") == [("account", "GB82 WEST 1234 5698 7654 32")]
    assert found("IBAN: GB83 WEST 1234 5698 7654 32") == found("the password is secret: tides") == found("on account of 12 boats") == []
    assert found("ftp://mo:tide7@host/x") == [("login", "mo:tide7")]


def test_rows_and_masks(spark):
    long = "ebb " * 100_000 + "mo@tides.example"
    rows = [(1, None, "a"), (1, None, "a"), (2, "", "b"), (3, "é mo@tides.example, 10.0.0.7", "c"), (4, long, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = find_personal_data(docs).collect()
    assert sorted((r.row.doc_id, len(r.spans)) for r in found) == [(1, 0), (1, 0), (2, 0), (3, 2), (4, 1)]
    assert next(r.spans[0].start for r in found if r.row.doc_id == 4) == 400_000
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {1: None, 2: "", 3: "é <email>, <ip>", 4: "ebb " * 100_000 + "<email>"}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_long_digit_runs_take_little_time():
    text = "1" * 200_000 + "." + "2" * 200_000 + " +" + "3 " * 100_000 + "a" * 200_000 + "@"
    assert find_spans(text) == []
    random.seed(1)
    mixed = "".join(random.choice("0123456789. -+@a") for _ in range(20_000))
    assert [s for s in find_spans(mixed) if s[0] in FORMS] == by_patterns(mixed)
