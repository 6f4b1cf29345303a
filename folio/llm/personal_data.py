"""Finding personal data in texts: addresses, cards, phone numbers, accounts, secrets and logins.

One automaton reads a text once and stops at anchors: an at-sign, the first digits of a
number, ``://``, or a word that announces an identifier. A small parser for each kind then
finds where the value around the anchor begins and ends, and checks it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from string import digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.words import blocks, column

#: Kinds that have a fixed form, in the order in which spans with the same start are listed.
FORMS = ("email", "ip", "card", "phone")
#: Kinds that only the words or signs around a value tell.
CUED = ("account", "secret", "login")

SPANS = "array<struct<kind: string, start: int, end: int>>"

#: Words that announce an account or document number.
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta", "passport", "ssn")
#: Words that announce a secret.
SECRET_CUES = ("password", "passwd", "pwd", "secret", "token", "api_key", "api-key", "apikey")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"(?:[ \t]{0,3}(?:number|no|nr|code)\b\.?)?[ \t]{0,3}[:=#]?[ \t]{0,3}([A-Za-z]{0,2}[0-9](?:[ -]?[0-9A-Z])*+)")
_SECRET = re.compile(r"""["']?[ \t]{0,3}[:=][ \t]{0,3}["']?([^\s"'<>,;]{8,})""")
_LOGIN = re.compile(r"([^\s/?#@:]+:[^\s/?#@]+)@")


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    anchors = {"@": "email", "://": "login"}
    anchors |= {f"{a}.{b}": "ip" for a in digits for b in digits}
    anchors |= {f"{a}{between}{b}": "card" for a in digits for between in ("", " ", "-") for b in digits}
    anchors |= {f"+{a}": "phone" for a in digits}
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        anchors |= {form: kind for cue in cues for form in (cue, cue.capitalize(), cue.upper())}
    for anchor, kind in anchors.items():
        found.add_word(anchor, (kind, len(anchor)))
    found.make_automaton()
    return found


def luhn(number: str) -> bool:
    """Whether the check digit that ends a card number fits the digits before it."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _valid_card(text: str) -> bool:
    number = text.replace(" ", "").replace("-", "")
    return 12 <= len(number) <= 19 and luhn(number)


def _valid_ip(text: str) -> bool:
    return all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in text.split(".")))


def _valid_account(text: str) -> bool:
    """An international account number whose check digits fit, or any other with six digits or more."""
    number = text.replace(" ", "").replace("-", "")
    if re.fullmatch(r"[A-Z]{2}[0-9]{2}[0-9A-Z]{11,30}", number):
        return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1
    return 6 <= sum(c in digits for c in number) and len(number) <= 34


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in a text, in characters, by start and kind.

    Spans of one kind never overlap. A cued value that overlaps one with a fixed form is left out.
    """
    found, past = [], dict.fromkeys((*FORMS, *CUED), 0)
    for last, (kind, size) in _anchors().iter(text):
        start, free = last - size + 1, past[kind]
        if start < free:
            continue
        if kind == "email":
            begin = start
            while begin > free and text[begin - 1] in _LOCAL:
                begin -= 1
            domain = _DOMAIN.match(text, start + 1) if begin < start else None
            if domain:
                past[kind] = domain.end()
                found.append((kind, begin, domain.end()))
        elif kind in FORMS:
            if kind == "ip":
                while start > free and text[start - 1] in digits:
                    start -= 1
            value = {"ip": _IP, "card": _CARD, "phone": _PHONE}[kind].match(text, start)
            if value:
                past[kind] = value.end()
                valid = {"ip": _valid_ip, "card": _valid_card, "phone": lambda t: 9 <= sum(c in digits for c in t) <= 15}[kind]
                if valid(value[0]):
                    found.append((kind, start, value.end()))
        elif kind == "login" or not text[max(start - 1, 0) : start].isalnum():
            value = {"account": _ACCOUNT, "secret": _SECRET, "login": _LOGIN}[kind].match(text, last + 1)
            if value and (kind == "login" or (_valid_account(value[1]) if kind == "account" else any(c in digits for c in value[1]))):
                past[kind] = value.end(1)
                found.append((kind, *value.span(1)))
    fixed = [s for s in found if s[0] in FORMS]
    cued = [s for s in found if s[0] in CUED and not any(a < s[2] and s[1] < b for _, a, b in fixed)] if len(fixed) < len(found) else []
    order = (*FORMS, *CUED)
    return sorted(fixed + cued, key=lambda s: (s[1], order.index(s[0]), s[2]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text of ``docs`` (text, any other columns).

    Returns row (struct of the document's columns) and spans: kind, start and end (exclusive)
    of each finding, in characters, by start. Whole texts are read. A null or empty text has
    no spans; repeated rows each get their own.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(text.as_py() or "")] for text in column(block, "text")]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(spans, kind)], ["row", "spans"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.mapInArrow(search, rows.select("row", F.array().cast(SPANS).alias("spans")).schema)


def of_kinds(spans: str, *kinds: str) -> Column:
    """The spans of some kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each finding in ``text`` replaced by its kind in angle brackets, such as ``<email>``.

    Findings that overlap are replaced together, by the kind of the first. Other columns and null texts stay as they are.
    """
    found = find_personal_data(docs)
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def add(done: Column, span: Column) -> Column:
        text = F.col("row.text")
        before = text.substr(done["at"] + 1, span["start"] - done["at"])
        fresh = F.struct(F.concat(done["out"], before, F.lit("<"), span["kind"], F.lit(">")).alias("out"), span["end"].alias("at"))
        joined = F.struct(done["out"].alias("out"), F.greatest(done["at"], span["end"]).alias("at"))
        return F.when(span["start"] >= done["at"], fresh).otherwise(joined)

    masked = F.aggregate("spans", start, add, lambda done: F.concat(done["out"], F.col("row.text").substr(done["at"] + 1, F.length("row.text"))))
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("row.text"))
    return found.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
