"""Text cleaning and identifier rules as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space that trimming removes: U+0009..000D, 0020, 0085, 00A0, 1680,
# 2000..200A, 2028, 2029, 202F, 205F and 3000 (a Java regex character class body).
WHITE_SPACE = (
    "\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
# The same white space as characters, for trimming with btrim.
WHITE_SPACE_CHARS = "".join(
    chr(c)
    for c in [*range(0x0009, 0x000E), 0x0020, 0x0085, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
              0x202F, 0x205F, 0x3000]
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def clean_text(c) -> Column:
    """Strip, turn each newline into a space, collapse runs of spaces; NULL becomes ''.

    Inner tabs and carriage returns are kept on purpose: only newlines and spaces are
    folded, so ``"a\\r\\nb"`` becomes ``"a\\r b"``.
    """
    stripped = strip_ws(F.coalesce(_col(c), F.lit("")))
    return F.regexp_replace(F.regexp_replace(stripped, "\n", " "), " {2,}", " ")


def is_blank(c) -> Column:
    """True when the text is NULL or only Unicode white space."""
    return F.coalesce(strip_ws(_col(c)) == F.lit(""), F.lit(True))


def extract_id(c) -> Column:
    """Paper id from a feed id: what follows '/abs/' when it occurs exactly once, else the input."""
    parts = F.split(_col(c), "/abs/", -1)
    return F.when(F.size(parts) == 2, F.get(parts, 1)).otherwise(_col(c))


def clean_names(arr, field: str) -> Column:
    """Strip each element's ``field``, dropping NULL and empty results; order and repeats kept."""
    stripped = F.transform(F.coalesce(_col(arr), F.array()), lambda x: strip_ws(x[field]))
    return F.filter(stripped, lambda s: s.isNotNull() & (s != F.lit("")))


def fold_case(c) -> Column:
    """Unicode lower case, with dotted capital I folded to a plain i.

    Java maps U+0130 to 'i' plus a combining dot, which would hide keywords such as
    'BASELİNE'; translating it first keeps keyword matching letter-for-letter.
    """
    return F.lower(F.translate(F.coalesce(_col(c), F.lit("")), "İ", "i"))


def paper_version(c) -> Column:
    """Version number of a paper id, default 1.

    Takes the rightmost 'v' whose following characters hold a non-zero digit, reads all
    digits after it (other characters skipped) as a number; 1 when there is none or it
    does not fit a 64-bit integer.
    """
    tail = F.regexp_extract(_col(c), r"(?s)^.*v(.*[1-9].*)$", 1)
    digits = F.regexp_replace(tail, r"[^0-9]", "")
    return F.coalesce(digits.try_cast("bigint"), F.lit(1).cast("bigint"))


def base_id(c) -> Column:
    """Id without a final 'v' followed only by digits."""
    return F.regexp_replace(_col(c), r"v[0-9]+$", "")
