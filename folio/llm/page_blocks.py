"""Reading a page's markup into blocks of visible text with their place in the page."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end a block of text where they begin and end.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: An open element that ends where one of these begins.
ENDED_BY = {
    "p": BLOCKS - {"body", "html", "head", "td", "th", "tr", "option"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "head": {"body"},
}
#: Where the search for such an element stops.
SCOPES = frozenset("article aside body div dl footer form header html main nav ol section table ul".split())
#: Elements that hold no part of an article.
ASIDE = frozenset(
    "aside audio button canvas datalist dialog embed footer form head iframe input menu nav noscript object script select style svg template textarea title video".split()
)
MAIN = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt summary".split())
#: Words in classes, ids and roles that mark menus, notices, adverts and the like, in names that have no others but ``PLACES``.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disclaimer discussion disqus footer gdpr login menu modal nav navbar navigation newsletter notice notification paywall popup promo promoted promotion "
    "recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar widget".split()
)
#: Marks that a page's head bears, but also the head of an article.
HEAD = frozenset(("header", "masthead", "topbar"))
#: Marks of elements whose articles are comments or teasers; in others an article is the page's own.
TEASERS = frozenset(
    "ad ads advert adverts advertisement advertising comment comments complementary discussion disqus promo promoted promotion "
    "recommended related replies reply respond sidebar sponsor sponsored widget".split()
)
#: Words that say where an element is or what it holds: ``comments-area`` is a mark, ``with-sidebar`` is none.
PLACES = frozenset("area bar block bottom box container entry inner item items left list main outer page post posts primary right section secondary site thread top wrap wrapper".split())


def marks_of(names: str) -> set[str]:
    """Marks in the names (classes, ids, roles) of an element; a name with other words may say anything."""
    found: set[str] = set()
    for name in names.lower().split():
        own = set(re.findall("[a-z]+", name))
        if own <= MARKS | HEAD | PLACES:
            found |= own - PLACES
    return found


def number_of(*parts: str | int) -> int:
    """A 64-bit number that stands for ``parts``, the same in every process."""
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class PageReader(HTMLParser):
    """Collects ``blocks``: (whether in an article or main element, number of the path of elements, text) and which are headings."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[bool, int, str]] = []
        self.headings: list[bool] = []
        self.open: list[tuple[str, int, bool, int]] = []  # name, left out (1: but for articles), in the main part, number of the path
        self.count: Counter[str] = Counter()  # open elements by name
        self.text: list[str] = []

    def end(self, at: int) -> None:
        """Close all open elements from place ``at`` on."""
        self.count.subtract(e[0] for e in self.open[at:])
        del self.open[at:]

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append((bool(self.open) and self.open[-1][2], self.open[-1][3] if self.open else 0, text))
            self.headings.append(any(self.count[name] > 0 for name in HEADINGS))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            for at in range(len(self.open) - 1, -1, -1):
                if tag in ENDED_BY.get(self.open[at][0], ()):
                    self.end(at)
                    break
                if self.open[at][0] in SCOPES:
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, out, main, path = self.open[-1] if self.open else ("", 0, False, 0)
        values = dict(attrs)
        classes = values.get("class") or ""
        if tag not in ("html", "body") and out < 2:
            marks = marks_of(" ".join((classes, values.get("id") or "", values.get("role") or ""))) if attrs else set()
            hidden = "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in (values.get("style") or "").replace(" ", "").lower()
            if hidden or (tag in ASIDE and tag not in ("footer", "form")) or (tag not in MAIN and marks & TEASERS):
                out = 2
            elif tag in MAIN:
                out = 0
            elif tag in ASIDE or marks & MARKS or (not main and (tag == "header" or marks & HEAD)):
                out = 1
        if tag in BLOCKS:
            path = number_of(path, tag, *sorted(re.sub(r"\d+", "", classes).split()))
        self.open.append((tag, out, main or tag in MAIN, path))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if self.count[tag] <= 0:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.end(at)
                return
            if self.open[at][0] in SCOPES and tag not in SCOPES:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def read_blocks(html: str) -> list[tuple[bool, int, int, str]]:
    """Visible text blocks of a page in order, without those that its markup sets apart from the article.

    Each is (whether in an article or main element, number of its path of elements, number of
    its content, text). Headings such as "Introduction" are the same on many pages, so the
    content of a heading is its text with the next block that is none, or else the last one before,
    in or outside such elements as the heading itself.
    """
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.flush()
    blocks = list(zip(reader.blocks, reader.headings))
    near = {main: text for (main, _, text), heading in blocks if not heading}  # at first the last ones of either kind
    found = []
    for (main, path, text), heading in reversed(blocks):
        if not heading:
            near[main] = text
        found.append((main, path, number_of(text, near.get(main, "")) if heading else number_of(text), text))
    return found[::-1]
