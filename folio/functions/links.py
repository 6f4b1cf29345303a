"""Link typing and code-repository detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A repository URL on a recognized code host: scheme, host, a slash and one
# non-space character (space, tab, newline, form feed and carriage return are spaces).
CODE_URL_PATTERN = r"https?://(github\.com|gitlab\.com)/[^\t\n\f\r ]"


def classify_links(raw_links) -> Column:
    """Typed links from raw Atom links: empty hrefs dropped, the rest labelled.

    Case-sensitive, first match wins: 'pdf' (MIME type mentions pdf or href ends in
    .pdf), 'abstract' (rel is alternate), 'code' (href on github.com or gitlab.com),
    else 'other'. A NULL list gives [].
    """
    links = F.coalesce(raw_links if isinstance(raw_links, Column) else F.col(raw_links), F.array())
    kept = F.filter(links, lambda l: l["_href"].isNotNull() & (l["_href"] != F.lit("")))
    return F.transform(
        kept,
        lambda l: F.struct(
            l["_href"].alias("url"),
            link_type(l["_href"], l["_rel"], l["_type"]).alias("type"),
            F.coalesce(l["_title"], F.lit("")).alias("title"),
        ),
    )


def link_type(href: Column, rel: Column, mime: Column) -> Column:
    """Kind of one link: pdf, abstract, code or other."""
    href = F.coalesce(href, F.lit(""))
    return (
        F.when(F.coalesce(mime, F.lit("")).contains("pdf") | href.endswith(".pdf"), F.lit("pdf"))
        .when(F.coalesce(rel, F.lit("")) == F.lit("alternate"), F.lit("abstract"))
        .when(href.contains("github.com") | href.contains("gitlab.com"), F.lit("code"))
        .otherwise(F.lit("other"))
    )


def has_code_link(abstract: Column, comments: Column, links: Column) -> Column:
    """True when a link is typed 'code' or a repository URL appears in the text or a link URL."""
    links = F.coalesce(links, F.array())
    return (
        F.exists(links, lambda l: l["type"] == F.lit("code"))
        | F.coalesce(abstract, F.lit("")).rlike(CODE_URL_PATTERN)
        | F.coalesce(comments, F.lit("")).rlike(CODE_URL_PATTERN)
        | F.exists(links, lambda l: F.coalesce(l["url"], F.lit("")).rlike(CODE_URL_PATTERN))
    )
