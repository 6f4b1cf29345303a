"""The main text of web pages, told from what a site repeats around it.

The pages of a host are merged into one tree of styled elements. A branch whose text is
much the same on all pages says little about any of them: its importance is one less the
entropy of its blocks over the pages, as a share of the most possible.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.page_blocks import read_blocks
from folio.llm.stored import stored
from folio.llm.url_filter import url_parts

BLOCKS = "array<struct<main: boolean, branch: long, content: long, text: string>>"
#: Into so many parts the blocks of each branch are dealt.
PARTS = 32


def extract_text(pages: DataFrame, min_importance: float = 0.4, min_pages: int = 4) -> DataFrame:
    """The article of every row of ``pages`` (url, html, any other columns).

    Elements that are menus, footers, sidebars, adverts, forms, scripts or comments by their
    markup are left out. All others form the site's tree, which decides what goes as text of
    the site (see ``site_blocks``); a heading is compared together with the block that it heads. Of what is left, the text in ``article`` and ``main``
    elements is taken, or all if these hold the smaller part. A page of which the tree
    leaves nothing keeps what these elements hold.

    Returns row (struct of the page's columns but for html) and text: the blocks in page
    order, one to a line, each with single spaces. It is empty if nothing is left, or if
    html is null or empty. A null url counts as a host of its own.
    """
    others = F.struct(*[pages[c] for c in pages.columns if c != "html"]).alias("row")
    inputs = pages.select(others, url_parts(pages["url"].cast("string"))[0].alias("host"), F.coalesce(pages["html"].cast("string"), F.lit("")).alias("html"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("main", pa.bool_()), ("branch", pa.int64()), ("content", pa.int64()), ("text", pa.string())]))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [[dict(zip(("main", "branch", "content", "text"), b)) for b in read_blocks(html.as_py())] for html in part.column("html")]
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("host"), pa.array(found, kind)], ["row", "host", "blocks"])

    schema = inputs.select("row", "host", F.array().cast(BLOCKS).alias("blocks")).schema
    parsed = stored(inputs.mapInArrow(parse, schema).withColumn("page", F.monotonically_increasing_id()), "page-blocks")
    each = parsed.select("page", "host", F.xxhash64("blocks.text").alias("copy"), F.posexplode("blocks").alias("place", "block"))
    blocks = each.select("page", "host", "copy", "place", "block.main", "block.branch", "block.content")
    site = blocks.join(site_blocks(blocks, min_importance, min_pages), ["host", "branch", "content"], "left_semi")
    # Stored, so that its size is known: where few pages have site text, the texts of all need not be sent to meet it.
    places = stored(site.groupBy("page").agg(F.collect_list("place").alias("site")), "site-blocks")
    marked = parsed.join(places, "page", "left")
    left = F.when(F.col("site").isNull(), F.col("blocks")).otherwise(F.filter("blocks", lambda x, i: ~F.array_contains("site", i)))
    parts = marked.select("row", left.alias("left"), F.filter("blocks", lambda x: x["main"]).alias("article"))
    parts = parts.withColumn("main", F.filter("left", lambda x: x["main"]))
    held, whole = (F.length(F.array_join(F.col(name)["text"], "")) for name in ("main", "left"))
    chosen = F.when(F.size("left") == 0, F.col("article")).when(held * 2 >= whole, F.col("main")).otherwise(F.col("left"))
    return parts.select("row", F.array_join(chosen["text"], "\n").alias("text"))


def site_blocks(blocks: DataFrame, min_importance: float, min_pages: int) -> DataFrame:
    """Which ``blocks`` (host, copy, main, branch, content) are text of the site: host, branch, content.

    A block goes if its branch, or the block itself within its branch, is on ``min_pages``
    pages of the host or more and has an importance below ``min_importance``. In the main
    part, where markup speaks for a block, half of that is enough to stay. Pages with the
    same ``copy`` count once, so an article is not taken for site text for being stored often.
    """
    seen = blocks.select("host", "copy", "main", "branch", "content").distinct()
    pages = seen.select("host", "branch", "copy").distinct().groupBy("host", "branch").agg(F.count("*").alias("pages"))
    contents = seen.groupBy("host", "branch", "main", "content").agg(F.count("*").alias("n"))
    sums = contents.groupBy("host", "branch").agg((F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("entropy"))
    known = pages.where(F.col("pages") >= max(min_pages, 2)).join(sums, ["host", "branch"])
    least = F.when(F.col("main"), min_importance / 2).otherwise(min_importance)
    low = 1 - F.col("entropy") / F.log("pages") < least
    repeated = (F.col("n") >= min_pages) & (1 - F.log("n") / F.log("pages") < least)
    # A branch may hold most blocks of a host, so its blocks are dealt over several parts, to each of which it goes.
    dealt = contents.withColumn("part", F.pmod("content", F.lit(PARTS)))
    known = known.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    return dealt.join(known, ["host", "branch", "part"]).where(low | repeated).select("host", "branch", "content")
