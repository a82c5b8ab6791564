"""Extract the main text of web pages through the template that pages of one host share.

A template's tokens, elements and fixed texts, occur together: page by page they have the same
counts, so their occurrence vectors are equal. A vector over all pages of a host is kept as one
sum of page hashes times counts, which partial results add up to on the way. Tokens with equal vectors
form a class; classes that span most pages, or all pages of one layout, are the template. Its elements nest, and the text that
varies inside each is a slot. The slot with the most varying text holds the articles; headlines, leads and
further columns are often slots of their own, and belong to the article too.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loxlake.llm.markup import Block, Page, read_page
from loxlake.llm.url_filter import host_and_path
from loxlake.llm.tables import text_rows
from loxlake.session import fresh_folder

#: Pages of a host, or of one layout on it, from which a template is deduced, and the share of a host's pages that tokens
#: of all its layouts span.
LEAST_PAGES, LEAST_SHARE = 4, 0.5

#: Elements that hold labels (dates, names, counts) as well as prose, and the characters from which text in them is prose.
_CONTAINERS, LEAST_PROSE = frozenset("html body div section header center".split()), 40
#: An element that a slot inside it is widened to.
_ARTICLE = r"^(.*/(?:article|main)(?:\.[^/]*)?)(?:/.*)?$"
#: Elements around the whole page.
_PAGE = r"^/html(\.[^/]*)?(/body(\.[^/]*)?)?$"


def _hash(text: str) -> int:
    """A 48-bit hash that is the same in every process, and never 0."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=6).digest()) or 1


def _place(path: str, text: str) -> int:
    """A hash of a text where it stands: a template's notice may be part of an article elsewhere."""
    return _hash(f"{path} {text}")


def _is_prose(block: Block) -> bool:
    """Whether a text can belong to an article, unlike lists of links and short labels."""
    element = block.path.rsplit("/", 1)[-1].split(".")[0]
    return element == "h1" or not block.linked and (element not in _CONTAINERS or len(block.text) >= LEAST_PROSE)


def page_tokens(page: Page) -> dict[tuple[str, int], tuple[int, int, int]]:
    """(element path, text hash) to count, characters and those of prose; the hash of an element itself is 0."""
    texts = Counter((x.path, x.text, _is_prose(x)) for x in page.blocks if not x.framed)
    tokens: dict[tuple[str, int], tuple[int, int, int]] = {}
    for (path, text, prose), n in texts.items():
        before = tokens.get(key := (path, _place(path, text)), (0, 0, 0))
        tokens[key] = (before[0] + n, before[1] + n * len(text), before[2] + prose * n * len(text))
    return tokens | {(path, 0): (n, 0, 0) for path, n in Counter(page.elements).items()}


def _inside(path: Column, outer: Column) -> Column:
    """Whether an element is another one or inside it."""
    return F.startswith(F.concat(path, F.lit("/")), F.concat(outer, F.lit("/")))


def deduce_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per host with enough pages: ``host``, ``slot`` (path of the element with most text), ``skipped``, ``kept`` and ``fixed``.

    A slot inside an article element is widened to it. ``skipped`` lists slots that hold only labels and links,
    ``kept`` the slots with prose inside those, and ``fixed`` hashes of the template's own texts. All pages of a host count;
    they are reduced where they are read, so a host with a third of all pages stays spread out.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple[str, str, int], list[int]] = defaultdict(lambda: [0, 0, 0, 0])

        def result() -> pd.DataFrame:
            rows = [(*key, *values) for key, values in totals.items()]
            totals.clear()
            return pd.DataFrame(rows, columns=["host", "path", "text", "pages", "chars", "prose", "vector"])

        for batch in batches:
            for host, url, page in zip(batch["host"], batch["url"], batch["html"], strict=True):
                mark = _hash(f"{url} {page}")
                totals[host, "", 0][0] += 1
                for (path, text), (n, chars, prose) in page_tokens(read_page(page)).items():
                    total = totals[host, path, text]
                    total[0] += 1
                    total[1] += chars
                    total[2] += prose
                    total[3] = (total[3] + mark * n) % (1 << 48)
            if len(totals) > 200_000:
                yield result()
        yield result()

    rows = text_rows(pages, url=url_col, html=html_col).withColumn("host", host_and_path(F.col("url"))[0]).where("host <> ''")
    tokens = (rows.mapInPandas(count, "host string, path string, text long, pages long, chars long, prose long, vector long")
              .groupBy("host", "path", "text")
              .agg(F.sum("pages").alias("pages"), F.sum("chars").alias("chars"), F.sum("prose").alias("prose"),
                   (F.sum(F.col("vector").cast("decimal(38,0)")) % (1 << 48)).cast("long").alias("vector"))).checkpoint()
    hosts = tokens.where("path = ''").where(F.col("pages") >= LEAST_PAGES).select("host", F.col("pages").alias("host_pages"))
    common = F.col("pages") >= LEAST_SHARE * F.col("host_pages")
    spanning = (tokens.where("path <> ''").where(F.col("pages") >= LEAST_SHARE * LEAST_PAGES).join(hosts, "host")
                .withColumn("common", common).where(F.col("common") | (F.col("pages") >= LEAST_PAGES)))
    # a text that few pages share is a layout's own only if an element comes with it; else it is a passage of articles
    classes = (spanning.groupBy("host", "vector").agg(F.count("*").alias("size"), F.min("text").alias("least"))
               .where("size > 1"))
    template = (spanning.join(classes, ["host", "vector"]).where("common or least = 0")
                .select("host", "path", "text", "vector", "common").checkpoint())
    varying = (tokens.where("text <> 0").join(template.where("text <> 0"), ["host", "path", "text"], "left_anti")
               .groupBy("host", "path").agg(F.sum("chars").alias("chars"), F.sum("prose").alias("prose")))

    # each path's varying text belongs to the innermost template element around it
    parts = F.split(F.substring("path", 2, 1 << 30), "/")
    around = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.concat(F.lit("/"), F.array_join(F.slice(parts, 1, n), "/")))
    slots = (varying.select("host", F.col("path").alias("own"), "chars", (2 * F.col("prose") >= F.col("chars")).alias("told"),
                            F.explode(around).alias("path"))
             .join(template.where("text = 0").select("host", "path"), ["host", "path"])
             .groupBy("host", "own").agg(F.max("chars").alias("chars"), F.max("told").alias("told"),
                                         F.max_by("path", F.length("path")).alias("slot"))
             .groupBy("host", "slot").agg(F.sum("chars").alias("chars"), F.max("told").alias("told"))
             .groupBy("host").agg(F.max_by("slot", F.struct("chars", "slot")).alias("slot"),
                                  F.collect_list(F.when(F.col("told"), F.col("slot"))).alias("kept"),
                                  F.collect_list(F.when(~F.col("told"), F.col("slot"))).alias("skipped")))
    # labels between the paragraphs of an article belong to it
    apart = F.filter("skipped", lambda x: ~_inside(x, F.col("slot")) & ~F.exists("kept", lambda y: ~y.rlike(_PAGE) & _inside(x, y)))
    article = F.regexp_extract("slot", _ARTICLE, 1)
    parts_of_page = F.filter("kept", lambda x: ~x.rlike(_PAGE))
    outer = F.filter(parts_of_page, lambda x: ~F.exists(parts_of_page, lambda y: (x != y) & _inside(x, y)))
    slots = (slots.withColumn("skipped", apart).withColumn("outer", outer)
             .withColumn("kept", F.filter("kept", lambda x: F.exists("skipped", lambda y: _inside(x, y))))
             .withColumn("slot", F.when(article == "", F.col("slot")).otherwise(article)))
    # the outermost slots with prose tell layouts apart: texts on just their pages are notices, not parts of some articles
    layouts = (template.where("text = 0").join(slots.select("host", F.explode("outer").alias("path")), ["host", "path"])
               .select("host", "vector").distinct().withColumn("layout", F.lit(True)))
    fixed = (template.where("text <> 0").join(layouts, ["host", "vector"], "left").where("common or layout")
             .groupBy("host").agg(F.collect_list("text").alias("fixed")))
    return slots.join(fixed, "host", "left").select("host", "slot", "skipped", "kept",
                                                    F.coalesce("fixed", F.array().cast("array<long>")).alias("fixed"))


def _innermost(path: str, slots: Collection[str]) -> str | None:
    """The innermost of the slots that an element is in."""
    while path and path not in slots:
        path = path.rpartition("/")[0]
    return path or None


def main_text(page: str | None, slot: str | None, fixed: Collection[int] = (), skipped: Collection[str] = (),
              kept: Collection[str] = ()) -> str:
    """Blocks of the article in page order, one per line.

    If the template's slot is an article element, that element is taken whole. Otherwise all text outside menus and
    the like counts, except the template's own texts and its slots for labels and links. On a page that lacks the slot,
    and without one that is narrower than the page, the page's article elements come first.
    """
    found = [x for x in read_page(page).blocks if not x.framed]
    inside = [x for x in found if (x.path + "/").startswith(slot + "/")] if slot else []
    if inside and re.match(_ARTICLE, slot):
        return "\n".join(x.text for x in inside)
    articles = [] if inside and not re.match(_PAGE, slot) else [x for x in found if x.article]
    slots = {*skipped, *kept}
    return "\n".join(x.text for x in articles or found if articles or (
        _place(x.path, x.text) not in fixed and (not slots or _innermost(x.path, slots) not in skipped)))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every page, one row per input row.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts
    and comments. Null and empty pages have an empty text. Pages of hosts with few pages, and those without
    a host, are read by their elements alone. Other columns are ignored.
    """
    spark = pages.sparkSession
    place = fresh_folder(spark, "page-templates")
    deduce_templates(pages, url_col, html_col).write.parquet(place)
    templates = spark.read.parquet(place)  # a stored table has a known size: Spark broadcasts it if small

    @F.pandas_udf("string")
    def text(page: pd.Series, slot: pd.Series, *lists: pd.Series) -> pd.Series:
        return pd.Series([main_text(x, y, *(frozenset(() if z is None else z) for z in rest))
                          for x, y, *rest in zip(page, slot, *lists, strict=True)], dtype=object)

    rows = text_rows(pages, page_id=id_col, url=url_col, html=html_col).withColumn("host", host_and_path(F.col("url"))[0])
    return rows.join(templates, "host", "left").select("page_id", "url", text("html", "slot", "fixed", "skipped", "kept").alias("text"))
