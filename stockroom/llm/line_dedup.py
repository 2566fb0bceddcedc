"""Removal of boilerplate lines by their frequency within a site.

A menu, a licence note or a cookie banner stands on many pages of one site and is rare elsewhere,
so each line is judged against the pages of its own site.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.text import WORD, stored

#: A line is boilerplate if more than this share of its site's pages contain it ...
MAX_PAGE_SHARE = 0.1
#: ... and at least this many pages do, so that a site of a few pages keeps its text.
MIN_PAGES = 5


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def boilerplate_lines(docs: DataFrame, site: str = "source", max_page_share: float = MAX_PAGE_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per site that has boilerplate: ``site`` and ``line_keys``, hashes of those lines.

    A page that a site repeats in whole counts once, else the text of a much-copied page would
    look like boilerplate.  A site's array holds at most its mean number of lines per page
    divided by ``max_page_share``.
    """
    keys = F.transform(F.filter(_lines(F.col("text")), lambda x: x.rlike(WORD)), _line_key)
    pages = stored(docs.select(F.col(site).alias("site"), F.array_sort(F.array_distinct(keys)).alias("keys"))
                   .distinct(), "site-pages")
    totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    counts = (pages.select("site", F.explode("keys").alias("line_key"))
              .groupBy("site", "line_key").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages))
    frequent = (counts.join(totals.withColumnRenamed("site", "total_site"),
                            F.col("site").eqNullSafe(F.col("total_site")))
                .where(F.col("pages") > max_page_share * F.col("site_pages")))
    return frequent.groupBy("site").agg(F.collect_list("line_key").alias("line_keys"))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_page_share: float = MAX_PAGE_SHARE,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """Remove boilerplate lines from ``text``; all rows and all other columns stay as they are.

    ``docs`` needs ``text`` and the site column.  Lines end at a newline and are compared
    without the white space around them; blank lines are never removed.  A NULL text stays
    NULL, a text of nothing but boilerplate becomes empty, and rows without a site form a site
    of their own.  An empty table gives an empty one.
    """
    drops = stored(boilerplate_lines(docs, site, max_page_share, min_pages), "boilerplate").select(
        F.struct("site", "line_keys").alias("_boilerplate"))
    joined = docs.join(drops, docs[site].eqNullSafe(F.col("_boilerplate.site")), "left")
    kept = F.filter(_lines(docs["text"]), lambda x: ~(
        x.rlike(WORD) & F.array_contains(F.col("_boilerplate.line_keys"), _line_key(x))))
    text = F.when(F.col("_boilerplate").isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
