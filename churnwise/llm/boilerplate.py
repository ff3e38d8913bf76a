"""Removal of lines that a site repeats on many of its pages.

Lines are judged within their host: the share of the host's pages that contain a
line decides. Pages with the same text count once, so copies of a page do not
make its own lines look like boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

# On hosts with hundreds of pages, ordinary lines that recur are on up to 4.7 % of them, site lines on 8.6 % or more.
SITE_RATIO = 0.065
# Two pages that share lines may be near copies of each other; a third page shows a habit of the site.
LEAST_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, host_col: str, text_col: str, ratio: float,
                      min_pages: int) -> DataFrame:
    """``host, lines``: hashes of the lines on more than ``ratio`` of the host's pages.

    A host has at most (lines per page / ``ratio``) of them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = F.array_distinct(F.transform(F.filter(_lines(text), lambda s: F.trim(s) != ""), _line_key))
    host = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    page = pages.select(host.alias("host"), F.xxhash64(text).alias("key"), F.hash(text).alias("key2"), keys.alias("lines"))
    distinct = page.groupBy("host", "key", "key2").agg(F.first("lines").alias("lines"))
    # one count per host travels as a line of its own, so that totals and lines need one pass
    counted = (distinct.select("host", F.explode(F.concat(F.col("lines"), F.array(F.lit(None).cast("bigint")))).alias("line"))
               .groupBy("host", "line").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages))
    counted = stored(counted, "line-counts")
    totals = counted.where(F.col("line").isNull()).select("host", F.col("pages").alias("total"))
    return (counted.where(F.col("line").isNotNull()).join(totals, "host")
            .where(F.col("pages") > F.col("total") * F.lit(ratio))
            .groupBy("host").agg(F.collect_set("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, host_col: str = "source", text_col: str = "text",
                     ratio: float = SITE_RATIO, min_pages: int = LEAST_PAGES) -> DataFrame:
    """``pages`` with boilerplate lines removed from ``text_col``, plus ``lines_dropped``.

    A line is boilerplate when more than ``ratio`` of its host's distinct pages,
    and at least ``min_pages``, contain it, white space around it aside. Blank
    lines stay. A page of nothing but boilerplate keeps its text: it is a copy or
    a template page, which is for deduplication to decide. Null texts stay null,
    null hosts count as one host, every input row gives one row, and all columns
    keep their names. An input column ``lines_dropped`` is replaced.
    """
    found = stored(boilerplate_lines(pages, host_col, text_col, ratio, min_pages), "boilerplate")
    # the stored table's size is known, so Spark copies it to all tasks only where it is small
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"))
    key = F.coalesce(F.col(f"page.{host_col}").cast("string"), F.lit(""))
    joined = rows.join(found, key == F.col("host"), "left")
    text = F.col(f"page.{text_col}")
    split = _lines(text)
    kept = F.filter(split, lambda s: ~F.array_contains(F.col("lines"), _line_key(s)) | (F.trim(s) == ""))
    some = F.exists(kept, lambda s: F.trim(s) != "")
    touched = joined.select("page", F.when(F.col("lines").isNotNull() & some, kept).alias("kept"), F.size(split).alias("n"))
    changed = F.col("kept").isNotNull() & (F.size("kept") < F.col("n"))
    new_text = F.when(changed, F.array_join("kept", "\n")).otherwise(text)
    others = [F.col(f"page.`{c}`") for c in pages.columns]
    return touched.select(
        *[new_text.alias(c) if c == text_col else o for c, o in zip(pages.columns, others) if c != "lines_dropped"],
        F.when(changed, F.col("n") - F.size("kept")).otherwise(0).cast("bigint").alias("lines_dropped"))
