"""Removal of boilerplate lines by how often they occur on a site.

A line that many of a site's pages repeat (menus, notices, licence
texts) says nothing about a page. For every host the pages holding a line are
counted and divided by the host's pages; lines above the ratio are dropped from
all of the host's pages. Copies and near copies of a page must not vote their own
text out: equal pages count once, and pages that consist mostly of repeated
lines do not count, since they repeat each other and not the site. Only native
expressions run, and no page's text is shuffled unless the lines to drop outgrow a
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.llm.storage import read_documents, stored

#: Whole sentences hardly ever recur on a site, and headings or short replies ("Introduction", "Thank you.") on a few
#: pages in a thousand. What one page in a hundred repeats comes from the site.
MAX_PAGE_SHARE = 0.01
MIN_PAGES = 5
#: A page counts as a near copy of others if repeated lines hold this share of its phrases of five words. Versions of
#: a text share only some of their lines with all others, and what a site repeats is mostly shorter than a phrase.
COPIED_SHARE = 0.5
PHRASE_WORDS = 5

_LINES = "_page_lines"
_DROPPED = "_boilerplate_lines"
_HOST = "_boilerplate_host"


def _line_key(line: Column) -> Column:
    """A line's 64-bit key; white space around the line does not matter."""
    return F.xxhash64(F.trim(line))


def _phrases(line: Column) -> Column:
    """How many phrases of ``PHRASE_WORDS`` words a line holds."""
    line = F.trim(line)
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" ")))
    return F.greatest(spaces + 2 - PHRASE_WORDS, F.lit(0))


def _frequent(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """Per host, a list of the lines on more than ``max_share`` of its ``pages`` (``host``, ``lines``: an array of keys)."""
    # NULL stands for the page itself.
    counted = pages.select("host", F.explode(F.array_append("lines", F.lit(None))).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("pages"))
    frequent = counted.where(F.col("line").isNull() | (F.col("pages") >= min_pages))
    totals = frequent.where("line IS NULL").select("host", F.col("pages").alias("total"))
    return (
        frequent.where("line IS NOT NULL")
        .join(totals, "host")
        .where(F.col("pages") > max_share * F.col("total"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("frequent"))
    )


def boilerplate_lines(
    pages: DataFrame, host_col: str, text_col: str, max_share: float = MAX_PAGE_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Per host, the keys of the lines that more than ``max_share`` of its pages hold.

    A line must be on ``min_pages`` pages at least, so small sites keep their
    texts. A page counts once however often it repeats a line, and pages of the
    same lines count as one, whatever their order and white space. Then the lines
    found are counted again without the pages that are near copies of others: those
    of whose phrases they hold ``COPIED_SHARE``. Each host's list is bounded: it has
    at most (mean lines of a page) / ``max_share`` keys.
    """
    lines = F.filter(F.split(F.col(text_col), "\n"), lambda line: F.trim(line) != "")
    keyed = F.array_sort(F.array_distinct(F.transform(lines, lambda line: F.struct(_line_key(line).alias("key"), _phrases(line).alias("size")))))
    known = pages.where(F.col(host_col).isNotNull()).select(F.col(host_col).alias("host"), keyed.alias("keyed"))
    distinct = stored(
        known.select("host", F.transform("keyed", lambda line: line["key"]).alias("lines"), F.transform("keyed", lambda line: line["size"]).alias("sizes"))
        .withColumn("page", F.xxhash64("lines"))
        .dropDuplicates(["host", "page"])
        .drop("page"),
        "page-lines",
    )
    repeated = stored(_frequent(distinct, max_share, min_pages), "repeated")
    held = F.filter(F.arrays_zip("lines", "sizes"), lambda line: F.array_contains("frequent", line["lines"]))

    def size(sizes: Column) -> Column:
        return F.aggregate(sizes, F.lit(0), lambda total, one: total + one)

    own = (
        distinct.join(repeated, "host")
        .withColumn("held", held)
        .withColumns({"copied": size(F.col("held.sizes")), "all": size(F.col("sizes"))})
        .where((F.col("copied") == 0) | (F.col("copied") < COPIED_SHARE * F.col("all")))
        .select("host", F.col("held.lines").alias("lines"))
    )
    return _frequent(own, max_share, min_pages).withColumnRenamed("frequent", "lines")


def drop_boilerplate_lines(
    pages: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    max_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``pages`` without the lines that mark their site; all columns, plus ``n_lines`` and ``n_removed``.

    Every row stays, also one whose whole text goes (it becomes empty). Blank
    lines stay. Rows without a host have no site to compare with and keep
    their text; NULL text stays NULL with zero lines. Columns of ``pages``
    named like the two counts are replaced.
    """
    dropped = stored(boilerplate_lines(pages, host_col, text_col, max_share, min_pages), "boilerplate")
    joined = pages.withColumn(_LINES, F.split(F.col(text_col), "\n")).join(
        dropped.select(F.col("host").alias(_HOST), F.col("lines").alias(_DROPPED)), F.col(host_col) == F.col(_HOST), "left"
    )
    kept = F.filter(_LINES, lambda line: (F.trim(line) == "") | ~F.array_contains(F.col(_DROPPED), _line_key(line)))
    return (
        joined.withColumn("n_lines", F.coalesce(F.size(_LINES), F.lit(0)))
        .withColumn(_LINES, F.when(F.col(_DROPPED).isNull(), F.col(_LINES)).otherwise(kept))
        .withColumn("n_removed", F.when(F.col(text_col).isNull(), 0).otherwise(F.col("n_lines") - F.size(_LINES)))
        .withColumn("n_lines", F.when(F.col(text_col).isNull(), 0).otherwise(F.col("n_lines")))
        .withColumn(text_col, F.array_join(_LINES, "\n"))
        .drop(_LINES, _DROPPED, _HOST)
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that its source repeats, with line counts."""
    return drop_boilerplate_lines(read_documents(spark, data_dir)).select("doc_id", "source", "text", "n_lines", "n_removed")
