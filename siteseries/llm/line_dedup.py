"""Line dedup by site-relative frequency.

Navigation, notices and other boilerplate recur on many pages of one site.  For
each site the share of its pages that hold a line is computed, and lines above a
ratio are dropped from that site's pages.

Only line hashes are shuffled, added up before they leave a task, so a site with a
third of all pages costs no more per task than others.  A site keeps at most
(mean distinct lines per page) / ratio boilerplate lines, so the per-site lists that
are joined back stay short whatever the number of pages.

Source code repeats its short lines on any number of pages, and none of them can go.  Lines that look like code
are therefore not counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import WHITE_SPACE
from .storage import documents, write_once

#: Share of a site's pages above which a line is boilerplate; many menus and notices stand on a few percent only.
MAX_RATIO = 0.01
#: A line on fewer pages than this is never boilerplate, which spares small sites.
MIN_PAGES = 5
#: Lines of code: hardly any letters, a bracket or semicolon at the end, an indented line with an operator, bracket or colon, or a bare keyword.
CODE_LINE = (r"^(\P{L}*\p{L}?\P{L}*|.*[{}\[(;]\s*|\s+\S.*([=(){}\[\]]|:\s*$).*"
             r"|\s*(return|break|continue|pass|else|end|try|finally|do|then)\b:?(\s+[\w.]+)?\s*)$")


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE)) != ""


def boilerplate_lines(docs: DataFrame, text: str = "text", site: str = "source", max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site with boilerplate: ``site`` and ``lines``, the 64-bit hashes of its boilerplate lines."""
    counted = F.filter(_lines(F.coalesce(F.col(text), F.lit(""))), lambda x: _has_word(x) & ~x.rlike(CODE_LINE))
    hashes = F.transform(counted, lambda x: F.xxhash64(x))
    # NULL stands for the page itself, so that one aggregation gives lines and page totals.
    page = docs.select(F.col(site).alias("site"),
                       F.explode(F.concat(F.array(F.lit(None).cast("long")), F.array_distinct(hashes))).alias("line"))
    counts = write_once(page.groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages"))
                        .where(F.col("line").isNull() | (F.col("pages") >= min_pages)), "line-counts")
    totals = counts.where("line is null").select(F.col("site").alias("of"), F.col("pages").alias("total"))
    return (counts.where("line is not null")
            .join(totals, F.col("site").eqNullSafe(F.col("of")))
            .where(F.col("pages") > F.lit(max_ratio) * F.col("total"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """The documents with their site's boilerplate lines removed, plus ``n_lines_dropped``.

    Every row stays, also one that loses all its lines (its text is then empty).
    Blank lines and NULL texts stay as they are; rows without a site form one site.
    A line repeated within a page counts once for that page.
    """
    found = write_once(boilerplate_lines(docs, text, site, max_ratio, min_pages), "boilerplate")
    found = found.select(F.col("site").alias("_site"), F.col("lines").alias("_lines"))
    joined = docs.drop("n_lines_dropped").join(found, F.col(site).eqNullSafe(F.col("_site")), "left")
    kept = F.filter(_lines(F.col(text)), lambda x: ~(_has_word(x) & F.array_contains("_lines", F.xxhash64(x))))
    joined = joined.withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept))
    dropped = F.coalesce(F.size(_lines(F.col(text))) - F.size("_kept"), F.lit(0)).cast("long")
    return joined.select(
        *(F.coalesce(F.array_join("_kept", "\n"), F.col(text)).alias(c) if c == text else F.col(c)
          for c in docs.columns if c != "n_lines_dropped"),
        F.when(F.col("_kept").isNull(), F.lit(0).cast("long")).otherwise(dropped).alias("n_lines_dropped"))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the boilerplate of its source."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    return drop_boilerplate(docs)
