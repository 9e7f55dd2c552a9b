"""Site catalog jobs: stored listing pages to typed, labelled wind-farm sites.

Property lines are assigned to a class by the first of these words they
contain (case-sensitive), and the class's label is removed from the value:

=============  ===========================
class word     label
=============  ===========================
Capacity       ``Capacity: ``
Status         ``Status: ``
commissioning  ``Date of commissioning: ``
Region         ``Region: ``
Type           ``Type of project: ``
=============  ===========================

The last line of a class wins; a missing class is NULL.  The compatible mode
reproduces the original scraper's output: labels are stripped as character
sets (``str.strip`` style) and a missing class carries the previous item's
value forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import iso_dates, parse_capacity, strip_label
from ..operators.sequence import dense_numbers
from ..sources import tables
from ..sources.listing import listing_items as extract_items
from ..sources.listing import map_markers as extract_markers
from ..sources.sinks import write_table, write_version

#: Property classes in matching order: (output column, word to look for, label).
PROPERTY_CLASSES = [
    ("capacity", "Capacity", "Capacity: "),
    ("status", "Status", "Status: "),
    ("commissioning_date", "commissioning", "Date of commissioning: "),
    ("region", "Region", "Region: "),
    ("project_type", "Type", "Type of project: "),
]

WIND_FARM = "Wind farm"
PLANNED = "Planned"

CATALOG_COLUMNS = ["page_id", "item_pos", "name", "project_type", "capacity_MW", "region", "status",
                   "commissioning_date", "latitude", "longitude"]


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Each url's latest fetch: greatest ``fetched_at``, then greatest ``page_id``."""
    latest = pages.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id")).getField("page_id").alias("page_id")
    )
    return pages.join(latest.select("page_id"), "page_id", "left_semi")


def _classify(props: Column) -> Column:
    def cls(line: Column) -> Column:
        expr = None
        for out, word, _ in PROPERTY_CLASSES:
            expr = F.when(line.contains(word), F.lit(out)) if expr is None else expr.when(
                line.contains(word), F.lit(out))
        return F.struct(expr.alias("cls"), line.alias("line"))

    return F.transform(props, cls)


def _is_class(name: str):
    def test(x: Column) -> Column:
        return x["cls"] == F.lit(name)

    return test


def classified_items(pages: DataFrame, compat: bool = False) -> DataFrame:
    """Items with one column per property class, values cleaned."""
    items = extract_items(pages).withColumn("_lines", _classify(F.col("properties")))
    cols = []
    for out, _, label in PROPERTY_CLASSES:
        last_line = F.try_element_at(F.filter(F.col("_lines"), _is_class(out)), F.lit(-1))["line"]
        if compat:
            value = strip_label(last_line, label, mode="chars")
            if out == "capacity":
                value = F.btrim(value, F.lit("MW"))
        else:
            value = strip_label(last_line, label, mode="prefix")
        cols.append(value.alias(out))
    typed = items.select("page_id", "item_pos", "name", *cols)
    if compat:
        carry = Window.partitionBy("page_id").orderBy("item_pos").rowsBetween(Window.unboundedPreceding, 0)
        typed = typed.select(
            "page_id", "item_pos", "name",
            *[F.last(out, ignorenulls=True).over(carry).alias(out) for out, _, _ in PROPERTY_CLASSES],
        )
    return typed.withColumn("capacity_MW", parse_capacity(F.col("capacity"))).drop("capacity")


def build_catalog(pages: DataFrame, compat: bool = False) -> DataFrame:
    """Wind farms of the given fetches, joined to their page's markers by exact title."""
    items = classified_items(pages, compat)
    markers = extract_markers(pages).select(
        "page_id", F.col("title").alias("name"), "latitude", "longitude"
    )
    joined = items.join(markers, ["page_id", "name"], "inner")
    return joined.where(F.col("project_type") == WIND_FARM).select(*CATALOG_COLUMNS)


def catalog_of(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    return build_catalog(latest_fetches(tables.listing_pages(spark, data_dir)), compat)


def build_active_sites(catalog: DataFrame) -> DataFrame:
    """Catalog rows whose status is not exactly 'Planned', numbered 1..N in catalog order."""
    kept = catalog.where(~F.col("status").eqNullSafe(F.lit(PLANNED)))
    order = ["page_id", "item_pos", "name", "latitude", "longitude"]
    labelled = dense_numbers(kept, order, F.col("page_id"), "labels")
    return labelled.select("name", "labels", *[c for c in CATALOG_COLUMNS if c != "name"])


def active_sites_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active-site dimension, parsed from the pages once per call and written.

    Jobs join it several times; the written table is read instead of parsing the pages again.
    """
    return write_version(build_active_sites(catalog_of(spark, data_dir)), "active_sites")


# ---------------------------------------------------------------- jobs

def listing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every project item of every stored fetch with its raw property lines."""
    return extract_items(tables.listing_pages(spark, data_dir))


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every map marker of every stored fetch with its parsed position."""
    return extract_markers(tables.listing_pages(spark, data_dir))


def site_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed wind-farm catalog from each url's latest fetch; writes ``site_catalog``."""
    return write_table(catalog_of(spark, data_dir), "site_catalog", data_dir)


def site_catalog_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog as the original scraper produced it."""
    return catalog_of(spark, data_dir, compat=True)


def active_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-planned catalog sites labelled 1..N; writes ``active_sites``."""
    return write_table(active_sites_of(spark, data_dir), "active_sites", data_dir)


def commissioning_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last commissioning date of each catalog site, phases included."""
    catalog = catalog_of(spark, data_dir)
    dates = iso_dates(F.col("commissioning_date"))
    return catalog.select("page_id", "item_pos", "name", "commissioning_date", dates.alias("dates")).select(
        "*", F.array_min("dates").alias("first_date"), F.array_max("dates").alias("last_date"),
        F.coalesce(F.size("dates"), F.lit(0)).cast("int").alias("phases"),
    ).withColumn("phases", F.when(F.col("dates").isNull(), F.lit(0)).otherwise(F.col("phases")))


def capacity_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installed capacity and number of active wind farms per region."""
    sites = active_sites_of(spark, data_dir)
    return sites.groupBy("region").agg(
        F.count(F.lit(1)).alias("sites"),
        F.sum("capacity_MW").alias("capacity_mw"),
        F.count(F.when(F.col("capacity_MW").isNull(), True)).alias("unknown_capacity"),
    )


def catalog_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites added, removed or changed between consecutive fetches of a url.

    A name that stands on a page several times, or has several markers, is compared by all its values, whatever their order.
    """
    pages = tables.listing_pages(spark, data_dir)
    fetches = pages.select("url", "page_id", "fetched_at")
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    pairs = fetches.select("url", "page_id", F.lag("page_id").over(order).alias("prev_page_id")).where(
        F.col("prev_page_id").isNotNull()
    )
    values = ["project_type", "capacity_MW", "region", "status", "commissioning_date", "latitude", "longitude"]
    catalog = build_catalog(pages)
    per_name = catalog.groupBy("page_id", "name").agg(
        F.sort_array(F.collect_list(F.struct(*values))).alias("v")
    )
    later = pairs.join(per_name, "page_id", "inner").select("url", "page_id", "name", F.col("v").alias("new"))
    earlier = pairs.join(per_name.withColumnRenamed("page_id", "prev_page_id"), "prev_page_id", "inner").select(
        "url", "page_id", "name", F.col("v").alias("old")
    )
    both = later.join(earlier, ["url", "page_id", "name"], "full_outer")
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    return both.select("url", "page_id", "name", change.alias("change")).where(F.col("change").isNotNull())
