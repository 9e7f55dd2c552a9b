"""Commissioning dates and changes between fetches of one listing url."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from siteseries.functions.text import iso_dates
from siteseries.plans import catalog

from .rows import PAGES_SCHEMA
from .test_catalog import item, marker


def test_commissioning_dates_in_order_of_appearance(spark):
    df = spark.createDataFrame(
        [("Phase 1: 2021-05-26, Phase 2: 2019-09-21",), ("2027 (planned)",), ("2021-02-30 and 2020-02-29",),
         (None,), ("12019-01-011",)], "c string")
    got = [r[0] for r in df.select(iso_dates(F.col("c"))).collect()]
    assert got == [[dt.date(2021, 5, 26), dt.date(2019, 9, 21)], None, [dt.date(2020, 2, 29)], None, None]


def page(page_id, fetched, items, markers):
    html = "<html><body><ng-map>" + "".join(markers) + "</ng-map><ul>" + "".join(items) + "</ul></body></html>"
    return (page_id, "https://example.test/p1", html, fetched)


def test_refetch_changes(spark):
    # Made-up listing fetches for the test.
    wind = "Type of project: Wind farm"
    first = page(1, dt.datetime(2024, 1, 1), [
        item("Keep", wind, "Capacity: 10 MW", "Status: In service"),
        item("Change", wind, "Capacity: 20 MW", "Status: In service"),
        item("Gone", wind, "Capacity: 30 MW"),
        item("Two places", wind),
    ], [marker("Two places", "[1,1]"), marker("Two places", "[2,2]"), marker("Keep", "[1,2]"), marker("Change", "[3,4]"), marker("Gone", "[5,6]")])
    second = page(2, dt.datetime(2024, 2, 1), [
        item("Keep", wind, "Capacity: 10 MW", "Status: In service"),
        item("Change", wind, "Capacity: 25 MW", "Status: In service"),
        item("New", wind, "Capacity: 40 MW"),
        item("Two places", wind),
    ], [marker("Two places", "[2,2]"), marker("Two places", "[1,1]"), marker("Keep", "[1,2]"), marker("Change", "[3,4]"), marker("New", "[7,8]")])
    pages = spark.createDataFrame([first, second], PAGES_SCHEMA)
    pages.write.mode("overwrite").parquet(f"{spark.conf.get('spark.checkpoint.dir')}/refetch/listing_pages.parquet")
    out = catalog.catalog_refetch_changes(spark, f"{spark.conf.get('spark.checkpoint.dir')}/refetch")
    got = sorted((r["page_id"], r["name"], r["change"]) for r in out.collect())
    assert got == [(2, "Change", "changed"), (2, "Gone", "removed"), (2, "New", "added")]
