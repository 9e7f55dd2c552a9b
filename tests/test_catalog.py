"""Catalog extraction from stored pages, in both modes."""

from __future__ import annotations

import datetime as dt

from siteseries.plans import catalog
from siteseries.sources import listing

from .rows import PAGES_SCHEMA


def item(name, *props):
    lines = "".join(f'<li class="prop">{p}</li>' for p in props)
    return f'<li class="project"><div class="card"><h2><span>{name}</span></h2><ul class="props">{lines}</ul></div></li>'


def marker(title, position):
    return f'<marker title="{title}" position="{position}"></marker>'


# A made-up listing page for the tests, with the faults stored pages can have.
PAGE = (
    "<html><head><script>var s = '<marker title=\"Fake\" position=\"[1,2]\">';</script></head><body>"
    "<ng-map>"
    + marker("Anse-&Agrave;-Vent wind farm", "[47.5,-70.25]")
    + marker("Mont  Double wind farm", "[46.1,-71.9]")
    + marker("Planned one", "[45.0,-72.0]")
    + marker("Solar field", "[44.0,-73.0]")
    + marker("One part", "[48.2]")
    + marker("Mont  Double wind farm", "[46.2,-71.8]")
    + "</ng-map><p>Filler text.</p><ul class=\"projects\">"
    + item("Anse-&Agrave;-Vent wind farm", "Type of project: Wind farm", "Capacity: 120.9 MW",
           "Region: Estrie", "Status: In service", "Date of commissioning: Phase 1: 2019-09-21, Phase 2: 2021-05-26")
    + item("Planned one", "Type of project: Wind farm", "Status: Planned", "Capacity: 10 MW",
           "Date of commissioning: 2027 (planned)", "Region: Nord")
    + item("Mont  Double wind farm", "Type of project: Wind farm", "Capacity: about 5 MW",
           "Status: Under construction, Region: Sud", "Region: Sud", "Region: L&#39;Ouest")
    + item("Solar field", "Type of project: Solar park", "Capacity: 3 MW")
    + item("One part", "Type of project: Wind farm", "Capacity: 7.5 MW")
    + "</ul></body></html>"
)


def pages(spark):
    return spark.createDataFrame(
        [(1, "https://example.test/list", PAGE, dt.datetime(2024, 5, 1))], PAGES_SCHEMA
    )


def test_items_and_markers(spark):
    items = listing.listing_items(pages(spark)).orderBy("item_pos").collect()
    assert [r["name"] for r in items] == ["Anse-À-Vent wind farm", "Planned one", "Mont  Double wind farm",
                                          "Solar field", "One part"]
    assert items[2]["properties"][-1] == "Region: L'Ouest"
    markers = listing.map_markers(pages(spark)).orderBy("marker_pos").collect()
    assert len(markers) == 6  # the marker inside the script is ignored
    assert (markers[4]["latitude"], markers[4]["longitude"]) == (48.2, None)


def test_catalog_default_mode(spark):
    rows = catalog.build_catalog(pages(spark)).collect()
    by_name = {}
    for r in rows:
        by_name.setdefault(r["name"], []).append(r)
    assert set(by_name) == {"Anse-À-Vent wind farm", "Planned one", "Mont  Double wind farm", "One part"}
    anse = by_name["Anse-À-Vent wind farm"][0]
    assert anse["capacity_MW"] == 120.9 and anse["region"] == "Estrie" and anse["status"] == "In service"
    double = by_name["Mont  Double wind farm"]
    assert len(double) == 2  # two markers share the title
    assert double[0]["capacity_MW"] is None and double[0]["region"] == "L'Ouest"
    assert double[0]["status"] == "Under construction, Region: Sud"
    assert double[0]["commissioning_date"] is None
    assert by_name["One part"][0]["longitude"] is None


def test_catalog_compat_mode_strips_characters_and_carries_values(spark):
    rows = {r["name"]: r for r in catalog.build_catalog(pages(spark), compat=True).collect()}
    assert rows["Anse-À-Vent wind farm"]["region"] == "Estr"
    # No commissioning line: the previous item's value carries forward.
    assert rows["Mont  Double wind farm"]["commissioning_date"] == "2027 (planned)"
    assert rows["One part"]["status"] == "Under construction, Region: Sud"


def test_active_sites_label_after_the_filter_in_page_order(spark):
    sites = catalog.build_active_sites(catalog.build_catalog(pages(spark))).orderBy("labels").collect()
    assert [(r["labels"], r["name"]) for r in sites] == [
        (1, "Anse-À-Vent wind farm"), (2, "Mont  Double wind farm"), (3, "Mont  Double wind farm"), (4, "One part")
    ]
    assert catalog.build_active_sites(catalog.build_catalog(pages(spark))).columns[:2] == ["name", "labels"]


def test_latest_fetch_per_url(spark):
    older = (2, "https://example.test/list", "<html></html>", dt.datetime(2024, 4, 1))
    df = pages(spark).union(spark.createDataFrame([older], PAGES_SCHEMA))
    assert [r["page_id"] for r in catalog.latest_fetches(df).collect()] == [1]
