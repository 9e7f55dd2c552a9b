"""Extraction of project items and map markers from stored listing pages.

Pages are rendered HTML stored as text, not XML, so extraction uses
patterns over the page text, all JVM-side:

* scripts, styles and comments are removed first, so text inside them never
  looks like an item;
* the page is cut at each ``<h2`` heading; a project's heading holds a
  ``<span>``, and the list that starts before its item ends has the property
  lines (other headings, and lists after the item, belong to the page);
* map markers are the ``<marker ...>`` tags, with ``title`` and ``position``
  attributes in any order and either quote style.

Names, property lines and titles have tags removed and entities decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import decode_entities, decode_entities_each, html_text, parse_position, strip_tags

_NOISE = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
_HEADING_SPLIT = r"(?i)<h2(?=[\s>/])"
_HEADING_BODY = r"(?is)^[^>]*>(.*?)</h2\s*>"
_AFTER_HEADING = r"(?is)</h2\s*>(.*)$"
_FIRST_LIST = r"(?is)<ul\b[^>]*>(.*?)</ul\s*>"
_LIST_ITEM = r"(?is)<li\b[^>]*>(.*?)</li\s*>"
_SPAN = r"(?is)<span\b"
_LIST_START = r"(?i)<ul\b"
_ITEM_END = r"(?i)</li\s*>"
_MARKER_TAG = r"(?is)<marker\b[^>]*>"


def clean_markup(html: Column) -> Column:
    return F.regexp_replace(html, _NOISE, "")


def listing_items(pages: DataFrame) -> DataFrame:
    """One row per project heading: ``page_id, item_pos, name, properties``.

    ``item_pos`` counts headings from 0 in page order; ``properties`` keeps the
    item's lines in page order, repeats included.
    """
    cut = F.split(clean_markup(F.col("html")), _HEADING_SPLIT)
    projects = F.filter(cut, lambda c, i: (i > 0) & F.regexp_extract(c, _HEADING_BODY, 1).rlike(_SPAN))
    chunks = pages.select("page_id", F.posexplode(projects).alias("_pos", "_chunk"))
    heading = F.regexp_extract(F.col("_chunk"), _HEADING_BODY, 1)
    body = F.regexp_extract(F.col("_chunk"), _AFTER_HEADING, 1)
    # the text before the first list, or all of it without one, must not end the item
    before_list = F.get(F.split(body, _LIST_START, 2), F.lit(0))
    first_list = F.when(before_list.rlike(_ITEM_END), "").otherwise(F.regexp_extract(body, _FIRST_LIST, 1))
    lines = F.regexp_extract_all(first_list, F.lit(_LIST_ITEM), 1)
    return chunks.select(
        "page_id",
        F.col("_pos").cast("int").alias("item_pos"),
        html_text(heading).alias("name"),
        decode_entities_each(F.transform(lines, strip_tags)).alias("properties"),
    )


def _attribute(tag: Column, name: str) -> Column:
    dq = rf'(?is)\b{name}\s*=\s*"([^"]*)"'
    sq = rf"(?is)\b{name}\s*=\s*'([^']*)'"
    return (
        F.when(tag.rlike(dq), F.regexp_extract(tag, dq, 1))
        .when(tag.rlike(sq), F.regexp_extract(tag, sq, 1))
    )


def map_markers(pages: DataFrame) -> DataFrame:
    """One row per marker tag: ``page_id, marker_pos, title, position, latitude, longitude``."""
    tags = pages.select(
        "page_id",
        F.posexplode(F.regexp_extract_all(clean_markup(F.col("html")), F.lit(_MARKER_TAG), 0)).alias(
            "marker_pos", "_tag"
        ),
    )
    position = decode_entities(_attribute(F.col("_tag"), "position"))
    lat, lon = parse_position(F.col("position"))
    return tags.select(
        "page_id",
        F.col("marker_pos").cast("int"),
        decode_entities(_attribute(F.col("_tag"), "title")).alias("title"),
        position.alias("position"),
    ).select("page_id", "marker_pos", "title", "position", lat.alias("latitude"), lon.alias("longitude"))
