"""Text cleanup for stored HTML and typed catalog values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space trimmed from values: ASCII white space and the no-break space.
_SPACE = "[\\s\\u00A0]"


#: JVM-side HTML4 unescaping (Apache Commons Text, on Spark's classpath).
_UNESCAPER = ("org.apache.commons.text.StringEscapeUtils", "unescapeHtml4")


def decode_entities(col: Column) -> Column:
    """Decode HTML character references (``&amp;``, ``&#233;``, ``&eacute;``, ``&apos;`` ...).

    Runs inside the JVM through ``reflect``, so it also works inside
    higher-order functions and never leaves whole-stage code for Python.
    """
    text = F.replace(col, F.lit("&apos;"), F.lit("'"))
    decoded = F.reflect(F.lit(_UNESCAPER[0]), F.lit(_UNESCAPER[1]), text)
    return F.when(col.contains("&"), decoded).otherwise(col)


def decode_entities_each(col: Column) -> Column:
    """:func:`decode_entities` applied to every element of an array of text."""
    return F.transform(col, decode_entities)


def strip_tags(col: Column) -> Column:
    """Remove markup tags, keeping the text between them as written."""
    return F.regexp_replace(col, r"(?s)<[^>]*>", "")


def html_text(col: Column) -> Column:
    """Tags removed, then entities decoded."""
    return decode_entities(strip_tags(col))


def trim_space(col: Column) -> Column:
    """Trim ASCII white space and no-break spaces from both ends."""
    return F.regexp_replace(col, f"^{_SPACE}+|{_SPACE}+$", "")


def strip_label(col: Column, label: str, mode: str = "prefix") -> Column:
    """Remove a property label from a line.

    ``mode='prefix'`` removes the label (``'Region: '``) where the line starts
    with it, then trims white space.  ``mode='chars'`` removes every character
    of the label's set from both ends, the way ``str.strip(label)`` does, which
    can also eat the end of the value (``'Region: Estrie'`` gives ``'Estr'``).
    """
    if mode == "chars":
        return F.btrim(col, F.lit(label))
    if mode != "prefix":
        raise ValueError("mode must be 'prefix' or 'chars'")
    head = label.rstrip()
    pattern = "^" + _SPACE + "*" + _regex_quote(head) + _SPACE + "*"
    return trim_space(F.regexp_replace(col, pattern, ""))


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in text)


def parse_capacity(col: Column) -> Column:
    """``'120.9 MW'`` to 120.9: drop ``MW`` and every space (no-break ones too)."""
    digits = F.regexp_replace(F.replace(col, F.lit("MW"), F.lit("")), _SPACE, "")
    return F.when(digits.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), digits.try_cast("double"))


def parse_position(col: Column) -> tuple[Column, Column]:
    """``'[lat,lon]'`` to ``(latitude, longitude)``; a missing or bad part is NULL."""
    inner = F.regexp_replace(col, r"[\[\]]", "")
    parts = F.split(inner, ",")

    def number(i: int) -> Column:
        text = trim_space(F.try_element_at(parts, F.lit(i)))
        return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))

    return number(1), number(2)


def iso_dates(col: Column) -> Column:
    """Every valid ``YYYY-MM-DD`` date in the text, in order; NULL when none."""
    found = F.regexp_extract_all(col, F.lit(r"(?<!\d)(\d{4}-\d{2}-\d{2})(?!\d)"), 1)
    dates = F.filter(F.transform(found, lambda s: F.try_to_date(s, "yyyy-MM-dd")), lambda d: d.isNotNull())
    return F.when(F.size(dates) > 0, dates)
