"""License scan by patience alignment.

A license text is looked for in each document by aligning the two word for word.
Words that occur once in the text and once in the template are anchors; the longest
run of anchors that keeps its order is fixed, and the gaps between them are aligned the same
way.  The share of the template's words that find a partner is the coverage.

Templates are whole license texts and notices such as "licensed under the ...".  Words that
tell licenses apart, a name with its version, must stand in the document without a gap,
whatever the coverage.  A name without a version gives the family, such as GPL.

Only the surroundings of such names, or of the template's rarest words, are aligned, so a long document
costs little more than a search for these words, and a document may hold several licenses.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import product
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from .storage import documents

#: Least share of a template's words that must be found in order.
MIN_COVERAGE = 0.8

#: Whole license texts, one file per SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")
#: Headings that a whole text must have where related licenses share most of their words.
HEADINGS = {
    "Apache-2.0": "Apache License Version 2.0", "Artistic-1.0": "Artistic License",
    "CC-BY-SA-3.0": "Attribution-ShareAlike 3.0", "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0 International",
    "CC0-1.0": "CC0 1.0 Universal", "EPL-1.0": "Eclipse Public License v 1.0",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2", "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1.0": "GNU General Public License Version 1", "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3", "LGPL-2.0": "GNU Library General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1", "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MPL-1.1": "Mozilla Public License Version 1.1", "MPL-2.0": "Mozilla Public License Version 2.0",
    "OFL-1.1": "SIL Open Font License Version 1.1",
}
#: First sentences of texts without a heading, which often stand alone.
OPENINGS = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
)
#: What comes before a license's name in a notice.
LEADS = ("Licensed under", "Licensed under the", "Released under the", "This work is licensed under the",
         "under the terms of the", "SPDX-License-Identifier:")
#: Names of licenses without versions.
NAMES = {
    "MIT": ("MIT License", "MIT", "Expat License"), "ISC": ("ISC License", "ISC"), "Zlib": ("zlib License", "Zlib"),
    "Unlicense": ("Unlicense",), "WTFPL": ("WTFPL",), "0BSD": ("0BSD",), "MIT-0": ("MIT-0",), "BSD": ("BSD License", "BSD"),
    **{f"BSD-{n}-Clause": (f"BSD-{n}-Clause", f"BSD {n}-Clause", f"{n}-Clause BSD", f"{word}-Clause BSD")
       for n, word in ((2, "Two"), (3, "Three"), (4, "Four"))},
}
#: Names and versions of the others, by family.
FAMILIES = {
    "Apache": (("Apache License", "Apache Software License", "Apache"), ("1.0", "1.1", "2.0")),
    "GPL": (("GNU General Public License", "GNU GPL", "GPL"), ("1.0", "2.0", "3.0")),
    "LGPL": (("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"), ("2.0", "2.1", "3.0")),
    "AGPL": (("GNU Affero General Public License", "GNU AGPL", "AGPL"), ("3.0",)),
    "GFDL": (("GNU Free Documentation License", "GNU FDL", "GFDL"), ("1.1", "1.2", "1.3")),
    "MPL": (("Mozilla Public License", "MPL"), ("1.0", "1.1", "2.0")),
    "EPL": (("Eclipse Public License", "EPL"), ("1.0", "2.0")),
    "Artistic": (("Artistic License",), ("1.0", "2.0")),
    "BSL": (("Boost Software License", "BSL"), ("1.0",)),
    "OFL": (("SIL Open Font License", "Open Font License", "OFL"), ("1.0", "1.1")),
    "CC0": (("CC0", "Creative Commons Zero", "Creative Commons CC0"), ("1.0",)),
}
CREATIVE_COMMONS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
for _parts in (("BY",), ("BY", "SA"), ("BY", "NC"), ("BY", "ND"), ("BY", "NC", "SA"), ("BY", "NC", "ND")):
    _full = [CREATIVE_COMMONS[p] for p in _parts]
    _spelled = {gap.join(_full) for gap in "- "}
    _spelled |= {s.replace("ShareAlike", "Share Alike").replace("NoDerivatives", "No Derivatives") for s in _spelled}
    _spelled |= {s.replace("NonCommercial", "Non-Commercial") for s in _spelled}
    FAMILIES["CC-" + "-".join(_parts)] = (
        (f"CC {'-'.join(_parts)}", f"CC {' '.join(_parts)}", f"CC-{'-'.join(_parts)}", *(f"Creative Commons {s}" for s in sorted(_spelled))),
        ("1.0", "2.0", "2.5", "3.0", "4.0"))

WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")
FOUND = ["license", "coverage", "start", "end", "text"]


def longest_increasing(values: list[int]) -> list[int]:
    """Places of a longest increasing subsequence, by patience sorting."""
    tops, piles, back = [], [], []
    for i, v in enumerate(values):
        pile = bisect_left(tops, v)
        back.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(v)
            piles.append(i)
        else:
            tops[pile], piles[pile] = v, i
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = back[i]
    return chain[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of places (in ``a``, in ``b``) with equal words, rising in both."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        places = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1 and in_a[w] == 1}
        anchors = [(i, places[w]) for i, w in enumerate(a[a0:a1], a0) if w in places]
        anchors = [anchors[k] for k in longest_increasing([j for _, j in anchors])]
        if anchors:
            pairs += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)]
    return sorted(pairs)


def cut(text: str) -> list[str]:
    return WORD.findall(text.lower())


def license_names() -> dict[tuple[str, ...], str]:
    """The license that each name stands for, by the name's words."""
    found = {tuple(cut(name)): key for key, names in NAMES.items() for name in names}
    for family, (names, versions) in FAMILIES.items():
        found |= {tuple(cut(name)): family for name in names}
        for name, version in product(names, versions):
            for v in {version, version.removesuffix(".0")}:
                for spelled in (f" version {v}", f" v{v}", f" v {v}", f" {v}", f"-{v}", f"v{v}", f"-{v}-only", f"-{v}-or-later"):
                    found[tuple(cut(name + spelled))] = f"{family}-{version}"
    return found


def license_texts() -> list[tuple[str, str, str]]:
    """(license, text, words that must stand in it without a gap) of whole texts and longer notices."""
    texts = [(f.stem, f.read_text("utf-8"), HEADINGS.get(f.stem, "")) for f in sorted(TEXTS.glob("*.txt"))]
    texts += [(name, text, "") for name, text in OPENINGS]
    for family in ("GPL", "LGPL", "AGPL"):
        names, versions = FAMILIES[family]
        for name, version, either in product((n for n in names if n.endswith("License")), versions, ("either ", "")):
            key = f"{name} as published by the Free Software Foundation, {either}version {version.removesuffix('.0')} of the License"
            texts.append((f"{family}-{version}", "This program is free software: you can redistribute it and/or modify it "
                                                 f"under the terms of the {key}", key))
            texts.append((f"{family}-{version}", f"under the terms of the {key}", key))
    texts.append(("AGPL-3.0", *["GNU Affero General Public License Version 3, 19 November 2007"] * 2))
    for family, (names, _) in FAMILIES.items():
        if family.startswith("CC-"):
            texts += [(f"{family}-4.0", *[f"{name} 4.0 International Public License"] * 2) for name in names if name.startswith("Creative")]
    return texts


class Scanner:
    """The templates, cut into words once."""

    def __init__(self, texts: list[tuple[str, str, str]], min_coverage: float = MIN_COVERAGE):
        self.min_coverage = min_coverage
        self.leads = [cut(lead) for lead in LEADS]
        self.names: dict[str, list] = {}
        for name, key in license_names().items():
            self.names.setdefault(name[0], []).append((list(name), key))
        for names in self.names.values():
            names.sort(key=lambda n: -len(n[0]))
        self.templates = []
        for name, text, key in texts:
            words, key = cut(text), cut(key)
            counts, rare, held = Counter(words), [], 0
            if key:
                at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
                rare = [key[0]]
            else:
                at = 0
                # a match lacks fewer words than this, so it holds at least one of the longest
                spare = len(words) - int(-(-min_coverage * len(words) // 1)) + 1
                for word in sorted(counts, key=lambda w: (-len(w), w)):
                    if held >= spare:
                        break
                    rare.append(word)
                    held += counts[word]
            self.templates.append((name, words, counts, frozenset(rare), key, at))
        self.rare = frozenset(self.names).union(*(t[3] for t in self.templates))

    def _around(self, words: list[str], i: int, first: int, template: list[str], at: int, size: int) -> tuple[int, int, int]:
        """Matched words, start and end of a template whose ``size`` words from ``at`` on stand at ``i``."""
        low = max(first, i - at - at // 4 - 1)
        before = align(template[:at], words[low:i])
        rest = len(template) - at - size
        after = align(template[at + size:], words[i + size:i + size + rest + rest // 4])
        return (len(before) + size + len(after), low + before[0][1] if before else i,
                i + size + after[-1][1] if after else i + size - 1)

    def _notices(self, words: list[str], places: dict[str, list[int]]) -> Iterator[tuple]:
        """Names of licenses after a lead of which at most one word is missing."""
        for word in self.names.keys() & places.keys():
            for i in places[word]:
                name, key = next((n for n in self.names[word] if words[i:i + len(n[0])] == n[0]), (None, None))
                for lead in self.leads if name else ():
                    matched, start, end = self._around(words, i, 0, lead + name, len(lead), len(name))
                    coverage = matched / (len(lead) + len(name))
                    if coverage >= self.min_coverage and matched - len(name) >= max(1, len(lead) - 1):
                        yield coverage, matched, key, start, end

    def _texts(self, words: list[str], places: dict[str, list[int]]) -> Iterator[tuple]:
        held = Counter(words)
        for name, template, counts, rare, key, at in self.templates:
            least, done = self.min_coverage * len(template), -1
            spots = sorted(i for w in rare for i in places.get(w, ()) if not key or words[i:i + len(key)] == key)
            if not spots or len(words) < least or sum(min(n, held[w]) for w, n in counts.items()) < least:
                continue
            reach = len(template) + len(template) // 4
            for i in spots:
                if i <= done:
                    continue
                if key:
                    matched, start, end = self._around(words, i, done + 1, template, at, len(key))
                else:
                    first = max(done + 1, i - reach)
                    pairs = align(template, words[first:i + reach])
                    if not pairs:
                        continue
                    matched, start, end = len(pairs), first + pairs[0][1], first + pairs[-1][1]
                if matched >= least:
                    done = end
                    if end - start < 2 * len(template):
                        yield matched / len(template), matched, name, start, end

    def scan(self, text: str | None) -> list[tuple]:
        """(license, coverage, start, end, text) of every notice, without overlaps, best first covered."""
        low = (text or "").lower()
        if len(low) != len(text or ""):  # a letter whose lower case is longer would shift the places
            low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        words = WORD.findall(low)
        if self.rare.isdisjoint(words):
            return []
        places: dict[str, list[int]] = {}
        for i, w in enumerate(words):
            if w in self.rare:
                places.setdefault(w, []).append(i)
        found = [*self._notices(words, places), *self._texts(words, places)]
        if not found:
            return []
        spans = [m.span() for m in WORD.finditer(low)]
        taken, out = set(), []
        for coverage, _, name, start, end in sorted(found, key=lambda f: (-f[0] * f[1], f[3], f[2])):
            if taken.isdisjoint(range(start, end + 1)):
                taken.update(range(start, end + 1))
                out.append((name, coverage, spans[start][0], spans[end][1], text[spans[start][0]:spans[end][1]]))
        return sorted(out, key=lambda f: f[2])


def find_licenses(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per license notice found: ``doc_id``, ``license``, ``coverage``, ``start``, ``end`` and ``text``.

    Places are characters of the whole text.  NULL and empty texts hold none.  Repeated
    rows give repeated notices.
    """
    kind = dict(docs.dtypes)[doc_id]
    texts = license_texts()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(texts, min_coverage)
        for frame in frames:
            rows = [(i, *notice) for i, t in zip(frame["id"].astype(object), frame["text"], strict=True) for notice in scanner.scan(t)]
            yield pd.DataFrame(rows, columns=["id", *FOUND]).astype({"start": "int64", "end": "int64", "coverage": float})

    found = docs.selectExpr(f"`{doc_id}` as id", f"`{text}` as text").mapInPandas(
        run, f"id {kind}, license string, coverage double, start long, end long, text string")
    return found.withColumnRenamed("id", doc_id)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(documents(spark, data_dir))
