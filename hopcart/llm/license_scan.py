"""Finds licence notices in documents by aligning them with known texts.

A notice may be wrapped, re-cased or slightly edited, but the words that tell one licence from
another (its name, variant and version) must stand as in the template, with no word between
them.  Where they do, the template's other words are aligned with the words around them by the
patience method: words that occur once in both the template and the passage are anchors, the
longest increasing run of anchors fixes the order, and the gaps between them are aligned in the
same way.  Coverage is the share of the template's words that find a partner.

Only texts with a word from some template's telling ones are aligned, as no other can match.
Null and empty texts match nothing; repeated rows are reported once each.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hopcart.llm.tables import read_table, texts

COVERAGE = 0.8
_GNU = (("GPL", "General", ("1", "2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("LGPL", "Library General", ("2",)),
        ("AGPL", "Affero General", ("3",)))
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# Notices by the licence they name, the telling words in braces.
TEMPLATES = (
    *((f"Apache-{v}", f"Licensed under the {{Apache License, Version {v}}}.") for v in ("1.0", "1.1", "2.0")),
    *((f"{name}-{float(v)}", text.format(kind, v)) for name, kind, versions in _GNU for v in versions for text in (
        "This work is licensed under the {{GNU {} Public License, version {}}}.",
        "Licensed under the {{GNU {} Public License, version {}}}.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {} Public"
        " License}} as published by the Free Software Foundation, either {{version {}}} of the License, or (at your option)"
        " any later version.")),
    ("MIT", "Released under the {MIT License}."),
    ("MIT", "Licensed under the {MIT License}."),
    ("MIT", "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and associated"
            " documentation files, to deal in the Software without restriction"),
    # The conditions begin alike in all BSD licences; the one on names is the third clause.
    ("BSD", "{Redistribution and use in source and binary forms}, with or without modification, are permitted"
            " provided that the following conditions are met"),
    ("BSD-3-Clause", "{Neither the name of} the copyright holder nor the names of its contributors may be used to endorse or"
                     " promote products derived from this software without specific prior written permission"),
    *((f"MPL-{v}", f"This Source Code Form is subject to the terms of the {{Mozilla Public License, v. {v}}}.")
      for v in ("1.1", "2.0")),
    *((f"CC-{kind}-{v}", f"Licensed under {{CC {kind} {v}}}.") for v in _CC_VERSIONS for kind in _CC),
    ("ISC", "{Permission to use, copy, modify}, and/or distribute this software for any purpose with or without fee is hereby"
            " granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("All-Rights-Reserved", "{All rights reserved}."),
    ("Copyright", "{Copyright (c)}"),
    ("Copyright", "{Copyright 2000}"),  # any year
    ("Copyright", "{© 2000}"),
)
# Licences called by name alone, in the forms in common use.
SHORT_FORMS = (
    *((f"Apache-{v}", f"{{Apache License {v}}}") for v in ("1.0", "1.1", "2.0")),
    *((f"{name}-{float(v)}", form.format(name, v)) for name, _, versions in _GNU for v in versions
      for form in ("{{{} v{}}}", "{{{}v{}}}")),
    *((f"BSD-{n}-Clause", f"{{BSD {n}-Clause}}") for n in (2, 3, 4)),
    *((f"MPL-{v}", f"{{Mozilla Public License {v}}}") for v in ("1.1", "2.0")),
    *((f"CC-{kind}-{v}", f"{{Creative Commons {words} {v}}}") for v in _CC_VERSIONS for kind, words in _CC.items()),
    ("ISC", "{ISC License}"),
)
# Source files may name their licence by its identifier.
IDENTIFIERS = tuple((name, f"{{SPDX-License-Identifier: {name}}}") for name in sorted(
    {name for name, _ in TEMPLATES + SHORT_FORMS} - {"BSD", "All-Rights-Reserved", "Copyright"}))
ALL_NOTICES = TEMPLATES + SHORT_FORMS + IDENTIFIERS
_WORD = re.compile(r"©|\(c\)|v(?=\.?\s?\d)|[^\W_]+(?:\.[^\W_]+)*", re.IGNORECASE)
_YEAR = re.compile(r"(?:19|20)\d\d")
_SPELLINGS = {"(c)": "©", "licence": "license", "licenced": "licensed", "v": "version"}
_FOUND = "doc_id bigint, license string, coverage double, begin bigint, end bigint"


def words_of(text: str) -> list[tuple[str, int, int]]:
    """Lower-case words with the places where they begin and end; spellings of one word, 2 and 2.0, and all years are alike."""
    found = []
    for m in _WORD.finditer(text):
        word = m[0].lower()
        word = "year" if _YEAR.fullmatch(word) else _SPELLINGS.get(word, word)
        found.append((word.removesuffix(".0"), m.start(), m.end()))
    return found


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal words of both sequences, in order, by patience alignment."""
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = [(i, at[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in at]
        # longest increasing run: tops[k] ends the best run of k + 1 anchors
        tops, ends, before = [], [], {}
        for i, j in anchors:
            k = bisect_left(tops, j)
            before[i, j] = ends[k - 1] if k else None
            tops[k: k + 1], ends[k: k + 1] = [j], [(i, j)]
        run, last = [], ends[-1] if ends else None
        while last:
            run.append(last)
            last = before[last]
        for i, j in run:  # from the end: what follows each anchor is a gap of its own
            pairs.append((i, j))
            todo.append((i + 1, a1, j + 1, b1))
            a1, b1 = i, j
        if run:
            todo.append((a0, a1, b0, b1))
    return sorted(pairs)


class _Template:
    """A notice's words, cut into its telling runs and the gaps before, between and after them."""

    def __init__(self, name: str, text: str):
        parts = [[w for w, _, _ in words_of(part)] for part in re.split(r"[{}]", text)]
        self.name, self.gaps, self.runs = name, parts[::2], parts[1::2]
        self.size = sum(map(len, parts))

    def match(self, words: list[str], at: int, free: int) -> tuple[int, int, int] | None:
        """(words aligned, first, last) with the first run at ``at`` and no word before ``free``; None if a run is missing."""
        first, end = at, at + len(self.runs[0])
        aligned = end - at
        before = max(free, at - _reach(self.gaps[0]))
        if pairs := align(self.gaps[0], words[before: at]):
            aligned, first = aligned + len(pairs), before + pairs[0][1]
        for gap, run in zip(self.gaps[1:-1], self.runs[1:], strict=True):
            begin = next((i for i in range(end, end + _reach(gap) + 1) if words[i: i + len(run)] == run), None)
            if begin is None:
                return None
            aligned += len(align(gap, words[end: begin])) + len(run)
            end = begin + len(run)
        if pairs := align(self.gaps[-1], words[end: end + _reach(self.gaps[-1])]):
            aligned, end = aligned + len(pairs), end + pairs[-1][1] + 1
        return aligned, first, end - 1


def _reach(gap: list[str]) -> int:
    return len(gap) + len(gap) // 4


class LicenceMatcher:
    """Aligns texts with a set of templates, each with at least one telling run in braces."""

    def __init__(self, templates: Iterable[tuple[str, str]] = ALL_NOTICES, coverage: float = COVERAGE):
        self.coverage = coverage
        # by the longest word of the first run, with its place; years and "version" are too common
        self.by_word: dict[str, list[tuple[int, _Template]]] = {}
        for template in (_Template(name, text) for name, text in templates):
            place, word = max(enumerate(template.runs[0]), key=lambda w: (w[1] not in ("year", "version"), len(w[1])))
            self.by_word.setdefault(word, []).append((place, template))
        spelt = sorted(self.by_word.keys() | {k for k, word in _SPELLINGS.items() if word in self.by_word})
        self.any_word = re.compile(rf"(?<![^\W_])(?:{'|'.join(map(re.escape, spelt))})")

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, coverage, begin, end) of every passage; of overlapping ones the one with most words aligned."""
        if not self.any_word.search(text.lower()):
            return []
        found, spans = [], words_of(text)
        words = [w for w, _, _ in spans]
        done: dict[int, int] = {}
        for i, word in enumerate(words):
            for place, template in self.by_word.get(word, ()):
                at, free = i - place, done.get(id(template), 0)
                if at < free or words[at: at + len(template.runs[0])] != template.runs[0]:
                    continue
                hit = template.match(words, at, free)
                if hit and hit[0] >= self.coverage * template.size:
                    found.append((hit[0], hit[0] / template.size, template.name, *hit[1:]))
                    done[id(template)] = hit[2] + 1
        kept = []
        for _, share, name, begin, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
            if all(end < b or begin > e for _, _, b, e in kept):
                kept.append((name, share, begin, end))
        return sorted(((n, s, spans[b][1], spans[e][2]) for n, s, b, e in kept), key=lambda f: f[2])


def scan(documents: DataFrame, templates: Iterable[tuple[str, str]] = ALL_NOTICES, coverage: float = COVERAGE) -> DataFrame:
    """One row per notice: doc_id, license, coverage, and its first and last place in the text (0-based, end excluded)."""
    templates = tuple(templates)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenceMatcher(templates, coverage)
        for batch in batches:
            rows = [(doc_id.as_py(), *hit) for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True)
                    for hit in matcher.find(text.as_py())]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "license", "coverage", "begin", "end"])

    return texts(documents).mapInArrow(find, _FOUND)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the corpus."""
    return scan(read_table(spark, root, "documents"))
