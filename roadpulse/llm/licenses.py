"""License scan: statements found by patience alignment with templates.

Where enough of a template's words stand close together, template and text are
aligned: words that occur once in both are anchors, their longest increasing
subsequence fixes the order, and the gaps between anchors are aligned in the
same way. A statement counts when at least 80 % of the template's words align,
among them all words in brackets: these name the license and its version, so
another license's statement with otherwise equal words is not taken for it.
Where templates compete for a place the best coverage wins, then the longer
template.

Defined cases: null, empty and blank texts have no statements; a statement
repeated in a text is reported each time; rows with equal ``doc_id`` each
report theirs; templates are data, so others can be passed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Usual wordings of public licenses' notices and grants, by license. The first
#: word in brackets should be rare, as only texts that have it are searched.
TEMPLATES = {
    "AGPL-3.0": ("[GNU] [Affero] General Public License, version [3]",),
    "Apache-2.0": ("Licensed under the [Apache] License, Version [2.0]",),
    "Apache-2.0 notice": ("you may not use this file except in compliance with the License. You may obtain a copy of the License at",),
    "BSD": ("Released under the [BSD] License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    "BSD-2-Clause": ("under the [BSD] [2-Clause] License", "under the [2-Clause] [BSD] License"),
    "BSD-3-Clause": ("under the [BSD] [3-Clause] License", "under the [3-Clause] [BSD] License",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    "BSL-1.0": ("Distributed under the [Boost] Software License, Version [1.0]",),
    "CC-BY-4.0": ("Licensed under [CC] [BY] [4.0]", "Creative Commons [Attribution] [4.0] [International] License"),
    "CC-BY-NC-4.0": ("Licensed under [CC] [BY-NC] [4.0]", "Creative Commons [Attribution-NonCommercial] [4.0] International License"),
    "CC-BY-NC-ND-4.0": ("Licensed under [CC] [BY-NC-ND] [4.0]",),
    "CC-BY-NC-SA-4.0": ("Licensed under [CC] [BY-NC-SA] [4.0]",),
    "CC-BY-ND-4.0": ("Licensed under [CC] [BY-ND] [4.0]", "Creative Commons [Attribution-NoDerivatives] [4.0] International License"),
    "CC-BY-SA-4.0": ("Licensed under [CC] [BY-SA] [4.0]", "Creative Commons [Attribution-ShareAlike] [4.0] International License"),
    "CC0-1.0": ("dedicated to the public domain under [CC0] [1.0]", "[CC0] [1.0] Universal"),
    "EPL-2.0": ("under the terms of the [Eclipse] Public License, version [2.0]",),
    "GPL-2.0": ("This work is licensed under the [GNU] [General] Public License, version [2]", "[GNU] [General] Public License, version [2]"),
    "GPL-3.0": ("This work is licensed under the [GNU] [General] Public License, version [3]", "[GNU] [General] Public License, version [3]"),
    "GPL notice": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",),
    "ISC": ("Released under the [ISC] License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "LGPL-2.1": ("[GNU] [Lesser] General Public License, version [2.1]",),
    "LGPL-3.0": ("[GNU] [Lesser] General Public License, version [3]",),
    "MIT": ("Released under the [MIT] License",),
    "MIT grant": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",),
    "MPL-2.0": ("subject to the terms of the [Mozilla] Public License, v. [2.0]", "under the [Mozilla] Public License, version [2.0]"),
    "Unlicense": ("Released under the [Unlicense]", "This is free and unencumbered software released into the public domain"),
}
COVERAGE_PERCENT = 80
_WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")


def words_of(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


class Template(NamedTuple):
    license: str
    words: list[str]
    #: Places of the words that must align.
    named: frozenset[int]

    #: How many words must align.
    need: int

    def telling(self) -> list[str]:
        """Words of which every statement has at least one: a required word, or
        more of the longest words than a statement may miss."""
        return [self.words[min(self.named)]] if self.named else sorted(self.words, key=len)[self.need - 1:]


def parsed(templates: dict[str, tuple[str, ...]]) -> list[Template]:
    out = []
    for name, wordings in templates.items():
        for wording in wordings:
            words, named = [], set()
            for piece in wording.split():
                found = words_of(piece)
                if piece.startswith("["):
                    named |= set(range(len(words), len(words) + len(found)))
                words += found
            if words:
                out.append(Template(name, words, frozenset(named), -(-COVERAGE_PERCENT * len(words) // 100)))
    return out


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by the first, that also rises in the second."""
    tails: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for i, (_, y) in enumerate(pairs):
        k = bisect_left(tails, y)
        back.append(ends[k - 1] if k else -1)
        tails[k:k + 1], ends[k:k + 1] = [y], [i]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(pairs[i])
        i = back[i]
    return out[::-1]


def aligned(a: list[str], b: list[str], at_a: int = 0, at_b: int = 0) -> list[tuple[int, int]]:
    """Places of the words of ``a`` and ``b`` that patience alignment pairs."""
    if not a or not b:
        return []
    in_a, in_b = Counter(a), Counter(b)
    where = {w: j for j, w in enumerate(b) if in_b[w] == 1}
    anchors = increasing([(i, where[w]) for i, w in enumerate(a) if in_a[w] == 1 and w in where])
    if not anchors:
        n = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        m = next((k for k, (x, y) in enumerate(zip(a[n:][::-1], b[n:][::-1])) if x != y), min(len(a), len(b)) - n)
        return [(at_a + k, at_b + k) for k in range(n)] + [(at_a + len(a) - k, at_b + len(b) - k) for k in range(m, 0, -1)]
    out, i, j = [], 0, 0
    for x, y in [*anchors, (len(a), len(b))]:
        out += aligned(a[i:x], b[j:y], at_a + i, at_b + j)
        if x < len(a):
            out.append((at_a + x, at_b + y))
        i, j = x + 1, y + 1
    return out


def regions(words: list[str], template: list[str], need: int) -> Iterator[tuple[int, int]]:
    """Stretches in which enough of the template's words stand close together."""
    vocabulary = set(template)
    hits = [i for i, w in enumerate(words) if w in vocabulary]
    reach = len(template) + len(template) // 2 + 2
    i = 0
    while i + need <= len(hits):
        if hits[i + need - 1] - hits[i] >= reach:
            i += 1
            continue
        start = hits[i]
        stop = min(start + reach, len(words))
        yield start, stop
        i += 1


def statements(text: str, templates: list[Template]) -> list[tuple[str, float, int, int]]:
    """(license, coverage, first word, word after the last), in text order."""
    words = words_of(text)
    present = set(words)
    found = []
    for name, template, named, need in templates:
        if sum(w in present for w in template) < need or any(template[i] not in present for i in named):
            continue
        for start, stop in regions(words, template, need):
            pairs = aligned(template, words[start:stop])
            if len(pairs) >= need and named <= {i for i, _ in pairs}:
                found.append((-len(pairs) / len(template), -len(template), start + pairs[0][1], start + pairs[-1][1] + 1, name))
    kept: list[tuple[str, float, int, int]] = []
    for coverage, _, a, b, name in sorted(found):
        if all(b <= x[2] or a >= x[3] for x in kept):
            kept.append((name, -coverage, a, b))
    return sorted(kept, key=lambda x: x[2])


def find_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """One row per statement: ``doc_id, license, coverage, first_word, end_word``."""
    known = parsed(templates)
    telling = sorted({w for t in known for w in t.telling()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *x) for i, text in enumerate(batch.column("text")) for x in statements(text.as_py(), known)]
            rows, *columns = zip(*found) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.string()),
                 pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64())],
                ["doc_id", "license", "coverage", "first_word", "end_word"])

    kind = dict(docs.dtypes)["doc_id"]
    possible = F.col("text").rlike(r"(?iu)(?<![\p{L}\p{N}])(?:" + "|".join(map(re.escape, telling)) + r")(?![\p{L}\p{N}])")
    return docs.select("doc_id", "text").where(possible).mapInArrow(
        scan, f"doc_id {kind}, license string, coverage double, first_word long, end_word long")
