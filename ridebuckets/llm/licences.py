"""Licence notices, found by comparing passages with licence templates.

Passages and templates are normalised to lower-case words. Their likeness is the Dice coefficient of
their word bigrams: twice the shared ones over all of both. Two texts of very different length cannot
reach the threshold, so each passage meets only the templates whose size is within its bounds.

Licences of one family differ by few words: a version, "ShareAlike", or a clause. A passage therefore counts
only if it holds the template's own deciding words and none of the others of its family.

A text's passages are its lines, its paragraphs (lines between those without a word, such as an empty
comment line), the text as a whole, and every window of a template's size, so that a notice is found
among other words. Of passages that overlap, the one most like its template counts.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from ridebuckets.llm.common import record_batch, text_or_empty, text_slices

#: GNU licences: SPDX identifier, the name's first part, and the version. Their notices differ by these alone.
GNU = (
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
GNU_NOTICES = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.",
    "This work is licensed under the GNU {} Public License, version {}.",
    "GNU {} Public License, version {}",
    "GNU {} Public License v{}",
    "GNU {} Public License v{}.0",
)

#: The parts of Creative Commons licences: in identifiers, and as the notices spell them out.
CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
CREATIVE_COMMONS_NOTICES = (
    ("4.0", "Licensed under CC {0} 4.0."),
    ("4.0", "This work is licensed under a Creative Commons {1} 4.0 International License."),
    ("3.0", "Licensed under CC {0} 3.0."),
    ("3.0", "This work is licensed under a Creative Commons {1} 3.0 Unported License."),
)
BSD_NOTICE = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"

#: SPDX identifiers and the notices or opening paragraphs by which texts carry the licence.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "under the MIT License"),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    *((name, notice.format(kind, version)) for name, kind, version in GNU for notice in GNU_NOTICES),
    ("BSD-3-Clause", "Released under the 3-clause BSD License."),
    ("BSD-3-Clause", "under the 3-clause BSD License"),
    ("BSD-3-Clause", BSD_NOTICE),
    ("BSD-2-Clause", BSD_NOTICE),
    ("BSD-2-Clause", "Released under the 2-clause BSD License."),
    ("BSD-2-Clause", "under the 2-clause BSD License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *((f"CC-{short}-{version}", notice.format(short, long)) for short, long in CREATIVE_COMMONS for version, notice in CREATIVE_COMMONS_NOTICES),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
TEMPLATES += tuple((name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in TEMPLATES}))

#: Words that tell the licences of a family apart, by how the family's identifiers begin.
DECIDING = {
    "CC-BY": {"noncommercial", "nc", "sharealike", "sa", "noderivatives", "noderivs", "nd"},
    "BSD": {"2", "3"},
}
#: The third clause of the BSD licences, which follows the notice within so many words, speaks of endorsing.
THIRD_CLAUSE, CLAUSES_WITHIN = "endorse", 150

WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
VERSION = re.compile(r"v?\d(?:\.\d+)*")
RESULT = "doc_id long, licences array<string>, best_score double, n_passages long"


@dataclass(frozen=True)
class Decision:
    """Words that a passage must hold and must not hold, and how many words after it count too."""

    needed: frozenset[str]
    barred: frozenset[str]
    beyond: int = 0

    @classmethod
    def of(cls, name: str, text: str) -> Decision:
        """What decides for a template: its version and its family's deciding words."""
        if text == BSD_NOTICE:
            third = frozenset([THIRD_CLAUSE])
            return cls(third, frozenset(), CLAUSES_WITHIN) if name == "BSD-3-Clause" else cls(frozenset(), third, CLAUSES_WITHIN)
        own = set(map(version, WORD.findall(text.lower())))
        family = next((words for start, words in DECIDING.items() if name.startswith(start)), set())
        return cls(frozenset(own & family | set(filter(VERSION.fullmatch, own))), frozenset(family - own))

    def allows(self, words: list[str], start: int, stop: int) -> bool:
        """Whether the passage from ``start`` to ``stop`` has what it needs and nothing that bars it."""
        held = set(map(version, words[start : stop + self.beyond]))
        return self.needed <= held and not self.barred & held


def version(word: str) -> str:
    """``word``; if it is a version number, without a leading v and final zeros."""
    return re.sub(r"(\.0)+$", "", word.removeprefix("v")) if VERSION.fullmatch(word) else word


def bigrams(text: str) -> Counter:
    """The word bigrams of a normalised text, with how often each occurs."""
    found = WORD.findall(text.lower())
    return Counter(zip(found, found[1:]))


def dice(a: Counter, b: Counter) -> float:
    """Twice the shared bigrams over all bigrams of both."""
    both = a.total() + b.total()
    return 2 * (a & b).total() / both if both else 0.0


class Matcher:
    """Licence templates ordered by size, compared with passages at a least Dice coefficient."""

    def __init__(self, templates: Iterable[tuple[str, str]], threshold: float):
        self.threshold = threshold
        known = ((bigrams(text), name, Decision.of(name, text)) for name, text in templates)
        self.known = sorted(known, key=lambda t: (t[0].total(), t[1]))
        self.sizes = [grams.total() for grams, *_ in self.known]
        self.holders: dict[tuple[str, str], list[int]] = {}
        for n, (grams, *_) in enumerate(self.known):
            for gram in grams:
                self.holders.setdefault(gram, []).append(n)
        # The shared bigrams are at least this part of either side's.
        self.part = threshold / (2 - threshold)
        self.anchors = sorted({word for grams, *_ in self.known for word in self.needed(grams)})

    def needed(self, grams: Counter) -> set[str]:
        """Words of which a matching passage holds one or more.

        A match lacks at most ``spare`` of the template's bigrams, so it holds one of any
        ``spare + 1``. Those with the longest words are taken, for they are rare in other texts.
        """
        spare = int(grams.total() * (1 - self.part))
        longest = sorted(grams.elements(), key=lambda g: (-max(map(len, g)), g))
        return {max(gram, key=len) for gram in longest[: spare + 1]}

    def passage(self, words: list[str], start: int, stop: int) -> tuple[str, float] | None:
        """The licence most like the words from ``start`` to ``stop``, with its score, if one reaches the threshold."""
        grams = Counter(zip(words[start : stop - 1], words[start + 1 : stop])) if stop > start else Counter()
        size = grams.total()
        if not size:
            return None
        near = self.known[bisect_left(self.sizes, size * self.part) : bisect_right(self.sizes, size / self.part)]
        for score, name, decision in sorted(((-dice(grams, known), name, d) for known, name, d in near), key=lambda s: s[:2]):
            if -score < self.threshold:
                break
            if decision.allows(words, start, stop):
                return name, -score
        return None

    def windows(self, words: list[str]) -> Iterator[tuple[float, int, int, str]]:
        """Score, first word, end and licence of the windows of a template's size that reach the threshold."""
        grams, places = list(zip(words, words[1:])), {}
        for at, gram in enumerate(grams):
            for n in self.holders.get(gram, ()):
                places.setdefault(n, []).append(at)
        for n, own in places.items():
            (known, name, decision), size = self.known[n], self.sizes[n]
            counts, shared, end = Counter(), 0, 0
            for at in own:
                while end < len(own) and own[end] < at + size:
                    gram = grams[own[end]]
                    counts[gram] += 1
                    shared += counts[gram] <= known[gram]
                    end += 1
                if shared / size >= self.threshold and decision.allows(words, at, own[end - 1] + 2):
                    yield shared / size, at, own[end - 1] + 2, name
                shared -= counts[grams[at]] <= known[grams[at]]
                counts[grams[at]] -= 1

    def document(self, text: str) -> list[tuple[str, float]]:
        """The licence and score of every matching passage of a text, none of which overlap."""
        lowered = text.lower()
        if not any(word in lowered for word in self.anchors):
            return []
        words, spans, block = [], {}, 0
        for line in [*lowered.split("\n"), ""]:
            start = len(words)
            words += WORD.findall(line)
            if len(words) == start:
                spans[block, start] = None
                block = start
            spans[start, len(words)] = None
        spans[0, len(words)] = None
        found = list(self.windows(words))
        for start, stop in spans:
            if match := self.passage(words, start, stop):
                found.append((match[1], start, stop, match[0]))
        taken, kept = bytearray(len(words)), []
        for score, start, stop, name in sorted(found, key=lambda f: (-f[0], f[1] - f[2], f[1], f[3])):
            if taken.find(1, start, stop) < 0:
                taken[start:stop] = b"\1" * (stop - start)
                kept.append((name, score))
        return kept


def scan_licences(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """One row per document: its licences in alphabetical order, the best score, the matching passages.

    A null or empty text has no licence, a null best score and no passage. Repeated rows each get
    their own result. Equal scores go to the alphabetically first licence.
    """
    templates = tuple(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates, threshold)
        for rows, texts in text_slices(batches):
            found = [matcher.document(text) for text in texts]
            yield record_batch(
                RESULT,
                rows.column("doc_id"),
                [sorted({name for name, _ in f}) for f in found],
                [max((score for _, score in f), default=None) for f in found],
                [len(f) for f in found],
            )

    return text_or_empty(docs, id_col, text_col).mapInArrow(run, RESULT)
