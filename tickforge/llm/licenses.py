"""Find license notices in documents.

Each text is cut into overlapping windows of words, sized after the templates.
A window's MinHash values are compared with the templates' (bands of one
value); the number of bands follows from the wanted probability that a window
holding a notice meets its template. Every candidate is then verified by exact
containment of the template's five-word shingles. Templates of fewer words than
a shingle are found by their whole word sequence.

Short statements such as "under the MIT License" are retrieved in the same way by
their usual wordings, with three-word shingles; as one word decides the license or
its version, what is retrieved is then read word by word (``license_statements``).
Where notices overlap, as those of several versions do, the one with the most
words in the text counts.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickforge.llm.license_statements import WORDINGS, statements
from tickforge.llm.texts import ALNUM, LOWER, blocks, keyed, randoms, shingle_hashes, table, word_hashes, word_spans

SHINGLE_WORDS, STATEMENT_WORDS = 5, 3
CONTAINMENT = 0.75
COLLISION = 0.999

GNU_HEADER = "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."

# Public notices by which files state their license, and the titles of license texts.
NOTICES = {
    "All rights reserved": "All rights reserved.",
    "AGPL-3.0 text": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "AGPL-3.0-or-later file header": GNU_HEADER.format("program", "Affero General Public License", "3"),
    "Apache-2.0 file header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    "Apache-2.0 text": "Apache License Version 2.0, January 2004",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "BSD-3-Clause third condition": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "BSL-1.0 permission": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "CC0 waiver": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "GPL-2.0 text": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-2.0-or-later file header": GNU_HEADER.format("program", "General Public License", "2"),
    "GPL-3.0 text": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "GPL-3.0-or-later file header": GNU_HEADER.format("program", "General Public License", "3"),
    "ISC permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1 text": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-2.1-or-later file header": GNU_HEADER.format("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0 text": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-3.0-or-later file header": GNU_HEADER.format("library", "Lesser General Public License", "3"),
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    "MPL-2.0 file header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "Unlicense text": "This is free and unencumbered software released into the public domain.",
    "Zlib permission": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
}

MATCHES = "doc_id long, license string, start long, end long, containment double"


@dataclass
class Template:
    name: str
    shingles: np.ndarray


def text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, its start and end, and each text's first word."""
    starts, ends, firsts = word_spans(data, offsets, ~ALNUM)
    return word_hashes(LOWER[data], starts, ends), np.stack((starts, ends)), firsts


def notice_words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return text_words(data, np.array([0, len(data)]))[0]


def short_templates(notices: dict[str, str], width: int = SHINGLE_WORDS) -> dict[str, np.ndarray]:
    """Word hashes of the notices that are shorter than a shingle."""
    return {name: words for name, text in notices.items() if 0 < len(words := notice_words(text)) < width}


def sequences(hashes: np.ndarray, firsts: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Text number and first word of every place where a text has these words in a row."""
    n = max(len(hashes) - len(words) + 1, 0)
    same = np.ones(n, bool)
    for k, word in enumerate(words):
        same &= hashes[k : k + n] == word
    for at in np.flatnonzero(same):
        i = int(np.searchsorted(firsts, at, "right")) - 1
        if at + len(words) <= firsts[i + 1]:
            yield i, int(at)


def templates(notices: dict[str, str], width: int = SHINGLE_WORDS) -> dict[int, list[Template]]:
    """Templates grouped by window step, their number of shingles rounded up to a power of two."""
    made: dict[int, list[Template]] = {}
    for name, text in notices.items():
        words = notice_words(text)
        if len(words) >= width:
            shingles, _ = shingle_hashes(words, np.array([0, len(words)]), width)
            made.setdefault(1 << (len(shingles) - 1).bit_length(), []).append(Template(name, np.unique(shingles)))
    return made


def bands(step: int, group: list[Template], containment: float, collision: float) -> int:
    """Bands so that a window of 2 * step shingles with enough of a template meets it with the wanted probability."""
    needed = [(math.ceil(containment * len(t.shingles)), len(t.shingles)) for t in group]
    alike = min(some / (2 * step + size - some) for some, size in needed)
    return math.ceil(math.log(1 - collision) / math.log(1 - alike))


def band_values(group: list[Template], n_bands: int) -> list[tuple[np.uint64, np.ndarray, np.ndarray]]:
    """Factor, MinHash value of every template, and a table of the values' last 16 bits, for each band."""
    made = []
    for factor in randoms(n_bands, 23) | np.uint64(1):
        values = np.array([(t.shingles * factor).min() for t in group])
        ends = np.zeros(1 << 16, bool)
        ends[values.astype(np.uint16)] = True
        made.append((factor, values, ends))
    return made


def best(found: list[tuple[int, int, float, float, str]]) -> list[tuple[int, int, float, float, str]]:
    """Of the notices of a text (start, end, words found, containment, name) that overlap, the one with the most words."""
    kept: list[tuple[int, int, float, float, str]] = []
    for notice in sorted(found, key=lambda f: (-f[2], -f[3], f[0], f[4])):
        at = bisect(kept, notice)
        if (not at or kept[at - 1][1] <= notice[0]) and (at == len(kept) or notice[1] <= kept[at][0]):
            kept.insert(at, notice)
    return kept


class Retrieval:
    """Finds the places of notices in a block of texts, by shingles of ``width`` words."""

    def __init__(self, notices: dict[str, str], width: int, containment: float, collision: float):
        self.width, self.containment = width, containment
        self.short = short_templates(notices, width)
        self.groups = [(step, group, band_values(group, bands(step, group, containment, collision))) for step, group in templates(notices, width).items()]

    def places(self, hashes: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, str, int, int, float, float]]:
        """Text number, notice, first and last word, containment and number of words found."""
        for name, phrase in self.short.items():
            for i, at in sequences(hashes, firsts, phrase):
                yield i, name, at, at + len(phrase) - 1, 1.0, len(phrase)
        shingles, cuts = shingle_hashes(hashes, firsts, self.width)
        for step, group, values in self.groups:
            for i, t, a, b, share in matches(shingles, cuts, step, group, values, self.containment):
                # Shingle numbers to word numbers.
                word = firsts[i] - cuts[i]
                yield i, t.name, a + word, min(b + word + self.width - 1, firsts[i + 1] - 1), share, share * len(t.shingles) + self.width - 1


def stated(text: np.ndarray, spans: np.ndarray, places: list[tuple[int, int]]) -> Iterator[tuple[int, int, float, float, str]]:
    """The licenses that a text's statements name, of those that overlap a retrieved place (first and last byte)."""
    starts, ends = map(np.array, zip(*sorted(places)))
    for name, start, end, whole in statements(LOWER[text].tobytes()):
        if np.any((starts < end) & (ends > whole)):
            a, b = np.searchsorted(spans, (start, end))
            yield start, end, int(b - a), 1.0, name


def scanner(notices: dict[str, str], with_statements: bool, containment: float, collision: float):
    whole = Retrieval(notices, SHINGLE_WORDS, containment, collision)
    wordings = Retrieval(WORDINGS if with_statements else {}, STATEMENT_WORDS, containment, collision)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            for first, data, offsets in blocks(batch.column("text")):
                hashes, (starts, ends), firsts = text_words(data, offsets)
                found: dict[int, list[tuple[int, int, float, float, str]]] = {}
                for i, name, a, b, share, size in whole.places(hashes, firsts):
                    found.setdefault(i, []).append((int(starts[a] - offsets[i]), int(ends[b] - offsets[i]), size, share, name))
                places: dict[int, list[tuple[int, int]]] = {}
                for i, _, a, b, _, _ in wordings.places(hashes, firsts):
                    places.setdefault(i, []).append((int(starts[a] - offsets[i]), int(ends[b] - offsets[i])))
                for i, some in places.items():
                    text = data[offsets[i] : offsets[i + 1]]
                    found.setdefault(i, []).extend(stated(text, starts[firsts[i] : firsts[i + 1]] - offsets[i], some))
                for i, several in found.items():
                    text = data[offsets[i] : offsets[i + 1]]
                    for start, end, _, share, name in best(several):
                        rows.append((ids[first + i], name, len(text[:start].tobytes().decode()), len(text[:end].tobytes().decode()), share))
            rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[2], r[1]))
            yield table(dict(zip(("doc_id", "license", "start", "end", "containment"), map(list, zip(*rows)) if rows else [[]] * 5)), {"doc_id": pa.int64(), "license": pa.string(), "start": pa.int64(), "end": pa.int64(), "containment": pa.float64()})

    return scan


def matches(shingles: np.ndarray, cuts: np.ndarray, step: int, group: list[Template], values: list[tuple[np.uint64, np.ndarray, np.ndarray]], containment: float) -> Iterator[tuple[int, Template, int, int, float]]:
    """Text number, template, first and last shingle, and exact containment of each notice."""
    if not len(shingles):
        return
    # Windows of two steps, starting at each step; steps never span two texts.
    steps = -(-np.diff(cuts) // step)
    owner = np.repeat(np.arange(len(steps)), steps)
    begins = cuts[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps)) * step
    joined = np.concatenate((owner[1:] == owner[:-1], [False]))
    met: list[list[np.ndarray]] = [[] for _ in group]
    for factor, minima, ends in values:
        least = np.minimum.reduceat(shingles * factor, begins)
        least[:-1] = np.where(joined[:-1], np.minimum(least[:-1], least[1:]), least[:-1])
        near = np.flatnonzero(ends[least.astype(np.uint16)])
        near = near[np.isin(least[near], minima)]
        for k in np.flatnonzero(np.isin(minima, least[near])):
            met[k].append(near[least[near] == minima[k]])
    for t, windows in zip(group, met):
        last = (-1, -1)
        for w in np.unique(np.concatenate(windows)) if windows else ():
            i = int(owner[w])
            # A step more than the window, as a notice may run over its end.
            found = np.flatnonzero(np.isin(shingles[begins[w] : min(begins[w] + 3 * step, cuts[i + 1])], t.shingles)) + begins[w]
            # One notice at a time: shingles within a template's length of the first.
            while len(found):
                near = found[found < found[0] + len(t.shingles) * 5 // 4 + 1]
                share = len(np.unique(shingles[near])) / len(t.shingles)
                if share >= containment:
                    if (i, near[0]) > last:
                        yield i, t, int(near[0]), int(near[-1]), share
                        last = (i, int(near[-1]))
                    found = found[found > near[-1]]
                else:
                    found = found[1:]


def license_notices(docs: DataFrame, notices: dict[str, str] | None = None, containment: float = CONTAINMENT, collision: float = COLLISION) -> DataFrame:
    """One row per license notice found: ``doc_id``, ``license``, ``start``, ``end``, ``containment``.

    ``docs`` has ``doc_id``, ``text``; other columns are ignored. Words are
    letters and digits without regard to case, so punctuation between them
    doesn't matter. ``notices`` (name to text) takes the place of the known
    notices and statements. ``start`` and ``end`` count characters of the whole text.
    Null and empty texts have no notices; repeated rows repeat theirs; a notice
    without words is never found.
    """
    return keyed(docs).mapInArrow(scanner(NOTICES if notices is None else notices, notices is None, containment, collision), MATCHES)
