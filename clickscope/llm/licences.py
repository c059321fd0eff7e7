"""Licence texts and notices in documents, by Dice coefficient over word bigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.words import SpanHash, Texts, slices

SIMILARITY = 0.8

# What GNU notices and Creative Commons sentences have in common.
GNU_LINE = "This work is licensed under the GNU {name}, version {version}."
GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This
    program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""
GNU = {"GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"),
       "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3"),
       "AGPL-3.0": ("Affero General Public License", "3")}
CC_LINE = "This work is licensed under a Creative Commons {name} 4.0 International License."
CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
      "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
    derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

# One-line notices, and the opening or whole texts of common licences.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required
        by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License."""],
    "MIT": [
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
        PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""],
    **{key: [GNU_LINE.format(name=name, version=version), GNU_NOTICE.format(name=name, version=version)] for key, (name, version) in GNU.items()},
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
    "ISC": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""],
    **{f"CC-{key}-4.0": [f"Licensed under CC {key} 4.0.", CC_LINE.format(name=name)] for key, name in CC.items()},
    "CC0-1.0": ["Licensed under CC0 1.0.", """To the extent possible under law, the author has waived all copyright and related or
        neighboring rights to this work."""],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", f"{BSD_CONDITIONS} {BSD_NAMES} {BSD_DISCLAIMER}"],
    "proprietary": ["All rights reserved."],
}

# Words that tell licences of nearly the same text apart, by what they say.
TELLING = {
    "nc": "no commerce", "noncommercial": "no commerce", "commercial": "no commerce",
    "sa": "share alike", "sharealike": "share alike", "alike": "share alike",
    "nd": "no changes", "noderivatives": "no changes", "noderivs": "no changes", "derivatives": "no changes",
    "lesser": "lesser", "affero": "affero", "endorse": "names", "clause": "clauses"}
# A number after one of these words is a licence's version.
VERSIONED = ["version", "v", "license", "licence", "by", "nc", "sa", "nd", "attribution", "noncommercial", "sharealike", "noderivatives", "commercial",
             "alike", "derivatives", "bsd", "cc0"]
NUMBERS = ["1", "2", "3", "4"]

# Words are letters and digits in lower case; everything else in ASCII separates them.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32
OTHER = np.ones(256, bool)
OTHER[128:] = False
OTHER[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1)]] = False


class Templates:
    """Bigrams of all templates, to find the few places of a text worth comparing."""

    def __init__(self, templates: dict[str, list[str]], similarity: float):
        pairs = [(name, text) for name, texts in templates.items() for text in texts]
        self.names, self.similarity = [name for name, _ in pairs], similarity
        said = list(dict.fromkeys(TELLING.values()))
        self.telling = word_keys(list(TELLING)), np.array([1 << said.index(m) for m in TELLING.values()])
        self.numbers = word_keys(NUMBERS), 1 << np.arange(len(said), len(said) + len(NUMBERS))
        self.versioned = word_keys(VERSIONED)
        texts = Texts(pa.array([text for _, text in pairs], pa.string()), OTHER, FOLD)
        text, first = texts.windows(2)
        owner, marks = text_of(texts), self._marks(texts)
        self.marks = np.array([np.bitwise_or.reduce(marks[owner == k], initial=0) for k in range(len(pairs))], np.int64)
        bigrams = SpanHash(texts.word_hashes())(first, first + 2)
        self.bigrams = [np.unique(bigrams[text == k]) for k in range(len(pairs))]
        self.all = np.unique(bigrams)
        self.lengths = np.bincount(text, minlength=len(pairs))
        self.sizes = np.array([len(b) for b in self.bigrams])
        self.member = np.array([np.isin(self.all, b) for b in self.bigrams])

    def _marks(self, texts: Texts) -> np.ndarray:
        """What each word says that tells licences apart, as bits."""
        words = texts.word_hashes()
        marks = np.zeros(len(words), np.int64)
        for word, bit in zip(*self.telling):
            marks[words == word] = bit
        after = np.append(False, np.isin(words[:-1], self.versioned))[:len(words)]
        after[texts.first[:-1][texts.first[:-1] < len(words)]] = False
        for word, bit in zip(*self.numbers):
            marks[after & (words == word)] = bit
        return marks

    def search(self, column: pa.Array) -> Iterator[tuple[int, str, float, int, int, int, int, int]]:
        """(text, licence, Dice coefficient, first line, last line, shared bigrams, first word, last word) of each match.

        Compared are single lines, paragraphs (lines up to an empty one), whole texts, and
        runs of as many words as the template has, wherever lines and paragraphs break.
        What tells licences apart must be the same in the match and the template.
        """
        texts = Texts(column, OTHER, FOLD)
        text, first = texts.windows(2)
        bigrams = SpanHash(texts.word_hashes())(first, first + 2)
        at = np.minimum(np.searchsorted(self.all, bigrams), len(self.all) - 1)
        line = np.append(0, np.cumsum(texts.data == 0x0A))
        word_line = line[texts.start] - line[texts.offsets[text_of(texts)]]
        # A paragraph begins after a line without words.
        jump = np.append(True, (np.diff(word_line) > 1) | (np.diff(text_of(texts)) > 0)) if len(word_line) else np.zeros(0, bool)
        units = (word_line, np.cumsum(jump), np.zeros(len(word_line), np.int64))
        marked = np.unique(text[self.all[at] == bigrams])
        marks = self._marks(texts) if len(marked) else None
        for t in marked:
            begin, end = np.searchsorted(text, [t, t + 1])
            own_marks = marks[texts.first[t]:texts.first[t + 1]]
            seen = set()
            for unit in units:
                low, high = unit[first[begin:end]], unit[first[begin:end] + 1]
                own, where = bigrams[begin:end][low == high], low[low == high]
                hit = np.isin(own, self.all)
                for u in np.unique(where[hit]):
                    inside = np.unique(own[where == u])
                    words = word_line[texts.first[t]:texts.first[t + 1]][unit[texts.first[t]:texts.first[t + 1]] == u]
                    span = (int(words[0]), int(words[-1]))
                    if span in seen:
                        continue
                    seen.add(span)
                    for name, template, says in zip(self.names, self.bigrams, self.marks):
                        # Even if the smaller set lay within the larger, their sizes would be too far apart.
                        if 2 * min(len(inside), len(template)) < self.similarity * (len(inside) + len(template)):
                            continue
                        common = int(np.isin(inside, template).sum())
                        dice = 2 * common / (len(inside) + len(template))
                        if dice < self.similarity:
                            continue
                        places = np.flatnonzero((unit[first[begin:end]] == u) & np.isin(bigrams[begin:end], template))
                        if np.bitwise_or.reduce(own_marks[unit[texts.first[t]:texts.first[t + 1]] == u]) == says:
                            yield int(t), name, float(dice), *span, common, int(places[0]), int(places[-1]) + 1
            known = self.all[at[begin:end]] == bigrams[begin:end]
            for k, dice, common, low, high in self._windows(bigrams[begin:end], at[begin:end], known, own_marks):
                lines = int(word_line[first[begin + low]]), int(word_line[first[begin + high] + 1])
                yield int(t), self.names[k], dice, *lines, common, low, high + 1

    def _windows(self, own: np.ndarray, at: np.ndarray, known: np.ndarray, marks: np.ndarray) -> Iterator[tuple[int, float, int, int, int]]:
        """(template, Dice coefficient, shared bigrams, first and last of them) of each template's best window in one text."""
        shared = self.member[:, np.unique(at[known])].sum(axis=1)
        # The window has at least the shared bigrams.
        possible = np.flatnonzero(2 * shared >= self.similarity * (shared + self.sizes))
        if not len(possible):
            return
        places = np.arange(len(own))
        order = np.argsort(own, kind="stable")
        before = np.full(len(own), -1)
        before[order[1:]] = np.where(own[order[1:]] == own[order[:-1]], order[:-1], -1)
        said = np.bitwise_or.reduce(marks)
        counts = {bit: np.append(0, np.cumsum(marks == bit)) for bit in (1 << b for b in range(int(said).bit_length())) if said & bit}
        for k in possible:
            if self.marks[k] & ~said:
                continue
            length, hit = self.lengths[k], self.member[k][at] & known
            # A bigram is new to the windows that begin after its last occurrence and reach it.
            begin = np.maximum(before + 1, places - length + 1)
            inside = np.cumsum(np.bincount(begin, minlength=len(own))) - places
            common = np.cumsum(np.bincount(begin[hit], minlength=len(own))) - (np.cumsum(hit) - hit)
            dice = 2 * common / (inside + self.sizes[k])
            for bit, count in counts.items():
                says = count[np.minimum(places + length + 1, len(marks))] > count[places]
                dice[says != bool(self.marks[k] & bit)] = 0
            best = int(np.argmax(dice))
            if dice[best] >= self.similarity:
                found = best + np.flatnonzero(hit[best:best + length])
                yield int(k), float(dice[best]), int(common[best]), int(found[0]), int(found[-1])


def text_of(texts: Texts) -> np.ndarray:
    """The text number of every word."""
    return np.repeat(np.arange(len(texts)), np.diff(texts.first))


def word_keys(words: list[str]) -> np.ndarray:
    return Texts(pa.array(words, pa.string()), OTHER, FOLD).word_hashes()


def best_matches(matches: list[tuple]) -> list[tuple[str, float, int, int]]:
    """(licence, Dice coefficient, first line, last line) of one text's licences, from its results of ``search``.

    Where matches of different licences overlap, the one that shares most with
    its template stays. Each licence is then named once, at its best match.
    """
    stay: list[tuple] = []
    for match in sorted(matches, key=lambda m: (-m[5], -m[2], m[6], m[1])):
        if all(match[1] == m[1] or match[7] < m[6] or match[6] > m[7] for m in stay):
            stay.append(match)
    best: dict[str, tuple] = {}
    for _, name, dice, low, high, *_ in stay:
        best[name] = min(best.get(name, (0, 0, 0)), (-dice, low, high))
    return [(name, -dice, low, high) for name, (dice, low, high) in best.items()]


def scan(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, licence, dice, first_line, last_line): the licences found in each document.

    A line, a paragraph, the whole text or any run of as many words as the
    template has matches it if the Dice coefficient of their sets of word
    bigrams is at least ``similarity``; templates whose size alone rules that out are not compared. Case,
    punctuation and white space don't matter. Words that tell like licences
    apart (NonCommercial, ShareAlike, Lesser, Affero, a version) must agree, and of
    different licences matched at one place only the best stays. A licence is reported once for each
    document, at its best match (the first of equal ones). Null and empty texts
    have none; repeated rows give repeated matches.
    """
    shared = Templates(templates, similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            matches: dict[int, list[tuple]] = {}
            for match in shared.search(batch.column("text")):
                matches.setdefault(match[0], []).append(match)
            rows = [(t, *found) for t, own in matches.items() for found in best_matches(own)]
            columns = [*zip(*rows)] or [()] * 5
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.float64()),
                pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.int32())], ["doc_id", "licence", "dice", "first_line", "last_line"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id bigint, licence string, dice double, first_line int, last_line int")
