"""License scans: which license notices a text contains.

A notice is compared with license templates by the Dice coefficient over word bigrams, after both are
lower-cased and stripped of punctuation.  Two texts of very different length cannot reach the least
coefficient, so templates outside the size bounds of a passage are not compared.  Passages are the
lines, the paragraphs and the whole of a text, and windows as long as a template wherever one of its
telling words stands, so that a notice is found inside other text too.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.llm.tables import table

WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
FOUND = "array<struct<license:string, similarity:double, start:int, length:int>>"

GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
              "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met:")
BSD_CLAUSES = (BSD_START + " 1. Redistributions of source code must retain the above copyright notice, this list of conditions "
               "and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this "
               "list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
               "distribution.")

# Notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License.", "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                GNU_NOTICE.format("General Public License", 3), "GNU General Public License Version 3, 29 June 2007"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                GNU_NOTICE.format("General Public License", 2), "GNU General Public License Version 2, June 1991"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                GNU_NOTICE.format("Lesser General Public License", 3), "GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                GNU_NOTICE.format("Affero General Public License", 3), "GNU Affero General Public License Version 3, 19 November 2007"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", BSD_START, BSD_CLAUSES],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.",
                     BSD_CLAUSES + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["Released under CC0 1.0 Universal.",
                "This work has been dedicated to the public domain under CC0 1.0 Universal.",
                "Creative Commons Legal Code CC0 1.0 Universal"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


def bigrams(text: str) -> Counter:
    """Word bigrams of the normalised text, with the text's two ends as words, so that one word has bigrams too."""
    return bigrams_of(WORD.findall(text.lower()))


def bigrams_of(words: list[str]) -> Counter:
    return Counter(zip(["", *words], [*words, ""])) if words else Counter()


def dice(a: Counter, b: Counter) -> float:
    total = a.total() + b.total()
    return 2 * (a & b).total() / total if total else 0.0


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the lines, the paragraphs and the whole of a text; blank lines part paragraphs."""
    start = end = 0
    for line in re.finditer(r"[^\n]+", text):
        if line[0].isspace():
            continue
        yield line.span()
        if not end or text[end:line.start()] != "\n":
            if end:
                yield start, end
            start = line.start()
        end = line.end()
    if end:
        yield start, end
        yield 0, len(text)


class LicenseIndex:
    """Templates by number of bigrams, and the words by which a passage can be recognised as hopeless."""

    def __init__(self, templates: dict[str, list[str]], min_similarity: float):
        self.least = min_similarity
        notices = sorted(((WORD.findall(t.lower()), name) for name, texts in templates.items() for t in texts),
                         key=lambda x: len(x[0]))
        self.words = [words for words, _ in notices]
        self.templates = [(bigrams_of(words), name) for words, name in notices]
        common = Counter(w for grams, _ in self.templates for w in {x for pair in grams for x in pair})
        self.telling = {w for grams, _ in self.templates for w in self._needed(grams, common)}
        self.sign = re.compile("|".join(map(re.escape, sorted(self.telling))))
        self.places: dict[str, list[tuple[int, int]]] = defaultdict(list)  # template and position of its telling words
        for number, (grams, _) in enumerate(self.templates):
            needed = self._needed(grams, common)
            for at, word in enumerate(self.words[number]):
                if word in needed:
                    self.places[word].append((number, at))

    def _needed(self, grams: Counter, common: Counter) -> set[str]:
        """Words of which every passage similar enough to the template has at least one.

        Such a passage shares at least ``least / (2 - least)`` of the template's bigrams.  Taking one word
        from each of more bigrams than may be missing leaves no way around them; the longest words are
        taken, which ordinary text has least often.
        """
        missing = grams.total() - grams.total() * self.least / (2 - self.least)
        needed, taken = set(), 0
        for pair, n in sorted(grams.items(), key=lambda x: -max(map(len, x[0]))):
            if taken > missing:
                break
            needed.add(max(pair, key=lambda w: (len(w), -common[w])))
            taken += n
        return needed

    def best(self, passage: str) -> tuple[str, float] | None:
        """The most similar template, if it is similar enough; the first by name among equals."""
        own = bigrams(passage)
        size, found = own.total(), None
        low, high = size * self.least / (2 - self.least), size * (2 - self.least) / self.least
        for grams, name in self.templates:
            if low <= grams.total() <= high:
                score = dice(own, grams)
                if score >= self.least and (found is None or (-score, name) < (-found[1], found[0])):
                    found = name, score
        return found

    def windows(self, text: str) -> Iterator[tuple[str, float, int, int]]:
        """License, similarity, start and end of the windows that are similar enough to the template they are as long as."""
        found = list(WORD.finditer(text))
        words = [m[0].lower() for m in found]
        starts = {(number, i - at) for i, word in enumerate(words) for number, at in self.places.get(word, ())}
        for number, start in sorted(starts):
            first, last = max(0, start), min(len(words), start + len(self.words[number]))
            grams, name = self.templates[number]
            score = dice(bigrams_of(words[first:last]), grams)
            if score >= self.least:
                yield name, score, found[first].start(), found[last - 1].end()

    def scan(self, text: str | None) -> list[dict]:
        """Licenses in a text, in order; of overlapping passages the one that shares most words with its template."""
        text = text or ""
        if not self.sign.search(text.lower()):
            return []
        hits = list(self.windows(text))
        for start, end in passages(text):
            passage = text[start:end]
            if self.sign.search(passage.lower()) and (hit := self.best(passage)):
                hits.append((*hit, start, end))
        found: list[dict] = []
        for name, score, start, end in sorted(hits, key=lambda h: (-h[1] * len(WORD.findall(text[h[2]:h[3]])), -h[1], h[0], h[2])):
            if all(end <= f["start"] or f["start"] + f["length"] <= start for f in found):
                found.append({"license": name, "similarity": score, "start": start, "length": end - start})
        return sorted(found, key=lambda f: f["start"])


def licenses_in(text: Column, templates: dict[str, list[str]] | None = None, min_similarity: float = 0.8) -> Column:
    """Array of ``license, similarity, start, length`` (in characters) for the notices in a text; null has none."""
    index = LicenseIndex(templates or TEMPLATES, min_similarity)

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([index.scan(text) for text in texts], dtype="object")

    return scan(text)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each license notice in a document."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", F.inline(licenses_in(F.col("text"))))
