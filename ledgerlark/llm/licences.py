"""Licence notices in text, by the Dice coefficient of word bigrams.

The text is normalised to lower-case words.  Stretches that hold a template's bigrams are compared with it; a stretch
that is too short or too long to reach the least coefficient is never scored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlark.llm.batches import text_slices, texts_of

LEAST = 0.8
WORD = re.compile(r"[^\W_]+")

# Notices as their licences word them.  Whole licence texts are found by the notice in their appendix, or by a passage of
# their own if they have none.
TEMPLATES = {
    "MIT (line)": "Released under the MIT License.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."),
    "Apache-2.0 (line)": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License."),
    "GPL-3.0 (line)": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0 (line)": "This work is licensed under the GNU General Public License, version 2.",
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer."),
    "CC-BY-4.0 (line)": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 (line)": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0 (line)": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "GPL-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."),
    "LGPL-2.1": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version."),
    "LGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version."),
    "AGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version."),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
        "software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
        "subject to the following restrictions: 1. The origin of this software must not be misrepresented; you must not "
        "claim that you wrote the original software. If you use this software in a product, an acknowledgment in the "
        "product documentation would be appreciated but is not required. 2. Altered source versions must be plainly "
        "marked as such, and must not be misrepresented as being the original software. 3. This notice may not be "
        "removed or altered from any source distribution."),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means."),
    "CC0-1.0": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
        "rights to this software to the public domain worldwide. This software is distributed without any warranty."),
    "CC0-1.0 (text)": (
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights "
        "(defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of "
        "authorship and/or a database (each, a \"Work\")."),
    "LGPL-3.0 (text)": (
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the "
        "GNU General Public License, supplemented by the additional permissions listed below."),
    "Reserved": "All rights reserved.",
}


def _bigrams(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:], strict=False))


class Scanner:
    """Templates indexed by their bigrams."""

    def __init__(self, templates: dict[str, str], least: float = LEAST):
        self.least = least
        self.counts = {name: Counter(_bigrams(WORD.findall(text.lower()))) for name, text in templates.items()}
        self.index: dict[tuple[str, str], list[str]] = {}
        for name, own in self.counts.items():
            for bigram in own:
                self.index.setdefault(bigram, []).append(name)

    def _best(self, name: str, hits: list[int], bigrams: list[tuple[str, str]]) -> Iterator[tuple[float, int, int]]:
        """Stretches (coefficient, first bigram, last bigram) that reach the least coefficient."""
        own = self.counts[name]
        size = own.total()
        shortest, longest = size * self.least / (2 - self.least), size * (2 - self.least) / self.least
        for i, first in enumerate(hits):
            if len(hits) - i < shortest - 1e-9:
                break  # so many must be in common
            left, common = dict(own), 0
            for last in hits[i:]:
                length = last - first + 1
                if length > longest:
                    break
                if left[bigrams[last]]:
                    left[bigrams[last]] -= 1
                    common += 1
                if length >= shortest and 2 * common >= self.least * (size + length):
                    yield 2 * common / (size + length), first, last

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """Notices without overlaps: name, coefficient, start and end in the text; the best ones win."""
        lower = text.lower()
        words = WORD.findall(lower)
        bigrams = _bigrams(words)
        hits: dict[str, list[int]] = {}
        for at, bigram in enumerate(bigrams):
            for name in self.index.get(bigram, ()):
                hits.setdefault(name, []).append(at)
        found = [(score, last - first, name, first, last) for name, own in hits.items()
                 for score, first, last in self._best(name, own, bigrams)]
        if not found:
            return []
        taken, chosen = set(), []
        spans = [m.span() for m in WORD.finditer(text)]
        for score, _, name, first, last in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[3])):
            if taken.isdisjoint(range(first, last + 2)):
                taken.update(range(first, last + 2))
                chosen.append((name, score, spans[first][0], spans[last + 1][1]))
        return sorted(chosen, key=lambda x: x[2])


def scan(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = LEAST) -> DataFrame:
    """doc_id, licence, dice, start and end (code points) for every notice in every whole text.

    Null and empty texts have none.  Repeated rows are scanned each; other columns are ignored.
    """
    scanner = Scanner(templates, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            ids = batch.column("doc_id").to_pylist()
            rows = [(doc_id, *notice) for doc_id, text in zip(ids, texts_of(batch, "text"), strict=True)
                    for notice in scanner.scan(text)]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("licence", pa.string()), ("dice", pa.float64()),
                        ("start", pa.int32()), ("end", pa.int32())])
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, licence string, dice double, start int, end int")
