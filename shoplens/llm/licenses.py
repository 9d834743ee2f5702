"""Finds license notices in documents by MinHash over overlapping windows of words.

Every template is compared with windows of its own length that start at each word.
The least value of each permutation over all windows comes from sliding minima, so
the cost does not grow with the length of the templates. A window of equal length
that holds 80 % of a template's shingles has a Jaccard similarity of 2/3 with it, so
seven bands of one value retrieve it with a probability of over 0.999. The match counts if the window then really contains that
share of the template's shingles.

Texts that are null, empty or shorter than a template's first shingle have no
matches. Of matches that overlap, the one with the greatest share stays, then the
longest, then the first.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ..sources.tables import read_table
from .batches import map_texts

WORDS = 3
BANDS = 7
PERCENT = 80


def _gnu(name: str, version: str) -> list[str]:
    """Notices of a GNU license: by name alone, for this or any later version, and for this version only."""
    terms = "is free software: you can redistribute it and/or modify it under the terms of"
    published = "as published by the Free Software Foundation"
    either = f"either version {version} of the License, or (at your option) any later version."
    return [f"This work is licensed under the GNU {name}, version {version}.",
            f"This program {terms} the GNU {name} {published}, {either}",
            f"This library {terms} the GNU {name} {published}, {either}",
            f"This program {terms} the GNU {name} {published}; version {version} of the License.",
            f"This program {terms} the GNU {name} version {version} {published}.",
            f"This program {terms} version {version} of the GNU {name} {published}."]


def _creative_commons() -> dict[str, list[str]]:
    parts = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    notices = {}
    for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        for kind in ("BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
            name = "-".join(parts[p] for p in kind.split("-"))
            if version != "4.0":
                name = name.replace("NoDerivatives", "NoDerivs")
            notices[f"CC-{kind}-{version}"] = [
                f"Licensed under CC {kind} {version}.",
                f"This work is licensed under a Creative Commons {name} {version} {scope} License."]
    return notices


_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. ")
_MPL_1 = (
    'The contents of this file are subject to the Mozilla Public License Version {} (the "License"); you may not use this '
    "file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/")
_EPL = "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted")

#: Texts of common notices by the name of the terms that they state. Where one notice begins like another, its template
#: goes on to the words that tell them apart.
TEMPLATES = {
    "all-rights-reserved": ["All rights reserved."],
    "0BSD": [_ISC + '. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE'],
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        _BSD + 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
        "PURPOSE ARE DISCLAIMED",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ],
    "BSD-4-Clause": [
        _BSD + "3. All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement: This product includes software developed by",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
        "execute, and transmit the Software",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    **_creative_commons(),
    "EPL-1.0": [_EPL + "v1.0"],
    "EPL-2.0": [_EPL + "2.0", _EPL + "v2.0"],
    "GPL-1.0": _gnu("General Public License", "1"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "ISC": [_ISC + ", provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "MPL-1.0": [_MPL_1.format("1.0")],
    "MPL-1.1": [_MPL_1.format("1.1")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software",
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely",
    ],
}

_FACTORS = np.random.default_rng(21).integers(1, 2**62, WORDS + BANDS, np.uint64) * np.uint64(2) + np.uint64(1)
_HALF = np.uint64(32)
_find_words = re.compile(rb"[0-9a-z\x80-\xff]+").findall


def shingles(text: str) -> np.ndarray:
    """Hashes of all runs of three words, in text order."""
    words = _find_words(text.encode().lower())
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(0, len(words) - WORDS + 1)
    mixed = sum((hashes[i:i + n] * _FACTORS[i] for i in range(WORDS)), np.zeros(n, np.uint64))
    return mixed ^ mixed >> _HALF


class Scanner:
    def __init__(self, templates: dict[str, list[str]]):
        self.templates = [(name, shingles(t)) for name, texts in templates.items() for t in texts]
        if any(not len(s) for _, s in self.templates):
            raise ValueError(f"a template needs at least {WORDS} words")
        self.distinct = [frozenset(s.tolist()) for _, s in self.templates]
        self.by_length: dict[int, list[int]] = {}
        for i, (_, found) in enumerate(self.templates):
            self.by_length.setdefault(len(found), []).append(i)
        self.keys = {}
        for n, members in self.by_length.items():
            own = [[int(keys[0]) for _, _, keys in self._bands(self.templates[i][1], [n])] for i in members]
            self.keys[n] = list(zip(*own))  # for each band, the templates' keys

    @staticmethod
    def _bands(found: np.ndarray, lengths: list[int]):
        """(length, band, least value of the window at each place) for windows of the given lengths."""
        for band in range(BANDS):
            least = (found * _FACTORS[WORDS + band] >> _HALF).astype(np.uint32)
            width = 1
            for n in sorted(lengths):
                while width * 2 <= n:
                    least = np.minimum(least[:-width], least[width:])
                    width *= 2
                yield n, band, np.minimum(least[:len(least) - (n - width)], least[n - width:]) if n > width else least

    def scan(self, texts: list[str], percent: int = PERCENT) -> list[list[tuple[str, int, int]]]:
        """(name, first word, word after the last) of the notices in each text, in order."""
        each = [shingles(t) for t in texts]
        found = np.concatenate(each) if each else np.zeros(0, np.uint64)
        ends = np.cumsum([len(x) for x in each])
        candidates: list[set] = [set() for _ in texts]
        for n, band, keys in self._bands(found, [n for n in self.by_length if n <= len(found)]):
            for i, key in zip(self.by_length[n], self.keys[n][band]):
                at = np.flatnonzero(keys == np.uint32(key))
                for place, text in zip(at.tolist(), np.searchsorted(ends, at, side="right").tolist()):
                    if place + n <= ends[text]:  # else it reaches into the next text
                        candidates[text].add((place - int(ends[text]) + len(each[text]), i))
        return [self._verified(x, y, percent) for x, y in zip(each, candidates)]

    def _verified(self, found: np.ndarray, candidates: set, percent: int) -> list[tuple[str, int, int]]:
        matches, words = [], found.tolist() if candidates else []
        for at, i in candidates:
            name, template = self.templates[i]
            held = len(self.distinct[i].intersection(words[at:at + len(template)]))
            if held * 100 >= percent * len(self.distinct[i]):
                share = held / len(self.distinct[i])
                matches.append((-share, -len(template), at, at + len(template) + WORDS - 1, name))
        kept: list[tuple[str, int, int]] = []
        for *_, start, end, name in sorted(matches):
            if all(end <= a or start >= b for _, a, b in kept):
                kept.append((name, start, end))
        return sorted(kept, key=lambda m: m[1])


def find_notices(documents: DataFrame, templates: dict[str, list[str]] | None = None, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key`` and ``notices``: name, first word and end of each license notice in the whole text."""
    shared = documents.sparkSession.sparkContext.broadcast(Scanner(templates or TEMPLATES))
    kind = pa.list_(pa.struct([("name", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def compute(texts: list[str]) -> list:
        return [pa.array([[dict(zip(("name", "start", "end"), m)) for m in found]
                          for found in shared.value.scan(texts)], kind)]

    return map_texts(documents, key, text, compute, "notices array<struct<name:string,start:int,end:int>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices of every document and the terms they name."""
    return find_notices(read_table(spark, folder, "documents")).select(
        "doc_id", "notices", F.array_sort(F.array_distinct("notices.name")).alias("licenses"))
