"""License notices against a containment check of every window of made-up texts."""

import random
import re

import numpy as np

from shoplens.llm import licenses


def brute(text):
    found, names = licenses.shingles(text), set()
    for name, texts in licenses.TEMPLATES.items():
        for t in map(licenses.shingles, texts):
            for at in range(len(found) - len(t) + 1):
                if np.isin(np.unique(t), found[at:at + len(t)]).mean() >= 0.8:
                    names.add(name)
    return names


def test_names_equal_brute_force():
    rng, scanner = random.Random(2), licenses.Scanner(licenses.TEMPLATES)
    notices = [t for texts in licenses.TEMPLATES.values() for t in texts]
    for _ in range(150):
        words = " ".join(rng.choices("lorem ipsum the license under dolor".split(), k=rng.randrange(40))).split()
        notice = rng.choice(notices).split()
        if len(notice) > 20 and rng.random() < 0.5:
            notice[rng.randrange(20)] = "changed"
        at = rng.randrange(len(words) + 1)
        text = " ".join(words[:at] + notice + words[at:])
        got = {name for name, _, _ in scanner.scan(["under dolor", text, text])[1]}
        assert got and got <= brute(text)


def test_matches_at_the_threshold_equal_brute_force():
    """Words of notices are replaced in random order while 80 % of the shingles stay, and then one more."""
    rng = random.Random(2)
    for name, texts in licenses.TEMPLATES.items():
        for notice in texts:
            own, scanner = set(licenses.shingles(notice).tolist()), licenses.Scanner({name: [notice]})
            changed = []
            for _ in range(12):
                words = re.findall("[0-9a-z]+", notice.lower())
                for i in rng.sample(range(len(words)), len(words)):
                    before, words[i] = " ".join(words), f"other{rng.randrange(10**9)}"
                    if len(own.intersection(licenses.shingles(" ".join(words)).tolist())) < 0.8 * len(own):
                        break
                changed += [before, " ".join(words)]
            assert [bool(found) for found in scanner.scan(changed)] == [True, False] * 12, notice


#: Usual notices, with made-up names of holders and programs.
NOTICES = {
    "GPL-2.0": [
        "Frob is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License version 2 as published by the Free Software Foundation."],
    "GPL-3.0": [
        "This file is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
        "any later version."],
    "LGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version."],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version."],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: * Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. * Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. * Neither the name of Frob Works nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
}


def test_notices_get_their_own_name():
    scanner = licenses.Scanner(licenses.TEMPLATES)
    for notices in (NOTICES, licenses.TEMPLATES):
        for name, texts in notices.items():
            for text in texts:
                assert [m[0] for m in scanner.scan([f"Lorem ipsum. {text} Dolor sit amet."])[0]] == [name], text


def test_frame(spark):
    rows = [(1, None), (2, ""), (3, "All rights"), (4, "x. Released under the\nMIT license! y"), (5, "word " * 50_000)]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, notices int")
    got = {r.doc_id: [tuple(n) for n in r.notices] for r in licenses.find_notices(df).collect()}
    assert got == {1: [], 2: [], 3: [], 4: [("MIT", 1, 6)], 5: []}
