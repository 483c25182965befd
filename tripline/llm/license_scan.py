"""Licence notices in texts, by the Dice coefficient of word pairs with licence templates.

Words are compared in lower case without punctuation. A passage matches a
template if the word pairs of both agree with a Dice coefficient of at least
0.75. That bounds the size of the passage and the least number of pairs in
common, which rules out nearly all templates before anything is compared.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.words import CACHED_WORDS, text_slices

LEAST_DICE = 0.75
MARKS = b"\"'`.,;:!?()[]{}<>*#/\\-_|&$%+="

#: Licences by the names under which texts are released.
FULL_NAMES = (
    ("ISC", "ISC License"), ("BSD", "BSD License"), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"), ("EPL-1.0", "Eclipse Public License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"), ("GPL", "GNU General Public License"),
    ("GPL", "GNU General Public License, version 3"), ("GPL-2.0", "GNU General Public License, version 2"),
    ("LGPL", "GNU Lesser General Public License"), ("LGPL", "GNU Lesser General Public License, version 3"),
    ("AGPL", "GNU Affero General Public License"), ("AGPL", "GNU Affero General Public License, version 3"),
    ("BSL-1.0", "Boost Software License, Version 1.0"), ("Unlicense", "Unlicense"), ("Zlib", "zlib License"),
)
#: The notice that the GNU licences ask for, and its forms: licence, what is licensed, the licence's name, its version.
GNU_NOTICE = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as
    published by the Free Software Foundation"""
GNU_FORMS = tuple(
    (name, what, kind, version)
    for what in ("program", "library")
    for name, kind, version in (
        ("GPL", "General", ""), ("GPL", "General", "3"), ("GPL-2.0", "General", "2"), ("LGPL", "Lesser General", ""),
        ("LGPL", "Lesser General", "3"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Library General", ""),
        ("AGPL", "Affero General", ""), ("AGPL", "Affero General", "3"),
    )
)
CREATIVE_COMMONS = (
    ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

#: Notices by which texts name their licence, and the opening clauses of licence texts. The best match decides between relatives.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at"""),
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met"""),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation"""),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("all rights reserved", "All rights reserved."),
    *((name, f"Released under the {full}.") for name, full in FULL_NAMES),
    *((name, f"This work is licensed under the {full}.") for name, full in FULL_NAMES if "GPL" in name),
    *((name, GNU_NOTICE.format(what, kind) + (f"; either version {version} of the License, or (at your option) any later version" if version else ""))
      for name, what, kind, version in GNU_FORMS),
    *((f"CC-{short}", f"Licensed under CC {short} 4.0.") for short, _ in CREATIVE_COMMONS),
    *((f"CC-{short}", f"This work is licensed under a Creative Commons {full} 4.0 International License.") for short, full in CREATIVE_COMMONS),
    ("CC0", "Licensed under CC0 1.0."),
    ("GPL-2.0", GNU_NOTICE.format("program", "General") + "; version 2 of the License"),
    ("GPL", "The GNU General Public License is a free, copyleft license for software and other kinds of works"),
    ("GPL-2.0", """By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free
        software--to make sure the software is free for all its users"""),
    ("LGPL", """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU
        General Public License, supplemented by the additional permissions listed below"""),
    ("AGPL", """The GNU Affero General Public License is a free, copyleft license for software and other kinds of works,
        specifically designed to ensure cooperation with the community in the case of network server software"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at"""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
        which is available at"""),
    ("EPL-1.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0
        which accompanies this distribution, and is available at"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies"""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted."""),
    ("BSD-3-Clause", """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission"""),
    ("BSD-4-Clause", """All advertising materials mentioning features or use of this software must display the following
        acknowledgement"""),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software"""),
)


def normal(word: bytes) -> bytes:
    return word.lower().strip(MARKS)


class Templates(dict):
    """Numbers of normalised template words, by word as it stands in a text; 0 for all other words."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES):
        super().__init__()
        split = [[normal(w) for w in text.encode().split()] for _, text in templates]
        self.names = [name for name, _ in templates]
        self.numbers = {w: i for i, w in enumerate(sorted({w for ws in split for w in ws}), 1)}
        self.pairs = [np.unique(self.pair_numbers(np.array([self.numbers[w] for w in ws]))) for ws in split]
        self.all_pairs = np.unique(np.concatenate(self.pairs))
        self.has = np.stack([np.isin(self.all_pairs, wanted) for wanted in self.pairs], axis=1)
        self.least = np.array([int(np.ceil(LEAST_DICE * len(wanted) / (2 - LEAST_DICE))) for wanted in self.pairs])

    def pair_numbers(self, words: np.ndarray) -> np.ndarray:
        return words[:-1] * (len(self.numbers) + 1) + words[1:]

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = self.numbers.get(normal(word), 0)
        return value


def matches(text: str, templates: Templates) -> list[tuple[int, int, int, float]]:
    """Non-overlapping passages that match a template, the best first taken: template, first word, word count, Dice."""
    words = text.encode("utf-8", "replace").split()
    numbers = np.fromiter(map(templates.__getitem__, words), np.int64, len(words))
    if np.count_nonzero(numbers) < 2:
        return []
    pairs = templates.pair_numbers(numbers)
    near = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
    place = np.minimum(np.searchsorted(templates.all_pairs, pairs[near]), len(templates.all_pairs) - 1)
    known = templates.all_pairs[place] == pairs[near]
    near, has = near[known], templates.has[place[known]]
    found = []
    for number in np.flatnonzero(has.sum(axis=0) >= templates.least).tolist():
        wanted, least = templates.pairs[number], templates.least[number]
        longest = int((2 - LEAST_DICE) / LEAST_DICE * len(wanted))
        hits = near[has[:, number]]
        ends = np.searchsorted(hits, hits + longest)  # hits that a passage from here can reach
        for i in np.flatnonzero(ends - np.arange(len(hits)) >= least):
            seen: set[int] = set()
            again = 0
            for at in hits[i : ends[i]]:
                again += int(pairs[at]) in seen
                seen.add(int(pairs[at]))
                size = int(at - hits[i]) + 1
                dice = 2 * len(seen) / (size - again + len(wanted))
                if dice >= LEAST_DICE:
                    found.append((dice, len(wanted), -int(hits[i]), number, size + 1))
    taken: list[tuple[int, int, int, float]] = []
    covered = [(-1, 0), (len(words), len(words))]  # begins and ends of the passages taken, in order; they do not overlap
    for dice, _, start, number, size in sorted(found, reverse=True):
        passage = (-start, -start + size)
        after = bisect(covered, passage)
        if covered[after - 1][1] <= passage[0] and passage[1] <= covered[after][0]:
            covered.insert(after, passage)
            taken.append((number, -start, size, dice))
    return sorted(taken, key=lambda x: x[1])


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """`doc_id`, the distinct `licenses` that a text names, and `notices`: licence, first word, word count and Dice of each.

    Both are empty for a null text and for one that names none."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Templates(templates)
        for part in text_slices(frames):
            found = [
                [{"license": known.names[n], "first_word": a, "words": c, "dice": d} for n, a, c, d in matches(text, known)]
                for text in part["text"]
            ]
            yield pd.DataFrame({"doc_id": part["doc_id"], "licenses": [sorted({x["license"] for x in f}) for f in found], "notices": found})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        run, "doc_id bigint, licenses array<string>, notices array<struct<license: string, first_word: int, words: int, dice: double>>"
    )
