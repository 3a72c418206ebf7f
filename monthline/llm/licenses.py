"""Find license notices in documents by patience alignment with their templates."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from monthline.llm import text
from monthline.sources.tables import table_path

# What a notice calls each license, by SPDX identifier.
TITLES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD-3-Clause"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
    **{f"CC-{kind}-{version}": [f"CC {kind} {version}", f"CC-{kind}-{version}", f"Creative Commons {name} {version}"] for version in ("2.0", "2.5", "3.0", "4.0") for kind, name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
    "EPL-1.0": ["Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v. 2.0"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0", "MPL-2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}

GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."

# Usual file headers and grants.
HEADERS = {
    "AGPL-3.0 header": GNU.format("Affero General Public License", 3),
    "Apache-2.0 header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    "BSD grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "BSD file header": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "BSL-1.0 header": "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)",
    "GPL-2.0 header": GNU.format("General Public License", 2),
    "GPL-3.0 header": GNU.format("General Public License", 3),
    "ISC permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1 header": GNU.format("Lesser General Public License", "2.1"),
    "LGPL-3.0 header": GNU.format("Lesser General Public License", 3),
    "MIT permission": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "Unlicense text": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    "Zlib permission": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "All rights reserved": "All rights reserved.",
}


def usual_notices() -> dict[str, list[str]]:
    """Texts by name: mentions of each license, file headers, and full license texts."""
    mentions = {x: [f"{start} {title}" for title in titles for start in ("under", "under the")] for x, titles in TITLES.items()}
    texts = {f"{x.name.removesuffix('.txt')} text": [x.read_text("utf-8")] for x in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    return mentions | {x: [y] for x, y in HEADERS.items()} | texts


NOTICES = usual_notices()
PUNCTUATION = np.isin(np.arange(256), list(b"!\"#'()*,./:;<>?[]_`{|}~"))


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first number, whose second numbers rise."""
    tops: list[int] = []
    piles: list[int] = []
    back = []
    for i, (_, y) in enumerate(pairs):
        at = bisect_left(tops, y)
        back.append(piles[at - 1] if at else -1)
        tops[at : at + 1], piles[at : at + 1] = [y], [i]
    found, i = [], piles[-1] if piles else -1
    while i >= 0:
        found.append(pairs[i])
        i = back[i]
    return found[::-1]


def aligned(words: list[int], template: list[int], a: int, b: int, c: int, d: int) -> list[tuple[int, int]]:
    """Matched places of ``words[a:b]`` and ``template[c:d]``.

    Equal words at both ends match first.  Words that are unique on both sides
    anchor the rest, as far as they come in the same order, and each gap
    between anchors is aligned the same way.
    """
    head, tail = [], []
    while a < b and c < d and words[a] == template[c]:
        head.append((a, c))
        a, c = a + 1, c + 1
    while a < b and c < d and words[b - 1] == template[d - 1]:
        b, d = b - 1, d - 1
        tail.append((b, d))
    if a < b and c < d:
        own, other = Counter(words[a:b]), Counter(template[c:d])
        place = {template[j]: j for j in range(c, d) if other[template[j]] == 1}
        anchors = longest_increasing([(i, place[words[i]]) for i in range(a, b) if words[i] in place and own[words[i]] == 1])
        if anchors:
            at, to = a, c
            for i, j in [*anchors, (b, d)]:
                # Beyond the outer anchors, only as much text as the template could fill belongs to the notice.
                low = max(at, i - 2 * (j - to)) if at == a and to == c else at
                high = min(i, at + 2 * (j - to)) if i == b else i
                head += aligned(words, template, low, high, to, j)
                head += [(i, j)] if i < b else []
                at, to = i + 1, j + 1
    return head + tail[::-1]


def bare_words(part: text.Texts) -> text.Words:
    """Words without the punctuation around them; a word of nothing else keeps one character."""
    found = text.words(part)
    start, end = found.start.copy(), found.end.copy()
    for _ in range(3):
        start += PUNCTUATION[part.data[start]] & (start < end - 1)
        end -= PUNCTUATION[part.data[end - 1]] & (start < end - 1)
    return replace(found, start=start, end=end, hash=text.range_hashes(part.prefix_hashes(True), start, end))


class Template:
    """A notice as numbers of words, with where each of its words stands in it."""

    def __init__(self, words: np.ndarray, n_words: int, least: float):
        self.words, self.list, self.needed = words, words.tolist(), int(np.ceil(least * len(words) - 1e-9))
        self.times = np.bincount(words, minlength=n_words)
        self.distinct = np.flatnonzero(self.times)
        self.places = {x: np.flatnonzero(words == x) for x in self.distinct.tolist()}

    def starts(self, spots: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the rarest words in text and template; every occurrence of the notice holds one of them at least."""
        counts, spare, at, to = np.diff(first)[self.distinct], len(self.words) - self.needed, [], []
        for x in self.distinct[np.argsort(counts, kind="stable")].tolist():
            own, places = spots[first[x] : first[x + 1]], self.places[x]
            at.append(np.repeat(own, len(places)))
            to.append(np.tile(places, len(own)))
            spare -= len(places)
            if spare < 0:
                break
        at, to = np.concatenate(at), np.concatenate(to)
        order = np.lexsort((to, at))
        return at[order], to[order]

    def found(self, words: np.ndarray, of: np.ndarray, text_of: np.ndarray, spots: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, number of matched words, and first and last place of every occurrence.

        A stretch around each start is as long as the template and half as much
        again, so that words which return elsewhere are still unique in it.
        """
        i, j = self.starts(spots, first)
        if not len(i):
            return
        n, doc = len(self.words), text_of[i]
        low = np.maximum(of[doc], i - j * 3 // 2 - 4)
        high = np.minimum(of[doc + 1], i + (n - j) * 3 // 2 + 4)
        held = np.concatenate([[0], np.cumsum((self.times > 0)[words] & (words >= 0))])
        some = held[high] - held[low] >= self.needed
        i, j, doc, low, high = (x[some] for x in (i, j, doc, low, high))
        # A word can stand in several places of the template: the starts whose neighbours agree most go first.
        agree = np.zeros(len(i), np.int64)
        for step in (*range(-8, 0), *range(1, 9)):
            inside = (i + step >= low) & (i + step < high) & (j + step >= 0) & (j + step < n)
            agree[inside] += words[(i + step)[inside]] == self.words[(j + step)[inside]]
        order = np.argsort(-agree, kind="stable")
        taken: list[tuple[int, int]] = []
        failed: set[tuple[int, int]] = set()  # places matched by alignments that fell short; they would lead there again
        for i, j, doc, low, high in zip(*(x[order].tolist() for x in (i, j, doc, low, high))):
            at = bisect_left(taken, (i + 1, 0))
            if (i, j) in failed or at and taken[at - 1][1] >= i:
                continue
            low = max(low, taken[at - 1][1] + 1) if at else low
            high = min(high, taken[at][0]) if at < len(taken) else high
            own = words[low:high]
            if np.minimum(np.bincount(own[own >= 0], minlength=len(self.times)), self.times).sum() < self.needed:
                continue
            own = own.tolist()
            places = aligned(own, self.list, 0, i - low, 0, j) + [(i - low, j)] + aligned(own, self.list, i - low + 1, len(own), j + 1, n)
            if len(places) >= self.needed:
                first_place, last_place = low + places[0][0], low + places[-1][0]
                insort(taken, (first_place, last_place))
                yield doc, len(places), first_place, last_place
            else:
                failed.update((low + x, y) for x, y in places)


def best_apart(found: list[dict]) -> list[dict]:
    """Notices from the best covered on, that with most matched words first, without those that overlap a better one."""
    kept: list[dict] = []
    for x in sorted(found, key=lambda x: (-x["coverage"], -x["matched"], x["first"])):
        if all(x["last"] < y["first"] or y["last"] < x["first"] for y in kept):
            kept.append(x)
    return kept


def find_notices(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, text_col: str = "text", column: str = "licenses", least: float = 0.8) -> DataFrame:
    """Add every notice in each document: ``name``, ``coverage``, and first and last word, best first.

    ``coverage`` is the share of a template's words that the text has in order;
    notices under ``least`` are left out, and so are those that overlap a better
    one.  Null and empty texts have none.
    """
    names = [x for x, texts in notices.items() for _ in texts]
    hashes = [np.concatenate([bare_words(x).hash for x in text.chunks(pa.array([y]))]) for texts in notices.values() for y in texts]
    known = np.unique(np.concatenate(hashes))
    templates = [Template(np.searchsorted(known, x), len(known), least) for x in hashes]

    @arrow_udf("array<struct<name:string,coverage:double,first:int,last:int>>")
    def find(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for part in text.chunks(texts):
            own = bare_words(part)
            words = np.minimum(np.searchsorted(known, own.hash), len(known) - 1)
            words[known[words] != own.hash] = -1
            spots = np.argsort(words, kind="stable")
            first = np.searchsorted(words[spots], np.arange(len(known) + 1))
            for name, template in zip(names, templates):
                for i, n, start, end in template.found(words, own.of, own.text, spots, first):
                    found[part.first + i].append({"name": name, "coverage": n / len(template.words), "matched": n, "first": start - int(own.of[i]), "last": end - int(own.of[i])})
        return pa.array([best_apart(x) for x in found], pa.list_(pa.struct([("name", pa.string()), ("coverage", pa.float64()), ("first", pa.int32()), ("last", pa.int32())])))

    return docs.withColumn(column, find(F.col(text_col).cast("string")))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The license notices of every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    return find_notices(docs).select("doc_id", "licenses")
