"""Find license notices in documents: known wordings that compress a block well are confirmed word by word."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How source files under the licenses of the Free Software Foundation begin.
FREE = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
        "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
#: Notices as files and pages usually carry them, and the titles of full license texts, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": [
        FREE.format("program", "Affero General Public License", "3"),
        "GNU Affero General Public License Version 3, 19 November 2007",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        FREE.format("program", "General Public License", "2"),
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 "
        "as published by the Free Software Foundation.",
        "GNU General Public License Version 2, June 1991",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        FREE.format("program", "General Public License", "3"),
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.0": [FREE.format("library", "Library General Public License", "2")],
    "LGPL-2.1": [
        FREE.format("library", "Lesser General Public License", "2.1"),
        "GNU Lesser General Public License Version 2.1, February 1999",
    ],
    "LGPL-3.0": [
        FREE.format("library", "Lesser General Public License", "3"),
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software")',
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0 1. Definitions",
    ],
}
#: Notices that name two licenses.
CHOICES = {
    "Apache-2.0 OR MIT": [
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.",
        "Dual licensed under the Apache License, Version 2.0 and the MIT License.",
    ],
    "MIT OR Apache-2.0": ["Dual licensed under the MIT License and the Apache License, Version 2.0."],
}
#: Words that lead to notices.
CUES = {"license", "licensed", "permission", "permitted"}
#: Words of texts, but for those that mark a line as a comment.  The name of one license is a single word, as it holds that of another.
WORD = re.compile(r"(?im)^[^\S\n]*(?:rem|dnl|c)(?=\s)|(library\s+general|\w+(?:[.+-]+\w+)*)")
#: Words that tell licenses apart, or a notice from a mere mention.
TELLING = re.compile(r"\d|^(by|nc|sa|nd|mit|bsd|gnu|apache|mozilla|general|lesser|affero|library general|attribution|not|no|never|licensed|released)\b")
#: The end of a text that denies what follows in the same sentence.
DENIAL = re.compile(r"(?i)(\b(not|no|never|nor|neither|cannot)|n['\u2019]t)\b[^.!?;]*$")
TAG = re.compile(r"SPDX-License-Identifier:[^\S\n]*([\w.+()-]+(?:[^\S\n]+(?:OR|AND|WITH)[^\S\n]+[\w.+()-]+)*)")


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES | CHOICES, most_changes: float = 0.25, text: str = "text",
                  key: str = "doc_id") -> DataFrame:
    """Every license notice found: ``key``, ``line``, ``at``, ``license``, ``saved``, ``missing``, ``added`` and ``notice``.

    A notice is a passage close to a known wording: the words that the wording has and the passage lacks
    (``missing``), and those that the passage has besides (``added``), are at most ``most_changes`` of the
    wording's words, their order counts, and none of them tells licenses apart.  Passages may begin
    and end anywhere and run over several lines; comment marks don't count.  A passage that its
    sentence denies ("not licensed under ...") is no notice.

    Every word that leads to notices (``CUES``; for a wording without one, its longest word) is looked at with the words around it.
    This block is compressed with each wording as a raw zstandard dictionary.  The wording that
    shortens it by the most bytes and is confirmed around the cue gives the notice; ``saved`` is the share
    of the passage's compressed size that its wording saves.

    SPDX-License-Identifier tags are notices too, without ``saved``.  A notice that names several licenses gives a row for each.

    ``line`` is the number of the line where the notice begins and ``at`` its place in that line, both
    from 0; ``notice`` is the passage as it stands in the text.

    Null and empty texts have no notices, and repeated rows each return theirs.  The result has no other
    columns of ``docs``; the key comes back as ``doc_id`` if its name is one of the result's.  An empty table gives
    an empty table.
    """
    known = tuple((name, tuple(texts)) for name, texts in notices.items())
    fields = "line int, at int, license string, saved double, missing array<string>, added array<string>, notice string"
    kind = pa.struct([("line", pa.int32()), ("at", pa.int32()), ("license", pa.string()), ("saved", pa.float64()),
                      ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string())), ("notice", pa.string())])
    found = F.arrow_udf(
        lambda batch: pa.array([find_notices(value.as_py(), most_changes, known) for value in batch], pa.list_(kind)), f"array<struct<{fields}>>")
    cues = "|".join(re.escape(cue).replace(r"\ ", r"\s+") for cue in sorted({"SPDX"}.union(*(w.cues for w in wordings(known)))))
    name = "doc_id" if key in kind.names else key
    rows = docs.where(F.col(text).rlike(f"(?iu){cues}")).select(F.col(key).alias(name), F.explode(found(text)).alias("__found"))
    return rows.select(name, "__found.*")


@dataclass
class Wording:
    license: str
    words: list[str]
    cues: set[str]
    compressor: zstandard.ZstdCompressor


def plain_words(text: str) -> list[str]:
    return [" ".join(found[1].lower().split()) for found in WORD.finditer(text) if found[1]]


@lru_cache(maxsize=4)
def wordings(notices: tuple) -> list[Wording]:
    out = []
    for name, texts in notices:
        for words in map(plain_words, texts):
            raw = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=3)
            out.append(Wording(name, words, CUES.intersection(words) or {max(words, key=len)}, zstandard.ZstdCompressor(dict_data=raw)))
    return out


@lru_cache(maxsize=64)
def ranked(block: str, notices: tuple) -> list[Wording]:
    """All wordings, those first that make a block the smallest."""
    data = block.encode()
    return sorted(wordings(notices), key=lambda wording: len(wording.compressor.compress(data)))


def find_notices(text: str, most_changes: float, notices: tuple) -> list[dict]:
    """All notices of a text in their order."""
    known, plain = wordings(notices), zstandard.ZstdCompressor(level=3)
    places = [found.span(1) for found in WORD.finditer(text) if found[1]]
    words = plain_words(text)
    cues, reach = set().union(*(w.cues for w in known)), max(len(w.words) for w in known)
    out, taken = [], 0
    for cue, word in enumerate(words):
        if word not in cues or cue < taken:
            continue
        for wording in ranked(" ".join(words[max(taken, cue - reach):cue + reach]), notices):
            most = int(most_changes * len(wording.words))
            first = max(taken, cue - len(wording.words) - most)
            found = closest(wording.words, words[first:cue + len(wording.words) + most], cue - first, most)
            if not found or any(TELLING.search(changed) for changed in found[2] + found[3]):
                continue
            first, end = first + found[0], first + found[1]
            start, stop = places[first][0], places[end - 1][1]
            if DENIAL.search(text[places[max(0, first - 3)][0]:start]):
                continue
            taken = end
            part = " ".join(words[first:end]).encode()
            saved = 1 - len(wording.compressor.compress(part)) / len(plain.compress(part))
            stop += len(re.match(r"[^\w\s]*", text[stop:stop + 9])[0])
            out.append((start, stop, wording.license, saved, found[2], found[3]))
            break
    out += [(*tag.span(), re.sub(r"\s+WITH\s+\S+|[()]", "", tag[1]), None, [], []) for tag in TAG.finditer(text)]
    rows, line, before = [], 0, 0
    for start, stop, names, saved, missing, added in sorted(out, key=lambda notice: notice[0]):
        line += text.count("\n", before, start)
        before = start
        at = start - text.rfind("\n", 0, start) - 1
        rows += [{"line": line, "at": at, "license": name, "saved": saved, "missing": missing, "added": added, "notice": text[start:stop]}
                 for name in re.split(r"\s+(?:OR|AND)\s+", names)]
    return rows


def closest(wording: list[str], words: list[str], cue: int, most: int) -> tuple[int, int, list[str], list[str]] | None:
    """The passage around ``words[cue]`` that is closest to a wording, if at most ``most`` words differ.

    Begin, end, missing and added words.  For each number of the wording's words, the best passage up to
    here is known by its changes and its begin; the next word is one of the wording's, or an added one.
    """
    if (Counter(wording) & Counter(words)).total() < len(wording) - most:
        return None
    best = None
    state = [(i, 0, wording[:i], []) for i in range(len(wording) + 1)]
    for at, word in enumerate(words, 1):
        new = [(0, -at, [], [])]
        for i, wanted in enumerate(wording, 1):
            changes, begin, missing, added = state[i]
            option = (changes + 1, begin, missing, [*added, word]) if changes < most else (len(wording) + 1, 0, [], [])
            if wanted == word:
                option = min(option, state[i - 1], key=lambda o: o[:2])
            changes, begin, missing, added = new[-1]
            if (changes + 1, begin) < option[:2]:
                option = (changes + 1, begin, [*missing, wanted], added)
            new.append(option)
        changes, begin, missing, added = new[-1]
        if changes <= min(most, state[-1][0]) and -begin <= cue < at and (best is None or changes < best[0]):
            best = changes, -begin, at, missing, added
        state = new
    return best and best[1:]
