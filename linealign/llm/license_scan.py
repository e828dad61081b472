"""Finding licence notices by their wording, named by how well a known notice helps to compress them.

Every known notice is fitted to the words of the whole text, wherever it stands: line ends,
punctuation and case do not matter. What differs from the notice must be little, and no
licence name or version. Where several notices fit the same words, each serves as a dictionary
to compress them, and the one that saves most names the licence.
"""

from __future__ import annotations

import re
from bisect import bisect_right, insort
from collections.abc import Callable
from difflib import SequenceMatcher
from functools import lru_cache, partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from linealign.llm.batches import map_columns

# Usual notices of common licences, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "BSD-2-Clause": [
        "Released under the BSD 2-Clause License.",
        # the disclaimer follows the second condition at once
        "must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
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
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
}
# Names of the same licences. They count as headings, alone on their lines, and in a sentence that licenses something under them.
TITLES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License, Version 2.0, January 2004", "Apache License 2.0", "Apache 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD 2-Clause", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD 3-Clause", "BSD-3-Clause"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License, Version 2, June 1991", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License, Version 3, 29 June 2007", "GPL-3.0", "GPLv3"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
}
# Words that tell one licence from another: any with a digit, and these.
_NAMES = {"affero", "apache", "attribution", "attribution-noncommercial", "attribution-sharealike", "bsd", "by", "by-nc", "by-sa", "gnu", "lesser", "mit", "mozilla"}
_RIGHTS = re.compile(r"licen[cs]e|permitted|permission|warrant|\bcc\s+by\b", re.I)
_WORD = re.compile(r"[\w.-]*\w")
_GRANT = re.compile(r"\b(?:licen[cs]ed|released|distributed|available)\s+(?:\w+\s+){0,4}?under\b", re.I)
_DENIED = re.compile(r"(?:\b(?:not(?!\s+(?:only|just|merely)\b)|never|no\s+longer|cannot)|n['\u2019]t)\s+(?:\w+\s+){0,2}\Z", re.I)
_SENTENCE = re.compile(r"[.!?]\s+(?=[A-Z])|\n\s*\n")
_LINE_END = re.compile(r"[^\w\n]*(?:\n|$)")
_STOP = re.compile(r"[.:;]?")
_STEP = 1 << 32  # one changed word; the lower bits of a cost hold where the passage starts
_FOUND = "doc_id bigint, license string, start bigint, end bigint, saved double, changed_words bigint"


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


@lru_cache(maxsize=1)
def _templates() -> tuple[dict[str, int], list[tuple[str, list[str], bool]]]:
    """A number for each word of the notices, and each notice's licence and words, and whether it is only a title."""
    templates = [(name, _words(notice), known is TITLES) for known in (NOTICES, TITLES) for name, notices in known.items() for notice in notices]
    return {w: i for i, w in enumerate(sorted({w for _, words, _ in templates for w in words}))}, templates


@lru_cache(maxsize=4096)
def _bytes_saved(passage: str, notice: str) -> tuple[int, float]:
    """How many bytes of the compressed passage the notice saves as a dictionary, and their share."""
    raw = zstandard.ZstdCompressionDict(notice.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    alone = len(zstandard.ZstdCompressor(level=19).compress(passage.encode()))
    saved = alone - len(zstandard.ZstdCompressor(level=19, dict_data=raw).compress(passage.encode()))
    return saved, saved / alone


def changed_words(words: list[str], template: list[str]) -> list[str]:
    """The words in which a passage and a notice differ, from the notice's first shared word to its last."""
    steps = SequenceMatcher(None, words, template, autojunk=False).get_opcodes()
    while steps and steps[0][0] != "equal":
        steps = steps[1:]
    while steps and steps[-1][0] != "equal":
        steps = steps[:-1]
    inner = [w for step, a, b, c, d in steps if step != "equal" for w in words[a:b] + template[c:d]]
    shared = {w for step, a, b, _, _ in steps if step == "equal" for w in words[a:b]}
    return inner + [w for w in template if w not in shared and w not in inner]


def fitting_passages(codes: np.ndarray, template: list[int], most: int) -> list[tuple[int, int]]:
    """Where a text has the template's words with at most ``most`` added or missing: (first word, end), best first.

    For each end the passage with the fewest changes is given, of equal ones the shortest.
    """
    places = np.arange(len(codes) + 1)
    cost = len(codes) - places
    for word in template:
        kept = np.where(codes == word, cost[:-1], np.iinfo(np.int64).max)
        cost = cost + _STEP
        np.minimum(cost[1:], kept, out=cost[1:])
        cost = np.minimum.accumulate(cost - places * _STEP) + places * _STEP
    ends = np.flatnonzero(cost // _STEP <= most)
    ends = ends[np.argsort(cost[ends] // _STEP, kind="stable")]
    return list(zip((len(codes) - cost[ends] % _STEP).tolist(), ends.tolist()))


def _free(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether a span overlaps none of the sorted ``taken`` ones, which do not overlap either."""
    i = bisect_right(taken, (start, end))
    return (i == 0 or taken[i - 1][1] <= start) and (i == len(taken) or taken[i][0] >= end)


def _denied(text: str, start: int) -> bool:
    """Whether the words before a place deny what follows, as in "not released under"."""
    return bool(_DENIED.search(text[max(start - 60, 0):start]))


def _titles_count(text: str) -> Callable[[int, int], bool]:
    """A test whether the title at a place of the text states a licence."""
    grants = [m.end() for m in _GRANT.finditer(text) if not _denied(text, m.start())]
    sentences = [0, *(m.end() for m in _SENTENCE.finditer(text))]

    def counts(start: int, end: int) -> bool:
        i = bisect_right(grants, start)
        if i and grants[i - 1] >= sentences[bisect_right(sentences, start) - 1]:
            return True
        return bool(_RIGHTS.search(text, start, end) and not _WORD.search(text, text.rfind("\n", 0, start) + 1, start) and _LINE_END.match(text, end))

    return counts


def find_notices(text: str, most_changed: float = 0.2) -> list[tuple[str, int, int, float, int]]:
    """All licence notices of a text, in order: licence, start, end, share of the compressed size saved, changed words."""
    if not _RIGHTS.search(text) and not _GRANT.search(text):
        return []
    numbers, templates = _templates()
    spans = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    present = set(words)
    codes = np.array([numbers.get(w, -1) for w in words])
    counts = _titles_count(text)
    fits = []
    for name, notice, title in templates:
        # a missing word that the notice repeats is not counted as changed
        most = 0 if title else int(most_changed * len(notice)) + len(notice) - len(set(notice))
        if sum(w not in present for w in notice) > most:
            continue
        own: list[tuple[int, int]] = []
        for first, end in fitting_passages(codes, [numbers[w] for w in notice], most):
            if first == end or not _free(own, first, end):
                continue
            changed = changed_words(words[first:end], notice)
            decisive = any(w in _NAMES or any(map(str.isdigit, w)) for w in changed)
            states = counts if title else partial(_RIGHTS.search, text)
            if decisive or len(changed) > most_changed * len(notice) or not states(spans[first][0], spans[end - 1][1]) or _denied(text, spans[first][0]):
                continue
            insort(own, (first, end))
            fits.append((*_bytes_saved(" ".join(words[first:end]), " ".join(notice)), first, end, name, len(changed)))
    taken: list[tuple[int, int]] = []
    found = []
    for _, share, first, end, name, n_changed in sorted(fits, key=lambda fit: (-fit[0], fit[2:])):
        if _free(taken, first, end):
            insort(taken, (first, end))
            found.append((name, spans[first][0], _STOP.match(text, spans[end - 1][1]).end(), share, n_changed))
    found.sort(key=lambda notice: notice[1])
    for i, (notice, after) in enumerate(zip(found, found[1:])):
        # both BSD licences open alike; the passage after the conditions tells them apart
        if notice[0] == "BSD-3-Clause" and after[0] == "BSD-2-Clause" and text[notice[2] - 1] == ":":
            found[i] = ("BSD-2-Clause", *notice[1:])
    return found


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per licence notice found: its document, licence, place (code points, end exclusive) and fit.

    Documents without notices, null texts included, have no rows. Repeated documents have theirs each time.
    Notices that the words before them deny ("not released under ...") do not count.
    """

    def scan(doc_ids: list, texts: list) -> dict[str, list]:
        rows = [(doc_id, *notice) for doc_id, text in zip(doc_ids, texts) for notice in find_notices(text or "")]
        names = ("doc_id", "license", "start", "end", "saved", "changed_words")
        return {name: [row[i] for row in rows] for i, name in enumerate(names)}

    return map_columns(docs, ["doc_id", "text"], scan, _FOUND)
