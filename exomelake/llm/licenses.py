"""Licence notices in documents, found by a suffix automaton over the words of known notices."""

from __future__ import annotations

import re
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from exomelake.llm.common import map_columns
from exomelake.sources.tables import read_table

FOUND = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double, spans string"
)
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening notices of common licences, as their authors publish them.
NOTICES = {
    "agpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "cc-by": """This work is licensed under a Creative Commons Attribution 4.0 International License. To view a copy of
        this license, visit http://creativecommons.org/licenses/by/4.0/""",
    "cc-by-sa": """This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License. To
        view a copy of this license, visit http://creativecommons.org/licenses/by-sa/4.0/""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "lgpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}


def words_of(text: str) -> list[bytes]:
    """Runs of digits, letters a to z and characters beyond ASCII, after lower-casing A to Z."""
    return WORD.findall(text.encode("utf-8", "replace").lower())


class NoticeAutomaton:
    """All runs of words of the notices in one automaton: a state for each set of places where runs end."""

    def __init__(self, notices: dict[str, str], phrases: dict[str, str]):
        self.codes: dict[bytes, int] = {}
        code = lambda word: self.codes.setdefault(word, len(self.codes) + 1)
        self.phrases = [(np.array([code(w) for w in words_of(p)]), label) for p, label in sorted(phrases.items())]
        self.labels, self.sizes = list(notices), []
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        #: The first notice and the place in it where each state's runs end.
        self.end: list[tuple[int, int]] = [(-1, -1)]
        for n, text in enumerate(notices.values()):
            last, words = 0, words_of(text)
            self.sizes.append(len(words))
            for i, word in enumerate(words):
                last = self._extend(last, code(word), (n, i))

    def _state(self, longest: int, moves: dict[int, int], link: int, end: tuple[int, int]) -> int:
        self.longest.append(longest)
        self.next.append(moves)
        self.link.append(link)
        self.end.append(end)
        return len(self.link) - 1

    def _split(self, state: int, target: int, code: int) -> int:
        copy = self._state(self.longest[state] + 1, dict(self.next[target]), self.link[target], self.end[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, code: int, end: tuple[int, int]) -> int:
        known = self.next[last].get(code)
        if known is not None:
            return known if self.longest[known] == self.longest[last] + 1 else self._split(last, known, code)
        new, state = self._state(self.longest[last] + 1, {}, 0, end), last
        while state >= 0 and code not in self.next[state]:
            self.next[state][code] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][code]
            exact = self.longest[target] == self.longest[state] + 1
            self.link[new] = target if exact else self._split(state, target, code)
        return new

    def matches(self, codes: list[int], shortest: int) -> list[tuple[int, int, int, int]]:
        """(notice, its start, start, length) of each longest run of ``shortest`` words or more shared with a notice."""
        found, state, size = [], 0, 0
        for i, code in enumerate([*codes, 0]):
            if code not in self.next[state]:
                if size >= shortest:
                    notice, end = self.end[state]
                    found.append((notice, end - size + 1, i - size, size))
                while state and code not in self.next[state]:
                    state = self.link[state]
                    size = self.longest[state]
            if code in self.next[state]:
                state, size = self.next[state][code], size + 1
        return found


@lru_cache(maxsize=2)
def _automaton(notices: tuple, phrases: tuple) -> NoticeAutomaton:
    return NoticeAutomaton(dict(notices), dict(phrases))


def chain(matches: list[tuple[int, int, int, int]], slack: int = 50) -> dict[int, tuple[int, int, int]]:
    """For each notice its best chain: (words covered, first word, last word).

    A chain's matches follow each other in the document and in the notice, and
    lie at most ``slack`` words further apart in one than in the other.
    """
    best: dict[int, tuple[int, int, int]] = {}
    ends: dict[int, list[tuple[int, int, int, int]]] = {}
    for notice, place, start, size in matches:
        covered, first = size, start
        # A match further back than the notice is long can't belong to the chain.
        near = ends[notice] = [e for e in ends.get(notice, []) if start - e[1] <= place + slack]
        for p, s, had, origin in near:
            if p <= place and s <= start and abs((place - p) - (start - s)) <= slack and had + size > covered:
                covered, first = had + size, origin
        near.append((place + size, start + size, covered, first))
        best[notice] = max(best.get(notice, (0, 0, 0)), (covered, first, start + size - 1))
    return best


def closest(chains: dict[int, tuple[int, int, int]], sizes: list[int], least: float) -> dict[int, tuple[float, int, int]]:
    """The notices that a text quotes: (share covered, first word, last word) of each.

    Notices of related licences have most words in common. Where the places of
    several overlap by more than half, only the one with the most words stands.
    """
    found: dict[int, tuple[float, int, int]] = {}
    shares = {n: min(1.0, covered / sizes[n]) for n, (covered, _, _) in chains.items()}
    for n in sorted(chains, key=lambda n: (-chains[n][0], -shares[n])):
        _, first, last = chains[n]
        apart = all(2 * (min(last, b) - max(first, a) + 1) <= last - first + 1 for _, a, b in found.values())
        if shares[n] >= least and apart:
            found[n] = shares[n], first, last
    return found


def _scan(doc_id: pa.Array, text: pa.Array, notices: tuple, phrases: tuple, shortest: int, least: float) -> dict:
    automaton = _automaton(notices, phrases)
    known = automaton.codes
    out: dict[str, list] = {name.split()[0]: [] for name in FOUND.split(", ")}
    for body in text.cast(pa.binary()).to_pylist():
        words = WORD.findall((body or b"").lower())
        get = known.get
        codes = np.fromiter((get(w, 0) for w in words), np.int32, len(words))
        starts, base = [], set()
        for phrase, label in automaton.phrases:
            at = np.flatnonzero(codes[: max(0, len(codes) - len(phrase) + 1)] == phrase[0])
            for i, code in enumerate(phrase):
                at = at[codes[at + i] == code]
            if len(at):
                starts.append(at)
                base.add(label)
        spans, covers = {}, {}
        # Only runs of words that some notice has can hold a match.
        edges = np.flatnonzero(np.diff(codes > 0, prepend=False, append=False)).reshape(-1, 2)
        matches = []
        for lo, hi in edges[edges[:, 1] - edges[:, 0] >= shortest].tolist():
            matches += [(n, p, lo + s, size) for n, p, s, size in automaton.matches(codes[lo:hi].tolist(), shortest)]
        for notice, (share, first, last) in closest(chain(matches), automaton.sizes, least).items():
            label = automaton.labels[notice]
            covers[label], spans[label] = share, f"{label}:{first}-{last}"
        places = np.concatenate(starts) if starts else np.empty(0, np.int64)
        row = (
            len(words),
            len(places),
            int(places.min()) if len(places) else None,
            int(places.max()) if len(places) else None,
            ",".join(sorted(base)),
            ",".join(sorted(base | set(covers))),
            1.0 if base else max(covers.values(), default=0.0),
            ",".join(spans[k] for k in sorted(spans)),
        )
        for name, value in zip(list(out)[1:], row, strict=True):
            out[name].append(value)
    return out | {"doc_id": doc_id}


def scan_licenses(
    docs: DataFrame,
    notices: dict[str, str] = NOTICES,
    phrases: dict[str, str] = PHRASES,
    shortest: int = 5,
    least: float = 0.3,
) -> DataFrame:
    """Licences named or quoted in each row's whole text.

    ``base_labels`` come from ``phrases``, whose places are counted; ``labels``
    adds each notice of which chained matches of ``shortest`` words or more
    cover the share ``least``, the closest one where related notices compete. ``spans`` says where those stand, in words.
    ``score`` is 1 where a phrase stands, else the largest share covered. A
    null or empty text has no word, label or place.
    """
    found = partial(_scan, notices=tuple(notices.items()), phrases=tuple(phrases.items()), shortest=shortest, least=least)
    return map_columns(docs, ["doc_id", "text"], found, FOUND)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
