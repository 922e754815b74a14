"""Trigrams that a text must hold for a pattern to match, and an index to find such texts.

A query is a list of groups; each group lists alternatives, and each
alternative is a set of trigrams.  A text can match only if, for every group,
it holds all trigrams of one alternative.  An empty list rules out nothing.
"""

from __future__ import annotations

import re
from itertools import product

import numpy as np

Query = list[list[frozenset[bytes]]]
_MOST_STRINGS = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of ``pattern`` must hold."""
    strings, query = _needs(re._parser.parse(pattern))
    return query + _group(strings)


def _group(strings: set[str] | None) -> Query:
    """What a text holds if it holds one of ``strings``."""
    if not strings or min(len(s.encode()) for s in strings) < 3:
        return []
    codes = [s.lower().encode() for s in strings]
    return [sorted({frozenset(c[i : i + 3] for i in range(len(c) - 2)) for c in codes}, key=sorted)]


def _needs(parts) -> tuple[set[str] | None, Query]:
    """All strings that a sequence can match, if they are few, else None; and what it needs besides."""
    run: set[str] = {""}
    query: Query = []
    whole = True
    for kind, value in parts:
        found, inner = _needs_one(str(kind), value)
        query += inner
        if found is not None and len(run) * len(found) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, found)}
            continue
        query += _group(run)
        whole = False
        run = found or {""}
    if whole:
        return run, query
    return None, query + _group(run)


def _needs_one(kind: str, value) -> tuple[set[str] | None, Query]:
    if kind == "LITERAL":
        return {chr(value).lower()}, []
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}, []
    if kind == "SUBPATTERN":
        return _needs(value[-1])
    if kind == "BRANCH":
        found = [_needs(part) for part in value[1]]
        if all(strings is not None and not query for strings, query in found):
            return set().union(*(strings for strings, _ in found)), []
        return None, []
    if kind in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        least, most, inner = value
        strings, query = _needs(inner)
        if least == 0:
            return ({""} | strings, []) if most == 1 and strings is not None and not query else (None, [])
        if strings is not None and len(strings) == 1:
            once = next(iter(strings)) * min(int(least), 100)
            return ({once}, query) if least == most else (None, query + _group({once}))
        return None, query + _group(strings)
    if kind == "AT":
        return {""}, []
    return None, []


class TrigramIndex:
    """For a block of texts, the sorted numbers of those that hold each of the wanted trigrams."""

    def __init__(self, wanted: set[bytes], data: np.ndarray, offsets: np.ndarray):
        data = _LOWER[data]
        names = sorted(wanted)
        self.postings = {name: np.empty(0, np.int64) for name in names}
        self.texts = len(offsets) - 1
        if len(data) < 3 or not names:
            return
        marked = np.zeros(1 << 16, bool)
        for a, b, c in names:
            marked[(a * 961 + b * 31 + c) & 0xFFFF] = True
        wide = data.astype(np.uint16)
        at = np.flatnonzero(marked[wide[:-2] * np.uint16(961) + wide[1:-1] * np.uint16(31) + wide[2:]])
        code = (data[at].astype(np.int64) << 16) | (data[at + 1].astype(np.int64) << 8) | data[at + 2]
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + 3 <= offsets[text + 1]
        code, text = code[inside], text[inside]
        for name in names:
            self.postings[name] = np.unique(text[code == int.from_bytes(name)])

    def candidates(self, query: Query) -> np.ndarray:
        """Numbers of the texts that the query does not rule out."""
        found = np.arange(self.texts)
        for group in query:
            either = np.zeros(self.texts, bool)
            for trigrams in group:
                held = np.zeros(self.texts, np.int64)
                for name in trigrams:
                    held[self.postings[name]] += 1
                either |= held == len(trigrams)
            found = found[either[found]]
        return found
