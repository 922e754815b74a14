"""Prediction by partial matching over bytes: the runs of bytes in texts, and the model made from their counts.

A byte is predicted from the longest run of up to four bytes before it that the
training texts hold.  If the byte was never seen there, the model escapes to the next
shorter run, where the bytes seen after the longer one no longer count.  Below
the empty run, all remaining bytes are equally likely.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ORDER = 4
#: Follows every text; no UTF-8 text holds this byte.
END = 0xFF
_PART = 1 << 22


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and its end, the byte with the four before it, as one number; and where texts begin.

    Before a text stand zero bytes.
    """
    texts, pad = len(offsets) - 1, ORDER + 1
    buffer = np.zeros(len(data) + pad * texts, np.uint8)
    shift = pad * np.arange(texts) + ORDER
    inside = np.arange(len(data)) + np.repeat(shift, np.diff(offsets))
    buffer[inside] = data
    ends = offsets[1:] + shift
    buffer[ends] = END
    code = np.zeros(len(buffer) - ORDER, np.uint64)
    for i in range(pad):
        code = (code << np.uint64(8)) | buffer[i : i + len(code)]
    real = np.zeros(len(buffer), bool)
    real[inside] = True
    real[ends] = True
    return code[real[ORDER:]], offsets + np.arange(texts + 1)


def distinct_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs, each once in every few million, and where each of ``runs`` stands among them."""
    found, place, many = [np.empty(0, np.uint64)], np.empty(len(runs), np.int64), 0
    for low in range(0, len(runs), _PART):
        part = runs[low : low + _PART]
        packed = np.sort(part << np.uint64(24) | np.arange(len(part), dtype=np.uint64))
        run = packed >> np.uint64(24)
        new = np.ones(len(run), bool)
        new[1:] = run[1:] != run[:-1]
        place[low + (packed & np.uint64(0xFFFFFF)).astype(np.int64)] = np.cumsum(new) - 1 + many
        found.append(run[new])
        many += len(found[-1])
    return np.concatenate(found), place


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, wanted), max(len(table) - 1, 0))
    return at, (table[at] == wanted) if len(table) else np.zeros(len(wanted), bool)


@dataclass
class Level:
    """Runs of one length: ``runs`` with their last byte, and the ``contexts`` before it."""

    runs: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray  # how often the context was followed by anything
    kinds: np.ndarray  # by how many different bytes
    passed: np.ndarray  # how often those bytes follow the next shorter context


class ByteModel:
    """Probabilities from counts of runs; ``levels[k]`` are the runs of k + 1 bytes."""

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]):
        self.levels: list[Level] = []
        for k, (runs, many) in enumerate(counts):
            order = np.argsort(runs)
            runs, many = runs[order].astype(np.uint64), many[order].astype(np.int64)
            contexts, place = np.unique(runs >> np.uint64(8), return_inverse=True)
            passed = np.zeros(len(contexts), np.int64)
            if k:
                at, known = _find(self.levels[-1].runs, runs & np.uint64((1 << 8 * k) - 1))
                passed = np.bincount(place, np.where(known, self.levels[-1].counts[at], 0), len(contexts)).astype(np.int64)
            self.levels.append(Level(runs, many, contexts, np.bincount(place, many, len(contexts)).astype(np.int64), np.bincount(place, minlength=len(contexts)), passed))

    def log10(self, runs: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each run of ORDER + 1 bytes."""
        out = np.zeros(len(runs))
        open_ = np.arange(len(runs))
        gone, gone_kinds = np.zeros(len(runs), np.int64), np.zeros(len(runs), np.int64)
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            if not len(level.runs):
                continue
            run = runs[open_] & np.uint64((1 << 8 * (k + 1)) - 1)
            at, seen = _find(level.contexts, run >> np.uint64(8))
            where, found = _find(level.runs, run)
            kinds = np.where(seen, level.kinds[at] - gone_kinds, 0)
            room = np.where(seen, level.total[at] - gone, 0) + kinds
            chance = np.where(found, level.counts[where], kinds)
            used = seen & (chance > 0)
            out[open_[used]] += np.log10(chance[used] / room[used])
            gone, gone_kinds = np.where(seen, level.passed[at], gone), np.where(seen, level.kinds[at], gone_kinds)
            open_, gone, gone_kinds = open_[~found], gone[~found], gone_kinds[~found]
        out[open_] -= np.log10(np.maximum(256 - gone_kinds, 1))
        return out
