"""Words of whole texts as arrays: where each word lies and a 64-bit hash of its bytes.

A word is a longest run of characters other than space and the control
characters from tab to carriage return.  Everything works on the bytes of an
Arrow string column, so a text is never turned into a list of Python strings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PLACES = 64
_TABLE = np.random.default_rng(20240229).integers(0, 2**64, _PLACES * 256, np.uint64)
_BLOCK = 1 << 20


@dataclass
class Words:
    """Words of several texts, in reading order.

    ``doc`` is the text each word belongs to, ``start`` and ``end`` its byte
    range in ``data``, ``code`` its hash.  ``first[i]:first[i + 1]`` are the
    words of text i.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, (offsets - offsets[0]) if len(texts) else np.zeros(1, np.int64)


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of texts that lie end to end in ``data``."""
    inside = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~cut[:-1] if len(data) else inside
    start = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]]) & ~cut[1:] if len(data) else inside
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, hash_ranges(data, start, end), np.searchsorted(start, offsets))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Tabulation hash of each byte range; the ranges are in order and do not overlap."""
    code = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + _BLOCK)))
        low, length = start[at:to] - start[at], end[at:to] - start[at:to]
        piece = data[start[at] : end[to - 1]]
        place = np.arange(len(piece), dtype=np.int32)
        gaps = np.diff(np.append(low, len(piece)))
        place -= np.repeat(low.astype(np.int32), gaps)
        value = _TABLE[((place & (_PLACES - 1)) << 8) | piece]
        if length.max() > _PLACES:
            value *= ((place >> 6) * 2 + 1).astype(np.uint64)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)])
        code[at:to] = total[low + length] - total[low] + length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        at = to
    return mix(code)


def mix(code: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every bit of the result depends on every bit given."""
    code = (code ^ (code >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    code = (code ^ (code >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return code ^ (code >> np.uint64(31))


def windows(code: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive codes, by their order; shorter input gives none."""
    count = len(code) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = (total + code[i : i + count]) * np.uint64(0xD6E8FEB86659FD93)
    return mix(total)
