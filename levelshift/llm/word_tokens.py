"""Token ids of whole texts, found word by word.

The vocabularies handled here drop white space before they merge, so a text's
tokens are those of its words, one after the other.  Each distinct word goes
through the tokenizer library once and is then looked up by its hash.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from levelshift.llm.words import Words, split_words, text_bytes

KNOWN_WORDS = 2_000_000
#: Set between words that are encoded together; always one token, and never part of another.
BETWEEN = "\x7f"


def read_vocabulary(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The definition of a tokenizer as text; by default the file of that name in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Known:
    """Numbers by word hash, in sorted arrays; forgets all when it holds over ``most`` words."""

    def __init__(self, most: int = KNOWN_WORDS):
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.codes, self.values = np.empty(0, np.uint64), np.empty(0, np.int64)

    @property
    def full(self) -> bool:
        return len(self.codes) > self.most

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The value of each code, -1 where there is none."""
        if not len(self.codes):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.values[at], -1)

    def add(self, codes: np.ndarray, values: np.ndarray) -> None:
        """``codes`` are sorted and new."""
        at = np.searchsorted(self.codes, codes)
        self.codes, self.values = np.insert(self.codes, at, codes), np.insert(self.values, at, values)


def cut_words(words: Words, sample: np.ndarray) -> list[bytes]:
    """The bytes of the words at the given places."""
    data = words.data.tobytes()
    return [data[a:b] for a, b in zip(words.start[sample].tolist(), words.end[sample].tolist(), strict=True)]


class WordTokens:
    """The token ids of words, remembered by word."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        (self.between,) = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids
        self.known = Known()
        self.forget()

    def forget(self) -> None:
        self.known.forget()
        self.first, self.ids = np.zeros(1, np.int64), np.empty(0, np.uint32)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and where each word's begin."""
        mark = BETWEEN.encode()
        if any(mark in word for word in words):
            found = [self.tokenizer.encode(w.decode("utf-8", "replace"), add_special_tokens=False).ids for w in words]
            return np.array([i for ids in found for i in ids], np.uint32), np.cumsum([0, *map(len, found)])
        joined = b"".join(word + b" " + mark + b" " for word in words).decode("utf-8", "replace")
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(ids == self.between)
        return ids[ids != self.between], np.append(0, ends - np.arange(len(ends)))

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text starts among them."""
        words = split_words(*text_bytes(texts))
        if not len(words.code):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        codes, sample, place = np.unique(words.code, return_index=True, return_inverse=True)
        if self.known.full:
            self.forget()
        where = self.known.find(codes)
        if len(new := np.flatnonzero(where < 0)):
            ids, first = self.encode(cut_words(words, sample[new]))
            where[new] = len(self.first) - 1 + np.arange(len(new))
            self.known.add(codes[new], where[new])
            self.first = np.concatenate([self.first, self.first[-1] + first[1:]])
            self.ids = np.concatenate([self.ids, ids])
        at = where[place]
        lengths = self.first[at + 1] - self.first[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        source = np.arange(ends[-1]) + np.repeat(self.first[at] - ends[:-1], lengths)
        return self.ids[source], ends[words.first]


@lru_cache(maxsize=2)
def word_tokens(vocabulary: str) -> WordTokens:
    """One lookup for each Python process, kept from task to task."""
    return WordTokens(vocabulary)
