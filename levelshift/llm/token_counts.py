"""Token counts of whole texts, with a shortcut for words that are one token each.

Which strings of a vocabulary come out as one token when encoded alone is
proved once, by encoding every one of them.  A word whose parts (runs of
letters, single digits, runs of signs) are all such strings needs no merging:
its count is the number of parts.  The rest goes through the tokenizer.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift.llm.batches import documents, map_texts
from levelshift.llm.word_tokens import Known, WordTokens, cut_words, read_vocabulary
from levelshift.llm.words import split_words, text_bytes

LIMIT = 2048
#: How the vocabulary cuts a lower-case word into parts.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def whole_tokens(words: WordTokens, vocabulary: str) -> frozenset[str]:
    """The plain ASCII strings that the vocabulary encodes, alone, as exactly one token."""
    ends = [t.removesuffix("</w>") for t in json.loads(vocabulary)["model"]["vocab"] if t.endswith("</w>")]
    candidates = [t for t in ends if t and t.isascii() and t.isprintable() and t == t.lower() and PARTS.fullmatch(t)]
    lengths = np.diff(words.encode([t.encode() for t in candidates])[1])
    return frozenset(t for t, n in zip(candidates, lengths, strict=True) if n == 1)


class TokenCounter:
    """Counts tokens by word, remembering the words met."""

    def __init__(self, vocabulary: str):
        self.words = WordTokens(vocabulary)
        self.whole = whole_tokens(self.words, vocabulary)
        self.known = Known()

    def shortcut(self, word: bytes) -> int:
        """The number of tokens if every part is a whole token, else 0.

        Words with a special token's opening sign are left to the library.
        """
        if not word.isascii() or b"<|" in word:
            return 0
        parts = PARTS.findall(word.decode().lower())
        return len(parts) if self.whole.issuperset(parts) else 0

    def of_texts(self, texts) -> np.ndarray:
        words = split_words(*text_bytes(texts))
        codes, sample, place = np.unique(words.code, return_index=True, return_inverse=True)
        if self.known.full:
            self.known.forget()
        counts = self.known.find(codes)
        if len(new := np.flatnonzero(counts < 0)):
            strings = cut_words(words, sample[new])
            found = np.fromiter(map(self.shortcut, strings), np.int64, len(strings))
            if len(merge := np.flatnonzero(found == 0)):
                found[merge] = np.diff(self.words.encode([strings[i] for i in merge])[1])
            counts[new] = found
            self.known.add(codes[new], found)
        total = np.concatenate([[0], np.cumsum(counts[place])])
        return np.diff(total[words.first])


@lru_cache(maxsize=2)
def token_counter(vocabulary: str) -> TokenCounter:
    """One counter for each Python process, kept from task to task."""
    return TokenCounter(vocabulary)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of each text, and whether it has more than ``limit`` tokens; a null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batch):
        text = batch.column("text")
        return {"doc_id": batch.column("doc_id"), "n_bytes": np.diff(text_bytes(text)[1]), "n_tokens": token_counter(shared.value).of_texts(text)}

    counted = map_texts(docs, ["doc_id", "text"], work, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_report(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and which exceed 2048."""
    return token_counts(documents(spark, tables), read_vocabulary())
