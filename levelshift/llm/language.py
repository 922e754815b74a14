"""Language identification by sparse multinomial regression on character n-grams.

A text's features are the shares of its lower-cased character pairs and
triples, hashed and weighted by how few of the training texts hold them.  The
weights are learned with follow-the-regularised-leader, whose elastic-net
penalty leaves most of them at zero, and a temperature fitted on rows kept
aside turns scores into probabilities that can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift.llm.batches import crc32_of, documents, map_texts, slices

GRAMS = 1 << 15
SAMPLE = 4_000
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def text_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, and where each text's begin; every text has one at least."""
    lowered = [f"\n{text.lower()}\n" for text in texts]
    code = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([0, *map(len, lowered)])
    pairs = code[:-1] * np.uint32(0x9E3779B1) + code[1:]
    grams = np.empty(2 * len(code), np.uint32)
    grams[0:-2:2] = pairs * np.uint32(0x85EBCA77)
    grams[1:-3:2] = pairs[:-1] * np.uint32(0xC2B2AE3D) + code[2:] * np.uint32(0x27D4EB2F) + np.uint32(1)
    grams[-3:] = grams[-4]
    grams ^= grams >> np.uint32(15)
    return (grams * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - 15), 2 * ends


def text_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each hashed n-gram occurs; counts all rows of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GRAMS, np.int64)
        for batch in slices(batches):
            grams, first = text_grams(batch.column("text").fill_null("").to_pylist())
            for low, high in zip(first[:-1], first[1:], strict=True):
                seen = np.zeros(GRAMS, bool)
                seen[grams[low:high]] = True
                total += seen
        yield pa.RecordBatch.from_pydict({"gram": np.flatnonzero(total), "texts": total[total > 0]})

    found = docs.select("text").mapInArrow(count, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts")).toPandas()
    out = np.zeros(GRAMS)
    out[found["gram"]] = found["texts"]
    return out


@dataclass
class LanguageModel:
    """Weights by n-gram and language, with the rarity of the n-grams and the temperature multiplied in."""

    names: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def chances(self, texts: list[str]) -> np.ndarray:
        grams, first = text_grams(texts)
        total = np.stack([np.add.reduceat(column[grams], first[:-1]) for column in self.weights.T], 1, dtype=float)
        return softmax(total / np.diff(first)[:, None] + self.bias)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability; ``und`` with score 0 for texts that are null or have no letter."""
        chance = self.chances([text or "" for text in texts])
        best = chance.argmax(1)
        known = np.array([bool(text and _LETTER.search(text)) for text in texts])
        return [self.names[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)], np.where(known, chance.max(1), 0.0)


def softmax(margins: np.ndarray) -> np.ndarray:
    chance = np.exp(margins - margins.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, names: int, rate: float = 0.5, l1: float = 1e-3, l2: float = 1e-3, passes: int = 3) -> np.ndarray:
    """Weights for n-gram x language; the last row is the bias, which no penalty touches."""
    pull, pace = np.zeros((GRAMS + 1, names)), np.full((GRAMS + 1, names), 1e-12)

    def weight(at: np.ndarray) -> np.ndarray:
        lean = np.full((len(at), 1), l1)
        lean[-1] = 0
        z = pull[at]
        return -np.sign(z) * np.maximum(np.abs(z) - lean, 0) / (np.sqrt(pace[at]) / rate + l2)

    order = np.random.default_rng(5)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, value = np.append(rows[i][0], GRAMS), np.append(rows[i][1], 1.0)
            now = weight(at)
            miss = softmax((value @ now)[None])[0]
            miss[label[i]] -= 1
            slope = value[:, None] * miss
            pull[at] += slope - (np.sqrt(pace[at] + slope**2) - np.sqrt(pace[at])) / rate * now
            pace[at] += slope**2
    return weight(np.arange(GRAMS + 1))


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from ``text`` and ``lang``; how rare n-grams are is counted over all rows of ``docs``.

    The weights come from at most ``sample`` rows, the same at each run.  None if
    no row has a language.
    """
    docs = docs.where("lang is not null and text is not null")
    texts = text_frequencies(docs)
    rarity = np.log((1 + texts.max()) / (1 + texts)) + 0.1
    key = F.xxhash64("doc_id")
    last = docs.select(key.alias("key")).orderBy("key").limit(sample).agg(F.max("key")).first()[0]
    if last is None:
        return None

    def sparse(batch: pa.RecordBatch) -> dict:
        grams, first = text_grams(batch.column("text").to_pylist())
        counts = [np.unique(grams[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)]
        return {"lang": batch.column("lang"), "gram": [g.astype(np.int32) for g, _ in counts], "share": [(n / n.sum()).astype(np.float32) for _, n in counts], "key": batch.column("key")}

    chosen = docs.where(key <= last).withColumn("key", key)
    rows = map_texts(chosen, ["text", "lang", "key"], sparse, "lang string, gram array<int>, share array<float>, key long").orderBy("key", "lang").limit(sample).toPandas()
    names = sorted(set(rows["lang"]))
    label = rows["lang"].map({n: i for i, n in enumerate(names)}).to_numpy()
    # scaled so that a usual text's features have a length of about one
    values = [np.asarray(s, float) * rarity[g] for g, s in zip(rows["gram"], rows["share"], strict=True)]
    scale = 1 / max(np.median([np.sqrt((v**2).sum()) for v in values]), 1e-9)
    data = [(np.asarray(g), v * scale) for g, v in zip(rows["gram"], values, strict=True)]
    held = np.arange(len(data)) % 5 == 4
    weights = follow_leader([d for d, h in zip(data, held, strict=True) if not h], label[~held], len(names))
    bias = weights[-1]
    margins = np.array([v @ weights[g] + bias for (g, v), h in zip(data, held, strict=True) if h]).reshape(-1, len(names))
    heat = 1.0
    if len(margins):
        right = np.arange(len(margins)), label[held]
        heat = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(softmax(margins / t)[right] + 1e-12).mean())
    return LanguageModel(names, (weights[:-1] * (rarity * scale / heat)[:, None]).astype(np.float32), bias / heat)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predicted language and score of each text, from the text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        names, scores = shared.value.predict(texts) if shared.value else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
        return {"doc_id": batch.column("doc_id"), "lang_pred": names, "score": scores}

    return map_texts(docs, ["doc_id", "text"], work, "doc_id long, lang_pred string, score double")


def languages_report(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three of four folds; the fourth is held out."""
    docs = documents(spark, tables)
    held_out = F.coalesce(crc32_of("doc_id") % 4 == 2, F.lit(False))
    found = identify(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
