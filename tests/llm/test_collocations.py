"""Phrase mining against a plain count of all phrases."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from levelshift.llm import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, longest=4, least=30, best=2000):
    n, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(zip(*(words[i:] for i in range(size)), strict=False))
    out = []
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + size] for p, a in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1) if 100 * a >= 80 * of[p[i : i + size]]}
        ranked = []
        for p in frequent.keys() - inside:
            score, cut = min((2_000_000 * of[p] // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -of[p], " ".join(p).encode(), of[p[:cut]], of[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def mined(docs, **settings):
    return sorted(map(tuple, collocations.collocations(docs, **settings).collect()))


ODD = [
    ("New York, new york. NEW YORK!", "en"), ("new york city hall", "en"), ("a a a a a", None), ("a a a", "und"), (None, "en"), ("", None),
    ("one\ttwo three four\nfour five", "en"), ("one two  three four five", "en"), (" é x É x one two", "fr"), ("É x é x one two" * 3, "fr"), ("x" * 70_000 + " y", "en"),
]


@pytest.mark.parametrize("least, best", [(1, 2000), (2, 2000), (2, 3)])
def test_small_texts(spark, least, best):
    rows = ODD + ODD[:3]
    docs = spark.createDataFrame([(t, l, i, "x", t) for i, (t, l) in enumerate(rows)], "text string, lang string, id int, slice string, word string")
    assert mined(docs, least=least, best=best) == plain(rows, least=least, best=best)


def test_phrases_across_slices(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLICE", 40)
    docs = spark.createDataFrame(ODD * 3, "text string, lang string").repartition(3)
    assert mined(docs, least=3) == plain(ODD * 3, least=3)


def test_no_texts(spark):
    assert mined(spark.createDataFrame([], "text string, lang string")) == []


def test_counts_past_64_bits_when_scaled(spark):
    row = spark.createDataFrame([(9 * 10**13, [10**14], [10**14])], "a long, heads array<long>, tails array<long>")
    assert row.select(collocations._weakest_cut(2).alias("cut")).first().cut.score == 900_000


def test_report_over_documents(spark, sf0001):
    table = pq.read_table(f"{sf0001}/documents.parquet")
    expected = plain(zip(table["text"].to_pylist(), table["lang"].to_pylist(), strict=True))
    assert sorted(map(tuple, collocations.collocations_report(spark, sf0001).collect())) == expected
