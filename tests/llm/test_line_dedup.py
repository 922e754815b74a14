"""Removal of shared lines against a plain count of lines, and the hash that numbers them."""

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from levelshift.llm import line_dedup

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, shortest=40, least=5):
    rows = [(-(2**63) if i is None else i, text or "") for i, text in rows]
    holders = defaultdict(set)

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    for row, (doc, text) in enumerate(rows):
        for line in text.split("\n"):
            if len(key(line)) >= shortest:
                holders[key(line)].add((doc, row))
    last = {k: max(doc for doc, _ in held) for k, held in holders.items() if len(held) >= least}
    out = []
    for doc, text in rows:
        lines = text.split("\n")
        kept = [line for line in lines if last.get(key(line), doc) == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def cleaned(docs, **settings):
    return sorted((-(2**63) if r.doc_id is None else r.doc_id, r.text, r.n_lines, r.n_dropped) for r in line_dedup.remove_repeated_lines(docs, **settings).collect())


MENU, NOTE = "Home | About us | Contact", "é" * 12
ODD = [
    (1, f"{MENU}\nfirst"), (2, f"  {MENU.upper()}\t\r\nsecond\n{MENU}"), (3, f"third\n{MENU}"), (9, f"{MENU}\n{MENU}\nlast"), (9, f"{MENU}\nlast of the same name"),
    (None, f"{MENU}\n"), (4, None), (5, ""), (6, "\n\n"), (7, "   \n \x0b"), (8, f"{NOTE}\n{NOTE}"), (10, NOTE), (11, f"x\n{NOTE} "), (12, "z" * 70_000 + f"\n{MENU}"), (12, "z" * 70_000),
]


@pytest.mark.parametrize("shortest, least", [(12, 2), (13, 2), (1, 1), (20, 5), (40, 5)])
def test_small_texts(spark, shortest, least):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in ODD], "doc_id long, text string, slice int, code string")
    assert cleaned(docs, shortest=shortest, least=least) == plain(ODD, shortest, least)


def test_lines_of_many_slices(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD", 3)
    docs = spark.createDataFrame(ODD * 4, "doc_id long, text string").repartition(7)
    assert cleaned(docs, shortest=12, least=4) == plain(ODD * 4, 12, 4)


def test_no_texts(spark):
    assert cleaned(spark.createDataFrame([], "doc_id long, text string")) == []


@pytest.mark.parametrize("many", [0, 1, 2, 63, 5000])
def test_perfect_hash_numbers_each_code(many):
    codes = np.unique(np.random.default_rng(many).integers(0, 2**64, many, np.uint64))
    made = line_dedup.PerfectHash.of(codes)
    assert sorted(made.numbers(codes)) == list(range(len(codes)))
    assert (made.numbers(~codes) < len(codes)).all()


def test_report_over_documents(spark, sf001):
    table = pq.read_table(f"{sf001}/documents.parquet")
    expected = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, d in plain(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True))]
    assert sorted(map(tuple, line_dedup.repeated_lines_report(spark, sf001).collect())) == expected
    assert sum(d for _, _, d, _ in expected) > 0
