"""Search for credentials in whole texts.

Each rule's pattern says which trigrams a match must hold.  Every block of
texts gets an inverted index of those trigrams; a rule's pattern then runs only
over the texts that its postings leave.  Rules without such trigrams, like long
hexadecimal strings, run over every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift.llm.batches import documents, map_texts
from levelshift.llm.trigrams import Query, TrigramIndex, trigram_query
from levelshift.llm.words import text_bytes


@dataclass
class Rule:
    """A kind of secret.  A match counts if its ``group`` has ``least`` characters; others are passed over."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    query: Query = field(init=False)

    def __post_init__(self):
        self.query = trigram_query(self.pattern)
        self.search = re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.search.finditer(text) if len(m[self.group]) >= self.least]


#: The kinds that every result counts; they come first, in this order.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
_LINE_END = r"(?:\r?\n|(?:\\r)?\\n)"
_KEY_ATTRIBUTES = rf"(?:{_LINE_END}[A-Za-z0-9-]+:[^\n\\]*)+(?:{_LINE_END})?"
#: A whole line of base64, in quotes or a comment perhaps, or a long run of it anywhere.
_KEY_LINE = rf"""{_LINE_END}[^\S\n]*+[>#*"']*+[^\S\n]*+[A-Za-z0-9+/]+=*[^\S\n]*+["',;+]*+[^\S\n]*+(?={_LINE_END}|\Z)|(?:\\[nr]|[^A-Za-z0-9/\\-])*[A-Za-z0-9+/]{{16,}}=*"""
#: A key reaches to its END line, unless another key or a sentence comes first; without one, as far as its lines do.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:(?!-----BEGIN |(?:[A-Za-z]{1,15}[,.]?\x20){5})[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_KEY_ATTRIBUTES})?(?:{_KEY_LINE})*(?:(?<=[A-Za-z0-9+/]{{16}})\x20[A-Za-z0-9+/]+=*)?)"
)
#: Published formats of access tokens and keys.
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES


def find_spans(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, int]]]:
    """For each text its (start, number of the rule, end), in order; offsets count code points."""
    wanted = {name for rule in rules for group in rule.query for names in group for name in names}
    index = TrigramIndex(wanted, *text_bytes(texts))
    strings = texts.fill_null("").to_pylist()
    found: list[list[tuple[int, int, int]]] = [[] for _ in strings]
    for number, rule in enumerate(rules):
        for i in index.candidates(rule.query).tolist():
            found[i] += [(start, number, end) for start, end in rule.spans(strings[i])]
    return [sorted(spans) for spans in found]


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of each text: doc_id and spans, an array of (kind, start, end) by start.

    A null or empty text has none.  Rows are handled one by one, so repeated
    rows give repeated results.
    """

    def work(batch):
        found = find_spans(batch.column("text"), rules)
        return {"doc_id": batch.column("doc_id"), "spans": [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in spans] for spans in found]}

    return map_texts(docs, ["doc_id", "text"], work, "doc_id long, spans array<struct<kind string, start long, end long>>")


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all other columns and rows stay."""

    @F.pandas_udf("string")
    def clean(texts):
        out = []
        for text, spans in zip(texts, find_spans(pa.array(texts, pa.string(), from_pandas=True), rules), strict=True):
            kept, at = [], 0
            for start, _, end in spans:
                if end > at:
                    kept += [text[at:start], mark] if start >= at else []
                    at = end
            out.append("".join([*kept, text[at:]]) if spans else text)
        return texts.__class__(out, dtype=object)

    return docs.withColumn("text", clean("text"))


def kind_is(*kinds: str) -> Callable[[F.Column], F.Column]:
    """Whether a span is of one of the kinds."""
    return lambda span: span["kind"].isin(*kinds)


def join_spans(column: str, kinds: tuple[str, ...] = ()) -> F.Column:
    """Spans as kind:start:end, joined by commas; only those of ``kinds`` if any are named."""
    spans = F.filter(column, kind_is(*kinds)) if kinds else F.col(column)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_report(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = secret_spans(documents(spark, tables))
    base = tuple(rule.kind for rule in BASE_RULES)
    counts = [F.size(F.filter("spans", kind_is(kind))).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(join_spans("spans", base), 256).alias("base_sha256"), join_spans("spans").alias("spans"))
