"""Secret scanning with a trigram inverted index.

Every rule is a regular expression.  From its syntax tree come the trigrams a
match must hold, as a Boolean query: all of the clauses, and in a clause all
trigrams of at least one literal.  Each batch of documents is indexed once (a
posting set per needed trigram); intersecting postings leaves the few
documents in which the expression itself is then run.  A rule without
mandatory trigrams runs over every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as op
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.words import chunks

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_MOST_LITERALS = 64


class Rule(NamedTuple):
    """A kind of secret: its pattern (ASCII rules for case and classes), whether letter
    case is ignored, and the least length of ``group`` for a match to count."""

    kind: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    least: int = 0


#: The kinds every scan looks for, in the order in which equal starts are listed.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Further well-known credential formats.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("git_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]+:[^\s/:@]{3,}@"),
)
DEFAULT_RULES = BASE_RULES + TOKEN_RULES

Clause = list[frozenset[bytes]]


def trigram_query(pattern: str) -> list[Clause]:
    """The clauses a matching text satisfies, over lower-cased trigrams; none if there is no
    mandatory trigram."""
    literals, clauses = _walk(syntax.parse(pattern, re.ASCII))
    return clauses + _clause(literals)


def _clause(literals: set[str]) -> list[Clause]:
    """The clause that says one of the literals is there, if each has a trigram."""
    texts = [s.lower().encode() for s in literals]
    if any(len(t) < 3 for t in texts):
        return []
    return [[frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts]]


def _walk(nodes) -> tuple[set[str], list[Clause]]:
    """The strings that may end what the nodes match, and the clauses gathered before them."""
    run, clauses = {""}, []
    for kind, value in nodes:
        options, cut = None, False  # what stands here; whether unknown text follows it
        if kind is op.LITERAL:
            options = {chr(value)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= 8:
            options = {chr(v) for _, v in value}
        elif kind is op.AT:
            options = {""}
        elif kind is op.SUBPATTERN:
            options, inner = _walk(value[-1])
            if inner:  # text before the group's last strings is unknown
                clauses += inner + _clause(run)
                run = {""}
        elif kind is op.BRANCH:
            ways = [_walk(way) for way in value[1]]
            if not any(inner for _, inner in ways):
                options = set().union(*(strings for strings, _ in ways))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            low, high, item = value
            strings, inner = _walk(item)
            if not inner and high == 1:
                options = strings | ({""} if low == 0 else set())
            elif not inner and low:
                options, cut = strings, True
        if options is not None and len(run) * len(options) <= _MOST_LITERALS:
            run = {a + b for a in run for b in options}
            if not cut:
                continue
        clauses += _clause(run)
        run = {""}
    return run, clauses


class SecretScanner:
    """Finds the spans of every rule in columns of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.patterns = [re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.ignore_case else 0)) for r in rules]
        self.queries = [trigram_query(r.pattern) for r in rules]
        self.trigrams = sorted({t for q in self.queries for clause in q for way in clause for t in way})
        codes = [int.from_bytes(t, "big") for t in self.trigrams]
        self.slots = np.zeros(1 << 24, np.uint16)
        self.slots[codes] = np.arange(1, len(codes) + 1)

    def postings(self, texts: pa.Array) -> dict[bytes, np.ndarray]:
        """For each needed trigram, which texts hold it (one that ends in the next text may count)."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        found = np.zeros((len(self.trigrams) + 1, len(texts)), bool)
        for first in range(int(offsets[0]), int(offsets[-1]), 1 << 20):
            part = data[first:min(first + (1 << 20) + 2, int(offsets[-1]))]
            part = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.uint32)
            slots = self.slots[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
            at = np.flatnonzero(slots)
            found[slots[at], np.searchsorted(offsets, at + first, "right") - 1] = True
        return dict(zip(self.trigrams, found[1:], strict=True))

    def candidates(self, query: list[Clause], postings: dict[bytes, np.ndarray], n: int) -> np.ndarray:
        """The texts that satisfy all clauses of a query."""
        held = np.ones(n, bool)
        for clause in query:
            held &= np.logical_or.reduce([np.logical_and.reduce([postings[t] for t in way]) for way in clause])
        return np.flatnonzero(held)

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Per text the (kind, start, end) spans in code points, by start and then rule."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        postings = self.postings(texts)
        values = texts.to_pylist()
        for k, (rule, pattern, query) in enumerate(zip(self.rules, self.patterns, self.queries, strict=True)):
            for i in self.candidates(query, postings, len(texts)):
                for m in pattern.finditer(values[i] or ""):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[i].append((m.start(), k, m.end()))
        return [[(self.rules[k].kind, a, b) for a, k, b in sorted(spans)] for spans in found]


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Find secrets in every document: ``doc_id`` and ``spans`` (kind, start, end in code points).

    Matches of one rule are leftmost and do not overlap; those of different
    rules may.  A null or clean text has an empty list.  Other columns are
    ignored, and every input row gives one row.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rules)
        for batch in chunks(batches, "text"):
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in scanner.spans(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, _SPANS)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, spans {SPANS_TYPE}")


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mark``.

    Overlapping spans become one mark.  Null texts stay null.
    """
    at = docs.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rules)
        for batch in chunks(batches, "text"):
            texts = batch["text"].to_pylist()
            for i, spans in enumerate(scanner.spans(batch["text"])):
                parts, done = [], 0
                for _, start, end in spans:
                    if start >= done:
                        parts += [texts[i][done:start], mark]
                    done = max(done, end)
                if parts:
                    texts[i] = "".join([*parts, texts[i][done:]])
            yield batch.set_column(at, "text", pa.array(texts, batch["text"].type))

    return docs.mapInArrow(redact, docs.schema)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each base kind, a digest of their spans, and all
    spans as ``kind:start:end``, comma-joined."""
    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = [rule.kind for rule in BASE_RULES]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return scan_secrets(docs).select("doc_id", *map(count, kinds), F.sha2(joined(base), 256).alias("base_sha256"),
                                     joined(F.col("spans")).alias("spans"))
