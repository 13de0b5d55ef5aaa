"""Finding credentials in text by fixed patterns and by learned formats.

Three patterns find the plain cases: assignments to a telling name, access key
ids and long hexadecimal strings.  Their values are labelled examples from
which each kind's format is inferred: the examples form a prefix tree whose
states are merged where their statistics agree, which gives a probabilistic
automaton.  Every other long token is then a candidate.  It is kept when an
automaton gives it a likelihood that the kind's own examples have, unless it is
far likelier among the candidates as a whole, which have an automaton too: these
are mostly ordinary long words, addresses and names.

Only the shapes of values, never the values, are written to the work folder or
reach the driver.  At most ``EXAMPLES`` of each kind are used, picked by a hash.

Rules: null text counts as empty.  Spans count code points, end exclusive.
Every row is scanned by itself, so repeated rows get equal results; other
columns are ignored by the scan and kept by the masking.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.llm.common import landed, read_documents

KINDS = ("assign", "access", "hex", "format")
#: Names that an assignment gives away, and the patterns of the three plain kinds.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
SHORTEST = {"assign": 6, "access": 20, "hex": 24, "format": 16}
EXAMPLES = 3000
CLASSES = 12  # of characters in shapes, the end of the value included
LONGEST = 512  # characters of a value that formats are learned from and compared with
#: Least ratio of the likelihoods as a secret and as a candidate.  Where many
#: candidates are secrets it is near 1 for these, and always tiny for ordinary tokens.
LEAST_RATIO = 0.01

TOKEN_BYTES = np.zeros(256, dtype=bool)
TOKEN_BYTES[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")] = True

Span = tuple[str, int, int, str]  # kind, start, end, shape of the value


def shape(value: str) -> str:
    """``value`` as classes of characters: x throughout if it is hexadecimal, else A, a, 0 and signs."""
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value):
        return "x" * len(value)
    return re.sub(r"[A-Z]", "A", re.sub(r"[a-z]", "a", re.sub(r"[0-9]", "0", value)))


def _long_tokens(text: str) -> Iterator[tuple[int, str]]:
    """Start and text of each run of token characters that is long enough for a secret."""
    raw = text.encode("utf-8", "replace")
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = TOKEN_BYTES[np.frombuffer(raw, dtype=np.uint8)]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    at = passed = 0
    for k in np.flatnonzero(ends - starts >= SHORTEST["format"]).tolist():
        start, end = int(starts[k]), int(ends[k])
        passed += len(raw[at:start].decode())  # code points before the token
        yield passed, raw[start:end].decode()
        passed, at = passed + end - start, end


def find_spans(text: str) -> list[Span]:
    """The spans of the three patterns in ``text``, and its other long tokens as kind ``format``."""
    spans: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [("assign", *m.span(), shape(m[2])) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST["assign"]]
    taken = [(s[1], s[2]) for s in spans]
    for start, token in _long_tokens(text):
        found = [(kind, start + m.start(), start + m.end(), shape(m[0]))
                 for kind, pattern in (("access", ACCESS), ("hex", HEX))
                 for m in pattern.finditer(token) if len(m[0]) >= SHORTEST[kind]]
        spans += found
        if not found and not any(a < start + len(token) and start < b for a, b in taken):
            spans.append(("format", start, start + len(token), shape(token)))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


class FormatAutomaton:
    """A probabilistic automaton inferred from example shapes by state merging.

    A state holds how many examples pass it, how many end there and how many
    take each symbol.  States are taken up in breadth-first order; each is
    merged into the first earlier state whose frequencies, and those of all
    states that follow, differ by no more than chance allows (Hoeffding's
    bound at ``alpha``), or becomes a state of its own.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.passed, self.ended, self.next = [0], [0], [{}]
        for example in examples:
            state = 0
            self.passed[0] += 1
            for symbol in example:
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.passed.append(0)
                    self.ended.append(0)
                    self.next.append({})
                state = self.next[state][symbol]
                self.passed[state] += 1
            self.ended[state] += 1
        self.taken = {(s, c): self.passed[t] for s, after in enumerate(self.next) for c, t in after.items()}
        self._merge()
        scores = sorted(self.likelihood(example) for example in examples)
        #: Between these lie all but a hundredth of the examples on either side.
        self.least = scores[len(scores) // 100] if scores else math.inf
        self.most = scores[-1 - len(scores) // 100] if scores else -math.inf

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _alike(self, one: int, other: int) -> bool:
        pending, seen = [(one, other)], set()
        while pending:
            pair = a, b = pending.pop()
            if pair in seen or a == b:
                continue
            seen.add(pair)
            n, m = self.passed[a], self.passed[b]
            if self._differ(self.ended[a], n, self.ended[b], m):
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                if self._differ(self.taken.get((a, symbol), 0), n, self.taken.get((b, symbol), 0), m):
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pending.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of the tree below ``state`` to ``into`` and what follows it."""
        pending = [(into, state)]
        while pending:
            a, b = pending.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            for symbol, target in self.next[b].items():
                self.taken[a, symbol] = self.taken.get((a, symbol), 0) + self.taken[b, symbol]
                if symbol in self.next[a]:
                    pending.append((self.next[a][symbol], target))
                else:
                    self.next[a][symbol] = target

    def _merge(self) -> None:
        kept, known = [0], {0}
        while True:
            edge = next(((s, c, t) for s in kept for c, t in sorted(self.next[s].items()) if t not in known), None)
            if edge is None:
                return
            source, symbol, state = edge
            match = next((k for k in kept if self._alike(k, state)), None)
            if match is None:
                kept.append(state)
                known.add(state)
            else:
                self.next[source][symbol] = match
                self._fold(match, state)

    def likelihood(self, example: str) -> float:
        """Log likelihood of ``example`` per symbol; minus infinity if it has no path."""
        state, total = 0, 0.0
        for symbol in example:
            if symbol not in self.next[state]:
                return -math.inf
            total += math.log(self.taken[state, symbol] / self.passed[state])
            state = self.next[state][symbol]
        if not self.ended[state]:
            return -math.inf
        return (total + math.log(self.ended[state] / self.passed[state])) / (len(example) + 1)

    def accepts(self, example: str) -> bool:
        return self.least - 1e-9 <= self.likelihood(example) <= self.most + 1e-9


def is_secret(value: str, formats: list[FormatAutomaton], candidates: FormatAutomaton) -> bool:
    """Whether a shape fits one of ``formats`` and is not far likelier as one of the ``candidates``."""
    fitting = [f.likelihood(value) for f in formats if f.accepts(value)]
    # A candidate unlike all examples may still be any row of characters.
    plain = max(candidates.likelihood(value), -math.log(CLASSES))
    return bool(fitting) and (max(fitting) - plain) * (len(value) + 1) >= math.log(LEAST_RATIO)


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every text, candidates of kind ``format`` included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "shape"), s)) for s in find_spans(text.as_py() or "")]
                     for text in batch["text"]]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("shape", pa.string())])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(kind))], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind:string,start:long,end:long,shape:string>>")


def _automaton(scanned: DataFrame, kind: str, examples: int) -> FormatAutomaton:
    """The format of at most ``examples`` shapes of one kind.

    Shapes too short or too long for a candidate are left out before the choice, so they take no place in it.
    """
    rows = scanned.select("doc_id", F.explode("spans").alias("span")).where(
        (F.col("span.kind") == kind) & F.char_length("span.shape").between(SHORTEST["format"], LONGEST)).orderBy(
        F.xxhash64("doc_id", "span.start"), "doc_id", "span.start").limit(examples).select("span.shape").collect()
    return FormatAutomaton([row["shape"] for row in rows])


def learn_formats(scanned: DataFrame, examples: int = EXAMPLES) -> list[FormatAutomaton]:
    """One automaton for each kind that the patterns found, from at most ``examples`` shapes of that kind."""
    formats = (_automaton(scanned, kind, examples) for kind in KINDS if kind != "format")
    return [f for f in formats if f.passed[0]]


def learn_candidates(scanned: DataFrame, examples: int = EXAMPLES) -> FormatAutomaton:
    """An automaton of the candidates, from at most ``examples`` of them."""
    return _automaton(scanned, "format", examples)


def keep_likely(scanned: DataFrame, formats: list[FormatAutomaton], candidates: FormatAutomaton) -> DataFrame:
    """``scanned`` without the candidates that are not likely to be secrets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        verdicts: dict[str, bool] = {}
        for batch in batches:
            kept = []
            for spans in batch["spans"].to_pylist():
                for value in {s["shape"] for s in spans if s["kind"] == "format"}:
                    if value not in verdicts:
                        verdicts[value] = is_secret(value, formats, candidates)
                kept.append([s for s in spans if s["kind"] != "format" or verdicts[s["shape"]]])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, batch["spans"].type)], names=["doc_id", "spans"])

    return scanned.mapInArrow(run, scanned.schema)


def mask_secrets(docs: DataFrame, mask: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all columns and rows stay.

    A column ``n_chars`` is brought in line with the new text.
    """
    scanned = landed(scan(docs), "secret-scan")
    formats, candidates = learn_formats(scanned), learn_candidates(scanned)

    def cover(text: str | None) -> str | None:
        if not text:
            return text
        out, at = [], 0
        for kind, start, end, value in find_spans(text):
            if end > at and (kind != "format" or is_secret(value, formats, candidates)):
                out += [text[at:start], mask] if start >= at else []
                at = end
        return "".join(out) + text[at:]

    @F.pandas_udf("string")
    def covered(texts: pd.Series) -> pd.Series:
        return texts.map(cover, na_action="ignore")

    masked = docs.withColumn("text", covered("text"))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else masked


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts by pattern and all spans as text."""
    scanned = landed(scan(read_documents(spark, tables_dir)), "secret-scan")

    def text_of(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return keep_likely(scanned, learn_formats(scanned), learn_candidates(scanned)).select(
        "doc_id", *map(count_of, KINDS[:3]),
        F.sha2(text_of(F.filter("spans", lambda s: s["kind"] != "format")).cast("binary"), 256).alias("base_sha256"),
        text_of(F.col("spans")).alias("spans"), count_of("format"))
