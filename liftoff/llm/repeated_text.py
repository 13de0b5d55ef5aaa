"""Removing text that occurs more than once in the corpus, to the byte.

A byte goes when some string of ``length`` bytes that covers it also starts
anywhere else, in another document or the same one.  This is what a suffix
array over the corpus shows: such a string is a prefix that two suffixes share.

Sorting every suffix would need many times the corpus.  So each window of
``length`` bytes is tied to its anchor, the place of the smallest hash in it,
which equal windows have in common.  Only where the text around an anchor
repeats are suffixes compared.  These are sorted within their task, front-coded
(the length of the prefix shared with the one before, and the rest), exchanged
so that suffixes with one beginning meet, and merged by a loser tree that keeps
the known common prefixes and compares only what lies beyond them.  A passage too
short to repeat by itself can stand in any number of documents, so where many
suffixes share one part, their windows are hashed and counted one by one instead.

Rules: texts are taken as UTF-8; null counts as empty.  Strings never cross
documents.  Rows that repeat a document repeat its text, so all of it goes.  A
document without an id takes no part and stays whole; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from liftoff.llm.common import landed, read_documents
from liftoff.llm.hashing import mix, prefix_hashes, span_hashes

LENGTH = 400
GRAM = 64  # bytes hashed to choose an anchor
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
STEP = 128  # windows tied to one anchor are told apart by their distance to it, in such steps
MERGED = 1000  # ranges with one shared part that a task merges; the windows of larger groups are counted


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, in time linear in the input."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def anchored_ranges(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Ranges of window starts with a common anchor and distance step.

    Returns the first and last start of each range, the latest start that its
    step can hold, a hash of the bytes that all windows of this anchor and step
    share, and a hash of all bytes they reach.
    """
    if len(data) < length:
        return tuple(np.zeros(0, dtype=kind) for kind in (*[np.int64] * 3, *[np.uint64] * 2))
    prefix = prefix_hashes(data)
    grams = np.arange(len(data) - GRAM + 1)
    ranked = (span_hashes(prefix, grams, grams + GRAM) >> np.uint64(32) << np.uint64(32)) | grams.astype(np.uint64)
    anchors = (sliding_minimum(ranked, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    steps = (anchors - np.arange(len(anchors))) // STEP
    first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (steps[1:] != steps[:-1])])
    last = np.r_[first[1:], len(anchors)] - 1
    nearest = anchors[first] - steps[first] * STEP
    shared = span_hashes(prefix, nearest, nearest - STEP + 1 + length)
    reached = span_hashes(prefix, first, last + length)
    return first, last, nearest, shared ^ steps[first].astype(np.uint64), reached


def _ranges(docs: DataFrame, length: int) -> DataFrame:
    """The anchored ranges of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            found = [anchored_ranges(_bytes(text), length) for text in batch["text"]]
            first, last, nearest, shared, reached = (np.concatenate(column) for column in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), [len(f[0]) for f in found]))),
                 *(pa.array(column.astype(np.int32)) for column in (first, last, nearest)),
                 *(pa.array(column.view(np.int64)) for column in (shared, reached))],
                names=["doc_id", "first", "last", "nearest", "shared", "reached"])

    return docs.mapInArrow(run, "doc_id long, first int, last int, nearest int, shared long, reached long")


def window_hashes(data: bytes, length: int) -> np.ndarray:
    """A hash of every ``length`` neighbouring bytes."""
    starts = np.arange(len(data) - length + 1)
    return span_hashes(prefix_hashes(np.frombuffer(data, np.uint8)), starts, starts + length).view(np.int64)


def _bytes(text: pa.StringScalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), dtype=np.uint8)


def common_prefix(one: bytes, other: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree up to ``known``."""
    end = min(len(one), len(other))
    while known < end:
        middle = (known + end + 1) // 2
        if one[known:middle] == other[known:middle]:
            known = middle
        else:
            end = middle - 1
    return known


class LoserTree:
    """Merges sorted runs of (common prefix with the one before, string, rest).

    Each run's next string carries the prefix it is known to share with the last
    string given out.  Of two strings the one that shares more comes first, so
    bytes are compared only where both share equally much, and only behind that.
    """

    def __init__(self, runs: list[list[tuple[int, bytes, tuple]]]):
        self.runs = [iter(run) for run in runs]
        self.size = 1 << max(0, len(runs) - 1).bit_length()
        self.heads = [next(run, None) for run in self.runs] + [None] * (self.size - len(runs))
        self.known = [0] * self.size
        self.losers = [0] * self.size
        self.winner = self._build(1)

    def _build(self, node: int) -> int:
        if node >= self.size:
            return node - self.size
        return self._play(node, self._build(2 * node), self._build(2 * node + 1))

    def _play(self, node: int, one: int, other: int) -> int:
        """Keep the later of two runs' strings at ``node`` and return the run of the earlier."""
        if self.heads[one] is None or self.heads[other] is None:
            first = other if self.heads[one] is None else one
        elif self.known[one] != self.known[other]:
            first = one if self.known[one] > self.known[other] else other
        else:
            x, y = self.heads[one][1], self.heads[other][1]
            shared = common_prefix(x, y, self.known[one])
            first = one if x[shared:shared + 1] <= y[shared:shared + 1] else other
            self.known[one + other - first] = shared
        self.losers[node] = one + other - first
        return first

    def __iter__(self) -> Iterator[tuple[int, bytes, tuple]]:
        while self.heads[self.winner] is not None:
            run = self.winner
            _, string, rest = self.heads[run]
            yield self.known[run], string, rest
            self.heads[run] = next(self.runs[run], None)
            self.known[run] = self.heads[run][0] if self.heads[run] else 0
            node = (run + self.size) // 2
            while node:
                run = self._play(node, run, self.losers[node])
                node //= 2
            self.winner = run


def _sorted_runs(docs: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """The text around each chosen range as front-coded, sorted runs, one run per task and shared part.

    A range of a large group gives the hashes of its ``windows`` instead.
    """
    by_doc = landed(chosen.groupBy("doc_id").agg(
        F.collect_list(F.struct("shared", "first", "last", "nearest", "copies", "large")).alias("ranges")), "compared-ranges")
    # A row holds all ranges of its document, so no number of rows is sure to be small enough to broadcast.
    texts = docs.join(by_doc.hint("merge"), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            suffixes, counted = [], []
            for doc_id, text, ranges in zip(batch["doc_id"].to_pylist(), batch["text"], batch["ranges"].to_pylist()):
                data = _bytes(text).tobytes()
                suffixes += [(r["shared"], data[r["nearest"]:r["last"] + length], data[r["first"]:r["nearest"]],
                              doc_id, r["first"], r["last"], r["copies"]) for r in ranges if not r["large"]]
                counted += [(r["shared"], number, 0, 0, None, None, doc_id, r["first"], r["last"], r["copies"],
                             window_hashes(data[r["first"]:r["last"] + length], length)) for r in ranges if r["large"]]
            suffixes.sort()
            rows, before = [], (None, b"")
            for place, (shared, suffix, *rest) in enumerate(suffixes):
                known = common_prefix(before[1], suffix, 0) if before[0] == shared else 0
                rows.append((shared, number, place, known, suffix[known:], *rest, None))
                before = shared, suffix
            rows += counted
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), RUNS)] if rows else [[]] * len(RUNS), schema=RUNS)

    return texts.select("doc_id", "text", "ranges").mapInArrow(
        run, from_arrow_schema(RUNS)).withColumn("task", F.spark_partition_id())


RUNS = pa.schema([("shared", pa.int64()), ("batch", pa.int32()), ("place", pa.int32()), ("known", pa.int32()),
                  ("tail", pa.binary()), ("left", pa.binary()), ("doc_id", pa.int64()), ("first", pa.int32()),
                  ("last", pa.int32()), ("copies", pa.int64()), ("windows", pa.list_(pa.int64()))])


def repeated_windows(merged: list[tuple[int, bytes, tuple]], length: int) -> np.ndarray:
    """Which windows of each merged suffix occur in another one; column j starts j bytes before it.

    Suffixes that share ``length - j`` bytes are neighbours in the order; of
    these, equal windows have equal bytes in front too.
    """
    known = np.array([m[0] for m in merged])
    lefts = [m[2][0] for m in merged]
    reach = np.array([len(left) for left in lefts])  # the earliest window starts so far in front
    nearest = length - np.array([len(m[1]) for m in merged])  # and the latest one so far
    before = np.zeros((len(merged), STEP), dtype=np.uint64)
    for row, left in zip(before, lefts):
        row[1:len(left) + 1] = np.frombuffer(left[::-1], np.uint8)[:STEP - 1]
    out = np.zeros((len(merged), STEP), dtype=bool)
    front = np.zeros(len(merged), dtype=np.uint64)
    for j in range(STEP):
        if j:
            front = mix(front + before[:, j] + np.uint64(1))
        there = np.flatnonzero((nearest <= j) & (j <= reach))
        if len(there) > 1:
            block = np.cumsum(known < length - j).astype(np.uint64)
            _, at, counts = np.unique(mix(front + _FACTOR * mix(block))[there], return_inverse=True, return_counts=True)
            out[there, j] = counts[at] > 1
    return out


def _merge(runs: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and the window starts, ``first`` to ``last``, that the merged runs show to repeat."""
    names = ["shared", "task", "batch", "known", "tail", "left", "doc_id", "first", "last", "copies"]

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list[tuple]]]:
        shared, source, suffix, runs = None, None, b"", []
        for batch in batches:
            for key, task, number, known, tail, *rest in zip(*(batch[name].to_pylist() for name in names)):
                if key != shared:
                    if runs:
                        yield runs
                    shared, source, runs = key, None, []
                if source != (task, number):
                    source, suffix = (task, number), b""
                    runs.append([])
                suffix = suffix[:known] + tail
                runs[-1].append((known, suffix, tuple(rest)))
        if runs:
            yield runs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, merged = [], []

        def judge() -> None:
            for (_, _, (left, doc_id, first, last, copies)), row in zip(merged, repeated_windows(merged, length)):
                if copies == 1:  # the windows of copies are known to repeat
                    starts = row[:len(left) + 1][::-1][:last - first + 1]
                    edges = np.flatnonzero(np.diff(np.r_[False, starts, False].astype(np.int8)))
                    found.extend((doc_id, first + int(a), first + int(b) - 1) for a, b in edges.reshape(-1, 2))
            merged.clear()

        for runs in groups(batches):
            # The first suffix of a group shares nothing with the one before, so groups can be judged together.
            merged += LoserTree(runs)
            if len(merged) > 5000:
                judge()
        if merged:
            judge()
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], names=["doc_id", "first", "last"])

    return runs.repartition("shared").sortWithinPartitions("shared", "task", "batch", "place").select(
        names).mapInArrow(run, "doc_id long, first long, last long")


def _counted(ranges: DataFrame) -> DataFrame:
    """``doc_id`` and the window starts, ``first`` to ``last``, whose hash occurs more than once in ``windows``."""
    windows = ranges.select("doc_id", "first", F.posexplode("windows").alias("place", "window")).select(
        "doc_id", (F.col("first") + F.col("place")).alias("start"), "window")
    repeated = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    # Neighbouring starts, which have one difference to their rank, become one range.
    ranked = landed(windows.join(repeated.hint("merge"), "window").select("doc_id", "start"), "repeated-windows").withColumn(
        "run", F.col("start") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy("start")))
    return ranked.groupBy("doc_id", "run").agg(F.min("start").alias("first"), F.max("start").alias("last")).drop("run")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and the byte ``spans`` (start, end) that repeated strings of ``length`` bytes cover."""
    ranges = landed(_ranges(docs.where("doc_id IS NOT NULL"), length), "anchored-ranges")
    shared = landed(ranges.groupBy("shared").agg(
        F.count(F.lit(1)).alias("n"), (F.min("reached") != F.max("reached")).alias("differ")
    ).where("n > 1").select("shared", "differ", (F.col("n") > MERGED).alias("large")), "shared-parts")
    near = landed(ranges.join(shared.hint("merge"), "shared"), "repeated-parts")
    # Ranges that reach the same bytes are copies; one of them stands for all when suffixes are compared.
    reaches = landed(near.where("differ").groupBy("shared", "reached", "large").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "first", "last", "nearest")).alias("one")), "reaches")
    # All other ranges are copied.  Ranges are told apart by place, as many can reach the same bytes.
    alone = reaches.where("copies = 1").select("one.doc_id", "one.first")
    copied = near.join(alone.hint("merge"), ["doc_id", "first"], "left_anti").select("doc_id", "first", "last")
    runs = landed(_sorted_runs(docs, reaches.select("shared", "copies", "large", "one.*"), length), "suffix-runs")
    compared = _merge(runs.where("windows IS NULL"), length)
    counted = _counted(runs.where("windows IS NOT NULL"))
    return copied.union(compared).union(counted).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("first").cast("int").alias("start"), (F.col("last") + length).cast("int").alias("end")))).alias("spans"))


def without_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, the bytes ``kept`` of every text, and how many bytes and spans it had and lost."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = landed(repeated_spans(docs, length), "repeated-spans")
    joined = docs.join(spans.hint("merge"), "doc_id", "left")
    schema = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()),
                        ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"], batch["spans"].to_pylist()):
                data, kept, at, count = _bytes(text).tobytes(), [], 0, 0
                for span in spans or ():
                    if span["start"] > at or not count:
                        kept.append(data[at:span["start"]])
                        count += 1
                    at = max(at, span["end"])
                kept = b"".join(kept) + data[at:]
                rows.append((doc_id, kept, len(data), len(data) - len(kept), count))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return joined.select("doc_id", "text", "spans").mapInArrow(run, from_arrow_schema(schema))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 400 bytes that also occur elsewhere."""
    return without_repeated_text(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
