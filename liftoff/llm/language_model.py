"""Scoring texts by an n-gram language model run as a weighted backoff automaton.

Every n-gram seen in the training texts is a state that remembers its words, and
an arc that leads there.  An arc weighs the smoothed log probability of its last
word; a state's failure arc leads to the state that remembers one word less and
weighs what the smoothing leaves for words the state has no arc for.  A text is
read once from left to right: the walk keeps its state, takes failure arcs until
one has an arc for the next word, and adds up the weights.

The automaton has as many arcs as the corpus has distinct n-grams, so no task
ever holds it whole.  Texts are gathered into blocks.  Each block names its
distinct n-grams with their training counts; these are summed by hash range over
all blocks, and every block gets the totals of its own n-grams back, which are
all the arcs that a walk over its texts can meet.

Smoothing: ``p(w | h) = (c(hw) + m p(w | h')) / (c(h) + m)``, where ``h'`` is
``h`` without its first word and ``m`` is ``weight``; single tokens have
``(c + 1) / (N + V + 1)``.  These add up to 1 with one unknown word.

Rules: words are lower-cased (A to Z only) and separated by ASCII white space;
every text, null and empty ones included, ends with one end token.  N-grams do
not reach over the start of a text.  Repeated rows are counted and scored as
often as they occur.  Rows whose ``learn`` is null are scored only, and other
columns are ignored.  N-grams are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from liftoff.llm.common import landed, read_documents
from liftoff.llm.hashing import LOWER, SPACES, mix, prefix_hashes, span_hashes

ORDER = 2
WEIGHT = 20.0
BLOCK_BYTES = 4_000_000  # text that is scored together; a longer text is a block of its own
HASHED_BYTES = 1_000_000
RANGE_NGRAMS = 2_000_000  # about how many n-grams of all blocks one hash range holds
END = np.uint64(0x5851F42D4C957F2D)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)

BLOCKS = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())),
                    ("ends", pa.list_(pa.int64())), ("words", pa.binary()), ("vocabulary", pa.binary())])
COUNTS = pa.schema([("range", pa.int64()), ("block", pa.int64()), ("ngrams", pa.binary()), ("counts", pa.binary())])
TOTALS = pa.schema([("block", pa.int64()), ("range", pa.int64()), ("totals", pa.binary()),
                    ("tokens", pa.int64()), ("distinct", pa.int64())])
SCORES = pa.schema([("doc_id", pa.int64()), ("learn", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def _packed(numbers: np.ndarray) -> bytes:
    """How many bytes the largest of ``numbers`` needs, then so many of each: all first bytes, all second ones and so on."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([width]) + b"".join((numbers >> 8 * k).astype(np.uint8).tobytes() for k in range(width))


def _unpacked(data: bytes) -> np.ndarray:
    columns = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    numbers = columns[0].astype(np.int64)
    for k in range(1, len(columns)):
        numbers |= columns[k].astype(np.int64) << 8 * k
    return numbers


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed tokens of all ``texts`` in a row, and where each text ends among them."""
    data = LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    edges = np.flatnonzero(np.diff(SPACES[data], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    before = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))  # words up to each text's end
    return np.insert(span_hashes(prefix_hashes(data), starts, ends), before, END), before + np.arange(1, len(texts) + 1)


def _blocks(docs: DataFrame) -> DataFrame:
    """The texts of each task in blocks: numbered words with the hashes they stand for."""

    def block(number: int, ids: list, learn: list, texts: list[bytes]) -> pa.RecordBatch:
        hashes, ends, at, passed = [], [], 0, 0
        while at < len(texts):
            size, first = 0, at
            while at < len(texts) and (size == 0 or size + len(texts[at]) <= HASHED_BYTES):
                size, at = size + len(texts[at]) + 1, at + 1
            some, places = token_hashes(texts[first:at])
            hashes.append(some)
            ends.append(places + passed)
            passed += len(some)
        words = pa.array(np.concatenate(hashes)).dictionary_encode()
        row = [number, ids, learn, np.concatenate(ends), _packed(words.indices.to_numpy()),
               words.dictionary.to_numpy().tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, BLOCKS)], schema=BLOCKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, learn, texts, size = [], [], [], 0
        for batch in batches:
            for doc_id, learnt, text in zip(batch["doc_id"].to_pylist(), batch["learn"].to_pylist(), batch["text"]):
                raw = (text.as_py() or "").encode("utf-8", "replace")
                if texts and size + len(raw) > BLOCK_BYTES:
                    yield block(number, ids, learn, texts)
                    number, ids, learn, texts, size = number + 1, [], [], [], 0
                ids.append(doc_id)
                learn.append(learnt)
                texts.append(raw)
                size += len(raw)
        if texts:
            yield block(number, ids, learn, texts)

    return docs.mapInArrow(run, from_arrow_schema(BLOCKS))


class BlockNgrams:
    """The distinct n-grams of one block and where they end.

    ``distinct`` holds their hashes; single tokens have the lowest bit set.
    ``at[k]`` tells for each token which n-gram of ``k + 1`` tokens ends there,
    or -1 where it would reach over the start of the text.
    """

    def __init__(self, block: dict, order: int):
        self.ends = np.asarray(block["ends"])
        self.starts = np.r_[0, self.ends[:-1]]
        words = _unpacked(block["words"])
        hashes = np.frombuffer(block["vocabulary"], np.uint64)
        self.tokens = len(words)
        self.at, found, passed = [words], [hashes | np.uint64(1)], len(hashes)
        hashes = hashes[words]
        place = np.arange(self.tokens) - np.repeat(self.starts, self.ends - self.starts)
        ngrams = hashes
        for k in range(1, order):
            ngrams = np.r_[np.uint64(0), mix(ngrams[:-1] * _FACTOR + hashes[1:])]
            whole = np.flatnonzero(place >= k)
            # Sorted, as a hash table would take several times the memory of the block.
            distinct, coded = np.unique(ngrams[whole] & ~np.uint64(1), return_inverse=True)
            at = np.full(self.tokens, -1)
            at[whole] = coded + passed
            self.at.append(at)
            found.append(distinct)
            passed += len(found[-1])
        self.distinct = np.concatenate(found)

    def counts(self, learn: list[bool | None]) -> np.ndarray:
        """How often each distinct n-gram occurs in the texts to learn from."""
        learnt = np.repeat(np.array([bool(x) for x in learn]), self.ends - self.starts)
        return sum(np.bincount(at[learnt & (at >= 0)], minlength=len(self.distinct)) for at in self.at)

    def by_range(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash range of every distinct n-gram, and the order that sorts them by it."""
        ranges = (self.distinct >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(self.distinct), np.int64)
        return ranges, np.argsort(ranges, kind="stable")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _counts(blocks: DataFrame, order: int, bits: int) -> DataFrame:
    """A row per block and hash range with the block's n-grams there and their training counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            ngrams = BlockNgrams(block, order)
            ranges, by_range = ngrams.by_range(bits)
            hashes = ngrams.distinct[by_range]
            counts = ngrams.counts(block["learn"])[by_range]
            found, first = np.unique(ranges[by_range], return_index=True)
            cuts = [*first.tolist(), len(hashes)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.full(len(found), block["block"])),
                 pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                 pa.array([_packed(counts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())], schema=COUNTS)

    return blocks.mapInArrow(run, from_arrow_schema(COUNTS))


def _add_up(group: pa.Table) -> pa.Table:
    """The totals over all blocks for each row of one hash range, and the range's training tokens."""
    ngrams = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["ngrams"]]
    counts = np.concatenate([_unpacked(x.as_buffer()) for x in group["counts"]])
    distinct, at = np.unique(np.concatenate(ngrams), return_inverse=True)
    totals = np.bincount(at, weights=counts).astype(np.int64)
    single = totals[(distinct & np.uint64(1)) == 1]
    cuts = np.cumsum([0, *map(len, ngrams)])
    spread, none = totals[at], [0] * (len(ngrams) - 1)
    return pa.Table.from_arrays(
        [group["block"], group["range"], pa.array([_packed(spread[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
         pa.array([int(single.sum()), *none]), pa.array([int((single > 0).sum()), *none])], schema=TOTALS)


class BackoffAutomaton:
    """The states and arcs that the tokens of one block can meet.

    ``arcs[k]`` and ``known[k]`` tell for each token the weight of the arc that
    reads it in a state remembering ``k`` words, and whether there is one;
    ``failures[k]`` is the weight of that state's failure arc.
    """

    def __init__(self, ngrams: BlockNgrams, totals: np.ndarray, tokens: int, distinct: int, weight: float):
        chance = (totals[ngrams.at[0]] + 1) / (tokens + distinct + 1)
        self.known, self.arcs, self.failures = [totals[ngrams.at[0]] > 0], [np.log10(chance)], [None]
        for k in range(1, len(ngrams.at)):
            at = ngrams.at[k]
            context = np.r_[0, np.where(ngrams.at[k - 1] >= 0, totals[ngrams.at[k - 1]], 0)[:-1]]
            counts = np.where(at >= 0, totals[at], 0)
            chance = (counts + weight * chance) / (context + weight)
            self.known.append(counts > 0)
            self.arcs.append(np.log10(chance))
            self.failures.append(np.log10(weight / (context + weight)))

    def walk(self, start: int, end: int) -> float:
        """The weight of the path that reads the tokens from ``start`` to ``end``."""
        known, arcs, failures = ([x if x is None else x[start:end].tolist() for x in part]
                                 for part in (self.known, self.arcs, self.failures))
        total, state, most = 0.0, 0, len(arcs) - 1  # the state by how many words it remembers
        for i in range(end - start):
            while state and not known[state][i]:
                total += failures[state][i]
                state -= 1
            total += arcs[state][i]
            if not known[state][i]:
                state = 0
            elif state < most:
                state += 1
        return total


def score_texts(docs: DataFrame, order: int = ORDER, weight: float = WEIGHT) -> DataFrame:
    """The log10 probability of each text of ``docs`` (doc_id, text, learn).

    Rows with a true ``learn`` are the training texts.  Returns doc_id, learn,
    n_tokens, n_known (tokens that training texts hold), train_tokens, base_score
    (by single tokens) and score.
    """
    blocks = landed(_blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "learn")), "text-blocks")
    tokens = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    bits = max(0, int(tokens * order / RANGE_NGRAMS)).bit_length()
    totals = landed(_counts(blocks, order, bits).groupBy("range").applyInArrow(_add_up, from_arrow_schema(TOTALS)),
                    "ngram-totals")
    learnt, distinct = totals.agg(F.sum("tokens"), F.sum("distinct")).first()
    answers = totals.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", "totals"))).alias("totals"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            ngrams = BlockNgrams(block, order)
            counts = np.empty(len(ngrams.distinct), np.int64)
            counts[ngrams.by_range(bits)[1]] = np.concatenate(
                [_unpacked(x["totals"]) for x in block["totals"]])
            automaton = BackoffAutomaton(ngrams, counts, learnt, distinct, weight)
            scores = [automaton.walk(a, b) for a, b in zip(ngrams.starts.tolist(), ngrams.ends.tolist())]
            columns = [block["doc_ids"], block["learn"], ngrams.ends - ngrams.starts,
                       np.add.reduceat(automaton.known[0].astype(np.int64), ngrams.starts), [learnt] * len(scores),
                       np.add.reduceat(automaton.arcs[0], ngrams.starts), scores]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCORES)], schema=SCORES)

    return blocks.join(answers, "block").mapInArrow(run, from_arrow_schema(SCORES))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a model of six sevenths of them."""
    held_out: Column = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_documents(spark, tables_dir).withColumn("learn", ~held_out)).select(
        "doc_id", F.coalesce(~F.col("learn"), F.lit(True)).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
