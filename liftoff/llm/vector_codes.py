"""Compressing vectors to one byte for each quarter, by exact dual-tree k-means.

A vector is scaled to integers and cut into equal consecutive parts.  Each part
position has a codebook of at most 256 entries, improved by Lloyd's rounds:
every part goes to its nearest entry, and every entry moves to the mean of its
parts.  A part is then stored as the number of its entry.

The parts of a block of vectors form a tree of boxes, built once, and so do the
entries of a codebook in every round.  Both trees are walked together: bounds on
the distance between two boxes rule out entries for all parts of a node at once.
A node left with one entry is assigned as a whole, by its cached sums; only parts
in leaves that several entries can still win are compared with them, in integers.
So the result is that of comparing every part with every entry, to the digit.

Each round is one Spark job, of which only the sums per entry reach the driver:
parts * entries * width numbers, whatever the input.

Rules: rows without a vector, or with a null or non-finite component, are left
out.  All vectors need the same length, a multiple of ``parts``, and components
within +-2**17; others fail the job.  Codebooks start as the vectors with the
smallest ids; rows that repeat an id count as often as they occur, in the order
of their components, and rows without an id come last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from liftoff.llm.common import landed

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LEAF = 32  # parts in a leaf of the tree over parts
BLOCK = 4096  # vectors in a block
LARGEST = 1 << 27  # of a scaled component, so that squared distances stay within 64 bits

BLOCKS = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())),
                    ("orders", pa.list_(pa.binary())), ("parts", pa.list_(pa.binary()))])
SUMS = pa.schema([("slot", pa.int32()), ("total", pa.int64())])
CODES = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("code", pa.string()), ("error", pa.int64())])


class BoxTree:
    """A balanced tree of boxes over the rows of an integer matrix.

    ``order`` sorts the rows so that every node is a slice of them; the nodes of
    a level follow each other.  ``cuts``, ``low`` and ``high`` hold each level's
    slices and boxes, the root first.
    """

    def __init__(self, rows: np.ndarray, leaf: int, order: np.ndarray | None = None):
        self.cuts = [np.array([0, len(rows)])]
        while np.diff(self.cuts[-1]).max() > leaf:
            ends = self.cuts[-1]
            self.cuts.append(np.sort(np.r_[ends, (ends[:-1] + ends[1:]) // 2]))
        self.order = self._sorted(rows) if order is None else order
        self.rows = rows[self.order] if order is None else rows
        self.low = [np.minimum.reduceat(self.rows, cuts[:-1]) for cuts in self.cuts]
        self.high = [np.maximum.reduceat(self.rows, cuts[:-1]) for cuts in self.cuts]

    def _sorted(self, rows: np.ndarray) -> np.ndarray:
        """Split every node at the median of its widest dimension."""
        order = np.arange(len(rows))
        for cuts, below in zip(self.cuts, self.cuts[1:]):
            for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
                own = rows[order[start:end]]
                values = own[:, np.argmax(own.max(axis=0) - own.min(axis=0))]
                order[start:end] = order[start:end][np.argpartition(values, below[2 * k + 1] - start)]
        return order


def _bounds(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest squared distance between one box and each of the others."""
    apart = np.maximum(np.maximum(lows - high, low - highs), 0)
    across = np.maximum(highs - low, high - lows)
    return (apart * apart).sum(axis=1), (across * across).sum(axis=1)


def assign(parts: BoxTree, entries: BoxTree) -> Iterator[tuple[int, int, int | np.ndarray]]:
    """Slices of ``parts`` (start, end) with the nearest entry of all their rows, or of each row.

    Of entries equally near, the one with the lowest number wins.
    """
    last_part, last_entry = len(parts.cuts) - 1, len(entries.cuts) - 1
    largest = int(max(np.abs(parts.rows).max(), np.abs(entries.rows).max()))
    # Floating point holds integers below 2**53 exactly and multiplies matrices faster.
    kind = np.float64 if 4 * parts.rows.shape[1] * largest ** 2 < 1 << 53 else np.int64
    rows, books = parts.rows.astype(kind), entries.rows.astype(kind)
    pending = [(0, 0, 0, np.zeros(1, np.int64))]  # level and number of a node of parts; level and nodes of entries
    while pending:
        level, node, depth, nodes = pending.pop()
        box = parts.low[level][node], parts.high[level][node]
        while True:
            least, most = _bounds(*box, entries.low[depth][nodes], entries.high[depth][nodes])
            # A node of entries that is farther than another one at its farthest holds no nearest entry.
            nodes = nodes[least <= most.min()]
            if depth == last_entry or len(nodes) > 1 and level < last_part and depth > level:
                break
            depth, nodes = depth + 1, (2 * nodes[:, None] + [0, 1]).ravel()
            nodes = nodes[entries.cuts[depth][nodes] < entries.cuts[depth][nodes + 1]]
        start, end = parts.cuts[level][node:node + 2].tolist()
        if depth == last_entry and len(nodes) == 1:
            yield start, end, int(entries.order[entries.cuts[depth][nodes[0]]])
        elif level < last_part:
            pending += [(level + 1, 2 * node + k, depth, nodes) for k in (0, 1)]
        else:
            places = entries.cuts[depth][nodes]
            places = places[np.argsort(entries.order[places])]
            some = books[places]
            # The squared distance without the square of the part itself, which is the same for all entries.
            away = (some * some).sum(axis=1) - 2 * (rows[start:end] @ some.T)
            yield start, end, entries.order[places[away.argmin(axis=1)]]


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` and ``label`` of the rows with a whole, finite vector."""
    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.col("label").cast("long").alias("label")).where(
        "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))")


def _scaled(rows: np.ndarray) -> np.ndarray:
    scaled = np.floor(rows * SCALE)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"a component is beyond {LARGEST // SCALE}")
    return scaled.astype(np.int64)


def _blocks(vectors: DataFrame, width: int, parts: int) -> DataFrame:
    """The vectors in blocks, with the rows of each part position in the order of their tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                if set(batch["embedding"].value_lengths().to_pylist()) != {width}:
                    raise ValueError(f"not all vectors have {width} components")
                rows = _scaled(batch["embedding"].flatten().to_numpy().reshape(-1, width))
                trees = [BoxTree(part, LEAF) for part in np.split(rows, parts, axis=1)]
                row = [batch["vec_id"].to_pylist(), batch["label"].to_pylist(),
                       [tree.order.astype(np.int32).tobytes() for tree in trees],
                       [tree.rows.astype(np.int32).tobytes() for tree in trees]]
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, BLOCKS)], schema=BLOCKS)

    return vectors.mapInArrow(run, from_arrow_schema(BLOCKS))


def _trees(block: dict, width: int) -> list[BoxTree]:
    return [BoxTree(np.frombuffer(rows, np.int32).reshape(-1, width).astype(np.int64), LEAF, np.frombuffer(order, np.int32))
            for order, rows in zip(block["orders"], block["parts"])]


def _sums(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """How many parts went to each entry and the sums of their components, one ``slot`` for each number."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, totals = [BoxTree(book, 1) for book in codebooks], np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                for tree, book, total in zip(_trees(block, width), books, totals):
                    rows = np.c_[np.ones(len(tree.rows), np.int64), tree.rows]
                    cached = np.r_[np.zeros((1, width + 1), np.int64), np.cumsum(rows, axis=0)]
                    for start, end, nearest in assign(tree, book):
                        if isinstance(nearest, int):
                            total[nearest] += cached[end] - cached[start]
                        else:
                            np.add.at(total, nearest, rows[start:end])
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(totals.ravel()[slots])], schema=SUMS)

    return blocks.mapInArrow(run, from_arrow_schema(SUMS)).groupBy("slot").agg(F.sum("total").alias("total"))


def learn_codebooks(blocks: DataFrame, codebooks: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """``codebooks`` (part, entry, component) after so many of Lloyd's rounds; entries without parts stay."""
    for _ in range(rounds):
        found = _sums(blocks, codebooks).toArrow()  # at most one row per number in the codebooks, and one per entry
        totals = np.zeros(codebooks.shape[:2] + (codebooks.shape[2] + 1,), np.int64)
        totals.ravel()[found["slot"].to_numpy()] = found["total"].to_numpy()
        counts = totals[:, :, :1]
        codebooks = np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), codebooks)
    return codebooks


def _codes(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and squared ``error`` of every vector."""
    width = codebooks.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [BoxTree(book, 1) for book in codebooks]
        for batch in batches:
            for block in batch.to_pylist():
                codes = np.empty((len(block["ids"]), len(books)), np.uint8)
                errors = np.zeros(len(codes), np.int64)
                for k, (tree, book) in enumerate(zip(_trees(block, width), books)):
                    for start, end, nearest in assign(tree, book):
                        codes[tree.order[start:end], k] = nearest
                    away = tree.rows - codebooks[k][codes[tree.order, k]]
                    errors[tree.order] += (away * away).sum(axis=1)
                columns = [block["ids"], block["labels"], [row.tobytes().hex() for row in codes], errors]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, CODES)], schema=CODES)

    return blocks.mapInArrow(run, from_arrow_schema(CODES))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector (vec_id, label, code, error), and the codebooks that the codes refer to."""
    kept = finite_vectors(vectors)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    if not first:
        return kept.sparkSession.createDataFrame([], from_arrow_schema(CODES)), np.zeros((parts, 0, 0), np.int64)
    width = len(first[0]["embedding"])
    if width % parts or any(len(row["embedding"]) != width for row in first):
        raise ValueError(f"not all vectors have the same number of components, a multiple of {parts}")
    codebooks = np.stack(np.split(_scaled(np.array([row["embedding"] for row in first])), parts, axis=1))
    blocks = landed(_blocks(kept, width, parts), "vector-blocks")
    codebooks = learn_codebooks(blocks, codebooks, rounds)
    return _codes(blocks, codebooks), codebooks


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as four bytes, with its error, that of its label and a digest of the codebooks."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    codes = landed(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
