"""Exact Jaccard similarity join of documents on their word n-grams.

Documents are sets of hashed word n-grams.  Equal sets are joined by a digest;
one document of each distinct set goes on.  Shingles are put in one global
order, rare ones first, by a table of counts of fixed size over all documents;
two sets as similar as asked must then share one of their first few shingles.

The join is size-aware.  Small sets enumerate all pairs of their first shingles
and meet where a whole pair agrees.  Large sets meet in the inverted lists of
single shingles.  The boundary between both is the size at which the rows
enumerated and the list entries scanned are fewest in total.

A list does not compare all with all.  First every member is compared with the
list's hub, the document with the most widespread shingles: among edited copies
of one text it is the one closest to all others.  Members that this joins into
the hub's component need no comparison with each other any more.  The place of
a shared shingle in both sets bounds what the sets can share in all, which rules
out most of the pairs that remain.

Rules: words are lower-cased (A to Z only) and separated by ASCII white space.
A text with fewer words than a shingle has is one shingle; a text without
words, or null, is an empty set that is linked with nothing.  Rows that repeat
a ``doc_id`` with the same text count as copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.llm.common import bucketed, landed, read_documents
from liftoff.llm.components import connected_components
from liftoff.llm.hashing import LOWER, mix, ngram_hashes, word_hashes

CELL_BITS = 18  # the table of shingle counts has 2**18 cells, whatever the input
SKETCH_BITS = 4096
LARGEST_BOUNDARY = 64
BROADCAST_IDS = 1_000_000


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted hashes of the distinct shingles of ``text``."""
    data = LOWER[np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)]
    hashes = word_hashes(data)
    return np.unique(ngram_hashes(hashes, min(words, max(len(hashes), 1))))


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _prefix(size: Column | int, percent: int, shared: int) -> Column | int:
    """How many first shingles hold ``shared`` common ones if two sets are similar."""
    least = -((-percent * size) // 100) if isinstance(size, int) else F.ceil(size * percent / 100)
    return size - least + shared


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """A row per document (doc_id, size, digest), and a row per task and cell with its count."""
    schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("digest", pa.binary()),
                        ("cell", pa.int32()), ("count", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            sizes, digests = [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words)
                counts += np.bincount(_cells(shingles), minlength=len(counts)) if len(shingles) > 50_000 else 0
                if len(shingles) <= 50_000:
                    np.add.at(counts, _cells(shingles), 1)
                sizes.append(len(shingles))
                digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
            none = pa.nulls(len(sizes))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), pa.array(digests, pa.binary()),
                 none.cast(pa.int32()), none.cast(pa.int64())], schema=schema)
        cells = np.flatnonzero(counts)
        for at in range(0, len(cells), 10_000):
            some = cells[at:at + 10_000]
            none = pa.nulls(len(some))
            yield pa.RecordBatch.from_arrays(
                [none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.binary()),
                 pa.array(some.astype(np.int32)), pa.array(counts[some])], schema=schema)

    return docs.mapInArrow(run, "doc_id long, size long, digest binary, cell int, count long")


def _cell_counts(described: DataFrame) -> np.ndarray:
    """The counts of all cells over all documents; their number is fixed."""
    rows = described.where("cell IS NOT NULL").groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(1 << CELL_BITS, dtype=np.int64)
    counts[rows["cell"].to_numpy()] = rows["count"].to_numpy()
    return counts


def _first_shingles(docs: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``size``, the ``first`` shingles in the global order, their list entries and a sketch.

    ``spread`` tells how widespread the shingles of the whole set are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        usual = np.median(counts)
        for batch in batches:
            sizes, firsts, entries, sketches, spread = [], [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words)
                often = counts[_cells(shingles)]
                order = np.lexsort((shingles, often))[:_prefix(len(shingles), percent, 2)]
                sizes.append(len(shingles))
                spread.append(float(np.log2(often).mean()) if len(often) else 0.0)
                firsts.append(shingles[order].view(np.int64))
                bits = np.zeros(SKETCH_BITS, dtype=bool)
                bits[(shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64)] = True
                sketches.append(np.packbits(bits).tobytes())
                entries.append(float(np.maximum(often[order] - usual, 1).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(firsts, pa.list_(pa.int64())),
                 pa.array(entries, pa.float64()), pa.array(sketches, pa.binary()), pa.array(spread, pa.float32())],
                names=["doc_id", "size", "first", "entries", "sketch", "spread"])

    return docs.mapInArrow(run, "doc_id long, size long, first array<long>, entries double, sketch binary, spread float")


def _boundary(firsts: DataFrame, percent: int) -> int:
    """The largest size of a small set, by the rows that either way costs."""
    costs = {r["size"]: r for r in firsts.where(F.col("size") <= LARGEST_BOUNDARY).groupBy("size").agg(
        F.count(F.lit(1)).alias("sets"), F.sum("entries").alias("entries")).collect()}
    best, boundary, total = 0.0, 0, 0.0
    for size in sorted(costs):
        first = _prefix(size, percent, 2)
        total += costs[size]["sets"] * first * (first - 1) / 2 - costs[size]["entries"]
        if total < best:
            best, boundary = total, size
    return boundary


def _similar_at_most(one: str, other: str, percent: int) -> Column:
    """Whether two list entries can belong to similar sets.

    ``most`` bounds what a set can share with another one if the entry's key
    holds the first shingles that both share.
    """
    return (100 + percent) * F.least(f"{one}.most", f"{other}.most") >= percent * (
        F.col(f"{one}.size") + F.col(f"{other}.size"))


def _lists(firsts: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Every list with two or more ``members``: its ``key``, each ``entry`` (node, size, most) and its ``hub``'s entry."""
    pairs = F.flatten(F.transform("first", lambda x, i: F.transform(
        F.slice("first", i + 2, F.size("first")), lambda y, j: F.struct(
            F.xxhash64(x, y).alias("key"), (F.col("size") - i - j).cast("int").alias("most")))))
    singles = F.transform(F.slice("first", F.lit(1), _prefix(F.col("size"), percent, 1).cast("int")), lambda x, i: F.struct(
        x.alias("key"), (F.col("size") - i).cast("int").alias("most")))
    none = F.array().cast("array<struct<key:bigint,most:int>>")
    small = F.col("size") <= boundary
    # Small sets that a large one may resemble are in the single lists as well.
    keys = F.concat(F.when(small, pairs).otherwise(none),
                    F.when(100 * F.col("size") >= percent * (boundary + 1), singles).otherwise(none))
    rows = firsts.select(F.explode(keys).alias("at"), "spread", F.col("doc_id").alias("node"), F.col("size").cast("int"))
    # Dealt out before the window, which would send every entry twice.
    dealt = rows.select("at.key", "at.most", "spread", "node", "size").repartition("key")
    return dealt.selectExpr("key", "spread", "struct(node, size, most) AS entry").selectExpr(
        "key", "entry", "max(struct(spread, entry)) OVER (PARTITION BY key).entry AS hub",
        "count(*) OVER (PARTITION BY key) AS members").where("members > 1")


def _plausible(pairs: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose sketches already rule the similarity out.

    Every bit that only one sketch has stands for a shingle, at least, that only
    that set has, which bounds what both can share.
    """
    one, other = (firsts.select(F.col("doc_id").alias(name), F.col("size").alias(f"size_{name}"),
                                F.col("sketch").alias(f"sketch_{name}")) for name in "ab")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, *sketches in zip(batch["size_a"].to_pylist(), batch["size_b"].to_pylist(),
                                       batch["sketch_a"], batch["sketch_b"]):
                x, y = (np.frombuffer(sketch.as_buffer(), np.uint64) for sketch in sketches)
                shared = min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))
                keep.append(100 * shared >= percent * (n + m - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(one, "a").join(other, "b").mapInArrow(run, "a long, b long")


def _links(pairs: DataFrame, firsts: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents that are as similar as asked."""
    pairs = landed(_plausible(pairs.distinct(), firsts, percent), "pairs")
    ids = landed(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    few = ids.count() <= BROADCAST_IDS
    texts = docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    sets = landed(texts.mapInArrow(shingles, "doc_id long, shingles binary"), "compared-sets")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["one"], batch["other"]):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (one, other))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other")), "b")
    return landed(both.select("a", "b", "one", "other").mapInArrow(similar, "a long, b long"), "links")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents link when their shingles of ``words`` words have a Jaccard
    similarity of at least ``percent`` hundredths; the component is named by
    the smallest id that links lead to.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = landed(_describe(docs, words), "shingle-sets")
    counts = _cell_counts(described)
    sets = described.where("digest IS NOT NULL").select("doc_id", "size", "digest")
    groups = landed(sets.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("node")), "distinct-sets")
    # Sketches are large and are looked up by document for every round of pairs, so only the pairs should move.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = bucketed(_first_shingles(docs, counts, words, percent).repartition(partitions, "doc_id").join(
        groups.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"), "first-shingles", "doc_id")
    lists = landed(_lists(firsts, _boundary(firsts, percent), percent), "lists")

    links = _links(lists.where("entry.node <> hub.node").where(_similar_at_most("entry", "hub", percent)).select(
        F.col("hub.node").alias("a"), F.col("entry.node").alias("b")), firsts, docs, words, percent)
    labels = connected_components(links)
    # Two members have been compared by now; in longer lists, those that the hub's component has not taken in
    # are compared with the members of other components.
    longer = lists.where("members > 2 AND entry.node <> hub.node")
    known = landed(longer.join(labels.selectExpr("node AS entry_node", "component"), F.col("entry.node") == F.col(
        "entry_node"), "left").join(labels.selectExpr("node AS hub_node", "component AS hub_component"), F.col(
            "hub.node") == F.col("hub_node"), "left").select(
        "key", "entry", F.coalesce("component", "entry.node").alias("component"),
        (F.coalesce("component", "entry.node") == F.coalesce("hub_component", "hub.node")).alias("taken")), "labelled-lists")
    one = known.where("NOT taken").select("key", F.col("entry").alias("one"), F.col("component").alias("one_component"))
    across = one.join(known.withColumnRenamed("entry", "other"), "key").where(
        (F.col("one_component") != F.col("component")) & (F.col("taken") | (F.col("one.node") < F.col("other.node")))
        & _similar_at_most("one", "other", percent))
    more = _links(across.select(F.col("one.node").alias("a"), F.col("other.node").alias("b")), firsts, docs,
                  words, percent)
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    named = landed(groups.join(labels, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id")), "components")
    return sets.join(named, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_documents(read_documents(spark, tables_dir), words=4, percent=85)


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones: the one with the smallest id."""
    dropped = similar_documents(docs, words, percent).where("doc_id <> component_id").select(
        F.col("doc_id").alias("_dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped_id"], "left_anti")
