"""Removing lines that already stand earlier in the corpus, found by winnowing line hashes.

Every document becomes the sequence of its line hashes, blank lines left out.  Of
every two neighbouring lines the one with the smaller hash is a fingerprint, told
apart by the line beside it; so every run of two lines or more has one, wherever
it stands.  Every long line is a fingerprint of its own.  Each is joined with the
first place in the corpus that has it, by document id and position.  From there
the match is extended both ways, line by line, and the later run is deleted.

Rules: null text counts as empty and keeps nothing.  Lines are equal when they
are identical; lines of ASCII white space only are never deleted.  A run that
repeats inside one document is deleted as well, and its first occurrence stays.
A document without an id takes no part and stays whole.  Rows that repeat an id
must repeat its text; they lose the same lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.llm.common import landed, read_documents
from liftoff.llm.hashing import mix

BLANK = r"^[\x20\x09-\x0D]*\z"
LONG = 99  # bytes from which a line is deleted alone; 50 words have at least as many


def window_minima(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint of every two neighbouring lines, and the place of its line."""
    one, other = hashes[:-1], hashes[1:]
    later = other < one
    beside = mix(np.where(later, one, other) + later)  # which line is beside it, and on which side
    return mix(np.where(later, other, one) ^ beside), np.arange(len(one)) + later


def _fingerprints(sequences: DataFrame) -> DataFrame:
    """``print``, ``doc_id`` and the line ``at`` which each fingerprint stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints, places = [], [], []
            for doc_id, line_hashes in zip(batch["doc_id"].to_pylist(), batch["hashes"]):
                hashes = line_hashes.values.to_numpy().view(np.uint64)
                found, at = window_minima(hashes)
                long = np.flatnonzero(hashes & np.uint64(1))
                prints += [found, mix(hashes[long])]
                places += [at, long]
                ids.append(np.full(len(at) + len(long), doc_id))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(prints).view(np.int64)), pa.array(np.concatenate(ids), pa.int64()),
                     pa.array(np.concatenate(places).astype(np.int32))], names=["print", "doc_id", "at"])

    return sequences.mapInArrow(run, "print long, doc_id long, at int")


def extended_runs(own: list[int], other: list[int], matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs (start, end) of ``own`` that equal lines of ``other`` around each match (place in own, in other)."""
    runs, before, end = [], None, 0
    for shift, at in sorted((a - b, a) for a, b in matches):
        if shift == before and at < end:
            continue  # this match lies in the run found last
        start, before, end = at, shift, at + 1
        while start > max(0, shift) and own[start - 1] == other[start - 1 - shift]:
            start -= 1
        while end < min(len(own), len(other) + shift) and own[end] == other[end - shift]:
            end += 1
        runs.append((start, end))
    return runs


def repeated_runs(docs: DataFrame, long: int = LONG) -> DataFrame:
    """``doc_id`` and the ``runs`` (start, end) of its non-blank lines that stand earlier in the corpus; they may overlap."""
    # The lowest bit of a line's hash tells whether the line is long.
    sequences = landed(docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.transform(F.filter(F.split("text", "\n"), lambda line: ~line.rlike(BLANK)),
                    lambda line: F.xxhash64(line).bitwiseAND(F.lit(-2)).bitwiseOR(
                        (F.octet_length(line) >= long).cast("long"))).alias("hashes")).where(
        "size(hashes) > 0").dropDuplicates(["doc_id"]), "line-hashes")
    prints = landed(_fingerprints(sequences), "line-fingerprints")
    firsts = landed(prints.groupBy("print").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("places")
    ).where("places > 1").select("print", "first"), "first-places")
    matches = landed(prints.join(firsts.hint("merge"), "print").where("first <> struct(doc_id, at)").groupBy(
        "doc_id", F.col("first.doc_id").alias("other_id")).agg(
        F.collect_list(F.struct("at", F.col("first.at").alias("other_at"))).alias("matches")), "line-matches")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [[{"start": a, "end": b} for a, b in extended_runs(own, other, [(m["at"], m["other_at"]) for m in found])]
                    for own, other, found in zip(*(batch[name].to_pylist() for name in ("hashes", "other_hashes", "matches")))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(runs, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["doc_id", "runs"])

    others = sequences.select(F.col("doc_id").alias("other_id"), F.col("hashes").alias("other_hashes"))
    both = matches.join(sequences.hint("merge"), "doc_id").join(others.hint("merge"), "other_id")
    return both.select("doc_id", "hashes", "other_hashes", "matches").mapInArrow(
        run, "doc_id long, runs array<struct<start:int,end:int>>").groupBy("doc_id").agg(
        F.flatten(F.collect_list("runs")).alias("runs"))


def without_repeated_runs(docs: DataFrame, long: int = LONG) -> DataFrame:
    """``doc_id``, ``text`` without its repeated runs, and how many lines it had and lost."""
    # Sorted and merged at every size, so that its cost grows with the input and not by leaps.
    runs = repeated_runs(docs, long).withColumnRenamed("doc_id", "_id").hint("merge")
    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).join(
        runs, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "runs")
    blank = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_lines", pa.int64()), ("n_removed", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(*(batch[name].to_pylist() for name in ("doc_id", "text", "runs"))):
                removed = {i for r in runs or () for i in range(r["start"], r["end"])}
                kept, count = [], 0
                split = text.split("\n")
                for line in split if removed else ():
                    filled = bool(line.strip(" \t\n\v\f\r"))
                    if not (filled and count in removed):
                        kept.append(line)
                    count += filled
                rows.append((doc_id, "\n".join(kept) if removed else text, len(split), len(removed)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), blank)], schema=blank)

    return joined.mapInArrow(run, "doc_id long, text string, n_lines long, n_removed long")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines it keeps, as counts and a digest of its new text."""
    return without_repeated_runs(read_documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
