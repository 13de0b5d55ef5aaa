"""Turning texts into fill-in-the-middle training examples.

A text is a row of units: a word with the white space before it, or the white
space at the end.  One full match of the repeated unit keeps the end of every
repetition, so the match alone tells how many units there are and where each
possible cut lies.  A part of the texts, drawn by a hash of seed and id, is cut
twice and rearranged so that the middle comes last, after its suffix (``psm``:
prefix, suffix, middle; ``spm``: suffix, prefix, middle).  Markers tell the parts
apart, so the text can be rebuilt from the example.

Rules: null text counts as empty.  Empty texts, texts that already hold a marker
and rows without an id stay plain.  Rows that repeat an id are cut by the same
draws.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from liftoff.llm.common import read_documents

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
UNITS = regex.compile(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)*+")
SEED = 42
REARRANGED, SUFFIX_FIRST = 50, 80  # percent of all texts, and of those rearranged

EXAMPLES = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                      ("middle_chars", pa.int64()), ("output", pa.string())])


def draws(seed: int, doc_id: int) -> list[int]:
    """Four repeatable 32-bit numbers for one document."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[at:at + 4], "big") for at in range(0, 16, 4)]


def rearrange(text: str, doc_id: int | None, seed: int = SEED, rearranged: int = REARRANGED,
              suffix_first: int = SUFFIX_FIRST) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, code points of prefix and middle, and the example made of ``text``."""
    ends = UNITS.fullmatch(text).ends(1)
    n = len(ends)
    if doc_id is None or not text or any(marker in text for marker in MARKERS):
        return n, "plain", None, None, text
    one, other, whether, which = draws(seed, doc_id)
    if whether % 100 >= rearranged:
        return n, "plain", None, None, text
    first, last = ([0, *ends][units] for units in sorted((one % (n + 1), other % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if which % 100 < suffix_first:
        return n, "spm", first, last - first, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", first, last - first, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(docs: DataFrame, **settings) -> DataFrame:
    """An example per row of ``docs``: doc_id, n, form, prefix_chars, middle_chars and ``output``.

    ``settings`` are those of ``rearrange``: the seed and the two percentages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *rearrange(text.as_py() or "", doc_id, **settings))
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), EXAMPLES)], schema=EXAMPLES)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, from_arrow_schema(EXAMPLES))


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that an example was made of."""
    parts = F.split(output, "<[PSM]>", -1)
    return F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output))


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The example made of every document, as digests of its text and of the text rebuilt from it."""
    return fill_in_middle(read_documents(spark, tables_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(original_text().cast("binary"), 256).alias("restored_sha256"))
