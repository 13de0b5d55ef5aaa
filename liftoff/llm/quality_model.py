"""Text quality scores by naive Bayes support vectors over n-gram indicators.

Words are seen twice: as they are, and as their shape, in which letters,
capitals and digits stand for themselves once however long they run and signs
are kept.  Single words and the n-grams of one to three shapes are the
indicators; a word equal to the one before it has a shape of its own, so
repetition shows whatever word is repeated.  The indicators are scaled by their
log-count ratios and weighed by a hinge-loss model (see ``linear``).  Null and
empty texts have no words and get the score of the bare model.  Every row is
scored by itself, so repeated rows get equal scores; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.llm.common import read_documents
from liftoff.llm.hashing import ngram_hashes, word_hashes
from liftoff.llm.linear import BITS, LinearModel, fit_on_labels, score_texts


def _shape(byte: int) -> int:
    """The class of a byte: a small letter, a capital, a digit, or the sign itself."""
    char = chr(byte)
    if byte >= 128 or char.islower():
        return ord("a")
    return ord("A") if char.isupper() else ord("0") if char.isdigit() else byte


SHAPES = np.array([_shape(b) for b in range(256)], dtype=np.uint8)


def word_and_shape_ngrams(text: str) -> np.ndarray:
    """Hashed features of the words of ``text`` and of neighbouring shapes."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    words = word_hashes(data)
    if not len(words):
        return np.zeros(0, np.int64)
    shapes = SHAPES[data]
    changes = np.ones(len(shapes), dtype=bool)
    changes[1:] = shapes[1:] != shapes[:-1]
    kinds = word_hashes(shapes[changes])
    kinds[1:][words[1:] == words[:-1]] ^= np.uint64(0x5555555555555555)
    found = np.concatenate([words, *(ngram_hashes(kinds, n) for n in (1, 2, 3))])
    return (found >> np.uint64(64 - BITS)).astype(np.int64)


def fit_quality(docs: DataFrame, labels: DataFrame, **settings) -> LinearModel:
    """A model of ``labels.quality``."""
    return fit_on_labels(docs, labels, "quality", word_and_shape_ngrams, **settings)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; a third of the labels is held out."""
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scores = score_texts(docs, fit_quality(docs, labels), word_and_shape_ngrams)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
