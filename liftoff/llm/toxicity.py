"""Toxicity scores by a linear classifier over character n-grams.

The indicators of the n-grams of 5 and 7 lower-cased characters are scaled by
their naive Bayes log-count ratios (see ``linear``).  Whatever stands between
letters counts as one space, so a word is known by the same n-grams beside any
signs.  Null texts count as empty; texts without letters get the score of the
bare model.  Every row is scored by itself, so repeated rows get equal scores.
Other columns are ignored by the scores and kept by the filter.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.llm.common import read_documents
from liftoff.llm.linear import BITS, LinearModel, fit_on_labels, score_texts

LENGTHS = (5, 7)
STRENGTH = 2.0  # of the log-count ratios that are used
GAPS = re.compile(r"[\W\d_]+")
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def character_ngrams(text: str) -> np.ndarray:
    """Hashed features of every n-gram of the letters of ``text``, framed by spaces."""
    codes = np.frombuffer(GAPS.sub(" ", f" {text} ").lower().encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    grams, out = codes, []
    for n in range(2, max(LENGTHS) + 1):
        grams = grams[:-1] * _FACTOR + codes[n - 1:] if len(codes) >= n else codes[:0]
        if n in LENGTHS:
            out.append(((grams ^ (grams >> np.uint64(29))) * _FACTOR) >> np.uint64(64 - BITS))
    return np.concatenate(out).astype(np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, **settings) -> LinearModel:
    """A model of ``labels.toxic``."""
    return fit_on_labels(docs, labels, "toxic", character_ngrams, **{"strength": STRENGTH, **settings})


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that a model fitted on ``labels`` finds toxic; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))

    @F.pandas_udf("boolean")
    def is_toxic(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shared.value.score(character_ngrams(text or "")) >= 0.5).astype(bool)

    return docs.where(~is_toxic("text"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out."""
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scores = score_texts(docs, fit_toxicity(docs, labels), character_ngrams)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
