"""From raw documents to packed training sequences, in five stages.

Toxic documents go, then exact copies, then all but one of each group of
near-identical documents.  Secrets in the rest are masked, and what is left is
packed into sequences.  Each stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftoff.llm.common import landed
from liftoff.llm.exact_dedup import drop_exact_duplicates
from liftoff.llm.jaccard_join import drop_near_duplicates
from liftoff.llm.packing import default_tokenizer, pack
from liftoff.llm.secrets import mask_secrets
from liftoff.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def secret_masking(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_masking", secret_masking),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = landed(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
