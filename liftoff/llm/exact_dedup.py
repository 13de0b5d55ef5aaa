"""Exact deduplication against a persistent index of text digests.

The index is a table of one row per distinct text ever seen, bucketed and
sorted by the SHA-256 digest of the text.  A new batch is reduced to one row
per digest, anti-joined with the index by a sort-merge join that shuffles only
the batch, and the digests not yet known are appended.

Rules: equal texts are byte-for-byte equal; null text counts as empty.  Of the
equal texts of one batch the row with the largest ``doc_id`` stays, and a text
that an earlier batch already stored never stays again.  Rows that repeat one
``doc_id`` with the same text are one document and share its verdict.  Rows
without an id stay only when no row with an id has their text.  Other columns
of the input, whatever their names, are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.llm.common import free_name, landed, read_documents
from liftoff.session import work_dir


class DigestIndex:
    """One row per stored text: its ``digest`` and the ``keep_id`` that holds it.

    ``path`` and ``buckets`` belong together: reopen an index with the bucket
    count it was made with.  Choose it so that a bucket fits one task; thousands
    suit billions of texts.
    """

    def __init__(self, spark: SparkSession, path: str, table: str, buckets: int = 64):
        self.spark, self.table, self.buckets = spark, table, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, batch: DataFrame) -> None:
        """Add the digests of ``batch`` (digest, keep_id) that the index lacks."""
        fresh = batch.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        (landed(fresh, "new-digests")
         .repartition(self.buckets, "digest").sortWithinPartitions("digest")
         .write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))


def _digest() -> Column:
    """The SHA-256 of the column ``text``."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The verdict on every row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    ``group_size`` counts the rows of this batch with the text.  Running the
    same batch again gives the same verdicts and adds nothing to the index.
    """
    digests = landed(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                    _digest().alias("digest")),
        "digests")
    groups = digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    index.append(groups.select("digest", "keep_id"))
    # Written out, so that both sides of the join below are plain shuffles and
    # adaptive execution can split a digest that very many rows share.
    verdicts = landed(
        groups.select("digest", "group_size").join(index.rows().hint("merge"), "digest"),
        "digest-verdicts")
    return digests.join(verdicts, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def new_index(spark: SparkSession, buckets: int | None = None) -> DigestIndex:
    """An empty index of its own in the shared checkpoint folder."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return DigestIndex(spark, work_dir(spark, "digest-index"),
                       f"text_digests_{uuid.uuid4().hex[:12]}", buckets)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the equal document that stays, over an empty index."""
    return deduplicate(read_documents(spark, tables_dir), new_index(spark))


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """``docs`` with exactly one row of every text that no earlier batch stored in ``index``.

    That is one with the largest id, or without any if none has one.  The index is
    a new one unless given; running the same batch again keeps as many rows.
    """
    index = index or new_index(docs.sparkSession)
    # Ids can repeat or be null, so rows are told apart by a key that is written with them.
    key = free_name(docs, "_row")
    rows = landed(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-rows")
    groups = landed(
        rows.groupBy(_digest().alias("digest"))
        .agg(F.max(F.struct(F.col("doc_id").cast("long").alias("id"), F.col(key).alias("row"))).alias("last"))
        .select("digest", F.col("last.id").alias("last_id"), F.col("last.row").alias("last_row")),
        "last-rows")
    index.append(groups.select("digest", F.col("last_id").alias("keep_id")))
    kept = groups.join(index.rows().hint("merge"), "digest").where(F.col("last_id").eqNullSafe(F.col("keep_id")))
    return rows.join(kept.select(F.col("last_row").alias(key)).hint("merge"), key, "left_semi").drop(key)
