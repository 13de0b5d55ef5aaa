"""Logged polls of the latest-launch endpoint as launch documents.

A poll yields a document only when it got a 2xx status and its body is one
JSON object (content type is not checked).  Failed polls give no document and
carry a reason: 'no response', 'http <status>' or 'bad body'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.functions import expr
from liftoff.functions.jsonfields import key_text, parse_document

POLL_ORDER = ("polled_at", "poll_id")


def poll_documents(polls: DataFrame, key: str = "id") -> DataFrame:
    """Every poll with ``fetched``, its document key (``id``) and ``failure``."""
    ok = "(status_code BETWEEN 200 AND 299)"
    parsed = polls.withColumn("_doc", expr(f"CASE WHEN {ok} THEN {parse_document('body')} END"))
    return parsed.select(
        "*",
        expr("_doc IS NOT NULL").alias("fetched"),
        expr(key_text("_doc", key)).alias(key),
        expr(
            "CASE WHEN _doc IS NOT NULL THEN NULL"
            " WHEN status_code IS NULL THEN 'no response'"
            f" WHEN NOT {ok} THEN concat('http ', CAST(status_code AS STRING))"
            " ELSE 'bad body' END").alias("failure"),
    ).drop("_doc")


def fetched_documents(polls: DataFrame) -> DataFrame:
    """The successful polls only, as landed lines ordered by (polled_at, poll_id)."""
    return poll_documents(polls).where("fetched").drop("fetched", "failure", "id")


def poll_outcomes(polls: DataFrame) -> DataFrame:
    """Per endpoint and outcome ('fetched' or the failure reason): polls, the
    mean and longest request time, and the first and last poll time."""
    classified = poll_documents(polls).withColumn(
        "outcome", F.coalesce(F.col("failure"), F.lit("fetched")))
    return classified.groupBy("url", "outcome").agg(
        F.count(F.lit(1)).alias("polls"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    ).orderBy("url", F.col("polls").desc(), "outcome")
