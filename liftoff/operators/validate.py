"""Parsing and required-field validation of landed documents.

A landed line is stored only when it is one JSON object whose key is a
non-empty string or number and whose payload list is absent or an array.  Each
rejected line carries the first reason it fails, in this order:

1. ``not a JSON object``
2. ``Missing or empty required field: <field>`` for the first required field
   that is absent or empty (JSON null, false, 0, "", [] or {})
3. ``bad id``: the key is present and not empty, but not a string or number
4. ``bad payloads``: the payload list is present but not an array
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.functions import expr, ident, sql_literal
from liftoff.functions.jsonfields import (
    array_length,
    field,
    is_empty,
    json_kind,
    key_text,
    parse_document,
)

DEFAULT_REQUIRED = ("id",)
NOT_OBJECT = "not a JSON object"
BAD_KEY = "bad id"
BAD_PAYLOADS = "bad payloads"
MISSING_PREFIX = "Missing or empty required field: "


def missing_field_reason(doc: str, required: Sequence[str]) -> str:
    """SQL for the message naming the first required field that is missing or
    empty, or NULL when all are present."""
    if not required:
        return "CAST(NULL AS STRING)"
    branches = " ".join(
        f"WHEN {is_empty(field(doc, name))} THEN {sql_literal(MISSING_PREFIX + name)}"
        for name in required
    )
    return f"(CASE {branches} END)"


def reject_reason(doc: str, key: str = "id", required: Sequence[str] = DEFAULT_REQUIRED,
                  count_field: str = "payloads") -> str:
    """SQL for the first reason a parsed document cannot be stored, or NULL."""
    fields = list(required) if key in required else [key, *required]
    kind = json_kind(field(doc, key))
    return (
        f"(CASE WHEN {doc} IS NULL THEN {sql_literal(NOT_OBJECT)}"
        f" WHEN {missing_field_reason(doc, fields)} IS NOT NULL"
        f" THEN {missing_field_reason(doc, fields)}"
        f" WHEN {kind} NOT IN ('string', 'number') THEN {sql_literal(BAD_KEY)}"
        f" WHEN {array_length(doc, count_field)} IS NULL THEN {sql_literal(BAD_PAYLOADS)} END)"
    )


def parse_documents(df: DataFrame, body: str = "body", doc: str = "doc") -> DataFrame:
    """Add ``doc``: the body parsed as a VARIANT object, NULL when it is not one.

    The parse is emitted by a generator (one row in, one row out), so a filter
    on ``doc`` later in the plan stays above it instead of parsing again.
    """
    parsed = F.inline(F.array(F.struct(expr(parse_document(ident(body))).alias(doc))))
    return df.select(*[c for c in df.columns if c != doc], parsed)


def classify_documents(df: DataFrame, body: str = "body", key: str = "id",
                       required: Sequence[str] = DEFAULT_REQUIRED,
                       count_field: str = "payloads", doc: str = "doc") -> DataFrame:
    """Add ``doc`` (parsed body), ``key`` (key text, NULL when rejected) and
    ``reject_reason`` (NULL for a storable document)."""
    parsed = parse_documents(df, body, doc)
    d = ident(doc)
    # The verdict comes out of a generator (one row in, one row out) so that a
    # later filter on it stays above it.  Pushed through a plain projection,
    # the filter would carry a copy of the JSON parse for every field test in
    # the reason, and filters do not share repeated subexpressions.
    verdict = F.inline(F.array(F.struct(
        expr(reject_reason(d, key, required, count_field)).alias("reject_reason"),
        expr(key_text(d, key)).alias("_key_text"))))
    return (
        parsed.select(*[c for c in parsed.columns if c != key], verdict)
        .withColumn(key, F.when(F.col("reject_reason").isNull(), F.col("_key_text")))
        .drop("_key_text")
    )


def valid_documents(classified: DataFrame) -> DataFrame:
    """Storable documents: the complement of ``rejected_documents``."""
    return classified.where("reject_reason IS NULL")


def rejected_documents(classified: DataFrame) -> DataFrame:
    """Documents that cannot be stored, each with the first reason it fails."""
    return classified.where("reject_reason IS NOT NULL")


def required_field_check(df: DataFrame, required: Sequence[str] = DEFAULT_REQUIRED,
                         body: str = "body") -> DataFrame:
    """For each body that is a JSON object, the message naming the first missing
    or empty required field (``reject_reason``), NULL when all pass."""
    parsed = parse_documents(df, body).where("doc IS NOT NULL")
    return parsed.withColumn("reject_reason", expr(missing_field_reason("doc", list(required))))


def rejection_summary(classified: DataFrame, source: str = "source_file",
                      landed: str = "landed_at") -> DataFrame:
    """Per reject reason: rejected lines, landing files they came from, and the
    first and last landing time, most frequent reason first.

    A grouped aggregation with a partial step, so its shuffle carries at most
    one row per reason and input partition.
    """
    rejected = rejected_documents(classified)
    return rejected.groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(source).alias("source_files"),
        F.min(landed).alias("first_landed_at"),
        F.max(landed).alias("last_landed_at"),
    ).orderBy(F.col("lines").desc(), F.col("reject_reason").asc())
