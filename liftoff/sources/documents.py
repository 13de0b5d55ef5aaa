"""Landed launch documents and their typed top-level fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.functions import expr
from liftoff.functions.casts import boolean_readable, is_true, timestamp_readable, to_boolean, to_timestamp_ntz
from liftoff.functions.jsonfields import array_length, field_text, key_text
from liftoff.operators.validate import parse_documents
from liftoff.session import configure_session

LANDED_COLUMNS = ("doc_seq", "landed_at", "source_file", "body")


def read_landed_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines stored as a table (doc_seq, landed_at, source_file, body)."""
    configure_session(spark)
    return spark.read.parquet(path)


JSON_LINES_ORDER = ("landed_at", "source_file", "block_start", "line_pos")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON Lines files as (landed_at, source_file, block_start, line_pos, body).

    Arrival order is ``JSON_LINES_ORDER``: the file's modification time, its
    path, the byte offset of the split the line was read in, then an id that
    grows with the line's position within that split.  (Splits of one large
    file may be read in any order, so the offset comes before the id.)  Pass
    it as ``order`` to ingestion; no global numbering (and so no single-task
    step) is needed.
    """
    configure_session(spark)
    return spark.read.text(path).select(
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_pos"),
        F.col("value").alias("body"),
    )


def typed_document_fields(df: DataFrame, body: str = "body", key: str = "id") -> DataFrame:
    """One row per line: is_object, key, name, date and success as text, site as
    text and payload count (0 when absent, NULL when not an array).  All fields
    are NULL when the body is not a JSON object."""
    parsed = parse_documents(df, body, "_doc")
    return parsed.select(
        *[c for c in df.columns if c != body],
        expr("_doc IS NOT NULL").alias("is_object"),
        expr(key_text("_doc", key)).alias(key),
        expr(field_text("_doc", "name")).alias("name"),
        expr(field_text("_doc", "date_utc")).alias("date_utc"),
        expr(field_text("_doc", "success")).alias("success"),
        expr(field_text("_doc", "launchpad")).alias("launchpad"),
        expr(f"CASE WHEN _doc IS NOT NULL THEN {array_length('_doc', 'payloads')} END")
        .alias("payload_count"),
    )


def success_flags(df: DataFrame, body: str = "body") -> DataFrame:
    """For each JSON object: raw success text, its boolean, whether it was
    readable, and whether it is true."""
    parsed = parse_documents(df, body, "_doc").where("_doc IS NOT NULL")
    texts = parsed.select(*[c for c in df.columns if c != body],
                          expr(field_text("_doc", "success")).alias("raw_success"))
    return texts.select(
        "*",
        expr(to_boolean("raw_success")).alias("success"),
        expr(boolean_readable("raw_success")).alias("readable"),
        expr(is_true("raw_success")).alias("is_true"),
    )


def launch_dates(df: DataFrame, body: str = "body") -> DataFrame:
    """For each JSON object: raw date text, zoneless timestamp, year, readable."""
    parsed = parse_documents(df, body, "_doc").where("_doc IS NOT NULL")
    texts = parsed.select(*[c for c in df.columns if c != body],
                          expr(field_text("_doc", "date_utc")).alias("raw_date"))
    with_ts = texts.withColumn("launch_ts", expr(to_timestamp_ntz("raw_date")))
    return with_ts.select(
        "*",
        expr("year(launch_ts)").alias("launch_year"),
        expr(timestamp_readable("raw_date")).alias("readable"),
    )


def payload_counts(df: DataFrame, body: str = "body") -> DataFrame:
    """For each JSON object: the payload count (0 absent, NULL unusable)."""
    parsed = parse_documents(df, body, "_doc").where("_doc IS NOT NULL")
    return parsed.select(*[c for c in df.columns if c != body],
                         expr(array_length("_doc", "payloads")).alias("payload_count"))


WHOLE_FILE_ORDER = ("landed_at", "source_file")


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed files holding one JSON document each, as (landed_at, source_file, body).

    Each file is one line of input, however many lines its text spans, as when
    every fetch of an endpoint is saved to its own file.  Arrival order is
    ``WHOLE_FILE_ORDER``: the file's modification time, then its path.
    """
    configure_session(spark)
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("body"),
    )
