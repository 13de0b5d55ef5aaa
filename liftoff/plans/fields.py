"""Typed projection of the document fields the reports read.

Fields come from the stored JSON document (``raw_data``), parsed once per row.
In strict mode an unreadable date or outcome fails the query, as a cast would
in the database; tolerant mode reads such values as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftoff.functions import expr, ident
from liftoff.functions.casts import boolean_of_word, checked, normalized_word, to_timestamp_ntz
from liftoff.functions.jsonfields import array_length, field_json, field_text, parse_document
from liftoff.schema import DELAY, KEY, MASS, RAW

FIELD_COLUMNS = ("id", "mission_name", "launch_ts", "launch_year", "success", "launch_site",
                 "payload_count")


def launch_fields(stored: DataFrame, strict: bool = True, raw: str = RAW) -> DataFrame:
    """One row per stored launch with its typed fields and both measures.

    Columns: id, mission_name, launch_ts, launch_year, success, launch_site
    (site as text), site_key (site as compact JSON: 'null' for JSON null, NULL
    when absent), payload_count, and the two integer measure columns.
    """
    parsed = stored.select(
        KEY, MASS, DELAY, expr(parse_document(ident(raw))).alias("_doc"))
    texts = parsed.select(
        KEY, MASS, DELAY,
        expr(field_text("_doc", "name")).alias("mission_name"),
        expr(field_text("_doc", "date_utc")).alias("_date_text"),
        expr(field_text("_doc", "success")).alias("_success_text"),
        expr(field_text("_doc", "launchpad")).alias("launch_site"),
        expr(field_json("_doc", "launchpad")).alias("site_key"),
        expr(array_length("_doc", "payloads")).alias("payload_count"),
    )
    # Each reading is computed once, in its own projection; the strict check
    # then only compares the result with its text.
    read = texts.select(
        "*",
        expr(to_timestamp_ntz("_date_text")).alias("_ts"),
        expr(boolean_of_word(normalized_word("_success_text"))).alias("_flag"),
    )
    ts = checked("_ts", "_date_text", "timestamp") if strict else "_ts"
    flag = checked("_flag", "_success_text", "boolean") if strict else "_flag"
    typed = read.select(
        KEY, "mission_name", expr(ts).alias("launch_ts"), expr(flag).alias("success"),
        "launch_site", "site_key", "payload_count", MASS, DELAY,
    )
    return typed.select(
        KEY, "mission_name", "launch_ts", expr("year(launch_ts)").alias("launch_year"),
        "success", "launch_site", "site_key", "payload_count", MASS, DELAY,
    )


def extract_json_fields(stored: DataFrame, strict: bool = True) -> DataFrame:
    """The typed fields only: id, mission_name, launch_ts, launch_year, success,
    launch_site, payload_count."""
    return launch_fields(stored, strict).select(*FIELD_COLUMNS)


def launch_site_values(stored: DataFrame, raw: str = RAW) -> DataFrame:
    """Each launch's site as JSON (``site_json``) and as plain text (``site_text``)."""
    parsed = stored.select(KEY, expr(parse_document(ident(raw))).alias("_doc"))
    return parsed.select(
        KEY,
        expr(field_json("_doc", "launchpad")).alias("site_json"),
        expr(field_text("_doc", "launchpad")).alias("site_text"),
    )
