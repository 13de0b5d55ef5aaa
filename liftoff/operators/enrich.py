"""Enrichment of valid documents into stored-table rows.

Each stored document gets the run's ingestion time and two synthetic measures:
payload mass (payload count times one draw between 2000 and 6000 kg) and delay
(one draw between 0 and 120 minutes).  The document keeps each measure to two
decimals (halves to even); the integer columns round that value half away from
zero, so 10.496 becomes 10.5 in the document and 11 in the column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from liftoff.functions import expr, ident, sql_literal
from liftoff.functions.draws import (
    DEFAULT_SEED,
    DELAY_RANGE,
    MASS_RANGE,
    delay_2dp,
    mass_2dp,
    to_int_half_up,
    uniform_draw,
)
from liftoff.functions.jsonfields import array_length, set_keys
from liftoff.schema import DELAY, FETCHED_AT, KEY, MASS, RAW, STORED_COLUMNS

DEFAULT_RUN_TIME = dt.datetime(2024, 1, 1, 0, 0, 0)


def run_time_literal(run_time: dt.datetime | str | None = None) -> tuple[str, str]:
    """SQL for the run time as TIMESTAMP_NTZ, and its ISO text.

    ``run_time`` is a naive UTC datetime (or ISO text); ``None`` means the
    default run time.  The ISO text has a 'T' separator, six fraction digits
    only when the fraction is not zero, and no zone suffix.
    """
    if run_time is None:
        run_time = DEFAULT_RUN_TIME
    if isinstance(run_time, str):
        run_time = dt.datetime.fromisoformat(run_time)
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(dt.timezone.utc).replace(tzinfo=None)
    text = run_time.isoformat()
    return f"CAST({sql_literal(text)} AS TIMESTAMP_NTZ)", text


def now_utc() -> dt.datetime:
    """The current UTC time as a naive datetime, for a live run."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def stamp_ingestion_time(df: DataFrame, run_time: dt.datetime | str | None = None) -> DataFrame:
    """Add ``fetched_at_timestamp`` (TIMESTAMP_NTZ) and ``fetched_at_text`` (ISO)."""
    ts_sql, text = run_time_literal(run_time)
    return df.withColumn(FETCHED_AT, expr(ts_sql)).withColumn(
        "fetched_at_text", expr(sql_literal(text)))


def add_draws(df: DataFrame, key: str = KEY, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``u_mass`` and ``u_delay``: the two repeatable draws of each key."""
    k = ident(key)
    return df.withColumn("u_mass", expr(uniform_draw(k, "mass", seed))).withColumn(
        "u_delay", expr(uniform_draw(k, "delay", seed)))


def add_payload_mass(df: DataFrame, doc: str = "doc", key: str = KEY, seed: int = DEFAULT_SEED,
                     count_field: str = "payloads",
                     mass_range: tuple[float, float] = MASS_RANGE) -> DataFrame:
    """Add ``payload_count``, ``mass_2dp`` (document value) and ``mass_kg`` (column)."""
    return (
        df.withColumn("payload_count", expr(array_length(ident(doc), count_field)))
        .withColumn("mass_2dp", expr(mass_2dp("payload_count", ident(key), seed, mass_range)))
        .withColumn("mass_kg", expr(to_int_half_up("mass_2dp")))
    )


def add_launch_delay(df: DataFrame, key: str = KEY, seed: int = DEFAULT_SEED,
                     delay_range: tuple[float, float] = DELAY_RANGE) -> DataFrame:
    """Add ``delay_2dp`` (document value) and ``delay_minutes`` (column)."""
    return df.withColumn("delay_2dp", expr(delay_2dp(ident(key), seed, delay_range))).withColumn(
        "delay_minutes", expr(to_int_half_up("delay_2dp")))


def enriched_document(doc: str, fetched_text_sql: str, mass_sql: str, delay_sql: str) -> str:
    """SQL for the stored JSON text: the document with the three keys set."""
    return set_keys(doc, {FETCHED_AT: fetched_text_sql, MASS: mass_sql, DELAY: delay_sql})


def to_stored_rows(valid: DataFrame, run_time: dt.datetime | str | None = None,
                   doc: str = "doc", key: str = KEY, seed: int = DEFAULT_SEED,
                   count_field: str = "payloads", keep: tuple[str, ...] = (),
                   mass_range: tuple[float, float] = MASS_RANGE,
                   delay_range: tuple[float, float] = DELAY_RANGE) -> DataFrame:
    """Shape valid, parsed documents into stored-table rows.

    ``keep`` names extra input columns to carry after the stored columns.
    """
    ts_sql, text = run_time_literal(run_time)
    enriched = add_launch_delay(
        add_payload_mass(valid, doc, key, seed, count_field, mass_range), key, seed, delay_range)
    raw = enriched_document(ident(doc), sql_literal(text), "mass_2dp", "delay_2dp")
    out = enriched.select(
        expr(ident(key)).alias(KEY),
        expr(ts_sql).alias(FETCHED_AT),
        expr("mass_kg").alias(MASS),
        expr("delay_minutes").alias(DELAY),
        expr(raw).alias(RAW),
        *[expr(ident(c)).alias(c) for c in keep],
    )
    return out.select(*STORED_COLUMNS, *keep)
