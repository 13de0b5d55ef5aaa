"""Fixed schema of the stored launch table and of the typed launch projection."""

from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "id"
FETCHED_AT = "fetched_at_timestamp"
MASS = "simulated_total_payload_mass_kg"
DELAY = "simulated_delay_minutes"
RAW = "raw_data"

# Column order of the stored table.
STORED_COLUMNS = (KEY, FETCHED_AT, MASS, DELAY, RAW)

STORED_SCHEMA = StructType(
    [
        StructField(KEY, StringType(), False),
        StructField(FETCHED_AT, TimestampNTZType(), True),
        StructField(MASS, IntegerType(), True),
        StructField(DELAY, IntegerType(), True),
        StructField(RAW, StringType(), True),
    ]
)

STORED_DDL = (
    f"{KEY} STRING NOT NULL, {FETCHED_AT} TIMESTAMP_NTZ, {MASS} INT, "
    f"{DELAY} INT, {RAW} STRING"
)

# Keys that ingestion writes into every stored document.
INJECTED_KEYS = (FETCHED_AT, MASS, DELAY)
