"""Schemas of the pipeline's tables and their declared column limits."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw layer: one JSON event document per row.
RAW_DOCUMENTS = _schema(("raw_log", StringType()))

# The same as stored: loads of line files keep each line with its file, and
# lines that hold no document are marked instead of being written elsewhere.
STORED_DOCUMENTS = _schema(*[(f.name, f.dataType) for f in RAW_DOCUMENTS], ("file_name", StringType()), ("rejected", BooleanType()))

# Raw layer rebuilt without repeats: each distinct text and its copy count.
DEDUPED_DOCUMENTS = _schema(("raw_log", StringType()), ("copies", LongType()))

# Typed layer with file lineage.
TYPED_LINEAGE = _schema(
    ("log_file_name", StringType()),
    ("log_file_row_id", LongType()),
    ("load_ltz", TimestampType()),
    ("datetime_iso8601", TimestampNTZType()),
    ("user_event", StringType()),
    ("user_login", StringType()),
    ("ip_address", StringType()),
)

# Declared text limits of the typed layer, in characters (code points).
TYPED_LIMITS = {"log_file_name": 200, "user_event": 25, "user_login": 200, "ip_address": 200}

# Enhanced layer: one geolocated, localised event per row.
ENRICHED = _schema(
    ("ip_address", StringType()),
    ("gamer_name", StringType()),
    ("game_event_name", StringType()),
    ("game_event_utc", TimestampNTZType()),
    ("city", StringType()),
    ("region", StringType()),
    ("country", StringType()),
    ("gamer_ltz_name", StringType()),
    ("game_event_ltz", TimestampNTZType()),
    ("dow_name", StringType()),
    ("tod_name", StringType()),
)

# Geolocation ranges: inclusive bounds, the /16 block of the start, and a place.
IP_RANGES = _schema(
    ("start_ip_int", LongType()),
    ("end_ip_int", LongType()),
    ("join_key", LongType()),
    ("start_ip", StringType()),
    ("end_ip", StringType()),
    ("city", StringType()),
    ("region", StringType()),
    ("country", StringType()),
    ("postal", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("timezone", StringType()),
)

# Identity of an event: the insert-only merge key.
EVENT_KEY = ("gamer_name", "game_event_name", "game_event_utc")

# Record of which landed files a load has seen.
FILE_LOAD_LOG = _schema(
    ("file_name", StringType()),
    ("landed_at", TimestampType()),
    ("load_ltz", TimestampType()),
    ("records", LongType()),
    ("parsed", BooleanType()),
)

# One row per pipeline step run.
RUN_LOG = _schema(
    ("step", StringType()),
    ("pass_number", LongType()),
    ("started", TimestampType()),
    ("finished", TimestampType()),
    ("state", StringType()),
    ("rows_written", LongType()),
)

# Runs of scheduled steps, as the warehouse keeps them.
TASK_HISTORY = _schema(
    ("run_id", LongType()),
    ("query_id", StringType()),
    ("task_name", StringType()),
    ("database_name", StringType()),
    ("schema_name", StringType()),
    ("state", StringType()),
    ("scheduled_from", StringType()),
    ("scheduled_time", TimestampType()),
    ("query_start_time", TimestampType()),
    ("completed_time", TimestampType()),
    ("error_message", StringType()),
    ("attempt_number", IntegerType()),
)

# One row per data-quality check.
CHECK_RESULT = _schema(
    ("step", StringType()),
    ("passed", BooleanType()),
    ("actual", LongType()),
    ("expected", LongType()),
    ("description", StringType()),
)
