"""Queries over landed files: loads into the raw and typed tables, in-place
scans, lineage checks, arrival lag and cross-feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.operators.deliveries import field_inventory, undelivered
from loglark.operators.enrich import enrich_logs
from loglark.operators.merge import merge_insert_only
from loglark.operators.views import document_fields, raw_logs_view
from loglark.plans.common import (
    ALL_FEED_DOCUMENTS_SQL,
    EVENT_TIME_SQL,
    LANDED_FILES_SQL,
    LANDED_RECORDS_SQL,
    RAW_LOGS_VIEW_SQL,
    TYPED_RECORDS_SQL,
    enriched_sql,
    start,
)
from loglark.schemas import EVENT_KEY
from loglark.session import configure
from loglark.sources import tables
from loglark.sources.landed import file_records, scan_json
from loglark.sources.lineage import TypedStore, conform_schema as _conform, load_typed
from loglark.sources.raw import RawStore, load_named_files as _load_named, load_new_files as _load_new
from loglark.sources.tables import EnrichedTable


def load_named_files(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Append the records of the named landed files to a raw table; by
    default every landed file is named. Returns the raw table."""
    root = start(spark, "load_named_files")
    files = tables.log_files(spark, folder)
    store = RawStore.at(spark, f"{root}/raw")
    if names is None:
        _load_named(files, files.select("file_name"), store)
    else:
        _load_named(files, names, store)
    return store.documents()


def load_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental load of every landed file not loaded before into a raw
    table, run twice (the rerun adds nothing); returns the raw table."""
    root = start(spark, "load_new_files")
    files = tables.log_files(spark, folder)
    store = RawStore.at(spark, f"{root}/raw")
    _load_new(files, store)
    _load_new(files, store)
    return store.documents()


def typed_lineage_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed file into the typed lineage table; returns it."""
    root = start(spark, "typed_lineage_load")
    store = TypedStore.at(spark, f"{root}/raw")
    load_typed(tables.log_files(spark, folder), store)
    return store.rows()


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Check every landed record against the typed table's declared schema,
    writing the failing ones to a quarantine table; returns the checks."""
    root = start(spark, "conform_schema")
    records = file_records(tables.log_files(spark, folder).select("file_name", "body"))
    checked = _conform(records)
    quarantine = checked.where(~F.col("ok"))
    quarantine.write.parquet(f"{root}/raw/_quarantine_checks")
    return checked


def stage_scan_json(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Records of landed files whose name starts with ``prefix``, read in
    place: ``file_name, position, record``."""
    configure(spark)
    return scan_json(tables.log_files(spark, folder), prefix)


def all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every event document of the raw table and of all landed files:
    ``source, file_name, raw_log``."""
    configure(spark)
    raw = tables.game_logs(spark, folder).select(
        F.lit("raw").alias("source"), F.lit(None).cast("string").alias("file_name"), "raw_log"
    )
    landed = file_records(tables.log_files(spark, folder).select("file_name", "body")).select(
        F.lit("file").alias("source"), "file_name", F.col("record").alias("raw_log")
    )
    return raw.unionByName(landed)


def all_feed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return all_documents(spark, folder)


def duplicate_events_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event keys (handle, event, time) delivered more than once across the
    raw table and the landed files."""
    fields = document_fields(all_documents(spark, folder), keep=("source",))
    key = ["user_login", "user_event", "datetime_iso8601"]
    complete = fields.where(F.col("user_login").isNotNull() & F.col("user_event").isNotNull()).where(
        F.col("datetime_iso8601").isNotNull()
    )
    return (
        complete.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("raw_log").alias("distinct_texts"),
            F.count_distinct("source").alias("sources"),
        )
        .where(F.col("copies") > 1)
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: records, oldest and newest event time, seconds from
    the newest event to landing, and records more than a day late."""
    configure(spark)
    files = tables.log_files(spark, folder)
    records = file_records(files.select("file_name", "landed_at", "body"), keep=("file_name", "landed_at"))
    fields = document_fields(records.withColumnRenamed("record", "raw_log"), keep=("file_name", "landed_at"))
    event = F.col("datetime_iso8601").cast("timestamp")
    late = (F.unix_micros("landed_at") - F.unix_micros(event)) > 86_400_000_000
    per_file = fields.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("datetime_iso8601").alias("oldest_event"),
        F.max("datetime_iso8601").alias("newest_event"),
        F.count(F.when(late, 1)).alias("late_records"),
    )
    return per_file.where(F.col("newest_event").isNotNull()).select(
        "file_name",
        "landed_at",
        "records",
        "oldest_event",
        "newest_event",
        F.timestamp_diff("SECOND", F.col("newest_event").cast("timestamp"), F.col("landed_at")).alias("lag_seconds"),
        "late_records",
    )


def late_event_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC landing date: files, records, records that arrived more than a
    day after their event time, and that share. Records without a usable
    time count as records but never as late. Files without records count as
    files; the share of a date without records is NULL."""
    configure(spark)
    files = tables.log_files(spark, folder)
    records = file_records(files.select("file_name", "landed_at", "body"), keep=("file_name", "landed_at"))
    fields = document_fields(records.withColumnRenamed("record", "raw_log"), keep=("file_name", "landed_at"))
    late = (F.unix_micros("landed_at") - F.unix_micros(F.col("datetime_iso8601").cast("timestamp"))) > 86_400_000_000
    date = F.to_date("landed_at").alias("landing_date")
    landed = files.groupBy(date).agg(F.count(F.lit(1)).alias("files"))
    daily = fields.groupBy(date).agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(late, 1)).alias("late_records")
    )
    return landed.join(daily, "landing_date", "left").select(
        "landing_date",
        "files",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("late_records", F.lit(0)).alias("late_records"),
        (F.col("late_records") / F.col("records")).alias("late_share"),
    )


def undelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record numbers that landed files should have delivered but did not, so
    that they can be requested again."""
    configure(spark)
    return undelivered(tables.log_files(spark, folder))


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Which keys the documents of both sources carry, with which type and
    since when, so that a changed feed is noticed before rows go missing."""
    return field_inventory(all_documents(spark, folder))


def approx_daily_active_gamers(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day: exact event count and an HLL sketch estimate of distinct
    gamers over both feeds. Sketches combine map-side, so the cost does not
    depend on how many events a gamer or a day has; with ``lg_config_k=14``
    the relative error is about 0.8%, and small counts are exact. Handles get
    a prefix because a sketch ignores empty texts."""
    fields = document_fields(all_documents(spark, folder))
    events = fields.where(F.col("user_login").isNotNull() & F.col("datetime_iso8601").isNotNull())
    daily = events.groupBy(F.to_date("datetime_iso8601").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_agg(F.concat(F.lit("="), "user_login"), lg_config_k).alias("_sketch"),
    )
    return daily.select("event_date", "events", F.hll_sketch_estimate("_sketch").alias("gamers"))


def reconcile_layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed files into a raw table, merge its view into an empty
    enriched table, and compare the row counts of each layer."""
    root = start(spark, "reconcile_layer_counts")
    files = tables.log_files(spark, folder)
    store = RawStore.at(spark, f"{root}/raw")
    _load_new(files, store)
    enriched = EnrichedTable(spark, f"{root}/enhanced/logs_enhanced")
    view = raw_logs_view(store.documents())
    merge_insert_only(enriched, enrich_logs(view, tables.ip_ranges(spark, folder)), EVENT_KEY)

    log = store.loaded_files()
    file_count = files.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("files").alias("layer"), "rows")
    record_count = log.where(F.col("parsed")).agg(F.sum("records").alias("rows")).select(
        F.lit("records").alias("layer"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
    raw_count = store.documents().agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("raw").alias("layer"), "rows"
    )
    view_count = view.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("view").alias("layer"), "rows")
    enriched_count = enriched.read().agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("enriched").alias("layer"), "rows"
    )
    layers = file_count.unionByName(record_count).unionByName(raw_count).unionByName(view_count)
    layers = layers.unionByName(enriched_count)
    # Five rows: the comparison with the previous layer is a small local step.
    counts = {row["layer"]: row["rows"] for row in layers.collect()}
    order = ["files", "records", "raw", "view", "enriched"]
    rows = []
    for i, layer in enumerate(order):
        previous = counts[order[i - 1]] if i else None
        if layer == "raw":
            ok = counts["raw"] == counts["records"]
        elif layer == "view":
            ok = counts["view"] <= counts["raw"]
        else:
            ok = True
        rows.append((layer, counts[layer], previous, ok))
    return spark.createDataFrame(rows, "layer string, rows bigint, expected_max bigint, ok boolean")


STAGE_SCAN_JSON_SQL = f"SELECT file_name, position, record FROM ({LANDED_RECORDS_SQL}) AS r"

LOAD_NAMED_FILES_SQL = f"SELECT record AS raw_log FROM ({LANDED_RECORDS_SQL}) AS r"

LOAD_NEW_FILES_SQL = LOAD_NAMED_FILES_SQL

CONFORM_SCHEMA_SQL = f"""
SELECT file_name, position, problem IS NULL AS ok, problem FROM (
  SELECT file_name, position,
         CASE WHEN time_text IS NOT NULL AND ({EVENT_TIME_SQL.format(t="time_text")}) IS NULL THEN 'bad_time'
              WHEN length(user_event) > 25 THEN 'event_too_long'
              WHEN length(user_login) > 200 THEN 'login_too_long'
              WHEN length(ip_address) > 200 THEN 'address_too_long' END AS problem
  FROM (SELECT file_name, position, json_extract_string(record, '$.datetime_iso8601') AS time_text,
               json_extract_string(record, '$.user_event') AS user_event,
               json_extract_string(record, '$.user_login') AS user_login,
               json_extract_string(record, '$.ip_address') AS ip_address
        FROM ({LANDED_RECORDS_SQL}) AS r) AS x) AS y
"""

ALL_FEED_FIELDS_SQL = f"""
SELECT source, raw_log,
       json_extract_string(raw_log, '$.user_login') AS user_login,
       json_extract_string(raw_log, '$.user_event') AS user_event,
       {EVENT_TIME_SQL.format(t="json_extract_string(raw_log, '$.datetime_iso8601')")} AS datetime_iso8601
FROM ({ALL_FEED_DOCUMENTS_SQL}) AS a
"""

DUPLICATE_EVENTS_REPORT_SQL = f"""
SELECT user_login, user_event, datetime_iso8601, count(*) AS copies,
       count(DISTINCT raw_log) AS distinct_texts, count(DISTINCT source) AS sources
FROM ({ALL_FEED_FIELDS_SQL}) AS f
WHERE user_login IS NOT NULL AND user_event IS NOT NULL AND datetime_iso8601 IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT file_name, landed_at, count(*) AS records, min(t) AS oldest_event, max(t) AS newest_event,
       date_sub('second', timezone('UTC', max(t)), landed_at) AS lag_seconds,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(timezone('UTC', t)) > 86400000000) AS late_records
FROM (SELECT file_name, landed_at,
             {EVENT_TIME_SQL.format(t="json_extract_string(record, '$.datetime_iso8601')")} AS t
      FROM ({LANDED_RECORDS_SQL}) AS r) AS x
GROUP BY file_name, landed_at HAVING max(t) IS NOT NULL
"""

TYPED_LINEAGE_LOAD_SQL = TYPED_RECORDS_SQL

LATE_EVENT_SHARE_SQL = f"""
SELECT landing_date, files, coalesce(records, 0) AS records, coalesce(late_records, 0) AS late_records, late_share
FROM (SELECT CAST(landed_at AS DATE) AS landing_date, count(*) AS files FROM log_files GROUP BY 1) AS f
LEFT JOIN (
SELECT CAST(landed_at AS DATE) AS landing_date, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(timezone('UTC', t)) > 86400000000) AS late_records,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(timezone('UTC', t)) > 86400000000) / count(*)
         AS late_share
FROM (SELECT file_name, landed_at,
             {EVENT_TIME_SQL.format(t="json_extract_string(record, '$.datetime_iso8601')")} AS t
      FROM ({LANDED_RECORDS_SQL}) AS r) AS x
GROUP BY 1) AS d USING (landing_date)
"""

RECONCILE_LAYER_COUNTS_SQL = f"""
WITH f AS ({LANDED_FILES_SQL}),
r AS (SELECT record AS raw_log FROM ({LANDED_RECORDS_SQL}) AS x),
v AS (SELECT * FROM r WHERE json_extract_string(raw_log, '$.ip_address') IS NOT NULL),
counts AS (
  SELECT 'files' AS layer, 1 AS step, (SELECT count(*) FROM log_files) AS n
  UNION ALL SELECT 'records', 2,
    (SELECT sum(CASE WHEN is_array THEN json_array_length(body) ELSE len(lines) END) FROM f WHERE parsed)
  UNION ALL SELECT 'raw', 3, (SELECT count(*) FROM r)
  UNION ALL SELECT 'view', 4, (SELECT count(*) FROM v)
  UNION ALL SELECT 'enriched', 5,
    (SELECT count(*) FROM ({enriched_sql(RAW_LOGS_VIEW_SQL.replace("FROM game_logs", "FROM r"))}) AS e))
SELECT layer, CAST(n AS BIGINT) AS rows, CAST(lag(n) OVER (ORDER BY step) AS BIGINT) AS expected_max,
       CASE layer WHEN 'raw' THEN n = lag(n) OVER (ORDER BY step)
                  WHEN 'view' THEN n <= lag(n) OVER (ORDER BY step) ELSE true END AS ok
FROM counts
"""

UNDELIVERED_RECORDS_SQL = f"""
WITH n AS (
  SELECT TRY_CAST(regexp_extract(file_name, 'logs_([0-9]+)_([0-9]+)_[0-9]+_[0-9]+_[0-9]+\\.json$', 1) AS BIGINT) AS a,
         TRY_CAST(regexp_extract(file_name, 'logs_([0-9]+)_([0-9]+)_[0-9]+_[0-9]+_[0-9]+\\.json$', 2) AS BIGINT) AS b,
         CASE WHEN NOT parsed THEN 0 WHEN is_array THEN json_array_length(body) ELSE len(lines) END AS records
  FROM ({LANDED_FILES_SQL}) AS f),
p AS (SELECT a, b, max(records) AS received FROM n WHERE a <= b GROUP BY 1, 2),
g AS (SELECT max(b) OVER (ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1 AS lo, a - 1 AS hi FROM p)
SELECT a AS first_record, b AS last_record, 'incomplete' AS problem, b - a + 1 AS promised, CAST(received AS BIGINT) AS received
FROM p WHERE received < b - a + 1
UNION ALL SELECT lo, hi, 'no_file', hi - lo + 1, 0 FROM g WHERE lo <= hi
"""

FEED_SCHEMA_DRIFT_SQL = f"""
WITH d AS (SELECT source, raw_log, datetime_iso8601 AS t FROM ({ALL_FEED_FIELDS_SQL}) AS a WHERE json_type(raw_log) = 'OBJECT'),
k AS (SELECT source, t, e.key AS field, e.type AS type FROM d, json_each(d.raw_log) AS e)
SELECT source, field,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS docs, min(t) AS first_event, max(t) AS last_event
FROM k GROUP BY 1, 2, 3
"""
