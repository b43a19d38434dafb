"""Queries over the raw document table: views, searches, counts, dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglark.functions.network import ipv4_to_int
from loglark.operators.range_join import range_join
from loglark.operators.views import (
    document_fields,
    first_feed_view as _first_feed_view,
    raw_logs_view as _raw_logs_view,
    search_documents,
    search_gamers,
)
from loglark.plans.common import IPV4_TO_INT_SQL, RAW_DOCUMENT_FIELDS_SQL, RAW_LOGS_VIEW_SQL, start
from loglark.session import configure
from loglark.sources import tables
from loglark.schemas import DEDUPED_DOCUMENTS
from loglark.storage import Table


def raw_logs_view(spark: SparkSession, folder: str) -> DataFrame:
    """Later-feed documents with their fields as typed columns."""
    configure(spark)
    return _raw_logs_view(tables.game_logs(spark, folder))


def first_feed_view(spark: SparkSession, folder: str) -> DataFrame:
    """Older-feed documents (carrying ``agent``) with their fields as columns."""
    configure(spark)
    return _first_feed_view(tables.game_logs(spark, folder))


def view_hidden_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, view rows and how many the view hides, in one pass."""
    configure(spark)
    fields = document_fields(tables.game_logs(spark, folder))
    counts = fields.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("ip_address").alias("view_rows"),
    )
    return counts.select("raw_rows", "view_rows", (F.col("raw_rows") - F.col("view_rows")).alias("hidden"))


def parsed_time_count(spark: SparkSession, folder: str) -> DataFrame:
    """View rows whose event time parses, and the others."""
    view = raw_logs_view(spark, folder)
    return view.agg(
        F.count("datetime_iso8601").alias("typed"),
        F.sum(F.when(F.col("datetime_iso8601").isNull(), 1).otherwise(0)).cast("bigint").alias("untyped"),
    ).select("typed", F.coalesce("untyped", F.lit(0)).alias("untyped"))


def gamer_search(spark: SparkSession, folder: str, fragment: str = "wraith") -> DataFrame:
    """Later-feed events of handles containing ``fragment``, ignoring case."""
    view = raw_logs_view(spark, folder)
    return search_gamers(view, fragment).select("ip_address", "datetime_iso8601", "user_event", "user_login")


def document_search(spark: SparkSession, folder: str, fragment: str = "n/a") -> DataFrame:
    """Raw documents whose stored text contains ``fragment`` (case-sensitive)."""
    configure(spark)
    return search_documents(tables.game_logs(spark, folder), fragment).select("raw_log")


def dedupe_raw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the raw table with one row per distinct document text and the
    number of copies; the result is written and read back."""
    root = start(spark, "dedupe_raw_documents")
    counted = tables.game_logs(spark, folder).groupBy("raw_log").agg(F.count(F.lit(1)).alias("copies"))
    table = Table(spark, f"{root}/raw/game_logs_deduped", DEDUPED_DOCUMENTS)
    table.replace(counted)
    return table.read()


def address_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw documents per state of their address field, with their share.

    Categories in order: missing, null, empty, ipv6, malformed, unmatched,
    matched. Containment is resolved once per distinct valid address.
    """
    configure(spark)
    fields = document_fields(tables.game_logs(spark, folder))
    # A JSON null and a missing key both read as NULL; only for those rows is
    # the document's key list read to tell them apart.
    has_key = F.when(
        F.col("ip_address").isNull(), F.array_contains(F.json_object_keys("raw_log"), "ip_address")
    ).otherwise(True)
    docs = fields.select(F.col("ip_address").alias("ip"), has_key.alias("has_key")).withColumn(
        "ip_int", ipv4_to_int(F.col("ip"))
    )
    addresses = docs.where(F.col("ip_int").isNotNull()).select("ip_int").distinct()
    ranges = tables.ip_ranges(spark, folder).select("start_ip_int", "end_ip_int")
    covered = range_join(addresses, ranges, "ip_int", "start_ip_int", "end_ip_int").select("ip_int").distinct()
    covered = covered.withColumn("in_range", F.lit(True))
    # Counted per address before the join: documents without a valid address
    # share the NULL key and would otherwise all meet in one task.
    docs = docs.groupBy("ip", "has_key", "ip_int").agg(F.count(F.lit(1)).alias("n"))
    labelled = docs.join(covered, "ip_int", "left").select(
        "n",
        F.when(F.col("ip").isNull() & ~F.col("has_key"), "missing")
        .when(F.col("ip").isNull(), "null")
        .when(F.col("ip") == "", "empty")
        .when(F.col("ip").contains(":"), "ipv6")
        .when(F.col("ip_int").isNull(), "malformed")
        .when(F.col("in_range").isNull(), "unmatched")
        .otherwise("matched")
        .alias("category"),
    )
    counts = labelled.groupBy("category").agg(F.sum("n").alias("docs"))
    # At most seven category rows, so a window over all of them is cheap.
    total = F.sum("docs").over(Window.partitionBy())
    return counts.select("category", "docs", (F.col("docs") / total).alias("share"))


VIEW_HIDDEN_COUNT_SQL = f"""
SELECT count(*) AS raw_rows, count(ip_address) AS view_rows, count(*) - count(ip_address) AS hidden
FROM ({RAW_DOCUMENT_FIELDS_SQL}) AS d
"""

PARSED_TIME_COUNT_SQL = f"""
SELECT count(datetime_iso8601) AS typed, count(*) - count(datetime_iso8601) AS untyped
FROM ({RAW_LOGS_VIEW_SQL}) AS v
"""

GAMER_SEARCH_SQL = f"""
SELECT ip_address, datetime_iso8601, user_event, user_login FROM ({RAW_LOGS_VIEW_SQL}) AS v
WHERE contains(lower(user_login), 'wraith')
"""

DOCUMENT_SEARCH_SQL = "SELECT raw_log FROM game_logs WHERE contains(raw_log, 'n/a')"

DEDUPE_RAW_DOCUMENTS_SQL = "SELECT raw_log, count(*) AS copies FROM game_logs GROUP BY raw_log"

FIRST_FEED_VIEW_SQL = f"""
SELECT agent, datetime_iso8601, user_event, user_login, raw_log
FROM ({RAW_DOCUMENT_FIELDS_SQL}) AS d WHERE agent IS NOT NULL
"""

ADDRESS_QUALITY_REPORT_SQL = f"""
WITH d AS (
  SELECT json_extract_string(raw_log, '$.ip_address') AS ip, json_exists(raw_log, '$.ip_address') AS has_key,
         {IPV4_TO_INT_SQL.format(ip="json_extract_string(raw_log, '$.ip_address')")} AS ip_int
  FROM game_logs),
c AS (
  SELECT CASE WHEN NOT has_key THEN 'missing' WHEN ip IS NULL THEN 'null' WHEN ip = '' THEN 'empty'
              WHEN contains(ip, ':') THEN 'ipv6' WHEN ip_int IS NULL THEN 'malformed'
              WHEN NOT EXISTS (SELECT 1 FROM ip_ranges AS r WHERE d.ip_int BETWEEN r.start_ip_int AND r.end_ip_int)
              THEN 'unmatched' ELSE 'matched' END AS category
  FROM d)
SELECT category, count(*) AS docs, count(*) / sum(count(*)) OVER () AS share FROM c GROUP BY category
"""
