"""Queries over the enriched events and the geolocation dimension.

Each function takes ``(spark, folder)`` where ``folder`` holds the input
tables as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.functions.localtime import render_in_zones as _render
from loglark.functions.network import ipv4_to_int
from loglark.operators.enrich import geolocate, normalize_addresses, repeated_local_times
from loglark.operators.enrich import unmatched_events as _unmatched
from loglark.operators.range_join import range_join
from loglark.operators.views import raw_logs_view
from loglark.plans.common import (
    ENRICHED_EVENTS_SQL,
    IPV4_TO_INT_SQL,
    RAW_LOGS_VIEW_SQL,
    enriched_events,
    start,
)
from loglark.session import configure
from loglark.sources import tables
from loglark.sources.tables import EnrichedTable

DEFAULT_ZONES = ("UTC", "Africa/Nairobi", "Pacific/Funafuti", "Asia/Ho_Chi_Minh")


def build_logs_enhanced(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every later-feed event and store the enriched table (replacing
    any earlier version); returns the stored table."""
    root = start(spark, "build_logs_enhanced")
    table = EnrichedTable(spark, f"{root}/enhanced/logs_enhanced")
    table.replace(enriched_events(spark, folder))
    return table.read()


def saturday_evening_count(spark: SparkSession, folder: str, handle_suffix: str | None = None) -> DataFrame:
    """Events on a Saturday early evening (local hours 19-20) in the gamer's
    own zone, optionally only for handles ending with ``handle_suffix``."""
    rows = enriched_events(spark, folder).where(
        (F.col("dow_name") == "Sat") & (F.col("tod_name") == "Early evening")
    )
    if handle_suffix is not None:
        rows = rows.where(F.col("gamer_name").endswith(handle_suffix))
    return rows.agg(F.count(F.lit(1)).alias("events"))


def preview_rows(spark: SparkSession, folder: str, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` enriched rows; with ``order_by``, the first ``n`` in that order."""
    rows = enriched_events(spark, folder)
    if order_by:
        rows = rows.orderBy(*order_by)
    return rows.limit(n)


def events_by_weekday_tod(spark: SparkSession, folder: str) -> DataFrame:
    """Event and distinct-gamer counts per local weekday and time of day."""
    return (
        enriched_events(spark, folder)
        .groupBy("dow_name", "tod_name")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("gamer_name").alias("gamers"))
    )


def daily_events_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Event and distinct-gamer counts per local calendar date and country."""
    return (
        enriched_events(spark, folder)
        .withColumn("local_date", F.to_date("game_event_ltz"))
        .groupBy("local_date", "country")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("gamer_name").alias("gamers"))
    )


def normalize_addresses_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every later-feed row with its numeric address and /16 block."""
    configure(spark)
    view = raw_logs_view(tables.game_logs(spark, folder))
    return normalize_addresses(view).select("ip_address", "user_login", "datetime_iso8601", "ip_int", "ip_block")


def geolocate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each later-feed event with a valid address paired with every range
    holding it (time not required)."""
    configure(spark)
    view = raw_logs_view(tables.game_logs(spark, folder)).select(
        "ip_address", "user_login", "user_event", "datetime_iso8601"
    )
    located = geolocate(view, tables.ip_ranges(spark, folder))
    return located.select(
        "ip_address", "ip_int", "user_login", "user_event", "datetime_iso8601",
        "start_ip_int", "city", "region", "country", "timezone",
    )


def address_lookup(spark: SparkSession, folder: str, address: str = "150.108.170.1") -> DataFrame:
    """Ranges containing one dotted IPv4 address (none if it is invalid).

    The address is turned into its integer once; the containment test is
    then a filter with literal bounds, pushed down to the Parquet scan so
    row groups whose start values lie above the address are skipped.
    """
    configure(spark)
    value = spark.range(1).select(ipv4_to_int(F.lit(address)).alias("v")).first().v
    ranges = tables.ip_ranges(spark, folder)
    if value is None:
        ranges = ranges.where(F.lit(False))
    else:
        ranges = ranges.where((F.col("start_ip_int") <= value) & (F.col("end_ip_int") >= value))
    return ranges.select("start_ip_int", "end_ip_int", "city", "region", "country", "timezone")


def render_in_zones(spark: SparkSession, folder: str, zones: tuple[str, ...] = DEFAULT_ZONES) -> DataFrame:
    """Each timed later-feed event on the wall clocks of ``zones``."""
    configure(spark)
    view = raw_logs_view(tables.game_logs(spark, folder)).where(F.col("datetime_iso8601").isNotNull())
    events = view.select("user_login", F.col("datetime_iso8601").alias("event_utc"))
    return _render(events, "event_utc", zones).select("user_login", "event_utc", "zone", "local_time", "local_dow")


def unmatched_events(spark: SparkSession, folder: str) -> DataFrame:
    """Later-feed rows the enrichment drops, with the reason."""
    configure(spark)
    view = raw_logs_view(tables.game_logs(spark, folder))
    return _unmatched(view, tables.ip_ranges(spark, folder))


def enrichment_daylight_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows whose local time falls in an hour that occurs twice on
    that date in their zone (clocks going back)."""
    return repeated_local_times(enriched_events(spark, folder))


def stale_geolocation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the existing enriched table whose place or zone matches no
    current range holding their address, or whose address is in no range."""
    configure(spark)
    base = tables.logs_enhanced_base(spark, folder)
    ranges = tables.ip_ranges(spark, folder).select("start_ip_int", "end_ip_int", "city", "country", "timezone")
    rows = base.withColumn("ip_int", ipv4_to_int(F.col("ip_address"))).where(F.col("ip_int").isNotNull())
    # Resolve each distinct (address, place) once, then join the verdicts back.
    keys = rows.select("ip_int", "city", "country", "gamer_ltz_name").distinct()
    renamed = ranges.select(
        "start_ip_int", "end_ip_int",
        F.col("city").alias("r_city"), F.col("country").alias("r_country"), F.col("timezone").alias("r_timezone"),
    )
    hits = range_join(keys, renamed, "ip_int", "start_ip_int", "end_ip_int")
    same = (
        F.col("city").eqNullSafe(F.col("r_city"))
        & F.col("country").eqNullSafe(F.col("r_country"))
        & F.col("gamer_ltz_name").eqNullSafe(F.col("r_timezone"))
    )
    place = ("ip_int", "city", "country", "gamer_ltz_name")
    verdicts = hits.groupBy(*place).agg(
        F.max(same).alias("agrees"),
        F.min_by(F.struct("r_city", "r_timezone"), F.col("start_ip_int")).alias("current"),
    )
    verdicts = verdicts.select(*[F.col(c).alias("v_" + c) for c in place], "agrees", "current")
    joined = rows.join(verdicts, [F.col(c).eqNullSafe(F.col("v_" + c)) for c in place], "left")
    stale = joined.where(F.col("agrees").isNull() | ~F.col("agrees"))
    return stale.select(
        "ip_address", "gamer_name", "game_event_utc", "city", "gamer_ltz_name",
        F.col("current.r_city").alias("current_city"), F.col("current.r_timezone").alias("current_timezone"),
    )


def overlapping_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of ranges sharing at least one address, with the shared count.

    A self range join: each range's start is matched against the other
    ranges holding it, using the same bucketed join as the enrichment.
    """
    configure(spark)
    ranges = tables.ip_ranges(spark, folder).select("start_ip_int", "end_ip_int")
    starts = ranges.select(F.col("start_ip_int").alias("b_start"), F.col("end_ip_int").alias("b_end"))
    holders = ranges.select(F.col("start_ip_int").alias("a_start"), F.col("end_ip_int").alias("a_end"))
    pairs = range_join(starts, holders, "b_start", "a_start", "a_end").where(F.col("a_start") < F.col("b_start"))
    return pairs.select(
        "a_start", "a_end", "b_start", "b_end",
        (F.least("a_end", "b_end") - F.col("b_start") + 1).alias("shared"),
    )


def range_block_span(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges covering more than one /16 block, which a lookup keyed by the
    stored block alone would miss."""
    configure(spark)
    ranges = tables.ip_ranges(spark, folder)
    first = F.shiftright("start_ip_int", 16)
    last = F.shiftright("end_ip_int", 16)
    return ranges.where(last > first).select(
        "start_ip_int", "end_ip_int", "join_key",
        (last - first + 1).alias("blocks"),
        F.coalesce(F.col("join_key") == first, F.lit(False)).alias("key_matches"),
    )


__all__ = [
    "address_lookup",
    "build_logs_enhanced",
    "daily_events_by_country",
    "enrichment_daylight_audit",
    "events_by_weekday_tod",
    "geolocate_events",
    "normalize_addresses_query",
    "overlapping_ranges",
    "preview_rows",
    "range_block_span",
    "render_in_zones",
    "saturday_evening_count",
    "stale_geolocation_rows",
    "unmatched_events",
]


_VIEW_WITH_INT_SQL = f"SELECT *, {IPV4_TO_INT_SQL.format(ip='ip_address')} AS ip_int FROM ({RAW_LOGS_VIEW_SQL}) AS w"

SATURDAY_EVENING_COUNT_SQL = f"""
SELECT count(*) AS events FROM ({ENRICHED_EVENTS_SQL}) AS e
WHERE dow_name = 'Sat' AND tod_name = 'Early evening'
"""

EVENTS_BY_WEEKDAY_TOD_SQL = f"""
SELECT dow_name, tod_name, count(*) AS events, count(DISTINCT gamer_name) AS gamers
FROM ({ENRICHED_EVENTS_SQL}) AS e GROUP BY 1, 2
"""

DAILY_EVENTS_BY_COUNTRY_SQL = f"""
SELECT CAST(game_event_ltz AS DATE) AS local_date, country, count(*) AS events,
       count(DISTINCT gamer_name) AS gamers
FROM ({ENRICHED_EVENTS_SQL}) AS e GROUP BY 1, 2
"""

NORMALIZE_ADDRESSES_SQL = f"""
SELECT ip_address, user_login, datetime_iso8601, ip_int, ip_int // 65536 AS ip_block FROM ({_VIEW_WITH_INT_SQL}) AS v
"""

GEOLOCATE_EVENTS_SQL = f"""
SELECT v.ip_address, v.ip_int, v.user_login, v.user_event, v.datetime_iso8601,
       r.start_ip_int, r.city, r.region, r.country, r.timezone
FROM ({_VIEW_WITH_INT_SQL}) AS v JOIN ip_ranges AS r ON v.ip_int BETWEEN r.start_ip_int AND r.end_ip_int
"""

ADDRESS_LOOKUP_SQL = f"""
SELECT start_ip_int, end_ip_int, city, region, country, timezone FROM ip_ranges
WHERE ({IPV4_TO_INT_SQL.format(ip="'150.108.170.1'")}) BETWEEN start_ip_int AND end_ip_int
"""

RENDER_IN_ZONES_SQL = f"""
SELECT v.user_login, v.datetime_iso8601 AS event_utc, z.zone,
       timezone(z.zone, timezone('UTC', v.datetime_iso8601)) AS local_time,
       strftime(timezone(z.zone, timezone('UTC', v.datetime_iso8601)), '%a') AS local_dow
FROM ({RAW_LOGS_VIEW_SQL}) AS v,
     (VALUES ('UTC'), ('Africa/Nairobi'), ('Pacific/Funafuti'), ('Asia/Ho_Chi_Minh')) AS z(zone)
WHERE v.datetime_iso8601 IS NOT NULL
"""

UNMATCHED_EVENTS_SQL = f"""
WITH v AS ({_VIEW_WITH_INT_SQL}),
cov AS (
  SELECT a.ip_int, bool_or(r.timezone IS NOT NULL) AS has_zone
  FROM (SELECT DISTINCT ip_int FROM v WHERE ip_int IS NOT NULL) AS a
  JOIN ip_ranges AS r ON a.ip_int BETWEEN r.start_ip_int AND r.end_ip_int GROUP BY a.ip_int)
SELECT * FROM (
  SELECT v.ip_address, v.ip_int, v.user_login, v.user_event, v.datetime_iso8601,
         CASE WHEN v.ip_int IS NULL THEN 'bad_address' WHEN v.datetime_iso8601 IS NULL THEN 'bad_time'
              WHEN cov.has_zone IS NULL THEN 'no_range' WHEN NOT cov.has_zone THEN 'no_zone' END AS reason
  FROM v LEFT JOIN cov ON v.ip_int = cov.ip_int) AS x
WHERE reason IS NOT NULL
"""

STALE_GEOLOCATION_ROWS_SQL = f"""
WITH b AS (SELECT *, {IPV4_TO_INT_SQL.format(ip='ip_address')} AS ip_int FROM logs_enhanced_base)
SELECT ip_address, gamer_name, game_event_utc, city, gamer_ltz_name, current_city, current_timezone FROM (
  SELECT b.*,
         (SELECT bool_or(r.city IS NOT DISTINCT FROM b.city AND r.country IS NOT DISTINCT FROM b.country
                         AND r.timezone IS NOT DISTINCT FROM b.gamer_ltz_name)
          FROM ip_ranges AS r WHERE b.ip_int BETWEEN r.start_ip_int AND r.end_ip_int) AS agrees,
         (SELECT r.city FROM ip_ranges AS r WHERE b.ip_int BETWEEN r.start_ip_int AND r.end_ip_int
          ORDER BY r.start_ip_int LIMIT 1) AS current_city,
         (SELECT r.timezone FROM ip_ranges AS r WHERE b.ip_int BETWEEN r.start_ip_int AND r.end_ip_int
          ORDER BY r.start_ip_int LIMIT 1) AS current_timezone
  FROM b WHERE b.ip_int IS NOT NULL) AS x
WHERE agrees IS NULL OR NOT agrees
"""

OVERLAPPING_RANGES_SQL = """
SELECT a.start_ip_int AS a_start, a.end_ip_int AS a_end, b.start_ip_int AS b_start, b.end_ip_int AS b_end,
       least(a.end_ip_int, b.end_ip_int) - b.start_ip_int + 1 AS shared
FROM ip_ranges AS a JOIN ip_ranges AS b ON a.start_ip_int < b.start_ip_int AND b.start_ip_int <= a.end_ip_int
"""

RANGE_BLOCK_SPAN_SQL = """
SELECT start_ip_int, end_ip_int, join_key, end_ip_int // 65536 - start_ip_int // 65536 + 1 AS blocks,
       coalesce(join_key = start_ip_int // 65536, false) AS key_matches
FROM ip_ranges WHERE end_ip_int // 65536 > start_ip_int // 65536
"""

ENRICHMENT_DAYLIGHT_AUDIT_SQL = f"""
SELECT gamer_name, game_event_utc, gamer_ltz_name, game_event_ltz, true AS ambiguous
FROM ({ENRICHED_EVENTS_SQL}) AS e
WHERE EXISTS (
  SELECT 1 FROM (VALUES (-7200), (-3600), (-1800), (1800), (3600), (7200)) AS s(shift)
  WHERE timezone(e.gamer_ltz_name, timezone('UTC', e.game_event_utc + to_seconds(s.shift))) = e.game_event_ltz)
"""
