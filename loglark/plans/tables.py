"""Queries that change the enriched and raw tables: merge, delete, backup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.operators.enrich import enrich_logs
from loglark.operators.merge import merge_insert_only, new_rows
from loglark.operators.views import raw_logs_view
from loglark.operators.places import refresh_places
from loglark.operators.range_rebuild import without_overlaps
from loglark.plans.common import ENRICHED_EVENTS_SQL, IPV4_TO_INT_SQL, TIME_OF_DAY_SQL, enriched_events, start
from loglark.schemas import ENRICHED, EVENT_KEY, IP_RANGES, RAW_DOCUMENTS
from loglark.session import configure
from loglark.sources import tables
from loglark.sources.tables import EnrichedTable
from loglark.storage import Table


def _enriched_copy(spark: SparkSession, folder: str, root: str) -> EnrichedTable:
    """The enriched table of this run: the given earlier state, read in
    place, plus whatever this run appends (appends never copy it)."""
    return EnrichedTable(spark, f"{root}/enhanced/logs_enhanced", base=tables.logs_enhanced_base(spark, folder))


def new_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched raw-table rows whose event key is not yet in the enriched
    table: the rows an insert-only merge would add (plain key equality)."""
    configure(spark)
    return new_rows(enriched_events(spark, folder), tables.logs_enhanced_base(spark, folder), EVENT_KEY)


def merge_logs_enhanced(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled insert-only merge of the enriched raw-table events into the
    existing enriched table; returns the table after the merge."""
    root = start(spark, "merge_logs_enhanced")
    table = _enriched_copy(spark, folder, root)
    merge_insert_only(table, enriched_events(spark, folder), EVENT_KEY)
    return table.read()


def delete_gamer_rows(spark: SparkSession, folder: str, gamer_name: str = "ember_wraith") -> DataFrame:
    """Delete a gamer's rows from the enriched table (rows whose name is NULL
    stay); returns the table afterwards."""
    root = start(spark, "delete_gamer_rows")
    table = _enriched_copy(spark, folder, root)
    table.delete_where(F.col("gamer_name") == gamer_name)
    return table.read()


def backup_logs_enhanced(spark: SparkSession, folder: str, gamer_name: str = "ember_wraith") -> DataFrame:
    """Back up the enriched table, then change the table (delete a gamer and
    merge new events); returns the backup, which the changes do not touch."""
    root = start(spark, "backup_logs_enhanced")
    table = _enriched_copy(spark, folder, root)
    backup = table.snapshot(f"{root}/enhanced/logs_enhanced_backup")
    table.delete_where(F.col("gamer_name") == gamer_name)
    merge_insert_only(table, enriched_events(spark, folder), EVENT_KEY)
    return backup.read()


def rebuild_ip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Store the geolocation ranges anew without overlaps, so that no event
    is located twice; returns the stored ranges."""
    root = start(spark, "rebuild_ip_ranges")
    table = Table(spark, f"{root}/shared/ip_ranges", IP_RANGES)
    table.replace(without_overlaps(tables.ip_ranges(spark, folder)))
    return table.read()


def refresh_stale_places(spark: SparkSession, folder: str) -> DataFrame:
    """Give stale rows of the enriched table their present place and local
    time, rewriting only the months they lie in; returns the table."""
    root = start(spark, "refresh_stale_places")
    table = _enriched_copy(spark, folder, root)
    refresh_places(table, tables.ip_ranges(spark, folder))
    return table.read()


PROBE_LOGIN = "probe user"


def probe_document(ranges: DataFrame, login: str = PROBE_LOGIN) -> DataFrame:
    """A one-row raw table holding a hand-made later-feed event whose address
    is the first address of the lowest range that has a time zone."""
    first = ranges.where(F.col("timezone").isNotNull()).orderBy("start_ip_int").limit(1)
    doc = F.to_json(
        F.struct(
            F.col("start_ip").alias("ip_address"),
            F.lit("2025-06-30 12:00:00.000").alias("datetime_iso8601"),
            F.lit("login").alias("user_event"),
            F.lit(login).alias("user_login"),
        )
    )
    return first.select(doc.alias("raw_log"))


def probe_event_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Insert a probe event into the raw table, merge it through to the
    enriched table, then delete it from both; reports row counts per table
    before, with and after the probe."""
    root = start(spark, "probe_event_roundtrip")
    ranges = tables.ip_ranges(spark, folder)
    raw = Table(spark, f"{root}/raw/game_logs", RAW_DOCUMENTS, base=tables.game_logs(spark, folder))
    enriched = _enriched_copy(spark, folder, root)
    counts = {"raw": [raw.count()], "enriched": [enriched.count()]}

    raw.append(probe_document(ranges))
    merge_insert_only(enriched, enrich_logs(raw_logs_view(raw.read()), ranges), EVENT_KEY)
    counts["raw"].append(raw.count())
    counts["enriched"].append(enriched.count())
    probe_rows = enriched.read().where(F.col("gamer_name") == PROBE_LOGIN).count()
    if probe_rows < 1:
        raise RuntimeError("the probe event did not reach the enriched table")

    raw.delete_where(F.col("raw_log").contains(PROBE_LOGIN))
    enriched.delete_where(F.col("gamer_name") == PROBE_LOGIN)
    counts["raw"].append(raw.count())
    counts["enriched"].append(enriched.count())
    return spark.createDataFrame(
        [(name, *values) for name, values in counts.items()],
        "table_name string, rows_before bigint, rows_with_probe bigint, rows_after bigint",
    )


NEW_EVENT_ROWS_SQL = f"""
SELECT s.* FROM ({ENRICHED_EVENTS_SQL}) AS s
WHERE NOT EXISTS (SELECT 1 FROM logs_enhanced_base AS t
                  WHERE t.gamer_name = s.gamer_name AND t.game_event_name = s.game_event_name
                    AND t.game_event_utc = s.game_event_utc)
"""

MERGE_LOGS_ENHANCED_SQL = f"""
SELECT {", ".join(ENRICHED.fieldNames())} FROM logs_enhanced_base
UNION ALL
{NEW_EVENT_ROWS_SQL}
"""

DELETE_GAMER_ROWS_SQL = "SELECT * FROM logs_enhanced_base WHERE gamer_name IS DISTINCT FROM 'ember_wraith'"

BACKUP_LOGS_ENHANCED_SQL = "SELECT * FROM logs_enhanced_base"

PROBE_EVENT_ROUNDTRIP_SQL = f"""
WITH p AS (SELECT min(start_ip_int) AS ip FROM ip_ranges WHERE timezone IS NOT NULL),
k AS (SELECT count(*) AS n FROM ip_ranges AS r, p
      WHERE r.timezone IS NOT NULL AND p.ip BETWEEN r.start_ip_int AND r.end_ip_int),
b AS (SELECT count(*) AS n FROM logs_enhanced_base),
x AS (SELECT count(*) AS n FROM ({NEW_EVENT_ROWS_SQL}) AS y)
SELECT 'raw' AS table_name, count(*) AS rows_before, count(*) + 1 AS rows_with_probe, count(*) AS rows_after
FROM game_logs
UNION ALL
SELECT 'enriched', b.n, b.n + x.n + k.n, b.n + x.n FROM b, x, k
"""

# Cut at every bound and every block end; the narrowest range holding a piece owns it.
REBUILD_IP_RANGES_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY end_ip_int - start_ip_int, start_ip_int DESC, city, region) AS rank
           FROM ip_ranges WHERE start_ip_int <= end_ip_int),
b AS (SELECT start_ip_int AS p FROM r UNION SELECT end_ip_int + 1 FROM r
      UNION SELECT unnest(range(start_ip_int // 65536 + 1, end_ip_int // 65536 + 1)) * 65536 FROM r),
s AS (SELECT p AS lo, lead(p) OVER (ORDER BY p) - 1 AS hi FROM b),
o AS (SELECT lo, hi, min(rank) AS rank FROM s JOIN r ON lo BETWEEN start_ip_int AND end_ip_int GROUP BY lo, hi),
f AS (SELECT *, CASE WHEN lag(hi) OVER w = lo - 1 AND lag(rank) OVER w = rank AND lo % 65536 <> 0 THEN 0 ELSE 1 END AS first
      FROM o WINDOW w AS (ORDER BY lo)),
g AS (SELECT *, sum(first) OVER (ORDER BY lo) AS run FROM f),
u AS (SELECT min(lo) AS lo, max(hi) AS hi, rank FROM g GROUP BY run, rank)
SELECT lo AS start_ip_int, hi AS end_ip_int, lo // 65536 AS join_key,
       concat_ws('.', lo // 16777216, lo // 65536 % 256, lo // 256 % 256, lo % 256) AS start_ip,
       concat_ws('.', hi // 16777216, hi // 65536 % 256, hi // 256 % 256, hi % 256) AS end_ip,
       city, region, country, postal, lat, lng, timezone
FROM u JOIN r USING (rank)
"""

REFRESH_STALE_PLACES_SQL = f"""
WITH b AS (SELECT *, row_number() OVER () AS id, {IPV4_TO_INT_SQL.format(ip='ip_address')} AS ip_int FROM logs_enhanced_base),
v AS (
  SELECT id, bool_or(r.city IS NOT DISTINCT FROM b.city AND r.country IS NOT DISTINCT FROM b.country
                     AND r.timezone IS NOT DISTINCT FROM b.gamer_ltz_name) AS agrees,
         min(r.start_ip_int) FILTER (WHERE r.timezone IS NOT NULL) AS lowest
  FROM b JOIN ip_ranges AS r ON b.ip_int BETWEEN r.start_ip_int AND r.end_ip_int GROUP BY id),
c AS (
  SELECT b.* EXCLUDE (city, region, country, gamer_ltz_name, game_event_ltz, tod_name, dow_name), changed,
         CASE WHEN changed THEN r.city ELSE b.city END AS city,
         CASE WHEN changed THEN r.region ELSE b.region END AS region,
         CASE WHEN changed THEN r.country ELSE b.country END AS country,
         CASE WHEN changed THEN r.timezone ELSE b.gamer_ltz_name END AS gamer_ltz_name,
         CASE WHEN changed THEN timezone(r.timezone, timezone('UTC', game_event_utc)) ELSE game_event_ltz END
           AS game_event_ltz, dow_name, tod_name
  FROM (SELECT b.*, v.lowest, coalesce(NOT v.agrees AND v.lowest IS NOT NULL, false) AS changed
        FROM b LEFT JOIN v USING (id)) AS b
  LEFT JOIN ip_ranges AS r ON changed AND r.start_ip_int = b.lowest)
SELECT ip_address, gamer_name, game_event_name, game_event_utc, city, region, country, gamer_ltz_name, game_event_ltz,
       CASE WHEN changed THEN strftime(game_event_ltz, '%a') ELSE dow_name END AS dow_name,
       CASE WHEN changed THEN {TIME_OF_DAY_SQL.format(h='hour(game_event_ltz)')} ELSE tod_name END AS tod_name
FROM c
"""
