"""Shared set-up for the query plans: session settings and the run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglark.operators.enrich import enrich_logs
from loglark.operators.views import raw_logs_view
from loglark.session import configure, run_folder
from loglark.sources import tables


def start(spark: SparkSession, job: str) -> str:
    """Apply session settings and return a fresh folder for this run's tables."""
    configure(spark)
    return run_folder(spark, job)


def enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows of the later feed of the raw table (not stored)."""
    configure(spark)
    view = raw_logs_view(tables.game_logs(spark, folder))
    return enrich_logs(view, tables.ip_ranges(spark, folder))


# Result SQL (DuckDB dialect) stating what the view and the enrichment
# return, used by the tests as an independent statement of the results.
RAW_DOCUMENT_FIELDS_SQL = r"""
SELECT raw_log,
       json_extract_string(raw_log, '$.agent') AS agent,
       json_extract_string(raw_log, '$.ip_address') AS ip_address,
       json_extract_string(raw_log, '$.datetime_iso8601') AS time_text,
       CASE WHEN regexp_full_match(json_extract_string(raw_log, '$.datetime_iso8601'),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
            THEN TRY_CAST(substr(json_extract_string(raw_log, '$.datetime_iso8601'), 1, 10) || ' '
                          || substr(json_extract_string(raw_log, '$.datetime_iso8601'), 12, 15) AS TIMESTAMP)
       END AS datetime_iso8601,
       json_extract_string(raw_log, '$.user_event') AS user_event,
       json_extract_string(raw_log, '$.user_login') AS user_login
FROM game_logs
"""

RAW_LOGS_VIEW_SQL = f"""
SELECT ip_address, datetime_iso8601, user_event, user_login, raw_log
FROM ({RAW_DOCUMENT_FIELDS_SQL}) AS d
WHERE ip_address IS NOT NULL
"""

IPV4_TO_INT_SQL = r"""
CASE WHEN regexp_full_match({ip}, '0*[0-9]{{1,3}}\.0*[0-9]{{1,3}}\.0*[0-9]{{1,3}}\.0*[0-9]{{1,3}}')
      AND CAST(split_part({ip}, '.', 1) AS BIGINT) <= 255 AND CAST(split_part({ip}, '.', 2) AS BIGINT) <= 255
      AND CAST(split_part({ip}, '.', 3) AS BIGINT) <= 255 AND CAST(split_part({ip}, '.', 4) AS BIGINT) <= 255
     THEN CAST(split_part({ip}, '.', 1) AS BIGINT) * 16777216 + CAST(split_part({ip}, '.', 2) AS BIGINT) * 65536
        + CAST(split_part({ip}, '.', 3) AS BIGINT) * 256 + CAST(split_part({ip}, '.', 4) AS BIGINT)
END
"""

TIME_OF_DAY_SQL = """
CASE WHEN {h} <= 2 THEN 'Late at night' WHEN {h} <= 5 THEN 'Toward morning'
     WHEN {h} <= 8 THEN 'Early morning' WHEN {h} <= 10 THEN 'Mid-morning'
     WHEN {h} <= 12 THEN 'Late morning' WHEN {h} <= 14 THEN 'Early afternoon'
     WHEN {h} <= 16 THEN 'Mid-afternoon' WHEN {h} <= 18 THEN 'Late afternoon'
     WHEN {h} <= 20 THEN 'Early evening' ELSE 'Late evening' END
"""

def enriched_sql(view_sql: str, carry: tuple[str, ...] = ()) -> str:
    """The enrichment in SQL over any query with the view's four fields;
    ``carry`` names further view columns to keep after the eleven."""
    outer = "".join(f", {c}" for c in carry)
    kept = "".join(f", v.{c}" for c in carry)
    return f"""
SELECT ip_address, gamer_name, game_event_name, game_event_utc, city, region, country,
       gamer_ltz_name, game_event_ltz, strftime(game_event_ltz, '%a') AS dow_name,
       {TIME_OF_DAY_SQL.format(h='hour(game_event_ltz)')} AS tod_name {outer}
FROM (
  SELECT v.ip_address, v.user_login AS gamer_name, v.user_event AS game_event_name,
         v.datetime_iso8601 AS game_event_utc, r.city, r.region, r.country,
         r.timezone AS gamer_ltz_name,
         timezone(r.timezone, timezone('UTC', v.datetime_iso8601)) AS game_event_ltz {kept}
  FROM (SELECT *, {IPV4_TO_INT_SQL.format(ip='ip_address')} AS ip_int FROM ({view_sql}) AS w) AS v
  JOIN ip_ranges AS r ON v.ip_int BETWEEN r.start_ip_int AND r.end_ip_int
  WHERE v.datetime_iso8601 IS NOT NULL AND r.timezone IS NOT NULL
) AS e
"""


ENRICHED_EVENTS_SQL = enriched_sql(RAW_LOGS_VIEW_SQL)

# Landed files framed into records: a body starting with '[' is one JSON
# array; otherwise each non-blank line is one object. Unparseable bodies
# yield nothing.
LANDED_FILES_SQL = r"""
SELECT file_name, landed_at, body, is_array, lines,
       CASE WHEN is_array THEN json_valid(body)
            ELSE coalesce(list_bool_and(list_transform(lines, lambda x: json_valid(x) AND json_type(x) = 'OBJECT')),
                          true) END AS parsed
FROM (SELECT file_name, landed_at, body, regexp_matches(body, '^\s*\[') AS is_array,
             list_filter(string_split_regex(body, '\r?\n'), lambda x: regexp_matches(x, '\S')) AS lines
      FROM log_files) AS f
"""

LANDED_RECORDS_SQL = f"""
SELECT p.file_name, p.landed_at, CAST(t.position AS BIGINT) AS position, CAST(t.record AS VARCHAR) AS record
FROM ({LANDED_FILES_SQL}) AS p, unnest(json_extract(p.body, '$[*]')) WITH ORDINALITY AS t(record, position)
WHERE p.is_array AND p.parsed
UNION ALL
SELECT p.file_name, p.landed_at, CAST(t.position AS BIGINT) AS position, trim(t.line) AS record
FROM ({LANDED_FILES_SQL}) AS p, unnest(p.lines) WITH ORDINALITY AS t(line, position)
WHERE NOT p.is_array AND p.parsed
"""

EVENT_TIME_SQL = r"""
CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?')
     THEN TRY_CAST(substr({t}, 1, 10) || ' ' || substr({t}, 12, 15) AS TIMESTAMP) END
"""

# Typed lineage rows of all landed files, without the load time.
TYPED_RECORDS_SQL = f"""
SELECT log_file_name, log_file_row_id, datetime_iso8601, user_event, user_login, ip_address
FROM ({{typed_with_landing}}) AS t
"""

TYPED_WITH_LANDING_SQL = f"""
SELECT file_name AS log_file_name, position AS log_file_row_id, landed_at,
       {EVENT_TIME_SQL.format(t="json_extract_string(record, '$.datetime_iso8601')")} AS datetime_iso8601,
       json_extract_string(record, '$.user_event') AS user_event,
       json_extract_string(record, '$.user_login') AS user_login,
       json_extract_string(record, '$.ip_address') AS ip_address
FROM ({LANDED_RECORDS_SQL}) AS r
WHERE coalesce(length(json_extract_string(record, '$.user_event')), 0) <= 25
  AND coalesce(length(json_extract_string(record, '$.user_login')), 0) <= 200
  AND coalesce(length(json_extract_string(record, '$.ip_address')), 0) <= 200
"""

TYPED_RECORDS_SQL = TYPED_RECORDS_SQL.replace("{typed_with_landing}", TYPED_WITH_LANDING_SQL)

# Every document of the raw table and of the landed files.
ALL_FEED_DOCUMENTS_SQL = f"""
SELECT 'raw' AS source, CAST(NULL AS VARCHAR) AS file_name, raw_log FROM game_logs
UNION ALL
SELECT 'file' AS source, file_name, record AS raw_log FROM ({LANDED_RECORDS_SQL}) AS r
"""

# The enriched table after consuming every typed row: the earlier table plus
# one row per key new to it (NULL key parts equal), the first to arrive.
CHANGE_STREAM_MERGE_SQL = f"""
WITH e AS ({enriched_sql(TYPED_WITH_LANDING_SQL, ("landed_at", "log_file_name", "log_file_row_id"))}),
f AS (
  SELECT * FROM e
  QUALIFY row_number() OVER (
    PARTITION BY gamer_name, game_event_name, game_event_utc
    ORDER BY landed_at, log_file_name, log_file_row_id, city NULLS FIRST, region NULLS FIRST,
             country NULLS FIRST, gamer_ltz_name NULLS FIRST) = 1)
SELECT ip_address, gamer_name, game_event_name, game_event_utc, city, region, country,
       gamer_ltz_name, game_event_ltz, dow_name, tod_name FROM logs_enhanced_base
UNION ALL
SELECT ip_address, gamer_name, game_event_name, game_event_utc, city, region, country,
       gamer_ltz_name, game_event_ltz, dow_name, tod_name FROM f
WHERE NOT EXISTS (
  SELECT 1 FROM logs_enhanced_base AS b
  WHERE b.gamer_name IS NOT DISTINCT FROM f.gamer_name AND b.game_event_name IS NOT DISTINCT FROM f.game_event_name
    AND b.game_event_utc IS NOT DISTINCT FROM f.game_event_utc)
"""

# Enriched counts by weekday and time of day over every typed row.
STREAM_TOD_COUNTS_SQL = f"""
SELECT dow_name, tod_name, count(*) AS events FROM ({enriched_sql(TYPED_WITH_LANDING_SQL)}) AS e GROUP BY 1, 2
"""

# Landed files, records and unparseable files per UTC landing hour.
HOURLY_LANDING_SQL = f"""
SELECT date_trunc('hour', landed_at) AS landing_hour, count(*) AS files,
       CAST(sum(CASE WHEN NOT parsed THEN 0 WHEN is_array THEN json_array_length(body) ELSE len(lines) END) AS BIGINT)
         AS records,
       count(*) FILTER (WHERE NOT parsed) AS bad_files
FROM ({LANDED_FILES_SQL}) AS f GROUP BY 1
"""
