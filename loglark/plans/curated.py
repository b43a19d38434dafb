"""Curated reports: game sessions, their buckets and per-gamer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from loglark.operators import audience as A
from loglark.operators import handles as H
from loglark.operators import sessions as S
from loglark.operators import visits as V
from loglark.operators.views import document_fields
from loglark.plans.common import ENRICHED_EVENTS_SQL, RAW_DOCUMENT_FIELDS_SQL, enriched_events, enriched_sql, start
from loglark.plans.files import ALL_FEED_FIELDS_SQL, all_documents
from loglark.schemas import _schema
from loglark.session import configure
from loglark.sources import tables
from loglark.sources.tables import EnrichedTable
from loglark.storage import Table

SESSION_LENGTHS = _schema(
    ("gamer_name", StringType()),
    ("session_start_utc", TimestampNTZType()),
    ("session_end_utc", TimestampNTZType()),
    ("session_start_ltz", TimestampNTZType()),
    ("tod_name", StringType()),
    ("game_session_length", LongType()),
)

SESSION_BUCKETS = _schema(("session_bucket", StringType()), ("tod_name", StringType()), ("sessions", LongType()))

STEP_EVENTS = _schema(
    ("gamer_name", StringType()), ("game_event_name", StringType()), ("game_event_utc", TimestampNTZType())
)


def enhanced_layer(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The enriched events, stored once in this run's enhanced layer and read
    back. Curated reports read the stored table: their ordered analytics
    scan it more than once, and a Parquet scan is much cheaper than parsing
    and geolocating the raw documents again."""
    table = EnrichedTable(spark, f"{root}/enhanced/logs_enhanced")
    table.replace(enriched_events(spark, folder))
    return table.read()


def session_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Login-to-logout game sessions, written to the curated layer."""
    root = start(spark, "session_lengths")
    table = Table(spark, f"{root}/curated/session_lengths", SESSION_LENGTHS)
    table.replace(S.session_lengths(enhanced_layer(spark, folder, root)))
    return table.read()


def session_length_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Session counts by length bucket and time of day, written to the
    curated layer for the dashboard."""
    root = start(spark, "session_length_buckets")
    table = Table(spark, f"{root}/curated/session_length_buckets", SESSION_BUCKETS)
    table.replace(S.session_length_buckets(S.session_lengths(enhanced_layer(spark, folder, root))))
    return table.read()


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 session lengths per time of day."""
    root = start(spark, "approx_session_length_quantiles")
    return S.session_length_quantiles(S.session_lengths(enhanced_layer(spark, folder, root)))


def gamer_country_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose country differs from the gamer's previous event."""
    root = start(spark, "gamer_country_moves")
    return S.country_moves(enhanced_layer(spark, folder, root))


def sessions_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Session count, median and mean length per country of the login."""
    root = start(spark, "sessions_by_country")
    return S.sessions_by_country(enhanced_layer(spark, folder, root))


def gamer_retention_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cohorts of first activity and how many stay active each week."""
    return S.weekly_retention(enriched_events(spark, folder))


def play_visits(spark: SparkSession, folder: str, pause_minutes: int = V.PAUSE_MINUTES) -> DataFrame:
    """Every gamer's visits over both sources, told apart by pauses of more
    than ``pause_minutes``, so that play without a login or logout counts too."""
    return V.visits(document_fields(all_documents(spark, folder)), pause_minutes)


def peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and local hour of day, the most gamers that had a session
    open at the same time."""
    configure(spark)
    events = document_fields(tables.game_logs(spark, folder))
    return V.peak_concurrency(V.located_sessions(events, tables.ip_ranges(spark, folder)))


def event_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date: gamers who logged in, then started a match, then ended a
    match that day (``logins``, ``match_starts``, ``match_ends``).

    Each step reads the events again, so the few that matter are stored first.
    """
    table = Table(spark, f"{start(spark, 'event_funnel')}/curated/step_events", STEP_EVENTS)
    events = enriched_events(spark, folder).where(F.col("game_event_name").isin(*S.FUNNEL_STEPS))
    table.replace(events.select(*STEP_EVENTS.names))
    funnel = S.event_funnel(table.read())
    return funnel.select(
        "event_date",
        funnel["step1"].alias("logins"),
        funnel["step2"].alias("match_starts"),
        funnel["step3"].alias("match_ends"),
    )


def gamer_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per gamer."""
    root = start(spark, "gamer_activity_summary")
    rows = enhanced_layer(spark, folder, root)
    return S.activity_summary(rows, S.session_lengths(rows))


SESSION_LENGTHS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({ENRICHED_EVENTS_SQL}) AS x WHERE gamer_name IS NOT NULL),
n AS (
  SELECT *, lead(game_event_name) OVER w AS next_name, lead(game_event_utc) OVER w AS next_utc
  FROM e WINDOW w AS (PARTITION BY gamer_name ORDER BY game_event_utc, game_event_name, city)
)
SELECT gamer_name, game_event_utc AS session_start_utc, next_utc AS session_end_utc,
       game_event_ltz AS session_start_ltz, tod_name,
       CAST(date_sub('minute', game_event_utc, next_utc) AS BIGINT) AS game_session_length
FROM n WHERE game_event_name = 'login' AND next_name = 'logout'
"""

SESSIONS_BY_COUNTRY_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({ENRICHED_EVENTS_SQL}) AS x WHERE gamer_name IS NOT NULL),
n AS (
  SELECT *, lead(game_event_name) OVER w AS next_name, lead(game_event_utc) OVER w AS next_utc
  FROM e WINDOW w AS (PARTITION BY gamer_name ORDER BY game_event_utc, game_event_name, city)),
s AS (
  SELECT country, CAST(date_sub('minute', game_event_utc, next_utc) AS BIGINT) AS len
  FROM n WHERE game_event_name = 'login' AND next_name = 'logout')
SELECT country, count(*) AS sessions, quantile_cont(len, 0.5) AS median_minutes, avg(len) AS mean_minutes
FROM s GROUP BY country
"""

SESSION_LENGTH_BUCKETS_SQL = f"""
SELECT CASE WHEN game_session_length < 10 THEN '< 10 min' WHEN game_session_length < 20 THEN '10-19 min'
            WHEN game_session_length < 30 THEN '20-29 min' WHEN game_session_length < 40 THEN '30-39 min'
            ELSE '40+ min' END AS session_bucket,
       tod_name, count(*) AS sessions
FROM ({SESSION_LENGTHS_SQL}) AS s GROUP BY 1, 2
"""

GAMER_COUNTRY_MOVES_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({ENRICHED_EVENTS_SQL}) AS x
           WHERE gamer_name IS NOT NULL),
s AS (SELECT * FROM e WHERE country IS NOT NULL AND (ip_address, gamer_name, game_event_name, game_event_utc) IN (
        SELECT (ip_address, gamer_name, game_event_name, game_event_utc) FROM e
        GROUP BY ip_address, gamer_name, game_event_name, game_event_utc HAVING count(*) = 1)),
n AS (SELECT *, lead(country) OVER w AS next_country, lead(game_event_utc) OVER w AS next_utc
      FROM s WINDOW w AS (PARTITION BY gamer_name ORDER BY game_event_utc, game_event_name, ip_address))
SELECT gamer_name, game_event_utc AS from_utc, next_utc AS to_utc, country AS from_country,
       next_country AS to_country, CAST(date_sub('hour', game_event_utc, next_utc) AS BIGINT) AS hours_between
FROM n WHERE next_country IS NOT NULL AND next_country <> country
"""

GAMER_ACTIVITY_SUMMARY_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({ENRICHED_EVENTS_SQL}) AS x WHERE gamer_name IS NOT NULL),
s AS (SELECT gamer_name, count(*) AS sessions FROM ({SESSION_LENGTHS_SQL}) AS y GROUP BY 1),
t AS (SELECT gamer_name, tod_name, count(*) AS n FROM e GROUP BY 1, 2),
top AS (
  SELECT gamer_name,
         first(tod_name ORDER BY n DESC, list_position(['Late at night', 'Toward morning', 'Early morning',
               'Mid-morning', 'Late morning', 'Early afternoon', 'Mid-afternoon', 'Late afternoon',
               'Early evening', 'Late evening'], tod_name)) AS top_tod
  FROM t GROUP BY 1)
SELECT e.gamer_name, count(*) AS events, min(game_event_utc) AS first_utc, max(game_event_utc) AS last_utc,
       count(DISTINCT country) AS countries, coalesce(any_value(s.sessions), 0) AS sessions,
       any_value(top.top_tod) AS top_tod
FROM e LEFT JOIN s ON e.gamer_name = s.gamer_name LEFT JOIN top ON e.gamer_name = top.gamer_name
GROUP BY e.gamer_name
"""

GAMER_RETENTION_WEEKS_SQL = f"""
WITH w AS (SELECT DISTINCT gamer_name, CAST(date_trunc('week', game_event_utc) AS DATE) AS week
           FROM ({ENRICHED_EVENTS_SQL}) AS e WHERE gamer_name IS NOT NULL),
c AS (SELECT gamer_name, min(week) AS cohort_week FROM w GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS gamers
FROM w JOIN c USING (gamer_name) GROUP BY 1, 2
"""

EVENT_FUNNEL_SQL = f"""
WITH e AS (SELECT gamer_name AS g, CAST(game_event_utc AS DATE) AS d, game_event_name AS n, game_event_utc AS t
           FROM ({ENRICHED_EVENTS_SQL}) AS x WHERE gamer_name IS NOT NULL),
s0 AS (SELECT g, d, min(t) AS t0 FROM e WHERE n = 'login' GROUP BY 1, 2),
s1 AS (SELECT s0.g, s0.d, min(e.t) AS t1 FROM s0 JOIN e ON e.g = s0.g AND e.d = s0.d
       WHERE e.n = 'match_start' AND e.t > s0.t0 GROUP BY 1, 2),
s2 AS (SELECT s1.g, s1.d, min(e.t) AS t2 FROM s1 JOIN e ON e.g = s1.g AND e.d = s1.d
       WHERE e.n = 'match_end' AND e.t > s1.t1 GROUP BY 1, 2)
SELECT s0.d AS event_date, count(*) AS logins, count(s1.t1) AS match_starts, count(s2.t2) AS match_ends
FROM s0 LEFT JOIN s1 ON s0.g = s1.g AND s0.d = s1.d LEFT JOIN s2 ON s0.g = s2.g AND s0.d = s2.d
GROUP BY 1
"""

PLAY_VISITS_SQL = f"""
WITH e AS (SELECT DISTINCT user_login, user_event, datetime_iso8601 AS t FROM ({ALL_FEED_FIELDS_SQL}) AS f
           WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL),
b AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
      FROM e WINDOW w AS (PARTITION BY user_login ORDER BY t)),
v AS (SELECT *, sum(begins) OVER (PARTITION BY user_login ORDER BY t) AS visit FROM b)
SELECT user_login, min(t) AS visit_start, max(t) AS visit_end, count(*) AS events,
       date_sub('minute', min(t), max(t)) AS minutes,
       coalesce(max(t) FILTER (WHERE user_event = 'logout') = max(t), false) AS logged_out
FROM v GROUP BY user_login, visit
"""

# A session is open in each quarter of an hour it touches, and a peak begins when a session opens there.
PEAK_CONCURRENCY_SQL = f"""
WITH d AS (SELECT * FROM ({RAW_DOCUMENT_FIELDS_SQL}) AS r WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL),
m AS (SELECT user_login, datetime_iso8601 AS t, bool_or(user_event = 'login') AS opens, bool_or(user_event = 'logout') AS closes
      FROM d WHERE user_event IN ('login', 'logout') GROUP BY 1, 2),
s AS (SELECT user_login, t AS opened, opens, lead(t) OVER w AS closed, lead(closes) OVER w AS ends
      FROM m WINDOW w AS (PARTITION BY user_login ORDER BY t)),
p AS (SELECT DISTINCT gamer_name, game_event_utc, country, gamer_ltz_name
      FROM ({enriched_sql("SELECT * FROM d WHERE user_event = 'login' AND ip_address IS NOT NULL")}) AS e),
q AS (SELECT user_login, country, opened, closed, gamer_ltz_name,
             unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, opened), closed - INTERVAL 1 MICROSECOND, INTERVAL 15 MINUTE)) AS quarter
      FROM s JOIN p ON user_login = gamer_name AND opened = game_event_utc WHERE opens AND ends),
h AS (SELECT DISTINCT user_login, country, quarter, CAST(hour(timezone(gamer_ltz_name, timezone('UTC', quarter))) AS INTEGER) AS local_hour,
             greatest(opened, quarter) AS a, least(closed, quarter + INTERVAL 15 MINUTE) AS b FROM q),
n AS (SELECT x.country, x.local_hour, x.quarter, x.a, count(DISTINCT y.user_login) AS n
      FROM (SELECT DISTINCT country, local_hour, quarter, a FROM h) AS x
      JOIN h AS y ON x.country IS NOT DISTINCT FROM y.country AND x.local_hour = y.local_hour AND x.quarter = y.quarter
                 AND y.a <= x.a AND x.a < y.b
      GROUP BY 1, 2, 3, 4)
SELECT country, local_hour, max(n) AS peak_gamers FROM n GROUP BY 1, 2
"""


def shared_audience_report(spark: SparkSession, folder: str, fewest: int = 10) -> DataFrame:
    """Monthly audience figures for partners: as local as possible, but no row
    describes fewer than ``fewest`` gamers.

    Places with too few gamers are added up by region, then by country, then
    worldwide. What is still too small then is left out."""
    root = start(spark, "shared_audience_report")
    audience, report = A.monthly_audience(enriched_events(spark, folder)), None
    for level in A.LEVELS:
        path = f"{root}/curated/audience_before_{level}"
        audience.write.parquet(path)  # read for the groups and for what remains
        rows, audience = A.split_level(spark.read.parquet(path), level, fewest)
        report = rows if report is None else report.union(rows)
    return report


def linked_handles(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of handles connected through shared addresses, over all event
    documents and the stored enriched table, to find players with several
    accounts."""
    documents = document_fields(all_documents(spark, folder)).select("user_login", "ip_address")
    stored = tables.logs_enhanced_base(spark, folder).select("gamer_name", "ip_address")
    return H.linked_handles(documents.union(stored))


SHARED_AUDIENCE_REPORT_SQL = f"""
WITH input AS (
    SELECT row_number() OVER () AS n, date_trunc('month', game_event_ltz)::DATE AS month, country, region, city, gamer_name
    FROM (SELECT DISTINCT * FROM ({ENRICHED_EVENTS_SQL}) WHERE gamer_name IS NOT NULL)),
cities AS (
    SELECT month, country, region, city, count(*) AS events, count(DISTINCT gamer_name) AS gamers, list(n) AS members
    FROM input WHERE country IS NOT NULL AND region IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT gamer_name) >= 10),
after_cities AS (SELECT * FROM input WHERE n NOT IN (SELECT unnest(members) FROM cities)),
regions AS (
    SELECT month, country, region, count(*) AS events, count(DISTINCT gamer_name) AS gamers, list(n) AS members
    FROM after_cities WHERE country IS NOT NULL AND region IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT gamer_name) >= 10),
after_regions AS (SELECT * FROM after_cities WHERE n NOT IN (SELECT unnest(members) FROM regions)),
countries AS (
    SELECT month, country, count(*) AS events, count(DISTINCT gamer_name) AS gamers, list(n) AS members
    FROM after_regions WHERE country IS NOT NULL GROUP BY ALL HAVING count(DISTINCT gamer_name) >= 10),
after_countries AS (SELECT * FROM after_regions WHERE n NOT IN (SELECT unnest(members) FROM countries))
SELECT month, 'city' AS level, country, region, city, events, gamers FROM cities
UNION ALL SELECT month, 'region', country, region, NULL, events, gamers FROM regions
UNION ALL SELECT month, 'country', country, NULL, NULL, events, gamers FROM countries
UNION ALL SELECT month, 'world', NULL, NULL, NULL, count(*), count(DISTINCT gamer_name)
FROM after_countries GROUP BY month HAVING count(DISTINCT gamer_name) >= 10
"""
