"""Each query compared with the SQL that states its result, run in DuckDB."""

import collections
import datetime as dt
import os

import duckdb
import pytest

from loglark.plans import common, curated, documents, enrichment, files, monitoring, tables

TABLES = ["game_logs", "log_files", "ip_ranges", "logs_enhanced_base", "task_history", "query_history"]

CASES = [
    ("raw_logs_view", documents.raw_logs_view, common.RAW_LOGS_VIEW_SQL),
    ("build_logs_enhanced", enrichment.build_logs_enhanced, common.ENRICHED_EVENTS_SQL),
    ("merge_logs_enhanced", tables.merge_logs_enhanced, tables.MERGE_LOGS_ENHANCED_SQL),
    ("new_event_rows", tables.new_event_rows, tables.NEW_EVENT_ROWS_SQL),
    ("delete_gamer_rows", tables.delete_gamer_rows, tables.DELETE_GAMER_ROWS_SQL),
    ("backup_logs_enhanced", tables.backup_logs_enhanced, tables.BACKUP_LOGS_ENHANCED_SQL),
    ("first_feed_view", documents.first_feed_view, documents.FIRST_FEED_VIEW_SQL),
    ("view_hidden_count", documents.view_hidden_count, documents.VIEW_HIDDEN_COUNT_SQL),
    ("parsed_time_count", documents.parsed_time_count, documents.PARSED_TIME_COUNT_SQL),
    ("gamer_search", documents.gamer_search, documents.GAMER_SEARCH_SQL),
    ("document_search", documents.document_search, documents.DOCUMENT_SEARCH_SQL),
    ("dedupe_raw_documents", documents.dedupe_raw_documents, documents.DEDUPE_RAW_DOCUMENTS_SQL),
    ("session_lengths", curated.session_lengths, curated.SESSION_LENGTHS_SQL),
    ("session_length_buckets", curated.session_length_buckets, curated.SESSION_LENGTH_BUCKETS_SQL),
    ("gamer_country_moves", curated.gamer_country_moves, curated.GAMER_COUNTRY_MOVES_SQL),
    ("run_history_check", monitoring.run_history_check, monitoring.RUN_HISTORY_CHECK_SQL),
    ("task_run_summary", monitoring.task_run_summary, monitoring.TASK_RUN_SUMMARY_SQL),
    ("task_failure_streaks", monitoring.task_failure_streaks, monitoring.TASK_FAILURE_STREAKS_SQL),
    ("query_log_search", monitoring.query_log_search, monitoring.QUERY_LOG_SEARCH_SQL),
    ("data_quality_checks", monitoring.data_quality_checks, monitoring.DATA_QUALITY_CHECKS_SQL),
    ("saturday_evening_count", enrichment.saturday_evening_count, enrichment.SATURDAY_EVENING_COUNT_SQL),
    ("events_by_weekday_tod", enrichment.events_by_weekday_tod, enrichment.EVENTS_BY_WEEKDAY_TOD_SQL),
    ("daily_events_by_country", enrichment.daily_events_by_country, enrichment.DAILY_EVENTS_BY_COUNTRY_SQL),
    ("normalize_addresses", enrichment.normalize_addresses_query, enrichment.NORMALIZE_ADDRESSES_SQL),
    ("geolocate_events", enrichment.geolocate_events, enrichment.GEOLOCATE_EVENTS_SQL),
    ("address_lookup", enrichment.address_lookup, enrichment.ADDRESS_LOOKUP_SQL),
    ("render_in_zones", enrichment.render_in_zones, enrichment.RENDER_IN_ZONES_SQL),
    ("unmatched_events", enrichment.unmatched_events, enrichment.UNMATCHED_EVENTS_SQL),
    ("stale_geolocation_rows", enrichment.stale_geolocation_rows, enrichment.STALE_GEOLOCATION_ROWS_SQL),
    ("overlapping_ranges", enrichment.overlapping_ranges, enrichment.OVERLAPPING_RANGES_SQL),
    ("range_block_span", enrichment.range_block_span, enrichment.RANGE_BLOCK_SPAN_SQL),
    ("address_quality_report", documents.address_quality_report, documents.ADDRESS_QUALITY_REPORT_SQL),
    ("gamer_activity_summary", curated.gamer_activity_summary, curated.GAMER_ACTIVITY_SUMMARY_SQL),
    ("stage_scan_json", files.stage_scan_json, files.STAGE_SCAN_JSON_SQL),
    ("load_named_files", files.load_named_files, files.LOAD_NAMED_FILES_SQL),
    ("load_new_files", files.load_new_files, files.LOAD_NEW_FILES_SQL),
    ("all_feed_documents", files.all_feed_documents, common.ALL_FEED_DOCUMENTS_SQL),
    ("conform_schema", files.conform_schema, files.CONFORM_SCHEMA_SQL),
    ("duplicate_events_report", files.duplicate_events_report, files.DUPLICATE_EVENTS_REPORT_SQL),
    ("late_arrival_report", files.late_arrival_report, files.LATE_ARRIVAL_REPORT_SQL),
    ("sessions_by_country", curated.sessions_by_country, curated.SESSIONS_BY_COUNTRY_SQL),
    ("late_event_share", files.late_event_share, files.LATE_EVENT_SHARE_SQL),
    ("enrichment_daylight_audit", enrichment.enrichment_daylight_audit, enrichment.ENRICHMENT_DAYLIGHT_AUDIT_SQL),
    ("reconcile_layer_counts", files.reconcile_layer_counts, files.RECONCILE_LAYER_COUNTS_SQL),
    ("probe_event_roundtrip", tables.probe_event_roundtrip, tables.PROBE_EVENT_ROUNDTRIP_SQL),
    ("gamer_retention_weeks", curated.gamer_retention_weeks, curated.GAMER_RETENTION_WEEKS_SQL),
    ("event_funnel", curated.event_funnel, curated.EVENT_FUNNEL_SQL),
    ("rebuild_ip_ranges", tables.rebuild_ip_ranges, tables.REBUILD_IP_RANGES_SQL),
    ("refresh_stale_places", tables.refresh_stale_places, tables.REFRESH_STALE_PLACES_SQL),
    ("play_visits", curated.play_visits, curated.PLAY_VISITS_SQL),
    ("peak_concurrency", curated.peak_concurrency, curated.PEAK_CONCURRENCY_SQL),
    ("shared_audience_report", curated.shared_audience_report, curated.SHARED_AUDIENCE_REPORT_SQL),
    ("undelivered_records", files.undelivered_records, files.UNDELIVERED_RECORDS_SQL),
    ("feed_schema_drift", files.feed_schema_drift, files.FEED_SCHEMA_DRIFT_SQL),
]


def _value(v):
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _bag(rows):
    return collections.Counter(tuple(_value(x) for x in row) for row in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    # "odd" is a small copy of the tables with nulls and repeated rows and keys.
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_result_sql(spark, folder, duck, name, query, sql):
    got = query(spark, folder)
    expected = duck.sql(sql)
    assert got.columns == expected.columns
    assert _bag(got.collect()) == _bag(expected.fetchall())


def test_typed_lineage_load_apart_from_load_time(spark, folder, duck):
    got = files.typed_lineage_load(spark, folder).drop("load_ltz")
    expected = duck.sql(common.TYPED_RECORDS_SQL)
    assert got.columns == expected.columns
    assert _bag(got.collect()) == _bag(expected.fetchall())


def test_daily_active_gamers_estimate(spark, folder, duck):
    got = {r.event_date: (r.events, r.gamers) for r in files.approx_daily_active_gamers(spark, folder).collect()}
    sql = f"""
    SELECT CAST(t AS DATE) AS d, count(*), count(DISTINCT u) FROM (
      SELECT json_extract_string(raw_log, '$.user_login') AS u,
             {common.EVENT_TIME_SQL.format(t="json_extract_string(raw_log, '$.datetime_iso8601')")} AS t
      FROM ({common.ALL_FEED_DOCUMENTS_SQL}) AS a) AS x
    WHERE u IS NOT NULL AND t IS NOT NULL GROUP BY 1
    """
    expected = {row[0]: (row[1], row[2]) for row in duck.sql(sql).fetchall()}
    assert got.keys() == expected.keys()
    for day, (events, gamers) in expected.items():
        assert got[day][0] == events
        if gamers < 100:
            assert got[day][1] == gamers
        else:
            assert abs(got[day][1] - gamers) <= 0.05 * gamers
