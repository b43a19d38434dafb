"""Pipeline monitoring: task run history, query log search, quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglark.operators.views import document_fields
from loglark.plans.common import RAW_DOCUMENT_FIELDS_SQL
from loglark.session import configure
from loglark.sources import tables

DEFAULT_FRAGMENT = "case when game_session_length < 10"


def run_history_check(spark: SparkSession, folder: str) -> DataFrame:
    """The ``run_overview`` of the warehouse's run history."""
    configure(spark)
    return run_overview(tables.task_history(spark, folder))


def run_overview(runs: DataFrame) -> DataFrame:
    """Per task name as stored: runs, whether it ever ran, whether a
    scheduled run succeeded, the last success and the failures."""
    ok = F.col("state") == "SUCCEEDED"
    return runs.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.lit(1).alias("ever_ran"),
        F.max(F.when(ok & (F.col("scheduled_from") == "SCHEDULE"), 1).otherwise(0)).alias("scheduled_success"),
        F.max(F.when(ok, F.col("completed_time"))).alias("last_success"),
        F.count(F.when(F.col("state") == "FAILED", 1)).alias("failures"),
    )


def task_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily runs, outcomes and mean run time per (upper-cased) task."""
    configure(spark)
    runs = tables.task_history(spark, folder)
    micros = F.unix_micros("completed_time") - F.unix_micros("query_start_time")
    return (
        runs.withColumn("task_name", F.upper("task_name"))
        .withColumn("run_date", F.to_date("scheduled_time"))
        .groupBy("task_name", "run_date")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count(F.when(F.col("state") == "SUCCEEDED", 1)).alias("succeeded"),
            F.count(F.when(F.col("state") == "FAILED", 1)).alias("failed"),
            F.count(F.when(F.col("state") == "SKIPPED", 1)).alias("skipped"),
            (F.avg(micros) / 1_000_000).alias("avg_seconds"),
        )
    )


def task_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of two or more consecutive failed executions per task.

    Gaps and islands: within a task, the difference between a row's number
    among all finished runs and among runs of the same outcome is constant
    along a streak. The run log is a small, fixed-size table per task.
    """
    configure(spark)
    runs = (
        tables.task_history(spark, folder)
        .where(~F.col("state").isin("SKIPPED", "SCHEDULED", "EXECUTING"))
        .withColumn("task_name", F.upper("task_name"))
        .withColumn("failed", F.col("state") == "FAILED")
    )
    order = ["scheduled_time", "run_id"]
    island = F.row_number().over(Window.partitionBy("task_name").orderBy(*order)) - F.row_number().over(
        Window.partitionBy("task_name", "failed").orderBy(*order)
    )
    streaks = (
        runs.withColumn("island", island)
        .where(F.col("failed"))
        .groupBy("task_name", "island")
        .agg(
            F.min("scheduled_time").alias("first_failure"),
            F.max("scheduled_time").alias("last_failure"),
            F.count(F.lit(1)).alias("failures"),
        )
    )
    return streaks.where(F.col("failures") >= 2).select("task_name", "first_failure", "last_failure", "failures")


def query_log_search(spark: SparkSession, folder: str, fragment: str = DEFAULT_FRAGMENT) -> DataFrame:
    """How many logged statements contain ``fragment``, ignoring case."""
    configure(spark)
    log = tables.query_history(spark, folder)
    matches = log.agg(F.count(F.when(F.lower("query_text").contains(fragment.lower()), 1)).alias("matches"))
    return matches.select(
        F.lit(fragment).alias("fragment"),
        "matches",
        F.when(F.col("matches") > 0, 1).otherwise(0).alias("found"),
    )


def data_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per named check: ``step, passed, actual, expected, description``.

    Each check is a one-row aggregate; the rows are combined by union.
    """
    configure(spark)
    fields = document_fields(tables.game_logs(spark, folder))
    runs = tables.task_history(spark, folder)

    def check(df: DataFrame, step: str, actual, expected, description: str) -> DataFrame:
        return df.agg(actual.cast("bigint").alias("actual"), expected.cast("bigint").alias("expected")).select(
            F.lit(step).alias("step"), "actual", "expected", F.lit(description).alias("description")
        )

    in_view = F.col("ip_address").isNotNull()
    merge_task = F.col("task_name") == "LOAD_LOGS_ENHANCED"
    scheduled_load = (
        (F.col("task_name") == "GET_NEW_FILES")
        & (F.col("state") == "SUCCEEDED")
        & (F.col("scheduled_from") == "SCHEDULE")
    )
    results = [
        check(
            fields, "view_times_typed",
            F.count(F.when(in_view & F.col("datetime_iso8601").isNotNull(), 1)), F.count(F.when(in_view, 1)),
            "View rows whose event time is a zone-less timestamp",
        ),
        check(
            fields, "view_hidden",
            F.count(F.lit(1)) - F.count(F.when(in_view, 1)), F.count(F.when(~in_view, 1)),
            "Raw rows the typed view hides: documents without a non-null address",
        ),
        check(runs, "merge_ran", F.max(F.when(merge_task, 1).otherwise(0)), F.lit(1), "The merge task has run"),
        check(
            runs, "load_succeeded", F.max(F.when(scheduled_load, 1).otherwise(0)), F.lit(1),
            "A scheduled load of new files succeeded",
        ),
    ]
    combined = results[0]
    for more in results[1:]:
        combined = combined.unionByName(more)
    return combined.select(
        "step",
        F.coalesce(F.col("actual"), F.lit(0)).eqNullSafe(F.col("expected")).alias("passed"),
        F.coalesce(F.col("actual"), F.lit(0)).alias("actual"),
        "expected",
        "description",
    )


RUN_HISTORY_CHECK_SQL = """
SELECT task_name, count(*) AS runs, 1 AS ever_ran,
       max(CASE WHEN state = 'SUCCEEDED' AND scheduled_from = 'SCHEDULE' THEN 1 ELSE 0 END) AS scheduled_success,
       max(CASE WHEN state = 'SUCCEEDED' THEN completed_time END) AS last_success,
       count(*) FILTER (WHERE state = 'FAILED') AS failures
FROM task_history GROUP BY task_name
"""

TASK_RUN_SUMMARY_SQL = """
SELECT upper(task_name) AS task_name, CAST(scheduled_time AS DATE) AS run_date, count(*) AS runs,
       count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE state = 'FAILED') AS failed,
       count(*) FILTER (WHERE state = 'SKIPPED') AS skipped,
       avg(epoch_us(completed_time) - epoch_us(query_start_time)) / 1000000.0 AS avg_seconds
FROM task_history GROUP BY 1, 2
"""

TASK_FAILURE_STREAKS_SQL = """
WITH r AS (
  SELECT upper(task_name) AS task_name, scheduled_time, run_id, state = 'FAILED' AS failed
  FROM task_history WHERE state NOT IN ('SKIPPED', 'SCHEDULED', 'EXECUTING')),
i AS (
  SELECT *, row_number() OVER (PARTITION BY task_name ORDER BY scheduled_time, run_id)
          - row_number() OVER (PARTITION BY task_name, failed ORDER BY scheduled_time, run_id) AS island
  FROM r)
SELECT task_name, min(scheduled_time) AS first_failure, max(scheduled_time) AS last_failure, count(*) AS failures
FROM i WHERE failed GROUP BY task_name, island HAVING count(*) >= 2
"""

QUERY_LOG_SEARCH_SQL = """
SELECT 'case when game_session_length < 10' AS fragment, count(*) AS matches,
       CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS found
FROM query_history WHERE contains(lower(query_text), 'case when game_session_length < 10')
"""

DATA_QUALITY_CHECKS_SQL = f"""
WITH d AS ({RAW_DOCUMENT_FIELDS_SQL}),
checks AS (
  SELECT 'view_times_typed' AS step,
         count(*) FILTER (WHERE ip_address IS NOT NULL AND datetime_iso8601 IS NOT NULL) AS actual,
         count(*) FILTER (WHERE ip_address IS NOT NULL) AS expected,
         'View rows whose event time is a zone-less timestamp' AS description FROM d
  UNION ALL
  SELECT 'view_hidden', count(*) - count(*) FILTER (WHERE ip_address IS NOT NULL),
         count(*) FILTER (WHERE ip_address IS NULL),
         'Raw rows the typed view hides: documents without a non-null address' FROM d
  UNION ALL
  SELECT 'merge_ran', coalesce(max(CASE WHEN task_name = 'LOAD_LOGS_ENHANCED' THEN 1 ELSE 0 END), 0), 1,
         'The merge task has run' FROM task_history
  UNION ALL
  SELECT 'load_succeeded',
         coalesce(max(CASE WHEN task_name = 'GET_NEW_FILES' AND state = 'SUCCEEDED' AND scheduled_from = 'SCHEDULE'
                           THEN 1 ELSE 0 END), 0), 1,
         'A scheduled load of new files succeeded' FROM task_history)
SELECT step, actual IS NOT DISTINCT FROM expected AS passed, CAST(actual AS BIGINT) AS actual,
       CAST(expected AS BIGINT) AS expected, description FROM checks
"""
