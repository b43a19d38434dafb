"""What pipeline passes record about their own runs; files and events are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglark.plans.monitoring import run_overview
from loglark.plans.pipeline import run_pipeline_pass
from loglark.schemas import IP_RANGES, RUN_LOG, TASK_HISTORY
from loglark.session import run_folder
from loglark.sources.raw import RawStore
from loglark.sources.tables import EnrichedTable
from loglark.storage import Table

T = dt.datetime(2025, 1, 1, 10)
EVENT = '{"user_login":"u%d","user_event":"login","datetime_iso8601":"2025-01-01 00:00:00","ip_address":"0.0.0.%d"}'


@pytest.fixture
def run(spark):
    root = run_folder(spark, "test_pass")
    earlier = (7, "q", "GET_NEW_FILES", "D", "S", "FAILED", "SCHEDULE", T, T, T, "earlier", 1)
    history = Table(spark, f"{root}/history", TASK_HISTORY, base=spark.createDataFrame([earlier], TASK_HISTORY))
    log = Table(spark, f"{root}/log", RUN_LOG)
    raw, target = RawStore.at(spark, f"{root}/raw"), EnrichedTable(spark, f"{root}/enriched")
    ranges = spark.createDataFrame([(0, 5, 0, "", "", "c", None, "NZ", None, 0.0, 0.0, "UTC")], IP_RANGES)

    def one_pass(files, number):
        run_pipeline_pass(spark, files, raw, target, ranges, log, number, history)

    return one_pass, log, history


def _files(spark, bodies):
    rows = [(f"{k}.json", T, body) for k, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, body string")


def test_passes_record_rows_and_runs(spark, run):
    one_pass, log, history = run
    bodies = [EVENT % (1, 1) + "\n" + EVENT % (2, 9), "[cut"]
    one_pass(_files(spark, bodies), 1)
    one_pass(_files(spark, bodies), 2)  # nothing new
    one_pass(_files(spark, bodies + [EVENT % (3, 3)]), 3)
    rows = {(r.step, r.pass_number): (r.state, r.rows_written) for r in log.read().collect()}
    assert rows == {
        ("load_new_files", 1): ("SUCCEEDED", 2), ("merge_logs_enhanced", 1): ("SUCCEEDED", 1),
        ("load_new_files", 2): ("SUCCEEDED", 0), ("merge_logs_enhanced", 2): ("SUCCEEDED", 0),
        ("load_new_files", 3): ("SUCCEEDED", 1), ("merge_logs_enhanced", 3): ("SUCCEEDED", 1),
    }
    runs = history.read().where("run_id > 7").orderBy("run_id").collect()
    assert [(r.run_id, r.task_name, r.state, r.scheduled_from) for r in runs] == [
        (8 + k, ["GET_NEW_FILES", "LOAD_LOGS_ENHANCED"][k % 2], "SUCCEEDED", "SCHEDULE") for k in range(6)
    ]
    assert all(r.query_start_time <= r.completed_time for r in runs)
    overview = {r.task_name: (r.runs, r.scheduled_success, r.failures) for r in run_overview(history.read()).collect()}
    assert overview == {"GET_NEW_FILES": (4, 1, 1), "LOAD_LOGS_ENHANCED": (3, 1, 0)}


def test_failed_load_leaves_one_failed_run_and_no_merge(spark, run):
    one_pass, log, history = run
    broken = _files(spark, ["{}"]).withColumn("body", F.raise_error(F.lit("disk on fire")).cast("string"))
    with pytest.raises(Exception, match="disk on fire"):
        one_pass(broken, 1)
    assert [(r.step, r.state, r.rows_written) for r in log.read().collect()] == [("load_new_files", "FAILED", None)]
    (failed,) = history.read().where("run_id > 7").collect()
    assert (failed.task_name, failed.state) == ("GET_NEW_FILES", "FAILED") and "disk on fire" in failed.error_message
