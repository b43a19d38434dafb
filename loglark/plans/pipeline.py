"""One incremental pipeline pass: load new landed files, then merge.

The pass loads every landed file not loaded before into the raw table and,
only if that succeeded, merges the enriched view of the whole raw table into
the enriched table. Each step appends a row to the run log (step, pass,
start, end, state, rows written), which monitoring reads like any table, and
on request one to the run history that also holds the warehouse's own runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglark.operators.enrich import enrich_logs
from loglark.operators.merge import merge_insert_only
from loglark.operators.views import raw_logs_view
from loglark.schemas import EVENT_KEY, RUN_LOG, TASK_HISTORY
from loglark.sources.raw import RawStore
from loglark.storage import Table

# Database, schema and longest error text of runs in the history.
DATABASE, SCHEMA = "GAME_AUDIENCE", "RAW"
LONGEST_ERROR = 2000


def run_pipeline_pass(
    spark: SparkSession,
    files: DataFrame,
    raw: RawStore,
    target: Table,
    ranges: DataFrame,
    run_log: Table,
    number: int,
    history: Table | None = None,
) -> None:
    """Load new files into ``raw``, then merge the whole view into ``target``.

    A step that fails is recorded with its error and ends the pass. The rows
    a step writes are known from the load log and from the write itself, so no
    table is counted.
    """

    def load() -> int:
        batch = raw.write_batch(files)
        loaded = raw.loaded_files().where(F.col("load_batch") == (-1 if batch is None else batch))
        return loaded.agg(F.sum("records")).first()[0] or 0

    def merge() -> int:
        added = Observation()
        merge_insert_only(target, enrich_logs(raw_logs_view(raw.documents()), ranges), EVENT_KEY, observation=added)
        try:
            return added.get["rows"]
        except Py4JJavaError:
            return 0  # the write is done; Spark drops the counter from a plan that turns out to have no rows

    steps: list[tuple[str, str, Callable[[], int]]] = [
        ("load_new_files", "GET_NEW_FILES", load),
        ("merge_logs_enhanced", "LOAD_LOGS_ENHANCED", merge),
    ]
    for name, task, step in steps:
        started, rows, error = _now(), None, None
        try:
            rows = step()
        except Exception as raised:
            error = raised
        finished, state = _now(), "FAILED" if error else "SUCCEEDED"
        run_log.append(spark.createDataFrame([(name, number, started, finished, state, rows)], RUN_LOG))
        if history is not None:
            record_run(history, task, started, finished, error)
        if error:
            raise error


def record_run(history: Table, task: str, started: dt.datetime, finished: dt.datetime, error: Exception | None) -> None:
    """Append a scheduled run to the run history, under an id above all used so far."""
    run_id = (history.read().agg(F.max("run_id")).first()[0] or 0) + 1
    state, message = ("FAILED", str(error)[:LONGEST_ERROR]) if error else ("SUCCEEDED", None)
    row = (run_id, uuid.uuid4().hex, task, DATABASE, SCHEMA, state, "SCHEDULE", started, started, finished, message, 1)
    history.append(history.spark.createDataFrame([row], TASK_HISTORY))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)
