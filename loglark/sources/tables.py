"""Readers for the pipeline's input tables, stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.schemas import ENRICHED
from loglark.storage import Table


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (columns pruned lazily)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def game_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw table: one JSON event document per row (``raw_log``)."""
    return read_input(spark, folder, "game_logs")


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files as a table: ``file_name``, ``landed_at``, ``body``."""
    return read_input(spark, folder, "log_files")


def ip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocation ranges with inclusive integer bounds."""
    return read_input(spark, folder, "ip_ranges")


def logs_enhanced_base(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched table as it stood before the current runs."""
    return read_input(spark, folder, "logs_enhanced_base").select(*ENRICHED.fieldNames())


def task_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "task_history")


def query_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "query_history")


class EnrichedTable(Table):
    """The enriched table, partitioned by the month of the UTC event time.

    The merge key contains the UTC time, so a merge only has to read the
    target partitions of the months present in its source. Months rather
    than days keep the file count low for frequent small appends.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        super().__init__(spark, root, ENRICHED, ("event_month",), base, derive=_with_month)

    def read_months(self, first_month: Column, last_month: Column) -> DataFrame:
        """Rows of the UTC months ``first_month``..``last_month`` (dates of the
        first day) and undated rows only: partitions are pruned, and base
        rows are filtered on the event time itself so Parquet statistics can
        skip row groups."""
        partitions = F.col("event_month").between(first_month, last_month) | F.col("event_month").isNull()
        utc = F.col("game_event_utc")
        in_months = (utc >= first_month.cast("timestamp_ntz")) & (
            utc < F.add_months(last_month, 1).cast("timestamp_ntz")
        )
        return self.read(partitions, in_months | utc.isNull())


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("event_month", event_month(F.col("game_event_utc")))


def event_month(utc: Column) -> Column:
    """First day of the UTC month of an event time (the partition value)."""
    return F.trunc(F.to_date(utc), "month")
