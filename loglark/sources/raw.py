"""Loading landed files into the raw document table.

Each load frames the chosen files into records and writes them as one new
load batch of ``raw_log`` rows, then writes the batch's entries in the load
log (file name, landing time, record count, or unparseable). The log entry
commits the batch: readers only see batches present in the log, so a load
that dies half-way leaves nothing visible and its files are loaded again by
the next run. The log is also what makes reruns idempotent: an incremental
load skips files already in it, so however files are split between runs,
each is loaded once. Names are compared before any file body is read.

Files with one document per line may be of any size: ``load_lines`` reads and
parses each line once, in tasks that share large files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.schemas import STORED_DOCUMENTS
from loglark.sources.landed import explode_records, frame_bodies, is_object, read_lines, stage_list
from loglark.sources.loadlog import LoadLog
from loglark.storage import BatchTable


def load_timestamp() -> F.Column:
    """Load time, truncated to whole seconds."""
    return F.date_trunc("second", F.current_timestamp())


class RawStore:
    """The raw document table and its load log under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._documents = BatchTable(spark, f"{self.root}/game_logs", STORED_DOCUMENTS)
        self._log = LoadLog(spark, self.root)

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> RawStore:
        return cls(spark, root)

    def loaded_files(self) -> DataFrame:
        """The load log, one row per file seen, with its ``load_batch``."""
        return self._log.read()

    def documents(self) -> DataFrame:
        """Documents of committed batches."""
        return self._committed().where(~F.coalesce("rejected", F.lit(False))).select("raw_log")

    def rejected_lines(self) -> DataFrame:
        """Lines of line files that hold no document: ``file_name`` and ``line``."""
        return self._committed().where("rejected").select("file_name", F.col("raw_log").alias("line"))

    def _committed(self) -> DataFrame:
        committed = self.loaded_files().select("load_batch").distinct()
        return self._documents.read().join(committed, "load_batch", "left_semi")

    def rejects(self) -> DataFrame:
        """Files that did not parse, each reported once."""
        return self.loaded_files().where(~F.col("parsed")).select("file_name").distinct()

    def next_batch(self) -> int:
        ids = self._documents.batch_ids() + self._log.batch_ids()
        return max(ids, default=0) + 1

    def write_batch(self, files: DataFrame) -> int | None:
        """Load ``files`` (``file_name, landed_at, body``) as one batch, skipping
        files already in the log. Returns the batch number, or None."""
        if self._log.unseen(files.select("file_name")).isEmpty():
            return None  # known from the names alone, without reading a body
        chosen = self._log.unseen(files.select("file_name", "landed_at", "body"))
        framed = frame_bodies(chosen).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if framed.isEmpty():
                return None
            batch = self.next_batch()
            documents = explode_records(framed).select(
                F.col("record").alias("raw_log"), F.lit(None).alias("file_name"), F.lit(False).alias("rejected")
            )
            self._documents.write_batch(documents, batch)
            log = framed.select(
                "file_name",
                "landed_at",
                load_timestamp().alias("load_ltz"),
                F.coalesce(F.size("records"), F.lit(0)).cast("bigint").alias("records"),
                "parsed",
            )
            # The log entry commits the batch (one file, so it appears at once).
            self._log.write_batch(log, batch)
            return batch
        finally:
            framed.unpersist()

    def load_lines(self, folder: str, prefix: str = "") -> int | None:
        """Load the files under ``folder`` that are not in the log yet, one document per line.

        A line that holds a JSON object becomes a document as it is; blank lines
        are skipped, and any other line is kept as rejected. Every line is read,
        parsed and written once. Returns the batch number, or None if there is no
        new file.
        """
        files = stage_list(self.spark, folder, prefix).join(self.loaded_files(), "file_name", "left_anti")
        files = self.spark.createDataFrame(files.select("file_name", "modified").collect(), "file_name string, landed_at timestamp")
        names = [row.file_name for row in files.select("file_name").collect()]
        if not names:
            return None
        batch = self.next_batch()
        lines = read_lines(self.spark, folder, names).where(F.col("line").rlike(r"\S"))
        documents = lines.select(F.col("line").alias("raw_log"), "file_name", (~is_object(F.col("line"))).alias("rejected"))
        self._documents.write_batch(documents, batch, as_read=True)
        written = self._documents.read(batches=[batch])
        records = written.groupBy("file_name").agg(F.count(F.when(~F.col("rejected"), 1)).alias("records"))
        log = files.join(records, "file_name", "left").select(
            "file_name",
            "landed_at",
            load_timestamp().alias("load_ltz"),
            F.coalesce("records", F.lit(0)).alias("records"),
            F.lit(True).alias("parsed"),
        )
        self._log.write_batch(log, batch)
        return batch


def load_named_files(files: DataFrame, names: Iterable[str] | DataFrame, store: RawStore) -> DataFrame:
    """Append the records of the named files; returns unparseable file names.

    ``names`` is a list, or a DataFrame with a ``file_name`` column when there
    are many (it is then semi-joined, not sent through the driver). A name
    given twice, or already loaded by an earlier run, is loaded once; names
    with no file add nothing.
    """
    if isinstance(names, DataFrame):
        chosen = files.join(names.select("file_name"), "file_name", "left_semi")
    else:
        chosen = files.where(F.col("file_name").isin(sorted(set(names))))
    store.write_batch(chosen)
    return store.rejects()


def load_new_files(files: DataFrame, store: RawStore) -> DataFrame:
    """Append the records of every file not loaded before; returns the
    unparseable file names. A rerun with no new files adds nothing."""
    store.write_batch(files)
    return store.rejects()
