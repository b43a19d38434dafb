"""Standing file ingest: landed files to the typed lineage table.

A Structured Streaming file source lists the landing folder and hands each
micro-batch of new files (whole-file text) to ``TypedStore.write_batch``
through ``foreachBatch``. The stream's checkpoint remembers which files it
has seen, and the store's load log skips files loaded by any earlier load,
batch or stream, so a restart loses and repeats nothing, and a file rewritten
under a name already loaded is not loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglark.sources.landed import decoded_path, qualified
from loglark.sources.lineage import TypedStore

LIST_IN_TASKS = "spark.sql.sources.parallelPartitionDiscovery.threshold"
ALWAYS_DRIVER = str((1 << 31) - 1)


def landed_files_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``folder`` as a stream of ``file_name, landed_at, body``.

    By default tasks look up the files of a large folder and of each micro-batch,
    and send what they find to the driver, about 485 bytes a file: for millions
    of files more than it accepts. On a mounted folder or HDFS the driver is as
    quick on its own, so the session is set to that. Object stores answer too
    slowly for it.
    """
    root = qualified(spark, folder)
    if root.split(":")[0] in ("file", "hdfs"):
        spark.conf.set(LIST_IN_TASKS, ALWAYS_DRIVER)
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        # Of a backlog, files for the next ten batches are remembered; else nearly every batch lists the whole folder.
        reader = reader.option("maxCachedFiles", str(10 * max_files_per_trigger))
    return reader.load(folder).select(
        F.substring(decoded_path(F.col("_metadata.file_path")), len(root) + 2, 1 << 20).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def auto_ingest(
    spark: SparkSession,
    folder: str,
    store: TypedStore,
    checkpoint: str,
    processing_time: str | None = "1 minute",
    available_now: bool = False,
    max_files_per_trigger: int | None = 20_000,
) -> StreamingQuery:
    """Start loading each file landing under ``folder`` into ``store``.

    ``max_files_per_trigger`` bounds a micro-batch, so a backlog (a first
    run, or a catch-up after a pause) is loaded in several batches rather
    than one unbounded one.
    """
    files = landed_files_stream(spark, folder, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        # Streams switch this off; without it a load writes as many files as there are shuffle partitions.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        store.write_batch(batch, names_first=False)

    writer = files.writeStream.foreachBatch(load)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_refresh(spark: SparkSession, folder: str, store: TypedStore, checkpoint: str) -> StreamingQuery:
    """Load every present file not yet loaded, then stop."""
    query = auto_ingest(spark, folder, store, checkpoint, available_now=True)
    query.awaitTermination()
    return query


def ingest_status(store: TypedStore, files: DataFrame) -> DataFrame:
    """Per landed file (``file_name, landed_at``): whether it is loaded, how
    many typed rows it gave, and whether it is still pending.

    A file counts as loaded when it has typed rows, or when it was loaded
    and held no records.
    """
    rows = store.rows().groupBy(F.col("log_file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("loaded_rows")
    )
    log = store.loaded_files().groupBy("file_name").agg(
        F.max(F.col("parsed") & (F.col("records") == 0)).alias("empty_load")
    )
    status = files.select("file_name", "landed_at").join(rows, "file_name", "left").join(log, "file_name", "left")
    loaded_rows = F.coalesce(F.col("loaded_rows"), F.lit(0))
    loaded = (loaded_rows > 0) | F.coalesce(F.col("empty_load"), F.lit(False))
    return status.select(
        "file_name", "landed_at", loaded.alias("loaded"), loaded_rows.alias("loaded_rows"), (~loaded).alias("pending")
    )


def ingest_state(spark: SparkSession, query: StreamingQuery | None, store: TypedStore, files: DataFrame) -> DataFrame:
    """One row for the ingest as a whole: ``execution_state`` (RUNNING or
    STOPPED), files pending, and the files and rows loaded so far."""
    state = "RUNNING" if query is not None and query.isActive else "STOPPED"
    status = ingest_status(store, files)
    return status.agg(
        F.lit(state).alias("execution_state"),
        F.count(F.when(F.col("pending"), 1)).alias("pending_files"),
        F.count(F.when(F.col("loaded"), 1)).alias("loaded_files"),
        F.sum("loaded_rows").cast("bigint").alias("loaded_rows"),
    )
