"""Parquet tables with append, replace, truncate and delete.

Plain Parquet has no MERGE, DELETE or TRUNCATE, so ``Table`` is a folder of
numbered versions (``version=N``). Appends add files to the current version.
Replace, truncate and delete write the next version and leave the earlier
one readable until the new one is committed; nothing is ever removed. The
current version is the highest one whose write finished (has ``_SUCCESS``).
A version that changes some partitions only holds just these, with a list of
their values; the others are read where they are.
A table may continue a read-only table (``base``) that appends never copy.
One writer per table is assumed; on object stores the switch to a new version
is a listing, not an atomic rename.

``BatchTable`` is the append-only form used by loads: one folder per load
batch, each written once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Folder in a version that lists the partitions it replaces; readers of the version skip the name.
_REPLACED = "_replaced"

_VERSION = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    # The Hadoop FileSystem of the path (HDFS, object stores, local), for
    # listing folders and checking that a write finished.
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible store."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it is absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


class Table:
    """A Parquet table at ``root`` with a fixed schema and optional partitions.

    ``base`` optionally names rows stored elsewhere (for example a read-only
    table this one continues): until the first replace, truncate or delete,
    the table reads as ``base`` plus the rows appended here, so appending
    never copies the base. Version 1 holds the appends on top of the base;
    later versions hold the whole table, or the partitions they changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        base: DataFrame | None = None,
        derive: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.base = base.select(*schema.fieldNames()) if base is not None else None
        # Adds the partition columns to rows about to be written.
        self.derive = derive or (lambda df: df)

    # -- versions ---------------------------------------------------------
    def _versions(self) -> list[int]:
        """All version numbers, newest first, those of unfinished writes included."""
        found = (_VERSION.match(name) for name in list_names(self.spark, self.root))
        return sorted((int(m.group(1)) for m in found if m), reverse=True)

    def current_version(self) -> int | None:
        """The newest version that was written to its end."""
        done = (v for v in self._versions() if path_exists(self.spark, f"{self._version_path(v)}/_SUCCESS"))
        return next(done, None)

    def _version_path(self, version: int) -> str:
        return f"{self.root}/version={version:06d}"

    def _write(self, df: DataFrame, version: int, mode: str) -> None:
        rows = df.select(*self.schema.fieldNames(), *self.partition_by)
        if self.partition_by:
            # Else every task writes a file into every partition; large partitions are split again.
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.mode(mode)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self._version_path(version))

    def _layers(self) -> list[tuple[int, list | None]]:
        """Versions that hold current rows, newest first, each with the partition
        values whose earlier rows it replaces (None: it replaces them all)."""
        found = []
        for version in self._versions():
            path = self._version_path(version)
            if not path_exists(self.spark, f"{path}/_SUCCESS"):
                continue
            partial = path_exists(self.spark, f"{path}/{_REPLACED}/_SUCCESS")
            values = [row[0] for row in self.spark.read.parquet(f"{path}/{_REPLACED}").collect()] if partial else None
            found.append((version, values))
            if values is None and version > 1:
                break
        return found

    def _outside(self, values: list) -> Column:
        """Whether a row's partition value is none of ``values``, which may hold None."""
        value = F.col(self.partition_by[0])
        listed = F.coalesce(value.isin([v for v in values if v is not None]), F.lit(False))
        return ~(listed | value.isNull()) if None in values else ~listed

    # -- reads ------------------------------------------------------------
    def read(self, where: Column | None = None, base_where: Column | None = None) -> DataFrame:
        """Rows of the current version (an empty frame before the first write).

        ``where`` may only use partition columns; it prunes partitions.
        ``base_where`` filters the base rows, which have no partition columns.
        """
        parts, replaced, layers = [], [], self._layers()
        for version, values in layers:
            df = self.spark.read.schema(self.schema).parquet(self._version_path(version))
            # An emptied partitioned version has no partition folders to filter on.
            if all(c in df.columns for c in self.partition_by):
                df = df if where is None else df.where(where)
                df = df.where(self._outside(replaced)) if replaced else df
            parts.append(df.select(*self.schema.fieldNames()))
            replaced = replaced + (values or [])
        if self.base is not None and not any(values is None and version > 1 for version, values in layers):
            base = self.base if base_where is None else self.base.where(base_where)
            if replaced:
                base = self.derive(base).where(self._outside(replaced)).select(*self.schema.fieldNames())
            parts.append(base)
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return reduce(DataFrame.unionByName, reversed(parts))

    def count(self) -> int:
        return self.read().count()

    # -- writes -----------------------------------------------------------
    def append(self, df: DataFrame) -> None:
        """Add rows to the current version (creating the first one)."""
        version = self.current_version()
        self._write(self.derive(df), 1 if version is None else version, "append")

    def replace(self, df: DataFrame) -> None:
        """Make ``df`` the table's contents as a new version (never version 1,
        which is reserved for appends on top of the base)."""
        version = max([1, *self._versions()])  # a killed write keeps its number
        self._write(self.derive(df), version + 1, "errorifexists")

    def replace_partitions(self, df: DataFrame, values: Sequence) -> None:
        """Make ``df`` the contents of the partitions with these ``values``, as a
        new version. The files of all other partitions stay as they are. ``df``
        must not hold rows of other partitions."""
        (column,) = self.partition_by
        version = max([1, *self._versions()]) + 1
        kind = self.derive(self.spark.createDataFrame([], self.schema)).schema[column].dataType
        listed = self.spark.createDataFrame([(v,) for v in values], StructType([StructField(column, kind)]))
        listed.coalesce(1).write.parquet(f"{self._version_path(version)}/{_REPLACED}")
        self._write(self.derive(df), version, "append")

    def partitions_where(self, predicate: Column) -> list:
        """The partition values of rows for which ``predicate`` is true."""
        return [row[0] for row in self.derive(self.read()).where(predicate).select(*self.partition_by).distinct().collect()]

    def read_partitions(self, values: Sequence) -> DataFrame:
        """The rows of the partitions with these values."""
        inside = ~self._outside(list(values))
        return self.derive(self.read(inside)).where(inside).select(*self.schema.fieldNames())

    def truncate(self) -> None:
        """Empty the table, keeping its schema."""
        self.replace(self.spark.createDataFrame([], self.schema))

    def delete_where(self, predicate: Column) -> None:
        """Remove rows where ``predicate`` is true; rows where it is NULL stay.

        Of a partitioned table, only partitions that lose rows are written
        again. If no row matches, nothing is written.
        """
        others = ~F.coalesce(predicate, F.lit(False))
        if len(self.partition_by) == 1:
            if values := self.partitions_where(predicate):
                self.replace_partitions(self.read_partitions(values).where(others), values)
        elif not self.read().where(predicate).isEmpty():
            self.replace(self.read().where(others))

    def snapshot(self, root: str) -> Table:
        """Copy the current rows to a new table that later changes do not touch."""
        backup = Table(self.spark, root, self.schema, self.partition_by, derive=self.derive)
        backup.replace(self.read())
        return backup


_BATCH = re.compile(r"^load_batch=(\d+)$")


class BatchTable:
    """An append-only table stored as numbered load batches.

    Each batch is written once into its own folder (``load_batch=N``) and
    never changed, so a writer that crashes mid-batch leaves only a folder
    that readers ignore (see ``TypedStore``), and batch numbers serve as
    offsets for change tracking.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def batch_ids(self) -> list[int]:
        ids = []
        for name in list_names(self.spark, self.root):
            match = _BATCH.match(name)
            if match:
                ids.append(int(match.group(1)))
        return sorted(ids)

    def write_batch(self, df: DataFrame, batch: int, files: int | None = None, as_read: bool = False) -> None:
        """Write ``batch``, in ``files`` files or in files of a suitable size; with
        ``as_read`` each task writes what it has read, which saves a shuffle when
        tasks are of even size already."""
        out = df.select(*self.schema.fieldNames())
        if not as_read:
            # Either way the rows are made in parallel and only then gathered.
            out = out.hint("rebalance") if files is None else out.repartition(files)
        out.write.mode("errorifexists").parquet(f"{self.root}/load_batch={batch}")

    def full_schema(self) -> StructType:
        return StructType([*self.schema.fields, StructField("load_batch", LongType(), True)])

    def read(self, after: int | None = None, batches: Sequence[int] | None = None) -> DataFrame:
        """Rows with their ``load_batch`` (an empty frame before any write).

        With ``after`` only batches numbered above it, and with ``batches``
        only those batches, are read, addressed by path, so other batches
        cost neither file listing nor reading.
        """
        ids = self.batch_ids()
        if after is not None:
            ids = [i for i in ids if i > after]
        if batches is not None:
            wanted = set(batches)
            ids = [i for i in ids if i in wanted]
        if not ids:
            return self.spark.createDataFrame([], self.full_schema())
        reader = self.spark.read.schema(self.full_schema()).option("basePath", self.root)
        if after is None and batches is None:
            return reader.parquet(self.root)
        return reader.parquet(*[f"{self.root}/load_batch={i}" for i in ids])
