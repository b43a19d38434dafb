"""Landed JSON files: framing into records, listing and reading a folder.

A landed file holds event records in one of two framings: a JSON array
(on one line or indented over many), or one JSON object per line. A body
that starts with ``[`` (after white space) is an array; anything else is
read line by line, skipping blank lines. A body that does not parse yields
no records and is reported by name. Record numbers start at 1.

Framing is done with JVM-side JSON functions on whole-file text, so many
small files are handled as rows of one DataFrame, in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.storage import _fs


def frame_bodies(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds ``records`` (array of record JSON texts, NULL when unparseable)
    and ``parsed`` (whether the body parsed) to a table of file bodies."""
    body = F.col(body_col)
    as_array = F.from_json(body, "array<string>")
    lines = F.filter(F.split(body, r"\r?\n"), lambda line: line.rlike(r"\S"))
    lines_ok = F.forall(lines, lambda line: F.from_json(line, "map<string,string>").isNotNull())
    as_lines = F.when(lines_ok, F.transform(lines, lambda line: F.trim(line)))
    records = F.when(body.rlike(r"^\s*\["), as_array).otherwise(as_lines)
    return files.withColumn("records", records).withColumn("parsed", F.col("records").isNotNull())


def explode_records(framed: DataFrame, keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """One row per record of parsed files: ``keep`` columns, ``position``
    (1-based) and ``record`` (JSON text)."""
    return framed.where(F.col("parsed")).select(
        *keep, F.posexplode(F.col("records")).alias("_pos", "record")
    ).select(*keep, (F.col("_pos") + 1).cast("bigint").alias("position"), "record")


def file_records(files: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Records of every parseable file (framing as described above)."""
    return explode_records(frame_bodies(files, body_col), keep)


def unparseable_files(files: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Names of files whose body does not parse."""
    return frame_bodies(files, body_col).where(~F.col("parsed")).select(*keep)


def qualified(spark: SparkSession, path: str) -> str:
    """A path in the fully qualified form file listings report."""
    fs, hpath = _fs(spark, path)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def decoded_path(path: Column) -> Column:
    """A file's path as it is listed; file metadata has it percent-encoded."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _relative(path_col, root: str):
    return F.substring(path_col, len(root) + 2, 1 << 20)


def _load_path(folder: str, prefix: str) -> str:
    folder = folder.rstrip("/")
    if "/" in prefix:
        return f"{folder}/{prefix.rsplit('/', 1)[0]}"
    return folder


def stage_list(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Files under ``folder`` whose relative name starts with ``prefix``:
    ``file_name, size, modified``. File contents are never read."""
    root = qualified(spark, folder)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(_load_path(folder, prefix))
        .select(
            _relative(F.col("path"), root).alias("file_name"),
            F.col("length").alias("size"),
            F.col("modificationTime").alias("modified"),
        )
    )
    return listing.where(F.col("file_name").startswith(prefix)) if prefix else listing


def read_stage(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Whole-file text of every file under ``folder`` matching ``prefix``:
    ``file_name, landed_at`` (the file's modification time) and ``body``."""
    root = qualified(spark, folder)
    files = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .load(_load_path(folder, prefix))
        .select(
            _relative(decoded_path(F.col("_metadata.file_path")), root).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("value").alias("body"),
        )
    )
    return files.where(F.col("file_name").startswith(prefix)) if prefix else files


def is_object(line: Column) -> Column:
    """Whether a text is one JSON object and nothing else."""
    # Inside an array, text after the object makes the whole invalid instead of being ignored.
    objects = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<map<string,string>>")
    return F.coalesce((F.size(objects) == 1) & F.get(objects, F.lit(0)).isNotNull(), F.lit(False))


def read_lines(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """The lines of the named files under ``folder``: ``file_name`` and ``line``.

    Only LF and CRLF end a line, and neither belongs to it. A large file is
    read by many tasks, each taking the lines that begin in its part.
    """
    root = qualified(spark, folder)
    paths = [f"{root}/{re.sub(r'([][{}*?\\])', r'\\\1', name)}" for name in names]  # else a name may be taken for a pattern
    lines = spark.read.option("lineSep", "\n").text(paths)
    return lines.select(
        _relative(decoded_path(F.col("_metadata.file_path")), root).alias("file_name"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def scan_json(files: DataFrame, prefix: str = "") -> DataFrame:
    """Query landed files in place: ``file_name, position, record`` for each
    record of each parseable file whose name starts with ``prefix``."""
    chosen = files.where(F.col("file_name").startswith(prefix)) if prefix else files
    return file_records(chosen.select("file_name", "body"))
