"""Prepares the ``documents`` table for training a language model.

The stages run in order. Each takes the documents that the stage before kept
and returns documents again; the last one returns token sequences. Between
stages the rows are written to the cluster's shared folder, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.llm import language, near_duplicates, packing, queries, repeated_lines, secret_scan
from loglark.operators.links import stored
from loglark.session import run_folder

MOST_BROADCAST = 1_000_000  # ids, about 16 MB


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text has no letters or is noise in every language it could be in."""
    model = language.fit(docs.select("text", F.col("lang").alias("language")))
    return _without(docs, language.identified(docs, model).filter("NOT kept"))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of line runs, and documents that consist of nothing else."""
    cleaned = repeated_lines.without_repeated_lines(docs)
    emptied = (F.col("n_lines_removed") > 0) & ~F.col("text").rlike(r"[^ \t\n\x0B\f\r]")
    return _counted(cleaned.filter(~emptied).select(docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicates(docs).filter("NOT kept"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts."""
    return _counted(docs.withColumn("text", secret_scan.masked(F.col("text"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences of 2048 tokens."""
    return packing.packed(docs, queries.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", delete_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns the packed sequences."""
    root = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars``, if the documents have it, for their present texts."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not among the dropped ones; few ids are sent to every task."""
    ids = stored(dropped.select("doc_id").distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= MOST_BROADCAST else ids, "doc_id", "left_anti")
