"""Connected components of a graph given as a table of links, and checkpoints."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.session import shared_root

BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000  # rows that go to Python at once; with whole texts Spark's default takes ten times the memory


@contextmanager
def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """Send few rows to Python at once in the jobs that run inside."""
    before = spark.conf.get(BATCH)
    spark.conf.set(BATCH, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH, before)


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the cluster's shared checkpoint folder."""
    spark: SparkSession = df.sparkSession
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    with small_batches(spark):
        return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it reaches, for every end of a link.

    ``links`` has the columns ``a`` and ``b``. Links are rewired towards the
    smallest neighbour, first from all neighbours and then from the smaller
    ones, until every component is a star around its smallest id. The number of passes
    grows with the logarithm of the component size, and no component is ever
    held by one task. Links of an id with itself are allowed; links with NULL
    are ignored.
    """
    edges = stored(
        links.filter("a IS NOT NULL AND b IS NOT NULL")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = _state(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)))
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("to"))
    moved = edges.join(least, "a").filter("b > to").select(F.col("b").alias("a"), F.col("to").alias("b"))
    return moved.union(least).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
