"""Geolocation ranges without overlaps: each address belongs to the narrowest range that holds it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglark.functions.network import ip_block
from loglark.operators.range_join import DEFAULT_BITS
from loglark.schemas import IP_RANGES

_PLACE = [c for c in IP_RANGES.fieldNames() if c not in ("start_ip_int", "end_ip_int", "join_key", "start_ip", "end_ip")]


def dotted(address: Column) -> Column:
    """Dotted text of a numeric IPv4 address."""
    parts = [F.shiftright(address, bits).bitwiseAND(F.lit(255)) for bits in (24, 16, 8, 0)]
    return F.concat_ws(".", *[part.cast("string") for part in parts])


def without_overlaps(ranges: DataFrame) -> DataFrame:
    """Ranges that cover the same addresses, each exactly once, with the columns of ``ranges``.

    An address goes to the narrowest range that holds it, and among equally
    narrow ones to that with the highest start. A run of consecutive addresses
    of one range becomes a row, cut where a /16 block ends, so that ``join_key``,
    the block of the row, finds every address in it. Ranges that end before
    they start, or lack a bound, cover nothing.

    Each block is cut at the bounds of all its ranges. The pieces are compared
    with the ranges of their block only, so the work is spread over blocks and
    grows with the number of ranges that overlap at one address.
    """
    size = 1 << DEFAULT_BITS
    start, end = F.col("start_ip_int"), F.col("end_ip_int")
    blocks = ranges.where(start <= end).select(
        start.alias("start"),
        F.struct((end - start).alias("width"), (-start).alias("later_first"), *_PLACE).alias("range"),
        F.explode(F.sequence(ip_block(start), ip_block(end))).alias("block"),
        end.alias("end"),
    )
    inside = blocks.select(
        "block",
        "range",
        F.greatest("start", F.col("block") * size).alias("low"),
        F.least("end", F.col("block") * size + size - 1).alias("high"),
    )
    bounds = inside.select("block", F.explode(F.array("low", F.col("high") + 1)).alias("first")).distinct()
    by_block = Window.partitionBy("block").orderBy("first")
    pieces = bounds.withColumn("last", F.lead("first").over(by_block) - 1).where("last IS NOT NULL")
    held = pieces.join(inside.withColumnRenamed("block", "_block"), F.expr("block = _block AND first BETWEEN low AND high"))
    owned = held.groupBy("block", "first", "last").agg(F.min("range").alias("range"))

    # Neighbouring pieces of one range are joined again.
    before = F.lag(F.struct("last", "range")).over(by_block)
    follows = (before["last"] == F.col("first") - 1) & (before["range"] == F.col("range"))
    runs = owned.withColumn("run", F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("run").over(by_block))
    rebuilt = runs.groupBy("block", "run").agg(
        F.min("first").alias("start_ip_int"), F.max("last").alias("end_ip_int"), F.first("range").alias("range")
    )
    return rebuilt.select(
        "start_ip_int",
        "end_ip_int",
        F.col("block").alias("join_key"),
        dotted(F.col("start_ip_int")).alias("start_ip"),
        dotted(F.col("end_ip_int")).alias("end_ip"),
        *[F.col(f"range.{c}").alias(c) for c in _PLACE],
    )
