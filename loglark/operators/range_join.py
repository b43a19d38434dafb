"""Range join: match each point to every range holding it (inclusive bounds).

A bare ``between`` condition plans as a nested-loop join. Instead each range
is exploded over the coarse blocks it covers (``lo >> bits`` to ``hi >> bits``)
and joined to the point's single block with an equality, keeping ``between``
as the residual. A point has one block, so no pair is produced twice, and a
range spanning several blocks is found from any of them.

Strategy: the exploded range side is broadcast when its row count is within
``broadcast_rows`` (checked with one aggregate over the dimension; default
from the session setting ``loglark.rangeJoin.broadcastRows``). Beyond that
both sides are shuffled on the block; the point side is salted so that a
block holding a large share of all points is spread over ``salt_buckets``
tasks (``loglark.rangeJoin.saltBuckets``), with the range side replicated
once per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BITS = 16
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_SALT_BUCKETS = 16

_BLOCK = "_rj_block"
_SALT = "_rj_salt"


def explode_blocks(ranges: DataFrame, lo: str, hi: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """One row per range and coarse block it covers."""
    span = F.sequence(F.shiftright(F.col(lo), bits), F.shiftright(F.col(hi), bits))
    return ranges.withColumn(_BLOCK, F.explode(span))


def block_rows(ranges: DataFrame, lo: str, hi: str, bits: int = DEFAULT_BITS) -> int:
    """Rows the exploded range side will have (one aggregate, no collect of rows)."""
    span = F.shiftright(F.col(hi), bits) - F.shiftright(F.col(lo), bits) + 1
    total = ranges.where(F.col(lo) <= F.col(hi)).agg(F.sum(span)).first()[0]
    return int(total or 0)


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    point: str,
    lo: str,
    hi: str,
    bits: int = DEFAULT_BITS,
    broadcast: bool | None = None,
    broadcast_rows: int | None = None,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Inner join of points with every range where ``lo <= point <= hi``.

    Column names of ``points`` and ``ranges`` must not overlap. Points whose
    value is NULL match nothing. ``broadcast=None`` decides by size.
    """
    conf = points.sparkSession.conf
    if broadcast_rows is None:
        broadcast_rows = int(conf.get("loglark.rangeJoin.broadcastRows", str(DEFAULT_BROADCAST_ROWS)))
    if salt_buckets is None:
        salt_buckets = int(conf.get("loglark.rangeJoin.saltBuckets", str(DEFAULT_SALT_BUCKETS)))
    blocks = explode_blocks(ranges.where(F.col(lo) <= F.col(hi)), lo, hi, bits)
    keyed = points.where(F.col(point).isNotNull()).withColumn(_BLOCK, F.shiftright(F.col(point), bits))
    if broadcast is None:
        broadcast = block_rows(ranges, lo, hi, bits) <= broadcast_rows

    if broadcast:
        right = F.broadcast(blocks)
        condition: Column = keyed[_BLOCK] == right[_BLOCK]
    else:
        # Salt the point side by row content (deterministic, so a recomputed
        # task gets the same salt) and replicate ranges once per salt value.
        keyed = keyed.withColumn(_SALT, F.pmod(F.xxhash64(*points.columns), F.lit(salt_buckets)))
        right = blocks.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>")))
        condition = (keyed[_BLOCK] == right[_BLOCK]) & (keyed[_SALT] == right[_SALT])

    condition = condition & keyed[point].between(right[lo], right[hi])
    joined = keyed.join(right, condition, "inner")
    return joined.select(*[keyed[c] for c in points.columns], *[right[c] for c in ranges.columns])
