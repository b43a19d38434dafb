"""Places of stored enriched events compared with the present geolocation ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.functions.localtime import day_name, time_of_day, to_local_time
from loglark.functions.network import ipv4_to_int
from loglark.operators.range_join import range_join
from loglark.sources.tables import EnrichedTable, event_month

# What tells whether a row's place is still right.
PLACE = ("ip_int", "city", "country", "gamer_ltz_name")
CURRENT = ("city", "region", "country", "timezone")


def corrections(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each distinct stale place of ``rows``, with the place its address has now.

    A place is stale if no range that holds its address has its city, country
    and time zone. ``current`` is taken from the lowest range that holds the
    address and has a time zone; stale places without one are left out. Only
    distinct addresses and places are looked up, not every row.
    """
    places = rows.withColumn("ip_int", ipv4_to_int("ip_address")).where("ip_int IS NOT NULL").select(*PLACE).distinct()
    now = ranges.select("start_ip_int", "end_ip_int", F.struct(*CURRENT).alias("now"))
    found = range_join(places, now, "ip_int", "start_ip_int", "end_ip_int")
    same = (
        F.col("city").eqNullSafe(F.col("now.city"))
        & F.col("country").eqNullSafe(F.col("now.country"))
        & F.col("gamer_ltz_name").eqNullSafe(F.col("now.timezone"))
    )
    usable = F.when(F.col("now.timezone").isNotNull(), F.struct("start_ip_int", "now"))
    verdicts = found.groupBy(*PLACE).agg(F.max(same).alias("right"), F.min(usable).alias("lowest"))
    return verdicts.where("NOT right AND lowest IS NOT NULL").select(*PLACE, F.col("lowest.now").alias("current"))


def corrected(rows: DataFrame, stale: DataFrame) -> DataFrame:
    """``rows`` with the ``corrections`` applied: place, zone, and the local time that follows from it."""
    columns = rows.columns
    joined = _with_current(rows, stale, "left")
    changed = F.col("current").isNotNull()
    joined = joined.withColumn("_local", F.when(changed, to_local_time("game_event_utc", F.col("current.timezone"))))
    values = {
        "city": F.col("current.city"),
        "region": F.col("current.region"),
        "country": F.col("current.country"),
        "gamer_ltz_name": F.col("current.timezone"),
        "game_event_ltz": F.col("_local"),
        "dow_name": F.when(F.col("_local").isNotNull(), day_name("_local")),
        "tod_name": time_of_day(F.hour("_local")),
    }
    return joined.select(*[F.when(changed, values[c]).otherwise(F.col(c)).alias(c) if c in values else c for c in columns])


def refresh_places(table: EnrichedTable, ranges: DataFrame) -> int:
    """Correct the stale places of a stored table; returns how many months were written again.

    Only months with a row to correct are rewritten. All other files stay, so
    a run after which nothing is stale writes nothing.
    """
    rows = table.read()
    stale = corrections(rows, ranges).persist()
    try:
        concerned = _with_current(rows, stale, "inner").select(event_month(F.col("game_event_utc"))).distinct()
        months = [row[0] for row in concerned.collect()]
        if months:
            table.replace_partitions(corrected(table.read_partitions(months), stale), months)
    finally:
        stale.unpersist()
    return len(months)


def _with_current(rows: DataFrame, stale: DataFrame, how: str) -> DataFrame:
    keyed = rows.withColumn("ip_int", ipv4_to_int("ip_address"))
    other = stale.select(*[F.col(c).alias("_" + c) for c in PLACE], "current")
    # The address is never NULL in a correction, so rows without one needn't meet in one task.
    same = F.col("ip_int") == F.col("_ip_int")
    for c in PLACE[1:]:
        same = same & F.col(c).eqNullSafe(F.col("_" + c))
    return keyed.join(other, same, how)
