"""Event enrichment: address, place, local time, weekday and time of day.

One plan replaces the enrichment that is otherwise repeated for every load
path: batch view, incremental merge and change stream all call
``enrich_logs``. It works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.functions.localtime import day_name, time_of_day, to_local_time
from loglark.functions.network import ip_block, ipv4_to_int
from loglark.operators.range_join import range_join

# Columns taken from the geolocation dimension.
RANGE_COLUMNS = ("start_ip_int", "end_ip_int", "city", "region", "country", "timezone")


def normalize_addresses(view: DataFrame, ip_col: str = "ip_address") -> DataFrame:
    """Adds ``ip_int`` (NULL when the address is not valid IPv4) and ``ip_block``."""
    return view.withColumn("ip_int", ipv4_to_int(F.col(ip_col))).withColumn("ip_block", ip_block("ip_int"))


def geolocate(
    events: DataFrame,
    ranges: DataFrame,
    ip_col: str = "ip_address",
    broadcast: bool | None = None,
) -> DataFrame:
    """Pairs each event with a valid address with every range containing it.

    Adds ``ip_int`` and the range columns ``start_ip_int, end_ip_int, city,
    region, country, timezone``. Ranges spanning several /16 blocks match in
    all of them; overlapping ranges give several rows.
    """
    points = events.withColumn("ip_int", ipv4_to_int(F.col(ip_col))).where(F.col("ip_int").isNotNull())
    dimension = ranges.select(*RANGE_COLUMNS)
    return range_join(points, dimension, "ip_int", "start_ip_int", "end_ip_int", broadcast=broadcast)


def localise(geolocated: DataFrame, utc_col: str, zone_col: str = "timezone") -> DataFrame:
    """Adds local wall time, weekday and time-of-day label in each row's zone.

    The optimizer would move later filters on these columns, which need both
    the event and its range, into the range join's condition, where they run
    for every candidate range of a block before the cheap bound check. The
    local time therefore comes from a one-row generator: such filters stay
    after the join, while filters on event columns still reach the scan.
    """
    local = to_local_time(F.col(utc_col), F.col(zone_col))
    return (
        geolocated.select("*", F.inline(F.array(F.struct(local.alias("game_event_ltz")))))
        .withColumn("dow_name", day_name(F.col("game_event_ltz")))
        .withColumn("tod_name", time_of_day(F.hour(F.col("game_event_ltz"))))
    )


def enrich_logs(
    view: DataFrame, ranges: DataFrame, broadcast: bool | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The enriched event rows (11 columns) from typed later-feed rows.

    ``view`` needs ``ip_address, datetime_iso8601, user_event, user_login``;
    ``carry`` names further columns passed through after the 11. Rows with
    an invalid address, no time, no containing range or a range without a
    time zone are dropped. Repeated input rows stay repeated.
    """
    events = view.select("ip_address", "datetime_iso8601", "user_event", "user_login", *carry).where(
        F.col("datetime_iso8601").isNotNull()
    )
    usable = ranges.where(F.col("timezone").isNotNull())
    located = geolocate(events, usable, broadcast=broadcast)
    local = localise(located, "datetime_iso8601")
    return local.select(
        F.col("ip_address"),
        F.col("user_login").alias("gamer_name"),
        F.col("user_event").alias("game_event_name"),
        F.col("datetime_iso8601").alias("game_event_utc"),
        F.col("city"),
        F.col("region"),
        F.col("country"),
        F.col("timezone").alias("gamer_ltz_name"),
        F.col("game_event_ltz"),
        F.col("dow_name"),
        F.col("tod_name"),
        *carry,
    )


def unmatched_events(view: DataFrame, ranges: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """View rows the enrichment drops, each with the first reason that applies.

    Reasons in order: ``bad_address``, ``bad_time``, ``no_range`` and
    ``no_zone`` (every containing range lacks a zone).
    """
    rows = view.select("ip_address", "user_login", "user_event", "datetime_iso8601").withColumn(
        "ip_int", ipv4_to_int(F.col("ip_address"))
    )
    # Per distinct valid address: whether any range holds it and whether any
    # holding range has a zone. Distinct addresses first, so hot addresses
    # cost one lookup, not one per event.
    addresses = rows.where(F.col("ip_int").isNotNull()).select("ip_int").distinct()
    hits = range_join(
        addresses,
        ranges.select("start_ip_int", "end_ip_int", "timezone"),
        "ip_int",
        "start_ip_int",
        "end_ip_int",
        broadcast=broadcast,
    )
    coverage = hits.groupBy("ip_int").agg(F.max(F.col("timezone").isNotNull()).alias("has_zone"))
    # Rows without a valid address get one of many negative keys, which match
    # nothing, so that they do not all meet in one task.
    spread = F.coalesce("ip_int", -1 - F.pmod(F.xxhash64("user_login", "datetime_iso8601"), F.lit(1 << 20)))
    joined = rows.withColumn("_key", spread).join(coverage.withColumnRenamed("ip_int", "_key"), "_key", "left")
    reason = (
        F.when(F.col("ip_int").isNull(), "bad_address")
        .when(F.col("datetime_iso8601").isNull(), "bad_time")
        .when(F.col("has_zone").isNull(), "no_range")
        .when(~F.col("has_zone"), "no_zone")
    )
    return joined.select(
        "ip_address", "ip_int", "user_login", "user_event", "datetime_iso8601", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def repeated_local_times(enriched: DataFrame) -> DataFrame:
    """Enriched rows whose local wall time occurs twice in their zone.

    When clocks go back, a stretch of local time is repeated; a wall time is
    in it exactly when another instant a clock shift away (30 minutes to two
    hours) shows the same wall time in that zone. Skipped local times never
    appear, since local times come from converting real instants.
    """
    utc = F.col("game_event_utc")
    repeated = F.lit(False)
    for shift in (-7200, -3600, -1800, 1800, 3600, 7200):
        twin = to_local_time(utc + F.expr(f"INTERVAL {shift} SECONDS"), F.col("gamer_ltz_name"))
        repeated = repeated | (twin == F.col("game_event_ltz"))
    return enriched.where(repeated).select(
        "gamer_name", "game_event_utc", "gamer_ltz_name", "game_event_ltz", F.lit(True).alias("ambiguous")
    )

