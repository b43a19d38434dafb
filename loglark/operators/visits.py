"""Gamers' visits and how many of them play at once, from events in order of time.

Both follow a gamer through time. A gamer may have a large share of all
events, so events are first ordered within the hour, and only what is left of
an hour (a few stretches of play, its first event) is put in order per gamer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglark.functions.localtime import to_local_time
from loglark.operators.enrich import geolocate
from loglark.operators.sessions import hour_segment, with_next

PAUSE_MINUTES = 30
QUARTER = 15 * 60 * 1_000_000  # microseconds; clocks are always set forward or back at a full quarter


def visits(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Visits from events (``user_login, user_event, datetime_iso8601``): stretches without a longer pause.

    Events with equal columns are one event; those without a gamer or a time
    are skipped. ``events`` counts a visit's events, ``minutes`` are the whole
    minutes from its first to its last, and ``logged_out`` tells whether a
    logout happened at its end. Per gamer, one task orders as many rows as
    there were pauses or hours of play.
    """
    known = events.where(F.col("user_login").isNotNull() & F.col("datetime_iso8601").isNotNull())
    # NULL is an event of its own inside a struct.
    instants = known.groupBy("user_login", F.col("datetime_iso8601").alias("at")).agg(
        F.collect_set(F.struct("user_event")).alias("names")
    )
    played = instants.select(
        "user_login",
        hour_segment("at").alias("hour"),
        F.col("at").alias("visit_start"),
        F.col("at").alias("visit_end"),
        F.size("names").cast("bigint").alias("events"),
        F.exists("names", lambda x: F.coalesce(x["user_event"] == "logout", F.lit(False))).alias("logged_out"),
    )
    merged = _joined(_joined(played, ["user_login", "hour"], pause_minutes), ["user_login"], pause_minutes)
    minutes = F.timestamp_diff("MINUTE", F.col("visit_start"), F.col("visit_end")).cast("bigint")
    return merged.select("user_login", "visit_start", "visit_end", "events", minutes.alias("minutes"), "logged_out")


def _joined(stretches: DataFrame, keys: list[str], pause_minutes: int) -> DataFrame:
    """Joins stretches of play of equal ``keys`` that no longer pause separates."""
    in_order = Window.partitionBy(*keys).orderBy("visit_start")
    pause = F.timestamp_diff("MICROSECOND", F.lag("visit_end").over(in_order), F.col("visit_start"))
    begins = stretches.withColumn("_begins", F.when(pause <= pause_minutes * 60_000_000, 0).otherwise(1))
    numbered = begins.withColumn("_visit", F.sum("_begins").over(in_order))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min("visit_start").alias("visit_start"),
        F.max_by("logged_out", "visit_end").alias("logged_out"),
        F.max("visit_end").alias("visit_end"),
        F.sum("events").alias("events"),
    )


def located_sessions(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Sessions with the places of their login: ``user_login, opened, closed, country, zones``.

    A login opens a session. It closes at the gamer's next later time with a
    login or logout, and counts only if there is a logout. The login's address
    gives a row for each country of the ranges that hold it, with the distinct
    ``zones`` there; ranges without a zone and unknown addresses give none.
    """
    marks = events.where(F.col("user_event").isin("login", "logout")).where(
        F.col("user_login").isNotNull() & F.col("datetime_iso8601").isNotNull()
    )
    login = F.col("user_event") == "login"
    instants = marks.groupBy("user_login", F.col("datetime_iso8601").alias("opened")).agg(
        F.max(login).alias("opens"),
        F.max(~login).alias("closes"),
        F.collect_set(F.when(login, F.col("ip_address"))).alias("addresses"),
    )
    followed = with_next(instants, "user_login", ["opened"], ["opened", "closes"], hour_segment("opened"))
    sessions = followed.where("opens AND next_closes").select(
        "user_login", "opened", F.col("next_opened").alias("closed"), F.explode("addresses").alias("ip_address")
    )
    located = geolocate(sessions, ranges.where(F.col("timezone").isNotNull()))
    return located.groupBy("user_login", "opened", "closed", "country").agg(F.collect_set("timezone").alias("zones"))


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Per country and local hour of day, the most gamers with an open session at one instant.

    ``sessions`` are those of ``located_sessions``; a gamer has one at a time.
    A session is cut at every quarter of an hour, within which each zone's clock
    shows one hour. Openings and closings are then added up within the quarter,
    so no running count has to pass from one to the next.
    """
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    quarters = F.sequence(F.floor(micros("opened") / QUARTER), F.floor((micros("closed") - 1) / QUARTER))
    cut = sessions.select("country", "zones", micros("opened").alias("opened"), micros("closed").alias("closed"), F.explode(quarters).alias("quarter"))
    begins = F.timestamp_micros(F.col("quarter") * QUARTER).cast("timestamp_ntz")
    hours = F.array_distinct(F.transform("zones", lambda zone: F.hour(to_local_time(begins, zone))))
    low, high = F.greatest("opened", F.col("quarter") * QUARTER), F.least("closed", (F.col("quarter") + 1) * QUARTER)
    steps = cut.select("country", "quarter", F.explode(hours).alias("local_hour"), F.array(_step(low, 1), _step(high, -1)).alias("steps"))
    group = ["country", "local_hour", "quarter"]
    changes = steps.select(*group, F.inline("steps")).groupBy(*group, "at").agg(F.sum("change").alias("change"))
    present = F.sum("change").over(Window.partitionBy(*group).orderBy("at"))
    return changes.withColumn("present", present).groupBy("country", "local_hour").agg(F.max("present").alias("peak_gamers"))


def _step(at: Column, change: int) -> Column:
    return F.struct(at.alias("at"), F.lit(change).alias("change"))
