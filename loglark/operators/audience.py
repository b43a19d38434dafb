"""Audience figures in which no group is smaller than a given number of gamers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE = ["country", "region", "city"]

# Levels from the most local one on, with the columns that each groups by.
LEVELS = {"city": PLACE, "region": PLACE[:2], "country": PLACE[:1], "world": []}


def monthly_audience(events: DataFrame) -> DataFrame:
    """Events per local month, place and gamer. Exact repeats count once, events without a gamer don't count.

    A gamer has one row per month and place however much they play, so a busy
    place shrinks before it is grouped any further.
    """
    month = F.trunc("game_event_ltz", "month").alias("month")
    known = events.where(F.col("gamer_name").isNotNull()).distinct()
    return known.groupBy(month, *PLACE, "gamer_name").agg(F.count(F.lit(1)).alias("events"))


def split_level(audience: DataFrame, level: str, fewest: int) -> tuple[DataFrame, DataFrame]:
    """The groups of a level with ``fewest`` or more gamers, and the audience that is in none of them.

    Rows with NULL in a column that the level groups by stay in the audience.
    """
    keys = ["month", *LEVELS[level]]
    groups = (
        audience.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.sum("events").alias("events"), F.count_distinct("gamer_name").alias("gamers"))
    )
    large = groups.where(F.col("gamers") >= fewest)
    place = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in PLACE]
    return (
        large.select("month", F.lit(level).alias("level"), *place, "events", "gamers"),
        audience.join(large.select(*keys), keys, "left_anti"),
    )
