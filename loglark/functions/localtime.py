"""Local wall-clock time, weekday and time-of-day labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The time-of-day lookup: local hour (0-23) to its label, in hour order.
TIME_OF_DAY = (
    (0, "Late at night"),
    (1, "Late at night"),
    (2, "Late at night"),
    (3, "Toward morning"),
    (4, "Toward morning"),
    (5, "Toward morning"),
    (6, "Early morning"),
    (7, "Early morning"),
    (8, "Early morning"),
    (9, "Mid-morning"),
    (10, "Mid-morning"),
    (11, "Late morning"),
    (12, "Late morning"),
    (13, "Early afternoon"),
    (14, "Early afternoon"),
    (15, "Mid-afternoon"),
    (16, "Mid-afternoon"),
    (17, "Late afternoon"),
    (18, "Late afternoon"),
    (19, "Early evening"),
    (20, "Early evening"),
    (21, "Late evening"),
    (22, "Late evening"),
    (23, "Late evening"),
)

# English weekday abbreviations, Monday first (the order of ``weekday``).
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Labels in the order they occur through the day, each once.
TIME_OF_DAY_ORDER = tuple(dict.fromkeys(label for _, label in TIME_OF_DAY))


def to_local_time(utc: Column | str, zone: Column | str) -> Column:
    """UTC wall time (TIMESTAMP_NTZ) on the wall clock of each row's IANA zone."""
    utc = F.col(utc) if isinstance(utc, str) else utc
    zone = F.col(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), zone, utc)


def day_name(ts: Column | str) -> Column:
    """English three-letter weekday, 'Mon' to 'Sun' (a literal-array index,
    cheaper per row than formatting the date)."""
    names = F.array(*[F.lit(name) for name in WEEKDAYS])
    return F.element_at(names, F.weekday(ts) + 1)


def time_of_day(hour: Column) -> Column:
    """Label of a local hour from the lookup, as a literal array index.

    The 24-entry lookup is a constant, so it is evaluated inside generated
    code rather than joined.
    """
    labels = F.array(*[F.lit(label) for _, label in TIME_OF_DAY])
    return F.when(hour.between(0, 23), F.element_at(labels, hour + 1))


def time_of_day_lookup(spark: SparkSession) -> DataFrame:
    """The lookup as a 24-row table (hour INT, tod_name STRING)."""
    return spark.createDataFrame(list(TIME_OF_DAY), "hour int, tod_name string")


def hours_per_label(lookup: DataFrame) -> DataFrame:
    """Review of a lookup: each label with its hours joined by commas, in
    hour order (``tod_name, hours``)."""
    return lookup.groupBy("tod_name").agg(
        F.array_join(F.array_sort(F.collect_list(F.col("hour"))), ",").alias("hours")
    )


def tod_rank(label: Column) -> Column:
    """Position of a label in the day (1 = 'Late at night'); for tie-breaks."""
    ordered = F.array(*[F.lit(name) for name in TIME_OF_DAY_ORDER])
    return F.array_position(ordered, label)


def render_in_zones(df: DataFrame, ts: str, zones: Sequence[str]) -> DataFrame:
    """One row per input row and zone: the instant on that zone's wall clock."""
    zone_list = F.array(*[F.lit(z) for z in zones])
    return (
        df.withColumn("zone", F.explode(zone_list))
        .withColumn("local_time", to_local_time(F.col(ts), F.col("zone")))
        .withColumn("local_dow", day_name(F.col("local_time")))
    )
