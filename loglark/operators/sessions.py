"""Per-gamer ordered analytics: next event, sessions and country moves.

"The gamer's next event" needs an ordered window per gamer, and one gamer
can hold a large share of all rows. A window partitioned by gamer alone
would put that gamer on one task, so rows are split by (gamer, time
segment): the next row inside a segment comes from a window over that
segment, and the next row after a segment's last row is the first row of the
gamer's next non-empty segment, found from a small table of per-segment
first rows taken from the same window (so the input is shuffled once and
both branches reuse that shuffle). The result equals a window over each
gamer's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglark.functions.localtime import TIME_OF_DAY_ORDER

SEGMENT = "_seg"


def with_next(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    carry: Sequence[str],
    segment: Column | None,
    prefix: str = "next_",
    distinct: bool = False,
) -> DataFrame:
    """Adds ``prefix + c`` for each ``carry`` column: its value on the next
    row of the same ``group`` in ``order`` (NULL on the last row).

    ``segment`` must not decrease along ``order`` within a group (for
    example the hour of an order time column). With ``distinct`` exact
    repeated rows count once; rows are hash-partitioned by (group, segment)
    first, which co-locates repeats, so the dedupe and the window share one
    shuffle. ``segment=None`` uses an existing ``SEGMENT`` column (keeping
    the input's partitioning on it).
    """
    fields = list(dict.fromkeys([*order, *carry]))
    rows = df if segment is None else df.withColumn(SEGMENT, segment)
    if distinct:
        rows = rows.repartition(group, SEGMENT).distinct()
    inner = Window.partitionBy(group, SEGMENT).orderBy(*order)
    rows = rows.withColumn("_next", F.lead(F.struct(*fields)).over(inner)).withColumn(
        "_rank", F.row_number().over(inner)
    )

    firsts = rows.where(F.col("_rank") == 1).select(group, SEGMENT, F.struct(*fields).alias("_first"))
    across = Window.partitionBy(group).orderBy(SEGMENT)
    firsts = firsts.select(group, SEGMENT, F.lead("_first").over(across).alias("_following"))

    joined = rows.join(firsts, [group, SEGMENT], "left")
    chosen = F.coalesce(F.col("_next"), F.col("_following"))
    out = joined
    for c in carry:
        out = out.withColumn(prefix + c, chosen[c])
    return out.drop("_next", "_rank", "_following", SEGMENT)


def hour_segment(ts: str) -> Column:
    return F.date_trunc("hour", F.col(ts))


def session_lengths(
    enriched: DataFrame, start_event: str = "login", end_event: str = "logout", extra: tuple[str, ...] = ()
) -> DataFrame:
    """Sessions from enriched rows: a start event whose next event for the
    same gamer is an end event, with the whole minutes between them.

    Exact repeated rows count once; rows are ordered by UTC time, event name
    and city; rows without a gamer name are skipped. ``extra`` names further
    columns of the start event to keep.
    """
    rows = enriched.where(F.col("gamer_name").isNotNull())
    ordered = with_next(
        rows,
        "gamer_name",
        ["game_event_utc", "game_event_name", "city"],
        ["game_event_name", "game_event_utc"],
        hour_segment("game_event_utc"),
        distinct=True,
    )
    sessions = ordered.where(
        (F.col("game_event_name") == start_event) & (F.col("next_game_event_name") == end_event)
    )
    return sessions.select(
        "gamer_name",
        F.col("game_event_utc").alias("session_start_utc"),
        F.col("next_game_event_utc").alias("session_end_utc"),
        F.col("game_event_ltz").alias("session_start_ltz"),
        "tod_name",
        F.timestamp_diff("MINUTE", F.col("game_event_utc"), F.col("next_game_event_utc"))
        .cast("bigint")
        .alias("game_session_length"),
        *extra,
    )


def sessions_by_country(enriched: DataFrame) -> DataFrame:
    """Sessions per country of the login event: count, exact median and mean
    length in minutes. The exact median keeps one counter per distinct length
    (whole minutes), so its state stays small however many sessions a
    country has, and it combines map-side."""
    sessions = session_lengths(enriched, extra=("country",))
    return sessions.groupBy("country").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile("game_session_length", 0.5).alias("median_minutes"),
        F.avg("game_session_length").alias("mean_minutes"),
    )


def weekly_retention(enriched: DataFrame) -> DataFrame:
    """Per cohort (UTC week, Monday start, of a gamer's first event) and week
    offset: how many of the cohort's gamers had events in that week.

    Events are first reduced to distinct (gamer, week) pairs with a partially
    combined aggregate, so the rest works on pairs, not events.
    """
    weeks = (
        enriched.where(F.col("gamer_name").isNotNull())
        .select("gamer_name", F.date_trunc("week", F.col("game_event_utc")).cast("date").alias("week"))
        .distinct()
    )
    cohorts = weeks.groupBy("gamer_name").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(cohorts, "gamer_name")
    offset = (F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int")
    return active.groupBy("cohort_week", offset.alias("week_offset")).agg(F.count(F.lit(1)).alias("gamers"))


FUNNEL_STEPS = ("login", "match_start", "match_end")


def event_funnel(enriched: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Per UTC date: gamers who did each of ``steps`` in order that day.

    A gamer reaches step k when an event of that name follows (strictly
    later) the time they reached step k-1; the earliest such event counts,
    which finds an ordered run whenever one exists. Each step is an aggregate
    per (gamer, date) with partial combine, joined to the events of the next
    step only.
    """
    events = enriched.where(F.col("gamer_name").isNotNull()).select(
        "gamer_name",
        F.to_date("game_event_utc").alias("event_date"),
        F.col("game_event_name").alias("step"),
        F.col("game_event_utc").alias("at"),
    )
    keys = ["gamer_name", "event_date"]
    reached = events.where(F.col("step") == steps[0]).groupBy(*keys).agg(F.min("at").alias("t0"))
    result = reached
    for i, step in enumerate(steps[1:], start=1):
        following = (
            events.where(F.col("step") == step)
            .join(reached, keys)
            .where(F.col("at") > F.col(f"t{i - 1}"))
            .groupBy(*keys)
            .agg(F.min("at").alias(f"t{i}"))
        )
        result = result.join(following, keys, "left")
        reached = following
    counts = [F.count(f"t{i}").alias(f"step{i + 1}") for i in range(len(steps))]
    return result.groupBy("event_date").agg(*counts)


# Session-length buckets: (upper bound in minutes, exclusive; label).
SESSION_BUCKETS = ((10, "< 10 min"), (20, "10-19 min"), (30, "20-29 min"), (40, "30-39 min"))
LAST_BUCKET = "40+ min"


def session_bucket(length: Column) -> Column:
    label = None
    for bound, name in SESSION_BUCKETS:
        label = F.when(length < bound, name) if label is None else label.when(length < bound, name)
    return label.otherwise(LAST_BUCKET)


def session_length_buckets(sessions: DataFrame) -> DataFrame:
    """Session counts per length bucket and local time of day."""
    return (
        sessions.withColumn("session_bucket", session_bucket(F.col("game_session_length")))
        .groupBy("session_bucket", "tod_name")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def session_length_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact session counts and approximate p50, p90 and p99 lengths per time
    of day (rank error at most ``1 / accuracy`` of the sessions)."""
    q = F.percentile_approx("game_session_length", [0.5, 0.9, 0.99], accuracy)
    return sessions.groupBy("tod_name").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "tod_name",
        "sessions",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def country_moves(enriched: DataFrame) -> DataFrame:
    """Events whose country differs from the gamer's previous event.

    Events need a gamer and a country; exact repeats count once and events
    matching more than one range, with or without country, are left out. Rows are ordered by UTC
    time, event name and address. Everything after one shuffle on (gamer,
    hour) reuses it: repeats and an event's rows share gamer and hour.
    """
    rows = (
        enriched.where(F.col("gamer_name").isNotNull())
        .withColumn(SEGMENT, hour_segment("game_event_utc"))
        .repartition("gamer_name", SEGMENT)
        .distinct()
    )
    event = Window.partitionBy("gamer_name", SEGMENT, "ip_address", "game_event_name", "game_event_utc")
    rows = rows.withColumn("_ranges", F.count(F.lit(1)).over(event)).where((F.col("_ranges") == 1) & F.col("country").isNotNull()).drop("_ranges")
    ordered = with_next(
        rows,
        "gamer_name",
        ["game_event_utc", "game_event_name", "ip_address"],
        ["game_event_utc", "country"],
        None,
    )
    moved = ordered.where(F.col("next_country").isNotNull() & (F.col("next_country") != F.col("country")))
    return moved.select(
        "gamer_name",
        F.col("game_event_utc").alias("from_utc"),
        F.col("next_game_event_utc").alias("to_utc"),
        F.col("country").alias("from_country"),
        F.col("next_country").alias("to_country"),
        F.timestamp_diff("HOUR", F.col("game_event_utc"), F.col("next_game_event_utc")).cast("bigint").alias(
            "hours_between"
        ),
    )


def activity_summary(enriched: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per gamer: events, first and last UTC time, distinct countries,
    sessions and the most frequent time of day (ties: earliest in the day).

    All per-gamer work is aggregation with map-side partial combine, so a
    gamer with a large share of rows is not sent whole to one task.
    """
    rows = enriched.where(F.col("gamer_name").isNotNull()).distinct()
    base = rows.groupBy("gamer_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("game_event_utc").alias("first_utc"),
        F.max("game_event_utc").alias("last_utc"),
        F.count_distinct("country").alias("countries"),
    )
    day_order = F.array(*[F.lit(label) for label in TIME_OF_DAY_ORDER])
    per_tod = rows.groupBy("gamer_name", "tod_name").agg(F.count(F.lit(1)).alias("n"))
    top = per_tod.groupBy("gamer_name").agg(
        F.max_by("tod_name", F.struct(F.col("n"), -F.array_position(day_order, F.col("tod_name")))).alias("top_tod")
    )
    counts = sessions.groupBy("gamer_name").agg(F.count(F.lit(1)).alias("sessions"))
    return (
        base.join(top, "gamer_name", "left")
        .join(counts, "gamer_name", "left")
        .select(
            "gamer_name", "events", "first_utc", "last_utc", "countries",
            F.coalesce("sessions", F.lit(0)).alias("sessions"), "top_tod",
        )
    )
