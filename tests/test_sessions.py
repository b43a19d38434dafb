import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from loglark.operators.enrich import repeated_local_times
from loglark.operators.sessions import hour_segment, session_lengths, with_next
from loglark.schemas import ENRICHED


def _row(name, event, when, zone="UTC"):
    return ("1.2.3.4", name, event, when, "C", "R", "US", zone, when, "Mon", "Late at night")


def test_with_next_equals_a_whole_history_window(spark, sf01):
    logs = spark.read.parquet(os.path.join(sf01, "logs_enhanced_base.parquet")).where(
        F.col("gamer_name").isNotNull()
    )
    order = ["game_event_utc", "game_event_name", "city"]
    split = with_next(logs, "gamer_name", order, ["game_event_name"], hour_segment("game_event_utc"))
    plain = logs.withColumn(
        "next_game_event_name", F.lead("game_event_name").over(Window.partitionBy("gamer_name").orderBy(*order))
    )
    assert split.exceptAll(plain.select(*split.columns)).count() == 0
    assert split.count() == plain.count()


def test_session_rules(spark):
    t = dt.datetime(2025, 1, 6, 23, 50)
    rows = [
        _row("g", "login", t),
        _row("g", "logout", t + dt.timedelta(minutes=25, seconds=59)),   # crosses midnight: 25 whole minutes
        _row("g", "login", t + dt.timedelta(hours=2)),
        _row("g", "login", t + dt.timedelta(hours=3)),                   # login then login: no session
        _row("g", "level_start", t + dt.timedelta(hours=3, minutes=1)),
        _row("h", "login", t),                                           # last event: no session
        _row(None, "login", t), _row(None, "logout", t + dt.timedelta(minutes=1)),
    ]
    rows.append(rows[0])  # an exact repeat counts once
    df = spark.createDataFrame(rows, ENRICHED)
    got = [(r.gamer_name, r.game_session_length) for r in session_lengths(df).collect()]
    assert got == [("g", 25)]


def test_repeated_local_hour_when_clocks_go_back(spark):
    def at(utc):
        local = spark.sql(f"select convert_timezone('UTC', 'America/Denver', timestamp_ntz'{utc}') t").first().t
        return ("1.2.3.4", "g", "e", dt.datetime.fromisoformat(utc), "C", "R", "US", "America/Denver", local, "Sun", "x")

    rows = [at("2024-11-03 07:30:00"), at("2024-11-03 08:30:00"), at("2024-11-03 09:30:00"),
            at("2024-03-10 08:59:59"), at("2024-03-10 09:00:00")]
    df = spark.createDataFrame(rows, ENRICHED)
    got = sorted(str(r.game_event_utc) for r in repeated_local_times(df).collect())
    assert got == ["2024-11-03 07:30:00", "2024-11-03 08:30:00"]


def test_session_quantiles_are_within_rank_tolerance(spark, sf01):
    import math

    from loglark.plans import curated

    quantiles = {r.tod_name: r for r in curated.approx_session_length_quantiles(spark, sf01).collect()}
    lengths = {}
    for r in curated.session_lengths(spark, sf01).collect():
        lengths.setdefault(r.tod_name, []).append(r.game_session_length)
    assert quantiles.keys() == lengths.keys()
    for tod, values in lengths.items():
        values.sort()
        n = len(values)
        assert quantiles[tod].sessions == n
        for q, got in ((0.5, quantiles[tod].p50), (0.9, quantiles[tod].p90), (0.99, quantiles[tod].p99)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_event_funnel_needs_the_order(spark):
    from loglark.operators.sessions import event_funnel

    t = dt.datetime(2025, 1, 6, 10, 0)
    step = dt.timedelta(minutes=1)
    rows = [
        _row("a", "login", t), _row("a", "match_start", t + step), _row("a", "match_end", t + 2 * step),
        _row("b", "match_start", t), _row("b", "login", t + step), _row("b", "match_end", t + 2 * step),
        _row("c", "login", t), _row("c", "match_end", t + step), _row("c", "match_start", t + 2 * step),
        _row("d", "match_start", t),
    ]
    got = event_funnel(spark.createDataFrame(rows, ENRICHED)).first()
    assert (got.step1, got.step2, got.step3) == (3, 2, 1)
