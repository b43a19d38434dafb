import os

from pyspark.sql import functions as F

from loglark.operators.enrich import enrich_logs
from loglark.operators.range_join import range_join
from loglark.operators.views import raw_logs_view

RANGES = [
    (100, 200, "A"),          # both bounds inclusive
    (300, 65536 * 2 + 5, "B"),  # spans three /16 blocks
    (65536 * 2, 65536 * 2 + 10, "C"),  # overlaps B
]
POINTS = [(100, "lo"), (200, "hi"), (250, "gap"), (65536 + 7, "second block"), (65536 * 2 + 3, "two ranges"), (None, "null")]


def _join(spark, **kwargs):
    ranges = spark.createDataFrame(RANGES, "lo bigint, hi bigint, name string")
    points = spark.createDataFrame(POINTS, "p bigint, label string")
    return range_join(points, ranges, "p", "lo", "hi", **kwargs)


def _matches(df):
    out = {}
    for row in df.collect():
        out.setdefault(row.label, set()).add(row["name"])
    return out


def test_bounds_gaps_blocks_and_overlaps(spark):
    expected = {"lo": {"A"}, "hi": {"A"}, "second block": {"B"}, "two ranges": {"B", "C"}}
    assert _matches(_join(spark, broadcast=True)) == expected
    assert _matches(_join(spark, broadcast=False, salt_buckets=4)) == expected


def test_bucketed_join_equals_plain_between(spark, sf01):
    ranges = spark.read.parquet(os.path.join(sf01, "ip_ranges.parquet"))
    view = raw_logs_view(spark.read.parquet(os.path.join(sf01, "game_logs.parquet")))
    fast = enrich_logs(view, ranges, broadcast=False)
    fast_b = enrich_logs(view, ranges, broadcast=True)
    # Brute force: the bare range condition (a nested-loop join).
    from loglark.functions import ipv4_to_int
    pts = view.withColumn("ip_int", ipv4_to_int(F.col("ip_address"))).where(F.col("datetime_iso8601").isNotNull())
    plain = pts.join(ranges.where(F.col("timezone").isNotNull()),
                     pts["ip_int"].between(ranges["start_ip_int"], ranges["end_ip_int"]))
    cols = ["ip_address", "user_login", "datetime_iso8601", "city"]
    plain_rows = plain.select(*cols).exceptAll(fast.select("ip_address", "gamer_name", "game_event_utc", "city"))
    assert plain_rows.count() == 0
    assert fast.count() == plain.count() == fast_b.count()


def test_plan_has_no_nested_loop_or_python(spark, sf01):
    ranges = spark.read.parquet(os.path.join(sf01, "ip_ranges.parquet"))
    view = raw_logs_view(spark.read.parquet(os.path.join(sf01, "game_logs.parquet")))
    plan = enrich_logs(view, ranges)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_salted_plan_joins_on_block_and_salt(spark):
    joined = _join(spark, broadcast=False, salt_buckets=4)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "BroadcastExchange" not in plan
    assert "_rj_block" in plan and "_rj_salt" in plan


def test_broadcast_limit_from_session(spark):
    spark.conf.set("loglark.rangeJoin.broadcastRows", "1")
    try:
        plan = _join(spark)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastExchange" not in plan
    finally:
        spark.conf.unset("loglark.rangeJoin.broadcastRows")
    plan = _join(spark)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan


def test_only_event_filters_move_below_the_join(spark, sf01):
    ranges = spark.read.parquet(os.path.join(sf01, "ip_ranges.parquet"))
    view = raw_logs_view(spark.read.parquet(os.path.join(sf01, "game_logs.parquet")))
    rows = enrich_logs(view, ranges).where("gamer_name LIKE '%_wraith' AND dow_name = 'Sat'")
    above, below = rows._jdf.queryExecution().optimizedPlan().toString().split("Join Inner", 1)
    assert "_wraith" in below and "_wraith" not in above
    assert "Sat)" in above and "Sat)" not in below
