"""Changes of stored tables that write only the partitions concerned; rows are made up."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from loglark.operators.places import refresh_places
from loglark.schemas import ENRICHED, IP_RANGES
from loglark.session import run_folder
from loglark.sources.tables import EnrichedTable

NEW = ("New", "R", "NZ", "Pacific/Auckland")


def _event(name, month, ip="0.0.0.5", place=("Old", None, "XX", "UTC")):
    utc = dt.datetime(2025, month, 3, 22) if month else None
    return (ip, name, "login", utc, *place, utc, "Mon", "Late evening")


def _table(spark, name, rows, **options):
    table = EnrichedTable(spark, run_folder(spark, name) + "/t", **options)
    table.replace(spark.createDataFrame(rows, ENRICHED))
    return table


def _names(table):
    return Counter(r.gamer_name for r in table.read().collect())


def _files(table):
    return {f.rsplit("/version=", 1)[1] for f in table.read().inputFiles()}


def test_delete_writes_only_months_that_lose_rows(spark):
    table = _table(spark, "test_months", [_event(n, m) for m in (1, 2, 3, None) for n in ("a", "b", None)] + [_event("c", 2)])
    before = _files(table)
    table.delete_where(F.col("gamer_name") == "c")
    assert _names(table) == Counter({"a": 4, "b": 4, None: 4})
    kept = {f for f in before if "2025-02" not in f}
    assert kept <= _files(table)
    table.delete_where((F.col("gamer_name") == "a") & F.col("game_event_utc").isNull())
    assert _names(table) == Counter({"a": 3, "b": 4, None: 4})
    versions = table.current_version()
    table.delete_where(F.col("gamer_name") == "nobody")
    assert table.current_version() == versions
    table.delete_where(F.col("game_event_utc") < dt.datetime(2025, 2, 1))  # a whole month
    assert _names(table) == Counter({"a": 2, "b": 3, None: 3})
    table.append(spark.createDataFrame([_event("d", 1), _event("d", 2), _event("d", None)], ENRICHED))
    assert _names(table) == Counter({"a": 2, "b": 3, None: 3, "d": 3})
    january = F.lit(dt.date(2025, 1, 1))
    assert Counter(r.gamer_name for r in table.read_months(january, january).collect()) == {"b": 1, None: 1, "d": 2}
    table.truncate()
    assert _names(table) == {}


def test_changes_over_a_read_only_table(spark):
    base = spark.createDataFrame([_event("a", 1), _event("b", 1), _event("a", 2), _event("b", None)], ENRICHED)
    table = EnrichedTable(spark, run_folder(spark, "test_base") + "/t", base=base)
    table.append(spark.createDataFrame([_event("a", 1), _event("c", 2)], ENRICHED))
    table.delete_where((F.col("gamer_name") == "a") & (F.month("game_event_utc") == 1))
    assert _names(table) == Counter({"b": 2, "a": 1, "c": 1})
    table.delete_where(F.col("gamer_name") == "b")
    assert _names(table) == Counter({"a": 1, "c": 1})


def test_refresh_corrects_stale_rows_in_their_months(spark):
    ranges = spark.createDataFrame(
        [
            (0, 9, 0, "", "", "Nowhere", None, None, None, 0.0, 0.0, None),
            (1, 9, 0, "", "", NEW[0], NEW[1], NEW[2], None, 0.0, 0.0, NEW[3]),
            (2, 9, 0, "", "", "Later", None, "YY", None, 0.0, 0.0, "Asia/Tokyo"),
            (50, 59, 0, "", "", "Zoneless", None, "ZZ", None, 0.0, 0.0, None),
        ],
        IP_RANGES,
    )
    rows = [
        _event("stale", 1),
        _event("stale", 1),
        _event("right", 1, place=NEW),
        _event("other range", 2, place=("Later", "any", "YY", "Asia/Tokyo")),
        _event("no usable range", 2, ip="0.0.0.55"),
        _event("no range", 3, ip="9.9.9.9"),
        _event("no address", 3, ip="x"),
        _event("stale", None),
    ]
    table = _table(spark, "test_refresh", rows)
    before = _files(table)
    assert refresh_places(table, ranges) == 2
    assert {f for f in before if "2025-02" in f or "2025-03" in f} <= _files(table)
    after = Counter(map(tuple, table.read().collect()))
    local = dt.datetime(2025, 1, 4, 11)
    assert after == Counter(
        [("0.0.0.5", "stale", "login", dt.datetime(2025, 1, 3, 22), *NEW, local, "Sat", "Late morning")] * 2
        + [("0.0.0.5", "stale", "login", None, *NEW, None, None, None)]
        + [r for r in rows if r[1] != "stale"]
    )
    version = table.current_version()
    assert refresh_places(table, ranges) == 0
    assert table.current_version() == version
