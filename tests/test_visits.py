"""Visits and concurrent sessions against plain loops over gamers and minutes; all events are made up."""

import datetime as dt
import random
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from loglark.operators.visits import located_sessions, peak_concurrency, visits
from loglark.schemas import IP_RANGES

EVENTS = "user_login string, user_event string, datetime_iso8601 timestamp_ntz, ip_address string"


@pytest.mark.parametrize("pause", [30, 1, 200])
def test_visits_equal_a_loop_per_gamer(spark, pause):
    rng = random.Random(pause)
    start = dt.datetime(2025, 1, 31, 22)
    rows = []
    for gamer in ["a", "A", "b", None]:
        at = start
        for _ in range(150):
            at += dt.timedelta(minutes=rng.choice([0, 1, 1, 30, 30, 31, 59, 60, 61, 300]), microseconds=rng.choice([0, 0, 1]))
            rows.append((gamer, rng.choice(["login", "logout", "chat", None]), at, None))
    rows += rng.choices(rows, k=100) + [("a", "login", None, None)]
    rng.shuffle(rows)
    expected = []
    for gamer in ["a", "A", "b"]:
        events = sorted({(at, name or "", name is None) for who, name, at, _ in rows if who == gamer and at})
        groups = [[events[0]]]
        for event in events[1:]:
            if event[0] - groups[-1][-1][0] > dt.timedelta(minutes=pause):
                groups.append([])
            groups[-1].append(event)
        for group in groups:
            first, last = group[0][0], group[-1][0]
            logged_out = any(at == last and name == "logout" for at, name, _ in group)
            expected.append((gamer, first, last, len(group), (last - first) // dt.timedelta(minutes=1), logged_out))
    got = [tuple(r) for r in visits(spark.createDataFrame(rows, EVENTS), pause).collect()]
    assert sorted(got) == sorted(expected)


def test_peaks_equal_a_count_at_every_minute(spark):
    rng = random.Random(8)
    zones = {1: ("NZ", "Pacific/Auckland"), 2: ("NZ", "Pacific/Chatham"), 3: ("US", "America/New_York"), 4: (None, "Asia/Kolkata"), 5: ("US", None)}
    held = {1: [1], 2: [2], 3: [3], 4: [4], 5: [5], 6: [1, 2], 7: [3, 5], 8: []}  # ranges that hold address n
    ranges = [(1, 1, 1), (6, 6, 1), (2, 2, 2), (6, 6, 2), (3, 3, 3), (7, 7, 3), (4, 4, 4), (5, 5, 5), (7, 7, 5)]
    table = spark.createDataFrame(
        [(lo, hi, 0, "", "", f"c{k}", None, zones[k][0], None, 0.0, 0.0, zones[k][1]) for lo, hi, k in ranges], IP_RANGES
    )
    # New York sets its clocks forward at 07:00 UTC on 9 March 2025, and the nights around it are covered.
    start, rows = dt.datetime(2025, 3, 9, 2), []
    for gamer in range(40):
        at = start
        for _ in range(12):
            at += dt.timedelta(minutes=rng.choice([1, 7, 15, 60, 95, 200]))
            for name in rng.choice([["login"], ["logout"], ["login", "logout"], ["login", "login"], ["chat"]]):
                rows.append((f"g{gamer}", name, at, f"0.0.0.{rng.randrange(1, 9)}"))
    rows += [("g0", "login", None, "0.0.0.1"), (None, "login", start, "0.0.0.1")]
    present = defaultdict(set)
    for gamer in {r[0] for r in rows if r[0]}:
        marks = defaultdict(list)
        for _, name, at, ip in (r for r in rows if r[0] == gamer and r[2] and r[1] != "chat"):
            marks[at].append((name, int(ip[-1])))
        times = sorted(marks)
        for opened, closed in zip(times, times[1:]):
            if "logout" not in [name for name, _ in marks[closed]]:
                continue
            places = {zones[k] for name, ip in marks[opened] if name == "login" for k in held[ip] if zones[k][1]}
            for minute in range((closed - opened) // dt.timedelta(minutes=1)):
                at = opened + dt.timedelta(minutes=minute)
                for country, zone in places:
                    hour = at.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zone)).hour
                    present[country, hour, at].add(gamer)
    expected = defaultdict(int)
    for (country, hour, _), gamers in present.items():
        expected[country, hour] = max(expected[country, hour], len(gamers))
    events = spark.createDataFrame(rows + rows[:50], EVENTS)
    got = {(r.country, r.local_hour): r.peak_gamers for r in peak_concurrency(located_sessions(events, table)).collect()}
    assert got == dict(expected)
    assert max(got.values()) > 3
