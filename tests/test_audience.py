"""Audience figures on made-up events, with places and gamers that test the smallest group size."""

import datetime as dt

from loglark.operators.audience import LEVELS, monthly_audience, split_level


def test_small_places_are_added_up_until_they_are_large_enough(spark):
    places = [("A", "r", "one", 3), ("A", "r", "two", 2), ("A", "r", "three", 1), ("A", "s", "four", 2), ("B", None, None, 1)]
    time = dt.datetime(2025, 3, 31, 23, 59)
    rows = [(f"{city}{k}", *place, time) for *place, n in places for city in [place[2]] for k in range(n)]
    rows += [rows[0], (None, "A", "r", "two", time), ("late", "B", "t", "five", time + dt.timedelta(minutes=1))]
    schema = "gamer_name string, country string, region string, city string, game_event_ltz timestamp_ntz"
    audience, found = monthly_audience(spark.createDataFrame(rows, schema)), []
    for level in LEVELS:
        report, audience = split_level(audience, level, 3)
        found += [tuple(r)[1:] for r in report.collect()]
    assert found == [
        ("city", "A", "r", "one", 3, 3), ("region", "A", "r", None, 3, 3), ("world", None, None, None, 3, 3)
    ]
    assert [r.gamer_name for r in audience.collect()] == ["late"]
