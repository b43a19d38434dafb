"""Property checks of the parsing rules against plain-Python versions."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglark.functions import ipv4_to_int, parse_event_time


def python_ipv4(text):
    if text is None:
        return None
    parts = text.split(".")
    if len(parts) != 4 or not all(p and p.isascii() and p.isdigit() for p in parts):
        return None
    values = [int(p) for p in parts]
    if any(v > 255 for v in values) or any(len(p.lstrip("0")) > 3 for p in parts):
        return None
    return values[0] * 16777216 + values[1] * 65536 + values[2] * 256 + values[3]


TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?")


def python_time(text):
    match = TIME.fullmatch(text) if text is not None and text.isascii() else None
    if not match:
        return None
    y, mo, d, h, mi, s, frac = match.groups()
    micros = int((frac or "0")[:6].ljust(6, "0"))
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None


octet = st.one_of(st.integers(0, 300).map(str), st.text("0123456789", min_size=1, max_size=5), st.sampled_from(["", "-1", "a", " 1"]))
addresses = st.one_of(
    st.lists(octet, min_size=3, max_size=5).map(".".join),
    st.text(max_size=12),
    st.sampled_from(["::1", "2001:db8::17", "1.2.3.4\n", "0.0.0.0"]),
)
times = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, sep, frac: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24), st.integers(0, 60),
        st.integers(0, 60), st.sampled_from([" ", "T", "  ", "t"]),
        st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=9).map(lambda f: "." + f), st.just(".")),
    ),
    st.text(max_size=20),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(addresses, min_size=1, max_size=40))
def test_ipv4_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ip string")
    got = [r.v for r in df.select(ipv4_to_int(F.col("ip")).alias("v")).collect()]
    assert got == [python_ipv4(v) for v in values]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(times, min_size=1, max_size=40))
def test_event_time_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.v for r in df.select(parse_event_time(F.col("t")).alias("v")).collect()]
    assert got == [python_time(v) for v in values]
