import datetime as dt

from pyspark.sql import functions as F

from loglark.functions import ipv4_to_int, parse_event_time, time_of_day, to_local_time, day_name


def test_ipv4_valid_and_invalid(spark):
    cases = [
        ("100.41.16.160", 1680412832),
        ("196.197.196.255", 3301295359),
        ("0.0.0.0", 0),
        ("255.255.255.255", 4294967295),
        ("010.001.000.1", 167837697),
        ("256.1.1.1", None),
        ("1.2.3", None),
        ("1.2.3.4.5", None),
        ("::1", None),
        ("2001:db8::17", None),
        ("", None),
        (" 1.2.3.4", None),
        ("1.2.3.-4", None),
        ("abc.def.1.2", None),
        ("1.2.3.4\n", None),
        ("1.2.3.4 ", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "ip string, expected bigint")
    got = df.select("ip", ipv4_to_int(F.col("ip")).alias("v"), "expected").collect()
    for row in got:
        assert row.v == row.expected, row


def test_event_time_parsing(spark):
    cases = [
        ("2025-03-01 10:11:12.123", dt.datetime(2025, 3, 1, 10, 11, 12, 123000)),
        ("2025-03-01T10:11:12.123456", dt.datetime(2025, 3, 1, 10, 11, 12, 123456)),
        ("2025-03-01 10:11:12.1234569", dt.datetime(2025, 3, 1, 10, 11, 12, 123456)),
        ("2025-03-01 10:11:12", dt.datetime(2025, 3, 1, 10, 11, 12)),
        ("2025-02-30 10:11:12", None),
        ("n/a", None),
        ("", None),
        ("2025-03-01", None),
        ("2025-03-01 10:11:12+02:00", None),
        ("2025-03-01 10:11:12\n", None),
        (" 2025-03-01 10:11:12", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "t string, expected timestamp_ntz")
    for row in df.select(parse_event_time(F.col("t")).alias("v"), "expected", "t").collect():
        assert row.v == row.expected, row


def test_local_time_weekday_and_labels(spark):
    rows = [
        ("2024-01-06 16:30:00", "Africa/Nairobi", "2024-01-06 19:30:00", "Sat"),
        ("2024-01-06 16:30:00", "Pacific/Funafuti", "2024-01-07 04:30:00", "Sun"),
        ("2024-01-06 16:30:00", "Asia/Kathmandu", "2024-01-06 22:15:00", "Sat"),
        ("2024-03-10 08:59:59", "America/Denver", "2024-03-10 01:59:59", "Sun"),
        ("2024-03-10 09:00:00", "America/Denver", "2024-03-10 03:00:00", "Sun"),
        ("2024-11-03 07:30:00", "America/Denver", "2024-11-03 01:30:00", "Sun"),
        ("2024-11-03 08:30:00", "America/Denver", "2024-11-03 01:30:00", "Sun"),
    ]
    df = spark.createDataFrame(rows, "utc string, zone string, local string, dow string").select(
        F.col("utc").cast("timestamp_ntz").alias("utc"), "zone",
        F.col("local").cast("timestamp_ntz").alias("local"), "dow",
    )
    out = df.select(to_local_time("utc", "zone").alias("got"), "local", "dow").withColumn("d", day_name("got"))
    for row in out.collect():
        assert row.got == row.local and row.d == row.dow, row


def test_time_of_day_labels(spark):
    expected = {0: "Late at night", 2: "Late at night", 3: "Toward morning", 8: "Early morning",
                9: "Mid-morning", 12: "Late morning", 13: "Early afternoon", 16: "Mid-afternoon",
                17: "Late afternoon", 19: "Early evening", 20: "Early evening", 21: "Late evening", 23: "Late evening"}
    df = spark.range(24).select(F.col("id").cast("int").alias("h"))
    got = {r.h: r.label for r in df.select("h", time_of_day(F.col("h")).alias("label")).collect()}
    for hour, label in expected.items():
        assert got[hour] == label


def test_sql_functions_match_column_functions(spark):
    from loglark.functions import sql

    sql.register(spark)
    row = spark.sql(
        "SELECT ip_to_int('196.197.196.255') AS a, ip_to_int('256.1.1.1') AS b, ip_to_int('010.001.000.1') AS c, "
        "ip_join_key(ip_to_int('100.41.16.160')) AS k, event_time('2025-03-01T10:11:12.1234569') AS t, "
        "event_time('n/a') AS u, time_of_day(19) AS d, ip_to_int('1.2.3.4\\n') AS e"
    ).first()
    assert (row.a, row.b, row.c, row.k) == (3301295359, None, 167837697, 1680412832 >> 16)
    assert row.t == dt.datetime(2025, 3, 1, 10, 11, 12, 123456) and row.u is None
    assert row.d == "Early evening" and row.e is None


def test_lookup_review(spark):
    from loglark.functions.localtime import hours_per_label, time_of_day_lookup

    review = {r.tod_name: r.hours for r in hours_per_label(time_of_day_lookup(spark)).collect()}
    assert review["Late at night"] == "0,1,2" and review["Late evening"] == "21,22,23"
    assert len(review) == 10
