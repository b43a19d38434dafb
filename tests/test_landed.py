from pyspark.sql import functions as F

from loglark.sources.landed import file_records, frame_bodies

# Made-up event records for the test.
ONE = '{"ip_address": "1.2.3.4", "user_login": "a", "user_event": "login", "datetime_iso8601": "2025-01-01 00:00:00.000"}'
TWO = '{"user_login":"b","user_event":"logout","datetime_iso8601":"2025-01-01 00:01:00.000","ip_address":null}'


def test_framings_give_the_same_records(spark):
    bodies = [
        ("one_line.json", f"[{ONE},{TWO}]"),
        ("indented.json", f"[\n  {ONE},\n  {TWO}\n]\n"),
        ("lines.json", f"{ONE}\n\n{TWO}\n"),
        ("empty.json", "[]"),
        ("cut.json", f"[{ONE},{TWO[:20]}"),
        ("cut_lines.json", f"{ONE}\n{TWO[:20]}"),
    ]
    files = spark.createDataFrame(bodies, "file_name string, body string")
    records = file_records(files)
    got = {}
    for row in records.collect():
        got.setdefault(row.file_name, []).append((row.position, row.record))
    for name in ("one_line.json", "indented.json", "lines.json"):
        positions = [p for p, _ in sorted(got[name])]
        assert positions == [1, 2]
        logins = spark.createDataFrame([(r,) for _, r in sorted(got[name])], "r string").select(
            F.get_json_object("r", "$.user_login").alias("u")
        )
        assert [x.u for x in logins.collect()] == ["a", "b"]
    assert "empty.json" not in got
    assert "cut.json" not in got and "cut_lines.json" not in got
    parsed = {r.file_name: r.parsed for r in frame_bodies(files).collect()}
    assert parsed == {
        "one_line.json": True, "indented.json": True, "lines.json": True,
        "empty.json": True, "cut.json": False, "cut_lines.json": False,
    }


def test_logs_view_with_chosen_fields(spark):
    from loglark.operators.views import logs_view, raw_logs_view

    raw = spark.createDataFrame([(ONE,), (TWO,), ('{"agent": "x", "user_login": "c"}',)], "raw_log string")
    view = logs_view(raw, ["user_login", "datetime_iso8601"], names=["gamer", "utc"], require="ip_address")
    assert [(r.gamer, str(r.utc)) for r in view.collect()] == [("a", "2025-01-01 00:00:00")]
    same = logs_view(raw, ["ip_address", "datetime_iso8601", "user_event", "user_login"], require="ip_address")
    assert same.collect() == raw_logs_view(raw).collect()
