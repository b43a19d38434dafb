import datetime as dt

from loglark.session import run_folder
from loglark.sources.raw import RawStore, load_named_files, load_new_files

# Made-up landed files for the test.
REC = '{"user_login": "u", "user_event": "login", "datetime_iso8601": "2025-01-01 00:00:00", "ip_address": "1.2.3.4"}'
FILES = [
    ("a.json", f"[{REC},{REC}]"),
    ("b.json", f"{REC}\n{REC}\n{REC}"),
    ("c.json", f"[{REC}"),
    ("d.json", "[]"),
    ("e.json", f"[{REC},{REC}]"),
]


def _files(spark):
    rows = [(name, dt.datetime(2025, 1, 1, 0, i), body) for i, (name, body) in enumerate(FILES)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, body string")


def test_named_files_load_once(spark):
    store = RawStore.at(spark, run_folder(spark, "test_named") + "/raw")
    files = _files(spark)
    rejects = load_named_files(files, ["a.json", "a.json", "c.json", "missing.json"], store)
    assert store.documents().count() == 2
    assert [r.file_name for r in rejects.collect()] == ["c.json"]
    load_named_files(files, ["a.json", "e.json"], store)
    # a.json was loaded before; identical records of e.json still count.
    assert store.documents().count() == 4


def test_names_in_the_load_log_are_not_broadcast(spark):
    store = RawStore.at(spark, run_folder(spark, "test_log") + "/raw")
    files = _files(spark)
    load_new_files(files.where("file_name < 'c'"), store)
    unseen = store._log.unseen(files)
    assert "Broadcast" not in unseen._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.file_name for r in unseen.collect()) == ["c.json", "d.json", "e.json"]


def test_new_files_rerun_adds_nothing(spark):
    store = RawStore.at(spark, run_folder(spark, "test_new") + "/raw")
    files = _files(spark)
    load_new_files(files.where("file_name < 'c'"), store)
    load_new_files(files, store)
    load_new_files(files, store)
    assert store.documents().count() == 2 + 3 + 2
    assert [r.file_name for r in store.rejects().collect()] == ["c.json"]
