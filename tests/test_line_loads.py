"""Loads of files with one document per line; all lines are made up for the tests."""

import os
from collections import Counter

from pyspark.sql import functions as F

from loglark.session import run_folder
from loglark.sources.landed import read_lines
from loglark.sources.raw import RawStore, load_new_files

DOCUMENTS = ['{"a":1}', '{"a":1}', ' {"b": "x y\u0085z"} ', "{}", '{"c":" "}', '{"d":"v\\u000bw"}', '{"e": [1, {"f": null}]}\r\t']
OTHERS = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", "null", '"x"', '{"cut": "o', "]", "text"]


def _folder(spark, name):
    root = run_folder(spark, name).removeprefix("file:")
    os.makedirs(f"{root}/stage")
    return root


def _write(path, lines, end="\n"):
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(end.join(lines))


def _rows(frame):
    return Counter(map(tuple, frame.collect()))


def test_each_line_is_a_document_or_rejected(spark):
    root = _folder(spark, "test_lines")
    _write(f"{root}/stage/one [1].json", ["", *DOCUMENTS, "  ", *OTHERS, ""])
    _write(f"{root}/stage/windows.json", [*DOCUMENTS, *OTHERS], end="\r\n")
    store = RawStore.at(spark, f"{root}/raw")
    assert store.load_lines(f"{root}/stage") == 1
    assert _rows(store.documents()) == Counter((x,) for x in DOCUMENTS * 2)
    assert _rows(store.rejected_lines()) == Counter((n, x) for n in ("one [1].json", "windows.json") for x in OTHERS)
    assert {r.file_name: r.records for r in store.loaded_files().collect()} == {
        "one [1].json": len(DOCUMENTS), "windows.json": len(DOCUMENTS)
    }


def test_one_file_gives_the_rows_of_many_and_loads_once(spark):
    root = _folder(spark, "test_spread")
    lines = [f'{{"n": {n % 700}, "text": "{"é" * (n % 90)}"}}' for n in range(5000)]
    _write(f"{root}/stage/all.json", lines)
    one = RawStore.at(spark, f"{root}/one")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert read_lines(spark, f"{root}/stage", ["all.json"]).rdd.getNumPartitions() > 10
        one.load_lines(f"{root}/stage")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    os.makedirs(f"{root}/many/deep")
    many = RawStore.at(spark, f"{root}/raw")
    for k in range(4):
        _write(f"{root}/many/{'deep/' * (k % 2)}{k}.json", lines[k::4], end="\r\n")
        many.load_lines(f"{root}/many")
    assert _rows(one.documents()) == _rows(many.documents()) == Counter((x,) for x in lines)
    assert one.load_lines(f"{root}/stage") is None
    assert one.documents().count() == len(lines)


def test_lines_and_whole_files_share_a_table(spark):
    root = _folder(spark, "test_shared")
    store = RawStore.at(spark, f"{root}/raw")
    _write(f"{root}/stage/lines.json", ['{"a":1}', "no document"])
    store.load_lines(f"{root}/stage")
    files = spark.createDataFrame([("array.json", '[{"b":2}]')], "file_name string, body string").withColumn(
        "landed_at", F.current_timestamp()
    )
    load_new_files(files, store)
    assert _rows(store.documents()) == Counter([('{"a":1}',), ('{"b":2}',)])


def test_rerun_over_loaded_files_reads_no_body(spark):
    store = RawStore.at(spark, f"{run_folder(spark, 'test_names_first')}/raw")
    files = spark.createDataFrame([("a.json", '[{"b":2}]')], "file_name string, body string").withColumn(
        "landed_at", F.current_timestamp()
    )
    load_new_files(files, store)
    unreadable = files.withColumn("body", F.raise_error(F.lit("a body was read")).cast("string"))
    load_new_files(unreadable, store)
    assert store.documents().count() == 1
