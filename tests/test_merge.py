import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from loglark.schemas import ENRICHED
from loglark.session import run_folder
from loglark.sources.tables import EnrichedTable
from loglark.storage import Table

T = dt.datetime(2025, 1, 1, 10, 0, 0)


def _row(name, event, when, city="X"):
    return ("1.2.3.4", name, event, when, city, "R", "US", "UTC", when, "Wed", "Mid-morning")


def _df(spark, rows):
    return spark.createDataFrame(rows, ENRICHED)


def test_delete_keeps_null_predicate_rows_and_backup(spark):
    table = EnrichedTable(spark, run_folder(spark, "test_delete") + "/t")
    table.replace(_df(spark, [_row("a", "login", T), _row(None, "login", T), _row("b", "login", T)]))
    backup = table.snapshot(run_folder(spark, "test_delete") + "/backup")
    table.delete_where(F.col("gamer_name") == "a")
    assert sorted(str(r.gamer_name) for r in table.read().collect()) == ["None", "b"]
    assert backup.count() == 3
    table.truncate()
    assert table.count() == 0 and table.read().columns == list(ENRICHED.fieldNames())


def test_probe_roundtrip_laws(spark, sf01):
    from loglark.plans.tables import probe_event_roundtrip

    rows = {r.table_name: r for r in probe_event_roundtrip(spark, sf01).collect()}
    assert rows["raw"].rows_with_probe == rows["raw"].rows_before + 1
    assert rows["raw"].rows_after == rows["raw"].rows_before
    assert rows["enriched"].rows_after == rows["enriched"].rows_with_probe - 1


def test_batch_merge_reads_only_its_months(spark):
    table = EnrichedTable(spark, run_folder(spark, "test_prune") + "/t")
    table.replace(_df(spark, [_row("a", "login", T), _row("b", "login", dt.datetime(2025, 5, 1))]))
    current = table.read_months(F.trunc(F.lit(T.date()), "month"), F.trunc(F.lit(T.date()), "month"))
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_month" in plan
    assert [r.gamer_name for r in current.collect()] == ["a"]


def test_killed_replace_does_not_block_the_next(spark):
    root = run_folder(spark, "test_killed") + "/t"
    table = Table(spark, root, StructType([StructField("x", LongType())]))
    table.replace(spark.range(3).toDF("x"))
    spark.range(9).toDF("x").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/version=000003"
    )
    assert table.count() == 3
    table.replace(spark.range(5).toDF("x"))
    assert table.count() == 5
