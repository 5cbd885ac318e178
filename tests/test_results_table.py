"""The results table in files, and the live job that is started from settings."""

import pytest
from pyspark.sql import functions as F

from records import frame, trace_records
from sigfuse.plans import stages
from sigfuse.plans.delivery import RESULT_SCHEMA, merge_by_origin
from sigfuse.plans.results_table import PartTable, append_table, read_table, table_rows
from sigfuse.session import scratch_path
from sigfuse.sources.topics import RECORD_SCHEMA
from sigfuse.streaming.start import Settings, SettingsError, live_job_from_settings, read_settings, start

TS = "timestamp'2026-11-02 00:00:00' + make_interval(0, 0, 0, 0, id DIV 10)"


def results(spark, first, last, result):
    return spark.range(first, last, 1, 3).selectExpr(
        "'s' AS key", f"{TS} AS ts", "'valueD' AS topic", "0 AS partition", "id AS offset", "1 AS statusA",
        "1 AS statusB", "1D AS valueC", "1D AS valueD", f"CAST({result} AS DOUBLE) AS result")


def test_ids_have_no_gaps_and_a_repeated_batch_replaces_itself(spark):
    path = scratch_path(spark, "table")
    for batch, (first, last) in enumerate([(0, 25), (25, 25), (25, 60)]):
        for result in (7, 1):  # the first try of each batch is repeated
            append_table(spark, table_rows(results(spark, first, last, result))[0], path, batch)
    found = read_table(spark, path).collect()
    assert sorted(r.id for r in found) == list(range(1, 61)) and {r.result for r in found} == {1.0}


def test_a_merge_writes_only_its_own_hours(spark):
    table = PartTable(spark, scratch_path(spark, "merged"), RESULT_SCHEMA)
    assert table.read().count() == 0
    merge_by_origin(table, results(spark, 0, 50, 1))
    merge_by_origin(table, results(spark, 15, 18, 2))
    merge_by_origin(table, results(spark, 58, 60, 3))
    got = {r.offset: r.result for r in table.read().collect()}
    assert got == {i: 2.0 if 15 <= i < 18 else 1.0 for i in range(50)} | {58: 3.0, 59: 3.0}
    versions = table.commits().groupBy("version").count().collect()
    assert sorted((r.version, r["count"]) for r in versions) == [(0, 4), (1, 1), (2, 1)]


def test_a_write_without_its_commit_is_not_seen(spark):
    path = scratch_path(spark, "torn")
    table = PartTable(spark, path, RESULT_SCHEMA)
    merge_by_origin(table, results(spark, 0, 5, 1))
    results(spark, 0, 9, 5).withColumn("part", F.lit("0")).write.partitionBy("part").parquet(f"{path}/data/version=1")
    assert {r.result for r in table.read().collect()} == {1.0}
    merge_by_origin(table, results(spark, 0, 5, 2))
    assert sorted(r.result for r in table.read().collect()) == [2.0] * 5


GOOD = {"broker.address": "files:/in", "table.address": "files:/out", "work.folder": "/work"}


@pytest.mark.parametrize("change,named", [
    ({"broker.address": ""}, "broker.address is missing"), ({"broker.address": "host"}, "broker.address is unusable"),
    ({"table.address": "mysql"}, "table.address is unusable"), ({"table.address": "jdbc:x:y"}, "table.name is missing"),
    ({"table.batch": "0"}, "table.batch is unusable"), ({"table.connections": "many"}, "table.connections is unusable"),
    ({"work.folder": " "}, "work.folder is missing"), ({"tabel.batch": "1"}, "tabel.batch is no setting")])
def test_unusable_settings_are_named(change, named):
    assert Settings.of(GOOD).batch == 10
    with pytest.raises(SettingsError, match=named):
        Settings.of(GOOD | change)


def test_a_restart_with_the_same_settings_goes_on(spark, tmp_path):
    inbox, table = str(tmp_path / "in"), str(tmp_path / "out")
    rows = trace_records("E=start A=1 B=1 C=6 D=3 A=0 B=0 C=8 D=4 A=1 B=1 C=NaN D=1")
    file = tmp_path / "live.properties"
    file.write_text(f"# made up for the test\nbroker.address = files:{inbox}\ntable.address=files:{table}\n\n"
                    f"work.folder = {tmp_path / 'work'}\ntable.batch = 3\n")
    for part in (rows[:7], rows[7:], []):
        spark.createDataFrame(part, RECORD_SCHEMA).write.mode("append").parquet(inbox)
        start(spark, Settings.of(read_settings(str(file))), available_now=True).awaitTermination()
    assert sorted((r.id, r.result) for r in read_table(spark, table).collect()) == [(1, 9.0), (2, 2.0)]
    published = spark.read.parquet(str(tmp_path / "work" / "published"))
    assert sorted(bytes(r.value).decode() for r in published.collect()) == ["2.0", "9.0", "NaN"]


def test_the_recorded_topics_give_the_results_of_one_run(spark, small):
    columns = ["valueC", "valueD", "statusA", "statusB", "result"]
    want, _ = table_rows(stages.fuse_signals_global(spark, small))
    found = live_job_from_settings(spark, small).select(*columns)
    assert found.count() > 0 and found.exceptAll(want.select(*columns)).count() == 0
    assert want.select(*columns).exceptAll(found).count() == 0
