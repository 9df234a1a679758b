from datetime import date
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from qrelmill import workspace
from qrelmill.sources.stored_tables import AppendTable, DailyTable, KeyedTable
from tests.comparing import assert_same_rows

SCHEMA = "key int, value string"


def make_failing_df(spark):
    value = F.when(F.col("id") == 7, F.raise_error("stopped")).otherwise("half written")
    return spark.range(0, 8, 1, 8).select(
        F.col("id").cast("int").alias("key"), value.alias("value")
    )


def test_upserts_and_compactions_match_dict_reference(spark, tmp_path):
    table, expected, rng = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=3),
        {},
        Random(0),
    )
    assert table.read().count() == 0
    for step in range(8):
        updates = {
            key: [f"{step}"] * rng.choice([1, 2]) for key in rng.sample(range(10), 4)
        }
        deleted_keys = rng.sample(range(10), 3)
        updates_df = spark.createDataFrame(
            [(key, value) for key in updates for value in updates[key]], SCHEMA
        )
        table.upsert(
            updates_df,
            remove=spark.createDataFrame([(key,) for key in deleted_keys], "key int"),
        )
        expected = {
            key: values for key, values in expected.items() if key not in deleted_keys
        } | updates
        assert_same_rows(
            table.read(), [(key, value) for key in expected for value in expected[key]]
        )
    assert (table.version(), len(table.obsolete_folders())) == (7, 6)


def test_versioned_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(spark.createDataFrame([(1, "old")], SCHEMA))
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(make_failing_df(spark), version=1)
    assert_same_rows(table.read(), [(1, "old")])
    for value in ("new", "offered again"):
        table.upsert(spark.createDataFrame([(1, value)], SCHEMA), version=1)
        assert_same_rows(table.read(), [(1, "new")])


def test_uncommitted_batch_is_ignored_and_overwritten_by_next_append(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(spark.createDataFrame([(1, "first")], SCHEMA))
    writer = spark.createDataFrame([(9, "half written")], SCHEMA).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{tmp_path}/batch=1"
    )
    assert_same_rows(table.read(), [(1, "first")])
    table.append(spark.createDataFrame([(2, "second")], SCHEMA))
    assert_same_rows(table.read(), [(1, "first"), (2, "second")])


def test_daily_table_deduplicates_keys_even_when_batch_is_replayed(spark, tmp_path):
    schema = "key int, day date"
    days = [date(2021, 12, 1), date(2021, 12, 2)]
    table = DailyTable(spark, str(tmp_path), schema, ["key"])
    table.append_new(spark.createDataFrame([(1, days[0])] * 2, schema), 0, days)
    for _ in range(2):
        table.append_new(
            spark.createDataFrame([(1, days[0]), (2, days[0]), (3, days[1])], schema),
            1,
            days,
        )
    assert_same_rows(table.read(), [(1, days[0]), (2, days[0]), (3, days[1])])
    assert_same_rows(table.read(days[:1], batch=1), [(2, days[0])])
    assert table.days() == days


def test_intermediate_tables_are_materialized_in_shared_dir(spark):
    shared_dir = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert all(
        shared_dir in file
        for file in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_shared_dir(spark)
