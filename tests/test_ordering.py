from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from qrelmill.operators import joins
from qrelmill.operators.joins import HotKeys, skew_join
from qrelmill.operators.ordering import (
    assign_row_ids,
    with_running_totals,
    get_top_k_per_group,
    with_previous_row,
)
from qrelmill.operators.responses import assign_search_ids
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.configuring import settings

pytestmark = pytest.mark.usefixtures("as_if_large")

SIZES = [0, 1, 3, 400]


def make_skewed_rows(size):
    rng = Random(size)
    rows = [
        (rng.choice(["hot", "hot", None, f"key {rng.randrange(30)}"]), n)
        for n in range(size)
    ]
    rng.shuffle(rows)
    return rows


def make_skewed_df(spark, size):
    return spark.createDataFrame(make_skewed_rows(size), "key string, n bigint")


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("size", SIZES)
def test_row_ids_are_contiguous_and_follow_sort_order(spark, size):
    sorted_rows = to_sorted_rows(
        assign_row_ids(make_skewed_df(spark, size), [F.desc("n")], start=5)
    )
    assert [(row_id, n) for row_id, _, n in sorted_rows] == [
        (5 + i, size - 1 - i) for i in range(size)
    ]
    assert [
        row[0] for row in to_sorted_rows(assign_row_ids(make_skewed_df(spark, size)))
    ] == list(range(size))


def test_row_id_assignment_distributes_duplicate_rows_across_partitions(spark):
    numbered_df = assign_row_ids(
        spark.range(0, 8000, 1, 8).select((F.col("id") * 0).alias("n")), ["n"]
    )
    assert [row[0] for row in to_sorted_rows(numbered_df)] == list(range(8000))
    assert get_max_partition_size(numbered_df) <= 2000


@pytest.mark.parametrize("size", SIZES)
def test_running_totals_accumulate_across_range_partitions(spark, size):
    totals = to_sorted_rows(
        with_running_totals(make_skewed_df(spark, size).drop("key"), ["n"], ["n"])
    )
    assert totals == [
        (n, running_total, sum(range(size)))
        for n, running_total in enumerate(accumulate(range(size)))
    ]


@pytest.mark.parametrize(
    ("size", "tracked_keys"), [(0, 256), (3, 256), (9, 256), (400, 256), (400, 1)]
)
def test_previous_row_is_found_across_range_partitions(
    spark, monkeypatch, size, tracked_keys
):
    monkeypatch.setattr(joins, "_TRACKED_KEYS", tracked_keys)
    expected, previous_by_key = [], {}
    for key, n in sorted(make_skewed_rows(size), key=lambda row: row[1]):
        expected.append((key, n, previous_by_key.get(key)))
        previous_by_key[key] = n
    df = make_skewed_df(spark, size)
    assert_same_rows(
        with_previous_row(df, HotKeys.find(df, ["key"]), ["n"]).select(
            "key", "n", "previous.n"
        ),
        expected,
    )


@pytest.mark.parametrize("size", [10_000, 10_001])
def test_every_search_is_assigned_an_id(spark, size):
    assert_same_rows(
        assign_search_ids(spark.range(size), ["id"]), [(n + 1, n) for n in range(size)]
    )


def test_with_previous_row_splits_hot_key_across_partitions(spark):
    df = spark.range(8000).withColumn("key", F.lit("hot"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        lagged_df = with_previous_row(df, HotKeys.find(df, ["key"]), ["id"]).filter(
            "previous.id = id - 1"
        )
        assert lagged_df.count() == 7999 and get_max_partition_size(lagged_df) < 2000


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_top_k_per_group_below_and_above_window_group_limit_threshold(spark, threshold):
    groups = {}
    for key, n in make_skewed_rows(400):
        groups.setdefault(key, []).append(n)
    expected = [
        (key, n, rank + 1)
        for key, values in groups.items()
        for rank, n in enumerate(sorted(values)[:3])
    ]
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        assert_same_rows(
            get_top_k_per_group(make_skewed_df(spark, 400), ["key"], ["n"], 3), expected
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    df = make_skewed_df(spark, 400)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("key 1", 3), (None, 4), ("no", 5)],
        "key string, value int",
    )
    assert_same_rows(
        skew_join(df, lookup_df, ["key"], ["n"], how), df.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_hot_key_across_partitions(spark):
    df = make_skewed_df(spark, 400)
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, value int")
    assert max(HotKeys.find(df, ["key"]).slices.values()) > 50
    assert get_max_partition_size(df.join(lookup_df, "key", "left")) > 180
    assert (
        get_max_partition_size(skew_join(df, lookup_df, ["key"], ["n"], "left")) < 100
    )


def test_lookup_replication_is_capped_by_parallelism(spark):
    df = spark.range(100_000).withColumn("key", F.lit("hot"))
    lookup_df = spark.createDataFrame([("hot",), ("cold",)], "key string")
    assert dict(
        HotKeys.find(df, ["key"]).repeat(lookup_df).groupBy("key").count().collect()
    ) == {"hot": 64, "cold": 1}


def test_hot_key_is_detected_in_highly_compressed_input(spark, tmp_path):
    spark.range(2_000_000).select(F.lit("hot").alias("key")).write.parquet(
        str(tmp_path / "rows")
    )
    assert sum(file.stat().st_size for file in (tmp_path / "rows").iterdir()) < 50_000
    with settings(spark, {joins.ROWS_PER_TASK_SETTING: "200000"}):
        assert list(
            HotKeys.find(
                spark.read.parquet(str(tmp_path / "rows")), ["key"]
            ).slices.values()
        ) == [10]


def test_hot_keys_from_exact_counts_match_sketch(spark):
    df = make_skewed_df(spark, 400)
    assert HotKeys.from_counts(
        df.groupBy("key").count(), ["key"], "count"
    ) == HotKeys.find(df, ["key"])
