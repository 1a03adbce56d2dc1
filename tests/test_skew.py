"""Tests for ordered groups, joins and repartitioning on skewed data, where one key has a third of the rows."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry import scratch
from tableferry.operators import skew
from tableferry.operators.ordered import (
    OrderedGroups,
    last_non_null,
    previous_value,
    collect_preceding,
    total,
)
from tableferry.operators.reconcile import find_missing_ranges
from tableferry.operators.skew import lookup_join, spread
from tableferry.session import session_settings, create_small_df
from tableferry.sources.partitioning import KeyRanges
from tests.support import (
    to_multiset,
    list_data_files,
    get_physical_plan,
    count_shuffled_rows,
)


def make_skewed_df(spark, row_count: int) -> DataFrame:
    return spark.range(row_count).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key"), "id"
    )


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["key"], []], ids=["groups", "one group"])
@pytest.mark.parametrize("ahead", [False, True], ids=["back", "ahead"])
def test_segmented_window_aggregates_match_sequential_reference(
    spark, as_if_huge, keys, ahead
):
    rng = Random(2)
    rows = [
        (
            rng.choice([None, "hot", str(rng.randrange(40))]),
            i // 9,
            i,
            rng.randrange(20),
        )
        for i in range(400)
    ]
    expected, values_by_key = [], defaultdict(list)
    for row in reversed(rows) if ahead else rows:
        preceding = values_by_key[row[0] if keys else None]
        rare_values = [value for value in preceding if value > 17]
        expected.append(
            (
                *row,
                sum(preceding),
                [None, *rare_values][-1],
                [None, *preceding][-1],
                preceding[-9:],
            )
        )
        preceding.append(row[-1])

    df = create_small_df(
        spark, rng.sample(rows, 400), "key string, day int, at int, value int"
    )
    value = F.col("value")
    groups = OrderedGroups(df, keys, ["day", "at"])
    result_df = (groups.look_ahead if ahead else groups.look_back)(
        df,
        total=total(value),
        rare=last_non_null(F.when(value > 17, value)),
        last=previous_value(value),
        few=collect_preceding(value, 9),
    )
    assert "_segment" in get_physical_plan(result_df)
    assert to_multiset(result_df) == to_multiset(expected)


def test_skewed_group_is_split_across_partitions(spark):
    df = make_skewed_df(spark, 900_000)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        running_count_df = OrderedGroups(df, ["key"], ["id"]).look_back(
            df, before=total(F.lit(1))
        )
        partition_stats = (
            running_count_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("before"))
            .collect()
        )
    assert max(stats[1] for stats in partition_stats) < 900_000 / 4
    assert max(stats[2] for stats in partition_stats) == 299_999


def test_find_missing_ranges_shuffles_matched_keys_once(spark, monkeypatch):
    intermediate_dfs = []
    materialize = scratch._stored
    monkeypatch.setattr(
        scratch,
        "_stored",
        lambda df, *args: intermediate_dfs.append(df) or materialize(df, *args),
    )
    source_df = spark.range(120_000)
    target_df = source_df.filter("id % 1000 <> 7").union(source_df.select(F.lit(0)))
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        ranges_df = find_missing_ranges(source_df, target_df, "id")
        assert to_multiset(ranges_df.collect()) == to_multiset(
            (key, key, 1) for key in range(7, 120_000, 1000)
        )
        assert sum(len(df.collect()) for df in intermediate_dfs) < 200
    assert (
        sum(count_shuffled_rows(df, "arrived") for df in [*intermediate_dfs, ranges_df])
        == 120_000
    )
    assert (
        sum(count_shuffled_rows(df, "key") for df in [*intermediate_dfs, ranges_df])
        < 3.01 * 120_000
    )


@pytest.mark.parametrize(
    "found",
    [
        [],
        [None],
        range(-99, 99),
        [None, *range(0, 99, 2)],
        [-60, -60, -59, 3, 6, 6, 57, 1000],
    ],
    ids=["none", "null", "all but null", "every other", "repeated and extra"],
)
def test_missing_ranges_span_segment_boundaries(spark, as_if_huge, found):
    source_keys = [None, *range(-90, 90, 3)]
    expected = []
    for in_target, group in groupby(source_keys, lambda key: key in found):
        keys = list(group)
        non_null_keys = [key for key in keys if key is not None]
        expected += (
            []
            if in_target
            else [
                (
                    min(non_null_keys, default=None),
                    max(non_null_keys, default=None),
                    len(keys),
                )
            ]
        )
    source_df, target_df = (
        create_small_df(spark, [(key,) for key in keys], "id bigint")
        for keys in (source_keys + source_keys[:9], found)
    )
    assert to_multiset(find_missing_ranges(source_df, target_df, "id")) == to_multiset(
        expected
    )


def test_small_groups_use_unsegmented_window(spark):
    df = spark.range(200_000).withColumn("key", F.col("id") % 1000)
    plan = get_physical_plan(
        OrderedGroups(df, ["key"], ["id"]).look_back(df, before=total(F.lit(1)))
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_too_large_to_broadcast_uses_salted_join(spark, as_if_huge, how):
    df = make_skewed_df(spark, 6000).unionByName(
        create_small_df(spark, [(None, -1)], "key bigint, id bigint")
    )
    lookup_df = spark.range(0, 6000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(spark, no_broadcast_or_aqe):
        joined_df = lookup_join(df, lookup_df, ["key"], how)
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))
        assert get_max_partition_fraction(joined_df) < 0.25


def test_lookup_join_matches_hot_key_across_integer_types(spark, as_if_huge):
    df = make_skewed_df(spark, 600)
    lookup_df = spark.range(600).select(F.col("id").cast("int").alias("key"))
    assert to_multiset(lookup_join(df, lookup_df, ["key"])) == to_multiset(df)


def test_lookup_replication_is_bounded_with_many_hot_keys(spark, as_if_huge):
    df = spark.range(6000).withColumn("key", F.col("id") % 20)
    lookup_df = spark.range(20).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        joined_df = lookup_join(df, lookup_df, ["key"])
        assert len(joined_df.collect()) == 6000
        assert 20 < count_shuffled_rows(joined_df, "found") <= 256


def test_low_frequency_key_is_salted_at_high_partition_count(spark):
    df = spark.range(200_000).withColumn(
        "key", F.when(F.col("id") % 2000 > 0, F.col("id")).otherwise(0)
    )
    hot_key_df = df.filter(
        skew._salt_bucket_count(df, [F.col("key")], partitions=20_000) > 1
    )
    assert to_multiset(hot_key_df.groupBy("key").count()) == to_multiset([(0, 100)])


@pytest.mark.parametrize("key", [None, "key"])
@pytest.mark.parametrize("data_type", ["bigint", "string"])
def test_spread_produces_balanced_partitions(spark, key, data_type):
    df = make_skewed_df(spark, 6000).select(
        F.col("key").cast(data_type), F.col("id").cast(data_type)
    )
    repartitioned_df = spread(df, 8, key)
    assert to_multiset(repartitioned_df) == to_multiset(df)
    assert repartitioned_df.rdd.getNumPartitions() == 8
    assert get_max_partition_fraction(repartitioned_df) < 0.25


def test_each_key_range_is_written_as_one_file(spark, table):
    items = table("items").partitioned(KeyRanges("id", [999, 1999]))
    items.write(spark.range(3000).repartition(8))
    assert len(list_data_files(items.path)) == 3


def test_large_partition_is_written_by_multiple_tasks(spark, table):
    items = table("items").partitioned(KeyRanges("id", [9]))
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        items.write(spark.range(80_000, numPartitions=8))
    assert len(list_data_files(items.folder("r1").path)) > 1


def test_spread_keeps_each_non_skewed_key_in_one_partition(spark):
    df = spark.range(6000).withColumn("key", F.col("id") % 500)
    assert (
        spread(df, 8, "key").select("key", F.spark_partition_id()).distinct().count()
        == 500
    )


def test_spread_defaults_to_first_integer_column_per_input_partition(spark):
    df = spark.range(6000, numPartitions=2).selectExpr(
        "string(id) AS text", "id % 101 AS first", "id"
    )
    assignments_df = (
        spread(df, 8)
        .select("first", F.col("id") < 3000, F.spark_partition_id().alias("writer"))
        .distinct()
    )
    assert (
        assignments_df.count(),
        assignments_df.select("writer").distinct().count(),
    ) == (2 * 101, 8)


@pytest.mark.parametrize("partitions", [None, 1])
def test_spread_avoids_shuffle_when_partition_count_is_one_or_unset(spark, partitions):
    assert "Exchange" not in get_physical_plan(spread(spark.range(10), partitions))
