"""Tests for sketch- and sample-based estimates against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import sqrt

import pyarrow.parquet as pq
import pytest

from tableferry.operators.key_filter import WORDS_PER_BLOCK, KeyBloomFilter
from tableferry.operators.reconcile import spot_check
from tableferry.orders import ORDER_COLUMNS, ORDER_KEY
from tableferry.queries import estimates, validation
from tableferry.queries.rehearsal import read_orders
from tableferry.session import session_settings
from tests.support import to_multiset, count_shuffled_rows

TABLES_BY_SIDE = {"source": "customer_orders", "target": "warehouse_orders"}


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def values(data_dir: str, table: str, column: str) -> list:
    return pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[
        column
    ].to_pylist()


def rows(data_dir: str, table: str, names=ORDER_COLUMNS) -> list[tuple]:
    return list(zip(*[values(data_dir, table, name) for name in names]))


def test_distinct_counts_are_within_five_percent(spark, data):
    actual = estimates.approx_distinct_compare(spark, data).collect()
    assert tuple(row.column_name for row in actual) == ORDER_COLUMNS
    for column, *approx_counts in actual:
        source, target = (
            set(values(data, table, column)) - {None}
            for table in TABLES_BY_SIDE.values()
        )
        assert approx_counts == pytest.approx(
            [len(source), len(target), len(source | target)], rel=0.05
        )


def test_split_bounds_produce_balanced_partitions(spark, data):
    ids = sorted(values(data, "customer_orders", "order_id"))
    bounds = dict(estimates.approx_split_bounds(spark, data).collect())
    assert sorted(bounds) == (list(range(1, 8)) if ids else [])
    for split_index, bound in bounds.items():
        assert bound in ids
        assert (
            abs(bisect_right(ids, bound) - split_index * len(ids) / 8)
            <= len(ids) / 1000 + 1
        )


def test_reports_all_hot_keys_and_no_rare_keys(spark, data):
    actual = estimates.approx_hot_keys(spark, data).collect()
    for key_column in ("warehouse_orders.customer_id", "order_updates.order_id"):
        exact_counts = Counter(values(data, *key_column.split(".")))
        threshold = exact_counts.total() / 100
        del exact_counts[None]
        approx_counts = {
            row.key_value: row.est_rows
            for row in actual
            if row.key_column == key_column
        }
        assert {
            key for key, count in exact_counts.items() if count >= threshold
        } <= approx_counts.keys()
        for key, estimate in approx_counts.items():
            assert (
                abs(estimate - exact_counts[key]) <= threshold / 2 <= exact_counts[key]
            )


def test_missing_keys_have_no_false_positives(spark, data):
    target_keys = set(values(data, "warehouse_orders", "order_id"))
    source_rows = rows(data, "customer_orders", ["order_id", "order_date", "amount"])
    missing = to_multiset(row for row in source_rows if row[0] not in target_keys)
    actual = to_multiset(estimates.approx_missing_keys(spark, data))
    assert actual <= missing
    assert actual.total() >= 0.98 * missing.total()


def test_bloom_filter_is_compact_and_matches_nothing_when_empty(spark):
    keys_df = spark.range(100_000)
    assert (
        KeyBloomFilter.of(keys_df, ["id"]).blocks.count() * WORDS_PER_BLOCK * 8
        < 2 * 100_000
    )
    assert (
        KeyBloomFilter.of(keys_df.filter("id < 0"), ["id"]).absent(keys_df).count()
        == 100_000
    )


def test_non_broadcast_bloom_filter_shuffles_only_rows_with_absent_keys(
    spark, as_if_huge
):
    df = spark.range(50_000).selectExpr("id", "repeat(string(id), 9) AS payload")
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        absent_df = KeyBloomFilter.of(df.filter("id >= 500"), ["id"]).absent(df)
        absent_ids = [row.id for row in absent_df.collect()]
        assert (
            490 <= len(absent_ids) <= count_shuffled_rows(absent_df, "payload") < 1000
            and max(absent_ids) < 500
        )


def test_quantiles_are_within_rank_tolerance(spark, data):
    groups = defaultdict(list)
    for side, table in TABLES_BY_SIDE.items():
        for order_date, amount in rows(data, table, ["order_date", "amount"]):
            if amount is not None:
                groups[
                    side, order_date.isoformat()[:7] if order_date else "undated"
                ].append(amount)
    actual = estimates.approx_amount_quantiles(spark, data).collect()
    assert {row[:2]: row.value_count for row in actual} == {
        group: len(amounts) for group, amounts in groups.items()
    }
    for side, month, count, *quantiles in actual:
        amounts, tolerance = sorted(groups[side, month]), 0.005 * count + 1
        for probability, quantile in zip(
            (0.05, 0.5, 0.95, 0.99), quantiles, strict=True
        ):
            min_rank = bisect_left(amounts, quantile) + 1
            max_rank = bisect_right(amounts, quantile)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_spot_check_samples_five_percent_deterministically(spark, data):
    source_df, target_df = read_orders(spark, data)
    sample = to_multiset(estimates.sampled_spot_check(spark, data))
    source_count = source_df.count()
    assert abs(sample.total() - 0.05 * source_count) <= sqrt(source_count)
    assert sample == to_multiset(
        spot_check(source_df.repartition(3), target_df, ORDER_KEY, share=0.05)
    )


def test_spot_check_matches_exact_comparison(spark, any_data):
    target_rows_by_key = defaultdict(list)
    for row in rows(any_data, "warehouse_orders"):
        target_rows_by_key[row[0]].append(row)
    expected = to_multiset(
        (
            row[0],
            len(matches),
            "intact" if row in matches else "changed" if matches else "missing",
        )
        for row in rows(any_data, "customer_orders")
        for matches in [target_rows_by_key[row[0]]]
    )
    assert (
        to_multiset(spot_check(*read_orders(spark, any_data), ORDER_KEY, share=1))
        == expected
    )
    assert to_multiset(estimates.sampled_spot_check(spark, any_data)) <= expected


def test_target_sample_returns_up_to_1000_target_rows(spark, any_data):
    target = to_multiset(read_orders(spark, any_data)[1])
    sample = to_multiset(validation.target_sample(spark, any_data))
    assert sample <= target and sample.total() == min(1000, target.total())
