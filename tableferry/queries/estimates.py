"""Low-cost approximate checks that use sketches and sampling instead of exact comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.times import month_label
from tableferry.operators import sketches
from tableferry.operators.key_filter import KeyBloomFilter
from tableferry.operators.quantiles import estimate_quantiles
from tableferry.operators.reconcile import spot_check
from tableferry.operators.sides import union_sides, side_column
from tableferry.orders import ORDER_COLUMNS, ORDER_KEY
from tableferry.queries.rehearsal import read, read_orders


def approx_distinct_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each order column in the source, the target and their union."""
    return sketches.compare_distinct_counts(
        *read_orders(spark, data_dir), ORDER_COLUMNS
    )


def approx_split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven order id bounds that split the source into eight read partitions of nearly equal size."""
    return sketches.estimate_split_bounds(
        read(spark, data_dir, "customer_orders"), "order_id", ranges=8
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that would skew a partition: all with at least 1% of the rows, and none with under 0.5%."""
    hot_customers_df, hot_orders_df = (
        sketches.estimate_frequent_values(
            read(spark, data_dir, table), F.col(key), share=0.0075
        ).select(F.lit(f"{table}.{key}").alias("key_column"), "key_value", "est_rows")
        for table, key in (
            ("warehouse_orders", "customer_id"),
            ("order_updates", "order_id"),
        )
    )
    return hot_customers_df.unionByName(hot_orders_df)


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source orders missing from the target, using a Bloom filter of the target's ids."""
    source_df, target_df = read_orders(spark, data_dir)
    return KeyBloomFilter.of(target_df, ORDER_KEY).absent(
        source_df.select("order_id", "order_date", "amount")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly amount quantiles in source and target, as a cheap check for corrupted values."""
    combined_df = union_sides(*read_orders(spark, data_dir))
    amounts_df = combined_df.select(
        side_column(), month_label(F.col("order_date")).alias("order_month"), "amount"
    )
    return estimate_quantiles(
        amounts_df,
        ["side", "order_month"],
        "amount",
        {"p05": 5, "p50": 50, "p95": 95, "p99": 99},
    )


def sampled_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact reconciliation on a deterministic 5% sample of the source orders."""
    return spot_check(*read_orders(spark, data_dir), ORDER_KEY, share=0.05)
