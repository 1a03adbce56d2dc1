"""Approximate statistics from small, mergeable sketches, computed in one scan without shuffling the input rows."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tableferry.functions.columns import column, stack_rows
from tableferry.operators.sides import IN_SOURCE, union_sides

# 2**14 HyperLogLog registers keep the standard error of distinct counts below 1%.
DISTINCT_PRECISION = 14
# A KLL quantile sketch of this size has a rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
TASKS_PER_MERGE = 512


def _group_by_task_bucket(df: DataFrame, *keys: str) -> GroupedData:
    """Group rows for a two-stage sketch merge, so no single task receives a sketch from every input partition."""
    task_bucket = F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
    return df.withColumn("_task_group", task_bucket).groupBy("_task_group", *keys)


def estimate_frequent_values(
    df: DataFrame, value: Column, share: float, accuracy: int = 10
) -> DataFrame:
    """Find the non-null values estimated to occur in at least ``share`` of the rows.

    Returns ``key_value``, ``est_rows`` and ``est_share``. The error is at most ``share / accuracy`` of the rows.
    """
    max_items_tracked = F.lit(ceil(4 * accuracy / share))
    top_k = F.lit(ceil(2 / share))
    partial_sketches = _group_by_task_bucket(df.select(value.alias("value"))).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("value"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("rows"),
    )
    merge_expr = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    merged_sketch = partial_sketches.groupBy(F.lit(True).alias("all")).agg(
        merge_expr.alias("sketch"), F.sum("rows").alias("rows")
    )
    return (
        merged_sketch.select(
            "rows",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .filter(F.col("item").isNotNull() & (F.col("count") >= share * F.col("rows")))
        .select("item", "count", F.col("count") / F.col("rows"))
        .toDF("key_value", "est_rows", "est_share")
    )


def estimate_split_bounds(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """Estimate the bounds (``cut_no``, ``upper_bound``) that split an integer column into ranges of equal row count.

    The sketch stores 64-bit integers, so each bound is an actual column value with no loss of precision.
    """
    partial_sketches = _group_by_task_bucket(
        df.select(column(key).cast("bigint").alias("key"))
    ).agg(F.kll_sketch_agg_bigint("key", QUANTILE_SKETCH_SIZE).alias("sketch"))
    merged_sketch = partial_sketches.agg(
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    ranks = F.array(*[F.lit(split_index / ranges) for split_index in range(1, ranges)])
    bounds = F.when(
        F.kll_sketch_get_n_bigint("sketch") > 0,
        F.kll_sketch_get_quantile_bigint("sketch", ranks),
    )
    split_points = merged_sketch.select(
        F.posexplode(bounds).alias("index", "upper_bound")
    )
    return split_points.select((F.col("index") + 1).alias("cut_no"), "upper_bound")


def compare_distinct_counts(
    source: DataFrame, target: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Estimate each column's number of distinct non-null values in the source, the target and their union."""
    sketch_columns = {name: f"sketch_{index}" for index, name in enumerate(names)}

    def build_sketch(name: str) -> Column:
        hashed = F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        return F.hll_sketch_agg(hashed, DISTINCT_PRECISION).alias(sketch_columns[name])

    def estimate_distinct_count(name: str, side_filter: Column) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(side_filter, F.col(sketch_columns[name])), True)
        )

    partial_sketches = _group_by_task_bucket(
        union_sides(source, target, names), IN_SOURCE
    ).agg(*map(build_sketch, names))
    return partial_sketches.agg(
        stack_rows(
            {
                "column_name": name,
                "source_distinct": estimate_distinct_count(name, F.col(IN_SOURCE)),
                "target_distinct": estimate_distinct_count(name, ~F.col(IN_SOURCE)),
                "union_distinct": estimate_distinct_count(name, F.lit(True)),
            }
            for name in names
        )
    )
