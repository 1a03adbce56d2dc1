"""Exact and approximate quantiles per group, without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.ordered import OrderedGroups, total
from tableferry.operators.skew import lookup_join
from tableferry.scratch import materialize

# Approximate quantiles have a rank error of at most 1 / SKETCH_ACCURACY of the group's row count.
SKETCH_ACCURACY = 1_000


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``value_count`` and the exact percentiles of each group, using the nearest-rank method.

    Neither keys nor values may be null. Value counts are computed first, and ranks come from a
    running total over those counts. The expressions in ``sums`` are also summed per group.
    """
    sums = {"value_count": F.lit(1), **(sums or {})}
    value_counts = materialize(
        df.groupBy(*keys, value_col).agg(
            *[F.sum(expr).alias(name) for name, expr in sums.items()]
        )
    )
    ranked_df = OrderedGroups(value_counts, keys, [value_col]).look_back(
        value_counts, _below=total(F.col("value_count"))
    )
    joined_df = lookup_join(
        ranked_df,
        value_counts.groupBy(*keys).agg(F.sum("value_count").alias("_size")),
        keys,
    )
    scaled_rank = 100 * (F.col("_below") + F.col("value_count"))
    quantile_cols = [
        F.min(
            F.when(scaled_rank >= percentile * F.col("_size"), F.col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return joined_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in sums], *quantile_cols
    )


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``value_count`` and the approximate percentiles of each group with non-null values."""
    probabilities = [percentile / 100 for percentile in percentiles.values()]
    groups = df.filter(F.col(value_col).isNotNull()).groupBy(*keys)
    estimates = groups.agg(
        F.count("*").alias("value_count"),
        F.percentile_approx(value_col, probabilities, SKETCH_ACCURACY).alias("found"),
    )
    return estimates.select(
        *keys,
        "value_count",
        *[F.col("found")[index].alias(name) for index, name in enumerate(percentiles)],
    )
