"""Rank target rows by anomaly score against the source, to detect corruption that validation rules miss.

The model is one histogram per feature, such as the cents of the amount or the status conditioned on
month, fitted on the source (based on Goldstein and Dengel, "Histogram-based Outlier Score", 2012).
Rows are never matched by key, so the source may cover a different period or shop than the target.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import (
    columns,
    first_matching_name,
    floor_to,
    stack_rows,
    sum_or_zero,
)
from tableferry.operators.ordered import OrderedGroups, total
from tableferry.operators.skew import (
    lookup_join,
    lookup_join_with_size,
    estimate_row_bytes,
)
from tableferry.scratch import materialize, materialize_with_metric

# Pseudocount for values that never occur in the source; each source row counts as 1.
UNSEEN_PSEUDOCOUNT = 0.05


class AnomalyFeature(NamedTuple):
    """A value derived from a row, scored against source rows with the same optional context."""

    value: Column
    context: Column | None = None


def build_order_features() -> dict[str, AnomalyFeature]:
    """Build anomaly features for orders. IDs increase over time, so nearby IDs have similar dates."""
    amount = F.col("amount").cast("double")
    return {
        "customer": AnomalyFeature(F.floor(F.log2(F.col("customer_id") + 1.0))),
        "date_for_id": AnomalyFeature(
            F.col("order_date"), floor_to(F.col("order_id"), 1_000)
        ),
        "amount": AnomalyFeature(F.signum(amount) * F.ceil(F.log1p(F.abs(amount)))),
        "cents": AnomalyFeature(F.rint(100 * F.abs(amount)).cast("bigint") % 100),
        "status_for_month": AnomalyFeature(
            F.col("status"), F.trunc("order_date", "month")
        ),
    }


def rank_anomalies(
    source: DataFrame, target: DataFrame, features: Mapping[str, AnomalyFeature]
) -> DataFrame:
    """Return each distinct target row with its ``copies``, ``score``, ``oddest_trait`` and 1-based ``rank``.

    A feature's surprisal is the log of how much rarer the row's value is than a typical value in the
    same context. The score is the sum over all features. Contexts missing from the source contribute zero.
    """
    target_cols = columns(target.columns)
    distinct_df = target.groupBy(target_cols).agg(F.count("*").alias("copies"))
    model, byte_sizes = _fit_surprisal_model(source, features)
    for index, (feature, size_bytes) in enumerate(zip(features.values(), byte_sizes)):
        feature_model = model.filter(F.col("slot") == index)
        for level, key in _keys(feature).items():
            lookup_df = feature_model.select(
                F.col("key").alias("_key"), F.col("surprise").alias(f"_{level}_{index}")
            )
            distinct_df = lookup_join_with_size(
                distinct_df.withColumn("_key", key),
                lookup_df,
                size_bytes,
                ["_key"],
                "left",
            )

    surprisals = {
        name: F.coalesce(f"_cell_{index}", f"_context_{index}", F.lit(0.0))
        for index, name in enumerate(features)
    }
    max_surprisal = F.greatest(*surprisals.values(), F.lit(0.0))
    top_feature = first_matching_name(
        {
            name: (surprisal == max_surprisal) & (surprisal > 0)
            for name, surprisal in surprisals.items()
        }
    )
    score = sum(surprisals.values())
    scored_df = materialize(
        distinct_df.select(
            *target_cols,
            "copies",
            score.alias("score"),
            top_feature.alias("oddest_trait"),
        )
    )
    sortable_df = scored_df.withColumn("_negated", -F.col("score"))
    ranked_df = OrderedGroups(sortable_df, [], ["_negated", *target.columns]).look_back(
        sortable_df, rank=total(F.lit(1))
    )
    return ranked_df.withColumn("rank", F.col("rank") + 1).drop("_negated")


def _fit_surprisal_model(
    source: DataFrame, features: Mapping[str, AnomalyFeature]
) -> tuple[DataFrame, list[int]]:
    """Return a ``surprise`` lookup table by feature index (``slot``) and ``key``, and its estimated bytes per feature.

    A cell key maps to the surprisal of an observed value. A context key maps to the fallback for
    values unseen in that context.
    """
    stacked_df = source.select(
        stack_rows(
            {"slot": index, **_keys(feature)}
            for index, feature in enumerate(features.values())
        )
    )
    histogram_df = materialize(
        stacked_df.groupBy("slot", "context", "cell").agg(
            F.count("*").cast("double").alias("seen")
        )
    )
    bin_count = F.col("seen")
    context_stats = histogram_df.groupBy("slot", "context").agg(
        (F.sum(bin_count * bin_count) / F.sum(bin_count)).alias("typical")
    )

    def compute_surprisals(
        df: DataFrame, key_col: str, count: Column | float
    ) -> DataFrame:
        surprisal = F.greatest(F.log(F.col("typical") / count), F.lit(0.0))
        return df.select(
            "slot", F.col(key_col).alias("key"), surprisal.alias("surprise")
        )

    model = compute_surprisals(
        lookup_join(histogram_df, context_stats, ["slot", "context"]), "cell", bin_count
    )
    model = model.unionByName(
        compute_surprisals(context_stats, "context", UNSEEN_PSEUDOCOUNT)
    )
    byte_sizes = [
        sum_or_zero(F.when(F.col("slot") == index, estimate_row_bytes(model.schema)))
        for index in range(len(features))
    ]
    return materialize_with_metric(model, F.array(*byte_sizes))


def _keys(feature: AnomalyFeature) -> dict[str, Column]:
    """Return hashed join keys for a row's ``context`` and ``cell`` (its histogram bin within that context)."""
    context_hash = F.xxhash64(F.lit(feature.context))
    return {
        "context": context_hash,
        "cell": F.xxhash64(context_hash, feature.value.isNull(), feature.value),
    }
