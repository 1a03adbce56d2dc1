"""Exact source-to-target reconciliation, to detect mismatches that row counts alone would miss.

Comparisons are null-safe and strings must match exactly. Only the source's columns are compared; the
target may have extra columns and duplicate keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType

from tableferry.functions.columns import (
    column,
    columns,
    first_matching_name,
    concat_matching_names,
    stack_rows,
    sum_or_zero,
    widen_to_decimal,
)
from tableferry.functions.hashing import deterministic_randint
from tableferry.functions.times import month_label
from tableferry.operators.audit import RUN_ID, get_latest_rows
from tableferry.operators.ordered import OrderedGroups, last_non_null, total
from tableferry.operators.sides import SIDES, union_sides, count_by_side, is_from
from tableferry.scratch import materialize_with_metric

MONEY_TYPE = "decimal(20,2)"
SAMPLE_RESOLUTION = 1_000_000


def _join_source_and_target(
    source: DataFrame, target: DataFrame, keys: Sequence[str], how: str
) -> tuple[DataFrame, list[str]]:
    """Join each key's source values (``sent``) to the values of its latest target row (``found``)."""
    value_columns = [name for name in source.columns if name not in (*keys, RUN_ID)]
    values = F.struct(columns(value_columns))
    latest_target = get_latest_rows(target, keys, "target_rows")
    target_values = latest_target.select(
        *columns(keys), values.alias("found"), RUN_ID, "target_rows"
    )
    return (
        source.select(*columns(keys), values.alias("sent")).join(
            target_values, list(keys), how
        ),
        value_columns,
    )


def find_key_differences(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose ``verdict`` is ``missing``, ``extra``, ``changed`` or ``repeated``, checked in that order.

    ``target_rows`` is the number of target rows for the key, and ``changed_columns`` lists the columns
    in which the latest one differs from the source.
    """
    joined, value_columns = _join_source_and_target(source, target, keys, "full")
    source_values = F.col("sent")
    target_values = F.col("found")
    is_changed = source_values != target_values
    verdict = first_matching_name(
        {
            "missing": target_values.isNull(),
            "extra": source_values.isNull(),
            "changed": is_changed,
            "repeated": F.col("target_rows") > 1,
        }
    )
    return joined.select(
        *columns(keys),
        verdict.alias("verdict"),
        F.zeroifnull("target_rows").alias("target_rows"),
        concat_matching_names(
            {
                name: is_changed & ~source_values[name].eqNullSafe(target_values[name])
                for name in value_columns
            }
        ).alias("changed_columns"),
    ).filter(F.col("verdict").isNotNull())


def build_change_log(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``change`` needed to bring each key's latest target row in sync with the source.

    An ``insert`` or ``update`` carries the source values; a ``delete`` carries only its key. Use this
    when the source has no change data feed.
    """
    joined, _ = _join_source_and_target(source, target, keys, "full")
    source_values = F.col("sent")
    target_values = F.col("found")
    change_type = first_matching_name(
        {
            "insert": target_values.isNull(),
            "delete": source_values.isNull(),
            "update": source_values != target_values,
        }
    )
    return joined.filter(change_type.isNotNull()).select(
        *columns(keys), "sent.*", change_type.alias("change")
    )


def count_column_mismatches(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the equal, lost, filled and changed values per non-key column, for keys present on both sides."""
    joined, value_columns = _join_source_and_target(source, target, keys, "inner")

    def build_column_metrics(name: str) -> dict[str, object]:
        source_value = F.col("sent")[name]
        target_value = F.col("found")[name]
        return {
            "column_name": name,
            "compared": F.count("*"),
            "equal_count": F.count_if(source_value.eqNullSafe(target_value)),
            "lost_count": F.count_if(source_value.isNotNull() & target_value.isNull()),
            "filled_count": F.count_if(
                source_value.isNull() & target_value.isNotNull()
            ),
            "changed_count": F.count_if(source_value != target_value),
        }

    return joined.agg(stack_rows(map(build_column_metrics, value_columns)))


def count_mismatches_by_run(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count mismatches (``damaged_values``) in the latest target rows by writing run, column and type (``damage``).

    Each type suggests a likely conversion error: a time zone shifts dates by a day, a narrow data type
    drops decimals or truncates strings, and a fixed-width type pads them.
    """
    joined, value_columns = _join_source_and_target(source, target, keys, "inner")
    source_values = F.col("sent")
    target_values = F.col("found")
    column_mismatches = stack_rows(
        {
            "column_name": name,
            "damage": _classify_mismatch(
                source_values[name], target_values[name], source.schema[name].dataType
            ),
        }
        for name in value_columns
    )
    mismatches = (
        joined.filter(source_values != target_values)
        .select(RUN_ID, column_mismatches)
        .filter(F.col("damage").isNotNull())
    )
    return mismatches.groupBy(RUN_ID, "column_name", "damage").agg(
        F.count("*").alias("damaged_values")
    )


def _classify_mismatch(
    source_value: Column, target_value: Column, data_type: DataType
) -> Column:
    conditions = {"lost": target_value.isNull(), "filled": source_value.isNull()}
    if isinstance(data_type, DateType):
        conditions["day_shifted"] = F.abs(F.datediff(source_value, target_value)) == 1
    elif isinstance(data_type, DecimalType):
        conditions["decimals_dropped"] = (target_value == F.floor(source_value)) | (
            target_value == F.ceil(source_value)
        )
    elif isinstance(data_type, StringType):
        conditions["padding_changed"] = F.trim(source_value) == F.trim(target_value)
        conditions["case_changed"] = F.lower(source_value) == F.lower(target_value)
        conditions["cut_off"] = source_value.startswith(target_value)
    return F.when(
        ~source_value.eqNullSafe(target_value),
        first_matching_name({**conditions, "other": F.lit(True)}),
    )


def find_row_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct rows whose ``source_copies`` and ``target_copies`` differ. No key is required."""
    row_counts = (
        union_sides(source, target)
        .groupBy(columns(source.columns))
        .agg(*count_by_side("copies"))
    )
    return row_counts.filter(F.col("source_copies") != F.col("target_copies"))


def _sum_amount_by_side(amount_column: str) -> list[Column]:
    return [
        F.sum(F.when(is_from(side), column(amount_column))).alias(f"{side}_amount")
        for side in SIDES
    ]


def _side_totals(metric: str, data_type: str = "bigint") -> list[Column]:
    return [
        sum_or_zero(f"{side}_{metric}").cast(data_type).alias(f"{side}_{metric}")
        for side in SIDES
    ]


def _totals_match(*metrics: str) -> Column:
    source, target = (
        F.struct(*[F.col(f"{side}_{metric}").alias(metric) for metric in metrics])
        for side in SIDES
    )
    return source == target


def compute_control_totals(
    source: DataFrame, target: DataFrame, date_column: str, amount_column: str
) -> DataFrame:
    """Compute each side's row count and total amount per ``period``, at day, month and total ``grain``.

    Rows are aggregated once by day, then rolled up to months and the grand total. Null dates fall under
    the month ``undated``, and the grand total is returned even for empty tables.
    """
    daily_totals = (
        union_sides(source, target, [date_column, amount_column])
        .groupBy(column(date_column))
        .agg(*count_by_side(), *_sum_amount_by_side(amount_column))
    )
    labels = {
        "day": F.date_format(column(date_column), "yyyy-MM-dd"),
        "month": month_label(column(date_column)),
        "total": "total",
    }
    periods = daily_totals.select(
        "*",
        stack_rows(
            {"period": label, "grain": grain} for grain, label in labels.items()
        ),
    )
    total_placeholder = source.sparkSession.sql(
        "VALUES ('total', 'total') AS bare(period, grain)"
    )
    return (
        periods.filter(F.col("period").isNotNull())
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("period", "grain")
        .agg(*_side_totals("rows"), *_side_totals("amount", MONEY_TYPE))
        .withColumn("agrees", _totals_match("rows", "amount"))
    )


def find_group_differences(
    source: DataFrame,
    target: DataFrame,
    group_column: str,
    key: str,
    amount_column: str,
) -> DataFrame:
    """Return the non-null groups, such as customers, whose row count, distinct key count or total amount differs.

    Rows are pre-aggregated by group and key, so a skewed group is distributed across all tasks.
    """
    combined = union_sides(source, target, [group_column, key, amount_column]).filter(
        column(group_column).isNotNull()
    )
    key_totals = combined.groupBy(columns([group_column, key])).agg(
        *count_by_side(), *_sum_amount_by_side(amount_column)
    )
    distinct_key_counts = [
        F.count_if(F.col(f"{side}_rows") > 0).alias(f"{side}_keys") for side in SIDES
    ]
    group_totals = key_totals.groupBy(column(group_column)).agg(
        *_side_totals("rows"), *distinct_key_counts, *_side_totals("amount", MONEY_TYPE)
    )
    return group_totals.filter(~_totals_match("rows", "keys", "amount"))


def find_missing_ranges(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return ``first_key``, ``last_key`` and ``missing_keys`` for each range of source keys missing from the target.

    Only a key present on both sides ends a range, so missing keys are grouped by the last such key before them.
    """
    key_counts = (
        union_sides(source, target, [key])
        .groupBy(column(key).alias("key"))
        .agg(*count_by_side())
    )
    source_keys = key_counts.filter(F.col("source_rows") > 0).select(
        "key", (F.col("target_rows") > 0).alias("arrived")
    )
    ordered_by_key = OrderedGroups(source.select(column(key).alias("key")), [], ["key"])
    in_target = F.col("arrived")
    missing_keys = ordered_by_key.look_back(
        source_keys,
        keep=~in_target,
        stretch=last_non_null(F.when(in_target, F.col("key"))),
    )
    return (
        missing_keys.groupBy("stretch")
        .agg(
            F.min("key").alias("first_key"),
            F.max("key").alias("last_key"),
            F.count("*").alias("missing_keys"),
        )
        .drop("stretch")
    )


def compute_ks_distance(
    source: DataFrame, target: DataFrame, column_name: str
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between a column's non-null source and target values.

    Returns one row: ``source_values``, ``target_values``, ``max_gap`` and ``at_value``, the smallest value
    with that CDF gap. Gaps are compared as cross-multiplied integers. The gap is null if either side is empty.
    """
    values = union_sides(source, target, [column_name]).filter(
        column(column_name).isNotNull()
    )
    value_counts = values.groupBy(column(column_name).alias("value")).agg(
        *count_by_side("values")
    )
    materialized_counts, (source_size, target_size) = materialize_with_metric(
        value_counts, F.struct(*_side_totals("values"))
    )
    preceding_totals = {
        f"{side}_below": total(F.col(f"{side}_values")) for side in SIDES
    }
    cumulative_counts = OrderedGroups(materialized_counts, [], ["value"]).look_back(
        materialized_counts, **preceding_totals
    )

    def compute_scaled_rank(side: str, other_size: int) -> Column:
        return widen_to_decimal(
            F.col(f"{side}_below") + F.col(f"{side}_values")
        ) * widen_to_decimal(F.lit(other_size))

    gap = F.abs(
        compute_scaled_rank("source", target_size)
        - compute_scaled_rank("target", source_size)
    )
    max_gap = F.min(
        F.when(
            F.lit(source_size * target_size > 0),
            F.struct((-gap).alias("negated"), "value"),
        )
    )
    return cumulative_counts.agg(
        *_side_totals("values"),
        F.try_divide(
            F.abs(max_gap["negated"]), F.lit(float(source_size * target_size))
        ).alias("max_gap"),
        max_gap["value"].alias("at_value"),
    )


def spot_check(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    share: float,
    seed: int = 0,
) -> DataFrame:
    """Return a ``verdict`` of ``intact``, ``changed`` or ``missing`` for a deterministic sample of source keys.

    Sampling is by key, so the filter is pushed down to both scans and only the sample is shuffled. A key
    is intact if any of its ``target_rows`` equals the source row.
    """
    sample_bucket = deterministic_randint(
        F.struct(columns(keys)), SAMPLE_RESOLUTION, seed=seed, purpose="spot check"
    )
    sampled = union_sides(source, target).filter(
        sample_bucket < share * SAMPLE_RESOLUTION
    )
    row_counts = sampled.groupBy(columns(source.columns)).agg(*count_by_side())
    key_totals = row_counts.groupBy(columns(keys)).agg(
        *_side_totals("rows"),
        F.bool_or(F.least("source_rows", "target_rows") > 0).alias("matched"),
    )
    verdict = (
        F.when(F.col("target_rows") == 0, "missing")
        .when(F.col("matched"), "intact")
        .otherwise("changed")
    )
    return key_totals.filter(F.col("source_rows") > 0).select(
        *columns(keys), "target_rows", verdict.alias("verdict")
    )
