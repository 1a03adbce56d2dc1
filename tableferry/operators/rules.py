"""Data quality checks for constraints that a warehouse doesn't enforce: value domains and foreign keys."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column, stack_rows, sum_or_zero


class Rule(NamedTuple):
    """A condition that every non-null value of a column should meet."""

    column_name: str
    holds: Callable[[Column], Column]


def in_range(column_name: str, lower_bound: Any, upper_bound: Any) -> Rule:
    """Require values to be between two bounds, inclusive."""
    return Rule(column_name, lambda value: value.between(lower_bound, upper_bound))


def fits_int(column_name: str) -> Rule:
    """Require values to fit in a signed 32-bit integer."""
    return in_range(column_name, -(2**31), 2**31 - 1)


def max_length(column_name: str, max_code_points: int) -> Rule:
    """Require strings to be at most ``max_code_points`` long."""
    return Rule(column_name, lambda value: F.length(value) <= max_code_points)


def one_of(column_name: str, allowed_values: Collection[Any]) -> Rule:
    """Require values to exactly match one of ``allowed_values``."""
    return Rule(column_name, lambda value: value.isin(list(allowed_values)))


def check_rules(df: DataFrame, rules: Mapping[str, Rule], key: str) -> DataFrame:
    """Return each rule's ``checked`` and ``violations`` counts and its smallest violating key, in a single scan."""

    def build_rule_metrics(rule_name: str, rule: Rule) -> dict[str, Any]:
        value = column(rule.column_name)
        is_violation = value.isNotNull() & ~rule.holds(value)
        return {
            "rule_name": rule_name,
            "checked": F.count(value),
            "violations": F.count_if(is_violation),
            f"first_{key}": F.min(F.when(is_violation, column(key))),
        }

    return df.agg(
        stack_rows(
            build_rule_metrics(rule_name, rule) for rule_name, rule in rules.items()
        )
    )


def count_orphans(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Check a foreign key and return one row: ``child_rows``, ``null_rows``, ``orphan_rows`` and ``orphan_keys``.

    Both sides are counted per value in one aggregation, so a heavily referenced parent causes no skew.
    """
    values = child.select(
        column(foreign_key).alias("value"), F.lit(True).alias("is_child")
    ).unionByName(
        parent.select(column(parent_key).alias("value"), F.lit(False).alias("is_child"))
    )
    value_counts = values.groupBy("value").agg(
        F.count_if("is_child").alias("rows"),
        F.bool_and("is_child").alias("lacks_parent"),
    )
    is_orphan = F.col("value").isNotNull() & F.col("lacks_parent")
    return value_counts.agg(
        sum_or_zero("rows").alias("child_rows"),
        sum_or_zero(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_rows"),
        sum_or_zero(F.when(is_orphan, F.col("rows"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )
