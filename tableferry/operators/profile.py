"""Exact data profiling of a table's columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructField

from tableferry.functions.columns import (
    column,
    columns,
    first_matching_name,
    concat_matching_names,
    stack_rows,
    sum_or_zero,
)
from tableferry.functions.type_names import INTEGER_BITS
from tableferry.operators.sides import union_sides, count_by_side
from tableferry.operators.upsert import has_non_null_key
from tableferry.session import create_small_df


def profile_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each column's row, null and distinct counts, and its minimum and maximum as strings.

    A single scan computes each column's value counts, and the metrics are derived from those counts.
    Columns of the same type unpivot into one slot, so values keep their type and rows stay narrow for a wide table.
    """
    types = dict(rows.select(columns(names)).dtypes)
    slots = {
        data_type: f"value_{index}"
        for index, data_type in enumerate(dict.fromkeys(types.values()))
    }
    stacked = stack_rows(
        {
            "position": position,
            **{
                slot: column(name) if data_type == types[name] else None
                for data_type, slot in slots.items()
            },
        }
        for position, name in enumerate(names)
    )
    value_counts = (
        rows.select(stacked)
        .groupBy("position", *slots.values())
        .agg(F.count("*").alias("copies"))
    )
    all_columns = create_small_df(
        rows.sparkSession,
        [(position,) for position in range(len(names))],
        "position int",
    )
    has_value = reduce(or_, [F.col(slot).isNotNull() for slot in slots.values()])
    metrics = {
        "row_count": sum_or_zero("copies"),
        "null_count": sum_or_zero(F.when(~has_value, F.col("copies"))),
        "distinct_count": F.count_if(has_value),
        "min_value": F.coalesce(
            *[F.min(slot).cast("string") for slot in slots.values()]
        ),
        "max_value": F.coalesce(
            *[F.max(slot).cast("string") for slot in slots.values()]
        ),
    }
    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("position")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(F.lit(list(names))[F.col("position")].alias("column_name"), *metrics)
    )


def infer_narrowest_types(rows: DataFrame) -> DataFrame:
    """Return each column's ``data_type``, ``fitting_type`` and ``has_nulls`` flag in a single scan.

    The fitting type is the narrowest integer, decimal or ``varchar`` that holds every value, for use in
    a target table's schema. Columns of other types, and columns without values, keep their type.
    """
    return rows.agg(
        stack_rows(
            {
                "column_name": field.name,
                "data_type": field.dataType.simpleString(),
                "fitting_type": F.coalesce(
                    _narrowest_type(field), F.lit(field.dataType.simpleString())
                ),
                "has_nulls": F.count_if(column(field.name).isNull()) > 0,
            }
            for field in rows.schema
        )
    )


def count_text_hazards(rows: DataFrame) -> DataFrame:
    """Count the non-null values ``checked`` and ``affected`` per string column and ``hazard`` in a single scan.

    A hazard is content that databases and file formats commonly reject or silently alter.
    """
    names = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    hazard_counts = [
        {
            "column_name": name,
            "hazard": hazard,
            "checked": F.count(column(name)),
            "affected": F.count_if(condition),
        }
        for name in names
        for hazard, condition in _hazard_conditions(column(name)).items()
    ]
    if not hazard_counts:
        return create_small_df(
            rows.sparkSession,
            [],
            "column_name string, hazard string, checked bigint, affected bigint",
        )
    return rows.agg(stack_rows(hazard_counts))


def evaluate_candidate_keys(
    rows: DataFrame, candidates: Sequence[Sequence[str]]
) -> DataFrame:
    """Count primary key violations for each candidate set of ``key_columns`` in a single scan.

    A primary key would reject the ``null_rows``, and an upsert would merge the duplicate ``surplus_rows``,
    leaving ``distinct_keys`` rows. ``is_key`` is true if the candidate has neither nulls nor duplicates.
    """
    names = dict.fromkeys(name for candidate in candidates for name in candidate)
    slots = {name: f"part_{index}" for index, name in enumerate(names)}
    stacked = stack_rows(
        {
            "position": position,
            "whole": has_non_null_key(candidate),
            **{
                slot: column(name) if name in candidate else None
                for name, slot in slots.items()
            },
        }
        for position, candidate in enumerate(candidates)
    )
    key_counts = (
        rows.select(stacked)
        .groupBy("position", "whole", *slots.values())
        .agg(F.count("*").alias("copies"))
    )
    all_candidates = create_small_df(
        rows.sparkSession,
        [(position,) for position in range(len(candidates))],
        "position int",
    )
    is_non_null = F.col("whole")
    frequency = F.col("copies")
    metrics = {
        "distinct_keys": F.count_if(is_non_null),
        "null_rows": sum_or_zero(F.when(~is_non_null, frequency)),
        "surplus_rows": sum_or_zero(F.when(is_non_null, frequency - 1)),
    }
    labels = F.lit([",".join(candidate) for candidate in candidates])
    return (
        key_counts.unionByName(all_candidates, allowMissingColumns=True)
        .groupBy("position")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(labels[F.col("position")].alias("key_columns"), *metrics)
        .withColumn("is_key", F.col("null_rows") + F.col("surplus_rows") == 0)
    )


def compare_null_patterns(
    source: DataFrame, target: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Count source and target rows per set of ``null_columns``, given as comma-separated names or ``none``."""
    null_flags = [column(name).isNull().alias(name) for name in names]
    pattern_counts = (
        union_sides(source, target, names).groupBy(null_flags).agg(*count_by_side())
    )
    pattern = concat_matching_names({name: column(name) for name in names})
    label = F.when(pattern == "", "none").otherwise(pattern)
    return pattern_counts.select(
        label.alias("null_columns"), "source_rows", "target_rows"
    )


def profile_equal_width_ranges(
    rows: DataFrame, names: Sequence[str], ranges: int
) -> DataFrame:
    """Profile how each integer column would distribute rows across equal-width read partitions.

    Returns one row per ``column_name`` and ``range_no``, including empty ranges, with ``row_count``,
    ``distinct_values`` and ``top_value_rows``, the count of the most frequent value. Nulls fall in range 0.
    """
    bounds = rows.agg(
        *[F.struct(F.min(column(name)), F.max(column(name))) for name in names]
    ).first()
    value = F.col("value")
    value_counts = (
        rows.select(
            stack_rows(
                {"slot": slot, "value": column(name).cast("bigint")}
                for slot, name in enumerate(names)
            )
        )
        .groupBy("slot", "value")
        .agg(F.count("*").alias("copies"))
    )
    binned_df = value_counts.select(
        F.lit(list(names))[F.col("slot")].alias("column_name"),
        F.array(*[_range_index(value, *min_max, ranges) for min_max in bounds])[
            F.col("slot")
        ].alias("range_no"),
        "value",
        "copies",
    )
    range_keys = [(name, range_no) for name in names for range_no in range(ranges)]
    all_ranges = create_small_df(
        rows.sparkSession, range_keys, "column_name string, range_no int"
    )
    return (
        binned_df.unionByName(all_ranges, allowMissingColumns=True)
        .groupBy("column_name", "range_no")
        .agg(
            sum_or_zero("copies").alias("row_count"),
            F.count(value).alias("distinct_values"),
            F.max(F.when(value.isNotNull(), F.col("copies")).otherwise(0)).alias(
                "top_value_rows"
            ),
        )
    )


def _hazard_conditions(text: Column) -> dict[str, Column]:
    has_non_ascii = F.octet_length(text) != F.length(text)
    return {
        "empty": text == "",
        "null_marker": text.isin("NULL", "\\N"),
        "padded": text.startswith(" ") | text.endswith(" "),
        "line_break": text.contains("\n") | text.contains("\r"),
        "quote_or_backslash": text.contains('"') | text.contains("\\"),
        "nul_character": text.contains("\0"),
        "not_ascii": has_non_ascii,
        "four_byte_character": has_non_ascii & text.rlike(r"[\x{10000}-\x{10FFFF}]"),
    }


def _narrowest_type(field: StructField) -> Column:
    value = column(field.name)
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        magnitude = F.greatest(F.max(value), F.bitwise_not(F.min(value)))
        return first_matching_name(
            {
                name: magnitude <= 2 ** (bits - 1) - 1
                for name, bits in INTEGER_BITS.items()
            }
        )
    if isinstance(data_type, DecimalType):
        integer_digits = F.length(
            F.ltrim(F.floor(F.max(F.abs(value))).cast("string"), F.lit("0"))
        )
        precision = F.when(integer_digits + data_type.scale == 0, 1).otherwise(
            integer_digits + data_type.scale
        )
        return F.concat(F.lit("decimal("), precision, F.lit(f",{data_type.scale})"))
    if isinstance(data_type, StringType):
        max_length = F.max(F.length(value))
        return F.concat(
            F.lit("varchar("),
            F.when(max_length == 0, 1).otherwise(max_length),
            F.lit(")"),
        )
    return F.lit(None)


def _range_index(
    value: Column, low: int | None, high: int | None, ranges: int
) -> Column:
    """Return the value's range index. Uses decimals, because the span of a bigint column can overflow a bigint."""
    if low is None:
        return F.lit(0)
    offset = value.cast("decimal(20,0)") - low
    span = F.lit(str(high - low + 1)).cast("decimal(20,0)")
    return F.zeroifnull(F.call_function("div", offset * ranges, span)).try_cast("int")
