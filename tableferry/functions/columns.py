"""Helpers to reference, select and aggregate columns when the schema is only known at run time."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StructType,
    VariantType,
)


def quote_identifier(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name; dots are not treated as nested field access."""
    return F.col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Apply :func:`column` to each name."""
    return [column(name) for name in names]


def integer_columns(schema: StructType) -> list[str]:
    """Return the names of the tinyint, smallint, int and bigint columns, in schema order."""
    return [field.name for field in schema if isinstance(field.dataType, IntegralType)]


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark can sort this type. Types containing a map or variant at any depth are not orderable."""
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def floor_to(value: Column, width: Column | int) -> Column:
    """Round an integer down (toward negative infinity) to a multiple of ``width``."""
    return value - F.pmod(value, width)


def count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count elements less than ``value`` by binary search of a sorted array of size ``length``; 0 for null."""

    def advance(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, acc + step - 1) < value, acc + step
        ).otherwise(acc)

    return F.aggregate(
        F.lit([2**bit for bit in reversed(range(length.bit_length()))]),
        F.lit(0),
        advance,
    )


def widen_to_decimal(value: Column | str) -> Column:
    """Cast a bigint to decimal so that sums and products of two values are exact."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(19,0)")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null if none match."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )


def stack_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per mapping of output name to column or literal."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))
