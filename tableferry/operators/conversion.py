"""Lossless conversion of rows to another schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructField, StructType

from tableferry.functions.casts import (
    BOUNDED_STRING_TYPES,
    strip_char_length,
    strip_char_lengths,
)
from tableferry.functions.columns import column, concat_matching_names
from tableferry.functions.type_names import INTEGER_BITS, conversion_risk
from tableferry.session import create_small_df


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match the schema, filling missing columns with null."""
    cols_by_name = {name: column(name) for name in df.columns}
    fields = strip_char_lengths(schema)
    return df.select(
        [F.lit(cols_by_name.get(f.name)).cast(f.dataType).alias(f.name) for f in fields]
    )


def incompatible_columns(actual: StructType, declared: StructType) -> Column:
    """Return the comma-separated names of declared columns that can't hold the row's value, or ``''``.

    A value is compatible if a round-trip cast through the declared type leaves it unchanged, which
    catches overflow, rounding and truncation. Null is compatible unless the column is ``not null``.
    """
    missing = [name for name in declared.names if name not in actual.names]
    if missing:
        raise ValueError(f"The source lacks the declared columns {missing}")
    return concat_matching_names(
        {f.name: ~_fits_field(actual[f.name].dataType, f) for f in declared}
    )


def merge_schemas(
    spark: SparkSession, existing: StructType, incoming: StructType
) -> StructType:
    """Merge two schemas, appending new columns and using the wider type for shared columns.

    Raises ``ValueError`` if neither type can hold all values of the other, or if two names differ only in case.
    """
    types = {f.name: f.dataType for f in existing}
    incoming_types = {f.name: f.dataType for f in incoming}
    pairs = [
        (name, types[name].simpleString(), incoming_types[name].simpleString())
        for name in types
        if name in incoming_types
    ]
    old, new = F.col("old"), F.col("new")
    compatibility = create_small_df(
        spark, pairs, "name string, old string, new string"
    ).withColumns(
        {
            "old_holds_new": conversion_risk(new, old) == "safe",
            "new_holds_old": conversion_risk(old, new) == "safe",
        }
    )
    for pair in compatibility.filter(~F.col("old_holds_new")).collect():
        if not pair.new_holds_old:
            raise ValueError(
                f"Neither {pair.old} nor {pair.new} holds all values of the column {pair.name}"
            )
        types[pair.name] = incoming_types[pair.name]
    types |= {
        name: data_type
        for name, data_type in incoming_types.items()
        if name not in types
    }
    if len({name.lower() for name in types}) < len(types):
        raise ValueError(f"Some of the columns {list(types)} differ only in case")
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    ).toNullable()


def _fits_field(source_type: DataType, field: StructField) -> Column:
    value = column(field.name)
    is_lossless = _casts_losslessly(
        value, source_type, strip_char_length(field.dataType)
    )
    if isinstance(field.dataType, BOUNDED_STRING_TYPES):
        is_lossless &= F.length(value.cast("string")) <= field.dataType.length
    return F.when(value.isNull(), field.nullable).otherwise(is_lossless)


def _casts_losslessly(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    if source_type.simpleString() == target_type.simpleString():
        return F.lit(True)
    if isinstance(source_type, IntegralType) and isinstance(target_type, IntegralType):
        # An overflowing try_cast throws and catches an exception, which is far slower than a range check.
        limit = 2 ** (INTEGER_BITS[target_type.simpleString()] - 1)
        return value.between(-limit, limit - 1)
    return value.try_cast(target_type).try_cast(source_type).eqNullSafe(value)
