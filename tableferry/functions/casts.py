"""Strict casts from strings to typed values.

A plain cast is too lenient for ingestion: it accepts ``2023`` as a date and ``1e3`` as a decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

BOUNDED_STRING_TYPES = (CharType, VarcharType)
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

_CAST_PATTERNS = {
    IntegralType: r" *+[+-]?[0-9]++ *+",
    DecimalType: r" *+[+-]?[0-9]++(?:\.[0-9]++)? *+",
    DateType: ISO_DATE,
}


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null for values that are malformed or don't fit.

    Numbers must be plain digits and may be space-padded; extra decimal places are rounded half away
    from zero without converting to float. Dates must be valid ``yyyy-MM-dd`` dates. ``varchar``
    length is measured in code points. Other types follow Spark's cast rules.
    """
    if isinstance(data_type, BOUNDED_STRING_TYPES):
        return F.when(F.length(text) <= data_type.length, text)
    for type_class, pattern in _CAST_PATTERNS.items():
        if isinstance(data_type, type_class):
            return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
    return text.try_cast(data_type)


def strip_char_length(data_type: DataType) -> DataType:
    """Map ``char`` and ``varchar`` to ``string``. Lengths exist only in table definitions, not in DataFrames."""
    return StringType() if isinstance(data_type, BOUNDED_STRING_TYPES) else data_type


def strip_char_lengths(schema: StructType) -> StructType:
    """Apply :func:`strip_char_length` to each column of a schema."""
    return StructType(
        [
            StructField(field.name, strip_char_length(field.dataType), field.nullable)
            for field in schema
        ]
    )
