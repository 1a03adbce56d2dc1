"""Reasoning about column types that are given as text, such as ``int`` or ``decimal(10,2)``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.columns import first_matching_name

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
# The bits of precision in each floating-point type.
FLOAT_BITS = {"float": 24, "double": 53}
# Date and timestamp types; a higher rank means finer precision.
TIME_PRECISION_RANK = {"date": 0, "timestamp_ntz": 1, "timestamp": 1}

_UNBOUNDED_LENGTH = 2**31 - 1


def conversion_risk(source_type: Column, target_type: Column) -> Column:
    """Classify the risk of converting values from ``source_type`` to ``target_type``.

    ``safe``: every value fits. ``lossy``: same type family, but some values overflow, are rounded or
    are truncated. ``converted``: different type family, or a timestamp that gains or loses its time zone.
    ``unknown``: either type is null.
    """
    is_lossless = F.coalesce(
        _map_lookup(INTEGER_BITS, source_type)
        <= _map_lookup(INTEGER_BITS, target_type),
        _map_lookup(INTEGER_BITS | FLOAT_BITS, source_type)
        <= _map_lookup(FLOAT_BITS, target_type),
        (_integer_digits(source_type) <= _integer_digits(target_type, in_full=True))
        & (_scale(source_type) <= _scale(target_type)),
        F.when(_is_numeric(source_type) & _is_numeric(target_type), False),
        _max_string_length(source_type) <= _max_string_length(target_type),
        F.nullifzero(
            _map_lookup(TIME_PRECISION_RANK, target_type)
            - _map_lookup(TIME_PRECISION_RANK, source_type)
        )
        > 0,
    )
    return first_matching_name(
        {
            "unknown": source_type.isNull() | target_type.isNull(),
            "safe": (source_type == target_type) | is_lossless,
            "lossy": ~is_lossless,
            "converted": F.lit(True),
        }
    )


def _map_lookup(mapping: Mapping[str, int], key: Column) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def _extract_type_parameter(type_name: Column, pattern: str) -> Column:
    return F.nullif(
        F.regexp_extract(type_name, rf"\A{pattern}\z", 1), F.lit("")
    ).try_cast("int")


def _integer_digits(type_name: Column, in_full: bool = False) -> Column:
    """Return the maximum number of digits before the decimal point.

    An integer type cannot hold every number of its maximum length, so ``in_full`` counts one digit fewer for it.
    """
    digits_by_type = {
        int_type: len(str(2 ** (bits - 1))) - in_full
        for int_type, bits in INTEGER_BITS.items()
    }
    return F.coalesce(
        _map_lookup(digits_by_type, type_name),
        _extract_type_parameter(type_name, r"decimal\((\d+),\d+\)") - _scale(type_name),
    )


def _scale(type_name: Column) -> Column:
    return F.when(type_name.isin(*INTEGER_BITS), 0).otherwise(
        _extract_type_parameter(type_name, r"decimal\(\d+,(\d+)\)")
    )


def _is_numeric(type_name: Column) -> Column:
    return type_name.isin(*FLOAT_BITS) | _scale(type_name).isNotNull()


def _max_string_length(type_name: Column) -> Column:
    return F.when(type_name == "string", _UNBOUNDED_LENGTH).otherwise(
        _extract_type_parameter(type_name, r"(?:var)?char\((\d+)\)")
    )
