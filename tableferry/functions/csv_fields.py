"""Strict RFC 4180 parsing of a single CSV line.

Spark's CSV reader maps columns by position across all files and tolerates malformed quoting. Ingestion
needs per-file header mapping and per-line validation, which these expressions provide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def has_valid_quoting(line: Column) -> Column:
    """Check that every field either has no quotes, or is enclosed in quotes with inner quotes doubled."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting(line), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def header_indexes(header: Column, names: Sequence[str]) -> Column:
    """Return the zero-based index of each name's last exact match in the header, or null if it is missing."""
    fields = F.transform(split_fields(header), unquote)

    def last_index(name: Column) -> Column:
        return F.array_max(
            F.transform(fields, lambda field, index: F.when(field == name, index))
        )

    return F.transform(F.lit(list(names)), last_index)
