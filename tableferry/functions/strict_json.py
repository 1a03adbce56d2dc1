"""Strict JSON parsing that rejects non-standard syntax and never coerces values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes that identify a field's JSON type once string literals have been tagged.
TEXT, OBJECT = "s", "{"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_json_fields(text: Column, field_types: Mapping[str, str]) -> Column:
    """Extract fields into a struct, or return null unless the text is exactly one complete JSON object.

    Duplicate keys resolve to their last value. A field is null unless it has the expected type:
    :data:`TEXT`, or :data:`OBJECT`, which is returned as JSON text. With a typed schema, a final duplicate
    of the wrong type would leave an earlier value in place, so all fields are parsed as strings. A second
    parse, with a tag prepended to each string literal, determines their types.
    """
    values = _parse_object(text, ", ".join(f"{name}: string" for name in field_types))
    tagged_text = F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+")', f'"{TEXT}$1')
    tagged_values = F.from_json(
        tagged_text,
        ", ".join(f"{TEXT}{name} string" for name in field_types),
        _STRICT_JSON_OPTIONS,
    )

    def nullify_type_mismatches(value: Column, tagged: Column) -> Column:
        fields = [
            F.when(tagged[TEXT + name].startswith(prefix), value[name]).alias(name)
            for name, prefix in field_types.items()
        ]
        return F.when(value.isNotNull(), F.struct(*fields))

    return F.zip_with(F.array(values), F.array(tagged_values), nullify_type_mismatches)[
        0
    ]


def json_object_to_map(text: Column) -> Column:
    """Parse a JSON object into a map of variants, keeping the last value of each duplicate key."""
    parsed = F.array(F.from_json(text, "map<string, variant>", _STRICT_JSON_OPTIONS))
    return F.transform(
        parsed, lambda json_map: F.map_from_entries(_deduplicate_entries(json_map))
    )[0]


def _parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse the given fields into a struct, or return null unless the text is exactly one complete JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in
    an array and followed by a sentinel containing its hash. The sentinel is only parsed as the second
    element if the text is exactly one value.
    """
    sentinel = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    parsed = F.array(
        F.from_json(
            wrapped, f"array<struct<{fields_ddl}, _seal: string>>", _STRICT_JSON_OPTIONS
        )
    )
    valid = F.filter(parsed, lambda values: F.get(values, 1)["_seal"] == sentinel)
    return F.get(F.flatten(valid), 0)


def json_boolean(value: Column) -> Column:
    """Return a variant as a boolean, or null if it isn't ``true`` or ``false``."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_integer(value: Column) -> Column:
    """Return a variant as a bigint, or null unless it is an integer literal within the bigint range."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _deduplicate_entries(json_map: Column) -> Column:
    """Return a map's ``key``/``value`` entries, keeping the last occurrence of each key."""
    entries = F.map_entries(json_map)
    keys = F.map_keys(json_map)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )
