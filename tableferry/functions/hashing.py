"""Row hashes and deterministic pseudorandom values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from tableferry.functions.columns import column

NUM_HASH_CHUNKS = 4

# JSON options that preserve null fields and microsecond precision.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_hash(schema: StructType, seed: int = 0) -> Column:
    """Compute a null-aware 64-bit hash of all columns in the schema.

    ``xxhash64`` skips nulls, so each column's null flag is included, and nested values are hashed as JSON.
    """
    hash_inputs = [F.lit(seed)]
    for field in schema:
        value = column(field.name)
        is_nested = isinstance(
            field.dataType, (ArrayType, MapType, StructType, VariantType)
        )
        hash_inputs += [
            value.isNull(),
            F.to_json(value, LOSSLESS_JSON_OPTIONS) if is_nested else value,
        ]
    return F.xxhash64(*hash_inputs)


def row_to_json(names: Iterable[str]) -> Column:
    """Serialize the named columns to JSON so that rows can be compared for any column type, including maps."""
    return F.to_json(F.struct(*map(column, names)), LOSSLESS_JSON_OPTIONS)


def row_hash_chunks(schema: StructType, seed: int = 0) -> list[Column]:
    """Split :func:`row_hash` into 16-bit chunks whose bigint sums don't overflow for up to 10**14 rows."""
    full_hash = row_hash(schema, seed)
    return [
        F.shiftright(full_hash, 16 * i).bitwiseAND(0xFFFF)
        for i in range(NUM_HASH_CHUNKS)
    ]


def deterministic_randint(
    identity: Column, upper_bound: int, *, seed: int, purpose: str
) -> Column:
    """Return a uniformly distributed integer in ``[0, upper_bound)`` that depends only on the arguments.

    Unlike ``rand``, the result is stable across repartitioning and task retries. Values generated for
    different purposes are independent.
    """
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), identity), F.lit(upper_bound))
