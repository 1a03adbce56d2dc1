"""Skew-aware repartitioning and joins, for data in which one key may account for a large fraction of the rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tableferry.functions.columns import column, columns, integer_columns, sum_or_zero
from tableferry.functions.hashing import row_hash
from tableferry.operators.sketches import estimate_frequent_values
from tableferry.scratch import materialize_with_metric
from tableferry.session import get_shuffle_partitions

BROADCAST_BYTES = 32 * 2**20
# The smallest fraction that Spark's largest sketch can detect: a quarter of a partition at 25,000 partitions.
MIN_HOT_KEY_FRACTION = 0.00001
# Use multiple salt buckets for each partition a hot key would fill, because hashing never distributes evenly.
SALT_BUCKETS_PER_PARTITION = 16


def spread(
    rows: DataFrame, partitions: int | None, key: str | None = None
) -> DataFrame:
    """Repartition the rows across ``partitions`` writers. None or 1 leaves the partitioning unchanged.

    With a ``key``, rows with the same value are co-located, except for hot keys, which are salted to
    avoid stragglers; detecting them takes an extra pass over that column. Otherwise rows are hash
    partitioned by the first integer column and their input partition ID, which needs no extra pass
    and never groups more rows of one value than a single input partition held. Without an integer
    column, round-robin partitioning is used.
    """
    if not partitions or partitions <= 1:
        return rows
    if key is not None:
        return rows.repartition(
            partitions,
            column(key),
            _salt(rows, _salt_bucket_count(rows, [column(key)], partitions)),
        )
    if integer_column_names := integer_columns(rows.schema):
        return rows.repartition(
            partitions, column(integer_column_names[0]), F.spark_partition_id()
        )
    return rows.repartition(partitions)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed join keys to a lookup table with unique keys.

    The table is materialized and its size estimated. Up to :data:`BROADCAST_BYTES` it is broadcast. Larger
    tables use a shuffle join in which hot keys are salted and only their lookup rows are replicated.
    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    return lookup_join_with_size(rows, *measured(table), keys, how)


def measured(table: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a table and return it with its estimated size in bytes, for reuse across lookup joins."""
    return materialize_with_metric(table, sum_or_zero(estimate_row_bytes(table.schema)))


def lookup_join_with_size(
    rows: DataFrame, table: DataFrame, size: int, keys: Sequence[str], how: str
) -> DataFrame:
    """Like :func:`lookup_join`, for a materialized table of known ``size`` (the sum of :func:`estimate_row_bytes`)."""
    if size <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), list(keys), how)
    bucket_count = _salt_bucket_count(
        rows,
        _cast_keys_to_common_types(rows, table, keys),
        get_shuffle_partitions(rows.sparkSession),
    )
    replicated_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), bucket_count - 1))
    )
    return (
        rows.withColumn("_salt", _salt(rows, bucket_count))
        .join(replicated_table, [*keys, "_salt"], how)
        .drop("_salt")
    )


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in memory: eight bytes per column, plus the size of variable-length values."""
    size = F.lit(8 * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size += F.zeroifnull(F.octet_length(column(field.name).cast("string")))
    return size


def _cast_keys_to_common_types(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast the join keys to their common types. Equal values of different types, such as int and bigint, hash differently."""
    common_schema = rows.select(columns(keys)).union(table.select(columns(keys))).schema
    return [
        key.cast(field.dataType) for key, field in zip(columns(keys), common_schema)
    ]


def _salt_bucket_count(
    rows: DataFrame, keys: Sequence[Column], partitions: int
) -> Column:
    """Return each key's salt bucket count: one, unless the key would fill about a quarter of a partition or more.

    The count is a power of two that scales with the key's frequency, so the total number of salt
    buckets per partition is bounded regardless of how many hot keys there are.
    """
    key_hash = F.xxhash64(*keys)
    hashes_by_bucket_count = defaultdict(list)
    for hot_key in estimate_frequent_values(
        rows, key_hash, max(MIN_HOT_KEY_FRACTION, 0.25 / partitions), accuracy=2
    ).collect():
        hashes_by_bucket_count[
            2 ** ceil(log2(SALT_BUCKETS_PER_PARTITION * partitions * hot_key.est_share))
        ].append(hot_key.key_value)
    return F.coalesce(
        *[
            F.when(key_hash.isin(hashes), bucket_count)
            for bucket_count, hashes in hashes_by_bucket_count.items()
        ],
        F.lit(1),
    )


def _salt(rows: DataFrame, bucket_count: Column) -> Column:
    """Compute a deterministic salt, so a retried task assigns each row to the same bucket.

    Including the input partition ID spreads exact duplicates across buckets.
    """
    bucket = F.pmod(
        F.xxhash64(row_hash(rows.schema), F.spark_partition_id()), bucket_count
    )
    return F.when(bucket_count > 1, bucket).otherwise(0).cast("int")
