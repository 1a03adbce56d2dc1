"""Upsert changes by primary key: insert new keys and replace existing ones, keeping the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import (
    column,
    columns,
    first_matching_name,
    is_orderable,
)
from tableferry.functions.hashing import row_hash
from tableferry.operators.ordered import OrderedGroups, previous_value

EFFECTS = ("inserted", "updated", "unchanged", "rejected")
# Optional boolean column that marks a change as a delete of its key.
DELETED = "_deleted"


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Return whether all key columns are non-null, as a primary key constraint requires."""
    return reduce(and_, [key.isNotNull() for key in columns(keys)])


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_column: str | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties by the other columns (descending, nulls last).

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the
    shuffle. ``count_column`` names an optional output column with the key's input row count. Non-orderable
    columns, such as maps, are preserved but not used to break ties.
    """
    other_fields = [
        field for field in df.schema if field.name not in (*keys, *order_by)
    ]
    values = F.struct(columns([*order_by, *[field.name for field in other_fields]]))
    tiebreakers = [field.name for field in other_fields if is_orderable(field.dataType)]
    sort_key = F.struct(columns([*order_by, *tiebreakers]))
    latest_values = (
        F.max(values)
        if len(tiebreakers) == len(other_fields)
        else F.max_by(values, sort_key)
    )
    latest_rows = df.groupBy(columns(keys)).agg(
        latest_values.alias("_winner"), F.count("*").alias("_rows")
    )
    output_columns = [
        column(name) if name in keys else F.col("_winner")[name].alias(name)
        for name in df.columns
    ]
    return latest_rows.select(
        *output_columns, *([F.col("_rows").alias(count_column)] if count_column else [])
    )


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Filter out deletes and drop the :data:`DELETED` column, if present."""
    return (
        changes.filter(~F.col(DELETED)).drop(DELETED)
        if DELETED in changes.columns
        else changes
    )


def overlay(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``changes``, one full row per key, into the stored rows as inserts, updates or deletes."""
    unaffected_rows = stored.join(changes.select(columns(keys)), list(keys), "anti")
    return unaffected_rows.select(columns(stored.columns)).unionByName(
        drop_deletes(changes)
    )


def find_changed_keys(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys in ``changes``, except where :func:`overlay` would replace a single row with an identical one."""
    hash_halves = [row_hash(stored.schema, seed) for seed in (1, 2)]
    is_delete = F.col(DELETED) if DELETED in changes.columns else F.lit(False)
    # Identical stored and incoming rows cancel out: their signs sum to zero and their 128-bit hashes XOR to zero.
    key = F.struct(columns(keys))
    signed_inputs = ((stored, F.lit(1)), (changes, F.when(is_delete, 0).otherwise(-1)))
    stored_hashes, change_hashes = (
        df.select(key, sign, *hash_halves).toDF("key", "sign", "high", "low")
        for df, sign in signed_inputs
    )
    is_unchanged = (
        (F.sum("sign") == 0) & (F.bit_xor("high") == 0) & (F.bit_xor("low") == 0)
    )
    flagged_keys = (
        stored_hashes.union(change_hashes)
        .groupBy("key")
        .agg(((F.min("sign") < 1) & ~is_unchanged).alias("changes"))
    )
    return flagged_keys.filter("changes").select("key.*")


def overlay_newer(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], *, version: str
) -> DataFrame:
    """Like :func:`overlay`, but only a newer version replaces a stored row; a null stored version counts as oldest."""
    key = F.struct(columns(keys))
    stored_versions = stored.select(
        key.alias("_key"), column(version).alias("_version")
    )
    is_stale = (key == F.col("_key")) & (column(version) <= F.col("_version"))
    return overlay(stored, changes.join(stored_versions, is_stale, "anti"), keys)


def classify_changes(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], sequence: str
) -> DataFrame:
    """Deduplicate the changes and label each with the ``effect`` it would have if they were applied in sequence.

    The effect is one of :data:`EFFECTS`. A stored row is treated as its key's oldest version, with a null
    sequence number, so every change can be compared with the previous version.
    """
    values = F.struct(columns(name for name in stored.columns if name not in keys))
    affected_rows = stored.join(
        changes.select(columns(keys)).distinct(), list(keys), "semi"
    )
    versions = changes.distinct().unionByName(affected_rows, allowMissingColumns=True)
    with_previous = OrderedGroups(changes, keys, [sequence]).look_back(
        versions, _before=previous_value(values)
    )
    effect = first_matching_name(
        {
            "rejected": ~has_non_null_key(keys),
            "inserted": F.col("_before").isNull(),
            "unchanged": F.col("_before") == values,
            "updated": F.lit(True),
        }
    )
    return with_previous.filter(column(sequence).isNotNull()).select(
        *columns(changes.columns), effect.alias("effect")
    )


def count_effects(classified_changes: DataFrame, group_column: str) -> DataFrame:
    """Count the rows from :func:`classify_changes` with each effect, grouped by ``group_column``."""
    return classified_changes.groupBy(group_column).agg(
        *[F.count_if(F.col("effect") == effect).alias(effect) for effect in EFFECTS]
    )
