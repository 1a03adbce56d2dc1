"""Catalog-wide schema validation and migration planning.

A snapshot is identified by ``table_id``, ``side`` and ``captured_at``. It has one row per column, with
its ``ordinal``, ``column_name`` and ``data_type``. Names and types are compared as exact strings.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import first_matching_name, stack_rows
from tableferry.functions.type_names import INTEGER_BITS, conversion_risk
from tableferry.operators.ordered import OrderedGroups, previous_value
from tableferry.operators.skew import lookup_join
from tableferry.operators.upsert import get_latest_per_key

_COLUMN_KEY = ["table_id", "column_name"]


def check_latest_schemas(snapshots: DataFrame) -> DataFrame:
    """Compare each column in a table's latest source snapshot with its latest target snapshot.

    The ``verdict`` is ``no_target``, ``missing``, ``match`` or ``type_differs``; a null type never matches.
    """
    side = F.col("side")
    captured_at = F.col("captured_at")
    latest_timestamps = snapshots.groupBy("table_id").agg(
        *[
            F.max(F.when(side == name, captured_at)).alias(f"{name}_at")
            for name in ("source", "target")
        ]
    )
    joined = lookup_join(snapshots, latest_timestamps, ["table_id"])
    source, target = (
        joined.filter((side == name) & (captured_at == F.col(f"{name}_at")))
        for name in ("source", "target")
    )
    expected = source.select(
        *_COLUMN_KEY, F.col("data_type").alias("expected_type"), "target_at"
    )
    actual = target.select(
        *_COLUMN_KEY,
        F.col("data_type").alias("actual_type"),
        F.lit(True).alias("present"),
    )
    verdict = first_matching_name(
        {
            "no_target": F.col("target_at").isNull(),
            "missing": F.col("present").isNull(),
            "match": F.col("expected_type") == F.col("actual_type"),
            "type_differs": F.lit(True),
        }
    )
    compared = expected.join(actual, _COLUMN_KEY, "left")
    return compared.select(
        *_COLUMN_KEY, "expected_type", "actual_type", verdict.alias("verdict")
    )


def assess_type_risks(snapshots: DataFrame) -> DataFrame:
    """Return the conversion ``risk`` and affected column and table counts for each mismatched type pair."""
    mismatches = check_latest_schemas(snapshots).filter(
        F.col("verdict") == "type_differs"
    )
    return mismatches.groupBy("expected_type", "actual_type").agg(
        conversion_risk(F.col("expected_type"), F.col("actual_type")).alias("risk"),
        F.count("*").alias("column_count"),
        F.count_distinct("table_id").alias("table_count"),
    )


def detect_schema_changes(snapshots: DataFrame) -> DataFrame:
    """Find columns ``added``, ``dropped`` or ``retyped`` between a table's consecutive source snapshots.

    Each column appears in up to two comparisons: as the new state against the previous snapshot, and
    as the old state against the next. Comparisons are keyed by the newer ``captured_at``.
    """
    source_columns = snapshots.filter(F.col("side") == "source").select(
        *_COLUMN_KEY, "captured_at", "data_type"
    )
    snapshot_key = ["table_id", "captured_at"]
    captured_at = F.col("captured_at")
    previous_at = F.col("previous_at")
    by_table = OrderedGroups(source_columns, ["table_id"], ["captured_at"])
    timeline = by_table.look_back(
        source_columns.select(*snapshot_key).distinct(),
        previous_at=previous_value(captured_at),
    )
    roles = [
        {"captured_at": captured_at, "new_in": captured_at, "old_in": None},
        {"captured_at": previous_at, "new_in": None, "old_in": captured_at},
    ]
    comparisons = (
        timeline.filter(previous_at.isNotNull())
        .select("table_id", stack_rows(roles))
        .groupBy(*snapshot_key)
        .agg(F.max("new_in").alias("new_in"), F.max("old_in").alias("old_in"))
    )
    joined = lookup_join(source_columns, comparisons, snapshot_key)

    def select_state(role: str) -> DataFrame:
        filtered = joined.filter(F.col(f"{role}_in").isNotNull())
        return filtered.select(
            *_COLUMN_KEY,
            F.col(f"{role}_in").alias("captured_at"),
            F.struct("data_type").alias(role),
        )

    old, new = F.col("old"), F.col("new")
    change_kind = first_matching_name(
        {"added": old.isNull(), "dropped": new.isNull(), "retyped": old != new}
    )
    compared = select_state("old").join(
        select_state("new"), [*snapshot_key, "column_name"], "full"
    )
    return compared.filter(change_kind.isNotNull()).select(
        *snapshot_key,
        "column_name",
        change_kind.alias("change_kind"),
        old["data_type"].alias("old_type"),
        new["data_type"].alias("new_type"),
    )


def plan_migrations(tables: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Choose a ``split_column`` to partition each table by, and report its ``readiness``.

    Readiness is ``no_target``, ``shared_target``, ``no_schema`` or ``ready``. Warehouses case-fold
    ASCII letters, so targets that differ only in case would overwrite each other and count as shared.
    """
    candidate = F.when(
        F.col("data_type").isin(*INTEGER_BITS), F.struct("ordinal", "column_name")
    )
    split_columns = (
        snapshots.filter(F.col("side") == "source")
        .groupBy("table_id", "captured_at")
        .agg(F.min(candidate)["column_name"].alias("split_column"))
    )
    targets = tables.select(
        "table_id",
        F.translate("target_table", ascii_uppercase, ascii_lowercase).alias("target"),
    )
    shared_targets = (
        targets.dropna()
        .groupBy("target")
        .agg(F.count("*").alias("claims"))
        .filter(F.col("claims") > 1)
    )
    readiness = first_matching_name(
        {
            "no_target": F.col("target").isNull(),
            "shared_target": F.col("claims").isNotNull(),
            "no_schema": F.col("captured_at").isNull(),
            "ready": F.lit(True),
        }
    )
    return (
        lookup_join(targets, shared_targets, ["target"], "left")
        .join(
            get_latest_per_key(split_columns, ["table_id"], ["captured_at"]),
            "table_id",
            "left",
        )
        .select("table_id", "split_column", readiness.alias("readiness"))
    )
