"""Operators for the audit column, which records the run that wrote each target row."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import columns, stack_rows
from tableferry.operators.ordered import OrderedGroups, previous_value
from tableferry.operators.upsert import get_latest_per_key

RUN_ID = "_run_id"
COPIES_PER_LOT = 10_000


def make_run_id(start: datetime) -> str:
    """Build a run ID from a UTC start time. IDs sort chronologically."""
    return f"{start:%Y%m%d%H%M%S}"


def data_columns(names: Iterable[str]) -> list[str]:
    """Return the column names, excluding the audit column."""
    return [name for name in names if name.lower() != RUN_ID]


def with_run_id(rows: DataFrame, run_id: str) -> DataFrame:
    """Set the audit column to ``run_id``, overwriting any value from an earlier migration."""
    return rows.withColumns({RUN_ID: F.lit(run_id)})


def get_latest_rows(
    target: DataFrame, keys: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Deduplicate the target by key, keeping the row from the latest run."""
    return get_latest_per_key(target, keys, [RUN_ID], count_col)


def get_row_history(target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the version history of an append-only target, with one row per key and run.

    ``replaced_by`` is the run that superseded the row, or null for the current version. To read the
    target as of a run, select the rows written up to that run and not yet replaced.
    """
    versions = get_latest_per_key(target, [*keys, RUN_ID], [])
    return OrderedGroups(target, keys, [RUN_ID]).look_ahead(
        versions, replaced_by=previous_value(F.col(RUN_ID))
    )


def reassign_run_ids(source: DataFrame, target: DataFrame, run_id: str) -> DataFrame:
    """Tag each source row with the latest run that wrote an identical row, preserving duplicates.

    Unmatched rows get ``run_id``. Duplicates are collapsed to counts before the shuffle, then
    expanded again in batches that are distributed across tasks.
    """
    data_cols = columns(data_columns(source.columns))
    combined = source.select(
        *data_cols, F.lit(None).alias(RUN_ID), F.lit(1).alias("_copies")
    ).unionByName(target.select(*data_cols, RUN_ID, F.lit(0).alias("_copies")))
    latest_run_id = F.coalesce(F.max(RUN_ID), F.lit(run_id)).alias(RUN_ID)
    counts = combined.groupBy(data_cols).agg(
        latest_run_id, F.sum("_copies").alias("_copies")
    )
    num_copies = F.col("_copies")
    batch_starts = F.sequence(F.lit(1), num_copies, F.lit(COPIES_PER_LOT))
    batches = counts.filter(num_copies > 1).withColumn(
        "_first", F.explode(batch_starts)
    )
    batch_end = F.least(num_copies, F.col("_first") + (COPIES_PER_LOT - 1))
    duplicates = batches.repartition(*data_cols, "_first").withColumn(
        "_first", F.explode(F.sequence("_first", batch_end))
    )
    return (
        counts.filter(num_copies == 1)
        .unionByName(duplicates.drop("_first"))
        .drop("_copies")
    )


def summarize_run_writes(target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize the rows and keys that each run wrote to the target.

    Returns ``row_count``, ``key_count``, ``repeated_keys`` (written more than once by the run),
    ``new_keys`` (first written by the run) and ``superseded_keys`` (rewritten by a later run).
    """
    key_counts = target.groupBy(*columns(keys), RUN_ID).agg(
        F.count("*").alias("copies")
    )
    write_stats = key_counts.groupBy(RUN_ID).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("key_count"),
        F.count_if(F.col("copies") > 1).alias("repeated_keys"),
    )
    run_bounds = target.groupBy(columns(keys)).agg(
        F.min(RUN_ID).alias("first"), F.max(RUN_ID).alias("last")
    )
    unpivoted = run_bounds.select(
        stack_rows(
            {RUN_ID: F.col(bound), "is_first": bound == "first"}
            for bound in ("first", "last")
        )
    )
    key_stats = unpivoted.groupBy(RUN_ID).agg(
        F.count_if("is_first").alias("new_keys"),
        F.count_if(~F.col("is_first")).alias("current_keys"),
    )
    return write_stats.join(key_stats, RUN_ID, "left").select(
        *write_stats.columns,
        F.zeroifnull("new_keys").alias("new_keys"),
        (F.col("key_count") - F.zeroifnull("current_keys")).alias("superseded_keys"),
    )


def preview_rollback(
    target: DataFrame, keys: Sequence[str], run_id: str | None
) -> DataFrame:
    """For each key the run wrote, report how many rows a rollback would remove and which run it would restore."""
    is_removed = F.col(RUN_ID).eqNullSafe(run_id)
    impact = target.groupBy(columns(keys)).agg(
        F.lit(run_id).cast("string").alias("removed_run_id"),
        F.count_if(is_removed).alias("rows_removed"),
        F.count_if(~is_removed).alias("rows_left"),
        F.max(F.when(~is_removed, F.col(RUN_ID))).alias("restored_run_id"),
    )
    return impact.filter(F.col("rows_removed") > 0)
