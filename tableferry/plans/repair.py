"""Repair a target table in place. A failed write never destroys the table."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.columns import columns
from tableferry.operators.audit import (
    RUN_ID,
    get_latest_rows,
    data_columns,
    reassign_run_ids,
    preview_rollback,
    with_run_id,
)
from tableferry.operators.checksums import compare_checksums
from tableferry.operators.reconcile import build_change_log
from tableferry.operators.sketches import estimate_split_bounds
from tableferry.operators.upsert import DELETED
from tableferry.plans.migration import migrate
from tableferry.reports import ReportStore, SavedReport
from tableferry.run_log import log
from tableferry.scratch import materialize, scratch_scope
from tableferry.session import create_small_df
from tableferry.sources.file_table import PartitionedTable
from tableferry.sources.partitioning import KeyRanges
from tableferry.sources.table import FrameSource, Source, Table


def deduplicate(spark: SparkSession, target: Table, keys: Sequence[str]) -> None:
    """Keep the latest row per key, dropping duplicates and old versions left by appends.

    If the target is partitioned by its key, only partitions that contain duplicate keys are rewritten.
    """
    if not _is_partitioned_by(target, keys):
        target.rewrite(get_latest_rows(target.read(spark), keys))
        return
    target.recover(spark)
    key_counts_df = (
        target.read(spark).groupBy(columns(keys)).agg(F.count("*").alias("_rows"))
    )
    labels = target.labels_for(key_counts_df.filter("_rows > 1"))
    target.replace_partitions(
        get_latest_rows(target.read_partitions(spark, labels), keys), labels
    )


def synchronize(
    spark: SparkSession, source: Source, target: Table, run_id: str
) -> None:
    """Make the target match the source, including duplicates. Rows that already match keep their run id.

    If the target is partitioned by source columns, only partitions with mismatched checksums are rewritten.
    """
    source_df = source.read(spark)
    if not _is_partitioned_by(target, data_columns(source_df.columns)):
        target.rewrite(reassign_run_ids(source_df, target.read(spark), run_id))
        return
    target.recover(spark)
    label_col = target.partitioning.label
    mismatched_df = compare_checksums(
        source_df, target.read(spark), label_col.alias("partition")
    ).filter(~F.col("agrees"))
    stale_labels = [row.partition for row in mismatched_df.collect()]
    repaired_df = reassign_run_ids(
        source_df.filter(label_col.isin(stale_labels)),
        target.read_partitions(spark, stale_labels),
        run_id,
    )
    target.replace_partitions(repaired_df, stale_labels)


@scratch_scope()
def apply_changes(
    spark: SparkSession, source: Source, target: Table, keys: Sequence[str], run_id: str
) -> None:
    """Merge inserts, updates and deletes for the keys whose latest target row differs from the source.

    Unlike :func:`synchronize`, this sends only changed rows to a database, and rewrites only the affected
    partitions of a partitioned table. Old versions and duplicates of other keys are left in place.
    """
    change_log_df = build_change_log(source.read(spark), target.read(spark), keys)
    changes_df = change_log_df.withColumn(DELETED, F.col("change") == "delete").drop(
        "change"
    )
    target.merge(materialize(with_run_id(changes_df, run_id)), keys)


@scratch_scope()
def fill_gaps(
    spark: SparkSession,
    source: Source,
    target: Table,
    reports: ReportStore,
    *,
    keys: Sequence[str],
    **settings,
) -> SavedReport:
    """Append source rows whose key is missing from the target, without rewriting existing data.

    This runs as a separate migration that can be rolled back. ``settings`` are passed to ``migrate``.
    """
    target_keys_df = target.read(spark).select(columns(keys)).distinct()
    missing_df = materialize(
        source.read(spark).join(target_keys_df, list(keys), "anti")
    )
    return migrate(
        spark,
        FrameSource(source.name, missing_df, [source]),
        target,
        reports,
        mode="append",
        **settings,
    )


def roll_back(
    spark: SparkSession, target: Table, keys: Sequence[str], run_id: str | None = None
) -> DataFrame:
    """Delete the rows of an append run (the latest by default) and return the resulting state per key.

    If the target is partitioned by run id, only one partition is affected.
    """
    target_df = target.read(spark)
    if run_id is None:
        run_id = target_df.agg(F.max(RUN_ID)).first()[0]
    impact_df = materialize(preview_rollback(target_df, keys, run_id))
    if run_id is not None:
        target.delete_rows(spark, F.col(RUN_ID) == run_id)
        log.info("Run rolled back: %s in %s", run_id, target.name)
    return impact_df


def backfill(
    spark: SparkSession, source: Source, target: PartitionedTable, run_id: str
) -> DataFrame:
    """Reload only the target partitions that differ from the source.

    Partitions are compared by checksum, so only one small row per partition is shuffled or collected.
    Returns each ``partition`` with the ``action`` taken (``kept``, ``replaced`` or ``removed``) and its
    ``rows_before`` and ``rows_after``. Raises ``RuntimeError`` if row counts still differ afterwards.
    """
    source_df = source.read(spark)
    label_col = target.partitioning.label
    comparisons = compare_checksums(
        source_df, target.read(spark), label_col.alias("partition")
    ).collect()
    stale_labels = [row.partition for row in comparisons if not row.agrees]
    log.info("Partitions to copy again: %d of %d", len(stale_labels), len(comparisons))
    target.replace_partitions(
        with_run_id(source_df.filter(label_col.isin(stale_labels)), run_id),
        stale_labels,
    )

    counts_after = dict(target.read(spark).groupBy(label_col).count().collect())
    if counts_after != {
        row.partition: row.source_rows for row in comparisons if row.source_rows
    }:
        raise RuntimeError(
            f"{target.name} still differs from {source.name}; did the source change meanwhile?"
        )
    results = [
        (
            partition,
            "kept" if is_match else "replaced" if source_count else "removed",
            count_before,
            counts_after.get(partition, 0),
        )
        for partition, source_count, count_before, is_match, *_ in comparisons
    ]
    return create_small_df(
        spark,
        results,
        "partition string, action string, rows_before bigint, rows_after bigint",
    )


def split_large_ranges(
    spark: SparkSession, table: PartitionedTable, most_rows: int
) -> PartitionedTable:
    """Split key ranges above ``most_rows`` rows into ranges of about half that, and return the repartitioned table.

    New ids accumulate in the last range, so every upsert of them rewrites it. Files in unsplit ranges are unchanged.
    """
    ranges = table.partitioning
    if not isinstance(ranges, KeyRanges):
        raise TypeError(f"{table.name} is not stored by key ranges")
    table.recover(spark)
    oversized_ranges = (
        table.read(spark)
        .groupBy(ranges.label)
        .count()
        .filter(F.col("count") > most_rows)
        .collect()
    )
    new_ranges = ranges
    for label, row_count in oversized_ranges:
        bounds_df = estimate_split_bounds(
            table.read_partitions(spark, [label]),
            ranges.source_column,
            ceil(2 * row_count / most_rows),
        )
        new_ranges = new_ranges.with_splits(
            row.upper_bound for row in bounds_df.collect()
        )
    log.info(
        "Key ranges added: %d in %s",
        len(new_ranges.splits) - len(ranges.splits),
        table.name,
    )
    return table if new_ranges == ranges else table.refined(spark, new_ranges)


def _is_partitioned_by(table: Table, names: Sequence[str]) -> bool:
    return isinstance(table, PartitionedTable) and table.partitioning.columns <= set(
        names
    )
