"""Streaming data quality checks and dashboard metrics.

Each monitor is a streaming aggregation in update mode. A batch contains the new totals for the groups
that changed. Upserting totals is idempotent, whereas adding increments would not be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.columns import column, columns, first_matching_name
from tableferry.functions.times import hour_start
from tableferry.operators.checks import null_counts
from tableferry.operators.kpis import compute_table_kpis
from tableferry.operators.sides import union_sides, count_by_side
from tableferry.operators.upsert import DELETED
from tableferry.scratch import materialize
from tableferry.sources.table import Table
from tableferry.streaming.repeats import deduplicate_stream
from tableferry.streaming.runner import StreamRunner


def monitor_nulls(
    rows: DataFrame,
    result: Table,
    runner: StreamRunner,
    *,
    names: Sequence[str],
    time: str,
    identity: Sequence[str],
) -> StreamingQuery:
    """Maintain row and null counts for the columns in ``names``, grouped by the ``hour_start`` of ``time``.

    Rows are deduplicated on ``identity``, and rows with a null timestamp are excluded.
    """
    deduplicated_df = deduplicate_stream(
        rows.filter(column(time).isNotNull()), identity
    )
    hourly_df = null_counts(
        deduplicated_df.withColumn("hour_start", hour_start(column(time))),
        names,
        by=["hour_start"],
    )
    return _start_upsert_stream(
        hourly_df, ["hour_start", "column_name"], result, runner
    )


def monitor_tables(
    reports: DataFrame, dashboard: Table, runner: StreamRunner
) -> StreamingQuery:
    """Maintain per-table KPIs: run count, rows migrated, nulls found and latest row count difference."""
    return _start_upsert_stream(
        compute_table_kpis(deduplicate_stream(reports, ["report_id"])),
        ["table_id"],
        dashboard,
        runner,
    )


def monitor_arrivals(
    source: DataFrame,
    target: DataFrame,
    unsettled: Table,
    runner: StreamRunner,
    *,
    keys: Sequence[str],
) -> StreamingQuery:
    """Reconcile two streams, tracking ``missing``, ``extra`` and ``repeated`` keys in ``unsettled``.

    A key is deleted once it has arrived exactly once on each side, and reinserted if another row arrives.
    Two counters per key replace a stream-stream join, so data on either side can be arbitrarily late.
    """
    source_rows = F.col("source_rows")
    target_rows = F.col("target_rows")
    conditions = {
        "missing": target_rows == 0,
        "extra": source_rows == 0,
        "repeated": source_rows + target_rows > 2,
    }
    counts_df = (
        union_sides(source, target, keys).groupBy(columns(keys)).agg(*count_by_side())
    )
    classified_df = counts_df.withColumn("verdict", first_matching_name(conditions))
    return _start_upsert_stream(
        classified_df.withColumn(DELETED, F.col("verdict").isNull()),
        keys,
        unsettled,
        runner,
    )


def _start_upsert_stream(
    totals_df: DataFrame, keys: Sequence[str], table: Table, runner: StreamRunner
) -> StreamingQuery:
    table.ensure(totals_df.sparkSession, totals_df.drop(DELETED).schema, keys)
    return runner.start(
        totals_df,
        lambda batch_df, _: table.merge(materialize(batch_df), keys),
        "update",
    )
