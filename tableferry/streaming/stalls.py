"""Detect stalled runs from gaps in worker logs.

A late line can fall between any two entries, so entries must be kept in state. State is keyed by page
(a range of consecutive line numbers), which bounds state row size and spreads a busy worker across tasks.
A batch recomputes only the pages it updates. Each page is stored as one compact summary row, and gaps
that span pages are found by comparing adjacent summaries. In the output, only the stalls of the updated
pages and their immediate predecessors are changed.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.columns import floor_to
from tableferry.operators.logs import LINE_KEY, parse_log_entries
from tableferry.operators.ordered import OrderedGroups, previous_value
from tableferry.operators.upsert import DELETED
from tableferry.run_log import FINISHED
from tableferry.scratch import materialize, materialize_with_metric
from tableferry.session import estimate_size_bytes, session_settings
from tableferry.sources.file_table import PartitionedTable
from tableferry.sources.partitioning import Tiles
from tableferry.sources.table import Table
from tableferry.streaming.runner import StreamRunner

LINES_PER_PAGE = 256
STALL_THRESHOLD = timedelta(seconds=120)

# Partition layouts for the stall and page file tables, so a batch rewrites only the affected partitions.
# The partition count scales with table size, regardless of how sparse the worker IDs are.
STALL_TILES = Tiles("worker_id", 128, "line_no", 1024 * LINES_PER_PAGE, across=8)
PAGE_TILES = replace(STALL_TILES, second_column="page")

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_PAGE_KEY = ["worker_id", "page"]
_STALL_SCHEMA = "worker_id bigint, line_no bigint, message string, silent_from timestamp_ntz, silent_until timestamp_ntz"


def monitor_stalls(
    lines: DataFrame,
    stalls: Table,
    pages: Table,
    runner: StreamRunner,
    threshold: timedelta = STALL_THRESHOLD,
) -> StreamingQuery:
    """Maintain a table of the log entries after which an active run logged nothing for longer than ``threshold``.

    ``silent_until`` is null until the next entry arrives, and a stall is deleted if a late line fills
    its gap. ``pages`` is the job's internal summary table. Tables partitioned with ``Tiles`` keep their
    recorded layout, with ``across`` increasing as they grow.
    """
    summaries_df = _summarize_pages(lines, threshold)
    pages.ensure(lines.sparkSession, summaries_df.schema, _PAGE_KEY)
    stalls.ensure(lines.sparkSession, _STALL_SCHEMA, LINE_KEY)
    aqe_settings = {_AQE_ENABLED_KEY: lines.sparkSession.conf.get(_AQE_ENABLED_KEY)}

    def update_stalls(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        updated_df, (min_id, max_id) = materialize_with_metric(
            batch_df, F.array(F.min("worker_id"), F.max("worker_id"))
        )
        if min_id is None:
            return
        # Stateful streaming disables AQE. Without it, every task writes a file to every table partition.
        with session_settings(spark, aqe_settings):
            _repartition_if_needed(spark, pages).merge(updated_df, _PAGE_KEY)
            worker_filter = F.col("worker_id").between(min_id, max_id)
            affected_df = _find_affected_pages(
                pages.read_where(spark, worker_filter), updated_df
            )
            changes = materialize(
                _compute_stall_changes(
                    affected_df, stalls.read_where(spark, worker_filter), threshold
                )
            )
            _repartition_if_needed(spark, stalls).merge(changes, LINE_KEY)

    return runner.start(summaries_df, update_stalls, "update")


def _repartition_if_needed(spark: SparkSession, table: Table) -> Table:
    """Return the table, first splitting its partitions if it has outgrown its ``Tiles`` layout."""
    stored_table = table.as_stored(spark)
    if not all(
        isinstance(t, PartitionedTable) and isinstance(t.partitioning, Tiles)
        for t in (table, stored_table)
    ):
        return table
    partitioning = stored_table.partitioning.grown_to(
        estimate_size_bytes(stored_table.read(spark))
    )
    return (
        stored_table
        if partitioning == stored_table.partitioning
        else stored_table.refined(spark, partitioning)
    )


def _summarize_pages(lines: DataFrame, threshold: timedelta) -> DataFrame:
    """Compute each page's start time and candidate stalls, without considering later pages."""
    in_progress = (F.col("level") != "ERROR") & (F.col("message") != FINISHED)
    message = F.when(in_progress, F.col("message")).alias("message")
    entry_struct = F.struct("line_no", message, F.col("logged_at").alias("silent_from"))
    by_page = parse_log_entries(lines).groupBy(
        "worker_id", floor_to(F.col("line_no"), LINES_PER_PAGE).alias("page")
    )

    def with_gap_end(entry: Column, index: Column) -> Column:
        return entry.withField(
            "silent_until", F.get("entries", index + 1)["silent_from"]
        )

    def is_stall(entry: Column) -> Column:
        return entry["message"].isNotNull() & _exceeds_stall_threshold(
            entry["silent_from"], entry["silent_until"], threshold
        )

    return by_page.agg(
        F.sort_array(F.collect_set(entry_struct)).alias("entries")
    ).select(
        *_PAGE_KEY,
        F.get("entries", 0)["silent_from"].alias("starts_at"),
        F.filter(F.transform("entries", with_gap_end), is_stall).alias("stalls"),
    )


def _find_affected_pages(summaries_df: DataFrame, updated_df: DataFrame) -> DataFrame:
    """Return the updated pages and their immediate predecessors, with ``next_page`` to close each page's last gap."""
    flagged_df = summaries_df.join(
        updated_df.select(*_PAGE_KEY, F.lit(True).alias("touched")), _PAGE_KEY, "left"
    )
    by_worker = OrderedGroups(summaries_df, ["worker_id"], ["page"])
    with_next_df = by_worker.look_ahead(
        flagged_df, next_page=previous_value(F.struct("starts_at", "touched"))
    )
    return with_next_df.filter(F.col("touched") | F.col("next_page.touched"))


def _compute_stall_changes(
    affected_df: DataFrame, stalls_df: DataFrame, threshold: timedelta
) -> DataFrame:
    """For the affected pages, return upserts for new stalls or changed end times, and deletes for obsolete stalls."""
    current_df = (
        affected_df.select("worker_id", F.inline("stalls"), "next_page.starts_at")
        .withColumn("silent_until", F.coalesce("silent_until", "starts_at"))
        .filter(
            _exceeds_stall_threshold(
                F.col("silent_from"), F.col("silent_until"), threshold
            )
        )
        .drop("starts_at")
    )
    previous_df = stalls_df.withColumn(
        "page", floor_to(F.col("line_no"), LINES_PER_PAGE)
    ).join(affected_df, _PAGE_KEY, "semi")
    joined_df = current_df.join(
        previous_df.select(*LINE_KEY, F.struct("silent_until").alias("before")),
        list(LINE_KEY),
        "full",
    )
    is_deleted = F.isnull("silent_from")
    is_unchanged = F.col("before").eqNullSafe(F.struct("silent_until"))
    return joined_df.filter(is_deleted | ~is_unchanged).select(
        *current_df.columns, is_deleted.alias(DELETED)
    )


def _exceeds_stall_threshold(
    gap_start: Column, gap_end: Column, threshold: timedelta
) -> Column:
    return gap_end.isNull() | (gap_end - gap_start > F.lit(threshold))
