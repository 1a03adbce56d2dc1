"""Queries that replay stored tables through the streaming jobs in batches, restarting each job between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.orders import ORDER_COLUMNS, ORDER_KEY
from tableferry.queries.loading import VALIDATED_RECORDS
from tableferry.queries.rehearsal import (
    CURRENT_RUN_ID,
    Sandbox,
    extract_delivery_id,
    read,
    read_orders,
)
from tableferry.queries.shared_sql import (
    ALL_RUNS,
    BOTH_SIDES,
    SIDE_ROW_COUNTS,
    build_upserted_orders_sql,
)
from tableferry.queries.worker_files import LOG_ENTRIES
from tableferry.sources.partitioning import KeyRanges
from tableferry.streaming.ingest import (
    LAST_SEQUENCE,
    copy_stream,
    intake_csv,
    upsert_stream,
)
from tableferry.streaming.monitors import (
    monitor_arrivals,
    monitor_nulls,
    monitor_tables,
)
from tableferry.streaming.stalls import PAGE_TILES, STALL_TILES, monitor_stalls


def stream_migrate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each order update to the target exactly once, tagged with the run ID, and return the target."""
    sandbox = Sandbox(spark)
    updates = sandbox.stream(read(spark, data_dir, "order_updates"), "updates")
    target = sandbox.batch_table("target")
    batch_log = sandbox.batch_table("batch_log")
    sandbox.replay(
        partial(
            copy_stream,
            updates,
            target,
            batch_log,
            identity=["update_seq"],
            run_id=CURRENT_RUN_ID,
        )
    )
    return target.read(spark).drop("batch_id")


UPDATES_WITH_RUN_ID_SQL = (
    f"SELECT DISTINCT *, '{CURRENT_RUN_ID}' AS _run_id FROM order_updates"
)


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late, out-of-order and duplicate updates, and return each order with its last applied sequence number."""
    sandbox = Sandbox(spark)
    orders_df = read(spark, data_dir, "customer_orders")
    unversioned_df = orders_df.withColumn(LAST_SEQUENCE, F.lit(None).cast("bigint"))
    target = sandbox.copy(
        unversioned_df, "orders", KeyRanges.fitted_to(orders_df, "order_id")
    )
    rejects = sandbox.batch_table("rejects")
    updates = sandbox.stream(read(spark, data_dir, "order_updates"), "updates")
    sandbox.replay(
        partial(
            upsert_stream,
            updates,
            target,
            rejects,
            keys=ORDER_KEY,
            sequence="update_seq",
        )
    )
    return target.read(spark)


VERSIONED_ORDERS_SQL = f"SELECT * FROM {build_upserted_orders_sql()}"


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and stage each CSV file as it arrives, and return the ingestion ledger."""
    sandbox = Sandbox(spark)
    landing_dir = sandbox.deliver_in_waves(read(spark, data_dir, "order_csv_lines"))
    tables = {
        name: sandbox.batch_table(name) for name in ("staging", "quarantine", "ledger")
    }
    sandbox.replay(
        partial(intake_csv, spark, landing_dir, file_id=extract_delivery_id, **tables)
    )
    return tables["ledger"].read(spark).drop("batch_id")


INGESTION_LEDGER_SQL = f"""
SELECT file_id, count(line_no) - count(reason) AS good_records, count(reason) AS bad_records,
       coalesce(sum(amount) FILTER (reason IS NULL), 0)::DECIMAL(20, 2) AS amount_sum
FROM (SELECT DISTINCT file_id FROM order_csv_lines) LEFT JOIN {VALIDATED_RECORDS} USING (file_id) GROUP BY file_id
"""


def stream_null_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly null counts for each order column incrementally from the update stream."""
    sandbox = Sandbox(spark)
    updates = sandbox.stream(read(spark, data_dir, "order_updates"), "updates")
    hourly_nulls = sandbox.table("hourly_nulls")
    job = partial(
        monitor_nulls,
        updates,
        hourly_nulls,
        names=ORDER_COLUMNS,
        time="sent_at",
        identity=["update_seq"],
    )
    sandbox.replay(job)
    return hourly_nulls.read(spark).select(
        "hour_start", "column_name", "row_count", "null_count"
    )


HOURLY_NULLS_SQL = " UNION ALL ".join(f"""
    SELECT date_trunc('hour', sent_at) AS hour_start, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count
    FROM (SELECT DISTINCT * FROM order_updates WHERE sent_at IS NOT NULL) GROUP BY hour_start
    """ for name in ORDER_COLUMNS)


def stream_kpi_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs for each table incrementally from a stream of run reports."""
    sandbox = Sandbox(spark)
    reports = sandbox.stream(read(spark, data_dir, "run_history"), "reports")
    dashboard = sandbox.table("dashboard")
    sandbox.replay(partial(monitor_tables, reports, dashboard))
    return dashboard.read(spark)


TABLE_KPIS_SQL = f"""
SELECT table_id, count(*) AS runs, coalesce(sum(rows_written) FILTER (NOT dry_run), 0)::BIGINT AS rows_migrated,
       coalesce(sum(list_sum([entry.null_count FOR entry IN column_checks])), 0)::BIGINT AS nulls_found,
       last(source_count - target_count ORDER BY run_ts, report_id) FILTER (NOT dry_run) AS latest_diff
FROM {ALL_RUNS} GROUP BY table_id
"""


def stream_reconcile_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that remain unreconciled after the source and target streams are consumed."""
    sandbox = Sandbox(spark)
    source_df, target_df = read_orders(spark, data_dir)
    source_stream = sandbox.stream(source_df.select(*ORDER_KEY), "source")
    target_stream = sandbox.stream(target_df.select(*ORDER_KEY), "target")
    unreconciled = sandbox.table(
        "unsettled", KeyRanges.fitted_to(source_df, "order_id")
    )
    sandbox.replay(
        partial(
            monitor_arrivals, source_stream, target_stream, unreconciled, keys=ORDER_KEY
        )
    )
    return unreconciled.read(spark)


UNRECONCILED_ORDERS_SQL = f"""
SELECT *, CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra' ELSE 'repeated' END AS verdict
FROM (SELECT order_id, {SIDE_ROW_COUNTS} FROM {BOTH_SIDES} GROUP BY order_id) WHERE source_rows <> 1 OR target_rows <> 1
"""


def stream_stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stalls, where a run logs nothing for over two minutes, incrementally from a stream of log lines."""
    sandbox = Sandbox(spark)
    log_lines = sandbox.stream(read(spark, data_dir, "app_log_lines"), "lines")
    stalls = sandbox.table("stalls", STALL_TILES)
    pages = sandbox.table("pages", PAGE_TILES)
    sandbox.replay(partial(monitor_stalls, log_lines, stalls, pages))
    return stalls.read(spark)


STALLS_SQL = f"""
SELECT worker_id, line_no, message, logged_at AS silent_from, silent_until
FROM (SELECT *, lead(logged_at) OVER (PARTITION BY worker_id ORDER BY line_no) AS silent_until FROM {LOG_ENTRIES})
WHERE level <> 'ERROR' AND message <> 'Run finished'
  AND (silent_until IS NULL OR silent_until > logged_at + INTERVAL 120 SECOND)
"""
