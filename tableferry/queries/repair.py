"""Queries that audit the warehouse orders by run and repair a copy of the table in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.audit import RUN_ID, get_row_history, summarize_run_writes
from tableferry.orders import ORDER_KEY
from tableferry.plans import repair
from tableferry.queries.reconciliation import NEEDED_CHANGES_SQL
from tableferry.queries.rehearsal import (
    CURRENT_RUN_ID,
    Sandbox,
    read,
    real_run_settings,
    get_table,
)
from tableferry.queries.shared_sql import (
    CURRENT_TARGET,
    ORDER_MONTH,
    ROW_OCCURRENCES,
    ORDER_MATCH_CONDITION,
)
from tableferry.sources.file_table import FileTable
from tableferry.sources.partitioning import KeyRanges, Months, Values


def target_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's writes to the target, including duplicate and superseded orders."""
    audit_df = summarize_run_writes(
        read(spark, data_dir, "warehouse_orders"), ORDER_KEY
    )
    return audit_df.toDF(
        RUN_ID,
        "row_count",
        "order_count",
        "repeated_orders",
        "new_orders",
        "superseded_orders",
    )


RUN_CONTRIBUTIONS_SQL = """
SELECT _run_id, sum(copies)::BIGINT AS row_count, count(*) AS order_count,
       count(*) FILTER (copies > 1) AS repeated_orders, count(*) FILTER (earlier IS NULL) AS new_orders,
       count(later) AS superseded_orders
FROM (SELECT _run_id, count(*) AS copies, lag(_run_id) OVER runs AS earlier, lead(_run_id) OVER runs AS later
      FROM warehouse_orders GROUP BY order_id, _run_id WINDOW runs AS (PARTITION BY order_id ORDER BY _run_id))
GROUP BY _run_id
"""


def target_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order in the target, with the runs that wrote and superseded it."""
    return get_row_history(read(spark, data_dir, "warehouse_orders"), ORDER_KEY)


ORDER_VERSIONS_SQL = """
SELECT *, lead(_run_id) OVER (PARTITION BY order_id ORDER BY _run_id) AS replaced_by FROM (
    SELECT * FROM warehouse_orders
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, _run_id
        ORDER BY customer_id DESC NULLS LAST, order_date DESC NULLS LAST, amount DESC NULLS LAST,
                 status DESC NULLS LAST))
"""


def target_fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the missing orders and return the target. This is the cheapest repair."""
    sandbox = Sandbox(spark)
    source = get_table(data_dir, "customer_orders")
    target = sandbox.copy(read(spark, data_dir, "warehouse_orders"), "target")
    repair.fill_gaps(
        spark,
        source,
        target,
        sandbox.reports,
        keys=ORDER_KEY,
        **real_run_settings(spark),
    )
    return target.read(spark)


FILLED_TARGET_SQL = f"""
SELECT * FROM warehouse_orders
UNION ALL SELECT *, '{CURRENT_RUN_ID}' FROM customer_orders ANTI JOIN warehouse_orders USING (order_id)
"""


def _copy_target_by_key_range(spark: SparkSession, data_dir: str) -> FileTable:
    warehouse_df = read(spark, data_dir, "warehouse_orders")
    return Sandbox(spark).copy(
        warehouse_df, "target", KeyRanges.fitted_to(warehouse_df, "order_id")
    )


def target_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the target, keeping the latest row per order, and return it."""
    target = _copy_target_by_key_range(spark, data_dir)
    repair.deduplicate(spark, target, ORDER_KEY)
    return target.read(spark)


CURRENT_ROWS_SQL = f"SELECT * FROM {CURRENT_TARGET}"


def target_sync_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synchronize the target with the source and return it. Rows that already match keep their run IDs."""
    target = _copy_target_by_key_range(spark, data_dir)
    repair.synchronize(
        spark, get_table(data_dir, "customer_orders"), target, CURRENT_RUN_ID
    )
    return target.read(spark)


SYNCHRONIZED_TARGET_SQL = f"""
SELECT s.*, coalesce(max(t._run_id), '{CURRENT_RUN_ID}') AS _run_id
FROM customer_orders s LEFT JOIN warehouse_orders t ON {ORDER_MATCH_CONDITION} GROUP BY ALL
"""


def target_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert, update or delete only the changed orders in a target partitioned by key range, and return it."""
    target = _copy_target_by_key_range(spark, data_dir)
    repair.apply_changes(
        spark, get_table(data_dir, "customer_orders"), target, ORDER_KEY, CURRENT_RUN_ID
    )
    return target.read(spark)


CHANGED_TARGET_SQL = f"""
WITH changes AS ({NEEDED_CHANGES_SQL})
SELECT * FROM warehouse_orders ANTI JOIN changes USING (order_id)
UNION ALL SELECT * EXCLUDE (change), '{CURRENT_RUN_ID}' FROM changes WHERE change <> 'delete'
"""


def target_rollback_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest run in a target partitioned by run ID, and return the result per affected order."""
    target = Sandbox(spark).copy(
        read(spark, data_dir, "warehouse_orders"), "target", Values(RUN_ID)
    )
    return repair.roll_back(spark, target, ORDER_KEY)


ROLLBACK_EFFECTS_SQL = """
SELECT order_id, last_run AS removed_run_id, count(*) FILTER (_run_id = last_run) AS rows_removed,
       count(*) FILTER (_run_id < last_run) AS rows_left, max(_run_id) FILTER (_run_id < last_run) AS restored_run_id
FROM (SELECT *, max(_run_id) OVER () AS last_run FROM warehouse_orders)
GROUP BY order_id, last_run HAVING rows_removed > 0
"""


def migrate_backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monthly partitions that differ from the source, and return the action for every month."""
    target = Sandbox(spark).copy(
        read(spark, data_dir, "warehouse_orders"), "target", Months("order_date")
    )
    summary_df = repair.backfill(
        spark, get_table(data_dir, "customer_orders"), target, CURRENT_RUN_ID
    )
    return summary_df.withColumnRenamed("partition", "order_month")


BACKFILLED_MONTHS_SQL = f"""
SELECT {ORDER_MONTH} AS order_month,
       CASE WHEN bool_and(source_rows = target_rows) THEN 'kept' WHEN sum(source_rows) = 0 THEN 'removed'
            ELSE 'replaced' END AS action,
       sum(target_rows)::BIGINT AS rows_before, sum(source_rows)::BIGINT AS rows_after
FROM {ROW_OCCURRENCES} GROUP BY order_month
"""
