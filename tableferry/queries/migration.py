"""Queries that migrate tables between file stores, covering each migration mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.columns import sum_or_zero
from tableferry.operators import kpis
from tableferry.operators.audit import RUN_ID
from tableferry.operators.reconcile import MONEY_TYPE
from tableferry.orders import ORDER_KEY
from tableferry.plans.chunks import migrate_by_ranges
from tableferry.plans.loading import upsert
from tableferry.plans.migration import migrate, migrate_all, migrate_new_rows
from tableferry.plans.reshaping import migrate_converted, migrate_evolving
from tableferry.queries.rehearsal import (
    PREVIOUS_RUN_ID,
    CURRENT_RUN_ID,
    Sandbox,
    read,
    real_run_settings,
    get_table,
)
from tableferry.queries.shared_sql import (
    NOTE_COLUMNS,
    ORDER_SELECT_LIST,
    build_null_counts_sql,
    build_upserted_orders_sql,
)
from tableferry.reports import ReportStore, read_report
from tableferry.session import create_small_df
from tableferry.sources.file_table import FileTable
from tableferry.sources.partitioning import KeyRanges
from tableferry.sources.table import TableExistsError, WriteResult


def migrate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the warehouse orders with the source orders and return the saved report, one row per column."""
    sandbox = Sandbox(spark)
    target = sandbox.copy(read(spark, data_dir, "warehouse_orders"), "target")
    report = migrate(
        spark,
        get_table(data_dir, "customer_orders"),
        target,
        sandbox.reports,
        **real_run_settings(spark),
    )
    return read_report(spark, report.json_path).select("run_id", *_REPORT_COLUMNS)


_REPORT_COLUMNS = (
    "column_name",
    "null_count",
    "type_matches",
    "source_count",
    "rows_written",
    "target_count",
    "diff",
    "passed",
)

MIGRATION_REPORT_SQL = f"""
SELECT '{CURRENT_RUN_ID}' AS run_id, column_name, null_count, true AS type_matches, row_count AS source_count,
       row_count AS rows_written, row_count AS target_count, 0::BIGINT AS diff, true AS passed
FROM {build_null_counts_sql("customer_orders")}
"""


def migrate_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the migration in its default dry-run mode. ``rows_left`` shows that the target is unchanged."""
    sandbox = Sandbox(spark)
    target = sandbox.copy(read(spark, data_dir, "warehouse_orders"), "target")
    report = migrate(
        spark,
        get_table(data_dir, "customer_orders"),
        target,
        sandbox.reports,
        run_id=CURRENT_RUN_ID,
    )
    rows_left = F.lit(target.read(spark).count()).cast("bigint").alias("rows_left")
    return read_report(spark, report.json_path).select(
        "run_id", "dry_run", *_REPORT_COLUMNS, rows_left
    )


DRY_RUN_REPORT_SQL = f"""
SELECT '{CURRENT_RUN_ID}' AS run_id, true AS dry_run, column_name, null_count, true AS type_matches,
       row_count AS source_count, 0::BIGINT AS rows_written, 0::BIGINT AS target_count, row_count AS diff,
       true AS passed, (SELECT count(*) FROM warehouse_orders) AS rows_left
FROM {build_null_counts_sql("customer_orders")}
"""


def migrate_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the source to a target that retains earlier runs, and return the target's totals per run."""
    sandbox = Sandbox(spark)
    target = sandbox.copy(read(spark, data_dir, "warehouse_orders"), "target")
    migrate(
        spark,
        get_table(data_dir, "customer_orders"),
        target,
        sandbox.reports,
        mode="append",
        **real_run_settings(spark),
    )
    grouped_by_run = target.read(spark).groupBy(RUN_ID)
    return grouped_by_run.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("order_count"),
        sum_or_zero("amount").cast(MONEY_TYPE).alias("amount_sum"),
    )


TOTALS_AFTER_APPEND_SQL = f"""
SELECT _run_id, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount_sum
FROM (SELECT * FROM warehouse_orders UNION ALL SELECT *, '{CURRENT_RUN_ID}' FROM customer_orders)
GROUP BY _run_id
"""


def migrate_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the orders with ids above the target's high-water mark, and read them back from the target."""
    sandbox = Sandbox(spark)
    source = get_table(data_dir, "customer_orders")
    target = sandbox.copy(read(spark, data_dir, "warehouse_orders"), "target")
    _, is_new = migrate_new_rows(
        spark,
        source,
        target,
        sandbox.reports,
        rising="order_id",
        **real_run_settings(spark),
    )
    return target.read(spark).filter(is_new)


NEWER_ORDERS_SQL = f"""
SELECT *, '{CURRENT_RUN_ID}' AS _run_id FROM customer_orders
WHERE coalesce(order_id > (SELECT max(order_id) FROM warehouse_orders), true)
"""


def migrate_keyless_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the payment notes, which have no key and no integer column, and read the target back."""
    sandbox = Sandbox(spark)
    target = sandbox.table("target")
    migrate(
        spark,
        get_table(data_dir, "payment_notes"),
        target,
        sandbox.reports,
        **real_run_settings(spark),
    )
    return target.read(spark)


NOTES_WITH_RUN_ID_SQL = f"SELECT *, '{CURRENT_RUN_ID}' AS _run_id FROM payment_notes"


def migrate_checked_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the payment notes to ORC and verify every column's values with checksums."""
    sandbox = Sandbox(spark)
    source = get_table(data_dir, "payment_notes")
    target = FileTable(sandbox.path("target"), "orc")
    report = migrate(
        spark,
        source,
        target,
        sandbox.reports,
        check_values=True,
        **real_run_settings(spark),
    )
    report_df = read_report(spark, report.json_path)
    return report_df.select(
        "column_name",
        "null_count",
        "target_nulls",
        "values_match",
        "target_count",
        "passed",
    )


VALUE_REPORT_SQL = f"""
SELECT column_name, null_count, null_count AS target_nulls, true AS values_match, row_count AS target_count,
       true AS passed
FROM {build_null_counts_sql("payment_notes", NOTE_COLUMNS)}
"""


# The original schema of the orders table, with 32-bit ids.
DECLARED_ORDER_SCHEMA = "order_id int not null, customer_id int, order_date date, amount decimal(10,2), status varchar(20)"


def migrate_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the orders to narrower declared types. Rejected rows list incompatible columns in ``misfit_columns``."""
    sandbox = Sandbox(spark)
    source = get_table(data_dir, "customer_orders")
    target = sandbox.table("target")
    rejects = sandbox.table("misfits")
    migrate_converted(
        spark,
        source,
        target,
        sandbox.reports,
        declared=DECLARED_ORDER_SCHEMA,
        misfits=rejects,
        **real_run_settings(spark),
    )
    return target.read(spark).unionByName(rejects.read(spark), allowMissingColumns=True)


CONVERTED_ORDERS_SQL = f"""
SELECT {ORDER_SELECT_LIST}, if(misfits = '', '{CURRENT_RUN_ID}', NULL) AS _run_id, nullif(misfits, '') AS misfit_columns FROM (
    SELECT *, concat_ws(',', if(order_id NOT BETWEEN -2147483648 AND 2147483647, 'order_id', NULL),
                        if(customer_id NOT BETWEEN -2147483648 AND 2147483647, 'customer_id', NULL),
                        if(length(status) > 20, 'status', NULL)) AS misfits
    FROM customer_orders)
"""


def append_evolved_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse orders after an append with schema evolution (added, dropped and widened columns)."""
    sandbox = Sandbox(spark)
    target = sandbox.copy(read(spark, data_dir, "warehouse_orders"), "target")
    migrate_evolving(
        spark,
        get_table(data_dir, "evolved_orders"),
        target,
        sandbox.reports,
        **real_run_settings(spark),
    )
    return target.read(spark)


WIDENED_TARGET_SQL = f"""
SELECT * FROM warehouse_orders UNION ALL BY NAME SELECT *, '{CURRENT_RUN_ID}' AS _run_id FROM evolved_orders
"""


def migrate_in_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the warehouse orders in four id-range chunks, so that an interrupted run can resume."""
    sandbox = Sandbox(spark)
    source = get_table(data_dir, "customer_orders")
    key_ranges = KeyRanges.fitted_to(source.read(spark), "order_id")
    target = sandbox.copy(
        read(spark, data_dir, "warehouse_orders"), "target", key_ranges
    )
    migrate_by_ranges(
        spark,
        source,
        target,
        sandbox.reports,
        sandbox.table("ledger"),
        run_id=CURRENT_RUN_ID,
        chunks=4,
    )
    return target.read(spark)


ORDERS_WITH_RUN_ID_SQL = (
    f"SELECT {ORDER_SELECT_LIST}, '{CURRENT_RUN_ID}' AS _run_id FROM customer_orders"
)


def migrate_stamped_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the warehouse orders under a new run id, repartitioning on the skewed customer id."""
    sandbox = Sandbox(spark)
    source = get_table(data_dir, "warehouse_orders")
    target = sandbox.table("target")
    migrate(
        spark,
        source,
        target,
        sandbox.reports,
        spread_by="customer_id",
        **real_run_settings(spark),
    )
    return target.read(spark)


TARGET_WITH_NEW_RUN_ID_SQL = (
    f"SELECT {ORDER_SELECT_LIST}, '{CURRENT_RUN_ID}' AS _run_id FROM warehouse_orders"
)

SHOP_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "absent_table",
    "part",
    "orders",
    "lineitem",
    "events",
    "embeddings",
)


def migrate_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a list of tables in one job. One of them doesn't exist, which must not stop the others."""
    sandbox = Sandbox(spark)
    report_store = ReportStore(
        sandbox.path("reports"), history=sandbox.table("run_history")
    )
    tables = {
        name: (get_table(data_dir, name), sandbox.table(name)) for name in SHOP_TABLES
    }
    return migrate_all(
        spark, tables, report_store, at_once=4, **real_run_settings(spark)
    )


TABLE_OUTCOMES_SQL = " UNION ALL ".join(
    (
        f"""
    SELECT '{name}' AS table_name, 'passed' AS outcome, len(filled)::INT AS column_count, n AS source_count,
           n AS target_count, (n * len(filled) - list_sum(filled))::BIGINT AS null_values
    FROM (SELECT (SELECT count(*) FROM {name}) AS n, list_value(*COLUMNS(*)) AS filled
          FROM (SELECT count(COLUMNS(*)) FROM {name}))
    """
        if name != "absent_table"
        else f"SELECT '{name}', 'error', NULL, NULL, NULL, NULL"
    )
    for name in SHOP_TABLES
)


def refresh_source_and_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline: upsert into the source, dry-run, migrate, then compute KPIs from the run history."""
    sandbox = Sandbox(spark)
    orders_df = read(spark, data_dir, "customer_orders")
    source = sandbox.copy(
        orders_df, "source", KeyRanges.fitted_to(orders_df, "order_id")
    )
    target = sandbox.table("target")
    report_store = ReportStore(
        sandbox.path("reports"), history=sandbox.table("run_history")
    )
    upsert(
        source,
        read(spark, data_dir, "order_updates"),
        ORDER_KEY,
        ["update_seq"],
        sandbox.table("rejects"),
    )
    migrate(spark, source, target, report_store, run_id=PREVIOUS_RUN_ID)
    migrate(spark, source, target, report_store, **real_run_settings(spark))

    history_df = report_store.history.read(spark)
    dashboard_df = kpis.nulls_by_column(history_df).join(
        kpis.compute_table_kpis(history_df), "table_id"
    )
    return dashboard_df.select(
        "column_name", "null_count", "rows_migrated", F.col("latest_diff").alias("diff")
    )


NIGHTLY_DASHBOARD_SQL = f"""
SELECT column_name, 2 * null_count AS null_count, row_count AS rows_migrated, 0::BIGINT AS diff
FROM {build_null_counts_sql(build_upserted_orders_sql())}
"""


def write_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders to one target with each save mode in turn, and return the outcome of each attempt."""
    orders_df = read(spark, data_dir, "customer_orders")
    target = Sandbox(spark).table("target")
    attempts = []
    for attempt, mode in enumerate(
        ("errorifexists", "ignore", "errorifexists", "append", "overwrite"), start=1
    ):
        try:
            write_result = target.write(orders_df, mode)
            outcome = "skipped" if write_result.skipped else "written"
        except TableExistsError:
            write_result, outcome = WriteResult(0), "refused"
        attempts.append(
            (attempt, mode, outcome, write_result.rows, target.read(spark).count())
        )
    schema = "attempt int, mode string, outcome string, rows_written bigint, target_count bigint"
    return create_small_df(spark, attempts, schema)


SAVE_MODE_ATTEMPTS_SQL = """
SELECT attempt, mode, outcome, written * (SELECT count(*) FROM customer_orders) AS rows_written,
       held * (SELECT count(*) FROM customer_orders) AS target_count
FROM (VALUES (1, 'errorifexists', 'written', 1, 1), (2, 'ignore', 'skipped', 0, 1),
             (3, 'errorifexists', 'refused', 0, 1), (4, 'append', 'written', 1, 2),
             (5, 'overwrite', 'written', 1, 1)) attempts(attempt, mode, outcome, written, held)
"""
