"""Queries that load the source table from typed updates, CSV files and generated test orders."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.checksums import find_duplicate_groups
from tableferry.operators.upsert import classify_changes, count_effects
from tableferry.orders import ORDER_COLUMNS, ORDER_KEY
from tableferry.plans.loading import (
    load_csv,
    load_csv_resumably,
    load_csv_with_quarantine,
    replay_change_log,
    seed_orders,
    upsert,
)
from tableferry.queries.rehearsal import (
    Sandbox,
    extract_delivery_id,
    read,
    restore_line_numbers,
)
from tableferry.queries.shared_sql import ORDER_SELECT_LIST, build_upserted_orders_sql
from tableferry.sources.catalog_table import CatalogTable
from tableferry.sources.csv_export import export_csv, import_csv
from tableferry.sources.partitioning import KeyRanges
from tableferry.sources.text_files import TextFiles


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert updates into the orders table, range-partitioned by id so unaffected partitions aren't rewritten."""
    sandbox = Sandbox(spark)
    orders_df = read(spark, data_dir, "customer_orders")
    table = sandbox.copy(
        orders_df, "orders", KeyRanges.fitted_to(orders_df, "order_id")
    )
    upsert(
        table,
        read(spark, data_dir, "order_updates"),
        ORDER_KEY,
        ["update_seq"],
        sandbox.table("rejects"),
    )
    return table.read(spark)


UPSERTED_ORDERS_SQL = f"SELECT {ORDER_SELECT_LIST} FROM {build_upserted_orders_sql()}"


def replay_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a change log of inserts, updates and deletes to the orders table, range-partitioned by id."""
    sandbox = Sandbox(spark)
    orders_df = read(spark, data_dir, "customer_orders")
    table = sandbox.copy(
        orders_df, "orders", KeyRanges.fitted_to(orders_df, "order_id")
    )
    changes_df = read(spark, data_dir, "order_changes")
    rejects = sandbox.table("rejects")
    replay_change_log(
        table, changes_df, ORDER_KEY, ["change_seq"], rejects, kind="change_kind"
    )
    return table.read(spark)


REPLAYED_ORDERS_SQL = f"""
SELECT {ORDER_SELECT_LIST} FROM (
    SELECT *, 'insert' AS kind FROM customer_orders
    UNION ALL BY NAME
    SELECT *, lower(trim(change_kind, ' ')) AS kind FROM order_changes)
WHERE order_id IS NOT NULL AND kind IN ('insert', 'update', 'delete')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC NULLS LAST) = 1 AND kind <> 'delete'
"""


def upsert_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated, unchanged and rejected rows in each load."""
    orders_df = read(spark, data_dir, "customer_orders")
    updates_df = read(spark, data_dir, "order_updates")
    return count_effects(
        classify_changes(
            orders_df, updates_df.drop("sent_at"), ORDER_KEY, "update_seq"
        ),
        "load_id",
    )


LOAD_EFFECTS_SQL = """
WITH states AS (
    SELECT NULL AS update_seq, NULL AS load_id, order_id,
           to_json([customer_id::TEXT, order_date::TEXT, amount::TEXT, status]) AS state FROM customer_orders
    UNION
    SELECT update_seq, load_id, order_id, to_json([customer_id::TEXT, order_date::TEXT, amount::TEXT, status])
    FROM order_updates),
effects AS (
    SELECT load_id, CASE WHEN order_id IS NULL THEN 'rejected' WHEN lag(state) OVER turn IS NULL THEN 'inserted'
                         WHEN lag(state) OVER turn = state THEN 'unchanged' ELSE 'updated' END AS effect
    FROM states WINDOW turn AS (PARTITION BY order_id ORDER BY update_seq NULLS FIRST))
SELECT load_id, count(*) FILTER (effect = 'inserted') AS inserted, count(*) FILTER (effect = 'updated') AS updated,
       count(*) FILTER (effect = 'unchanged') AS unchanged, count(*) FILTER (effect = 'rejected') AS rejected
FROM effects WHERE load_id IS NOT NULL GROUP BY load_id
"""


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order fields of every CSV record as strings, mapping columns by each file's own header."""
    lines_df = read(spark, data_dir, "order_csv_lines")
    records_df = TextFiles.read(
        spark, Sandbox(spark).deliver(lines_df), extract_delivery_id
    ).csv_records(ORDER_COLUMNS)
    return restore_line_numbers(
        records_df.select("file_id", "line_no", "malformed", "fields.*"),
        lines_df,
        "line_no",
    )


_FIELDS_BY_HEADER = ", ".join(
    f"cells[len(header) + 1 - list_position(list_reverse(header), '{name}')] AS {name}"
    for name in ORDER_COLUMNS
)

CSV_FIELDS_SQL = f"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
        [CASE WHEN cell ^@ '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS cells
    FROM order_csv_lines WHERE line_text <> ''),
headed AS (
    SELECT *, first_value(cells) OVER in_file AS header, row_number() OVER in_file AS place
    FROM split WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no))
SELECT file_id, line_no, cells IS NULL AS malformed, {_FIELDS_BY_HEADER} FROM headed WHERE place > 1
"""

VALIDATED_RECORDS = f"""(
    SELECT file_id, line_no, try_cast(order_id AS BIGINT) AS order_id, try_cast(customer_id AS BIGINT) AS customer_id,
           try_cast(order_date AS DATE) AS order_date, try_cast(amount AS DECIMAL(10, 2)) AS amount, status,
           CASE WHEN malformed THEN 'quoting'
                WHEN try_cast(r.order_id AS BIGINT) IS NULL OR r.order_id !~ '^ *[+-]?[0-9]+ *$' THEN 'order_id'
                WHEN try_cast(r.customer_id AS BIGINT) IS NULL OR r.customer_id !~ '^ *[+-]?[0-9]+ *$'
                    THEN 'customer_id'
                WHEN r.order_date !~ '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'
                    OR try_cast(r.order_date AS DATE)::TEXT IS DISTINCT FROM r.order_date THEN 'order_date'
                WHEN try_cast(r.amount AS DECIMAL(10, 2)) IS NULL OR r.amount !~ '^ *[+-]?[0-9]+([.][0-9]+)? *$'
                    THEN 'amount'
                WHEN length(status) > 20 THEN 'status' END AS reason
    FROM ({CSV_FIELDS_SQL}) r
)"""


def load_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every CSV file that has no invalid records and return the resulting orders."""
    sandbox = Sandbox(spark)
    orders_df = read(spark, data_dir, "customer_orders")
    table = sandbox.copy(
        orders_df, "orders", KeyRanges.fitted_to(orders_df, "order_id")
    )
    input_dir = sandbox.deliver(read(spark, data_dir, "order_csv_lines"))
    load_csv(
        spark,
        input_dir,
        table,
        refusals=sandbox.table("refusals"),
        file_id=extract_delivery_id,
    )
    return table.read(spark)


LOADED_ORDERS_SQL = f"""
WITH records AS {VALIDATED_RECORDS}
SELECT {ORDER_SELECT_LIST} FROM (
    SELECT * FROM customer_orders
    UNION ALL BY NAME
    SELECT * FROM records WHERE file_id NOT IN (SELECT file_id FROM records WHERE reason IS NOT NULL))
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id DESC NULLS LAST, line_no DESC) = 1
"""


def load_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from all CSV files and return the quarantined ones with their rejection reasons."""
    sandbox = Sandbox(spark)
    lines_df = read(spark, data_dir, "order_csv_lines")
    table = sandbox.table("orders")
    quarantine = sandbox.table("quarantine")
    load_csv_with_quarantine(
        spark, sandbox.deliver(lines_df), table, quarantine, file_id=extract_delivery_id
    )
    return restore_line_numbers(quarantine.read(spark), lines_df, "line_no")


QUARANTINE_SQL = f"""
SELECT file_id, line_no, line_text, reason
FROM {VALIDATED_RECORDS} JOIN order_csv_lines USING (file_id, line_no) WHERE reason IS NOT NULL
"""


def load_orders_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV file in batches of 1,000 up to its first invalid record, and return the commit ledger."""
    sandbox = Sandbox(spark)
    lines_df = read(spark, data_dir, "order_csv_lines")
    table = sandbox.table("orders")
    ledger = sandbox.table("ledger")
    load_csv_resumably(
        spark, sandbox.deliver(lines_df), table, ledger, file_id=extract_delivery_id
    )
    return restore_line_numbers(
        ledger.read(spark), lines_df, "first_bad_line", "resume_line"
    )


COMMIT_LEDGER_SQL = f"""
WITH per_file AS (
    SELECT file_id, list(line_no ORDER BY line_no) AS lines, min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line
    FROM {VALIDATED_RECORDS} GROUP BY file_id)
SELECT file_id, coalesce(len(lines), 0) AS records,
       coalesce((list_position(lines, first_bad_line) - 1) // 1000 * 1000, records) AS committed,
       first_bad_line, lines[committed + 1] AS resume_line
FROM (SELECT DISTINCT file_id FROM order_csv_lines) LEFT JOIN per_file USING (file_id)
"""


def csv_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV files that are exact duplicates of an earlier file. Loading them would revert later changes."""
    return find_duplicate_groups(read(spark, data_dir, "order_csv_lines"), "file_id")


REPEATED_FILES_SQL = """
SELECT file_id, len(lines) AS row_count, min(file_id) OVER (PARTITION BY lines) AS copy_of
FROM (SELECT file_id, list(line_no || ':' || line_text ORDER BY line_no) AS lines FROM order_csv_lines GROUP BY file_id)
QUALIFY copy_of < file_id
"""


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flat columns of the payment notes as CSV, and read the files back."""
    notes_df = read(spark, data_dir, "payment_notes").drop(
        "note_tags", "payer", "receipt"
    )
    export_dir = Sandbox(spark).path("export")
    export_csv(notes_df, export_dir)
    return import_csv(spark, export_dir, notes_df.schema)


FLAT_NOTES_SQL = (
    "SELECT note_ref, noted_at, amount, fx_rate, is_refund, memo FROM payment_notes"
)


def seed_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many test orders as the source has, and load them twice into a new catalog table."""
    sandbox = Sandbox(spark)
    table = CatalogTable(
        f"rehearsal_{uuid4().hex}.customer_orders",
        database_folder=sandbox.path("database"),
    )
    seed_orders(
        spark,
        sandbox.path("csv"),
        read(spark, data_dir, "customer_orders").count(),
        table=table,
    )
    load_csv(spark, sandbox.path("csv"), table)
    return table.read(spark)
