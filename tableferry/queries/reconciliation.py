"""Exact reconciliation of the warehouse orders against the source orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import checksums, reconcile
from tableferry.orders import ORDER_COLUMNS, ORDER_KEY
from tableferry.queries.rehearsal import read_orders
from tableferry.queries.shared_sql import (
    BOTH_SIDES,
    CURRENT_TARGET,
    ORDER_SELECT_LIST,
    ORDER_MONTH,
    ROW_OCCURRENCES,
    SIDE_ROW_COUNTS,
)

_SIDE_AMOUNTS = """
    coalesce(sum(amount) FILTER (side = 'source'), 0)::DECIMAL(20, 2) AS source_amount,
    coalesce(sum(amount) FILTER (side = 'target'), 0)::DECIMAL(20, 2) AS target_amount
"""


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are missing, extra, changed or duplicated in the target."""
    return reconcile.find_key_differences(*read_orders(spark, data_dir), ORDER_KEY)


_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM t.{name}, '{name}', NULL)"
    for name in ORDER_COLUMNS[1:]
)

ORDER_DIFFERENCES_SQL = f"""
SELECT order_id, verdict, target_rows, if(verdict = 'changed', changed, '') AS changed_columns FROM (
    SELECT order_id, coalesce(n, 0) AS target_rows, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed,
           CASE WHEN t.order_id IS NULL THEN 'missing' WHEN s.order_id IS NULL THEN 'extra'
                WHEN changed <> '' THEN 'changed' WHEN n > 1 THEN 'repeated' END AS verdict
    FROM customer_orders s FULL JOIN {CURRENT_TARGET} t USING (order_id)
    LEFT JOIN (SELECT order_id, count(*) AS n FROM warehouse_orders GROUP BY ALL) USING (order_id))
WHERE verdict IS NOT NULL
"""


def source_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes needed to sync the target's current orders with the source."""
    return reconcile.build_change_log(*read_orders(spark, data_dir), ORDER_KEY)


NEEDED_CHANGES_SQL = f"""
SELECT *, if(order_id IN (SELECT order_id FROM warehouse_orders), 'update', 'insert') AS change
FROM (SELECT {ORDER_SELECT_LIST} FROM customer_orders EXCEPT SELECT {ORDER_SELECT_LIST} FROM {CURRENT_TARGET})
UNION ALL BY NAME
SELECT DISTINCT order_id, 'delete' AS change FROM warehouse_orders ANTI JOIN customer_orders USING (order_id)
"""


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the values that became null, became non-null or changed in the target."""
    return reconcile.count_column_mismatches(*read_orders(spark, data_dir), ORDER_KEY)


COLUMN_MISMATCHES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS compared, count(*) FILTER (a IS NOT DISTINCT FROM b) AS equal_count,
           count(a) FILTER (b IS NULL) AS lost_count, count(b) FILTER (a IS NULL) AS filled_count,
           count(*) FILTER (a <> b) AS changed_count
    FROM (SELECT s.{name} AS a, t.{name} AS b FROM customer_orders s JOIN {CURRENT_TARGET} t USING (order_id))
    """ for name in ORDER_COLUMNS[1:])


def reconcile_damage_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches by run, column and category, such as truncated decimals or dates shifted by a day."""
    return reconcile.count_mismatches_by_run(*read_orders(spark, data_dir), ORDER_KEY)


MISMATCHES_BY_RUN_SQL = " UNION ALL ".join(
    f"""
    SELECT _run_id, '{name}' AS column_name,
           CASE WHEN b IS NULL THEN 'lost' WHEN a IS NULL THEN 'filled' {when_clauses} ELSE 'other' END AS damage,
           count(*) AS damaged_values
    FROM (SELECT _run_id, s.{name} AS a, t.{name} AS b FROM customer_orders s JOIN {CURRENT_TARGET} t USING (order_id))
    WHERE a IS DISTINCT FROM b GROUP BY ALL
    """
    for name, when_clauses in {
        "customer_id": "",
        "order_date": "WHEN a - b IN (-1, 1) THEN 'day_shifted'",
        "amount": "WHEN b % 1 = 0 AND abs(a - b) < 1 THEN 'decimals_dropped'",
        "status": """WHEN trim(a, ' ') = trim(b, ' ') THEN 'padding_changed'
                     WHEN lower(a) = lower(b) THEN 'case_changed' WHEN starts_with(a, b) THEN 'cut_off'""",
    }.items()
)


def reconcile_whole_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose occurrence counts differ between source and target, without using a key."""
    return reconcile.find_row_differences(*read_orders(spark, data_dir))


DIFFERING_ROWS_SQL = f"""
SELECT {ORDER_SELECT_LIST}, source_rows AS source_copies, target_rows AS target_copies
FROM {ROW_OCCURRENCES} WHERE source_rows <> target_rows
"""


def reconcile_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target row counts and amount totals by day, by month and overall, for sign-off."""
    return reconcile.compute_control_totals(
        *read_orders(spark, data_dir), "order_date", "amount"
    )


CONTROL_TOTALS_SQL = f"""
SELECT *, source_rows = target_rows AND source_amount = target_amount AS agrees FROM (
    SELECT order_date::TEXT AS period, 'day' AS grain, {SIDE_ROW_COUNTS}, {_SIDE_AMOUNTS}
    FROM {BOTH_SIDES} WHERE order_date IS NOT NULL GROUP BY order_date
    UNION ALL SELECT {ORDER_MONTH}, 'month', {SIDE_ROW_COUNTS}, {_SIDE_AMOUNTS} FROM {BOTH_SIDES} GROUP BY 1
    UNION ALL SELECT 'total', 'total', {SIDE_ROW_COUNTS}, {_SIDE_AMOUNTS} FROM {BOTH_SIDES})
"""


def reconcile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose row count, order count or total amount differs between source and target."""
    diff_df = reconcile.find_group_differences(
        *read_orders(spark, data_dir), "customer_id", "order_id", "amount"
    )
    return diff_df.withColumnsRenamed(
        {"source_keys": "source_orders", "target_keys": "target_orders"}
    )


DIFFERING_CUSTOMERS_SQL = f"""
SELECT customer_id, {SIDE_ROW_COUNTS}, count(DISTINCT order_id) FILTER (side = 'source') AS source_orders,
       count(DISTINCT order_id) FILTER (side = 'target') AS target_orders, {_SIDE_AMOUNTS}
FROM {BOTH_SIDES} WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING source_rows <> target_rows OR source_orders <> target_orders OR source_amount <> target_amount
"""


def reconcile_range_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target checksums for each range of 1,000 order ids."""
    return checksums.compare_range_checksums(
        *read_orders(spark, data_dir), "order_id", width=1_000
    )


# Omits the two checksum columns, since only their equality matters.
RANGE_COMPARISON_SQL = f"""
SELECT order_id - (order_id % 1000 + 1000) % 1000 AS range_start, sum(c.source_rows)::BIGINT AS source_rows,
       sum(c.target_rows)::BIGINT AS target_rows, bool_and(c.source_rows = c.target_rows) AS agrees
FROM {ROW_OCCURRENCES} c GROUP BY range_start
"""

DRILLDOWN_WIDTHS = [1_000_000_000, 10_000_000, 100_000, 1_000, 10]


def checksum_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id ranges with mismatched checksums, narrowing the range width from a billion ids down to ten."""
    return checksums.find_mismatched_ranges(
        *read_orders(spark, data_dir), "order_id", DRILLDOWN_WIDTHS
    )


DIFFERING_RANGES_SQL = f"""
SELECT width, order_id - (order_id % width + width) % width AS range_start,
       sum(c.source_rows)::BIGINT AS source_rows, sum(c.target_rows)::BIGINT AS target_rows
FROM (SELECT *, unnest({DRILLDOWN_WIDTHS})::BIGINT AS width FROM {ROW_OCCURRENCES}) c
GROUP BY width, range_start HAVING bool_or(c.source_rows <> c.target_rows)
"""


def missing_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the orders missing from the target into id ranges that can be backfilled."""
    ranges_df = reconcile.find_missing_ranges(*read_orders(spark, data_dir), "order_id")
    return ranges_df.toDF("first_order_id", "last_order_id", "missing_orders")


MISSING_RANGES_SQL = """
SELECT min(order_id) AS first_order_id, max(order_id) AS last_order_id, count(*) AS missing_orders FROM (
    SELECT order_id, place - row_number() OVER (ORDER BY order_id) AS stretch
    FROM (SELECT order_id, row_number() OVER (ORDER BY order_id) AS place FROM customer_orders)
    ANTI JOIN warehouse_orders USING (order_id))
GROUP BY stretch
"""


def amount_distribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Kolmogorov-Smirnov distance between source and target amounts, and the amount where it occurs."""
    distance_df = reconcile.compute_ks_distance(*read_orders(spark, data_dir), "amount")
    return distance_df.withColumnRenamed("at_value", "at_amount")


KS_DISTANCE_SQL = f"""
WITH counted AS (SELECT amount, {SIDE_ROW_COUNTS} FROM {BOTH_SIDES} WHERE amount IS NOT NULL GROUP BY amount),
running AS (
    SELECT amount, sum(source_rows) OVER () AS n, sum(target_rows) OVER () AS m,
           sum(source_rows) OVER (ORDER BY amount) AS a, sum(target_rows) OVER (ORDER BY amount) AS b FROM counted),
widest AS (
    SELECT amount, abs(a * m - b * n) / (n * m) AS gap FROM running
    WHERE n * m > 0 ORDER BY abs(a * m - b * n) DESC, amount LIMIT 1)
SELECT coalesce(sum(source_rows), 0)::BIGINT AS source_values, coalesce(sum(target_rows), 0)::BIGINT AS target_values,
       (SELECT gap FROM widest) AS max_gap, (SELECT amount FROM widest) AS at_amount
FROM counted
"""
