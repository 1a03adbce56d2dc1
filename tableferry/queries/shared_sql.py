"""SQL fragments shared by the query modules."""

from tableferry.orders import ORDER_COLUMNS

ORDER_SELECT_LIST = ", ".join(ORDER_COLUMNS)
NOTE_COLUMNS = (
    "note_ref",
    "noted_at",
    "amount",
    "fx_rate",
    "is_refund",
    "memo",
    "note_tags",
    "payer",
    "receipt",
)

BOTH_SIDES = f"""(
    SELECT 'source' AS side, {ORDER_SELECT_LIST} FROM customer_orders
    UNION ALL SELECT 'target', {ORDER_SELECT_LIST} FROM warehouse_orders
)"""

SIDE_ROW_COUNTS = "count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'target') AS target_rows"

ROW_OCCURRENCES = (
    f"(SELECT {ORDER_SELECT_LIST}, {SIDE_ROW_COUNTS} FROM {BOTH_SIDES} GROUP BY ALL)"
)

CURRENT_TARGET = """(
    SELECT * FROM warehouse_orders
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY _run_id DESC, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
                 amount DESC NULLS LAST, status DESC NULLS LAST)
)"""

ORDER_MATCH_CONDITION = " AND ".join(
    f"s.{name} IS NOT DISTINCT FROM t.{name}" for name in ORDER_COLUMNS
)

ORDER_MONTH = "coalesce(strftime(order_date, '%Y-%m'), 'undated')"

ALL_RUNS = """(
    SELECT *, source_count <> target_count
              OR coalesce(list_contains([entry.type_matches FOR entry IN column_checks], false), false) AS failed
    FROM run_history QUALIFY row_number() OVER (PARTITION BY report_id) = 1
)"""

REAL_RUNS = f"(SELECT * FROM {ALL_RUNS} WHERE NOT dry_run)"

LATEST_REAL_RUNS = f"""(
    SELECT * FROM {REAL_RUNS}
    QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY run_ts DESC, report_id DESC) = 1
)"""


def build_upserted_orders_sql(condition: str = "true") -> str:
    """Build a subquery of the source orders, with ``last_seq``, after upserting the updates matching ``condition``."""
    return f"""(
        SELECT * FROM (
            SELECT {ORDER_SELECT_LIST}, NULL::BIGINT AS last_seq FROM customer_orders
            UNION ALL SELECT {ORDER_SELECT_LIST}, update_seq FROM order_updates WHERE order_id IS NOT NULL AND {condition})
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_seq DESC NULLS LAST) = 1
    )"""


def build_null_counts_sql(table: str, names: tuple[str, ...] = ORDER_COLUMNS) -> str:
    """Build a subquery returning ``column_name``, ``null_count`` and ``row_count`` for each column in ``names``."""
    selects = [
        f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count, count(*) AS row_count FROM {table}"
        for name in names
    ]
    return f"({' UNION ALL '.join(selects)})"
