"""Validation and profiling queries for single tables and source-to-target comparisons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators import checks, profile
from tableferry.operators.rules import check_rules, count_orphans
from tableferry.operators.sides import SIDES
from tableferry.orders import ORDER_COLUMNS, ORDER_RULES
from tableferry.plans.validation import export_counts, validate
from tableferry.queries.rehearsal import (
    CURRENT_RUN_ID,
    Sandbox,
    read,
    read_orders,
    get_table,
)
from tableferry.queries.shared_sql import (
    BOTH_SIDES,
    NOTE_COLUMNS,
    SIDE_ROW_COUNTS,
    build_null_counts_sql,
)
from tableferry.reports import read_counts, read_report

# The schema the warehouse team expects. Neither the source nor the target matches it exactly.
EXPECTED_SCHEMA = {
    "order_id": "int",
    "customer_id": "bigint",
    "order_date": "date",
    "amount": "decimal(10,2)",
    "status": "string",
    "STATUS": "string",
    "region": "string",
    "_run_id": "string",
}


def validate_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the warehouse orders against the source and the expected schema, and return the saved report."""
    source = get_table(data_dir, "customer_orders")
    target = get_table(data_dir, "warehouse_orders")
    saved = validate(
        spark,
        source,
        target,
        Sandbox(spark).reports,
        expected_schema=EXPECTED_SCHEMA,
        run_id=CURRENT_RUN_ID,
    )
    return read_report(spark, saved.json_path).select(
        "run_id",
        "column_name",
        "source_matches",
        F.col("type_matches").alias("target_matches"),
        F.col("null_count").alias("source_nulls"),
        "target_nulls",
        "source_count",
        "target_count",
        "diff",
        "passed",
    )


VALIDATION_REPORT_SQL = f"""
WITH expected(column_name, data_type) AS (VALUES {", ".join(map(repr, EXPECTED_SCHEMA.items()))}),
source AS (FROM (DESCRIBE customer_orders) JOIN {build_null_counts_sql("customer_orders")} USING (column_name)),
target AS (FROM (DESCRIBE warehouse_orders)
           JOIN {build_null_counts_sql("warehouse_orders", (*ORDER_COLUMNS, "_run_id"))} USING (column_name)),
verdicts AS (
    SELECT '{CURRENT_RUN_ID}' AS run_id, column_name,
           replace(lower(source.column_type), 'varchar', 'string') IS NOT DISTINCT FROM data_type AS source_matches,
           replace(lower(target.column_type), 'varchar', 'string') IS NOT DISTINCT FROM data_type AS target_matches,
           source.null_count AS source_nulls, target.null_count AS target_nulls,
           (SELECT count(*) FROM customer_orders) AS source_count,
           (SELECT count(*) FROM warehouse_orders) AS target_count
    FROM expected LEFT JOIN source USING (column_name) LEFT JOIN target USING (column_name))
SELECT *, source_count - target_count AS diff,
       source_count = target_count AND bool_and(target_matches) OVER () AS passed
FROM verdicts
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the payment notes."""
    return checks.null_counts(read(spark, data_dir, "payment_notes"))


NOTE_NULLS_SQL = f"SELECT * FROM {build_null_counts_sql('payment_notes', NOTE_COLUMNS)}"


def rowcount_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the row counts of the source and warehouse orders to CSV, and read the file back."""
    path = Sandbox(spark).path("counts.csv")
    export_counts(
        spark,
        get_table(data_dir, "customer_orders"),
        get_table(data_dir, "warehouse_orders"),
        path,
    )
    return read_counts(spark, path)


COUNT_METRICS_SQL = f"""
WITH counts AS (SELECT {SIDE_ROW_COUNTS} FROM {BOTH_SIDES})
SELECT unnest(['source_count', 'target_count', 'diff']) AS metric,
       unnest([source_rows, target_rows, source_rows - target_rows]) AS value
FROM counts
"""


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 1,000 rows of the warehouse orders for spot checks."""
    return get_table(data_dir, "warehouse_orders").sample(spark)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, min and max of each order column in the source and target."""
    source_profile_df, target_profile_df = (
        profile.profile_columns(df, ORDER_COLUMNS).select(
            F.lit(side).alias("side"), "*"
        )
        for side, df in zip(SIDES, read_orders(spark, data_dir))
    )
    return source_profile_df.unionByName(target_profile_df)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count, min({name})::TEXT AS min_value, max({name})::TEXT AS max_value
    FROM {table}
    """
    for side, table in zip(SIDES, ("customer_orders", "warehouse_orders"))
    for name in ORDER_COLUMNS
)


def column_type_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that holds each order column's values, to help define the target schema."""
    return profile.infer_narrowest_types(read(spark, data_dir, "customer_orders"))


_NARROWEST_INTEGER_TYPE = """CASE WHEN bool_and(v BETWEEN -128 AND 127) THEN 'tinyint'
                           WHEN bool_and(v BETWEEN -32768 AND 32767) THEN 'smallint'
                           WHEN bool_and(v BETWEEN -2147483648 AND 2147483647) THEN 'int' END"""

NARROWEST_TYPES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, coalesce({type_expr}, '{data_type}') AS fitting_type,
           count(v) < count(*) AS has_nulls
    FROM (SELECT {name} AS v FROM customer_orders)
    """
    for name, data_type, type_expr in (
        ("order_id", "bigint", _NARROWEST_INTEGER_TYPE),
        ("customer_id", "bigint", _NARROWEST_INTEGER_TYPE),
        ("order_date", "date", "NULL"),
        (
            "amount",
            "decimal(10,2)",
            "'decimal(' || max(length(ltrim(abs(v)::TEXT, '0')) - 1) || ',2)'",
        ),
        ("status", "string", "'varchar(' || max(length(if(v = '', ' ', v))) || ')'"),
    )
)


def text_load_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment note strings a target might reject or alter, such as those with line breaks, padding or emoji."""
    return profile.count_text_hazards(read(spark, data_dir, "payment_notes"))


TEXT_HAZARDS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{hazard}' AS hazard, count(v) AS checked, count(*) FILTER ({condition}) AS affected
    FROM (SELECT {name} AS v FROM payment_notes)
    """
    for name in ("note_ref", "memo")
    for hazard, condition in {
        "empty": "length(v) = 0",
        "null_marker": r"v IN ('NULL', '\N')",
        "padded": "v <> trim(v, ' ')",
        "line_break": r"regexp_matches(v, '[\r\n]')",
        "quote_or_backslash": r"regexp_matches(v, '[\x22\\]')",
        "nul_character": "contains(v, chr(0))",
        "not_ascii": r"regexp_matches(v, '[^\x00-\x7F]')",
        "four_byte_character": r"regexp_matches(v, '[^\x00-\x{FFFF}]')",
    }.items()
)

NOTE_KEY_CANDIDATES = (
    ("note_ref",),
    ("noted_at",),
    ("note_ref", "noted_at"),
    ("note_ref", "noted_at", "amount"),
)


def key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate candidate keys for the keyless payment notes, counting rows with null or duplicate keys."""
    return profile.evaluate_candidate_keys(
        read(spark, data_dir, "payment_notes"), NOTE_KEY_CANDIDATES
    )


CANDIDATE_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{",".join(columns)}' AS key_columns, count(DISTINCT k) AS distinct_keys, count(*) - count(k) AS null_rows,
           count(k) - count(DISTINCT k) AS surplus_rows, count(DISTINCT k) = count(*) AS is_key
    FROM (SELECT if({" IS NULL OR ".join(columns)} IS NULL, NULL, struct_pack({", ".join(columns)})) AS k
          FROM payment_notes)
    """ for columns in NOTE_KEY_CANDIDATES)


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source and target rows for each combination of null order columns."""
    return profile.compare_null_patterns(
        *read_orders(spark, data_dir), ORDER_COLUMNS[1:]
    )


NULL_PATTERNS_SQL = f"""
SELECT coalesce(nullif(concat_ws(',', if(customer_id IS NULL, 'customer_id', NULL),
                                 if(order_date IS NULL, 'order_date', NULL), if(amount IS NULL, 'amount', NULL),
                                 if(status IS NULL, 'status', NULL)), ''), 'none') AS null_columns, {SIDE_ROW_COUNTS}
FROM {BOTH_SIDES} GROUP BY ALL
"""


def value_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source values that don't fit the declared types or that violate the order domain rules."""
    return check_rules(
        read(spark, data_dir, "customer_orders"), ORDER_RULES, "order_id"
    )


RULE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule_name, count(sound) AS checked, count(*) FILTER (NOT sound) AS violations,
           min(order_id) FILTER (NOT sound) AS first_order_id
    FROM (SELECT order_id, {condition} AS sound FROM customer_orders)
    """
    for rule, condition in {
        "order_id_int": "order_id BETWEEN -2147483648 AND 2147483647",
        "customer_id_int": "customer_id BETWEEN -2147483648 AND 2147483647",
        "order_date_range": "order_date BETWEEN DATE '2023-01-01' AND DATE '2024-08-23'",
        "amount_range": "amount BETWEEN 5 AND 1000",
        "status_length": "length(status) <= 20",
        "status_known": "status IN ('NEW', 'PAID', 'SHIPPED', 'CANCELLED', 'REFUNDED')",
    }.items()
)

# (child table, foreign key column, parent table, parent key column)
FOREIGN_KEYS = (
    ("warehouse_orders", "order_id", "customer_orders", "order_id"),
    ("order_updates", "order_id", "customer_orders", "order_id"),
    ("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ("lineitem", "l_partkey", "part", "p_partkey"),
    ("lineitem", "l_suppkey", "supplier", "s_suppkey"),
    ("orders", "o_custkey", "customer", "c_custkey"),
)


def orphan_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting the orphaned child rows for each foreign key."""
    tables = {
        name: read(spark, data_dir, name)
        for name in {table for fk in FOREIGN_KEYS for table in fk[::2]}
    }
    orphan_count_dfs = [
        count_orphans(tables[child], child_key, tables[parent], parent_key).select(
            F.lit(f"{child}.{child_key}").alias("child_column"), "*"
        )
        for child, child_key, parent, parent_key in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, orphan_count_dfs)


ORPHANS_SQL = " UNION ALL ".join(f"""
    SELECT '{child}.{child_key}' AS child_column, count(*) AS child_rows, count(*) - count(value) AS null_rows,
           count(value) FILTER (found IS NULL) AS orphan_rows,
           count(DISTINCT value) FILTER (found IS NULL) AS orphan_keys
    FROM (SELECT {child_key} AS value FROM {child}) LEFT JOIN (SELECT DISTINCT {parent_key} AS found FROM {parent}) ON value = found
    """ for child, child_key, parent, parent_key in FOREIGN_KEYS)


def split_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of partitioning a read into eight equal-width ranges by order ID or by customer ID."""
    return profile.profile_equal_width_ranges(
        read(spark, data_dir, "customer_orders"), ["order_id", "customer_id"], ranges=8
    )


EQUAL_WIDTH_RANGES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, range_no::INT AS range_no, coalesce(sum(copies), 0)::BIGINT AS row_count,
           count(v) AS distinct_values, coalesce(max(copies) FILTER (v IS NOT NULL), 0) AS top_value_rows
    FROM range(8) ranges(range_no) LEFT JOIN (
        SELECT *, coalesce(8 * (v - min(v) OVER ()) // (max(v) OVER () - min(v) OVER () + 1), 0) AS range_no
        FROM (SELECT {name}::HUGEINT AS v, count(*) AS copies FROM customer_orders GROUP BY ALL)) USING (range_no)
    GROUP BY ALL
    """ for name in ("order_id", "customer_id"))
