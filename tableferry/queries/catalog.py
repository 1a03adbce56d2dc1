"""Schema validation, planning and dependency analysis for the catalog of tables pending migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import catalog, dependencies
from tableferry.queries.rehearsal import read
from tableferry.queries.shared_sql import LATEST_REAL_RUNS

_LATEST_SNAPSHOTS = """(
    SELECT * FROM schema_snapshots QUALIFY captured_at = max(captured_at) OVER (PARTITION BY table_id, side)
)"""

_CATALOG_LINKS = """(
    SELECT DISTINCT child_table_id AS child, parent_table_id AS parent FROM table_links
    WHERE child IN (SELECT table_id FROM source_tables) AND parent IN (SELECT table_id FROM source_tables)
)"""


def _read_tables_and_links(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, data_dir, "source_tables"), read(spark, data_dir, "table_links")


def catalog_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's latest target schema with its latest source schema."""
    return catalog.check_latest_schemas(read(spark, data_dir, "schema_snapshots"))


SCHEMA_COMPARISON_SQL = f"""
WITH target AS (SELECT * FROM {_LATEST_SNAPSHOTS} WHERE side = 'target')
SELECT table_id, column_name, s.data_type AS expected_type, t.data_type AS actual_type,
       CASE WHEN table_id NOT IN (SELECT table_id FROM target) THEN 'no_target' WHEN t.side IS NULL THEN 'missing'
            WHEN s.data_type = t.data_type THEN 'match' ELSE 'type_differs' END AS verdict
FROM {_LATEST_SNAPSHOTS} s LEFT JOIN target t USING (table_id, column_name) WHERE s.side = 'source'
"""


def catalog_type_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify type mismatches between sources and targets by risk of data loss."""
    return catalog.assess_type_risks(read(spark, data_dir, "schema_snapshots"))


# Omits the risk column, whose rules are tested case by case.
TYPE_PAIRS_SQL = f"""
SELECT expected_type, actual_type, count(*) AS column_count, count(DISTINCT table_id) AS table_count
FROM ({SCHEMA_COMPARISON_SQL}) WHERE verdict = 'type_differs' GROUP BY ALL
"""


def catalog_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source schema drift, which could break a later migration."""
    return catalog.detect_schema_changes(read(spark, data_dir, "schema_snapshots"))


SCHEMA_CHANGES_SQL = """
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY table_id ORDER BY captured_at) AS n
    FROM schema_snapshots WHERE side = 'source'),
compared AS (
    SELECT table_id, n, column_name, earlier.data_type AS old_type, later.data_type AS new_type,
           CASE WHEN earlier.side IS NULL THEN 'added' WHEN later.side IS NULL THEN 'dropped'
                WHEN old_type IS DISTINCT FROM new_type THEN 'retyped' END AS change_kind
    FROM (SELECT * REPLACE (n + 1 AS n) FROM numbered) earlier
    FULL JOIN numbered later USING (table_id, n, column_name))
SELECT table_id, captured_at, column_name, change_kind, old_type, new_type
FROM compared JOIN (SELECT DISTINCT table_id, n, captured_at FROM numbered) USING (table_id, n)
WHERE n > 1 AND change_kind IS NOT NULL
"""


def catalog_migration_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's split column and migration readiness."""
    return catalog.plan_migrations(
        read(spark, data_dir, "source_tables"),
        read(spark, data_dir, "schema_snapshots"),
    )


MIGRATION_PLAN_SQL = f"""
SELECT table_id, split_column,
       CASE WHEN target_table IS NULL THEN 'no_target'
            WHEN count(*) OVER (PARTITION BY translate(
                target_table, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) > 1 THEN 'shared_target'
            WHEN width IS NULL THEN 'no_schema' ELSE 'ready' END AS readiness
FROM source_tables LEFT JOIN (
    SELECT table_id, count(*) AS width,
           first(column_name ORDER BY ordinal, column_name)
               FILTER (data_type IN ('tinyint', 'smallint', 'int', 'bigint')) AS split_column
    FROM {_LATEST_SNAPSHOTS} WHERE side = 'source' GROUP BY table_id) USING (table_id)
"""


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tables to migration waves so that each is loaded after the tables it references."""
    return dependencies.plan_load_order(*_read_tables_and_links(spark, data_dir))


LOAD_WAVES_SQL = f"""
WITH RECURSIVE links AS {_CATALOG_LINKS},
reach(a, b) AS (SELECT table_id, table_id FROM source_tables UNION SELECT a, parent FROM reach JOIN links ON child = b),
units AS (
    SELECT there.a AS table_id, min(there.b) AS unit_id
    FROM reach there JOIN reach back ON there.a = back.b AND there.b = back.a GROUP BY there.a),
steps AS (
    SELECT c.unit_id AS child, p.unit_id AS parent
    FROM links JOIN units c ON c.table_id = links.child JOIN units p ON p.table_id = links.parent
    WHERE c.unit_id <> p.unit_id),
paths(unit_id, length) AS (
    SELECT unit_id, 0 FROM units UNION SELECT child, length + 1 FROM paths JOIN steps ON parent = unit_id)
SELECT table_id, unit_id, max(length) AS wave FROM units JOIN paths USING (unit_id) GROUP BY ALL
"""


def table_cutover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tables that are connected by foreign keys and must be cut over together."""
    return dependencies.find_cutover_groups(*_read_tables_and_links(spark, data_dir))


CUTOVER_GROUPS_SQL = f"""
WITH RECURSIVE links AS {_CATALOG_LINKS},
ties(a, b) AS (SELECT child, parent FROM links UNION SELECT parent, child FROM links),
reach(table_id, origin) AS (
    SELECT table_id, table_id FROM source_tables
    UNION SELECT b, origin FROM reach JOIN ties ON a = table_id AND origin < b)
SELECT table_id, group_id, count(*) OVER members AS group_tables,
       coalesce(sum(est_rows) OVER members, 0)::BIGINT AS group_rows
FROM source_tables JOIN (SELECT table_id, min(origin) AS group_id FROM reach GROUP BY ALL) USING (table_id)
WINDOW members AS (PARTITION BY group_id)
"""


def table_reload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that depend, directly or transitively, on a table whose latest migration lost rows."""
    return dependencies.assess_reload_impact(
        *_read_tables_and_links(spark, data_dir), read(spark, data_dir, "run_history")
    )


RELOAD_IMPACT_SQL = f"""
WITH RECURSIVE links AS {_CATALOG_LINKS},
affected(table_id, hops, cause_table_id) USING KEY (table_id) AS (
    SELECT table_id, 0, table_id FROM {LATEST_REAL_RUNS} SEMI JOIN source_tables USING (table_id)
    WHERE target_count < source_count
    UNION ALL
    SELECT child, min(hops) + 1, min(cause_table_id) FROM affected JOIN links ON parent = table_id
    WHERE child NOT IN (SELECT table_id FROM recurring.affected) GROUP BY child)
SELECT * FROM affected
"""
