"""Foreign key dependency analysis: load order, cutover groups and reload impact.

Each row of ``foreign_keys`` has a ``child_table_id`` that references a ``parent_table_id``. Duplicates,
self-references and foreign keys involving a table not listed in ``tables`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import sum_or_zero
from tableferry.operators.graph import Graph
from tableferry.operators.kpis import latest_diffs
from tableferry.operators.skew import lookup_join, lookup_join_with_size, measured

_EDGE_COLUMNS = ("tail", "head")


def plan_load_order(tables: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """Assign each table a ``wave`` so that it is migrated after all tables it references.

    Tables in a dependency cycle share a ``unit_id`` and are migrated together.
    """
    graph = _build_dependency_graph(tables, foreign_keys)
    units, size_bytes = measured(graph.cycles())
    unit_edges = graph.edges
    for endpoint in _EDGE_COLUMNS:
        joined = lookup_join_with_size(
            unit_edges,
            units.withColumnRenamed("node", endpoint),
            size_bytes,
            [endpoint],
            "left",
        )
        unit_edges = joined.withColumn(
            endpoint, F.coalesce("component", endpoint)
        ).drop("component")
    waves = Graph(unit_edges).depths().toDF("unit_id", "wave")
    members = _labelled(tables.select("table_id"), units, "unit_id")
    return lookup_join(members, waves, ["unit_id"], "left").select(
        "table_id", "unit_id", F.zeroifnull("wave").alias("wave")
    )


def find_cutover_groups(tables: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """Return each table's cutover group (its weakly connected component) and the group's size."""
    members = _labelled(
        tables, _build_dependency_graph(tables, foreign_keys).components(), "group_id"
    )
    sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_tables"), sum_or_zero("est_rows").alias("group_rows")
    )
    return lookup_join(
        members.select("table_id", "group_id"), sizes, ["group_id"]
    ).select("table_id", *sizes.columns)


def assess_reload_impact(
    tables: DataFrame, foreign_keys: DataFrame, history: DataFrame
) -> DataFrame:
    """Find tables that lost rows in their latest real run, along with their downstream dependents.

    ``hops`` is the distance to the nearest table that lost rows, and ``cause_table_id`` is that table,
    with ties broken by smallest ID.
    """
    incomplete = (
        latest_diffs(history)
        .filter(F.col("target_count") < F.col("source_count"))
        .join(tables, "table_id", "semi")
    )
    affected = _build_dependency_graph(tables, foreign_keys).nearest(
        incomplete.select(F.col("table_id").alias("node"))
    )
    return affected.toDF("table_id", "hops", "cause_table_id")


def _build_dependency_graph(tables: DataFrame, foreign_keys: DataFrame) -> Graph:
    edges = foreign_keys.select(
        F.col("parent_table_id").alias("tail"), F.col("child_table_id").alias("head")
    )
    endpoint_ids = edges.select(
        F.explode(F.array(*_EDGE_COLUMNS)).alias("table_id")
    ).distinct()
    unknown_ids, size_bytes = measured(endpoint_ids.join(tables, "table_id", "anti"))
    for endpoint in _EDGE_COLUMNS:
        edges = lookup_join_with_size(
            edges, unknown_ids.toDF(endpoint), size_bytes, [endpoint], "anti"
        )
    return Graph(edges)


def _labelled(tables: DataFrame, components: DataFrame, output_col: str) -> DataFrame:
    """Add each table's component ID as ``output_col``, defaulting to its own ``table_id``."""
    joined = tables.join(
        components.withColumnRenamed("node", "table_id"), "table_id", "left"
    )
    return joined.withColumn(output_col, F.coalesce("component", "table_id")).drop(
        "component"
    )
