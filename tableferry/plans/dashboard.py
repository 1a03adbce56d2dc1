"""Publish dashboard metrics as tables for BI tools."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from tableferry.operators import kpis
from tableferry.run_log import log
from tableferry.sources.table import Source, Table

PANELS = {
    "rows_migrated": kpis.rows_migrated,
    "rows_over_time": kpis.rows_over_time,
    "nulls_by_column": kpis.nulls_by_column,
    "rowcount_diff": kpis.latest_diffs,
}


def publish_dashboard(
    spark: SparkSession, history: Source, get_table: Callable[[str], Table]
) -> None:
    """Overwrite each panel's table, resolved by name with ``get_table``, with metrics from the run history."""
    runs_df = history.read(spark)
    for panel, compute_metrics in PANELS.items():
        table = get_table(panel)
        log.info(
            "Panel published: %d rows to %s",
            table.write(compute_metrics(runs_df), "overwrite").rows,
            table.name,
        )
