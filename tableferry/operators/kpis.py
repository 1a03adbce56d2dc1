"""Dashboard KPIs, computed from a run history with the columns of ``reports.HISTORY_SCHEMA``.

The history can contain duplicate reports; all metrics count each report once. Runs are ordered by
start time and then by ``report_id``, so results do not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import first_matching_name, sum_or_zero
from tableferry.operators.upsert import get_latest_per_key

RUN_ORDER = ("run_ts", "report_id")


def deduplicate_runs(history: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per report, with only ``table_id``, ``run_ts``, ``report_id`` and ``extra_cols``."""
    return history.select("table_id", *RUN_ORDER, *extra_cols).distinct()


def exclude_dry_runs(history: DataFrame) -> DataFrame:
    """Filter out dry runs, leaving the runs that accessed their target."""
    return history.filter(~F.col("dry_run"))


def filter_migration_runs(history: DataFrame) -> DataFrame:
    """Filter out dry runs and, if the history has a ``check_only`` column, check-only runs."""
    non_dry_runs = exclude_dry_runs(history)
    return (
        non_dry_runs.filter(~F.col("check_only").eqNullSafe(True))
        if "check_only" in history.columns
        else non_dry_runs
    )


def counts_differ() -> Column:
    """Return whether a run ended with different source and target row counts."""
    return F.col("source_count") != F.col("target_count")


def run_failed() -> Column:
    """Return whether a non-dry run ended with a row count mismatch or a known type mismatch."""
    return counts_differ() | F.array_contains(
        "column_checks.type_matches", False
    ).eqNullSafe(True)


def rows_migrated(history: DataFrame) -> DataFrame:
    """Return one row of totals over all migration runs: ``rows_migrated``, ``runs`` and ``tables_migrated``."""
    return deduplicate_runs(filter_migration_runs(history), "rows_written").agg(
        sum_or_zero("rows_written").alias("rows_migrated"),
        F.count("*").alias("runs"),
        F.count_distinct("table_id").alias("tables_migrated"),
    )


def rows_over_time(history: DataFrame) -> DataFrame:
    """Return the migration ``runs`` started, ``rows_migrated`` and cumulative ``rows_to_date`` per ``run_day``."""
    daily_totals = (
        deduplicate_runs(filter_migration_runs(history), "rows_written")
        .groupBy(F.col("run_ts").cast("date").alias("run_day"))
        .agg(
            F.count("*").alias("runs"),
            sum_or_zero("rows_written").alias("rows_migrated"),
        )
    )
    # An unpartitioned window is safe here: it has one row per calendar day, however many runs there are.
    return daily_totals.withColumn(
        "rows_to_date", F.sum("rows_migrated").over(Window.orderBy("run_day"))
    )


def nulls_by_column(history: DataFrame) -> DataFrame:
    """Return ``checks``, ``null_count`` and ``checks_with_nulls`` per table and column, including dry runs."""
    checks = deduplicate_runs(history, "column_checks").select(
        "table_id", F.inline("column_checks")
    )
    return (
        checks.filter(F.col("column_name").isNotNull())
        .groupBy("table_id", "column_name")
        .agg(
            F.count("*").alias("checks"),
            sum_or_zero("null_count").alias("null_count"),
            F.count_if(F.col("null_count") > 0).alias("checks_with_nulls"),
        )
    )


def latest_diffs(history: DataFrame) -> DataFrame:
    """Return each table's latest non-dry run, with its row counts and their ``diff``."""
    runs = exclude_dry_runs(history).select(
        "table_id", *RUN_ORDER, "run_id", "source_count", "target_count"
    )
    latest_runs = get_latest_per_key(runs, ["table_id"], RUN_ORDER).drop("run_ts")
    return latest_runs.withColumn("diff", F.col("source_count") - F.col("target_count"))


def compute_table_kpis(reports: DataFrame) -> DataFrame:
    """Compute ``runs``, ``rows_migrated``, ``nulls_found`` and the ``latest_diff`` of a non-dry run per table.

    The reports must already be deduplicated. This is a single aggregation, so it also supports streaming input.
    """
    is_non_dry = ~F.col("dry_run")
    zero = F.lit(0).cast("bigint")
    null_count = F.aggregate(
        "column_checks.null_count", zero, lambda acc, count: acc + F.zeroifnull(count)
    )
    outcome = F.struct(
        *RUN_ORDER, (F.col("source_count") - F.col("target_count")).alias("diff")
    )
    return reports.groupBy("table_id").agg(
        F.count("*").alias("runs"),
        sum_or_zero(F.when(is_non_dry, F.col("rows_written"))).alias("rows_migrated"),
        sum_or_zero(null_count).alias("nulls_found"),
        F.max(F.when(is_non_dry, outcome))["diff"].alias("latest_diff"),
    )


def progress_by_database(tables: DataFrame, history: DataFrame) -> DataFrame:
    """Return the number of tables in each state and the ``est_rows_left`` per ``db_name`` of a catalog.

    A table is ``verified`` or ``failing`` based on its latest non-dry run, otherwise ``dry_only`` or ``not_started``.
    """
    runs = history.select(
        "table_id",
        (~F.col("dry_run")).alias("real"),
        *RUN_ORDER,
        run_failed().alias("failed"),
    )
    states = {
        "verified": F.col("real") & ~F.col("failed"),
        "failing": F.col("real"),
        "dry_only": ~F.col("real"),
        "not_started": F.lit(True),
    }
    state = F.col("state")
    return (
        tables.join(
            get_latest_per_key(runs, ["table_id"], ["real", *RUN_ORDER]),
            "table_id",
            "left",
        )
        .withColumn("state", first_matching_name(states))
        .groupBy("db_name")
        .agg(
            F.count("*").alias("table_count"),
            *[F.count_if(state == name).alias(name) for name in states],
            sum_or_zero(F.when(state != "verified", F.col("est_rows"))).alias(
                "est_rows_left"
            ),
        )
    )
