"""Detect trends and anomalies in the run history that are not visible in a single report."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import (
    first_matching_name,
    stack_rows,
    widen_to_decimal,
)
from tableferry.functions.times import MICROS_PER_SECOND, micros_between
from tableferry.operators.kpis import (
    RUN_ORDER,
    filter_migration_runs,
    counts_differ,
    deduplicate_runs,
    exclude_dry_runs,
    run_failed,
)
from tableferry.operators.ordered import (
    OrderedGroups,
    last_non_null,
    previous_value,
    collect_preceding,
    total,
)
from tableferry.operators.quantiles import compute_exact_quantiles
from tableferry.operators.skew import lookup_join
from tableferry.scratch import materialize


def find_failure_streaks(history: DataFrame) -> DataFrame:
    """Return each table's streaks of consecutive failed runs and their recovery times, excluding dry runs.

    Failed runs belong to the same streak if they have the same next successful run.
    """
    runs = deduplicate_runs(exclude_dry_runs(history), run_failed().alias("failed"))
    sort_key = F.struct(*RUN_ORDER)
    by_table = OrderedGroups(history, ["table_id"], RUN_ORDER)
    with_recovery = by_table.look_ahead(
        runs, recovery=last_non_null(F.when(~F.col("failed"), sort_key))
    )
    return (
        with_recovery.filter("failed")
        .groupBy("table_id", "recovery")
        .agg(
            F.min(sort_key)["report_id"].alias("first_report_id"),
            F.count("*").alias("failed_runs"),
            F.min("run_ts").alias("started_at"),
            F.max("run_ts").alias("last_failed_at"),
        )
        .withColumn("recovered_at", F.col("recovery.run_ts"))
        .drop("recovery")
    )


def find_null_rate_increases(
    history: DataFrame, threshold: Decimal = Decimal("0.1")
) -> DataFrame:
    """Return the runs in which a column's null rate increased by more than ``threshold`` since it was last measured.

    Rates are compared as exact fractions. Runs with an empty source are ignored.
    """
    group_keys = ["table_id", "column_name"]
    checks = history.filter(F.col("source_count") > 0).select(
        "table_id", *RUN_ORDER, "source_count", F.inline("column_checks")
    )
    null_counts = (
        checks.dropna(subset=["column_name", "null_count"])
        .groupBy(*group_keys, *RUN_ORDER, "source_count")
        .agg(F.max("null_count").alias("null_count"))
    )
    measurement = F.struct("report_id", "null_count", "source_count")
    with_previous = OrderedGroups(checks, group_keys, RUN_ORDER).look_back(
        null_counts, before=previous_value(measurement)
    )
    null_count = widen_to_decimal("null_count")
    row_count = widen_to_decimal("source_count")
    previous_null_count = widen_to_decimal("before.null_count")
    previous_row_count = widen_to_decimal("before.source_count")
    has_nulls = (F.col("null_count") != 0) | (F.col("before.null_count") != 0)
    exceeds_threshold = (
        null_count * previous_row_count - previous_null_count * row_count
        > F.floor(row_count * previous_row_count * threshold)
    )
    return with_previous.filter(has_nulls & exceeds_threshold).select(
        *group_keys,
        "report_id",
        F.col("before.report_id").alias("previous_report_id"),
        (F.col("null_count") / F.col("source_count")).alias("null_rate"),
        (F.col("before.null_count") / F.col("before.source_count")).alias(
            "previous_rate"
        ),
    )


def find_source_count_anomalies(
    history: DataFrame, window_size: int = 5, factor: int = 2
) -> DataFrame:
    """Return the runs whose source row count is more than ``factor`` times smaller or larger than its ``baseline``.

    The baseline is the median of the table's previous ``window_size`` runs, or the upper median for an even size.
    """
    runs = deduplicate_runs(history, "source_count")
    with_previous = OrderedGroups(history, ["table_id"], RUN_ORDER).look_back(
        runs, counts=collect_preceding(F.col("source_count"), window_size)
    )
    with_baseline = with_previous.filter(F.size("counts") == window_size).withColumn(
        "baseline", F.get(F.sort_array("counts"), window_size // 2)
    )
    count = widen_to_decimal("source_count")
    baseline = widen_to_decimal("baseline")
    direction = first_matching_name(
        {"drop": count * factor < baseline, "spike": count > baseline * factor}
    )
    flagged = with_baseline.select(
        "report_id",
        "table_id",
        "run_ts",
        "source_count",
        "baseline",
        direction.alias("direction"),
    )
    return flagged.filter(F.col("direction").isNotNull())


def find_concurrent_runs(history: DataFrame) -> DataFrame:
    """Return the migration runs that wrote to the same table concurrently.

    ``overlap_count`` is the number of other runs that a run overlaps, and ``shares_run_id`` indicates
    whether any of them wrote its rows with the same run ID.
    """
    runs = deduplicate_runs(
        filter_migration_runs(history).filter(F.col("saved_at") > F.col("run_ts")),
        "saved_at",
        "run_id",
    )
    overlapping = materialize(_find_overlapping_runs(runs, ["table_id"], history))
    run_id_collisions = _find_overlapping_runs(
        overlapping.drop("overlap_count"), ["table_id", "run_id"], overlapping
    )
    flagged = overlapping.join(
        run_id_collisions.select("report_id", F.lit(True).alias("shares_run_id")),
        "report_id",
        "left",
    )
    return flagged.select(
        "report_id", "table_id", "run_ts", "overlap_count", "shares_run_id"
    ).fillna(False)


def _find_overlapping_runs(
    runs: DataFrame, keys: Sequence[str], sample_source: DataFrame
) -> DataFrame:
    """Return the runs that overlap others with the same keys, using a sweep line to avoid a self-join.

    A run's overlap count is the number of runs that start before its end, minus those that end by its
    start, minus itself. At equal timestamps, ends sort before starts because adjacent runs do not overlap.
    """
    events = stack_rows(
        [{"at": F.col("run_ts"), "starts": 1}, {"at": F.col("saved_at"), "starts": 0}]
    )
    start_flag = F.col("starts")
    ordered_by_time = OrderedGroups(
        sample_source.select("*", events), keys, ["at", "starts", "report_id"]
    )
    cumulative_counts = ordered_by_time.look_back(
        runs.select("*", events), started=total(start_flag), ended=total(1 - start_flag)
    )
    overlap_delta = F.when(start_flag == 1, -F.col("ended") - 1).otherwise(
        F.col("started")
    )
    return (
        cumulative_counts.groupBy(*runs.columns)
        .agg(F.sum(overlap_delta).alias("overlap_count"))
        .filter(F.col("overlap_count") > 0)
    )


def compute_peak_concurrency(tables: DataFrame, history: DataFrame) -> DataFrame:
    """Compute total ``runs``, peak concurrency (``peak_runs``) and its first occurrence (``peak_at``) per ``db_name``.

    Dry runs are included because they also read the source. A run that ends exactly when another starts
    is not concurrent with it.
    """
    timed_runs = deduplicate_runs(
        history.filter(F.col("saved_at") > F.col("run_ts")), "saved_at"
    )
    events = stack_rows(
        [{"at": F.col("run_ts"), "step": 1}, {"at": F.col("saved_at"), "step": -1}]
    )
    concurrency_deltas = materialize(
        lookup_join(timed_runs, tables.select("table_id", "db_name"), ["table_id"])
        .select("db_name", events)
        .groupBy("db_name", "at")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") > 0).alias("started"),
        )
    )
    cumulative_counts = OrderedGroups(
        concurrency_deltas, ["db_name"], ["at"]
    ).look_back(concurrency_deltas, before=total(F.col("change")))
    active_runs = F.col("before") + F.col("change")
    return cumulative_counts.groupBy("db_name").agg(
        F.sum("started").alias("runs"),
        F.max(active_runs).alias("peak_runs"),
        F.min_by("at", F.struct(-active_runs, "at")).alias("peak_at"),
    )


def compute_throughput_by_settings(history: DataFrame) -> DataFrame:
    """Compute reliability, throughput and exact duration quantiles per partition count and batch size, excluding dry runs."""
    settings = ["num_partitions", "batch_size"]
    timed_runs = (
        exclude_dry_runs(history)
        .dropna(subset=[*settings, "rows_written"])
        .filter(F.col("saved_at") > F.col("run_ts"))
    )
    duration_micros = micros_between(F.col("run_ts"), F.col("saved_at")).alias("micros")
    runs = deduplicate_runs(
        timed_runs,
        *settings,
        "rows_written",
        counts_differ().alias("mismatched"),
        duration_micros,
    )
    sum_columns = {
        "mismatched_runs": F.col("mismatched").cast("int"),
        "rows": widen_to_decimal("rows_written"),
        "total_micros": widen_to_decimal("micros"),
    }
    return compute_exact_quantiles(
        runs, settings, "micros", {"median": 50, "p95": 95}, sum_columns
    ).select(
        *settings,
        F.col("value_count").alias("runs"),
        "mismatched_runs",
        (
            F.col("rows").cast("double") * MICROS_PER_SECOND / F.col("total_micros")
        ).alias("rows_per_second"),
        (F.col("median") / MICROS_PER_SECOND).alias("median_seconds"),
        (F.col("p95") / MICROS_PER_SECOND).alias("p95_seconds"),
    )
