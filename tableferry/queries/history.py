"""Dashboard KPIs and health checks computed from the run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import kpis, run_health
from tableferry.queries.rehearsal import read
from tableferry.queries.shared_sql import ALL_RUNS, LATEST_REAL_RUNS, REAL_RUNS


def kpi_rows_migrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of rows migrated, excluding dry runs."""
    return kpis.rows_migrated(read(spark, data_dir, "run_history"))


ROWS_MIGRATED_SQL = f"""
SELECT coalesce(sum(rows_written), 0)::BIGINT AS rows_migrated, count(*) AS runs,
       count(DISTINCT table_id) AS tables_migrated
FROM {REAL_RUNS}
"""


def kpi_rows_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows migrated per day, with a running total."""
    return kpis.rows_over_time(read(spark, data_dir, "run_history"))


ROWS_OVER_TIME_SQL = f"""
SELECT *, (sum(rows_migrated) OVER (ORDER BY run_day))::BIGINT AS rows_to_date
FROM (SELECT run_ts::DATE AS run_day, count(*) AS runs, coalesce(sum(rows_written), 0)::BIGINT AS rows_migrated
      FROM {REAL_RUNS} GROUP BY run_day)
"""


def kpi_nulls_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts per table and column, summed over all runs."""
    return kpis.nulls_by_column(read(spark, data_dir, "run_history"))


NULLS_BY_COLUMN_SQL = f"""
SELECT table_id, entry.column_name AS column_name, count(*) AS checks,
       coalesce(sum(entry.null_count), 0)::BIGINT AS null_count,
       count(*) FILTER (entry.null_count > 0) AS checks_with_nulls
FROM (SELECT table_id, unnest(column_checks) AS entry FROM {ALL_RUNS})
WHERE entry.column_name IS NOT NULL GROUP BY ALL
"""


def kpi_rowcount_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count difference for each table's latest run, excluding dry runs."""
    return kpis.latest_diffs(read(spark, data_dir, "run_history"))


LATEST_DIFFS_SQL = f"""
SELECT table_id, report_id, run_id, source_count, target_count, source_count - target_count AS diff
FROM {LATEST_REAL_RUNS}
"""


def migration_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tables in each source database that are verified, failing, dry-run only or not started."""
    return kpis.progress_by_database(
        read(spark, data_dir, "source_tables"), read(spark, data_dir, "run_history")
    )


DATABASE_PROGRESS_SQL = f"""
SELECT db_name, count(*) AS table_count, count(*) FILTER (NOT failed) AS verified, count(*) FILTER (failed) AS failing,
       count(*) FILTER (failed IS NULL AND has_run) AS dry_only, count(*) FILTER (NOT has_run) AS not_started,
       coalesce(sum(est_rows) FILTER (failed IS DISTINCT FROM false), 0)::BIGINT AS est_rows_left
FROM (SELECT *, table_id IN (SELECT table_id FROM run_history) AS has_run FROM source_tables)
LEFT JOIN {LATEST_REAL_RUNS} USING (table_id) GROUP BY db_name
"""


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's streaks of consecutive runs that failed validation, and when it recovered."""
    return run_health.find_failure_streaks(read(spark, data_dir, "run_history"))


FAILURE_STREAKS_SQL = f"""
SELECT table_id, first(report_id ORDER BY run_ts, report_id) AS first_report_id, count(*) AS failed_runs,
       min(run_ts) AS started_at, max(run_ts) AS last_failed_at,
       last(next_ts ORDER BY run_ts, report_id) AS recovered_at
FROM (SELECT *, count(*) FILTER (NOT failed) OVER runs AS successes, lead(run_ts) OVER runs AS next_ts
      FROM {REAL_RUNS} WINDOW runs AS (PARTITION BY table_id ORDER BY run_ts, report_id))
WHERE failed GROUP BY table_id, successes
"""


def null_rate_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose null rate rose by more than 10 percentage points between consecutive runs."""
    return run_health.find_null_rate_increases(read(spark, data_dir, "run_history"))


NULL_RATE_JUMPS_SQL = f"""
WITH measured AS (
    SELECT table_id, entry.column_name AS column_name, run_ts, report_id, source_count::HUGEINT AS size,
           max(entry.null_count) AS empty
    FROM (SELECT *, unnest(column_checks) AS entry FROM {ALL_RUNS})
    WHERE source_count > 0 AND entry.column_name IS NOT NULL AND entry.null_count IS NOT NULL GROUP BY ALL),
paired AS (
    SELECT *, lag(report_id) OVER runs AS previous_report_id, lag(size) OVER runs AS size_0,
           lag(empty) OVER runs AS empty_0
    FROM measured WINDOW runs AS (PARTITION BY table_id, column_name ORDER BY run_ts, report_id))
SELECT table_id, column_name, report_id, previous_report_id, empty / size AS null_rate,
       empty_0 / size_0 AS previous_rate
FROM paired WHERE 10 * (empty * size_0 - empty_0 * size) > size * size_0
"""


def source_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose source row count is less than half or more than twice the rolling median."""
    return run_health.find_source_count_anomalies(read(spark, data_dir, "run_history"))


COUNT_ANOMALIES_SQL = f"""
SELECT * FROM (
    SELECT report_id, table_id, run_ts, source_count, list_sort(earlier)[3] AS baseline,
           CASE WHEN 2 * source_count::HUGEINT < baseline THEN 'drop'
                WHEN source_count > 2 * baseline::HUGEINT THEN 'spike' END AS direction
    FROM (SELECT *, list(source_count) OVER (
              PARTITION BY table_id ORDER BY run_ts, report_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS earlier
          FROM {ALL_RUNS})
    WHERE len(earlier) = 5)
WHERE direction IS NOT NULL
"""


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that overwrote the same table concurrently, invalidating their reports. Excludes dry runs."""
    return run_health.find_concurrent_runs(read(spark, data_dir, "run_history"))


OVERLAPPING_RUNS_SQL = f"""
WITH runs AS (SELECT * FROM {REAL_RUNS} WHERE saved_at > run_ts)
SELECT a.report_id, a.table_id, a.run_ts, count(*) AS overlap_count, bool_or(a.run_id = b.run_id) AS shares_run_id
FROM runs a JOIN runs b
  ON a.table_id = b.table_id AND a.report_id <> b.report_id AND a.run_ts < b.saved_at AND b.run_ts < a.saved_at
GROUP BY ALL
"""


def source_load_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak concurrent runs per source database, to help agree on limits with its owners."""
    return run_health.compute_peak_concurrency(
        read(spark, data_dir, "source_tables"), read(spark, data_dir, "run_history")
    )


DATABASE_PEAKS_SQL = f"""
WITH runs AS (SELECT * FROM {ALL_RUNS} JOIN source_tables USING (table_id) WHERE saved_at > run_ts)
SELECT db_name, count(*) AS runs, max(running) AS peak_runs, first(run_ts ORDER BY running DESC, run_ts) AS peak_at
FROM (SELECT a.db_name, a.report_id, a.run_ts, count(*) AS running
      FROM runs a JOIN runs b ON a.db_name = b.db_name AND b.run_ts <= a.run_ts AND a.run_ts < b.saved_at GROUP BY ALL)
GROUP BY db_name
"""


def throughput_by_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run throughput, duration and row count mismatches by partition count and batch size."""
    return run_health.compute_throughput_by_settings(
        read(spark, data_dir, "run_history")
    )


SETTINGS_THROUGHPUT_SQL = f"""
SELECT num_partitions, batch_size, count(*) AS runs, count(*) FILTER (source_count <> target_count) AS mismatched_runs,
       sum(rows_written) / (sum(micros) / 1e6) AS rows_per_second,
       list_sort(list(micros))[(count(*) + 1) // 2] / 1e6 AS median_seconds,
       list_sort(list(micros))[(95 * count(*) + 99) // 100] / 1e6 AS p95_seconds
FROM (SELECT *, epoch_us(saved_at) - epoch_us(run_ts) AS micros FROM {REAL_RUNS})
WHERE micros > 0 AND num_partitions IS NOT NULL AND batch_size IS NOT NULL AND rows_written IS NOT NULL
GROUP BY num_partitions, batch_size
"""
