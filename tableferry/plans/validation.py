"""Validate a target against its source without copying data."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry import files
from tableferry.operators.audit import data_columns
from tableferry.operators.checks import ExpectedSchema, TableMetrics, column_types
from tableferry.reports import Counts, Report, ReportStore, Run, SavedReport
from tableferry.run_log import log, logged_run
from tableferry.sources.table import Source, Table


def validate(
    spark: SparkSession,
    source: Source,
    target: Table,
    reports: ReportStore,
    *,
    expected_schema: ExpectedSchema | None = None,
    check_values: bool = False,
    run_id: str | None = None,
) -> SavedReport:
    """Validate row counts, null counts and schema with one scan of each table, and save the report.

    The expected schema defaults to the source schema. A missing target is treated as having no rows or
    columns. ``check_values`` also compares per-column checksums in the same scans. The run is recorded
    in the history as ``check_only``, so the dashboard doesn't count it as a migration.
    """
    run = Run.start(source.name, run_id, check_only=True)
    with logged_run(source.name, source.secrets() + target.secrets()):
        schema = source.schema(spark)
        match_all = F.lit(True)
        expected_types = column_types(
            schema if expected_schema is None else expected_schema
        )
        checksum_cols = get_checksum_columns(schema, check_values)
        log.info("Validating")
        target_metrics = (
            target.measure(spark, match_all, checksum_cols)
            if target.exists(spark)
            else TableMetrics()
        )
        return finalize_run(
            spark,
            Report(
                run,
                expected_types,
                source.measure(spark, match_all, checksum_cols),
                target_metrics,
            ),
            reports,
        )


def get_checksum_columns(source_schema: StructType, check_values: bool) -> list[str]:
    """Return the columns to checksum in both source and target."""
    return data_columns(source_schema.names) if check_values else []


def finalize_run(
    spark: SparkSession, report: Report, reports: ReportStore
) -> SavedReport:
    """Save a run's report and log any validation failure."""
    if not report.passed:
        log.warning(
            "Checks failed: diff=%d, mismatched columns=%s",
            report.counts.diff,
            report.mismatches,
        )
    saved_report = reports.save(spark, report)
    log.info("Reports saved: %s, %s", saved_report.json_path, saved_report.csv_path)
    return saved_report


def export_counts(
    spark: SparkSession, source: Source, target: Table, csv_path: str
) -> Counts:
    """Write the full source and target row counts to a CSV file. A missing target counts as 0."""
    counts = Counts(
        source.read(spark).count(),
        target.read(spark).count() if target.exists(spark) else 0,
    )
    files.write_text(spark, csv_path, counts.to_csv())
    return counts
