"""Ingest report files and logs from worker machines into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.operators.logs import assemble_entries, assign_entry_lines
from tableferry.operators.report_files import (
    FILE_KEY,
    extract_column_results,
    parse_reports,
)
from tableferry.scratch import materialize, scratch_scope
from tableferry.sources.table import Table


@scratch_scope()
def import_reports(
    report_files_df: DataFrame, history: Table, quarantine: Table
) -> int:
    """Parse JSON report files (``worker_id``, ``file_name``, ``body``) and append them to a typed history table.

    Malformed files go to ``quarantine``. Files already present in a table are skipped, so reimporting
    a directory is idempotent. Returns the number of history rows added.
    """
    parsed_df = materialize(parse_reports(_filter_new_files(history, report_files_df)))
    malformed_df = parsed_df.filter(F.col("report").isNull()).select(*FILE_KEY, "body")
    quarantine.write(_filter_new_files(quarantine, malformed_df), "append")
    return history.write(extract_column_results(parsed_df), "append").rows


@scratch_scope()
def import_logs(lines_df: DataFrame, entries: Table, orphan_lines: Table) -> None:
    """Overwrite ``entries`` with parsed log entries, and ``orphan_lines`` with lines that belong to no entry."""
    assigned_df = materialize(assign_entry_lines(lines_df))
    entries.write(assemble_entries(assigned_df), "overwrite")
    orphan_lines.write(
        assigned_df.filter(F.col("entry_line").isNull()).drop("entry_line"), "overwrite"
    )


def _filter_new_files(table: Table, report_files_df: DataFrame) -> DataFrame:
    spark = report_files_df.sparkSession
    if not table.exists(spark):
        return report_files_df
    return report_files_df.join(
        table.read(spark).select(*FILE_KEY).distinct(), list(FILE_KEY), "anti"
    )
