"""Run reports and their three storage formats: a JSON file, a counts CSV and a history table row."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from hashlib import sha256
from itertools import count
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry import files
from tableferry.operators.audit import data_columns, make_run_id
from tableferry.operators.checks import TableMetrics, match_schema
from tableferry.session import create_small_df
from tableferry.sources.table import Table

HISTORY_SCHEMA = """
    report_id bigint, run_id string, table_id bigint, table_name string, run_ts timestamp_ntz,
    saved_at timestamp_ntz, dry_run boolean, num_partitions int, batch_size int, source_count bigint,
    target_count bigint, rows_written bigint,
    column_checks array<struct<column_name: string, null_count: bigint, type_matches: boolean>>, check_only boolean
"""
_REPORT_JSON_SCHEMA = """
    run_id string, nulls map<string, bigint>, schema_match map<string, boolean>,
    counts struct<source_count: bigint, target_count: bigint, diff: bigint>, table_name string,
    dry_run boolean, rows_written bigint, passed boolean, source_schema_match map<string, boolean>,
    target_nulls map<string, bigint>, value_match map<string, boolean>
"""


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the history table."""
    return datetime.now(UTC).replace(tzinfo=None)


class Counts(NamedTuple):
    """Source and target row counts."""

    source_count: int
    target_count: int

    @property
    def diff(self) -> int:
        """Positive if rows are missing from the target, negative if it has extra rows."""
        return self.source_count - self.target_count

    def metrics(self) -> dict[str, int]:
        """Return both counts and their difference, keyed by metric name in report order."""
        return {**self._asdict(), "diff": self.diff}

    def to_csv(self) -> str:
        """Serialize the metrics as CSV."""
        return "".join(
            f"{metric},{value}\n"
            for metric, value in [("metric", "value"), *self.metrics().items()]
        )


@dataclass(frozen=True)
class Run:
    """One execution of a job on one table. A ``check_only`` run compares source and target without copying data."""

    run_id: str
    table_name: str
    started_at: datetime
    dry_run: bool = False
    partitions: int | None = None
    batch_size: int | None = None
    check_only: bool = False

    @classmethod
    def start(cls, table_name: str, run_id: str | None = None, **settings) -> Run:
        """Create a run that starts now. By default, the run ID is derived from the start time."""
        now = utc_now()
        return cls(run_id or make_run_id(now), table_name, now, **settings)


@dataclass(frozen=True)
class Report:
    """Validation results for a run. Failed checks are reported through :attr:`passed` and never raise."""

    run: Run
    expected: Mapping[str, str]
    source: TableMetrics
    target: TableMetrics = field(default_factory=TableMetrics)
    rows_written: int = 0
    gated: bool = False

    @property
    def counts(self) -> Counts:
        """Source and target row counts. A dry run doesn't read the target and reports its count as 0."""
        return Counts(self.source.rows, self.target.rows)

    @property
    def nulls(self) -> dict[str, int]:
        """Null counts for the expected columns present in the source."""
        return self._expected_nulls(self.source)

    @property
    def schema_match(self) -> dict[str, bool]:
        """Whether each expected column matches the target schema; a dry run can only check the source."""
        return match_schema(
            (self.source if self.run.dry_run else self.target).types, self.expected
        )

    @property
    def value_match(self) -> dict[str, bool]:
        """Whether each source column's checksum matches the target's; empty if checksums weren't computed."""
        return {
            name: checksum == self.target.checksums.get(name)
            for name, checksum in self.source.checksums.items()
        }

    @property
    def rows_match(self) -> bool | None:
        """Whether the source and target row checksums match; None if they weren't computed."""
        return (
            None
            if self.source.row_checksum is None
            else self.source.row_checksum == self.target.row_checksum
        )

    @property
    def null_mismatches(self) -> list[str]:
        """Source columns whose null count differs in the target; empty for a dry run."""
        columns = [] if self.run.dry_run else data_columns(self.source.nulls)
        return [
            name
            for name in columns
            if self.source.nulls[name] != self.target.nulls.get(name)
        ]

    @property
    def mismatches(self) -> list[str]:
        """Columns with a type or value mismatch, or a null count mismatch if the run is ``gated``."""
        check_results = [*self.schema_match.items(), *self.value_match.items()]
        null_mismatches = self.null_mismatches if self.gated else []
        return list(
            dict.fromkeys(
                [
                    *[name for name, matches in check_results if not matches],
                    *null_mismatches,
                ]
            )
        )

    @property
    def passed(self) -> bool:
        """Whether all columns and rows match and, except in a dry run, the row counts are equal."""
        return (
            not self.mismatches
            and self.rows_match is not False
            and (self.run.dry_run or self.counts.diff == 0)
        )

    @property
    def withheld(self) -> bool:
        """Whether a gated run's output was left unpublished because it failed validation."""
        return self.gated and not self.run.dry_run and not self.passed

    def to_json(self) -> str:
        """Serialize the report as JSON."""
        document = {
            "run_id": self.run.run_id,
            "nulls": self.nulls,
            "schema_match": self.schema_match,
            "counts": self.counts.metrics(),
            "table_name": self.run.table_name,
            "dry_run": self.run.dry_run,
            "rows_written": self.rows_written,
            "passed": self.passed,
            "withheld": self.withheld,
            "source_schema_match": match_schema(self.source.types, self.expected),
            "target_nulls": self._expected_nulls(self.target),
            "value_match": self.value_match,
            "rows_match": self.rows_match,
        }
        return json.dumps(document, indent=2)

    def _expected_nulls(self, metrics: TableMetrics) -> dict[str, int]:
        return {
            name: metrics.nulls[name] for name in self.expected if name in metrics.nulls
        }


class SavedReport(NamedTuple):
    """A report and the paths of its JSON and CSV files."""

    report: Report
    json_path: str
    csv_path: str


class ReportStore:
    """A directory of report files, with an optional run history table that feeds the dashboard KPIs."""

    def __init__(self, folder: str, history: Table | None = None):
        self.folder = folder
        self.history = history
        self._lock = Lock()

    def save(self, spark: SparkSession, report: Report) -> SavedReport:
        """Save a report under its run ID and the current timestamp. Existing reports are never overwritten."""
        with self._lock:
            saved_at = utc_now()
            saved = SavedReport(
                report, *self._free_paths(spark, report.run.run_id, saved_at)
            )
            files.write_text(spark, saved.json_path, report.to_json())
            files.write_text(spark, saved.csv_path, report.counts.to_csv())
            if self.history is not None:
                self._add_to_history(
                    create_small_df(
                        spark, [_build_history_row(saved, saved_at)], HISTORY_SCHEMA
                    )
                )
            return saved

    def _add_to_history(self, df: DataFrame) -> None:
        """Append to the history table, first evolving its schema to add any missing columns."""
        spark = df.sparkSession
        if self.history.exists(spark):
            existing_schema = self.history.schema(spark)
            if new_columns := [
                column
                for column in df.schema
                if column.name not in existing_schema.names
            ]:
                self.history.widen(spark, StructType([*existing_schema, *new_columns]))
        self.history.write(df, "append")

    def _free_paths(
        self, spark: SparkSession, run_id: str, saved_at: datetime
    ) -> tuple[str, str]:
        stem = re.sub(r"[^\w.-]", "-", f"{run_id}_{saved_at:%Y%m%dT%H%M%SZ}")
        for attempt in count(1):
            suffix = f"-{attempt}" if attempt > 1 else ""
            json_path = f"{self.folder}/validation_report_{stem}{suffix}.json"
            if not files.exists(spark, json_path):
                return json_path, f"{self.folder}/validation_counts_{stem}{suffix}.csv"


def read_report(spark: SparkSession, json_path: str) -> DataFrame:
    """Read JSON reports from a path or glob, returning one row per report and expected column."""
    reports_df = spark.read.json(
        json_path, schema=_REPORT_JSON_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    column_name = F.col("column_name")
    return reports_df.select(
        "*", F.explode("schema_match").alias("column_name", "type_matches")
    ).select(
        "run_id",
        "table_name",
        "dry_run",
        "column_name",
        F.try_element_at("nulls", column_name).alias("null_count"),
        F.try_element_at("target_nulls", column_name).alias("target_nulls"),
        F.try_element_at("source_schema_match", column_name).alias("source_matches"),
        "type_matches",
        F.try_element_at("value_match", column_name).alias("values_match"),
        "counts.*",
        "rows_written",
        "passed",
    )


def read_counts(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a counts CSV into ``metric`` and ``value`` columns."""
    return spark.read.csv(
        csv_path, schema="metric string, value bigint", header=True, enforceSchema=False
    )


def stable_id(text: str) -> int:
    """Hash a string to a deterministic, non-negative bigint. Used for table and report IDs in the history."""
    return int.from_bytes(sha256(text.encode()).digest()[:8], "big") >> 1


def _build_history_row(saved: SavedReport, saved_at: datetime) -> tuple:
    report, run = saved.report, saved.report.run
    null_counts = report.nulls
    checks = [
        {
            "column_name": name,
            "null_count": null_counts.get(name),
            "type_matches": matches,
        }
        for name, matches in report.schema_match.items()
    ]
    identifiers = (
        stable_id(saved.json_path),
        run.run_id,
        stable_id(run.table_name),
        run.table_name,
    )
    settings = (run.dry_run, run.partitions, run.batch_size)
    outcome = (
        *report.counts,
        0 if report.withheld else report.rows_written,
        checks,
        run.check_only or report.withheld,
    )
    return (*identifiers, run.started_at, saved_at, *settings, *outcome)
