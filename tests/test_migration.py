"""Tests for the migration job's modes, reports, logging and failure handling."""

from __future__ import annotations

import json
import logging
import re
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tableferry.operators import kpis, logs
from tableferry.operators.report_files import audit_file_pairs
from tableferry.plans.chunks import migrate_by_ranges
from tableferry.plans.migration import (
    LiveCopy,
    migrate,
    migrate_all,
    migrate_gated,
    migrate_new_rows,
)
from tableferry.plans.validation import validate
from tableferry.reports import ReportStore, utc_now
from tableferry.run_log import LINE_FORMAT
from tableferry.session import create_small_df
from tableferry.sources.file_table import FileTable, PartitionedTable, VersionedTable
from tableferry.sources.partitioning import KeyRanges
from tableferry.sources.table import FrameSource
from tableferry.sources.text_files import read_whole_files
from tests.support import (
    FAILURE_MESSAGE,
    to_multiset,
    with_row_counter,
    list_data_files,
    inject_task_failure,
)

ROWS = [(1, "a"), (2, None), (3, "")]


@dataclass(frozen=True)
class CorruptingTable(FileTable):
    """A target table that simulates corruption by applying a SQL query before each write."""

    damage: str = ""

    def _save(self, df, mode, batch_size):
        super()._save(df.sparkSession.sql(self.damage, rows=df), mode, batch_size)


def test_migrate_overwrites_target_and_saves_json_and_csv_reports(
    spark, table, reports
):
    target = table("target", [(9, "old")])
    result = migrate(
        spark, table("source", ROWS), target, reports, dry_run=False, run_id="7"
    )
    assert to_multiset(target.read(spark)) == to_multiset((*row, "7") for row in ROWS)
    assert re.fullmatch(
        r"validation_report_7_\d{8}T\d{6}Z\.json", Path(result.json_path).name
    )
    assert list(json.loads(Path(result.json_path).read_text()).items())[:4] == [
        ("run_id", "7"),
        ("nulls", {"id": 0, "text": 1}),
        ("schema_match", {"id": True, "text": True}),
        ("counts", {"source_count": 3, "target_count": 3, "diff": 0}),
    ]
    assert (
        Path(result.csv_path).read_text()
        == "metric,value\nsource_count,3\ntarget_count,3\ndiff,0\n"
    )


@pytest.mark.parametrize(
    "settings", [{}, {"dry_run": None}, {"dry_run": 0}, {"dry_run": "false"}]
)
def test_dry_run_is_enabled_unless_explicitly_false(spark, table, reports, settings):
    report = migrate(
        spark, table("source", ROWS), table("target"), reports, **settings
    ).report
    assert not table("target").exists(spark)
    assert (report.counts, report.rows_written, report.passed) == ((3, 0), 0, True)


def test_run_id_defaults_to_utc_start_time(spark, table, reports):
    start_time = utc_now().replace(microsecond=0)
    run = migrate(spark, table("source", ROWS), table("target"), reports).report.run
    assert start_time <= datetime.strptime(run.run_id, "%Y%m%d%H%M%S") <= utc_now()


def test_source_is_scanned_once(spark, table, reports):
    df, rows_read = with_row_counter(spark.range(5000, numPartitions=1))
    source = FrameSource("numbers", df)
    report = migrate(
        spark, source, table("target"), reports, dry_run=False, check_values=True
    ).report
    assert (rows_read.value, report.counts, report.passed) == (5000, (5000, 5000), True)


def test_retried_write_task_is_not_double_counted(spark, table, reports):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError(FAILURE_MESSAGE)

    class FlakyTable(FileTable):
        def _save(self, df, mode, batch_size):
            super()._save(
                df.mapInArrow(fail_first_attempt, df.schema), mode, batch_size
            )

    target = FlakyTable(table("target").path)
    report = migrate(
        spark, table("source", ROWS), target, reports, dry_run=False, partitions=2
    ).report
    assert (report.rows_written, report.counts, report.nulls) == (
        3,
        (3, 3),
        {"id": 0, "text": 1},
    )


@pytest.mark.parametrize(
    "name", ["source", "source/", "other/../source", "source/inner", "."]
)
def test_rejects_target_path_overlapping_source(spark, table, reports, name):
    source = table("source", ROWS)
    for source_variant in (source, FrameSource("derived", source.read(spark).limit(1))):
        with pytest.raises(ValueError, match="is the source"):
            migrate(spark, source_variant, table(name), reports, dry_run=False)
    assert to_multiset(source.read(spark)) == to_multiset(ROWS)


def test_reads_from_matches_source_file_but_not_sibling_paths(spark, table):
    source = table("one file.parquet")
    pq.write_table(pa.table({"id": [1]}), source.path)
    derived = FrameSource("derived", source.read(spark))
    assert derived.reads_from(spark, source)
    assert not derived.reads_from(spark, table("one file.parquet.copy"))


@pytest.mark.parametrize(
    ("damage", "diff", "mismatches"),
    [
        ("SELECT * FROM {rows} WHERE id > 1", 1, ["id", "text"]),
        ("SELECT int(id), text, _run_id FROM {rows}", 0, ["id"]),
        ("SELECT id, nullif(text, '') AS text, _run_id FROM {rows}", 0, ["text"]),
    ],
)
def test_corruption_is_reported_without_raising(
    spark, table, reports, damage, diff, mismatches
):
    target = CorruptingTable(table("target").path, damage=damage)
    report = migrate(
        spark, table("source", ROWS), target, reports, dry_run=False, check_values=True
    ).report
    assert (report.counts.diff, report.mismatches, report.passed) == (
        diff,
        mismatches,
        False,
    )


def test_append_validation_excludes_previous_runs(spark, table, reports):
    source = table("source", ROWS)
    target = table("target")
    for run_id in "12":
        report = migrate(
            spark, source, target, reports, dry_run=False, mode="append", run_id=run_id
        ).report
    assert (report.counts, report.passed, target.read(spark).count()) == (
        (3, 3),
        True,
        6,
    )


def test_skipped_write_still_validates_source_and_target(spark, table, reports):
    report = migrate(
        spark,
        table("source", ROWS),
        table("target", []),
        reports,
        dry_run=False,
        mode="ignore",
    ).report
    assert (report.rows_written, report.counts, report.passed) == (0, (3, 0), False)


def test_incremental_migration_is_idempotent(spark, table, reports):
    source_and_target = table("source", ROWS), table("target")
    runs = [
        migrate_new_rows(
            spark, *source_and_target, reports, rising="id", dry_run=False, run_id="1"
        )[0]
        for _ in range(2)
    ]
    assert [(run.report.rows_written, run.report.passed) for run in runs] == [
        (3, True),
        (0, True),
    ]


def test_failed_run_logs_error_and_writes_no_report(spark, table, reports, caplog):
    source = table("source", ROWS)
    target = table("target", [(9, "old")])
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        failing_source = FrameSource(
            "broken", inject_task_failure(source.read(spark), F.col("id") == 3)
        )
        migrate(spark, failing_source, target, reports, dry_run=False, partitions=None)
    assert caplog.records[-1].levelname == "ERROR"
    assert not Path(reports.folder).exists()
    assert migrate(
        spark, source, target, reports, dry_run=False, run_id="2"
    ).report.passed
    assert to_multiset(target.read(spark)) == to_multiset((*row, "2") for row in ROWS)


def test_range_migration_resumes_after_failure(spark, table, reports):
    rows = [(None, "first"), *[(i, "x") for i in range(30)]]
    source = table("source", rows)
    checkpoints = table("ledger")
    target = PartitionedTable(
        table("target").path, partitioning=KeyRanges("id", [9, 19])
    )
    failing_expr = F.when(F.col("id") == 15, F.raise_error(FAILURE_MESSAGE)).otherwise(
        F.col("text")
    )
    failing_source = FrameSource(
        "source", source.read(spark).withColumn("text", failing_expr)
    )
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        migrate_by_ranges(
            spark,
            failing_source,
            target,
            reports,
            checkpoints,
            run_id="1",
            indexed=True,
        )
    committed_files = list_data_files(target.path)
    assert checkpoints.read(spark).count() == 2

    with pytest.raises(ValueError, match="partitioning"):
        migrate_by_ranges(
            spark,
            source,
            target.partitioned(KeyRanges("id", [10])),
            reports,
            checkpoints,
            run_id="1",
        )
    reopened_target = table("target").as_stored(spark)
    report = migrate_by_ranges(
        spark,
        source,
        reopened_target,
        reports,
        checkpoints,
        run_id="1",
        check_values=True,
    ).report
    assert (report.rows_written, report.passed) == (31, True)
    assert committed_files < list_data_files(target.path)
    assert to_multiset(target.read(spark)) == to_multiset((*row, "1") for row in rows)


def test_unindexed_source_is_scanned_once_per_call_regardless_of_chunk_count(
    spark, table, reports
):
    class FailingTable(PartitionedTable):
        def replace_partitions(self, df, labels):
            return super().replace_partitions(
                inject_task_failure(df, F.col("id") == 25), labels
            )

    (df, rows_read), ranges = with_row_counter(
        spark.range(50, numPartitions=2)
    ), KeyRanges("id", [9, 19, 29, 39])
    source = FrameSource("numbers", df)
    target = table("target").partitioned(ranges)
    checkpoints = table("ledger")
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        migrate_by_ranges(
            spark,
            source,
            FailingTable(target.path, partitioning=ranges),
            reports,
            checkpoints,
            run_id="1",
        )
    assert (rows_read.value, checkpoints.read(spark).count()) == (50, 4)
    report = migrate_by_ranges(
        spark, source, target, reports, checkpoints, run_id="1", check_values=True
    ).report
    assert (rows_read.value, report.counts, report.rows_written, report.passed) == (
        100,
        (50, 50),
        50,
        True,
    )


def test_gated_migration_publishes_only_if_validation_passes(spark, table, reports):
    class CorruptingVersionedTable(VersionedTable):
        def draft(self, spark):
            return CorruptingTable(
                super().draft(spark).path,
                damage="SELECT id, nullif(text, '') AS text FROM {rows}",
            )

    source = table("source", ROWS)
    target = table("target").versioned()
    reports.history = table("history")
    target.write(create_small_df(spark, [(9, "old")], "id bigint, text string"))
    result = migrate_gated(
        spark, source, CorruptingVersionedTable(target.path), reports, dry_run=False
    )
    assert (
        result.report.mismatches,
        json.loads(Path(result.json_path).read_text())["passed"],
    ) == (["text"], False)
    assert migrate_gated(spark, source, target, reports).report.passed
    assert target.read(spark).collect() == [(9, "old")]
    migrate_gated(spark, source, target, reports, dry_run=False, run_id="2")
    assert to_multiset(target.read(spark)) == to_multiset((*row, "2") for row in ROWS)
    assert kpis.rows_migrated(reports.history.read(spark)).collect() == [(3, 1, 1)]


def test_value_check_detects_values_swapped_between_rows(spark, table, reports):
    source = table("source", [(1, "a"), (2, "b")])
    swapped = table("swapped", [(1, "b"), (2, "a")])
    report = validate(spark, source, swapped, reports, check_values=True).report
    assert (report.value_match, report.rows_match, report.passed) == (
        {"id": True, "text": True},
        False,
        False,
    )
    reordered = table(
        "reordered", [("b", 0, 2), ("a", 0, 1)], "text string, extra int, id bigint"
    )
    assert validate(spark, source, reordered, reports, check_values=True).report.passed


def test_validation_is_not_counted_as_migration_with_legacy_history_schema(
    spark, table, reports
):
    store = ReportStore(reports.folder, table("history"))
    source = table("source", ROWS)
    migrate(spark, source, table("target"), store, dry_run=False)
    store.history.rewrite(store.history.read(spark).drop("check_only"))
    validate(spark, table("other", ROWS), table("absent"), store)
    assert kpis.rows_migrated(store.history.read(spark)).collect() == [(3, 1, 1)]
    assert to_multiset(
        kpis.latest_diffs(store.history.read(spark)).select("diff")
    ) == to_multiset([(0,), (3,)])


def test_range_migration_batches_ranges_into_chunks(spark, table, reports):
    rows = [(None, "first"), *[(i, "x") for i in range(8) if i != 3]]
    target = table("target").partitioned(KeyRanges("id", list(range(6))))
    checkpoints = table("ledger")
    target.write(
        create_small_df(
            spark, [(3, "stale", "0")], "id bigint, text string, _run_id string"
        )
    )
    report = migrate_by_ranges(
        spark, table("source", rows), target, reports, checkpoints, run_id="1", chunks=2
    ).report
    assert (report.rows_written, checkpoints.read(spark).count()) == (8, 2)
    assert to_multiset(target.read(spark)) == to_multiset((*row, "1") for row in rows)


def test_migrate_all_continues_after_table_failure(spark, table, reports):
    tables = {
        "absent": (table("absent"), table("a")),
        "sound": (table("sound", ROWS), table("b")),
        "lossy": (
            table("sound"),
            CorruptingTable(
                table("c").path, damage="SELECT * FROM {rows} WHERE id > 1"
            ),
        ),
    }
    outcomes_df = migrate_all(spark, tables, reports, at_once=2, dry_run=False)
    assert [row.outcome for row in outcomes_df.collect()] == [
        "error",
        "passed",
        "failed",
    ]


def test_change_log_replay_makes_live_snapshot_consistent(spark, table):
    changes = [
        (1, 1, "a1"),
        (2, 2, "b2"),
        (3, 1, "a3"),
        (4, 4, None),
        (5, None, "no key"),
    ]
    inconsistent_source = table("source", [(1, "a0"), (2, "b2"), (3, "c0")])
    change_log = table("log", changes, "seq bigint, id bigint, text string")
    snapshot, high_watermark = LiveCopy(spark, inconsistent_source).catch_up(
        change_log, ["id"], "seq"
    )
    change_log.write(
        create_small_df(
            spark, [(6, 3, "after the cut")], change_log.read(spark).schema
        ),
        "append",
    )
    inconsistent_source.write(spark.range(1), "overwrite")
    assert (high_watermark, to_multiset(snapshot.read(spark))) == (
        5,
        to_multiset([(1, "a3"), (2, "b2"), (3, "c0"), (4, None)]),
    )


def test_missing_target_is_reported_as_having_no_rows_or_columns(spark, table, reports):
    report = validate(spark, table("source", ROWS), table("target"), reports).report
    assert (report.counts, report.schema_match) == (
        (3, 0),
        {"id": False, "text": False},
    )


def test_analyses_read_migration_history_reports_and_logs(
    spark, table, reports, caplog
):
    caplog.set_level(logging.INFO, "tableferry")
    store = ReportStore(reports.folder, table("history"))
    source = table("source", ROWS)
    for dry_run in (True, False, False):
        migrate(spark, source, table("target"), store, dry_run=dry_run, run_id="same")

    assert kpis.rows_migrated(store.history.read(spark)).collect() == [(6, 2, 1)]
    report_files_df = read_whole_files(spark, store.folder).withColumn(
        "worker_id", F.lit(1)
    )
    assert [row.verdict for row in audit_file_pairs(report_files_df).collect()] == [
        "ok"
    ] * 3
    log_lines = [
        (1, line_no, logging.Formatter(LINE_FORMAT).format(record))
        for line_no, record in enumerate(caplog.records)
    ]
    runs_df = logs.summarize_run_outcomes(
        create_small_df(
            spark, log_lines, "worker_id int, line_no int, line_text string"
        )
    )
    assert to_multiset(runs_df.select("outcome", "rows_written")) == to_multiset(
        [("finished", 0), ("finished", 3), ("finished", 3)]
    )
