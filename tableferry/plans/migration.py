"""Table migration jobs: read the source, add the run id, write the target, then validate and report."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.columns import column, columns
from tableferry.operators.audit import RUN_ID, make_run_id, with_run_id
from tableferry.operators.checks import ExpectedSchema, TableMetrics, column_types
from tableferry.operators.skew import spread
from tableferry.operators.upsert import has_non_null_key, get_latest_per_key, overlay
from tableferry.plans.validation import get_checksum_columns, finalize_run
from tableferry.reports import Report, ReportStore, Run, SavedReport, utc_now
from tableferry.run_log import ROWS_WRITTEN, log, logged_run
from tableferry.scratch import materialize
from tableferry.session import create_small_df
from tableferry.sources.file_table import VersionedTable
from tableferry.sources.table import BATCH_SIZE, FrameSource, Source, Table

DEFAULT_NUM_PARTITIONS = 8


def migrate(
    spark: SparkSession,
    source: Source,
    target: Table,
    reports: ReportStore,
    *,
    dry_run: bool = True,
    mode: str = "overwrite",
    partitions: int | None = DEFAULT_NUM_PARTITIONS,
    batch_size: int = BATCH_SIZE,
    spread_by: str | None = None,
    where: Column | None = None,
    expected_schema: ExpectedSchema | None = None,
    check_values: bool = False,
    publish: Callable[[], None] | None = None,
    run_id: str | None = None,
) -> SavedReport:
    """Copy source rows to the target, tagged with a run id, then validate the result and save the report.

    The source is scanned once. Row and null counts are collected during the write, so the report
    describes exactly what was sent to the target. The whole target is then scanned once.

    :param dry_run: Data is written only if this is exactly ``False``. A dry run checks the source and
        saves the report without reading or writing the target.
    :param mode: The save mode. With ``append``, only the target rows from this run are validated.
    :param partitions: The number of write partitions. None keeps the source partitioning and avoids a shuffle.
    :param batch_size: The number of rows per batch, for targets that are written in batches.
    :param spread_by: The column to repartition by; see :func:`~tableferry.operators.skew.spread`.
    :param where: Copy only the rows that match this predicate. It is pushed down to the source.
    :param expected_schema: The expected target columns and types. Defaults to the source schema.
    :param check_values: Also compare per-column and whole-row checksums. Requires no extra scan.
    :param publish: A callback that publishes the target. If set, the target is treated as a draft and null
        counts must also match. Called when a real run passes, before the report is saved; see :func:`migrate_gated`.
    :param run_id: Defaults to the UTC start time, formatted as ``yyyyMMddHHmmss``.
    """
    run = Run.start(
        source.name,
        run_id,
        dry_run=dry_run is not False,
        partitions=partitions,
        batch_size=batch_size,
    )
    source_filter = F.lit(True) if where is None else where
    with logged_run(source.name, source.secrets() + target.secrets()):
        check_not_self_copy(spark, source, target)
        log.info("Stamping rows: run_id=%s", run.run_id)
        log.info("Writing target: dry_run=%s", run.dry_run)
        if run.dry_run:
            source_metrics, rows_written = source.measure(spark, source_filter), 0
        else:
            source_metrics, rows_written = _write_with_metrics(
                source.read_where(spark, source_filter),
                target,
                run,
                mode,
                spread_by,
                check_values,
            )
        log.info("Source rows: %d", source_metrics.rows)
        log.info("%s: %d", ROWS_WRITTEN, rows_written)

        log.info("Validating")
        target_filter = (
            (F.col(RUN_ID) == run.run_id) & source_filter
            if mode == "append"
            else F.lit(True)
        )
        target_metrics = (
            TableMetrics()
            if run.dry_run
            else target.measure(spark, target_filter, list(source_metrics.checksums))
        )
        expected_types = column_types(
            source_metrics.types if expected_schema is None else expected_schema
        )
        report = Report(
            run,
            expected_types,
            source_metrics,
            target_metrics,
            rows_written,
            gated=publish is not None,
        )
        if report.withheld:
            log.warning("Copy withheld: %s", target.name)
        elif publish and not run.dry_run:
            publish()
        return finalize_run(spark, report, reports)


def migrate_gated(
    spark: SparkSession,
    source: Source,
    target: VersionedTable,
    reports: ReportStore,
    **settings,
) -> SavedReport:
    """Overwrite the target only if the copy passes validation, including null counts (write-audit-publish).

    The copy is written and validated as a draft that is hidden from readers, then published atomically.
    If validation fails, the draft stays unpublished, its reports are saved and no error is raised.
    ``settings`` are passed to :func:`migrate`.
    """
    check_not_self_copy(spark, source, target)
    draft = target.draft(spark)
    publish = partial(target.publish, spark, draft)
    return migrate(
        spark, source, draft, reports, mode="overwrite", publish=publish, **settings
    )


def check_not_self_copy(spark: SparkSession, source: Source, target: Table) -> None:
    """Raise an error if writing the target would destroy the source."""
    if source.reads_from(spark, target):
        raise ValueError(
            f"The target {target.name} is the source, or shares its storage"
        )


def _write_with_metrics(
    df: DataFrame,
    target: Table,
    run: Run,
    mode: str,
    spread_by: str | None,
    check_values: bool,
) -> tuple[TableMetrics, int]:
    """Write ``df`` with the run id, and return its metrics and the number of rows written.

    Metrics are observed during the write. They are recomputed in a separate scan if the write was
    skipped or the observed row count differs from the number of rows written.
    """
    observation = Observation()
    checksum_cols = get_checksum_columns(df.schema, check_values)
    metric_exprs = TableMetrics.aggregates(df.schema, checksum_cols)
    observed_df = spread(df, run.partitions, spread_by).observe(
        observation, *metric_exprs
    )
    write_result = target.write(
        with_run_id(observed_df, run.run_id), mode, run.batch_size
    )
    if write_result.skipped or observation.get["row_count"] != write_result.rows:
        return TableMetrics.of(df, checksum_cols), write_result.rows
    return (
        TableMetrics.from_results(df.schema, observation.get, checksum_cols),
        write_result.rows,
    )


def migrate_new_rows(
    spark: SparkSession,
    source: Source,
    target: Table,
    reports: ReportStore,
    *,
    rising: str,
    **settings,
) -> tuple[SavedReport, Column]:
    """Incrementally append source rows above the target's high-water mark for the ``rising`` column.

    Returns the report and the predicate that selects those rows. ``settings`` are passed to :func:`migrate`.
    """
    high_water_mark = (
        target.read(spark).agg(F.max(column(rising))).first()[0]
        if target.exists(spark)
        else None
    )
    is_new = (
        F.lit(True) if high_water_mark is None else column(rising) > high_water_mark
    )
    return (
        migrate(
            spark, source, target, reports, mode="append", where=is_new, **settings
        ),
        is_new,
    )


def migrate_all(
    spark: SparkSession,
    tables: Mapping[str, tuple[Source, Table]],
    reports: ReportStore,
    *,
    at_once: int = 1,
    run_id: str | None = None,
    **settings,
) -> DataFrame:
    """Migrate named (source, target) pairs under one run id, continuing if a table fails.

    Up to ``at_once`` tables are copied concurrently, which improves cluster utilization for small tables.
    Returns one row per ``table_name``, with an ``outcome`` of ``passed``, ``failed`` or ``error``.
    """
    run_id = run_id or make_run_id(utc_now())

    def migrate_table(name: str) -> tuple:
        try:
            report = migrate(
                spark, *tables[name], reports, run_id=run_id, **settings
            ).report
        except Exception:
            log.warning("Going on without table: %s", name)
            return name, "error", None, None, None, None
        outcome = "passed" if report.passed else "failed"
        return (
            name,
            outcome,
            len(report.source.types),
            *report.counts,
            sum(report.source.nulls.values()),
        )

    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(migrate_table), name)
            for name in tables
        ]
    schema = """
        table_name string, outcome string, column_count int, source_count bigint, target_count bigint,
        null_values bigint
    """
    return create_small_df(spark, [future.result() for future in futures], schema)


class LiveCopy:
    """A consistent snapshot of a table that is receiving concurrent upserts.

    A parallel scan of a live table reads each partition at a different time. Writers must therefore
    append their changes to a change log, ordered by its ``sequence`` column, before applying them. The
    table is scanned once, and the latest log entry is then taken as the cutoff. Every change the scan
    could have seen is at or before that cutoff, so replaying the log over the scan gives the exact table
    state as of the cutoff. Changes applied before the scan began may be pruned from the log.

    The source must support reads during writes: use a database table or a ``VersionedTable``.
    """

    def __init__(self, spark: SparkSession, source: Source):
        """Scan and materialize the source without pausing writers."""
        self._source = source
        self._scanned = materialize(source.read(spark))

    def catch_up(
        self, change_log: Source, keys: Sequence[str], sequence: str
    ) -> tuple[Source, int | None]:
        """Replay the change log up to its latest entry.

        Returns a source for :func:`migrate` that is isolated from later writes, and the cutoff sequence number.
        """
        change_log_df = change_log.read(self._scanned.sparkSession)
        cutoff = change_log_df.agg(F.max(column(sequence))).first()[0]
        changes_df = get_latest_per_key(
            change_log_df.filter(
                has_non_null_key(keys) & (column(sequence) <= F.lit(cutoff))
            ),
            keys,
            [sequence],
        )
        snapshot_df = overlay(
            self._scanned,
            materialize(changes_df.select(columns(self._scanned.columns))),
            keys,
        )
        return (
            FrameSource(
                self._source.name, snapshot_df, origins=(self._source, change_log)
            ),
            cutoff,
        )
