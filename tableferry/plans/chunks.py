"""Resumable migration of large tables in checkpointed chunks of key ranges."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from threading import Lock
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.audit import with_run_id
from tableferry.operators.checks import TableMetrics
from tableferry.plans.migration import check_not_self_copy
from tableferry.plans.validation import get_checksum_columns, finalize_run
from tableferry.reports import Report, ReportStore, Run, SavedReport
from tableferry.run_log import ROWS_WRITTEN, log, logged_run
from tableferry.scratch import materialize, scratch_scope
from tableferry.session import create_small_df
from tableferry.sources.file_table import PartitionedTable
from tableferry.sources.jdbc_table import JdbcTable
from tableferry.sources.partitioning import NULL_PARTITION_LABEL, KeyRanges
from tableferry.sources.table import Source, Table

LEDGER_SCHEMA = "run_id string, chunk string, rows_written bigint"
DEFAULT_NUM_CHUNKS = 16

_CHUNK = "_chunk"


class _Chunk(NamedTuple):
    name: str
    labels: list[str]
    condition: Column


@scratch_scope()
def migrate_by_ranges(
    spark: SparkSession,
    source: Source,
    target: PartitionedTable,
    reports: ReportStore,
    ledger: Table,
    *,
    run_id: str,
    chunks: int = DEFAULT_NUM_CHUNKS,
    at_once: int = 4,
    check_values: bool = False,
    indexed: bool | None = None,
) -> SavedReport:
    """Overwrite and validate a range-partitioned target, copying up to ``at_once`` chunks concurrently.

    A chunk is a group of adjacent key ranges. Each chunk is read from the source, replaces its target
    partitions, and is then checkpointed in ``ledger``. Rerunning with the same ``run_id`` skips completed
    chunks. To resume, open the target with ``FileTable.as_stored``, which restores its range bounds.

    If the source is ``indexed`` or sorted by the key (assumed for JDBC tables), it is queried per chunk
    and recounted at the end. Otherwise it is scanned once per call, regardless of ``chunks``. That scan
    counts all rows and stages the rows of pending chunks, partitioned by chunk.
    """
    ranges = target.partitioning
    if not isinstance(ranges, KeyRanges):
        raise TypeError(f"{target.name} is not stored by key ranges")
    run = Run.start(source.name, run_id)
    with logged_run(source.name, source.secrets() + target.secrets()):
        check_not_self_copy(spark, source, target)
        schema = source.schema(spark)
        checksum_cols = get_checksum_columns(schema, check_values)
        target.recover(spark)
        target.ensure(
            spark, with_run_id(create_small_df(spark, [], schema), run_id).schema
        )
        target.claim(spark)
        ledger.ensure(spark, LEDGER_SCHEMA)
        completed = dict(
            ledger.read(spark)
            .filter(F.col("run_id") == run_id)
            .select("chunk", "rows_written")
            .collect()
        )
        planned = _plan_chunks(target, chunks)
        ledger_lock = Lock()
        pending = [chunk for chunk in planned if chunk.name not in completed]
        log.info(
            "Writing target: %d chunks, %d done before",
            len(planned),
            len(planned) - len(pending),
        )

        if isinstance(source, JdbcTable) if indexed is None else indexed:
            chunk_dfs, source_metrics = (
                source.read_where(spark, chunk.condition) for chunk in pending
            ), None
        else:
            chunk_dfs, source_metrics = _stage_chunks(
                source.read(spark), pending, checksum_cols
            )

        def copy_chunk(chunk: _Chunk, df: DataFrame) -> None:
            row_count = target.replace_partitions(with_run_id(df, run_id), chunk.labels)
            with ledger_lock:
                ledger.write(
                    create_small_df(
                        spark, [(run_id, chunk.name, row_count)], LEDGER_SCHEMA
                    ),
                    "append",
                )
                completed[chunk.name] = row_count

        with ThreadPoolExecutor(at_once) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(copy_chunk), *args)
                for args in zip(pending, chunk_dfs)
            ]
        for future in futures:
            future.result()
        rows_written = sum(completed[chunk.name] for chunk in planned)
        log.info("%s: %d", ROWS_WRITTEN, rows_written)

        log.info("Validating")
        source_metrics = source_metrics or source.measure(
            spark, F.lit(True), checksum_cols
        )
        target_metrics = target.measure(spark, F.lit(True), checksum_cols)
        return finalize_run(
            spark,
            Report(
                run, source_metrics.types, source_metrics, target_metrics, rows_written
            ),
            reports,
        )


def _plan_chunks(target: PartitionedTable, chunks: int) -> list[_Chunk]:
    ranges, planned = target.partitioning, []
    ranges_per_chunk = ceil(len(ranges.labels) / chunks)
    for start in range(0, len(ranges.labels), ranges_per_chunk):
        labels = ranges.labels[start : start + ranges_per_chunk]
        name = f"{target.folder(labels[0]).name}..{labels[-1]}"
        condition = ranges.holds(start, start + len(labels) - 1)
        # The first chunk also replaces the empty partition that stores the schema of an empty table.
        planned.append(
            _Chunk(
                name, labels if start else [*labels, NULL_PARTITION_LABEL], condition
            )
        )
    return planned


def _stage_chunks(
    df: DataFrame, chunks: Sequence[_Chunk], checksum_cols: Sequence[str]
) -> tuple[list[DataFrame], TableMetrics]:
    """Return a staged DataFrame per chunk and metrics for the entire input, using a single scan."""
    if not chunks:
        return [], TableMetrics.of(df, checksum_cols)
    observation = Observation()
    chunk_index = F.coalesce(
        *[F.when(chunk.condition, i) for i, chunk in enumerate(chunks)]
    )
    tagged_df = df.observe(
        observation, *TableMetrics.aggregates(df.schema, checksum_cols)
    ).withColumn(_CHUNK, chunk_index)
    staged_df = materialize(tagged_df.dropna(subset=_CHUNK), partition_by=[_CHUNK])
    chunk_dfs = [
        staged_df.filter(F.col(_CHUNK) == i).drop(_CHUNK) for i in range(len(chunks))
    ]
    return chunk_dfs, TableMetrics.from_results(
        df.schema, observation.get, checksum_cols
    )
