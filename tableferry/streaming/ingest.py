"""Streaming versions of the copy, upsert and CSV load jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tableferry.functions.columns import column, columns, sum_or_zero
from tableferry.operators import records
from tableferry.operators.audit import with_run_id
from tableferry.operators.reconcile import MONEY_TYPE
from tableferry.operators.records import RecordFormat
from tableferry.operators.upsert import (
    has_non_null_key,
    get_latest_per_key,
    overlay_newer,
)
from tableferry.orders import ORDER_FORMAT
from tableferry.plans.loading import converted_records
from tableferry.scratch import materialize
from tableferry.session import as_struct, create_small_df
from tableferry.sources.table import Table
from tableferry.sources.text_files import (
    FileIdExtractor,
    TextFiles,
    by_path,
    tune_for_small_files,
    read_raw_lines,
)
from tableferry.streaming.repeats import deduplicate_stream
from tableferry.streaming.runner import BatchTable, StreamRunner

LAST_SEQUENCE = "last_seq"
_BATCH_LOG_SCHEMA = "run_id string, rows_written bigint"


def copy_stream(
    rows: DataFrame,
    target: BatchTable,
    batch_log: BatchTable,
    runner: StreamRunner,
    *,
    identity: Sequence[str],
    run_id: str,
) -> StreamingQuery:
    """Deduplicate a stream, append it to ``target`` with the run ID, and log each batch's row count.

    The ``identity`` columns form the deduplication key. Only those columns are kept in the state store.
    """
    output_df = with_run_id(deduplicate_stream(rows, identity), run_id)
    target.ensure(rows.sparkSession, output_df.schema)
    batch_log.ensure(rows.sparkSession, _BATCH_LOG_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows_written = target.append(batch_df, batch_id)
        batch_log.append(
            create_small_df(
                batch_df.sparkSession, [(run_id, rows_written)], _BATCH_LOG_SCHEMA
            ),
            batch_id,
        )

    return runner.start(output_df, write_batch)


def upsert_stream(
    changes: DataFrame,
    table: Table,
    rejects: BatchTable,
    runner: StreamRunner,
    *,
    keys: Sequence[str],
    sequence: str,
) -> StreamingQuery:
    """Upsert a change stream into ``table``, handling late, out-of-order and duplicate changes.

    The table's ``last_seq`` column holds the highest ``sequence`` applied to each row. Older changes
    are ignored, so no state is needed outside the table. Rows with a null key go to ``rejects``.
    """
    column_names = table.schema(changes.sparkSession).names
    rejects.ensure(changes.sparkSession, changes.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejects.append(batch_df.filter(~has_non_null_key(keys)).distinct(), batch_id)
        valid_df = (
            batch_df.filter(has_non_null_key(keys))
            .withColumn(LAST_SEQUENCE, column(sequence))
            .select(columns(column_names))
        )
        latest_df = materialize(get_latest_per_key(valid_df, keys, [LAST_SEQUENCE]))
        table.patch(latest_df, keys, partial(overlay_newer, version=LAST_SEQUENCE))

    return runner.start(changes, upsert_batch)


def intake_csv(
    spark: SparkSession,
    landing: str,
    runner: StreamRunner,
    *,
    staging: BatchTable,
    quarantine: BatchTable,
    ledger: BatchTable,
    record_format: RecordFormat = ORDER_FORMAT,
    control_column: str = "amount",
    file_id: FileIdExtractor = by_path,
) -> StreamingQuery:
    """Validate each new CSV file in ``landing`` once, staging valid records and quarantining invalid ones.

    ``ledger`` gets one row per file with both record counts and the sum of ``control_column``. Move a
    file, or the directory containing all its chunks, into ``landing`` only after it is fully written.
    """
    lines_df = read_raw_lines(spark.readStream, landing)
    sum_column = f"{control_column}_sum"
    file_id_schema = lines_df.select(file_id(F.col("path")).alias("file_id")).schema
    for table, fields in (
        (staging, [*as_struct("line_no bigint"), *record_format.fields]),
        (quarantine, as_struct("line_no bigint, line_text string, reason string")),
        (
            ledger,
            as_struct(
                f"good_records bigint, bad_records bigint, `{sum_column}` {MONEY_TYPE}"
            ),
        ),
    ):
        table.ensure(spark, StructType([*file_id_schema, *fields]))

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        text_files = TextFiles(batch_df, file_id, record_format.strip_bom)
        parsed_df = converted_records(text_files, record_format)
        staging.append(records.get_valid_records(parsed_df), batch_id)
        quarantine.append(records.bad_records(parsed_df), batch_id)
        is_valid = F.col("reason").isNull()
        file_stats_df = parsed_df.groupBy("file_id").agg(
            F.count_if(is_valid).alias("good_records"),
            F.count_if(~is_valid).alias("bad_records"),
            sum_or_zero(F.when(is_valid, F.col("fields")[control_column]))
            .cast(MONEY_TYPE)
            .alias(sum_column),
        )
        ledger.append(
            text_files.file_ids().join(file_stats_df, "file_id", "left").fillna(0),
            batch_id,
        )

    with tune_for_small_files(spark):
        return runner.start(lines_df, ingest_batch)
