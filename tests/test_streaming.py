"""Batch-by-batch tests of the streaming jobs, including crashes between writing a batch and committing it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tableferry.session import create_small_df
from tableferry.sources import partitioning
from tableferry.streaming.ingest import copy_stream, intake_csv, upsert_stream
from tableferry.streaming.monitors import monitor_arrivals, monitor_nulls
from tableferry.streaming.runner import BatchTable, StreamRunner
from tableferry.streaming.stalls import PAGE_TILES, STALL_TILES, monitor_stalls
from tests.awkward_tables import HEADER, make_timestamp, make_log_entry
from tests.support import FAILURE_MESSAGE, to_multiset, list_data_files

CHANGE_SCHEMA = "seq bigint, id bigint, text string"
LOG_LINE_SCHEMA = "worker_id bigint, line_no bigint, line_text string"


class CrashingRunner(StreamRunner):
    def start(self, stream_df, process_batch, mode="append"):
        def process_batch_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError(FAILURE_MESSAGE)

        return super().start(stream_df, process_batch_and_crash, mode)


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, folder: Path, schema: str):
        folder.mkdir()
        self.rows = spark.readStream.schema(schema).parquet(str(folder))
        self._folder = str(folder)

    def send(self, *rows: tuple) -> None:
        create_small_df(self.rows.sparkSession, rows, self.rows.schema).coalesce(
            1
        ).write.parquet(self._folder, "append")


@pytest.fixture
def catch_up(tmp_path):
    """Run a job until all available input is processed, optionally after an attempt that crashes."""

    def run_job(start_query: Callable, crash_first: bool = False) -> None:
        checkpoint = str(tmp_path / "checkpoint")
        if crash_first:
            with pytest.raises(StreamingQueryException, match=FAILURE_MESSAGE):
                start_query(CrashingRunner(checkpoint, partitions=2)).awaitTermination()
        start_query(StreamRunner(checkpoint, partitions=2)).awaitTermination()

    return run_job


def test_copy_stream_writes_each_row_exactly_once(spark, tmp_path, catch_up):
    source = FileStreamSource(spark, tmp_path / "in", CHANGE_SCHEMA)
    target = BatchTable(str(tmp_path / "target"))
    batch_log = BatchTable(str(tmp_path / "log"))
    job = partial(
        copy_stream, source.rows, target, batch_log, identity=["seq"], run_id="r"
    )
    source.send((1, 1, "a"), (1, 1, "a"))
    catch_up(job)
    source.send((1, 1, "a"), (2, 1, "a"), (0, None, None))
    catch_up(job, crash_first=True)
    assert to_multiset(target.read(spark).select("seq", "_run_id")) == to_multiset(
        [(0, "r"), (1, "r"), (2, "r")]
    )
    assert dict(batch_log.read(spark).select("batch_id", "rows_written").collect()) == {
        0: 1,
        1: 2,
    }


def test_long_running_and_scheduled_streams_share_state(spark, tmp_path, catch_up):
    source = FileStreamSource(spark, tmp_path / "in", CHANGE_SCHEMA)
    target = BatchTable(str(tmp_path / "target"))
    job = partial(
        copy_stream,
        source.rows,
        target,
        BatchTable(str(tmp_path / "log")),
        identity=["seq"],
        run_id="r",
    )
    source.send((1, 1, "a"))
    catch_up(job)
    source.send((1, 1, "a"), (2, 1, "b"))
    long_running_query = job(StreamRunner(str(tmp_path / "checkpoint"), "1 second"))
    try:
        long_running_query.processAllAvailable()
    finally:
        long_running_query.stop()
    source.send((1, 1, "a"), (2, 1, "b"), (3, 1, "c"))
    catch_up(job)
    assert to_multiset(target.read(spark).select("seq", "batch_id")) == to_multiset(
        [(1, 0), (2, 1), (3, 2)]
    )


def test_late_upsert_does_not_overwrite_newer_record(spark, tmp_path, table, catch_up):
    source = FileStreamSource(spark, tmp_path / "in", CHANGE_SCHEMA)
    rejects = BatchTable(str(tmp_path / "rejects"))
    items = table(
        "items",
        [(1, "stored", None), (2, "stored", None)],
        "id bigint, text string, last_seq bigint",
    )
    job = partial(
        upsert_stream, source.rows, items, rejects, keys=["id"], sequence="seq"
    )
    source.send((5, 1, None), (6, 3, "early"))
    catch_up(job)
    source.send((4, 1, "late"), (7, 3, "newer"), (8, None, "no key"))
    catch_up(job, crash_first=True)
    assert to_multiset(items.read(spark)) == to_multiset(
        [(1, None, 5), (2, "stored", None), (3, "newer", 7)]
    )
    assert rejects.read(spark).count() == 1


def test_csv_file_is_ingested_exactly_once(spark, tmp_path, catch_up):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    tables = {
        name: BatchTable(str(tmp_path / name))
        for name in ("staging", "quarantine", "ledger")
    }
    job = partial(intake_csv, spark, str(landing_dir), **tables)
    # The malformed record is synthetic test data.
    (landing_dir / "a.csv").write_text(f"{HEADER}\n1,1,2024-01-01,2,NEW\nbroken\n")
    catch_up(job, crash_first=True)
    (landing_dir / "b.csv").write_text(HEADER)
    catch_up(job)
    assert to_multiset(tables["ledger"].read(spark).drop("file_id")) == to_multiset(
        [(1, 1, 2, 0), (0, 0, 0, 1)]
    )
    assert [tables[name].read(spark).count() for name in ("staging", "quarantine")] == [
        1,
        1,
    ]


def test_late_row_updates_hourly_null_counts(spark, tmp_path, table, catch_up):
    source = FileStreamSource(
        spark, tmp_path / "in", "seq bigint, sent timestamp_ntz, text string"
    )
    result = table("result")
    job = partial(
        monitor_nulls,
        source.rows,
        result,
        names=["text"],
        time="sent",
        identity=["seq"],
    )
    source.send((1, make_timestamp(0), "a"), (2, make_timestamp(10**8), "b"))
    catch_up(job)
    source.send((1, make_timestamp(0), "a"), (3, make_timestamp(1), None))
    catch_up(job, crash_first=True)
    assert result.read(spark).orderBy("hour_start").select(
        "row_count", "null_count"
    ).collect() == [(2, 1), (1, 0)]


def test_reconciled_key_is_flagged_when_duplicate_arrives(
    spark, tmp_path, table, catch_up
):
    source, target = (
        FileStreamSource(spark, tmp_path / side, "id bigint")
        for side in ("source", "target")
    )
    job = partial(
        monitor_arrivals, source.rows, target.rows, table("unsettled"), keys=["id"]
    )
    source.send((1,), (2,))
    target.send((1,), (3,))
    catch_up(job)
    assert dict(table("unsettled").read(spark).select("id", "verdict").collect()) == {
        2: "missing",
        3: "extra",
    }
    source.send((3,))
    target.send((1,), (2,))
    catch_up(job, crash_first=True)
    assert table("unsettled").read(spark).collect() == [(1, 1, 2, "repeated")]


def test_late_log_line_retracts_stall(spark, tmp_path, table, catch_up):
    source = FileStreamSource(
        spark, tmp_path / "in", "worker_id bigint, line_no bigint, line_text string"
    )
    stalls = table("stalls")
    job = partial(monitor_stalls, source.rows, stalls, table("pages"))
    source.send(
        (1, 1, make_log_entry(0, "Validating")),
        (1, 900, make_log_entry(200, "Run finished")),
        (2, 1, make_log_entry(0, "Validating")),
    )
    catch_up(job)
    assert to_multiset(
        stalls.read(spark).select("worker_id", "silent_until")
    ) == to_multiset([(1, make_timestamp(200)), (2, None)])
    source.send((1, 400, make_log_entry(100, "Still validating")))
    catch_up(job, crash_first=True)
    assert to_multiset(
        stalls.read(spark).select("worker_id", "silent_until")
    ) == to_multiset([(2, None)])


def test_log_batch_does_not_rewrite_unaffected_tiles(spark, tmp_path, table, catch_up):
    source = FileStreamSource(
        spark, tmp_path / "in", "worker_id bigint, line_no bigint, line_text string"
    )
    stalls = table("stalls").partitioned(STALL_TILES)
    pages = table("pages").partitioned(PAGE_TILES)
    job = partial(monitor_stalls, source.rows, stalls, pages)
    source.send(
        (1, 1, make_log_entry(0, "old")),
        (1, 10**6, make_log_entry(500, "open")),
        (999, 1, make_log_entry(0, "other worker")),
    )
    catch_up(job)
    unaffected_file_sets = [
        list_data_files(output_table.folder(label).path)
        for output_table in (stalls, pages)
        for label in ("0_0", "896_0")
    ]
    source.send((1, 2 * 10**6, make_log_entry(501, "Run finished")))
    catch_up(job)
    assert to_multiset(
        stalls.read(spark).select("message", "silent_until")
    ) == to_multiset([("old", make_timestamp(500)), ("other worker", None)])
    assert all(
        files and files < list_data_files(str(tmp_path))
        for files in unaffected_file_sets
    )


def test_sparse_worker_ids_produce_bounded_file_count(spark, tmp_path, table, catch_up):
    source = FileStreamSource(spark, tmp_path / "in", LOG_LINE_SCHEMA)
    worker_ids = [i**5 for i in range(-20, 20)]
    stalls = table("stalls").partitioned(STALL_TILES)
    pages = table("pages").partitioned(PAGE_TILES)
    job = partial(monitor_stalls, source.rows, stalls, pages)
    # The log lines, including the duplicate, null, empty and truncated ones, are synthetic test data.
    log_lines = [
        (1, make_log_entry(0, "first")),
        (1, make_log_entry(0, "first")),
        (2, None),
        (3, ""),
        (4, "2024-01-01 00:0"),
    ]
    source.send(*[(worker_id, *line) for worker_id in worker_ids for line in log_lines])
    catch_up(job)
    source.send(
        *[
            (worker_id, 900, make_log_entry(500, "Run finished"))
            for worker_id in worker_ids
        ]
    )
    catch_up(job)
    assert to_multiset(stalls.read(spark)) == to_multiset(
        (worker_id, 1, "first", make_timestamp(0), make_timestamp(500))
        for worker_id in worker_ids
    )
    for output_table in (stalls, pages):
        assert (
            len(
                list_data_files(output_table.path)
                - list_data_files(
                    output_table.folder(partitioning.NULL_PARTITION_LABEL).path
                )
            )
            <= 8
        )


def test_tiles_are_split_as_stall_tables_grow(
    spark, tmp_path, table, catch_up, monkeypatch
):
    source = FileStreamSource(spark, tmp_path / "in", LOG_LINE_SCHEMA)
    worker_ids = [1, 1025, 2049]
    stalls = table("stalls").partitioned(STALL_TILES)
    pages = table("pages").partitioned(PAGE_TILES)
    job = partial(monitor_stalls, source.rows, stalls, pages)
    source.send(
        *[(worker_id, 1, make_log_entry(0, "open")) for worker_id in worker_ids]
    )
    catch_up(job)
    assert stalls.folder("0_0").read(spark).count() == 3
    monkeypatch.setattr(partitioning, "TILE_BYTES", 10)
    source.send((1025, 2, make_log_entry(1, "Run finished")))
    catch_up(job, crash_first=True)
    assert to_multiset(stalls.read(spark).select("worker_id")) == to_multiset(
        [(1,), (2049,)]
    )
    row_counts = [
        output_table.folder(label).read(spark).count()
        for output_table in (stalls, pages)
        for label in ("0_0", "2048_0")
    ]
    assert row_counts == [1, 1, 1, 1]


def test_existing_stall_table_preserves_non_wrapping_tile_layout(
    spark, tmp_path, table, catch_up
):
    source = FileStreamSource(spark, tmp_path / "in", LOG_LINE_SCHEMA)
    non_wrapping_tiles = replace(STALL_TILES, across=None)
    for worker_id, tiles in ((1, non_wrapping_tiles), (1025, STALL_TILES)):
        stalls = table("stalls").partitioned(tiles)
        source.send((worker_id, 1, make_log_entry(0, "open")))
        catch_up(partial(monitor_stalls, source.rows, stalls, table("pages")))
    assert [
        stalls.folder(label).read(spark).count() for label in ("0_0", "1024_0")
    ] == [1, 1]
