"""Shared fixtures: a local Spark session and the test datasets."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tableferry import scratch
from tableferry.operators import graph, ordered, skew
from tableferry.reports import ReportStore
from tableferry.session import create_small_df
from tableferry.sources.file_table import FileTable
from tests import awkward_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        # Allow one retry per task to mimic a cluster.
        SparkSession.builder.master("local[*, 2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a time zone with DST to verify that results don't depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Allow tests to override spark.checkpoint.dir.
        .config("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(base_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory, small_data) -> str:
    return _write_tables(
        tmp_path_factory.mktemp("awkward"), small_data, awkward_tables.ROWS_BY_TABLE
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, small_data) -> str:
    return _write_tables(tmp_path_factory.mktemp("empty"), small_data, {})


@pytest.fixture(params=["small_data", "awkward_data", "empty_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


def _write_tables(
    output_dir: Path, reference_dir: str, rows_by_table: Mapping[str, list[tuple]]
) -> str:
    """Write one Parquet file per reference table, using its schema and the given rows (empty if omitted)."""
    for path in Path(reference_dir).glob("*.parquet"):
        schema = pq.read_schema(path)
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(path.stem, [])
        ]
        pq.write_table(pa.Table.from_pylist(records, schema), output_dir / path.name)
    return str(output_dir)


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory for named Parquet tables. If rows is None, the table is not written to disk."""

    def make_table(
        name: str,
        rows: list[tuple] | None = None,
        schema: str = "id bigint, text string",
    ) -> FileTable:
        file_table = FileTable(str(tmp_path / name))
        if rows is not None:
            file_table.write(create_small_df(spark, rows, schema).coalesce(1))
        return file_table

    return make_table


@pytest.fixture
def reports(tmp_path) -> ReportStore:
    return ReportStore(str(tmp_path / "reports"))


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the code paths for very large ones."""
    monkeypatch.setattr(ordered, "SMALLEST_SEGMENT", 2)
    monkeypatch.setattr(ordered, "SAMPLES_PER_SEGMENT", 2)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the minimum block size so that even a small graph is partitioned into several blocks."""
    monkeypatch.setattr(graph, "SMALLEST_BLOCK", 25)


@pytest.fixture
def stored_rows(monkeypatch) -> list[int]:
    """Record the row count of each materialized intermediate result."""
    row_counts, original_store = [], scratch._stored

    def store_and_count(*args):
        stored_df = original_store(*args)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "_stored", store_and_count)
    return row_counts
