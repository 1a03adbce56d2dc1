"""Test helpers for comparing results and injecting failures."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILURE_MESSAGE = "failure made up for the test"


def comparable(value: object) -> object:
    """Normalize a value to a hashable form in which NaNs compare equal and floats are rounded."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{round(value, 9):.7g}")
    if isinstance(value, Mapping):
        return tuple(map(comparable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return value


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(
        map(comparable, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert actual_df.columns == expected.column_names
    assert to_multiset(actual_df) == to_multiset(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def inject_task_failure(df: DataFrame, condition: Column) -> DataFrame:
    """Pass rows through unchanged, but fail any task that processes a row matching ``condition``."""
    return df.filter(F.when(condition, F.raise_error(FAILURE_MESSAGE)).isNull())


def list_data_files(directory: str) -> set[Path]:
    """List the data files under a directory recursively. Each write generates new file names."""
    return set(Path(directory).rglob("part-*"))


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator incremented each time a row is computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def count_shuffled_rows(collected_df: DataFrame, column_name: str) -> int:
    """Count rows written by shuffles that include the column. Collect the DataFrame first, with AQE disabled."""

    def sum_shuffle_records(node) -> int:
        has_column = (
            node.nodeName() == "Exchange" and column_name in node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if has_column else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_records(collected_df._jdf.queryExecution().executedPlan())


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Count rows read by file scans. Collect the DataFrame first, with AQE disabled."""
    scans = collected_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
