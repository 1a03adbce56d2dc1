"""Utilities for working with the caller's Spark session."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without scanning the data. It is rough, so use it only for tuning."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, taken as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session configs, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def session_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Like :func:`session_settings`, but only for configs that aren't already set."""
    return session_settings(spark, _filter_unset_settings(spark, defaults))


def set_defaults(spark: SparkSession, defaults: Mapping[str, object]) -> None:
    """Like :func:`session_defaults`, but never reverted, since lazy DataFrames read configs at execution time."""
    for name, value in _filter_unset_settings(spark, defaults).items():
        spark.conf.set(name, value)


def _filter_unset_settings(
    spark: SparkSession, defaults: Mapping[str, object]
) -> dict[str, object]:
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
