"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tableferry.files import ManagedFolder, make_folder
from tableferry.session import session_defaults

# Shuffle files aren't needed once a result is materialized. By default, Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str | None:
    """The library's folder under ``spark.checkpoint.dir``, or None if the session names no such folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    return f"{root.rstrip('/')}/tableferry" if root else None


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root: :func:`get_checkpoint_root`, falling back to a warehouse subfolder in local mode."""
    if root := get_checkpoint_root(spark):
        return root
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tableferry-scratch"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the scratch root and return its path. It is deleted when the application exits."""
    folder = ManagedFolder(spark, get_scratch_root(spark), label)
    make_folder(spark, folder.path)
    folder.remove_on_exit()
    return folder.path


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute the DataFrame once, write it as Parquet and return the materialized copy.

    This truncates lineage and gives the optimizer accurate size statistics. The copy is deleted when
    the enclosing :func:`scratch_scope` exits, or at application exit if there is no scope.
    """
    return _stored(rows, _scope.get(), partition_by)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("metric")))
    return materialized_df, observation.get["metric"]


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything materialized inside the block on exit.

    DataFrames that depend on those copies can't be used afterwards. Yields a function that
    materializes a DataFrame in the parent scope, so that it outlives the block.
    """
    parent_scope, folders = _scope.get(), []
    token = _scope.set(folders)
    try:
        yield lambda rows: _stored(rows, parent_scope)
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def _stored(
    rows: DataFrame, scope: list[ManagedFolder] | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = rows.sparkSession
    folder = ManagedFolder(spark, get_scratch_root(spark), "step")
    if scope is not None:
        scope.append(folder)
    with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(folder.path, partitionBy=list(partition_by))
    if scope is None:
        folder.remove_on_exit()
    return spark.read.schema(rows.schema).parquet(folder.path)
