"""Query registry for the CLI."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tableferry.queries import (
    catalog,
    database,
    estimates,
    forecasts,
    history,
    loading,
    migration,
    reconciliation,
    repair,
    streams,
    validation,
    worker_files,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (migration, database, loading, repair, streams)
_ANALYSIS_MODULES = (
    validation,
    reconciliation,
    estimates,
    history,
    catalog,
    worker_files,
    forecasts,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (*_JOB_MODULES, *_ANALYSIS_MODULES)
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
