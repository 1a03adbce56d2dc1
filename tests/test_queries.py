"""Tests comparing each deterministic query with its reference SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from tableferry.queries import (
    catalog,
    history,
    loading,
    reconciliation,
    repair,
    worker_files,
)
from tableferry.queries.listing import all_queries

# Queries that split large groups into segments or salt a join when their input is large.
SIZE_DEPENDENT_QUERIES = [
    loading.upsert_load_counts,
    loading.load_orders_csv,
    reconciliation.checksum_drilldown,
    reconciliation.missing_key_ranges,
    reconciliation.amount_distribution_gap,
    repair.target_order_history,
    history.run_failure_streaks,
    history.null_rate_jumps,
    history.source_count_anomalies,
    history.overlapping_runs,
    history.source_load_peaks,
    history.throughput_by_settings,
    catalog.catalog_schema_check,
    catalog.catalog_schema_drift,
    catalog.catalog_migration_plan,
    worker_files.log_entries_import,
    worker_files.log_retry_chains,
    worker_files.log_stage_durations,
    worker_files.log_error_summary,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []
