"""Tests for the physical plan properties that determine how the analysis queries scale."""

from __future__ import annotations

import pytest

from tableferry.queries import (
    estimates,
    history,
    reconciliation,
    repair,
    validation,
    worker_files,
)
from tableferry.session import session_settings
from tests.support import get_physical_plan

# Maximum (file scans, hash-partitioned shuffles) allowed for each query.
PLAN_BUDGETS = {
    validation.null_counts: (1, 0),
    validation.value_rule_checks: (1, 0),
    validation.column_type_fit: (1, 0),
    validation.null_patterns: (2, 1),
    reconciliation.reconcile_orders: (2, 2),
    reconciliation.reconcile_columns: (2, 2),
    reconciliation.reconcile_whole_rows: (2, 1),
    reconciliation.reconcile_range_checksums: (2, 1),
    reconciliation.reconcile_control_totals: (2, 2),
    reconciliation.reconcile_customers: (2, 2),
    repair.target_order_history: (1, 2),
    history.kpi_rowcount_diff: (1, 1),
    history.kpi_nulls_by_column: (1, 2),
    worker_files.log_run_outcomes: (1, 3),
    estimates.approx_distinct_compare: (2, 1),
    estimates.approx_amount_quantiles: (2, 1),
}


@pytest.mark.parametrize("query", PLAN_BUDGETS, ids=lambda query: query.__name__)
def test_scans_and_shuffles_stay_within_budget(spark, small_data, query):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(query(spark, small_data))
    max_scans, max_shuffles = PLAN_BUDGETS[query]
    assert plan.count("FileScan") <= max_scans
    assert plan.count("Exchange hashpartitioning") <= max_shuffles
    assert not any(
        operator in plan
        for operator in ("Python", "CartesianProduct", "NestedLoop", "Broadcast")
    )


def test_history_scan_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_physical_plan(history.kpi_rows_migrated(spark, small_data))
    assert "column_checks" not in plan
    assert "EqualTo(dry_run," in plan
