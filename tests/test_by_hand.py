"""Tests for queries on the edge-case tables. Expected rows were computed by hand, independently of any code."""

from __future__ import annotations

import pytest

from tableferry.queries import catalog, history, reconciliation, worker_files
from tests.awkward_tables import LARGE_INT, make_timestamp
from tests.support import to_multiset

EXPECTED = {
    reconciliation.reconcile_orders: [
        *[
            (order_id, "missing", 0, "")
            for order_id in (-LARGE_INT, 9, 10, 999, 2**31, LARGE_INT)
        ],
        *[(order_id, "changed", 1, "amount") for order_id in (-1, 2000, 2001)],
        (0, "repeated", 2, ""),
        (1, "changed", 1, "status"),
        (2, "changed", 2, "status"),
        (3, "changed", 1, "status"),
        (4, "changed", 4, "status"),
        (5, "changed", 2, "order_date,amount"),
        (7, "extra", 1, ""),
        (1000, "changed", 2, "customer_id,order_date"),
    ],
    reconciliation.reconcile_columns: [
        ("customer_id", 11, 10, 0, 1, 0),
        ("order_date", 11, 9, 0, 1, 1),
        ("amount", 11, 7, 0, 0, 4),
        ("status", 11, 7, 1, 0, 3),
    ],
    reconciliation.missing_key_ranges: [
        (-LARGE_INT, -LARGE_INT, 1),
        (9, 999, 3),
        (2**31, LARGE_INT, 2),
    ],
    history.run_failure_streaks: [
        (1, 2, 2, make_timestamp(0), make_timestamp(10), make_timestamp(15)),
        (1, 5, 1, make_timestamp(16), make_timestamp(16), make_timestamp(18)),
        (1, 8, 1, make_timestamp(86400), make_timestamp(86400), None),
        (30, 11, 1, make_timestamp(0), make_timestamp(0), None),
        (99, 12, 1, make_timestamp(0), make_timestamp(0), None),
    ],
    history.overlapping_runs: [
        (1, 1, make_timestamp(0), 1, True),
        (2, 1, make_timestamp(0), 1, True),
        (3, 1, make_timestamp(10), 2, False),
        (4, 1, make_timestamp(15), 2, False),
        (7, 1, make_timestamp(18), 2, False),
    ],
    catalog.catalog_schema_drift: [
        (1, make_timestamp(1), "id", "retyped", "int", "bigint"),
        (1, make_timestamp(1), "gone", "dropped", "date", None),
        (1, make_timestamp(1), "Case", "dropped", "string", None),
        (1, make_timestamp(1), "case", "added", None, "string"),
        (1, make_timestamp(1), "", "added", None, None),
        (1, make_timestamp(2), "span", "added", None, "interval day"),
        (1, make_timestamp(2), "a.b", "retyped", None, "int"),
        (1, make_timestamp(2), "gone", "added", None, "date"),
        (1, make_timestamp(2), "case", "dropped", "string", None),
        (5, make_timestamp(0.000001), "id", "retyped", "int", "INT"),
    ],
    catalog.table_load_order: [
        *[(table_id, table_id, 0) for table_id in (-1, 4, 5, 6)],
        *[(table_id, 1, 1) for table_id in (1, 2, 3)],
        *[(table_id, table_id, table_id - 8) for table_id in range(10, 20)],
        *[(table_id, 20, 12) for table_id in range(20, 26)],
        *[(table_id, table_id, table_id - 13) for table_id in range(26, 40)],
    ],
    worker_files.log_run_outcomes: [
        (1, 50, make_timestamp(1), "db.a | b", make_timestamp(202), "failed", 7),
        (
            1,
            1450,
            make_timestamp(900),
            "db.a | b",
            make_timestamp(900),
            "unfinished",
            None,
        ),
        (
            1,
            1550,
            make_timestamp(901),
            "db.a | b",
            make_timestamp(902),
            "finished",
            None,
        ),
        (1, 1850, make_timestamp(9000), "", make_timestamp(9002), "unfinished", None),
        (3, 50, make_timestamp(2), "ä", make_timestamp(3), "unfinished", None),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_rows(spark, awkward_data, query):
    assert to_multiset(query(spark, awkward_data)) == to_multiset(EXPECTED[query])
