"""Tests for row count, null, schema, checksum and data type checks."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tableferry.functions.type_names import conversion_risk
from tableferry.operators.audit import with_run_id
from tableferry.operators.checks import column_types, match_schema, null_counts
from tableferry.operators.checksums import (
    find_mismatched_ranges,
    compare_range_checksums,
)
from tableferry.operators.profile import infer_narrowest_types, profile_columns
from tableferry.queries import catalog, reconciliation
from tableferry.reports import Counts
from tableferry.session import as_struct, create_small_df
from tests.support import assert_matches_sql, to_multiset, get_physical_plan


def test_counts_nulls_in_selected_columns(spark):
    df = create_small_df(
        spark, [(1, None), (2, "x"), (3, None)], "id bigint, val string"
    )
    assert null_counts(df, ["val"]).collect() == [("val", 2, 3)]
    assert null_counts(df, []).collect() == []
    with pytest.raises(AnalysisException):
        null_counts(df, ["unknown"])


def test_null_counts_ignores_nan_empty_strings_and_null_elements(spark):
    df = create_small_df(
        spark,
        [(float("nan"), "", [None], None)],
        "x double, s string, a array<int>, `a.b` int",
    )
    assert {row.column_name: row.null_count for row in null_counts(df).collect()} == {
        "x": 0,
        "s": 0,
        "a": 0,
        "a.b": 1,
    }


@pytest.mark.parametrize("describe", [null_counts, profile_columns])
def test_wide_table_is_scanned_once(spark, table, describe):
    columns = [f"c{i}" for i in range(120)]
    wide_table = table(
        "wide",
        [(None,) * 120, (1,) * 120],
        ", ".join(f"{name} int" for name in columns),
    )
    stats_df = describe(wide_table.read(spark), columns)
    assert get_physical_plan(stats_df).count("FileScan") == 1
    assert to_multiset(
        stats_df.select("column_name", "null_count", "row_count")
    ) == to_multiset((name, 1, 2) for name in columns)


@pytest.mark.parametrize(
    ("name", "data_type", "matches"),
    [
        ("id", "bigint", True),
        ("price", "decimal(10,2)", True),
        ("id", "int", False),
        ("ID", "bigint", False),
        ("price", "decimal(10,3)", False),
        ("absent", "string", False),
    ],
)
def test_match_schema_requires_exact_name_and_type(spark, name, data_type, matches):
    schema = as_struct("price decimal(10,2), id bigint not null, extra string")
    assert match_schema(schema, {name: data_type}) == {name: matches}


def test_column_types_returns_type_strings(spark):
    assert column_types(as_struct("id int, tags array<string>")) == {
        "id": "int",
        "tags": "array<string>",
    }


def test_count_diff_is_signed():
    assert Counts(100, 90).diff == 10
    assert (
        Counts(90, 100).to_csv()
        == "metric,value\nsource_count,90\ntarget_count,100\ndiff,-10\n"
    )


def test_with_run_id_replaces_existing_run_id(spark):
    result_df = with_run_id(
        create_small_df(spark, [("old", 1)], "_RUN_ID string, id int"), "new"
    )
    assert [row.asDict() for row in result_df.collect()] == [
        {"_run_id": "new", "id": 1}
    ]


@pytest.mark.parametrize(
    ("target", "agrees"),
    [
        ([(2, "b", None), (1, "", "x")], True),
        ([(1, "", "x"), (2, "b", None), (2, "b", None), (2, "b", None)], False),
        ([(1, None, "x"), (2, "b", None)], False),
        ([(1, "b", "x"), (2, "", None)], False),
        ([(1, "", "x"), (2, None, "b")], False),
    ],
    ids=[
        "reordered",
        "tripled",
        "null for empty",
        "swapped between rows",
        "moved between columns",
    ],
)
def test_checksums_are_equal_only_for_equal_rows(spark, target, agrees):
    source = [(1, "", "x"), (2, "b", None)]
    dfs = [
        create_small_df(spark, rows, "id bigint, a string, b string")
        for rows in (source, target)
    ]
    (result,) = compare_range_checksums(*dfs, "id", 10).collect()
    assert result.agrees == (result.source_checksum == result.target_checksum) == agrees


def test_range_checksums_match_exact_comparison(spark, any_data):
    ranges_df = reconciliation.reconcile_range_checksums(spark, any_data)
    assert_matches_sql(
        ranges_df.drop("source_checksum", "target_checksum"),
        reconciliation.RANGE_COMPARISON_SQL,
        any_data,
    )
    for row in ranges_df.collect():
        assert (row.source_checksum == row.target_checksum) == row.agrees
        assert (row.target_checksum is None) == (row.target_rows == 0)


def test_drilldown_width_must_divide_previous_width(spark):
    with pytest.raises(ValueError, match="divisor"):
        find_mismatched_ranges(spark.range(1), spark.range(1), "id", [100, 30])


def test_narrowest_types_fit_boundary_values(spark):
    rows = [
        (-128, 128, -(2**63), Decimal("-100.5"), "äöü", None),
        (127, None, 0, Decimal("0.5"), "", None),
    ]
    schema = "a bigint, b bigint, c bigint, d decimal(20,1), e string, f int"
    inferred_types = [
        row.fitting_type
        for row in infer_narrowest_types(create_small_df(spark, rows, schema)).collect()
    ]
    assert inferred_types == [
        "tinyint",
        "smallint",
        "bigint",
        "decimal(4,1)",
        "varchar(3)",
        "int",
    ]


def test_conversion_risks(spark):
    cases = [
        ("int", "bigint", "safe"),
        ("bigint", "int", "lossy"),
        ("int", "double", "safe"),
        ("int", "float", "lossy"),
        ("bigint", "double", "lossy"),
        ("double", "bigint", "lossy"),
        ("int", "decimal(12,2)", "safe"),
        ("int", "decimal(10,2)", "lossy"),
        ("decimal(9,0)", "int", "safe"),
        ("decimal(10,0)", "int", "lossy"),
        ("decimal(10,2)", "decimal(18,4)", "safe"),
        ("decimal(10,2)", "decimal(18,1)", "lossy"),
        ("decimal(10,2)", "double", "lossy"),
        ("varchar(20)", "string", "safe"),
        ("string", "char(20)", "lossy"),
        ("date", "timestamp_ntz", "safe"),
        ("timestamp", "date", "lossy"),
        ("timestamp", "timestamp_ntz", "converted"),
        ("boolean", "int", "converted"),
        ("array<int>", "string", "converted"),
        ("binary", "binary", "safe"),
        (None, "int", "unknown"),
    ]
    type_pairs_df = create_small_df(
        spark, cases, "sent string, stored string, risk string"
    )
    assert (
        type_pairs_df.withColumn(
            "risk", conversion_risk(F.col("sent"), F.col("stored"))
        ).collect()
        == cases
    )


def test_type_risks_cover_all_mismatched_type_pairs(spark, any_data):
    assert_matches_sql(
        catalog.catalog_type_risks(spark, any_data).drop("risk"),
        catalog.TYPE_PAIRS_SQL,
        any_data,
    )
