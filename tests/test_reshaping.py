"""Tests for casting to a declared schema during migration and appending with schema evolution."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from uuid import uuid4

import pytest

from tableferry.operators.conversion import merge_schemas, incompatible_columns
from tableferry.plans.reshaping import migrate_converted, migrate_evolving
from tableferry.session import as_struct, create_small_df
from tableferry.sources.catalog_table import CatalogTable
from tableferry.sources.partitioning import KeyRanges
from tests.support import to_multiset, list_data_files

SCHEMA_WITH_RUN_ID = "id int, text string, _run_id string"


@pytest.mark.parametrize(
    ("actual", "declared", "fitting", "misfitting"),
    [
        ("bigint", "int", [-(2**31), 2**31 - 1, None], [2**31, -(2**31) - 1]),
        ("int", "bigint", [-(2**31)], []),
        ("bigint", "bigint not null", [0], [None]),
        (
            "decimal(9,3)",
            "decimal(4,2)",
            [Decimal("99.990")],
            [Decimal("1.005"), Decimal("100")],
        ),
        ("double", "int", [3.0], [3.5, float("nan"), 1e30]),
        ("string", "varchar(2)", ["", "\U0001f600" * 2], ["ab "]),
        ("string", "date", [str(date(2024, 2, 29))], ["2023-02-29", "2024", ""]),
        ("string", "int", ["-7"], ["007"]),
    ],
)
def test_value_is_compatible_only_if_cast_is_lossless(
    spark, actual, declared, fitting, misfitting
):
    df = create_small_df(
        spark, [(value,) for value in fitting + misfitting], f"`a.b` {actual}"
    )
    results = df.select(
        incompatible_columns(df.schema, as_struct(f"`a.b` {declared}"))
    ).collect()
    assert results == [("",)] * len(fitting) + [("a.b",)] * len(misfitting)


def test_dry_run_conversion_quarantines_incompatible_rows_without_writing_target(
    spark, table, reports
):
    source = table("source", [(1, "a"), (300, "long")])
    quarantine = table("misfits")
    result, quarantined_count = migrate_converted(
        spark,
        source,
        table("target"),
        reports,
        declared="id tinyint, text char(1)",
        misfits=quarantine,
    )
    assert (
        result.report.counts.source_count,
        quarantined_count,
        table("target").exists(spark),
    ) == (1, 1, False)
    assert quarantine.read(spark).collect() == [(300, "long", "id,text")]


@pytest.mark.parametrize("side", ["source", "target"])
def test_quarantine_table_cannot_overwrite_source_or_target(
    spark, table, reports, side
):
    with pytest.raises(ValueError, match="shares its storage"):
        migrate_converted(
            spark,
            table("source"),
            table("target"),
            reports,
            declared="id int",
            misfits=table(side),
        )


def test_merge_schemas_uses_wider_type_for_each_column(spark):
    existing_schema = as_struct("a int, b bigint, lost date")
    incoming_schema = as_struct("new string, b int, a bigint")
    assert merge_schemas(spark, existing_schema, incoming_schema) == as_struct(
        "a bigint, b bigint, lost date, new string"
    )


@pytest.mark.parametrize("arriving", ["id float", "ID int"])
def test_incompatible_schema_change_leaves_target_unchanged(
    spark, table, reports, arriving
):
    target = table("target", [(1, "a", "1")], SCHEMA_WITH_RUN_ID)
    original_files = list_data_files(target.path)
    with pytest.raises(ValueError, match="holds all values|differ only in case"):
        migrate_evolving(
            spark, table("source", [(2,)], arriving), target, reports, dry_run=False
        )
    assert list_data_files(target.path) == original_files


def test_type_widening_rewrites_file_table_only_once(spark, table, reports):
    source = table("source", [(2**40, True)], "id bigint, flag boolean")
    target = table("target").partitioned(KeyRanges("id", [10]))
    target.write(create_small_df(spark, [(1, "a", "1")], SCHEMA_WITH_RUN_ID))
    migrate_evolving(spark, source, target, reports)
    assert target.read(spark).schema == as_struct(SCHEMA_WITH_RUN_ID)

    assert migrate_evolving(
        spark, source, target, reports, dry_run=False, run_id="2"
    ).report.passed
    files_after_widening = list_data_files(target.path)
    assert migrate_evolving(
        spark, source, target, reports, dry_run=False, run_id="3"
    ).report.passed
    assert files_after_widening < list_data_files(target.path)
    assert to_multiset(target.read(spark)) == to_multiset(
        [(1, "a", "1", None), (2**40, None, "2", True), (2**40, None, "3", True)]
    )


def test_adding_column_does_not_rewrite_catalog_table(spark, table, reports):
    database_dir = table("database").path
    target = CatalogTable(f"db_{uuid4().hex}.items", database_folder=database_dir)
    target.write(create_small_df(spark, [(1, "a", "1")], SCHEMA_WITH_RUN_ID))
    original_files = list_data_files(database_dir)
    source = table("source", [(2, True)], "id int, flag boolean")
    assert migrate_evolving(
        spark, source, target, reports, dry_run=False, run_id="2"
    ).report.passed
    assert original_files < list_data_files(database_dir)
    assert to_multiset(target.read(spark)) == to_multiset(
        [(1, "a", "1", None), (2, None, "2", True)]
    )
