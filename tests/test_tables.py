"""Tests for behavior shared by all table types and for in-place updates to file tables."""

from __future__ import annotations

from bisect import bisect_left
from contextlib import suppress
from dataclasses import replace
from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tableferry import files
from tableferry.operators import audit
from tableferry.plans import repair
from tableferry.scratch import materialize, scratch_scope, get_scratch_root
from tableferry.session import session_settings, create_small_df
from tableferry.sources.connector_table import ConnectorTable
from tableferry.sources.file_table import PartitionedTable
from tableferry.sources.partitioning import KeyRanges, Months
from tableferry.sources.table import WriteResult
from tests.support import to_multiset, list_data_files

SCHEMA = "id bigint, text string"
ROWS = [(1, "a"), (2, None), (30, "")]


def test_write_rejects_unknown_save_mode(spark, table):
    with pytest.raises(ValueError, match="save mode"):
        table("items").write(spark.range(1), "replace")


def test_sample_is_deterministic_with_order_by(spark, table):
    assert (
        table("items", ROWS[::-1]).sample(spark, 2, order_by=["id"]).collect()
        == ROWS[:2]
    )


def test_versioned_table_provides_snapshot_reads(spark, table):
    items = table("items").versioned()
    items.write(create_small_df(spark, ROWS, SCHEMA))
    snapshot_df = table("items").as_stored(spark).read(spark)
    for text in ("first", "second"):
        items.merge(create_small_df(spark, [(1, text)], SCHEMA), ["id"])
    assert (to_multiset(snapshot_df), to_multiset(items.read(spark))) == (
        to_multiset(ROWS),
        to_multiset([(1, "second"), *ROWS[1:]]),
    )
    with pytest.raises(ValueError, match="versions"):
        table("plain", ROWS).versioned().write(snapshot_df, "overwrite")


@pytest.fixture(params=["", "PARTITIONED BY (reviewed)"], ids=["plain", "partitioned"])
def declared(request, spark, tmp_path):
    """Yield a connector table that is already defined in the catalog and contains one row."""
    name = f"items_{uuid4().hex}"
    path = str(tmp_path / "owned items")
    schema_ddl = "text varchar(3), id decimal(14, 4), reviewed int DEFAULT 0"
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING parquet {request.param} LOCATION :path",
        {"path": path},
    )
    spark.sql(f"INSERT INTO {name} VALUES ('old', 9, 1)")
    yield ConnectorTable(name, "parquet", {"path": path})
    spark.sql(f"DROP TABLE {name}")


def test_connector_writes_by_column_name_and_preserves_catalog_schema(spark, declared):
    df = create_small_df(spark, ROWS, SCHEMA)
    catalog_schema = spark.table(declared.name).schema
    expected = [(text, row_id, 0) for row_id, text in ROWS]
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert declared.write(df, "overwrite") == WriteResult(3)
    assert (
        to_multiset(declared.read(spark))
        == to_multiset(spark.table(declared.name))
        == to_multiset(expected)
    )
    assert declared.write(df, "append") == WriteResult(3)
    declared.delete_rows(spark, F.col("id") == 30)
    assert to_multiset(declared.read(spark)) == to_multiset(expected[:2] * 2)
    assert declared.write(df.filter("id < 0"), "overwrite") == WriteResult(0)
    assert (
        declared.exists(spark),
        declared.schema(spark),
        declared.read(spark).count(),
    ) == (True, catalog_schema, 0)


def test_connector_options_apply_to_catalog_table(spark, declared):
    gzip_table = replace(
        declared,
        options={
            **declared.options,
            "compression": "gzip",
            "pathGlobFilter": "*.gz.parquet",
        },
    )
    gzip_table.write(create_small_df(spark, ROWS, SCHEMA), "append")
    assert any(
        path.name.endswith(".gz.parquet")
        for path in list_data_files(declared.options["path"])
    )
    assert (gzip_table.read(spark).count(), declared.read(spark).count()) == (3, 4)


def test_overwrite_rejects_catalog_definition_mismatch(spark, table, declared):
    df = create_small_df(spark, ROWS, SCHEMA)
    other_path_options = {"path": table("elsewhere", ROWS).path}
    for mismatched_table in (
        replace(declared, options=other_path_options),
        replace(declared, name="the owner's items"),
    ):
        with pytest.raises(ValueError, match="may drop the definition"):
            mismatched_table.write(df, "overwrite")
    with pytest.raises(ValueError, match="may drop the definition"):
        replace(declared, format="text").write(df.select("text"), "overwrite")
    with pytest.raises(Exception, match="EXTRA_COLUMNS"):
        declared.write(df.withColumnRenamed("text", "unknown"), "overwrite")
    assert to_multiset(spark.table(declared.name)) == to_multiset([("old", 9, 1)])


def test_connector_address_excludes_only_credentials(spark):
    # The credentials are dummy test values.
    base_table, other_keyspace_table, other_credentials_table = (
        ConnectorTable(
            "items",
            "wide-column",
            {"keyspace": keyspace, "api_key": secret, "accessKey": secret},
        )
        for keyspace, secret in (
            ("shop", "made-up-one"),
            ("lake", "made-up-one"),
            ("shop", "made-up-two"),
        )
    )
    assert (
        other_keyspace_table.address(spark)
        != base_table.address(spark)
        == other_credentials_table.address(spark)
    )
    assert base_table.secrets() == ["made-up-one"] * 2


def test_sync_preserves_duplicate_source_rows(spark, table, monkeypatch):
    monkeypatch.setattr(audit, "COPIES_PER_LOT", 2)
    target = table(
        "target",
        [(1, "a", "old"), (2, None, "old"), (2, None, "older")],
        f"{SCHEMA}, _run_id string",
    )
    repair.synchronize(
        spark,
        table("source", [(1, "a")] * 5 + [(2, None), (3, ""), (3, "")]),
        target,
        "new",
    )
    assert to_multiset(target.read(spark)) == to_multiset(
        [(1, "a", "old")] * 5 + [(2, None, "older"), (3, "", "new"), (3, "", "new")]
    )


@pytest.mark.parametrize("interrupted", [False, True])
def test_oversized_key_range_is_split(spark, table, monkeypatch, interrupted):
    items = table("items").partitioned(KeyRanges("id", [9]))
    rows = [(row_id, "x") for row_id in range(70)]
    items.write(create_small_df(spark, rows, SCHEMA))
    unaffected_files = list_data_files(items.folder("r0").path)
    with monkeypatch.context() as patch, suppress(ZeroDivisionError):
        if interrupted:
            patch.setattr(PartitionedTable, "replace_partitions", lambda *_: 1 / 0)
        repair.split_large_ranges(spark, items, most_rows=40)

    split_table = table("items").as_stored(spark)
    split_table.merge(create_small_df(spark, [(10, "new")], SCHEMA), ["id"])
    assert [
        split_table.folder(label).read(spark).count()
        for label in split_table.partitioning.labels
    ] == [10, 20, 20, 20]
    assert to_multiset(split_table.read(spark)) == to_multiset(
        [*rows[:10], (10, "new"), *rows[11:]]
    )
    assert unaffected_files < list_data_files(items.path)
    with pytest.raises(ValueError, match="partitioning"):
        items.merge(create_small_df(spark, [(10, "stale bounds")], SCHEMA), ["id"])


def test_repairs_do_not_rewrite_unaffected_key_ranges(spark, table):
    target = table("target").partitioned(KeyRanges("id", [10, 40]))
    source_rows = [(1, "a"), (30, "b")]
    target_rows = [
        (1, "a", "1"),
        (30, "old", "1"),
        (30, "stale", "2"),
        (50, "extra", "1"),
    ]
    target.write(create_small_df(spark, target_rows, f"{SCHEMA}, _run_id string"))
    unaffected_files = list_data_files(target.folder("r0").path)
    repair.deduplicate(spark, target, ["id"])
    assert to_multiset(target.read(spark)) == to_multiset(
        [target_rows[0], *target_rows[2:]]
    )
    repair.synchronize(spark, table("source", source_rows), target, "3")
    repaired_files = list_data_files(target.path)
    repair.synchronize(spark, table("source"), target, "4")
    assert to_multiset(target.read(spark)) == to_multiset(
        [(1, "a", "1"), (30, "b", "3")]
    )
    assert unaffected_files < repaired_files == list_data_files(target.path)


@pytest.mark.parametrize("count", [0, 3, 64, 100])
def test_each_key_maps_to_exactly_one_range(spark, count):
    bounds = list(range(0, 2 * count, 2))
    keys = [None, -(2**63), *range(2 * count), 2**63 - 1]
    labels_df = create_small_df(spark, [(key,) for key in keys], "id bigint").select(
        KeyRanges("id", bounds).label
    )
    assert labels_df.collect() == [
        (f"r{0 if key is None else bisect_left(bounds, key)}",) for key in keys
    ]


def test_backfill_modifies_only_mismatched_month_partitions(spark, table):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    source = table(
        "source", [(1, january), (2, february), (4, None)], "id bigint, day date"
    )
    target = PartitionedTable(table("target").path, partitioning=Months("day"))
    stale_rows = [(1, january, "old"), (9, february, "old"), (3, march, "old")]
    target.write(
        create_small_df(spark, stale_rows, "id bigint, day date, _run_id string")
    )
    unaffected_files = list_data_files(target.folder("2024-01").path)

    actions = dict(
        repair.backfill(spark, source, target, "new")
        .select("partition", "action")
        .collect()
    )
    assert actions == {
        "2024-01": "kept",
        "2024-02": "replaced",
        "2024-03": "removed",
        "undated": "replaced",
    }
    assert to_multiset(target.read(spark)) == to_multiset(
        [(1, january, "old"), (2, february, "new"), (4, None, "new")]
    )
    assert unaffected_files < list_data_files(target.path)
    assert {
        row.action for row in repair.backfill(spark, source, target, "newer").collect()
    } == {"kept"}


def test_filled_gaps_can_be_rolled_back(spark, table, reports):
    target_rows = [(1, "a", "1"), (1, "a", "1")]
    target = table("target", target_rows, f"{SCHEMA}, _run_id string")
    result = repair.fill_gaps(
        spark,
        table("source", ROWS),
        target,
        reports,
        keys=["id"],
        dry_run=False,
        run_id="2",
    )
    assert (result.report.rows_written, result.report.passed) == (2, True)
    assert to_multiset(repair.roll_back(spark, target, ["id"])) == to_multiset(
        [(2, "2", 1, 0, None), (30, "2", 1, 0, None)]
    )
    assert to_multiset(target.read(spark)) == to_multiset(target_rows)


def test_scratch_scope_removes_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scratch_file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        scratch_file = Path(scratch_file.removeprefix("file:"))
        assert scratch_file.exists() and scratch_file.is_relative_to(
            get_scratch_root(spark).removeprefix("file:")
        )
    assert not scratch_file.exists()
    assert outer_df.count() == 3
