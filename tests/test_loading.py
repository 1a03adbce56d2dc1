"""Tests for upserts, CSV files and generated orders. The malformed CSV data is synthetic."""

from __future__ import annotations

import csv
import io
from collections import Counter
from decimal import Decimal
from math import sqrt
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableferry import orders, scratch
from tableferry.functions.csv_fields import split_fields, unquote
from tableferry.operators.records import bad_records
from tableferry.queries.loading import seed_source_table
from tableferry.queries.rehearsal import read
from tableferry.session import session_settings, create_small_df
from tableferry.sources import text_files
from tableferry.sources.csv_export import export_csv, import_csv
from tableferry.sources.text_files import TextFiles
from tests.support import to_multiset, get_physical_plan

HEADER = "order_id,customer_id,order_date,amount,status"
CHANGE_SCHEMA = "seq bigint, id bigint, text string"


def make_csv_record(order_id: object, status: str = "NEW") -> str:
    return f"{order_id},1,2024-01-01,1.00,{status}"


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a CSV file with a header and returns its input directory."""
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()

    def write_csv(name: str, lines: list[str]) -> str:
        (input_dir / name).write_text("\n".join([HEADER, *lines]))
        return str(input_dir)

    return write_csv


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text(' ,"\\aé', max_size=5), min_size=1, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_split_fields_parses_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = create_small_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        row[0]
        for row in lines_df.select(
            F.transform(split_fields(F.col("line")), unquote)
        ).collect()
    ] == records


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text(' ,"\\\r\n\tN#é', max_size=4)] * 2),
        min_size=60,
        max_size=100,
    )
)
def test_csv_export_round_trips_arbitrary_text(spark, tmp_path_factory, rows):
    export_dir = str(tmp_path_factory.mktemp("export"))
    export_csv(
        create_small_df(spark, rows, "a string, b string").coalesce(1),
        export_dir,
        rows_per_file=50,
    )
    assert to_multiset(
        import_csv(spark, export_dir, "b string, a string")
    ) == to_multiset(row[::-1] for row in rows)


def test_large_file_is_read_in_parallel_and_numbered_in_order(spark, deliver):
    lines = [
        make_csv_record(line_no) if line_no % 7 else "" for line_no in range(2, 600)
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        input_dir = deliver("large.csv", lines)
        assert spark.read.text(input_dir).rdd.getNumPartitions() > 8
        records_df = TextFiles.read(spark, input_dir).csv_records(["order_id"])
    non_blank_line_numbers = [line_no for line_no in range(2, 600) if line_no % 7]
    expected = [
        (record_no, line_no, str(line_no))
        for record_no, line_no in enumerate(non_blank_line_numbers, start=1)
    ]
    assert to_multiset(
        records_df.select("record_no", "line_no", "fields.order_id")
    ) == to_multiset(expected)


def test_numbering_does_not_rescan_materialized_records(spark, deliver, monkeypatch):
    input_files, materialize = [], scratch._stored
    monkeypatch.setattr(
        scratch,
        "_stored",
        lambda df, *args: input_files.extend(df.inputFiles()) or materialize(df, *args),
    )
    records_df = TextFiles.read(
        spark, deliver("a.csv", [make_csv_record(1)] * 200)
    ).csv_records(["order_id"])
    assert to_multiset(records_df.select("line_no")) == to_multiset(
        (line_no,) for line_no in range(2, 202)
    )
    assert (
        spark.read.parquet(
            *[path for path in input_files if path.endswith(".parquet")]
        ).count()
        < 10
    )


def test_line_numbers_are_stable_when_parallelism_increases_between_scans(
    spark, deliver
):
    files = TextFiles.read(
        spark,
        deliver("a.csv", [make_csv_record(line_no) for line_no in range(2, 5_000)]),
    )
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": 2}):
        files.file_ids()
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": 7}):
        records_df = files.csv_records(["order_id"])
    assert to_multiset(records_df.select("line_no", "fields.order_id")) == to_multiset(
        (line_no, str(line_no)) for line_no in range(2, 5_000)
    )


def test_raises_when_lines_are_added_between_scans(spark, deliver):
    files = TextFiles.read(spark, deliver("a.csv", [make_csv_record(1)]))
    files.file_ids()
    deliver("a.csv", ["1", "2", "3"])
    with pytest.raises(Exception, match="a.csv changed while it was read"):
        files.csv_records(["order_id"]).collect()


def test_header_detection_avoids_sort_aggregate(spark, deliver, monkeypatch):
    monkeypatch.setattr(text_files, "measured", lambda df: (df, 0))
    headers_df, _ = TextFiles.read(
        spark, deliver("a.csv", [make_csv_record(1)])
    )._headers
    assert "SortAggregate" not in get_physical_plan(headers_df)
    assert headers_df.first().header.line_text == HEADER


@pytest.mark.parametrize("ending", ["", "\r\n"])
def test_bom_is_part_of_header_unless_stripped(spark, tmp_path, ending):
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\n{make_csv_record(7)}{ending}", encoding="utf-8-sig"
    )
    for strip_bom, order_id in ((False, None), (True, "7")):
        records_df = TextFiles.read(
            spark, str(tmp_path), strip_bom=strip_bom
        ).csv_records(["order_id", "status"])
        assert records_df.select("record_no", "fields.*").collect() == [
            (1, order_id, "NEW")
        ]


def test_csv_export_writes_header_and_overwrites_existing_output(spark, tmp_path):
    for row_count in (5, 1):
        export_csv(orders.generate_orders(spark, row_count).coalesce(1), str(tmp_path))
    (output_file,) = Path(tmp_path).glob("*.csv")
    assert output_file.read_text().splitlines() == [
        HEADER,
        ",".join(map(str, orders.generate_orders(spark, 1).first())),
    ]


def test_generated_orders_depend_only_on_seed(spark):
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": 1}):
        single_task_rows = to_multiset(orders.generate_orders(spark, 500))
    assert (
        single_task_rows
        == to_multiset(orders.generate_orders(spark, 500))
        != to_multiset(orders.generate_orders(spark, 500, seed=1))
    )


def test_generated_values_are_uniformly_distributed(spark):
    row_count = 50_000
    generated = orders.generate_orders(spark, row_count).toArrow().to_pydict()
    assert generated["order_id"] == list(range(1, row_count + 1))
    samples_by_cardinality = {
        5_000: [customer_id - 1 for customer_id in generated["customer_id"]],
        601: [
            (order_date - orders.MIN_ORDER_DATE).days
            for order_date in generated["order_date"]
        ],
        99_501: [int(100 * (amount - Decimal(5))) for amount in generated["amount"]],
        5: [orders.STATUSES.index(status) for status in generated["status"]],
    }
    bucket_ids = [
        [5 * value // cardinality for value in values]
        for cardinality, values in samples_by_cardinality.items()
    ]
    for histogram in map(Counter, bucket_ids):
        assert sorted(histogram) == [0, 1, 2, 3, 4]
        assert all(
            abs(frequency - row_count / 5) < 2 * sqrt(row_count)
            for frequency in histogram.values()
        )
    assert len(set(zip(*bucket_ids))) == 5**4


def test_seed_source_table_is_idempotent(spark, any_data):
    row_count = read(spark, any_data, "customer_orders").count()
    assert to_multiset(seed_source_table(spark, any_data)) == to_multiset(
        orders.generate_orders(spark, row_count)
    )
