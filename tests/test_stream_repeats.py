"""Tests for map-side deduplication within each input partition."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tableferry.session import create_small_df
from tableferry.streaming.repeats import deduplicate_stream, deduplicate_arrow_batches
from tests.support import to_multiset, get_physical_plan


def test_hot_key_is_deduplicated_per_partition_without_shuffle(spark):
    df = spark.range(30_000, numPartitions=4).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("row")
    )
    deduplicated_df = deduplicate_arrow_batches(df, ["row"])
    assert "Exchange" not in get_physical_plan(deduplicated_df)
    assert to_multiset(deduplicated_df) == to_multiset(
        [(i,) for i in range(30_000) if i % 3] + [(None,)] * 4
    )


@pytest.mark.parametrize(
    "kind, values", [("string", ["", "a", None]), ("array<int>", [[], [1], None])]
)
def test_deduplication_uses_all_composite_key_columns(spark, kind, values):
    distinct_rows = [(seq, value) for seq in (1, 2, None) for value in values]
    df = create_small_df(
        spark, distinct_rows * 3, f"Seq bigint, `a.b` {kind}"
    ).coalesce(2)
    assert to_multiset(deduplicate_stream(df, ["seq", "a.b"])) == to_multiset(
        distinct_rows
    )


def test_deduplication_preserves_values_of_all_types(spark, any_data):
    notes_df = spark.read.parquet(f"{any_data}/payment_notes.parquet").withColumn(
        "seq", F.monotonically_increasing_id()
    )
    assert to_multiset(deduplicate_arrow_batches(notes_df, ["seq"])) == to_multiset(
        notes_df
    )
