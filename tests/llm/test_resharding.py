"""Tests for transfer plan optimality and for which files resharding rewrites or reuses."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import queries, resharding
from tableferry.llm.resharding import ShardManifest
from tableferry.llm.transfers import plan_transfers
from tests.llm.corpus import make_documents_df
from tests.support import to_multiset, list_data_files

AMOUNTS = st.dictionaries(st.integers(0, 8), st.integers(0, 50))


def assert_contiguous_slots(rows) -> None:
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard, row_count in counts.items()
        for slot in range(row_count)
    ]
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(expected)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(AMOUNTS, AMOUNTS)
def test_plan_minimizes_cross_shard_and_cross_zone_transfers(sizes, capacities):
    zones = {shard: shard % 3 for shard in range(9)}
    if sum(sizes.values()) > sum(capacities.values()):
        with pytest.raises(ValueError, match="capacities"):
            plan_transfers(sizes, capacities, zones)
        return
    plan = plan_transfers(sizes, capacities, zones)
    sent = Counter()
    received = Counter()
    for src, dst, size in plan:
        sent[src] += size
        received[dst] += size
    assert sent == Counter(sizes) and received <= Counter(capacities)
    excess = {shard: sizes.get(shard, 0) - capacities.get(shard, 0) for shard in zones}
    assert sum(size for src, dst, size in plan if src != dst) == sum(
        max(amount, 0) for amount in excess.values()
    )
    zone_excess = [
        sum(excess[shard] for shard in zones if zones[shard] == zone)
        for zone in range(3)
    ]
    assert sum(size for src, dst, size in plan if zones[src] != zones[dst]) == sum(
        max(amount, 0) for amount in zone_excess
    )


def test_only_files_that_lose_rows_are_rewritten(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resharding, "BLOCKS_PER_SHARD", 8)
    docs_df = make_documents_df(spark, [(i, "same text") for i in range(120)])
    source_dir = str(tmp_path / "old files")
    docs_df.coalesce(1).write.option("maxRecordsPerFile", 20).parquet(source_dir)
    files = ShardManifest.of_files(spark.read.parquet(source_dir)).files
    old_manifest = ShardManifest(
        docs_df.schema,
        [file._replace(shard=int(i == 5)) for i, file in enumerate(files)],
    )
    files_before = list_data_files(source_dir)

    new_manifest = old_manifest.resharded(
        spark, {0: 700, 1: 350, 2: 150}, str(tmp_path / "new [1]")
    )
    assert (old_manifest.sizes(), new_manifest.sizes()) == (
        {0: 1000, 1: 200},
        {0: 700, 1: 350, 2: 150},
    )
    assert [file in new_manifest.files for file in old_manifest.files] == [
        True,
        True,
        True,
        False,
        False,
        True,
    ]
    assert list_data_files(source_dir) == files_before
    assert_contiguous_slots(sharded_rows := new_manifest.read(spark).collect())
    assert sorted(row.doc_id for row in sharded_rows) == list(range(120))
    assert (
        new_manifest.resharded(spark, new_manifest.sizes(), str(tmp_path))
        is new_manifest
    )
    new_manifest.save(spark, str(tmp_path / "layout.json"))
    assert ShardManifest.load(spark, str(tmp_path / "layout.json")) == new_manifest


def test_resharding_preserves_edge_case_rows(spark, odd, tmp_path):
    odd.write.parquet(str(tmp_path / "old"))
    manifest = ShardManifest.of_files(spark.read.parquet(str(tmp_path / "old")))
    resharded_df = manifest.resharded(
        spark, manifest.equal_capacities(40), str(tmp_path)
    ).read(spark)
    assert to_multiset(resharded_df.drop("shard", "slot")) == to_multiset(
        odd.drop("shard", "slot")
    )
    assert_contiguous_slots(resharded_df.select("shard", "slot").collect())


def test_rebalanced_shards_handles_empty_input(spark, empty_data):
    assert queries.rebalanced_shards(spark, empty_data).collect() == []


def test_rebalanced_shards_fills_eight_shards_evenly(spark, medium_data):
    sharded_rows = queries.rebalanced_shards(spark, medium_data).collect()
    sizes = Counter()
    texts = [
        (row.doc_id, row.text.encode())
        for row in queries.read_documents(spark, medium_data).collect()
    ]
    assert to_multiset(row[:3] for row in sharded_rows) == to_multiset(
        (doc_id, len(text) + 1, crc32(text)) for doc_id, text in texts
    )
    assert_contiguous_slots(sharded_rows)
    for row in sharded_rows:
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(8))
    assert all(
        abs(size - sizes.total() / 8) <= max(row.size for row in sharded_rows)
        for size in sizes.values()
    )
