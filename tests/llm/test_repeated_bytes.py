"""Tests for suffix arrays against a naive sort, and byte-level deduplication against a brute-force window lookup."""

from __future__ import annotations

import tracemalloc
from hashlib import sha256
from itertools import groupby, pairwise
from math import inf
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import queries, repeated_bytes
from tableferry.llm.induced_sorting import MemoryLimits, descending_suffixes
from tableferry.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import to_multiset

BYTE_LISTS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40)


def compute_expected_summary(rows: list[tuple]) -> list[tuple]:
    """Return each document's ID, size in bytes, removed span count and retained bytes."""
    ranked_texts = [
        (inf if row[0] is None else row[0], (row[1] or "").encode()) for row in rows
    ]
    min_rank_by_window = {}
    for rank, text in sorted(ranked_texts):
        for i in range(len(text) - 49):
            min_rank_by_window.setdefault(text[i : i + 50], rank)
    result = []
    for row, (rank, text) in zip(rows, ranked_texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if min_rank_by_window[text[i : i + 50]] < rank:
                removed_mask[i : i + 50] = True
        span_count = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        result.append(
            (
                row[0],
                len(text),
                span_count,
                np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return result


def summarize_result(result_df):
    return to_multiset(
        result_df.selectExpr("doc_id", "n_bytes", "size(removed_spans)", "kept")
    )


@settings(max_examples=80, deadline=None, database=None, derandomize=True)
@given(BYTE_LISTS, st.integers(1, 4), st.sampled_from([2, 7, 500]), st.booleans())
def test_suffix_order_and_lcp_match_naive_sort(
    byte_values, repeats, batch_size, force_spill
):
    text = bytes(byte_values) * repeats
    depth = 20
    limits = MemoryLimits(batch_size, 0 if force_spill else 2**20)
    chunks = descending_suffixes(
        np.frombuffer(text + bytes(depth), np.uint8), depth, limits
    )
    actual = [
        (text[position:], lcp) for chunk in chunks for position, lcp in zip(*chunk)
    ]
    suffixes = sorted((text[i:] for i in range(len(text))), reverse=True)
    assert actual == [
        (suffix, min(depth, len(commonprefix([previous, suffix]))))
        for previous, suffix in pairwise([b"", *suffixes])
    ]


def test_sort_peak_memory_is_well_below_suffix_array_size():
    text = np.frombuffer(generate_text(1, 45_000).encode() * 2 + bytes(50), np.uint8)
    tracemalloc.start()
    suffix_count = sum(
        len(positions)
        for positions, _ in descending_suffixes(text, 50, MemoryLimits(4096, 2**14))
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert suffix_count == len(text) - 50
    assert peak_bytes < 12 * suffix_count / 3


def test_edge_case_documents(odd, tiny_blocks):
    assert summarize_result(
        remove_repeated_bytes(odd, limits=MemoryLimits(512, 4096))
    ) == to_multiset(compute_expected_summary(EDGE_CASE_DOCUMENTS))


def test_finds_all_duplicates_when_shard_is_split(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 2500)
    shared_text = generate_text(0, 8)
    contexts = [generate_text(seed, 9) for seed in range(1, 12)]
    rows = [
        (90 - i, f"{contexts[i % 7]} {shared_text} {contexts[i % 11]}")
        for i in range(60)
    ]
    assert summarize_result(
        remove_repeated_bytes(make_documents_df(spark, rows))
    ) == to_multiset(compute_expected_summary(rows))


def test_empty_input(nothing):
    assert remove_repeated_bytes(nothing).collect() == []


def test_query_matches_reference(spark, small_data):
    summaries = compute_expected_summary(
        queries.read_documents(spark, small_data).collect()
    )
    expected = [
        (doc_id, size, size - len(retained), span_count, sha256(retained).hexdigest())
        for doc_id, size, span_count, retained in summaries
    ]
    assert to_multiset(queries.deduplicated_bytes(spark, small_data)) == to_multiset(
        expected
    )


def test_identical_segments_are_sorted_once_and_kept_for_lowest_doc_id(monkeypatch):
    segment = bytes(range(60))
    doc_ids = [5, 3, 9, 3]
    input_sizes = []

    def record_size_and_sort(padded, *args):
        input_sizes.append(len(padded))
        return descending_suffixes(padded, *args)

    monkeypatch.setattr(repeated_bytes, "descending_suffixes", record_size_and_sort)
    segments = {
        "doc_id": doc_ids,
        "block": [0, 1, 2, 3],
        "start": [0] * 4,
        "text": [segment] * 4,
        "split": [False] * 4,
    }
    runs = pa.Table.from_batches(
        repeated_bytes._search_shard([pa.record_batch(segments)], 50, MemoryLimits())
    )
    assert to_multiset(runs) == to_multiset([(5, 0, 0, 11, None), (9, 2, 0, 11, None)])
    assert input_sizes == [len(segment) + repeated_bytes.TAG_BYTES + 50]
