"""Tests for passage deduplication against a brute-force count of all sliding windows."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from tableferry.llm import queries
from tableferry.llm.arrays import mix64
from tableferry.llm.repeated_passages import (
    remove_repeated_passages,
    find_window_anchors,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, words
from tests.support import assert_matches_sql, to_multiset


def compute_retained_words(
    texts: list[str | None], window_size: int
) -> list[list[str]]:
    tokenized_texts = list(map(words, texts))
    counts = Counter(
        tuple(tokens[i : i + window_size])
        for tokens in tokenized_texts
        for i in range(len(tokens) - window_size + 1)
    )

    def drop_repeated_windows(tokens: list[str]) -> list[str]:
        starts = [
            i
            for i in range(len(tokens))
            if counts[tuple(tokens[i : i + window_size])] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        return [word for i, word in enumerate(tokens) if i not in removed_positions]

    return list(map(drop_repeated_windows, tokenized_texts))


def assert_passages_removed(docs_df, rows: list[tuple], window_size: int) -> None:
    actual = [
        (row.doc_id, words(row.text))
        for row in remove_repeated_passages(docs_df, window_size).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        zip(
            [row[0] for row in rows],
            compute_retained_words([row[1] for row in rows], window_size),
        )
    )


@pytest.mark.parametrize("alphabet", [2, 3, 1000])
def test_window_anchor_is_independent_of_context(alphabet):
    rng = np.random.default_rng(alphabet)
    anchored_count = 0
    for _ in range(60):
        window = rng.integers(alphabet, size=35)
        distinct_anchors = set()
        for prefix_len, suffix_len in ((0, 0), (1, 9), (20, 0), (7, 30)):
            text = np.concatenate(
                [
                    rng.integers(alphabet, size=prefix_len),
                    window,
                    rng.integers(alphabet, size=suffix_len),
                ]
            )
            anchor_hashes, anchor_indices = find_window_anchors(
                mix64(text.astype(np.uint64) + 1), 35
            )
            distinct_anchors.add(anchor_hashes[anchor_indices[prefix_len]])
        assert len(distinct_anchors) == 1
        anchored_count += distinct_anchors != {0}
    assert anchored_count > (50 if alphabet == 1000 else 0)


def test_edge_case_documents(odd, tiny_blocks):
    assert_passages_removed(odd, EDGE_CASE_DOCUMENTS, 35)


@pytest.mark.parametrize("window", [12, 35])
def test_overlapping_excerpts_with_small_vocabulary(spark, tiny_blocks, window):
    rng = Random(window)
    source_words = rng.choices("abc", k=2500)
    rows = [
        (
            doc_id,
            " ".join(
                source_words[(start := rng.randrange(2500)) : start + rng.randrange(80)]
            ),
        )
        for doc_id in range(80)
    ]
    assert_passages_removed(make_documents_df(spark, rows), rows, window)


def test_preserves_whitespace_outside_removed_spans(spark):
    texts = [" a\tx y z\n b ", "x y  z c", "d\n\nx y z ", " x y z ", " e  f ", None]
    result = (
        remove_repeated_passages(make_documents_df(spark, enumerate(texts)), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [" a\tb ", "c", "d", "", " e  f ", None]
    assert [row.removed_spans for row in result] == [
        [(1, 4)],
        [(0, 3)],
        [(1, 4)],
        [(0, 3)],
        [],
        [],
    ]


def test_empty_input(nothing):
    assert remove_repeated_passages(nothing).collect() == []


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.deduplicated_words(spark, small_data),
        queries.KEPT_WORDS_SQL,
        small_data,
    )
