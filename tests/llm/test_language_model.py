"""Tests for n-gram backoff scores against a recursive reference implementation."""

from __future__ import annotations

from collections import Counter
from math import log10

from tableferry.llm import queries
from tableferry.llm.language_model import score_documents
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, words
from tests.support import assert_matches_sql, to_multiset, get_physical_plan


def count_ngrams(text: str | None) -> Counter:
    tokens = words((text or "").lower())
    return Counter(
        tuple(tokens[i : i + n])
        for i in range(len(tokens))
        for n in range(4)
        if i + n <= len(tokens)
    )


def compute_log_score(text: str | None, counts: Counter) -> float:
    def score_ngram(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    tokens = words((text or "").lower())
    return sum(
        (
            log10(score_ngram(tuple(tokens[max(i - 2, 0) : i + 1])))
            for i in range(len(tokens))
        ),
        0.0,
    )


def test_leave_one_out_scores_for_edge_case_documents(odd, tiny_blocks):
    corpus_counts = sum(
        (count_ngrams(row.text) for row in EDGE_CASE_DOCUMENTS), Counter()
    )
    expected = [
        (
            doc_id,
            "block",
            len(words(text)),
            compute_log_score(text, corpus_counts - count_ngrams(text)),
        )
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert to_multiset(
        score_documents(odd).select("doc_id", "block", "n_words", "log10_score")
    ) == to_multiset(expected)


def test_scores_against_separate_corpus(spark):
    corpus_df = make_documents_df(
        spark, [(1, "the cat sat"), (2, "The cat ran"), (3, None)]
    )
    scored_df = score_documents(
        make_documents_df(spark, [(1, "the cat sat"), (2, "cat the dog"), (3, "")]),
        corpus_df,
        order=2,
    )
    high_score = 2 / 6 * 1 * 1 / 2
    low_score = 2 / 6 * (0.4 * 2 / 6) * (0.4 * 0.4 / 6)
    expected = [
        (1, 0, 0, high_score ** (-1 / 3)),
        (2, 1, 3, low_score ** (-1 / 3)),
        (3, 0, 0, None),
    ]
    assert to_multiset(
        scored_df.select("doc_id", "n_unseen", "n_backoffs", "perplexity")
    ) == to_multiset(expected)


def test_empty_input(nothing):
    assert score_documents(nothing, order=1).collect() == []


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.backoff_scores(spark, small_data),
        queries.BACKOFF_SCORES_SQL,
        small_data,
    )


def test_blocks_and_counts_are_each_shuffled_once(nothing):
    assert get_physical_plan(score_documents(nothing, order=1)).count("Exchange") == 2
