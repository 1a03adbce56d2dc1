"""Tests for token budgets against hand-computed values, and document sampling against a per-epoch sort."""

from __future__ import annotations

from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tableferry.llm import queries
from tableferry.llm.mixing import ANY, MixConfig, compute_leaf_budgets, mix
from tableferry.session import create_small_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, words
from tests.support import to_multiset

STRATUM_SIZES = {
    ("web", "en"): 1000,
    ("web", "de"): 50,
    ("web", None): 1000,
    ("books", "en"): 60,
    ("books", "fr"): 900,
}
WEIGHTS = {("web",): 3, (ANY, "en"): 2, ("books", "fr"): 0}


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        # Every leaf has enough tokens, so the budgets depend only on the weights.
        (
            480,
            {
                ("web", "en"): 180,
                ("web", "de"): 90,
                ("web", None): 90,
                ("books", "en"): 120,
            },
        ),
        # Books are exhausted, so web gets the remainder; the web/de shortfall is split 2:1 between its siblings.
        (
            1120,
            {
                ("web", "en"): 600,
                ("web", "de"): 100,
                ("web", None): 300,
                ("books", "en"): 120,
            },
        ),
        (
            10**6,
            {
                ("web", "en"): 2000,
                ("web", "de"): 100,
                ("web", None): 2000,
                ("books", "en"): 120,
            },
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, tokens, expected):
    sizes_df = create_small_df(
        spark, STRATUM_SIZES.items(), "leaf array<string>, tokens bigint"
    )
    budgets_df = compute_leaf_budgets(
        sizes_df, MixConfig(("domain", "lang"), WEIGHTS, tokens, max_epochs=2)
    )
    assert {tuple(row.leaf): row.budget for row in budgets_df.collect()} == expected


def test_each_leaf_samples_full_epochs_then_a_partial_epoch(spark, as_if_huge):
    docs_df = make_documents_df(
        spark,
        [
            (
                doc_id,
                "word " * (1 + doc_id % 5),
                "en",
                "hot" if doc_id >= 10 else "rare",
            )
            for doc_id in range(100)
        ],
    )
    mixed_df = mix(
        docs_df, MixConfig(("source",), tokens=140, max_epochs=5, seed=3)
    ).select("doc_id", "epoch")

    expected = [(doc_id, epoch) for doc_id in range(10) for epoch in (0, 1)]
    for source, epoch, budget in (("rare", 2, 70 - 2 * 30), ("hot", 0, 70)):
        sort_key = F.xxhash64(F.lit(3), F.lit(epoch), F.xxhash64("doc_id", "text"))
        sorted_ids = [
            row.doc_id
            for row in docs_df.filter(F.col("source") == source)
            .orderBy(sort_key)
            .collect()
        ]
        cumulative_tokens = accumulate(1 + doc_id % 5 for doc_id in sorted_ids)
        expected += [
            (doc_id, epoch)
            for doc_id, end in zip(sorted_ids, cumulative_tokens)
            if end - (1 + doc_id % 5) / 2 <= budget
        ]
    assert to_multiset(mixed_df) == to_multiset(expected)


def test_single_epoch_of_edge_case_documents(odd):
    mixed_df = mix(odd, MixConfig(("source",)))
    expected = [(*row, "leaf", 0) for row in EDGE_CASE_DOCUMENTS if words(row.text)]
    assert to_multiset(
        mixed_df.select(*odd.columns[:5], "leaf", "epoch")
    ) == to_multiset(expected)


def test_empty_input(nothing):
    assert mix(nothing, MixConfig(("source",), tokens=10)).collect() == []


@pytest.mark.parametrize(
    "change",
    [{"weights": {("a",): -1}}, {"weights": {(): 1}}, {"max_epochs": float("inf")}],
)
def test_rejects_invalid_config(change):
    with pytest.raises(ValueError):
        replace(MixConfig(), **change)


def test_query_respects_token_budget_and_domain_weights(spark, large_data):
    corpus_tokens = sum(
        len(words(row.text))
        for row in queries.read_documents(spark, large_data).select("text").collect()
    )
    tokens_by_domain = dict(
        queries.training_mix(spark, large_data)
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    shares = {"web": 0.5, "books": 0.3, "news": 0.2}
    assert tokens_by_domain == pytest.approx(
        {domain: share * 0.75 * corpus_tokens for domain, share in shares.items()},
        rel=0.02,
    )
