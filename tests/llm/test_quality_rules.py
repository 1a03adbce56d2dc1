"""Tests for quality signals against a Python reference, and host filtering against hand-computed values."""

from __future__ import annotations

from collections import Counter

import pytest

from tableferry.llm import queries
from tableferry.llm.quality_rules import (
    SIGNAL_COLUMNS,
    evaluate_documents,
    evaluate_hosts,
    filter_by_quality,
)
from tableferry.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    words,
)
from tests.support import assert_matches_sql, to_multiset, get_physical_plan


def compute_quality_signals(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_for_edge_case_documents(odd):
    evaluated_df = evaluate_documents(odd)
    assert to_multiset(
        evaluated_df.select("doc_id", "host", *SIGNAL_COLUMNS)
    ) == to_multiset(
        (row[0], "host", *compute_quality_signals(row[1]))
        for row in EDGE_CASE_DOCUMENTS
    )
    assert {
        row.doc_id for row in evaluated_df.filter("NOT kept").select("doc_id").collect()
    } == {1, 2, 3, 4, 5, 14, 15, 17}
    assert "Python" not in get_physical_plan(evaluated_df)


def test_rejects_symbol_heavy_text_and_keeps_prose(spark):
    # Both the noisy and the clean texts are synthetic.
    tokens = words(generate_text(1, 60))
    noisy_texts = [
        " | ".join(tokens),
        " | ".join(tokens[:12]) + " " + " ".join(tokens[12:]),
    ]
    clean_texts = [
        " ".join(tokens),
        " ".join(tokens) + " Salt & pepper cost $3, or 5% more.",
    ]
    docs_df = make_documents_df(
        spark,
        [(i, text, "en", None) for i, text in enumerate(noisy_texts + clean_texts)],
    )
    results = (
        evaluate_documents(docs_df)
        .orderBy("doc_id")
        .select("base_failed", "failed", "kept")
        .collect()
    )
    assert results == [(False, True, False)] * len(noisy_texts) + [
        (False, False, True)
    ] * len(clean_texts)
    assert (
        sorted(row.text for row in filter_by_quality(docs_df).collect()) == clean_texts
    )


def test_drops_all_documents_from_rejected_host(spark):
    hosts = {"spam": (2, 18), "fine": (18, 2), "also fine": (19, 1), None: (1, 9)}
    rows = [
        (0, generate_text(i, 30) if i < num_passing else "too short", "en", host)
        for host, (num_passing, num_failing) in hosts.items()
        for i in range(num_passing + num_failing)
    ]
    filtered_df = filter_by_quality(make_documents_df(spark, rows))
    assert dict(filtered_df.groupBy("source").count().collect()) == {
        "fine": 18,
        "also fine": 19,
        None: 1,
    }


def test_host_rate_shrinkage_is_stronger_for_small_samples(spark):
    def evaluate_by_host(outcomes: list[tuple]) -> dict:
        hosts_df = evaluate_hosts(
            create_small_df(spark, outcomes, "host string, failed boolean"), 0.5
        )
        return {row.host: row for row in hosts_df.collect()}

    hosts = {
        "a": (200, 10),
        "b": (200, 30),
        "c": (200, 50),
        "bad": (200, 150),
        "unlucky": (1, 1),
    }
    rows = [
        (host, i < num_failing)
        for host, (num_docs, num_failing) in hosts.items()
        for i in range(num_docs)
    ]
    results = evaluate_by_host(rows)
    assert [host for host in hosts if results[host].host_rejected] == ["bad", "unlucky"]
    # Variance between hosts is so high that the prior strength is at its minimum of 2. The prior mean is 241/801.
    assert results["unlucky"].host_rate == pytest.approx((1 + 2 * 241 / 801) / 3)

    results = evaluate_by_host([row for row in rows if row[0] != "bad"])
    assert 0.15 < results["unlucky"].host_rate < 0.25
    assert results["c"].host_rate == pytest.approx(0.25, abs=0.01)


def test_empty_input(nothing):
    assert evaluate_documents(nothing).select("kept").collect() == []


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_query_matches_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        result_df.select("doc_id", *SIGNAL_COLUMNS, "base_failed"),
        queries.TEXT_SIGNALS_SQL,
        data_dir,
    )
