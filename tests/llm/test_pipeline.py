"""End-to-end tests for the corpus pipeline stages."""

from __future__ import annotations

import corpus_pipeline
from tableferry.scratch import materialize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, PASSAGE, generate_text
from tests.support import to_multiset


def test_each_stage_transforms_edge_case_documents(spark, odd):
    results, docs_df = {}, odd
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results[name] = docs_df.collect()
        assert name == "bpe" or docs_df.dtypes == odd.dtypes

    def get_doc_ids(stage_name: str) -> list:
        return sorted((row.doc_id for row in results[stage_name]), key=str)

    assert len(results["quality_rules"]) == len(EDGE_CASE_DOCUMENTS) - 8
    assert (
        get_doc_ids("near_dedup")
        == get_doc_ids("substring_dedup")
        == [-(2**63), 12, 13, 13, 16, 18, 6, 7, 8, 9, None]
    )
    assert not any(PASSAGE in row.text for row in results["substring_dedup"])
    (trimmed_doc,) = [row for row in results["substring_dedup"] if row.doc_id == 8]
    assert (trimmed_doc.text, trimmed_doc.n_chars, trimmed_doc.n_words) == (
        generate_text(4, 25),
        len(generate_text(4, 25)),
        "n_words",
    )
    assert to_multiset(results["mixing"]) != to_multiset(results["substring_dedup"])
    assert to_multiset(results["mixing"]) <= to_multiset(results["substring_dedup"] * 2)
    assert get_doc_ids("bpe") == get_doc_ids("mixing") and all(
        row.n_tokens == len(row.ids) > 0 for row in results["bpe"]
    )


def test_empty_corpus(spark, empty_data):
    result_df = corpus_pipeline.run(spark, empty_data)
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "lang", "source", "n_chars", "ids", "n_tokens"],
        0,
    )
