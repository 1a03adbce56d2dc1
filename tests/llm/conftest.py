"""Fixtures for the edge-case corpus, with a block size small enough to split it into many blocks."""

from __future__ import annotations

import pytest

from tableferry.llm import blocks
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def odd(spark):
    return with_clashing_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def nothing(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    """Write the edge-case documents with unique IDs and return the data directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    make_documents_df(
        spark, [doc._replace(doc_id=i) for i, doc in enumerate(EDGE_CASE_DOCUMENTS)]
    ).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1500)
