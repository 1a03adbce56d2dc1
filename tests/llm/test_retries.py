"""Tests that results are unchanged when tasks fail after emitting all their rows and are retried."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tableferry.llm.language_model import score_documents
from tableferry.llm.mixing import MixConfig, mix
from tableferry.llm.near_duplicates import near_duplicate_groups
from tableferry.llm.quality_rules import report_documents
from tableferry.llm.repeated_bytes import remove_repeated_bytes
from tableferry.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support import FAILURE_MESSAGE, to_multiset

OPERATORS = {
    "rules": report_documents,
    "near copies": near_duplicate_groups,
    "passages": remove_repeated_passages,
    "bytes": remove_repeated_bytes,
    "scores": score_documents,
    "mix": partial(mix, recipe=MixConfig(("source",), share=0.5)),
}


def inject_task_retries(df: DataFrame) -> DataFrame:
    """Make each task's first attempt emit every batch with its rows reversed, then fail."""

    def fail_first_attempt(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        yield from (batch[::-1] if is_first_attempt else batch for batch in batches)
        if is_first_attempt:
            raise OSError(FAILURE_MESSAGE)

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retries_do_not_change_results(spark, tiny_blocks, operator):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    assert to_multiset(operator(inject_task_retries(docs_df))) == to_multiset(
        operator(docs_df)
    )
