"""Training data pipeline: quality filtering, near and substring deduplication, source mixing and tokenization.

Each stage consumes the full output of the previous one. All but the last preserve their input columns.
See the operators in ``tableferry.llm`` for how each handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.llm import stages
from tableferry.llm.queries import read_documents
from tableferry.scratch import scratch_scope

STAGES = [
    ("quality_rules", stages.apply_quality_rules),
    ("near_dedup", stages.keep_one_of_near_duplicates),
    ("substring_dedup", stages.cut_repeated_passages),
    ("mixing", stages.mix_sources),
    ("bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope() as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
