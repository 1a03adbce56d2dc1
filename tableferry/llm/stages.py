"""Pipeline stages that wrap the operators. Each takes a SparkSession, the input documents and the data directory.

Every stage processes texts in full, passes extra columns through regardless of their names, and returns
an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.bpe import encode_documents
from tableferry.llm.documents import PassthroughColumns
from tableferry.llm.mixing import mix
from tableferry.llm.near_duplicates import drop_near_duplicates
from tableferry.llm.quality_rules import filter_by_quality
from tableferry.llm.queries import (
    TRAINING_MIX,
    load_default_tokenizer,
    source_to_domain,
)
from tableferry.llm.repeated_passages import remove_repeated_passages


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source.

    Null and empty texts fail. A null source is never rejected, and duplicate rows get the same result.
    """
    return filter_by_quality(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null ids sort last, only one of any duplicate or tied rows is kept, and null and empty texts form one cluster.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages, update ``n_chars`` where the text changed, and drop documents that become empty.

    Null and empty input texts are unchanged. Passages in duplicate rows count as repeats. Ids are ignored.
    """
    passthrough = PassthroughColumns(docs, "text", "n_chars")
    is_modified = F.size("removed_spans") > 0
    deduplicated_df = remove_repeated_passages(passthrough.rows).filter(
        ~is_modified | (F.col("text") != "")
    )
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return passthrough.restored(deduplicated_df.withColumn("n_chars", n_chars))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to match the training mixture weights. A document used in two epochs appears twice.

    Null and empty texts are excluded. A null language or source is its own category, and duplicate rows
    are kept or dropped together.
    """
    passthrough = PassthroughColumns(
        docs,
        "doc_id",
        "text",
        "lang",
        "source",
        domain=source_to_domain(F.col("source")),
    )
    return passthrough.restored(mix(passthrough.rows, TRAINING_MIX))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and their count, ``n_tokens``, overwriting any columns with those names.

    Rows are encoded independently, and null or empty text produces no tokens.
    """
    return encode_documents(docs, load_default_tokenizer()).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )
