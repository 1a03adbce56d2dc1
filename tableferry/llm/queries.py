"""Queries that run the operators with production settings on a directory's ``documents`` and ``labels`` tables.

Results contain digests instead of text, making it easy to compare runs or systems.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.columns import first_matching_name
from tableferry.llm.bpe import BpeTokenizer, decode_documents, encode_documents
from tableferry.llm.documents import null_to_empty, split_words
from tableferry.llm.hamming import to_hex
from tableferry.llm.language_model import score_documents
from tableferry.llm.mixing import ANY, MixConfig, mix
from tableferry.llm.near_duplicates import near_duplicate_groups
from tableferry.llm.quality_classifier import QualityClassifier
from tableferry.llm.quality_rules import report_documents
from tableferry.llm.repeated_bytes import remove_repeated_bytes
from tableferry.llm.repeated_passages import remove_repeated_passages
from tableferry.llm.resharding import ShardManifest
from tableferry.scratch import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 8
HELD_OUT_FOLDS = 5
QUALITY_THRESHOLD = 0.3

# Sources by domain. Unlisted sources default to "web".
DOMAINS = {"books": ("src1", "src2", "src3"), "news": ("src4", "src5", "src6", "src7")}
TRAINING_MIX = MixConfig(
    weights={
        ("web",): 5,
        ("books",): 3,
        ("news",): 2,
        (ANY, "en"): 3,
        ("web", ANY, "src0"): 4,
    },
    share=0.75,
    max_epochs=2,
    seed=42,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_default_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load :data:`TOKENIZER_FILE` from a local directory, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return BpeTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def source_to_domain(source: Column) -> Column:
    """Map a source to its domain."""
    return first_matching_name(
        {domain: source.isin(*sources) for domain, sources in DOMAINS.items()}
        | {"web": F.lit(True)}
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum ``doc_id`` in its connected component of near duplicates."""
    return near_duplicate_groups(read_documents(spark, data_dir)).withColumn(
        "fingerprint", to_hex("fingerprint")
    )


_WORDS_SQL = r"""
    split AS (
        SELECT doc_id, coalesce(text, '') AS text,
            regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)"""


def _windows_sql(length: int) -> str:
    return f"""
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)
        QUALIFY count(*) OVER ahead = {length})"""


TEXT_SIGNALS_SQL = rf"""
    WITH {_WORDS_SQL}, {_windows_sql(8)},
    repeats AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
    covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeats, range(8) AS t(step) GROUP BY doc_id),
    lined AS (
        SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM split)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM lined LEFT JOIN covered USING (doc_id)"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it and its source pass the quality rules."""
    return report_documents(read_documents(spark, data_dir))


BACKOFF_SCORES_SQL = f"""
    WITH {_WORDS_SQL},
    ngrams AS (
        SELECT doc_id, place, lower(word) AS w, lag(lower(word)) OVER text AS v, lag(lower(word), 2) OVER text AS u
        FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
    counted AS (
        SELECT doc_id, place, greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS total,
            count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY w, doc_id) AS one,
            count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY v, w, doc_id) AS two,
            count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY u, v, w, doc_id) AS three
        FROM ngrams),
    scored AS (
        SELECT doc_id, one, least(place, 3) - sign(one) - sign(two) - sign(three) AS backoffs,
            CASE WHEN three > 0 THEN three / lag(two) OVER text WHEN two > 0 THEN two / lag(one) OVER text
                ELSE greatest(one, 1) / total END AS ratio
        FROM counted WINDOW text AS (PARTITION BY doc_id ORDER BY place))
    SELECT doc_id, count(one) AS n_words, count(*) FILTER (one = 0) AS n_unseen,
        coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
        coalesce(sum(log10(ratio) + backoffs * log10(0.4)), 0) AS log10_score,
        pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
    FROM split LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return score_documents(_read_texts(spark, data_dir))


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


KEPT_WORDS_SQL = f"""
    WITH {_WORDS_SQL}, {_windows_sql(35)},
    repeats AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
    covered AS (SELECT doc_id, place + step AS place FROM repeats, range(35) AS t(step)),
    kept AS (
        SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS content
        FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
        sha256(coalesce(content, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)"""


def deduplicated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 35-word passages that occur more than once."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_length("removed_spans").alias("n_removed"),
        F.sha2(F.concat_ws(" ", split_words("text")), 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token IDs and decode it again, returning the token count and digests."""
    tokenizer = load_default_tokenizer()
    return decode_documents(
        encode_documents(_read_texts(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents using :data:`TRAINING_MIX`, with one row for each epoch in which a document is used."""
    mixed_df = mix(
        read_documents(spark, data_dir).withColumn(
            "domain", source_to_domain(F.col("source"))
        ),
        TRAINING_MIX,
    )
    n_tokens = F.size(split_words("text")).cast("bigint").alias("n_tokens")
    return mixed_df.select(
        "doc_id", "domain", "lang", "source", n_tokens, "epoch", "draw"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a fifth of the labels from training."""
    docs = _read_texts(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col("quality").alias("label")
    )
    scores_df = QualityClassifier.trained(docs, labels.filter(~held_out)).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def rebalanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the table's files (one source shard each) into eight balanced shards and return each document's location."""
    source_manifest = ShardManifest.of_files(read_documents(spark, data_dir))
    text = null_to_empty("text")
    return (
        source_manifest.resharded(
            spark,
            source_manifest.equal_capacities(SHARDS),
            create_scratch_folder(spark, "resharding"),
        )
        .read(spark)
        .select(
            "doc_id",
            (F.octet_length(text).cast("bigint") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.lit("bytes").alias("law"),
            "shard",
            "slot",
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
