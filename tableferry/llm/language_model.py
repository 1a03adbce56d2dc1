"""Stupid-backoff n-gram scores (Brants et al., "Large Language Models in Machine Translation", 2007).

The model is fully distributed. For each order, documents are exploded into n-grams, a hash-partitioned
count table is aggregated, and the two are joined partition by partition. The counts are then joined back
to their documents, where the per-word scores are summed. N-grams are keyed by 64-bit hashes.
"""

from __future__ import annotations

from functools import reduce
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import sum_or_zero
from tableferry.llm.arrays import (
    KeyGroups,
    combine_hashes,
    run_start_mask,
    stable_argsort,
    window_start_mask,
)
from tableferry.llm.batches import WordSpans, extend_schema, with_columns
from tableferry.llm.blocks import (
    Block,
    BlockStore,
    PackedRecordLayout,
    group_round_robin,
)
from tableferry.llm.documents import PassthroughColumns
from tableferry.scratch import materialize
from tableferry.session import session_settings

_NGRAM_LAYOUT = PackedRecordLayout(ngram=np.uint64, occurrences=np.uint32)
_COUNT_TABLE_LAYOUT = PackedRecordLayout(ngram=np.uint64, total=np.int64)
_JOINED_COUNTS_LAYOUT = PackedRecordLayout(total=np.int64)
# Joined counts are mostly zero bytes, which zstd stores in half the space the default codec needs.
_ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
_SCORES_SCHEMA = (
    "n_words bigint, n_unseen bigint, n_backoffs bigint, log10_score double"
)


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each ``text`` against the n-gram counts of a corpus, keeping every column except ``text``.

    Each lowercased word scores count(context word) / count(context), using the longest context it was
    seen with (up to ``order - 1`` words of its document), multiplied by ``backoff`` for each context word
    dropped. With no context this is its unigram frequency; an unseen word backs off once more, to a
    count of one. If ``corpus`` is omitted, scoring is leave-one-out: each row is scored against all *other*
    rows, including its duplicates, since its own counts would make any text look likely.

    Adds ``n_words``, ``n_unseen``, ``n_backoffs``, ``log10_score`` (summed over the words) and
    ``perplexity``. Null texts and texts with no words get zeros and a null perplexity. IDs are not used.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be positive, and the backoff factor above 0 and at most 1"
        )
    passthrough = PassthroughColumns(docs, "text")
    doc_blocks = BlockStore(passthrough.rows)
    corpus_blocks = doc_blocks if corpus is None else BlockStore(corpus.select("text"))
    leave_one_out = corpus is None
    num_partitions = max(doc_blocks.partitions, corpus_blocks.partitions)

    count_dfs = []
    # Process the longest n-grams first, before other counts are materialized, as they need the most disk.
    for length in range(order, 0, -1):
        ngrams = _explode_ngrams(doc_blocks, length, num_partitions)
        count_table = _build_count_table(
            (
                ngrams
                if leave_one_out
                else _explode_ngrams(corpus_blocks, length, num_partitions)
            ),
            num_partitions,
            leave_one_out,
        )
        with session_settings(docs.sparkSession, _ZSTD_COMPRESSION_CONF):
            count_dfs.append(
                materialize(_join_counts(ngrams, count_table)).withColumn(
                    "length", F.lit(length)
                )
            )
    corpus_word_count = (
        corpus_blocks.map(_count_words, "words bigint")
        .agg(sum_or_zero("words"))
        .first()[0]
    )

    def compute_scores(block: Block, counts: pa.Table) -> pa.RecordBatch:
        return _score_block(
            block, counts, order, backoff, corpus_word_count, leave_one_out
        )

    schema = extend_schema(passthrough.rows.drop("text").schema, _SCORES_SCHEMA)
    scores_df = doc_blocks.join(
        reduce(DataFrame.unionByName, count_dfs), compute_scores, schema
    )
    perplexity = F.pow(10.0, F.try_divide(-F.col("log10_score"), F.col("n_words")))
    result_df = scores_df.withColumn("perplexity", perplexity)
    return passthrough.restored(
        result_df, "n_words", "n_unseen", "n_backoffs", "log10_score", "perplexity"
    )


def _explode_ngrams(blocks: BlockStore, length: int, num_partitions: int) -> DataFrame:
    """Return each block's distinct n-grams with their counts in that block."""

    def explode(block: Block) -> pa.RecordBatch:
        words = _words(block)
        ngrams = KeyGroups(_hash_ngrams(words.hashes(), words.offsets, length)[0])
        return _NGRAM_LAYOUT.scatter(
            block.number, num_partitions, *ngrams.keys, ngrams.sizes
        )

    return blocks.map(explode, _NGRAM_LAYOUT.schema)


def _build_count_table(
    ngrams: DataFrame, num_partitions: int, leave_one_out: bool
) -> DataFrame:
    """Aggregate total counts per n-gram, sorted by n-gram within each partition.

    Leave-one-out scoring prunes n-grams that occur only once, since no other document contains them.
    """

    def aggregate_counts(partition: pa.Table) -> pa.Table:
        hashes, occurrences = _NGRAM_LAYOUT.unpack(partition)
        groups = KeyGroups(hashes)
        totals = groups.reduce(np.add, occurrences.astype(np.int64))
        keep_mask = totals > leave_one_out
        return pa.Table.from_batches(
            [
                _COUNT_TABLE_LAYOUT.scatter(
                    0, num_partitions, groups.keys[0][keep_mask], totals[keep_mask]
                )
            ]
        )

    return group_round_robin(ngrams, "partition").applyInArrow(
        aggregate_counts, _COUNT_TABLE_LAYOUT.schema
    )


def _join_counts(ngrams: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left join exploded n-grams to a count table, filling missing counts with 0."""

    def join_partition(requests: pa.Table, counts: pa.Table) -> pa.Table:
        corpus_hashes, totals = _COUNT_TABLE_LAYOUT.unpack(counts)
        indices = pc.index_in(
            _NGRAM_LAYOUT.unpack(requests)[0], pa.array(corpus_hashes)
        )
        return _JOINED_COUNTS_LAYOUT.reply(
            requests, pc.take(totals, indices).fill_null(0).to_numpy()
        )

    return (
        group_round_robin(ngrams, "partition")
        .cogroup(group_round_robin(count_table, "partition"))
        .applyInArrow(join_partition, _JOINED_COUNTS_LAYOUT.schema)
    )


def _score_block(
    block: Block,
    joined_counts: pa.Table,
    order: int,
    backoff: float,
    corpus_word_count: int,
    leave_one_out: bool,
) -> pa.RecordBatch:
    """Score a block's documents, using each word's longest n-gram with a non-zero count."""
    words = _words(block)
    hashes, row_indices = words.hashes(), words.rows()
    context_counts = np.maximum(corpus_word_count - leave_one_out * words.counts, 1)[
        row_indices
    ]
    ratios = 1 / context_counts
    match_lengths = np.zeros(len(row_indices), np.int64)
    for length in range(1, order + 1):
        ngrams, end_indices = _hash_ngrams(hashes, words.offsets, length)
        groups = KeyGroups(ngrams)
        group_ids = groups.spread(np.arange(len(groups.sizes)))
        counts = np.zeros(len(row_indices), np.int64)
        counts[end_indices] = _JOINED_COUNTS_LAYOUT.answers(
            joined_counts.filter(pc.equal(joined_counts["length"], length))
        )[0][group_ids]
        if leave_one_out:
            counts[end_indices] -= _count_occurrences(
                group_ids * len(words.counts) + row_indices[end_indices]
            )
        seen = np.flatnonzero(counts > 0)
        ratios[seen], match_lengths[seen] = (
            counts[seen] / np.maximum(context_counts[seen], counts[seen]),
            length,
        )
        context_counts = np.roll(counts, 1)
    backoffs = (
        np.minimum(np.arange(len(row_indices)) - words.offsets[row_indices] + 1, order)
        - match_lengths
    )

    def sum_per_document(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(row_indices, values, len(words.counts)).astype(dtype)

    return with_columns(
        block.rows.drop_columns("text"),
        n_words=words.counts,
        n_unseen=sum_per_document(match_lengths == 0, np.int64),
        n_backoffs=sum_per_document(backoffs, np.int64),
        log10_score=sum_per_document(
            np.log10(ratios) + backoffs * log10(backoff), np.float64
        ),
    )


def _words(block: Block) -> WordSpans:
    return WordSpans(pc.utf8_lower(block.rows["text"]))


def _count_words(block: Block) -> pa.RecordBatch:
    return pa.record_batch({"words": [len(WordSpans(block.rows["text"]).starts)]})


def _hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and last-word index of each n-gram that lies within a single document."""
    ngrams = hashes
    for shift in range(1, length):
        ngrams = combine_hashes(ngrams[:-1], hashes[shift:])
    starts = np.flatnonzero(window_start_mask(offsets, length))
    return ngrams[starts], starts + (length - 1)


def _count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the total number of occurrences of the key at each position."""
    order = stable_argsort(keys)
    run_lengths = np.diff(np.flatnonzero(run_start_mask(keys[order])), append=len(keys))
    result = np.empty(len(keys), np.int64)
    result[order] = np.repeat(run_lengths, run_lengths)
    return result
