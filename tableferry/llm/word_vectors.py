"""Word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000), and per-document pooling.

Each term has a fixed, sparse, random *index vector*. Its *context vector* is the sum of the index
vectors of its neighbours across the corpus, so terms in similar contexts get similar vectors. Each word
yields two terms, its spelling and its shape; the shape is a fallback for spellings too rare to have a
useful context. Terms are hashed into a fixed number of slots, so model size is independent of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.arrays import run_start_mask, mix64
from tableferry.llm.batches import WordSpans, rebatch, with_columns

DIMENSIONS = 32
NONZEROS = 2
SPELLING_SLOTS, SHAPE_SLOTS = 2**15, 2**11
SLOTS = SPELLING_SLOTS + SHAPE_SLOTS
# Partial sums are split into slices and aggregated in two stages: per group of tasks, then globally.
SLICES, TASKS_PER_SUM = 16, 128
POOLING_BATCH_SIZE = 2**14
NUM_FEATURES = 2 * (DIMENSIONS + 2) + 1

# Byte classes for word shapes: lowercase, uppercase, digits, punctuation and non-ASCII.
# All other bytes share a default class.
BYTE_CLASSES = (
    range(0x61, 0x7B),
    range(0x41, 0x5B),
    range(0x30, 0x3A),
    b".,;:",
    range(0x80, 0x100),
)


def build_context_vectors(docs: DataFrame) -> np.ndarray:
    """Build a unit vector per slot from ``text``. Integer sums make the result independent of partitioning."""
    partial_sums = docs.select("text").mapInArrow(
        _sum_contexts, "slice bigint, sums array<bigint>"
    )
    summed = partial_sums.select(
        "slice", F.floor(F.spark_partition_id() / TASKS_PER_SUM).alias("tasks"), "sums"
    )
    for keys in (["slice", "tasks"], ["slice"]):
        summed = summed.groupBy(keys).applyInArrow(
            _merge_partial_sums, "slice bigint, tasks bigint, sums array<bigint>"
        )
    slices = (
        summed.toArrow().sort_by("slice")["sums"].combine_chunks().flatten().to_numpy()
    )

    # Count each term as its own neighbour once, so unseen terms fall back to their index vector.
    sums = slices.copy() if len(slices) else np.zeros(SLOTS * DIMENSIONS, np.int64)
    _add_index_vectors(sums, np.arange(SLOTS), np.arange(SLOTS))
    vectors = sums.reshape(SLOTS, DIMENSIONS)
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return :data:`NUM_FEATURES` features per text, all zero for a text with no words.

    For both spellings and shapes: the mean vector, a repetition score based on the squared norm of the
    mean under orthogonal term vectors, and the mean cosine similarity of adjacent terms. The last feature
    is the log word count.
    """
    words = WordSpans(texts)
    doc_ids = words.rows()
    num_docs = len(words.counts)
    doc_lengths = np.maximum(words.counts, 1)
    features = []
    for terms in _term_slots(words):
        sums = np.zeros((num_docs, DIMENSIONS))
        cosines = np.zeros(num_docs)
        for start in range(0, len(terms), POOLING_BATCH_SIZE):
            batch_terms, batch_doc_ids = (
                values[start : start + POOLING_BATCH_SIZE + 1]
                for values in (terms, doc_ids)
            )
            embeddings = vectors.take(batch_terms, axis=0)
            dot_products = np.einsum("ij,ij->i", embeddings[:-1], embeddings[1:])
            cosines += np.bincount(
                batch_doc_ids[1:],
                dot_products * (batch_doc_ids[:-1] == batch_doc_ids[1:]),
                num_docs,
            )
            offsets = np.flatnonzero(run_start_mask(batch_doc_ids[:POOLING_BATCH_SIZE]))
            for doc_id, doc_vectors in zip(
                batch_doc_ids[offsets],
                np.split(embeddings[:POOLING_BATCH_SIZE], offsets[1:]),
            ):
                sums[doc_id] += doc_vectors.sum(axis=0, dtype=np.float64)
        doc_terms, counts = np.unique(doc_ids * SLOTS + terms, return_counts=True)
        concentration = (
            np.bincount(doc_terms // SLOTS, counts * (counts - 1.0), num_docs)
            / doc_lengths**2.0
        )
        features += [
            sums / doc_lengths[:, None],
            concentration,
            cosines / np.maximum(doc_lengths - 1, 1),
        ]
    return np.column_stack([*features, np.log1p(words.counts)])


def _term_slots(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's spelling and shape slots. A shape encodes the first, middle and last two byte classes."""
    class_by_byte = np.zeros(256, np.int64)
    for class_id, byte_values in enumerate(BYTE_CLASSES, 1):
        class_by_byte[list(byte_values)] = class_id
    shapes, last_offsets = 0, words.stops - 1
    for offsets in (
        words.starts,
        (words.starts + last_offsets) // 2,
        np.maximum(last_offsets - 1, words.starts),
        last_offsets,
    ):
        shapes = (
            shapes * (len(BYTE_CLASSES) + 1) + class_by_byte[words.texts.data[offsets]]
        )
    return (words.hashes() % SPELLING_SLOTS).astype(np.int64), SPELLING_SLOTS + shapes


def _add_index_vectors(
    sums: np.ndarray, terms: np.ndarray, neighbours: np.ndarray
) -> None:
    for i in range(NONZEROS):
        hashes = (
            mix64(np.arange(SLOTS, dtype=np.uint64) * NONZEROS + i) % (2 * DIMENSIONS)
        ).astype(np.int64)
        np.add.at(
            sums,
            terms * DIMENSIONS + (hashes // 2)[neighbours],
            (hashes % 2 * 2 - 1)[neighbours],
        )


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(SLOTS * DIMENSIONS, np.int64)
    is_empty = True
    for batch in rebatch(batches):
        words, is_empty = WordSpans(batch["text"]), False
        bigram_ends = np.flatnonzero(~run_start_mask(words.rows()))
        for terms in _term_slots(words):
            _add_index_vectors(sums, terms[bigram_ends], terms[bigram_ends - 1])
            _add_index_vectors(sums, terms[bigram_ends - 1], terms[bigram_ends])
    if not is_empty:
        slices = pa.ListArray.from_arrays(
            np.arange(SLICES + 1) * (len(sums) // SLICES), sums
        )
        yield pa.record_batch({"slice": np.arange(SLICES), "sums": slices})


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += sum(sums.values.to_numpy() for sums in batch["sums"])
    yield with_columns(batch.slice(0, 1), sums=pa.array([total]))
