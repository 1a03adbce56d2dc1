"""Cluster near-duplicate documents using SimHash and covering locality-sensitive hashing.

Random bit sampling would miss some close pairs. These masks (Pagh, "Locality-sensitive Hashing without
False Negatives", 2016) guarantee that every pair within the Hamming radius collides under at least one.
Fingerprints are deduplicated before the search, so exact duplicates add nothing to its cost.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import cycle
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.documents import PassthroughColumns, shingle_hashes, split_words
from tableferry.llm.hamming import majority_bits, find_neighbours
from tableferry.operators.graph import Graph
from tableferry.operators.skew import lookup_join, lookup_join_with_size, measured
from tableferry.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 2
# The number of LSH tables doubles with each additional bit of radius.
MAX_RADIUS = 8


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the bits set in over half of a text's shingle hashes, lowercasing only A-Z; 0 if it has no words."""
    is_ascii = F.length(text) == F.octet_length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return majority_bits(shingle_hashes(split_words(lowercased), shingle_words))


def covering_masks(bits: Sequence[int], radius: int) -> list[list[int]]:
    """Build masks such that, for any ``radius`` bits, at least one mask excludes them all.

    Each bit is labelled with a non-zero vector over GF(2) of length ``radius + 1``. A vector's mask contains
    the bits whose labels aren't orthogonal to it, and some vector is orthogonal to any ``radius`` labels.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    return [
        [
            bit
            for bit, label in zip(bits, cycle(vectors))
            if (label & vector).bit_count() % 2
        ]
        for vector in vectors
    ]


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, bigint ``fingerprint`` and ``component_id``, dropping other columns.

    Fingerprints within Hamming distance ``radius`` are linked. Each connected component is identified by its
    minimum ``doc_id``, or null if all its IDs are null. Null texts and texts with no words have fingerprint 0
    and are linked as usual. Duplicate rows are preserved, and empty input returns an empty result.
    """
    fingerprints_df = materialize(
        docs.select(
            "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    joined_df = lookup_join(
        fingerprints_df,
        _min_per_component(fingerprints_df, F.col("doc_id"), radius),
        ["fingerprint"],
        "left",
    )
    return joined_df.select(
        "doc_id", "fingerprint", F.coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row, unchanged, per component of :func:`near_duplicate_groups`.

    The row with the lowest ``doc_id`` is kept (nulls last), with ties broken by text hash. Among rows
    with the same ID and text, the choice is arbitrary.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprints_df = materialize(
        docs.select(row_key, simhash(F.col("text"), shingle_words)).toDF(
            "identity", "fingerprint"
        )
    )
    counts_df = fingerprints_df.groupBy("identity", "fingerprint").count()
    clustered_df = lookup_join(
        counts_df,
        _min_per_component(fingerprints_df, F.col("identity"), radius),
        ["fingerprint"],
    )
    is_canonical = F.col("identity") == F.col("least")
    duplicate_keys_df, size = measured(
        clustered_df.filter(~is_canonical | (F.col("count") > 1)).select(
            "identity", is_canonical.alias("stays_once")
        )
    )

    passthrough = PassthroughColumns(docs, identity=row_key)
    deduplicated_df = lookup_join_with_size(
        passthrough.rows, duplicate_keys_df, size, ["identity"], "anti"
    )
    repeated_canonical_df = duplicate_keys_df.filter("stays_once")
    if not repeated_canonical_df.isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            lookup_join(
                passthrough.rows, repeated_canonical_df, ["identity"], "semi"
            ).dropDuplicates(["identity"])
        )
    return passthrough.restored(deduplicated_df)


def _min_per_component(df: DataFrame, value: Column, radius: int) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row component to the component's minimum ``value``, as ``least``."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must lie between 0 and {MAX_RADIUS}")
    vertices_df = materialize(
        df.groupBy("fingerprint").agg(
            F.min(value).alias("least"), F.count("*").alias("members")
        )
    )
    neighbours_df = find_neighbours(
        vertices_df.select("fingerprint"),
        radius,
        partial(covering_masks, radius=radius),
    )
    fingerprint = F.col("member.fingerprint")
    edges_df = neighbours_df.select(
        fingerprint,
        F.explode(
            F.filter("near.fingerprint", lambda neighbour: neighbour < fingerprint)
        ),
    ).toDF("tail", "head")
    components_df = vertices_df.join(
        Graph(edges_df).components().toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    clustered_df = components_df.filter(
        F.col("component").isNotNull() | (F.col("members") > 1)
    )
    clustered_df = materialize(
        clustered_df.withColumn(
            "component", F.coalesce("component", "fingerprint")
        ).drop("members")
    )
    component_min_df = clustered_df.groupBy("component").agg(
        F.min("least").alias("least")
    )
    return lookup_join(
        clustered_df.drop("least"), component_min_df, ["component"]
    ).drop("component")
