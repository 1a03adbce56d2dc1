"""Tests for SimHash fingerprints and both near-duplicate searches against a brute-force pairwise reference."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from tableferry.llm import hamming
from tableferry.llm.fingerprints import FingerprintIndex, block_masks, weighted_simhash
from tableferry.llm.near_duplicates import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tableferry.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    words,
)
from tests.support import to_multiset, get_physical_plan


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def count_shingles(text: str, shingle_size: int) -> Counter:
    tokens = words(text)
    return Counter(
        " ".join(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    )


def voted(weights: dict[str, int]) -> int:
    hashes = [
        (xxhash.xxh64_intdigest(term.encode(), 42), weight)
        for term, weight in weights.items()
    ]
    bit_sums = [
        sum(weight if term_hash >> bit & 1 else -weight for term_hash, weight in hashes)
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [
        voted(count_shingles((row[1] or "").encode().lower().decode(), 3))
        for row in rows
    ]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 2:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = [
        [
            row[0]
            for row, label in zip(rows, labels)
            if label == group and row[0] is not None
        ]
        for group in labels
    ]
    return [
        (row[0], fingerprint, min(ids, default=None))
        for row, fingerprint, ids in zip(rows, fingerprints, member_ids)
    ]


@pytest.mark.parametrize("family", [covering_masks, block_masks])
@pytest.mark.parametrize(
    ("bits", "radius"),
    [(range(64), 0), (range(64), 2), (range(3, 60, 3), 3), (range(2), 2)],
)
def test_masks_guarantee_a_match_within_hamming_radius(family, bits, radius):
    masks = [set(mask) for mask in family(list(bits), radius)]
    assert all(
        any(mask.isdisjoint(flipped_bits) for mask in masks)
        for flipped_bits in combinations(bits, radius)
    )


def test_edge_case_groups_match_reference(odd):
    assert to_multiset(near_duplicate_groups(odd)) == to_multiset(
        compute_expected_groups(EDGE_CASE_DOCUMENTS)
    )


def test_oversized_buckets_do_not_drop_matches(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(hamming, "BUCKET_LIMIT", 25)
    base_tokens = words(generate_text(1, 250))
    rows = [
        (i, " ".join([*base_tokens[:i], "changed", *base_tokens[i + 1 :]]))
        for i in range(150)
    ]
    expected = compute_expected_groups(rows)
    assert (
        1 < len({row[2] for row in expected}) < 100 < len({row[1] for row in expected})
    )
    assert to_multiset(
        near_duplicate_groups(make_documents_df(spark, rows))
    ) == to_multiset(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(odd):
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    duplicates = [EDGE_CASE_DOCUMENTS[i] for i in (1, 2, 9, 10, 12, 16, 22)]
    assert to_multiset(deduplicated_df.select(odd.columns[:5])) == to_multiset(
        EDGE_CASE_DOCUMENTS
    ) - to_multiset(duplicates)


def test_weighted_simhash_matches_reference_on_edge_cases(odd):
    weights = [
        {
            term: n.bit_length()
            for term, n in count_shingles((row.text or "").lower(), 2).items()
        }
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert [row[0] for row in odd.select(weighted_simhash("text")).collect()] == list(
        map(voted, weights)
    )


def test_fingerprint_index_finds_each_near_duplicate_pair_once(spark, monkeypatch):
    monkeypatch.setattr(hamming, "BUCKET_LIMIT", 30)
    rng = Random(2)
    centres = [rng.getrandbits(64) for _ in range(2)]
    fingerprints = [
        to_signed_int64(
            rng.choice(centres) ^ sum({1 << rng.randrange(64) for _ in range(i % 5)})
        )
        for i in range(300)
    ]
    rows = [*enumerate(fingerprints), (0, fingerprints[0]), (None, fingerprints[1])]
    fingerprints_df = create_small_df(
        spark, [*rows, (7, None)], "doc_id bigint, fingerprint bigint"
    )
    index = FingerprintIndex(fingerprints_df.withColumn("member", F.lit(1)))

    expected_pairs = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(fingerprints)), 2)
        if hamming_distance(*pair) <= 3
    ]
    assert to_multiset(
        index.pairs().select("fingerprint", "other_fingerprint", "distance")
    ) == to_multiset(expected_pairs)
    expected_docs = [
        (
            *row,
            1,
            fingerprints.index(row[1]),
            sum(hamming_distance(row[1], other) <= 3 for _, other in rows) - 1,
        )
        for row in rows
    ]
    assert to_multiset(index.documents()) == to_multiset(
        [*expected_docs, (7, None, 1, None, 0)]
    )
    assert "Python" not in get_physical_plan(index.pairs())


def test_empty_input_returns_no_rows(nothing):
    assert near_duplicate_groups(nothing).collect() == []
    assert (
        FingerprintIndex(nothing.withColumn("fingerprint", weighted_simhash("text")))
        .documents()
        .collect()
        == []
    )
