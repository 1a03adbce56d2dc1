"""SimHash fingerprints of weighted terms, and the search for close ones in permuted block tables.

After Charikar (2002) and Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling"
(2007). A fingerprint depends on its text alone, so those of different runs can be compared. Only
built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.documents import (
    PassthroughColumns,
    index_range,
    let,
    shingle_hashes,
    split_words,
)
from tableferry.llm.hamming import BITS, distance, majority_bits, find_neighbours
from tableferry.operators.skew import lookup_join
from tableferry.scratch import materialize

# A table is keyed by this many blocks. At radius 3 that makes 20 tables with keys of about 32 bits.
KEY_BLOCKS = 3


def weighted_simhash(text: Column | str, term_words: int = 2) -> Column:
    """The bigint SimHash of a text whose terms are its runs of ``term_words`` lower-cased words.

    A term that occurs n times has the weight 1 + floor(log2 n), so that repetition doesn't drown the
    rest. It votes for the bits that its hash has and against the others, once per unit of weight. A
    bit is set if its balance is positive, so a tie gives 0, and so does a null or wordless text.
    """

    def ballots(ordered: Column) -> Column:
        def weighted(firsts: Column) -> Column:
            def votes(first: Column, at: Column) -> Column:
                occurrences = F.coalesce(F.get(firsts, at + 1), F.size(ordered)) - first
                return F.array_repeat(ordered[first], F.length(F.bin(occurrences)))

            return F.flatten(F.transform(firsts, votes))

        def is_first(at: Column) -> Column:
            return ~ordered[at].eqNullSafe(F.get(ordered, at - 1))

        return let(F.filter(index_range(F.size(ordered)), is_first), weighted)

    return majority_bits(
        let(
            F.sort_array(shingle_hashes(split_words(F.lower(text)), term_words)),
            ballots,
        )
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """The share of bits on which two fingerprints agree: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def block_masks(bits: Sequence[int], radius: int) -> list[list[int]]:
    """The bits of each choice of leading blocks. Up to ``radius`` differences leave some choice untouched."""
    count = radius + KEY_BLOCKS
    blocks = [
        bits[len(bits) * at // count : len(bits) * (at + 1) // count]
        for at in range(count)
    ]
    return [
        [bit for block in leading for bit in block]
        for leading in combinations(blocks, KEY_BLOCKS)
    ]


class FingerprintIndex:
    """All pairs of rows whose bigint ``fingerprint`` columns differ in at most ``radius`` bits.

    Rows with equal fingerprints form a class, named by its least non-null ``doc_id``, and are searched
    as one. Repeated rows are members like any others. A null fingerprint has no class and no links.
    Other columns pass through unless a result has their name, and an empty table gives empty results.
    """

    def __init__(self, fingerprinted: DataFrame, radius: int = 3):
        if not 0 <= radius <= BITS - KEY_BLOCKS:
            raise ValueError(f"The radius must lie between 0 and {BITS - KEY_BLOCKS}")
        self._carrier = PassthroughColumns(fingerprinted, "doc_id", "fingerprint")
        self._rows = materialize(self._carrier.rows)
        by_value = self._rows.filter(F.col("fingerprint").isNotNull()).groupBy(
            "fingerprint"
        )
        self._classes = materialize(
            by_value.agg(
                F.min("doc_id").alias("class_id"), F.count("*").alias("members")
            )
        )
        self._found = find_neighbours(
            self._classes, radius, partial(block_masks, radius=radius)
        )

    def pairs(self) -> DataFrame:
        """Each pair of different, close fingerprints once, with their classes and ``distance``."""
        linked = self._found.select("member", F.explode("near").alias("other"))
        own = F.col("member.fingerprint")
        other = F.col("other.fingerprint")
        return linked.filter(own < other).select(
            "member.class_id",
            F.col("other.class_id").alias("other_class_id"),
            own,
            other.alias("other_fingerprint"),
            distance(own, other).alias("distance"),
        )

    def documents(self) -> DataFrame:
        """The rows with their ``class_id`` and ``n_links``, the number of other rows within the radius."""
        near = F.aggregate(
            "near.members", F.lit(0).cast("bigint"), lambda total, more: total + more
        )
        across = self._found.select(
            "member.fingerprint", "member.class_id", near.alias("n_links")
        )
        within = self._classes.select(
            "fingerprint", "class_id", (F.col("members") - 1).alias("n_links")
        )
        linked = across.unionByName(within.filter("n_links > 0")).groupBy(
            "fingerprint", "class_id"
        )
        joined = lookup_join(
            self._rows,
            linked.agg(F.sum("n_links").alias("n_links")),
            ["fingerprint"],
            "left",
        )
        alone = F.when(F.col("fingerprint").isNotNull(), F.col("doc_id"))
        completed = joined.withColumns(
            {
                "class_id": F.coalesce("class_id", alone),
                "n_links": F.zeroifnull("n_links"),
            }
        )
        return self._carrier.restored(completed, "class_id", "n_links")
