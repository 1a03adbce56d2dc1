"""64-bit fingerprints by majority vote, and an exact search for those that differ in few bits.

The search takes a family of bit masks such that any two fingerprints within the radius agree on all
bits of some mask. Each mask is a table whose buckets hold the fingerprints that agree on it. A crowded
bucket is neither compared nor cut short: the family is applied again to the bits that are still free
in it. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.documents import nested_literal, index_range, let
from tableferry.operators.skew import lookup_join_with_size, measured

BITS = 64
BUCKET_LIMIT = 512
# Votes are counted eight at a time, in the bytes of a bigint, which hold up to this many without a sign.
BYTE_CAPACITY = 127
LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101

MaskFamily = Callable[[Sequence[int]], list[list[int]]]


class _MaskTable(NamedTuple):
    """A mask, and the masks that take precedence for the pairs that agree on them too."""

    mask: int
    earlier: tuple[int, ...]


def majority_bits(hashes: Column) -> Column:
    """The bigint whose bits are those that are set in more than half of an array of bigints."""

    def tally(chunk: Column) -> Column:
        def packed(shift: Column) -> Column:
            def add(total: Column, value: Column) -> Column:
                return total + F.call_function("shiftright", value, shift).bitwiseAND(
                    LOWEST_BIT_OF_EACH_BYTE
                )

            return F.aggregate(chunk, F.lit(0).cast("bigint"), add)

        return F.transform(index_range(F.lit(8)), packed)

    def decided(tallies: Column, voters: Column) -> Column:
        def with_bit(bits: Column, bit: Column) -> Column:
            def add(total: Column, counts: Column) -> Column:
                return total + F.call_function(
                    "shiftright", counts[bit % 8], bit - bit % 8
                ).bitwiseAND(0xFF)

            ayes = F.aggregate(tallies, F.lit(0).cast("bigint"), add)
            return F.shiftleft(bits, 1).bitwiseOR((2 * ayes > voters).cast("bigint"))

        return F.aggregate(
            F.sequence(F.lit(BITS - 1), F.lit(0)), F.lit(0).cast("bigint"), with_bit
        )

    def voted(bound: Column) -> Column:
        chunks = index_range(F.ceil(F.size(bound) / BYTE_CAPACITY).cast("int"))
        tallies = F.transform(
            chunks,
            lambda at: let(
                F.slice(bound, at * BYTE_CAPACITY + 1, BYTE_CAPACITY), tally
            ),
        )
        return let(tallies, lambda counted: decided(counted, F.size(bound)))

    return let(hashes, voted)


def distance(left: Column, right: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def to_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_neighbours(members: DataFrame, radius: int, family: MaskFamily) -> DataFrame:
    """Rows of a ``member`` and an array of others that are ``near`` it, all as structs of the input's columns.

    ``members`` has each ``fingerprint`` once. ``family`` gives the bit positions of each mask, chosen
    from the given ones. A member may have several rows; each of its neighbours is in exactly one.
    """
    pending = members.select(F.struct("*").alias("member"), F.lit(0).alias("table"))
    tables, crowded_tables, found = [_MaskTable(0, ())], {0}, []
    while crowded_tables:
        entries, tables = _refine_tables(pending, tables, crowded_tables, family)
        divisible = nested_literal(
            [all(family(_free_bits(table))) for table in tables], "array<boolean>"
        )[F.col("table")]
        sizes = entries.groupBy("table", "bucket").count()
        crowded, size = measured(
            sizes.filter(divisible & (F.col("count") > BUCKET_LIMIT)).drop("count")
        )
        crowded_tables = (
            {row.table for row in crowded.select("table").distinct().collect()}
            if size
            else set()
        )
        if crowded_tables:
            pending = lookup_join_with_size(
                entries, crowded, size, ["table", "bucket"], "semi"
            )
            entries = lookup_join_with_size(
                entries, crowded, size, ["table", "bucket"], "anti"
            )
        found.append(_compare_within_buckets(entries, tables, radius))
    return reduce(DataFrame.unionByName, found)


def _refine_tables(
    pending: DataFrame, parents: list[_MaskTable], chosen: set[int], family: MaskFamily
) -> tuple[DataFrame, list[_MaskTable]]:
    """Enter the members of the chosen tables into new tables whose masks extend theirs."""
    tables, children = [], [[] for _ in parents]
    for number in sorted(chosen):
        parent = parents[number]
        masks = [sum(1 << bit for bit in bits) for bits in family(_free_bits(parent))]
        for at, mask in enumerate(masks):
            children[number].append(
                {"table": len(tables), "mask": _to_signed_int64(parent.mask | mask)}
            )
            tables.append(
                _MaskTable(parent.mask | mask, (*parent.earlier, *masks[:at]))
            )
    own = nested_literal(children, "array<array<struct<table: int, mask: bigint>>>")[
        F.col("table")
    ]
    bucket = F.col("member.fingerprint").bitwiseAND(F.col("mask")).alias("bucket")
    return (
        pending.select("member", F.inline(own)).select("member", "table", bucket),
        tables,
    )


def _compare_within_buckets(
    entries: DataFrame, tables: list[_MaskTable], radius: int
) -> DataFrame:
    """Compare within buckets of bounded size. A pair belongs to the first table in which it meets."""
    earlier = nested_literal(
        [list(map(_to_signed_int64, table.earlier)) for table in tables],
        "array<array<bigint>>",
    )[F.col("table")]

    def with_neighbours(member: Column) -> Column:
        def is_near(other: Column) -> Column:
            differing = member["fingerprint"].bitwiseXOR(other["fingerprint"])
            met_before = F.exists(earlier, lambda mask: differing.bitwiseAND(mask) == 0)
            return (F.bit_count(differing) <= radius) & (differing != 0) & ~met_before

        return F.struct(
            member.alias("member"), F.filter("members", is_near).alias("near")
        )

    buckets = entries.groupBy("table", "bucket").agg(
        F.collect_list("member").alias("members")
    )
    linked = F.filter(
        F.transform("members", with_neighbours), lambda entry: F.size(entry["near"]) > 0
    )
    return buckets.filter(F.size("members") > 1).select(F.inline(linked))


def _free_bits(table: _MaskTable) -> list[int]:
    return [bit for bit in range(BITS) if not table.mask >> bit & 1]


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> (BITS - 1) << BITS)
