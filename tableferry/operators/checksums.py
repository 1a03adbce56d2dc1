"""Checksum-based data comparison, which shuffles small aggregates instead of full rows.

A group's checksum is its row count and the exact sums of two independent 64-bit row hashes. The sums
are order-independent, sensitive to duplicate rows, and can be rolled up into larger groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.functions.columns import column, floor_to, sum_or_zero
from tableferry.functions.hashing import NUM_HASH_CHUNKS, row_hash_chunks
from tableferry.operators.sides import IN_SOURCE, SIDES, union_sides, is_from
from tableferry.operators.skew import lookup_join
from tableferry.scratch import materialize

_SEEDS = (1, 2)
_CHECKSUM_PARTS = ("rows", *[f"sum_{i}" for i in range(len(_SEEDS) * NUM_HASH_CHUNKS)])
_SUM_COLUMNS = [f"{side}_{part}" for side in SIDES for part in _CHECKSUM_PARTS]


def compare_checksums(
    source: DataFrame, target: DataFrame, group_expr: Column
) -> DataFrame:
    """Compare source and target row counts and checksums, grouped by the aliased ``group_expr``.

    ``agrees`` is true where they match. Only the source's columns are compared. A side with no rows
    in a group has a null checksum.
    """

    def build_checksum(side: str) -> Column:
        return F.when(
            F.col(f"{side}_rows") > 0, F.md5(F.to_csv(_fingerprint(side)))
        ).alias(f"{side}_checksum")

    sums = _sum_hashes(union_sides(source, target), group_expr)
    return sums.select(
        sums[0],
        "source_rows",
        "target_rows",
        _fingerprints_match().alias("agrees"),
        *map(build_checksum, SIDES),
    )


def compare_range_checksums(
    source: DataFrame, target: DataFrame, key: str, width: int
) -> DataFrame:
    """Run :func:`compare_checksums` by ``range_start``, the integer key rounded down to a multiple of ``width``."""
    return compare_checksums(
        source, target, floor_to(column(key), width).alias("range_start")
    )


def find_mismatched_ranges(
    source: DataFrame, target: DataFrame, key: str, widths: Sequence[int]
) -> DataFrame:
    """Return the ``width``, ``range_start`` and row counts of mismatched key ranges at every width.

    Each width must divide the previous one. The first scan computes checksums at the second-smallest
    width and rolls them up into the wider ranges. The second scan computes checksums at the smallest
    width, only within the mismatched ranges.
    """
    if len(widths) < 2 or any(
        wider % narrower for wider, narrower in zip(widths, widths[1:])
    ):
        raise ValueError("Give at least two widths, each a divisor of the one before")
    *coarse_widths, fine_width = widths
    combined = union_sides(source, target)
    base_start = floor_to(column(key), coarse_widths[-1])
    base_sums = materialize(_sum_hashes(combined, base_start.alias("_base_start")))

    coarse_sums = (
        base_sums.withColumn("width", F.explode(F.lit(coarse_widths)))
        .groupBy(
            "width", floor_to(F.col("_base_start"), F.col("width")).alias("range_start")
        )
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
    )
    mismatched_ranges = base_sums.filter(~_fingerprints_match()).select("_base_start")
    candidates = lookup_join(
        combined.withColumn("_base_start", base_start),
        mismatched_ranges,
        ["_base_start"],
        "semi",
    )
    fine_sums = _sum_hashes(
        candidates.drop("_base_start"),
        floor_to(column(key), fine_width).alias("range_start"),
    )
    return (
        coarse_sums.unionByName(fine_sums.withColumn("width", F.lit(fine_width)))
        .filter(~_fingerprints_match())
        .select(
            F.col("width").cast("bigint"), "range_start", "source_rows", "target_rows"
        )
    )


def find_duplicate_groups(df: DataFrame, group_col: str) -> DataFrame:
    """Find groups, such as files, whose rows are identical to those of a group with a smaller key.

    Returns each duplicate with its ``row_count`` and ``copy_of``, the smallest group key with the same rows.
    """
    sums = [
        F.sum(term).alias(part)
        for term, part in zip(
            _checksum_terms(df.drop(group_col).schema), _CHECKSUM_PARTS
        )
    ]
    checksums = materialize(df.groupBy(column(group_col)).agg(*sums))
    canonical = checksums.groupBy(*_CHECKSUM_PARTS).agg(
        F.min(column(group_col)).alias("copy_of"), F.count("*").alias("groups")
    )
    duplicates = lookup_join(
        checksums, canonical.filter(F.col("groups") > 1), _CHECKSUM_PARTS
    ).filter(column(group_col) != F.col("copy_of"))
    return duplicates.select(
        column(group_col), F.col("rows").alias("row_count"), "copy_of"
    )


def _checksum_terms(schema: StructType) -> list[Column]:
    """Return a row's contribution to each part of its group's checksum."""
    return [
        F.lit(1),
        *[chunk for seed in _SEEDS for chunk in row_hash_chunks(schema, seed)],
    ]


def _sum_hashes(df: DataFrame, group_expr: Column) -> DataFrame:
    terms = _checksum_terms(df.drop(IN_SOURCE).schema)
    hashed = df.select(
        group_expr,
        IN_SOURCE,
        *[term.alias(part) for term, part in zip(terms, _CHECKSUM_PARTS)],
    )
    return hashed.groupBy(hashed[0]).agg(
        *[
            sum_or_zero(F.when(is_from(side), F.col(part))).alias(f"{side}_{part}")
            for side in SIDES
            for part in _CHECKSUM_PARTS
        ]
    )


def _fingerprint(side: str) -> Column:
    return F.struct(*[F.col(f"{side}_{part}").alias(part) for part in _CHECKSUM_PARTS])


def _fingerprints_match() -> Column:
    return _fingerprint("source") == _fingerprint("target")
