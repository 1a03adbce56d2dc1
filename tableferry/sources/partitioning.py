"""Partitioning strategies for file tables, so that a change rewrites only the affected partitions."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from hashlib import sha256
from math import ceil, sqrt
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import (
    column,
    count_below,
    first_matching_name,
    floor_to,
)
from tableferry.functions.times import month_label
from tableferry.operators.sketches import estimate_split_bounds

NULL_PARTITION_LABEL = "none"

# Tables up to this many rows get one key range. Above it, range count and size both grow as sqrt(row count).
MIN_ROWS_PER_RANGE = 10_000
MAX_RANGES = 2_000
# Up to this many bounds, a linear search is faster than a binary search.
SMALL_BOUNDS_THRESHOLD = 40
# Wrapped tiles get one first-column bucket per this many bytes. Much smaller files cost more to open than to read.
TILE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Partitioning(ABC):
    """Assigns each row to the partition folder ``name=label``, where the label depends only on :attr:`columns`."""

    source_column: str
    # Salt values per partition, regardless of its size. Guards against skew, since one label may have most rows.
    lanes: ClassVar[int] = 8

    @property
    @abstractmethod
    def name(self) -> str:
        """The name of the partition column."""

    @property
    @abstractmethod
    def label(self) -> Column:
        """The expression for a row's partition value, a string that is never null or empty."""

    @property
    def columns(self) -> set[str]:
        """The source columns that the label is derived from."""
        return {self.source_column}

    def to_json(self) -> str:
        """Serialize the partitioning to the JSON spec stored with the table."""
        return json.dumps({"kind": type(self).__name__, **asdict(self)})

    @staticmethod
    def from_json(text: str) -> Partitioning:
        """Deserialize a partitioning from the output of :meth:`to_json`."""
        spec = json.loads(text)
        subclasses_by_name = {
            subclass.__name__: subclass for subclass in Partitioning.__subclasses__()
        }
        return subclasses_by_name[spec.pop("kind")](**spec)


class Months(Partitioning):
    """One partition per month of a date column, plus one for null dates."""

    @property
    def name(self) -> str:
        return f"{self.source_column}_month"

    @property
    def label(self) -> Column:
        return month_label(column(self.source_column))


class Values(Partitioning):
    """One partition per value of a low-cardinality column, such as the run ID."""

    @property
    def name(self) -> str:
        return f"{self.source_column.lstrip('_')}_value"

    @property
    def label(self) -> Column:
        text = column(self.source_column).cast("string")
        return F.when(text != "", text).otherwise(NULL_PARTITION_LABEL)


@dataclass(frozen=True)
class Tiles(Partitioning):
    """One partition per ``width`` values of an integer column and ``height`` values of a second one.

    Suits tables that grow in two dimensions, such as logs by worker and line: old tiles aren't rewritten.
    If ``across`` is set, the first column's tiles wrap modulo that many buckets, so that sparse values share
    partitions. :meth:`grown_to` splits the buckets as the table grows.
    """

    width: int
    second_column: str
    height: int
    across: int | None = None
    lanes: ClassVar[int] = 1

    @property
    def name(self) -> str:
        return f"{self.source_column}_{self.second_column}_tile"

    @property
    def columns(self) -> set[str]:
        return {self.source_column, self.second_column}

    @property
    def label(self) -> Column:
        first_col = column(self.source_column)
        second_col = column(self.second_column)
        wrapped_col = (
            F.pmod(first_col, self.across * self.width) if self.across else first_col
        )
        return F.format_string(
            "%s_%s",
            floor_to(wrapped_col, self.width),
            floor_to(second_col, self.height),
        )

    def grown_to(self, size: int) -> Tiles:
        """Return a copy scaled for a table of ``size`` bytes. ``across`` only doubles, which splits each partition."""
        num_buckets = self.across
        while num_buckets and num_buckets * TILE_BYTES < size:
            num_buckets *= 2
        return replace(self, across=num_buckets)


@dataclass(frozen=True)
class KeyRanges(Partitioning):
    """One partition per range of an integer column. Nulls go to the first range; the last has no upper bound.

    The partition column name includes a hash of the bounds, so a table can only be opened with the bounds
    it was written with. ``splits`` are bounds added later, which leave the other partitions' labels unchanged.
    """

    upper_bounds: Sequence[int]
    splits: Sequence[int] = field(default_factory=list)
    lanes: ClassVar[int] = 1

    def __post_init__(self) -> None:
        if list(self.upper_bounds) != sorted(set(self.upper_bounds)):
            raise ValueError("The bounds of key ranges must rise")

    @classmethod
    def fitted_to(
        cls, rows: DataFrame, key: str, ranges: int | None = None
    ) -> KeyRanges:
        """Build ranges of roughly equal row counts. By default, the number of ranges scales with the total count."""
        ranges = ranges or min(
            MAX_RANGES, ceil(sqrt(rows.count() / MIN_ROWS_PER_RANGE))
        )
        bound_rows = (
            estimate_split_bounds(rows, key, ranges).collect() if ranges > 1 else []
        )
        return cls(key, sorted({row.upper_bound for row in bound_rows}))

    def with_splits(self, bounds: Iterable[int]) -> KeyRanges:
        """Return a copy with the ranges split further at the given bounds."""
        return replace(
            self, splits=sorted({*self.splits, *bounds} - {*self.upper_bounds})
        )

    @property
    def name(self) -> str:
        return f"{self.source_column}_range_{sha256(json.dumps(list(self.upper_bounds)).encode()).hexdigest()[:8]}"

    @property
    def label(self) -> Column:
        if len(self._bounds) <= SMALL_BOUNDS_THRESHOLD:
            return first_matching_name(
                {label: self.holds(0, index) for index, label in enumerate(self.labels)}
            )
        bounds = F.from_json(F.lit(json.dumps(self._bounds)), "array<bigint>")
        labels = F.from_json(F.lit(json.dumps(self.labels)), "array<string>")
        return labels[
            count_below(bounds, len(self._bounds), column(self.source_column))
        ]

    @property
    def labels(self) -> list[str]:
        """The labels of all ranges, in order."""
        original_labels = {
            bound: f"r{index}" for index, bound in enumerate(self.upper_bounds)
        }
        return [
            *[original_labels.get(bound, f"s{bound}") for bound in self._bounds],
            f"r{len(original_labels)}",
        ]

    def holds(self, first: int, last: int) -> Column:
        """Return a predicate for ranges ``first`` to ``last`` (inclusive) that can be pushed down to the source."""
        key = column(self.source_column)
        bounds = self._bounds
        within_upper_bound = key <= bounds[last] if last < len(bounds) else F.lit(True)
        return (
            (key > bounds[first - 1]) & within_upper_bound
            if first
            else key.isNull() | within_upper_bound
        )

    @property
    def _bounds(self) -> list[int]:
        return sorted([*self.upper_bounds, *self.splits])
