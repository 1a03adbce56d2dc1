"""Skew-tolerant running aggregates over ordered groups of any size.

A window processes each group in one task, which fails when one table, worker or order has a third of
all rows, or when the whole input is one group. This module uses a small sample to detect oversized
groups and split them into segments. The window runs within each segment, and one row per segment
carries the state across segment boundaries. If no group is oversized, a plain window is used.

The sample only affects load balancing. Results are exact regardless of the split points.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tableferry.functions.columns import columns
from tableferry.functions.hashing import LOSSLESS_JSON_OPTIONS
from tableferry.scratch import materialize
from tableferry.session import get_shuffle_partitions

SMALLEST_SEGMENT = 25_000
# Use several segments per partition, because hash partitioning distributes them unevenly.
SEGMENTS_PER_PARTITION = 8
SAMPLES_PER_SEGMENT = 16

SortDirection = Callable[[Column], Column]


class RunningAggregate(NamedTuple):
    """An aggregate over the rows that precede the current row in its group.

    ``fold`` aggregates the preceding values in a window, and ``join`` merges an earlier partial result
    with a later one. A result has the same type as a value, so results can be folded again.
    """

    value: Column
    fold: Callable[[Column, WindowSpec], Column]
    join: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, defaulting to 0. The value must not be null."""
    return RunningAggregate(
        value,
        lambda values, window: F.coalesce(
            F.sum(values).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        lambda earlier, later: earlier + later,
    )


def last_non_null(value: Column) -> RunningAggregate:
    """Take the last non-null value from the preceding rows."""
    return RunningAggregate(
        value,
        lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        lambda earlier, later: F.coalesce(later, earlier),
    )


def previous_value(value: Column) -> RunningAggregate:
    """Take ``value`` from the previous row. It must be a non-null expression, such as a struct."""
    return last_non_null(value)._replace(
        fold=lambda values, window: F.lag(values).over(window)
    )


def collect_preceding(value: Column, count: int) -> RunningAggregate:
    """Collect the values of up to ``count`` immediately preceding rows into an array, oldest first."""

    def take_last(values: Column) -> Column:
        return F.reverse(F.slice(F.reverse(values), 1, count))

    def fold(values: Column, window: WindowSpec) -> Column:
        lagged = [
            F.coalesce(F.lag(values, offset).over(window), F.array())
            for offset in range(count, 0, -1)
        ]
        return take_last(F.concat(*lagged))

    return RunningAggregate(
        F.array(value), fold, lambda earlier, later: take_last(F.concat(earlier, later))
    )


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Without keys, all rows form one group.

    ``source_df`` is counted and sampled eagerly, reading only those columns. It should be cheap to scan:
    usually it is the stored table from which the rows to aggregate are derived.
    """

    def __init__(self, source_df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = columns(keys)
        self._order = columns(order)
        self._group_hash = F.xxhash64(F.lit(0), *self._keys)
        self._place = F.struct(self._group_hash.alias("_group"), *self._order)
        self._cuts = self._find_cuts(source_df)

    def look_back(
        self,
        rows: DataFrame,
        *,
        keep: Column | None = None,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add a column for each aggregate over the group's preceding rows. The ordering must have no ties.

        ``keep`` is a predicate on the input columns: all rows are aggregated, but only matching rows are returned.
        If a group is split, these are materialized eagerly to avoid reshuffling all rows for each segment's last row.
        """
        result_df = self._remember(rows, aggregates, F.asc, keep)
        return result_df if keep is None else result_df.filter(keep)

    def look_ahead(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Like :meth:`look_back`, but traverse each group in reverse order."""
        return self._remember(rows, aggregates, F.desc)

    def _find_cuts(self, rows: DataFrame) -> list[Row]:
        """Return sorted split points, a few per shuffle partition, as a ``group`` hash and a JSON sort key, ``place``."""
        row_count = rows.count()
        segment_size = max(
            SMALLEST_SEGMENT,
            row_count
            // (SEGMENTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)),
        )
        if row_count < 2 * segment_size:
            return []
        sample_df = rows.sample(
            min(1.0, SAMPLES_PER_SEGMENT / segment_size), seed=0
        ).select(self._place.alias("place"))
        ranked_df = sample_df.withColumn(
            "rank",
            F.dense_rank().over(Window.partitionBy("place._group").orderBy("place")),
        )
        boundary_rows = ranked_df.filter(F.col("rank") % SAMPLES_PER_SEGMENT == 0)
        splits = boundary_rows.agg(
            F.explode(F.sort_array(F.collect_set("place"))).alias("cut")
        )
        return splits.select(
            F.col("cut._group").alias("group"),
            F.to_json("cut", LOSSLESS_JSON_OPTIONS).alias("place"),
        ).collect()

    def _with_segments(self, rows: DataFrame, is_split: Column) -> DataFrame:
        """Add ``_segment``, the number of split points before a row. Each binary search step adds one bit."""
        sort_key_type = rows.select(self._place).schema[0].dataType.toNullable()
        rows = rows.withColumns(
            {
                "_segment": F.when(is_split, 0),
                "_place": F.when(is_split, self._place.cast(sort_key_type)),
            }
        )
        segment = F.col("_segment")
        splits_schema = ArrayType(sort_key_type)
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints_json = ",".join(
                split.place for split in self._cuts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            midpoint = F.get(
                F.from_json(
                    F.lit(f"[{midpoints_json}]"), splits_schema, LOSSLESS_JSON_OPTIONS
                ),
                segment,
            )
            next_bit = F.when(midpoint < F.col("_place"), 1).otherwise(0)
            rows = rows.withColumn(
                "_segment", F.shiftleft(segment, 1).bitwiseOR(next_bit)
            )
        return rows.drop("_place")

    def _remember(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        direction: SortDirection,
        keep: Column | None = None,
    ) -> DataFrame:
        if self._cuts:
            return self._remember_in_segments(rows, aggregates, direction, keep)
        return _with_running_aggregates(
            rows,
            aggregates,
            Window.partitionBy(*self._keys).orderBy(*map(direction, self._order)),
        )

    def _remember_in_segments(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        direction: SortDirection,
        keep: Column | None,
    ) -> DataFrame:
        is_split = self._group_hash.isin(sorted({split.group for split in self._cuts}))
        window = Window.partitionBy(*self._keys, "_segment").orderBy(
            *map(direction, self._order)
        )
        is_last = F.lead(F.lit(True)).over(window).isNull()
        is_segment_end = is_split & F.col("_is_last")
        segmented_df = self._with_segments(rows, is_split)
        if keep is not None:
            # Repartition first: the window's own shuffle would include the aggregate inputs, which can be computed after it.
            segmented_df = segmented_df.repartition(
                get_shuffle_partitions(rows.sparkSession), *self._keys, "_segment"
            )
        partial_df = _with_running_aggregates(
            segmented_df, aggregates, window
        ).withColumn("_is_last", is_last)
        if keep is not None:
            partial_df = materialize(partial_df.filter(keep | is_segment_end))

        segment_ends = partial_df.filter(is_segment_end)
        carry_window = Window.partitionBy(*self._keys).orderBy(
            direction(F.col("_segment"))
        )
        carry_cols = [
            agg.fold(agg.join(F.col(name), agg.value), carry_window).alias(name)
            for name, agg in aggregates.items()
        ]
        segment_key = F.struct(*self._keys, "_segment")
        # Safe to broadcast: with one row per segment, its size depends on the shuffle partition count, not the data volume.
        carry_df = F.broadcast(
            segment_ends.select(
                segment_key.alias("_piece"), F.struct(*carry_cols).alias("_carry")
            )
        )

        merged_cols = {
            name: F.when(
                is_split, agg.join(F.col("_carry")[name], F.col(name))
            ).otherwise(F.col(name))
            for name, agg in aggregates.items()
        }
        joined_df = partial_df.join(carry_df, segment_key == F.col("_piece"), "left")
        return joined_df.withColumns(merged_cols).select(
            *columns(rows.columns), *aggregates
        )


def _with_running_aggregates(
    rows: DataFrame, aggregates: Mapping[str, RunningAggregate], window: WindowSpec
) -> DataFrame:
    return rows.withColumns(
        {name: agg.fold(agg.value, window) for name, agg in aggregates.items()}
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
