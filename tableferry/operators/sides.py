"""Union source and target into one DataFrame, so a single aggregation can compare them without a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import columns

IN_SOURCE = "_in_source"
SIDES = ("source", "target")


def union_sides(
    source: DataFrame, target: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Union both tables on the named columns (the source's by default), tagging each row with its side."""
    selected_columns = columns(source.columns if names is None else names)
    return source.select(*selected_columns, F.lit(True).alias(IN_SOURCE)).unionByName(
        target.select(*selected_columns, F.lit(False).alias(IN_SOURCE))
    )


def is_from(side: str) -> Column:
    """Return whether a row from :func:`union_sides` belongs to the given side, ``source`` or ``target``."""
    return {"source": F.col(IN_SOURCE), "target": ~F.col(IN_SOURCE)}[side]


def side_column() -> Column:
    """Return a ``side`` column that labels each row as ``source`` or ``target``."""
    return F.when(F.col(IN_SOURCE), "source").otherwise("target").alias("side")


def count_by_side(suffix: str = "rows") -> list[Column]:
    """Return aggregates that count each side's rows, named ``source_<suffix>`` and ``target_<suffix>``."""
    return [F.count_if(is_from(side)).alias(f"{side}_{suffix}") for side in SIDES]
