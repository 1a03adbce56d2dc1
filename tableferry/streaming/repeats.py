"""Stream deduplication that handles skew from heavily duplicated rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType

from tableferry.functions.columns import columns


def deduplicate_stream(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Deduplicate on the ``identity`` columns across all micro-batches, treating nulls as equal."""
    return deduplicate_arrow_batches(df, identity).dropDuplicates(list(identity))


def deduplicate_arrow_batches(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Deduplicate on the ``identity`` columns within each Arrow batch, without a shuffle or state.

    Spark deduplicates a stream only after the shuffle, which would send all duplicates of a row to one task.
    Arrow can't group by arrays, maps or structs, so ``df`` is returned unchanged if a key has such a type.
    """
    if not all(
        isinstance(field.dataType, AtomicType)
        for field in df.select(columns(identity)).schema
    ):
        return df
    key_indexes = [
        [name.lower() for name in df.columns].index(name.lower()) for name in identity
    ]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {str(index): batch.column(index) for index in key_indexes}
            groups = pa.table(keys | {"row": np.arange(len(batch))}).group_by(
                list(keys), use_threads=False
            )
            yield batch.take(groups.aggregate([("row", "min")])["row_min"].to_numpy())

    # Use positional column names because mapInArrow treats a dotted name as a nested field.
    renamed_df = df.toDF(*[f"_{index}" for index in range(len(df.columns))])
    return renamed_df.mapInArrow(deduplicate_batches, renamed_df.schema).toDF(
        *df.columns
    )
