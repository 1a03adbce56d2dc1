"""Validation checks for every migration: row counts, null counts, schema and optional checksums."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tableferry.functions.columns import column, sum_or_zero
from tableferry.functions.hashing import row_hash_chunks

ExpectedSchema = Mapping[str, str] | StructType


def column_types(schema: ExpectedSchema) -> dict[str, str]:
    """Each top-level column's name with its type as text, such as ``decimal(10,2)``."""
    if isinstance(schema, StructType):
        return {f.name: f.dataType.simpleString() for f in schema}
    return dict(schema)


def match_schema(actual: ExpectedSchema, expected: ExpectedSchema) -> dict[str, bool]:
    """Check whether each expected column exists with exactly the same name and type.

    Matching is case-sensitive and ``int`` does not match ``bigint``. Extra columns, column order and
    nullability are ignored.
    """
    actual_columns = column_types(actual).items()
    return {
        name_and_type[0]: name_and_type in actual_columns
        for name_and_type in column_types(expected).items()
    }


def count_aggregates(names: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for the row count and an array of per-column null counts."""
    nulls_per_column = F.array(
        *[F.count_if(column(name).isNull()) for name in names]
    ).cast("array<bigint>")
    return [F.count("*").alias("row_count"), nulls_per_column.alias("null_count")]


def null_counts(
    rows: DataFrame, names: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count nulls in the named columns (all by default) in a single scan.

    Returns ``column_name``, ``null_count`` and ``row_count``, per group if ``by`` is given. NaN, empty
    strings and nulls nested in arrays or structs count as non-null. An unknown column raises an error.
    """
    names = rows.columns if names is None else list(names)
    counts = (
        rows.groupBy(*by)
        .agg(*count_aggregates(names))
        .withColumn("column_name", F.lit(names).cast("array<string>"))
    )
    return counts.select(
        *by, F.inline(F.arrays_zip("column_name", "null_count")), "row_count"
    )


@dataclass(frozen=True)
class TableMetrics:
    """Validation metrics for a source or target table. The defaults represent a missing table."""

    rows: int = 0
    nulls: Mapping[str, int] = field(default_factory=dict)
    types: Mapping[str, str] = field(default_factory=dict)
    checksums: Mapping[str, int] = field(default_factory=dict)
    row_checksum: int | None = None

    @staticmethod
    def aggregates(
        schema: StructType, checksum_cols: Sequence[str] = ()
    ) -> list[Column]:
        """Build the metric expressions to aggregate, or to observe during a write.

        The ``checksum_cols`` present in the schema get one checksum each, plus a combined checksum
        that also detects values swapped between rows.
        """
        fields = [schema[name] for name in checksum_cols if name in schema.names]
        if not fields:
            return count_aggregates(schema.names)
        checksums = F.array(*[_checksum([f]) for f in fields])
        return [
            *count_aggregates(schema.names),
            checksums.alias("checksum"),
            _checksum(fields).alias("row_checksum"),
        ]

    @classmethod
    def from_results(
        cls,
        schema: StructType,
        results: Mapping[str, Any],
        checksum_cols: Sequence[str] = (),
    ) -> TableMetrics:
        """Build metrics from the results of :meth:`aggregates`."""
        nulls = dict(zip(schema.names, results["null_count"]))
        checksums = dict(
            zip(
                [name for name in checksum_cols if name in schema.names],
                results.get("checksum", ()),
            )
        )
        return cls(
            results["row_count"],
            nulls,
            column_types(schema),
            checksums,
            results.get("row_checksum"),
        )

    @classmethod
    def of(cls, rows: DataFrame, checksum_cols: Sequence[str] = ()) -> TableMetrics:
        """Compute the metrics in a single scan."""
        (results,) = rows.agg(*cls.aggregates(rows.schema, checksum_cols)).collect()
        return cls.from_results(rows.schema, results.asDict(), checksum_cols)


def _checksum(fields: list[StructField]) -> Column:
    return F.xxhash64(*map(sum_or_zero, row_hash_chunks(StructType(fields))))
