"""Parse raw records from CSV deliveries into typed rows and select the ones to load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.functions.casts import strict_cast
from tableferry.functions.columns import first_matching_name
from tableferry.operators.skew import lookup_join
from tableferry.operators.upsert import get_latest_per_key

DELIVERY_ORDER = ("file_id", "line_no")


@dataclass(frozen=True)
class RecordFormat:
    """The schema, key columns and other required columns of a delivery.

    Header names must match exactly, so a byte order mark invalidates the first one unless ``strip_bom`` is set.
    """

    fields: StructType
    keys: Sequence[str]
    required: Sequence[str] = ()
    strip_bom: bool = False


def parse_records(records: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Cast the string ``fields`` to their schema types and add a rejection ``reason``, null for valid records.

    The reason is ``quoting`` or the name of the first invalid column. Only invalid records keep their raw text.
    """
    raw_fields = F.col("fields")
    typed_fields = F.col("typed")
    required_columns = {*record_format.keys, *record_format.required}
    cast_columns = [
        strict_cast(raw_fields[field.name], field.dataType).alias(field.name)
        for field in record_format.fields
    ]
    failure_conditions = {
        name: typed_fields[name].isNull()
        & (F.lit(name in required_columns) | raw_fields[name].isNotNull())
        for name in record_format.fields.names
    }
    return (
        records.withColumn("typed", F.struct(*cast_columns))
        .withColumn(
            "reason",
            F.when(F.col("malformed"), "quoting").otherwise(
                first_matching_name(failure_conditions)
            ),
        )
        .withColumns(
            {
                "fields": typed_fields,
                "line_text": F.when(F.col("reason").isNotNull(), F.col("line_text")),
            }
        )
        .drop("typed", "malformed")
    )


def get_valid_records(parsed_records: DataFrame) -> DataFrame:
    """Return ``file_id``, ``line_no`` and the typed columns of the records that passed validation."""
    return parsed_records.filter(F.col("reason").isNull()).select(
        *DELIVERY_ORDER, "fields.*"
    )


def bad_records(parsed_records: DataFrame) -> DataFrame:
    """Return ``file_id``, ``line_no``, ``line_text`` and ``reason`` of the records that failed validation."""
    return parsed_records.filter(F.col("reason").isNotNull()).select(
        *DELIVERY_ORDER, "line_text", "reason"
    )


def build_commit_ledger(
    parsed_records: DataFrame, file_ids: DataFrame, batch_size: int
) -> DataFrame:
    """Compute each file's progress when committing in batches and stopping at the first batch with an invalid record.

    ``records`` and ``committed`` are record counts. ``first_bad_line`` and ``resume_line``, the first
    line of the discarded batch, are null for a fully valid file.
    """
    invalid_line = F.when(F.col("reason").isNotNull(), F.col("line_no"))
    batch_offset = (F.col("record_no") - 1) - F.pmod(F.col("record_no") - 1, batch_size)
    batches = parsed_records.groupBy("file_id", batch_offset.alias("before_batch")).agg(
        F.count("*").alias("records"),
        F.min("line_no").alias("first_line"),
        F.min(invalid_line).alias("bad_line"),
    )
    batch_failed = F.col("bad_line").isNotNull()
    progress = batches.groupBy("file_id").agg(
        F.sum("records").alias("records"),
        F.coalesce(
            F.min(F.when(batch_failed, F.col("before_batch"))), F.sum("records")
        ).alias("committed"),
        F.min("bad_line").alias("first_bad_line"),
        F.min(F.when(batch_failed, F.col("first_line"))).alias("resume_line"),
    )
    return file_ids.join(progress, "file_id", "left").fillna(
        0, ["records", "committed"]
    )


def get_records_to_upsert(
    parsed_records: DataFrame,
    ledger: DataFrame,
    previous_ledger: DataFrame | None,
    keys: Sequence[str],
) -> DataFrame:
    """Return the typed columns of each key's latest committed record, unless the previous ledger already covers it."""
    previous = ledger.limit(0) if previous_ledger is None else previous_ledger
    previous_offsets = previous.select("file_id", F.col("committed").alias("done"))
    commit_ranges = ledger.join(previous_offsets, "file_id", "left").select(
        "file_id", "committed", F.zeroifnull("done").alias("done")
    )
    committed = lookup_join(parsed_records, commit_ranges, ["file_id"]).filter(
        F.col("record_no") <= F.col("committed")
    )
    candidates = committed.select(
        *DELIVERY_ORDER,
        (F.col("record_no") > F.col("done")).alias("_is_new"),
        "fields.*",
    )
    return (
        get_latest_per_key(candidates, keys, DELIVERY_ORDER)
        .filter("_is_new")
        .drop(*DELIVERY_ORDER, "_is_new")
    )
