"""Migrations with schema conversion or schema evolution."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tableferry.operators.audit import RUN_ID, with_run_id
from tableferry.operators.checks import column_types
from tableferry.operators.conversion import (
    align_to_schema,
    merge_schemas,
    incompatible_columns,
)
from tableferry.plans.migration import migrate, check_not_self_copy
from tableferry.reports import ReportStore, SavedReport
from tableferry.run_log import log
from tableferry.session import as_struct
from tableferry.sources.table import FrameSource, Source, Table


def migrate_converted(
    spark: SparkSession,
    source: Source,
    target: Table,
    reports: ReportStore,
    *,
    declared: StructType | str,
    misfits: Table,
    renames: Mapping[str, str] | None = None,
    **settings,
) -> tuple[SavedReport, int]:
    """Apply ``renames`` (old name to new name), cast to the ``declared`` schema and migrate the result.

    Values are never rounded, truncated or set to null. Instead, the ``misfits`` quarantine table is
    overwritten with the incompatible rows, unchanged apart from an added ``misfit_columns`` column. A dry
    run also writes that table, to preview which rows would be rejected. Returns the report and the number
    of quarantined rows. ``settings`` are passed to :func:`~tableferry.plans.migration.migrate`. For the
    target itself to enforce the declared string lengths, create it first with ``Table.ensure``.
    """
    check_not_self_copy(spark, source, misfits)
    check_not_self_copy(spark, target, misfits)
    schema = as_struct(declared)
    source_df = source.read(spark).withColumnsRenamed(dict(renames or {}))
    violations = incompatible_columns(source_df.schema, schema)
    quarantined_count = misfits.write(
        source_df.filter(violations != "").withColumn("misfit_columns", violations),
        "overwrite",
    ).rows
    if quarantined_count:
        log.warning(
            "Rows set aside: %d don't fit the declared columns, see %s",
            quarantined_count,
            misfits.name,
        )
    valid_source = FrameSource(
        source.name,
        align_to_schema(source_df.filter(violations == ""), schema),
        [source],
    )
    return migrate(spark, valid_source, target, reports, **settings), quarantined_count


def migrate_evolving(
    spark: SparkSession,
    source: Source,
    target: Table,
    reports: ReportStore,
    *,
    dry_run: bool = True,
    **settings,
) -> SavedReport:
    """Append with schema evolution, for a source whose columns have been added, dropped or widened.

    New columns and wider types are applied to the target, with the new columns null in existing rows.
    Columns dropped from the source are retained and are null in new rows. A potentially lossy change
    raises an error, even in a dry run, and leaves the target unchanged. ``settings`` are passed to
    :func:`~tableferry.plans.migration.migrate`.
    """
    check_not_self_copy(spark, source, target)
    if target.exists(spark):
        source_df = source.read(spark)
        target_schema = target.schema(spark)
        merged_schema = merge_schemas(
            spark, target_schema, with_run_id(source_df, "").schema
        )
        if dry_run is False and column_types(merged_schema) != column_types(
            target_schema
        ):
            log.info("Widening target: %s", merged_schema.simpleString())
            target.widen(spark, merged_schema)
        # Keep the run id column in its position so that old and new files have the same column order.
        source = FrameSource(
            source.name, align_to_schema(source_df, merged_schema), [source]
        )
        settings["expected_schema"] = (
            settings.get("expected_schema") or source.rows.drop(RUN_ID).schema
        )
    return migrate(
        spark, source, target, reports, dry_run=dry_run, mode="append", **settings
    )
