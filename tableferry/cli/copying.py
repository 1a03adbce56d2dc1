"""Commands that migrate tables. Each is a dry run unless it is given ``--dry-run false``."""

from __future__ import annotations

from argparse import ArgumentParser, BooleanOptionalAction, Namespace

from pyspark.sql import DataFrame

from tableferry.cli.command import CommandContext, CommandRegistry, add_report_flags
from tableferry.plans.chunks import DEFAULT_NUM_CHUNKS, migrate_by_ranges
from tableferry.plans.databases import migrate_schema
from tableferry.plans.migration import (
    DEFAULT_NUM_PARTITIONS,
    migrate,
    migrate_all,
    migrate_gated,
    migrate_new_rows,
)
from tableferry.plans.repair import fill_gaps
from tableferry.plans.reshaping import migrate_converted, migrate_evolving
from tableferry.session import as_struct
from tableferry.sources.file_table import FileTable, PartitionedTable
from tableferry.sources.partitioning import KeyRanges, Months, Values
from tableferry.sources.table import BATCH_SIZE, SAVE_MODES, Table


def register(registry: CommandRegistry) -> None:
    """Register this module's commands."""
    migrate_parser = registry.add("migrate", _run_migrate, "source", "target")
    _add_copy_flags(migrate_parser)
    migrate_parser.add_argument(
        "--expect", metavar="DDL", help="the expected columns; by default the source's"
    )
    migrate_parser.add_argument(
        "--spread-by",
        metavar="COLUMN",
        help="share the rows among the writers by this column",
    )
    mode_group = migrate_parser.add_mutually_exclusive_group()
    mode_group.add_argument("--mode", choices=SAVE_MODES, default="overwrite")
    mode_group.add_argument(
        "--new-rows-by",
        metavar="COLUMN",
        help="append only rows above the target's greatest value",
    )
    mode_group.add_argument(
        "--missing-by",
        nargs="+",
        metavar="COLUMN",
        help="append only rows whose key the target lacks",
    )
    mode_group.add_argument(
        "--evolve-schema",
        action="store_true",
        help="append, and add or widen the target's columns",
    )
    mode_group.add_argument(
        "--gated",
        action="store_true",
        help="publish the copy as a new version only if it passes",
    )
    layout_group = migrate_parser.add_mutually_exclusive_group()
    layout_group.add_argument(
        "--folder-per-month",
        metavar="COLUMN",
        help="store a target of files by a date's month",
    )
    layout_group.add_argument(
        "--folder-per-value",
        metavar="COLUMN",
        help="store it by a column such as _run_id",
    )
    layout_group.add_argument(
        "--versioned",
        action="store_true",
        help="store it so that it can be read while it changes",
    )

    all_parser = registry.add(
        "migrate-all", _run_migrate_all, "source_prefix", "target_prefix"
    )
    all_parser.add_argument(
        "names",
        nargs="+",
        metavar="name",
        help="each follows the two prefixes, such as shop: and lake:",
    )
    all_parser.add_argument(
        "--at-once", type=int, default=1, help="the tables copied side by side"
    )
    _add_copy_flags(all_parser)

    schema_parser = registry.add(
        "migrate-schema", _run_migrate_schema, "source_schema", "target_schema"
    )
    schema_parser.add_argument(
        "--at-once", type=int, default=1, help="the tables copied side by side"
    )
    _add_copy_flags(schema_parser)

    ranges_parser = registry.add(
        "migrate-ranges", _run_migrate_ranges, "source", "target"
    )
    ranges_parser.add_argument(
        "--key",
        metavar="COLUMN",
        required=True,
        help="an integer column to cut a new target by",
    )
    ranges_parser.add_argument(
        "--ranges",
        type=int,
        help="how many; by default as many as suit the source's size",
    )
    ranges_parser.add_argument(
        "--chunks",
        type=int,
        default=DEFAULT_NUM_CHUNKS,
        help="the parts in which the ranges are copied",
    )
    ranges_parser.add_argument(
        "--ledger",
        metavar="TABLE",
        required=True,
        help="where finished chunks are noted",
    )
    ranges_parser.add_argument(
        "--indexed", action=BooleanOptionalAction, help="ask the source for each chunk"
    )
    _add_dry_run_flag(ranges_parser)
    add_report_flags(ranges_parser, needs_run_id=True)

    convert_parser = registry.add("convert", _run_convert, "source", "target")
    convert_parser.add_argument(
        "--declared",
        metavar="DDL",
        required=True,
        help="such as 'id int not null, code char(2)'",
    )
    convert_parser.add_argument(
        "--misfits",
        metavar="TABLE",
        required=True,
        help="replaced by the rows that don't fit",
    )
    convert_parser.add_argument(
        "--rename", nargs=2, action="append", default=[], metavar=("OLD", "NEW")
    )
    _add_copy_flags(convert_parser)


def _add_dry_run_flag(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--dry-run",
        default="true",
        type=str.lower,
        choices=["true", "false"],
        help="default: true",
    )


def _add_copy_flags(parser: ArgumentParser) -> None:
    _add_dry_run_flag(parser)
    parser.add_argument(
        "--partitions",
        type=int,
        default=DEFAULT_NUM_PARTITIONS,
        help="writers; 0 keeps the source's splits",
    )
    parser.add_argument(
        "--batch-size",
        type=int,
        default=BATCH_SIZE,
        help="rows per batch sent to a database",
    )
    add_report_flags(parser)


def _build_migration_settings(flags: Namespace) -> dict[str, object]:
    return {
        "dry_run": flags.dry_run != "false",
        "partitions": flags.partitions or None,
        "batch_size": flags.batch_size,
        "check_values": flags.check_values,
        "run_id": flags.run_id,
    }


def _run_migrate(ctx: CommandContext) -> bool:
    """Copy a table under a run id, validate the target and save the reports."""
    flags = ctx.flags
    source, target = ctx.sides()
    if flags.folder_per_month:
        target = _require_file_table(target).partitioned(Months(flags.folder_per_month))
    elif flags.folder_per_value:
        target = _require_file_table(target).partitioned(Values(flags.folder_per_value))
    if flags.versioned or flags.gated:
        if isinstance(target, PartitionedTable):
            raise TypeError(
                f"{target.name} can't be stored both in partitions and in versions"
            )
        target = _require_file_table(target).versioned()
    job_args = (ctx.spark, source, target, ctx.reports())
    expected_schema = as_struct(flags.expect) if flags.expect else None
    settings = {
        **_build_migration_settings(flags),
        "spread_by": flags.spread_by,
        "expected_schema": expected_schema,
    }

    if flags.new_rows_by:
        result, _ = migrate_new_rows(*job_args, rising=flags.new_rows_by, **settings)
    elif flags.missing_by:
        result = fill_gaps(*job_args, keys=flags.missing_by, **settings)
    elif flags.evolve_schema:
        result = migrate_evolving(*job_args, **settings)
    elif flags.gated:
        result = migrate_gated(*job_args, **settings)
    else:
        result = migrate(*job_args, mode=flags.mode, **settings)
    return result.report.passed


def _run_migrate_all(ctx: CommandContext) -> bool:
    """Copy several tables under one run id, continuing if one of them fails."""
    flags = ctx.flags
    tables = {
        name: (
            ctx.table(flags.source_prefix + name),
            ctx.table(flags.target_prefix + name),
        )
        for name in flags.names
    }
    return _all_passed(
        migrate_all(
            ctx.spark,
            tables,
            ctx.reports(),
            at_once=flags.at_once,
            **_build_migration_settings(flags),
        )
    )


def _run_migrate_schema(ctx: CommandContext) -> bool:
    """Copy every table of a database schema, creating the target schema and its keyed tables as needed."""
    flags = ctx.flags
    job_args = (
        ctx.spark,
        ctx.schema(flags.source_schema),
        ctx.schema(flags.target_schema),
        ctx.reports(),
    )
    return _all_passed(
        migrate_schema(
            *job_args, at_once=flags.at_once, **_build_migration_settings(flags)
        ).outcomes
    )


def _all_passed(outcomes_df: DataFrame) -> bool:
    outcomes_df.show(outcomes_df.count(), truncate=False)
    return outcomes_df.filter(outcomes_df.outcome != "passed").isEmpty()


def _run_migrate_ranges(ctx: CommandContext) -> bool:
    """Copy a very large table into files by key range, skipping completed chunks on restart."""
    flags = ctx.flags
    source, target = ctx.sides()
    if flags.dry_run != "false":
        return migrate(
            ctx.spark, source, target, ctx.reports(), run_id=flags.run_id
        ).report.passed
    if not isinstance(target, PartitionedTable):
        target = _require_file_table(target).partitioned(
            KeyRanges.fitted_to(source.read(ctx.spark), flags.key, flags.ranges)
        )
    job_args = (ctx.spark, source, target, ctx.reports(), ctx.table(flags.ledger))
    settings = {
        name: getattr(flags, name)
        for name in ("run_id", "chunks", "check_values", "indexed")
    }
    return migrate_by_ranges(*job_args, **settings).report.passed


def _run_convert(ctx: CommandContext) -> bool:
    """Copy a table, renaming and casting columns to a declared schema and quarantining nonconforming rows."""
    flags = ctx.flags
    conversion = {
        "declared": flags.declared,
        "misfits": ctx.table(flags.misfits),
        "renames": dict(flags.rename),
    }
    result, rejected_count = migrate_converted(
        ctx.spark,
        *ctx.sides(),
        ctx.reports(),
        **conversion,
        **_build_migration_settings(flags),
    )
    return result.report.passed and not rejected_count


def _require_file_table(target: Table) -> FileTable:
    if not isinstance(target, FileTable):
        raise TypeError(
            f"{target.name} is not a table of files, so it can't be stored in folders"
        )
    return target
