"""Commands that validate, reconcile and profile tables without modifying them."""

from __future__ import annotations

from tableferry.cli.command import (
    CommandContext,
    CommandRegistry,
    add_output_flag,
    add_report_flags,
)
from tableferry.functions.columns import is_orderable
from tableferry.operators.profile import (
    infer_narrowest_types,
    profile_columns,
    count_text_hazards,
)
from tableferry.operators.reconcile import find_key_differences, find_row_differences
from tableferry.plans.validation import validate
from tableferry.run_log import log
from tableferry.session import as_struct


def register(registry: CommandRegistry) -> None:
    """Register this module's commands."""
    validate_parser = registry.add("validate", _run_validate, "source", "target")
    validate_parser.add_argument(
        "--expect", metavar="DDL", help="the expected columns; by default the source's"
    )
    add_report_flags(validate_parser)

    reconcile_parser = registry.add(
        "reconcile", _run_reconcile, "source", "target", "findings"
    )
    reconcile_parser.add_argument(
        "--keys",
        nargs="+",
        metavar="COLUMN",
        help="without keys, whole rows are compared",
    )

    profile_parser = registry.add("profile", _run_profile, "table")
    profile_parser.add_argument(
        "--of",
        choices=["values", "types", "text"],
        default="values",
        help="default: values",
    )
    add_output_flag(profile_parser)


def _run_validate(ctx: CommandContext) -> bool:
    """Validate an existing target against its source and save the reports."""
    flags = ctx.flags
    expected_schema = as_struct(flags.expect) if flags.expect else None
    settings = {
        "expected_schema": expected_schema,
        "check_values": flags.check_values,
        "run_id": flags.run_id,
    }
    return validate(ctx.spark, *ctx.sides(), ctx.reports(), **settings).report.passed


def _run_reconcile(ctx: CommandContext) -> bool:
    """Write the rows that differ between source and target to a new findings table."""
    dfs = [table.read(ctx.spark) for table in ctx.sides()]
    diff_df = (
        find_key_differences(*dfs, ctx.flags.keys)
        if ctx.flags.keys
        else find_row_differences(*dfs)
    )
    diff_count = ctx.table(ctx.flags.findings).write(diff_df).rows
    log.info("Differences found: %d", diff_count)
    return not diff_count


def _run_profile(ctx: CommandContext) -> bool:
    """Profile each column: value statistics, the narrowest data type, or text that can break loaders."""
    df = ctx.table(ctx.flags.table).read(ctx.spark)
    if ctx.flags.of == "types":
        ctx.present(infer_narrowest_types(df))
    elif ctx.flags.of == "text":
        ctx.present(count_text_hazards(df))
    else:
        ctx.present(
            profile_columns(
                df, [field.name for field in df.schema if is_orderable(field.dataType)]
            )
        )
    return True
