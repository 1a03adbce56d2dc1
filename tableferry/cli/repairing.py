"""Commands that repair a target table in place."""

from __future__ import annotations

from tableferry.cli.command import (
    CommandContext,
    CommandRegistry,
    add_keys_flag,
    add_output_flag,
)
from tableferry.operators.audit import make_run_id
from tableferry.plans import repair
from tableferry.reports import utc_now
from tableferry.sources.file_table import PartitionedTable
from tableferry.sources.table import Table


def register(registry: CommandRegistry) -> None:
    """Register this module's commands."""
    add_keys_flag(registry.add("deduplicate", _run_deduplicate, "target"))

    sync_parser = registry.add("sync", _run_sync, "source", "target")
    sync_parser.add_argument(
        "--keys",
        nargs="+",
        metavar="COLUMN",
        help="change only the keys whose current row differs",
    )
    backfill_parser = registry.add("backfill", _run_backfill, "source", "target")
    add_output_flag(backfill_parser)
    for parser in (sync_parser, backfill_parser):
        parser.add_argument(
            "--run-id", help="for the rows written; by default the UTC start time"
        )

    split_parser = registry.add("split-ranges", _run_split_ranges, "target")
    split_parser.add_argument(
        "--most-rows", type=int, required=True, help="divide the ranges that have more"
    )

    rollback_parser = registry.add("rollback", _run_rollback, "target", "run_id")
    add_keys_flag(rollback_parser)
    add_output_flag(rollback_parser)


def _run_deduplicate(ctx: CommandContext) -> bool:
    """Deduplicate the target by key, keeping each key's row from the latest run."""
    repair.deduplicate(ctx.spark, ctx.table(ctx.flags.target), ctx.flags.keys)
    return True


def _run_sync(ctx: CommandContext) -> bool:
    """Insert, update and delete rows so the target matches the source. Unchanged rows keep their run id."""
    if ctx.flags.keys:
        repair.apply_changes(ctx.spark, *ctx.sides(), ctx.flags.keys, _run_id(ctx))
    else:
        repair.synchronize(ctx.spark, *ctx.sides(), _run_id(ctx))
    return True


def _run_backfill(ctx: CommandContext) -> bool:
    """Reload the target partitions that differ from the source."""
    source, target = ctx.sides()
    ctx.present(
        repair.backfill(
            ctx.spark, source, _require_partitioned_table(target), _run_id(ctx)
        )
    )
    return True


def _run_split_ranges(ctx: CommandContext) -> bool:
    """Split the target's key ranges that have grown too large to rewrite on each upsert."""
    repair.split_large_ranges(
        ctx.spark,
        _require_partitioned_table(ctx.table(ctx.flags.target)),
        ctx.flags.most_rows,
    )
    return True


def _run_rollback(ctx: CommandContext) -> bool:
    """Delete the rows that one run appended to the target, and list what each key reverts to."""
    ctx.present(
        repair.roll_back(
            ctx.spark, ctx.table(ctx.flags.target), ctx.flags.keys, ctx.flags.run_id
        )
    )
    return True


def _require_partitioned_table(target: Table) -> PartitionedTable:
    if not isinstance(target, PartitionedTable):
        raise TypeError(f"{target.name} is not partitioned")
    return target


def _run_id(ctx: CommandContext) -> str:
    return ctx.flags.run_id or make_run_id(utc_now())
