"""Commands that load rows into a keyed table."""

from __future__ import annotations

from pyspark.sql import functions as F

from tableferry.cli.command import CommandContext, CommandRegistry, add_keys_flag
from tableferry.operators.records import RecordFormat
from tableferry.orders import ORDER_FORMAT, TEST_ROWS, TEST_SEED
from tableferry.plans.loading import (
    load_csv,
    load_csv_resumably,
    load_csv_with_quarantine,
    seed_orders,
    upsert,
)
from tableferry.session import as_struct
from tableferry.streaming.ingest import intake_csv
from tableferry.streaming.runner import BatchTable, StreamRunner


def register(registry: CommandRegistry) -> None:
    """Register this module's commands."""
    upsert_parser = registry.add("upsert", _run_upsert, "changes", "table")
    add_keys_flag(upsert_parser)
    upsert_parser.add_argument(
        "--order-by",
        nargs="+",
        metavar="COLUMN",
        required=True,
        help="a key's last row wins",
    )
    upsert_parser.add_argument(
        "--rejects",
        metavar="TABLE",
        help="for rows without a key; otherwise they are an error",
    )
    upsert_parser.add_argument(
        "--delete-when",
        metavar="SQL",
        help="delete the keys whose last row meets this condition",
    )

    load_parser = registry.add("load", _load, "folder", "table")
    load_parser.add_argument(
        "--columns",
        metavar="DDL",
        help="the files' columns, if they aren't those of orders",
    )
    load_parser.add_argument(
        "--keys", nargs="+", metavar="COLUMN", help="by default the first column"
    )
    load_parser.add_argument(
        "--strip-bom",
        action="store_true",
        help="ignore a byte order mark before the header",
    )
    policy_group = load_parser.add_mutually_exclusive_group()
    policy_group.add_argument(
        "--refusals",
        metavar="TABLE",
        help="leave out files with a bad record and list them here",
    )
    policy_group.add_argument(
        "--quarantine",
        metavar="TABLE",
        help="set bad records aside here and load all others",
    )
    policy_group.add_argument(
        "--ledger",
        metavar="TABLE",
        help="load each file up to its bad batch and note it here",
    )

    watch_parser = registry.add("watch", _run_watch, "landing")
    watch_parser.add_argument(
        "folder",
        help="for the tables staging, quarantine and ledger, and the checkpoint",
    )
    watch_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it, take what has landed and stop",
    )

    seed_parser = registry.add("seed", _run_seed, "folder")
    seed_parser.add_argument("--rows", type=int, default=TEST_ROWS)
    seed_parser.add_argument("--seed", type=int, default=TEST_SEED)
    seed_parser.add_argument(
        "--load-into", metavar="TABLE", help="upsert the files into this table"
    )


def _run_upsert(ctx: CommandContext) -> bool:
    """Merge typed rows into a table by key."""
    flags = ctx.flags
    table = ctx.table(flags.table)
    changes_df = ctx.table(flags.changes).read(ctx.spark)
    delete_condition = F.expr(flags.delete_when) if flags.delete_when else None
    return not upsert(
        table,
        changes_df,
        flags.keys,
        flags.order_by,
        ctx.optional_table(flags.rejects),
        deletes=delete_condition,
    )


def _load(ctx: CommandContext) -> bool:
    """Upsert a folder of CSV files into a table. By default a bad record stops the whole load."""
    flags = ctx.flags
    schema = as_struct(flags.columns) if flags.columns else ORDER_FORMAT.fields
    required_cols = (
        [field.name for field in schema if not field.nullable]
        if flags.columns
        else ORDER_FORMAT.required
    )
    record_format = RecordFormat(
        schema, flags.keys or schema.names[:1], required_cols, flags.strip_bom
    )
    job_args = (ctx.spark, flags.folder, ctx.table(flags.table))
    if flags.quarantine:
        return not load_csv_with_quarantine(
            *job_args, ctx.table(flags.quarantine), record_format
        )
    if flags.ledger:
        return not load_csv_resumably(*job_args, ctx.table(flags.ledger), record_format)
    return not load_csv(
        *job_args, record_format, refusals=ctx.optional_table(flags.refusals)
    )


def _run_watch(ctx: CommandContext) -> bool:
    """Validate and stage each order file in a landing folder exactly once."""
    flags = ctx.flags
    tables = {
        name: BatchTable(f"{flags.folder}/{name}")
        for name in ("staging", "quarantine", "ledger")
    }
    runner = StreamRunner(f"{flags.folder}/checkpoint", flags.interval)
    intake_csv(ctx.spark, flags.landing, runner, **tables).awaitTermination()
    return True


def _run_seed(ctx: CommandContext) -> bool:
    """Overwrite a folder with CSV files of reproducible test orders."""
    flags = ctx.flags
    seed_orders(
        ctx.spark,
        flags.folder,
        flags.rows,
        seed=flags.seed,
        table=ctx.optional_table(flags.load_into),
    )
    return True
