"""Commands that process run artifacts: reports, logs and the run history."""

from __future__ import annotations

from pyspark.sql import functions as F

from tableferry.cli.command import CommandContext, CommandRegistry, add_output_flag
from tableferry.plans.dashboard import PANELS, publish_dashboard
from tableferry.plans.imports import import_logs, import_reports
from tableferry.queries.listing import all_queries
from tableferry.run_log import log
from tableferry.sources.text_files import (
    TextFiles,
    tune_for_small_files,
    read_whole_files,
)


def register(registry: CommandRegistry) -> None:
    """Register this module's commands."""
    registry.add(
        "import-reports", _run_import_reports, "folder", "findings", "quarantine"
    )
    registry.add("import-logs", _run_import_logs, "folder", "entries", "strays")

    dashboard_parser = registry.add("dashboard", _run_dashboard, "history")
    dashboard_parser.add_argument(
        "prefix", help=f"the tables are named by this, followed by {', '.join(PANELS)}"
    )

    query_parser = registry.add("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "data_dir", help="a folder with the Parquet tables that the query reads"
    )
    add_output_flag(query_parser)


def _run_import_reports(ctx: CommandContext) -> bool:
    """Import new JSON reports under a folder into a table. Each subfolder represents a worker."""
    flags = ctx.flags
    with tune_for_small_files(ctx.spark):
        files_df = read_whole_files(ctx.spark, flags.folder).withColumn(
            "worker_id", F.regexp_replace("path", "/[^/]*$", "")
        )
        imported_count = import_reports(
            files_df, ctx.table(flags.findings), ctx.table(flags.quarantine)
        )
    log.info("Findings imported: %d", imported_count)
    return True


def _run_import_logs(ctx: CommandContext) -> bool:
    """Overwrite a table with the entries of the log files under a folder. Each file represents a worker."""
    lines_df = (
        TextFiles.read(ctx.spark, ctx.flags.folder)
        .lines()
        .withColumnRenamed("file_id", "worker_id")
    )
    import_logs(lines_df, ctx.table(ctx.flags.entries), ctx.table(ctx.flags.strays))
    return True


def _run_dashboard(ctx: CommandContext) -> bool:
    """Refresh the dashboard tables from a run history."""
    publish_dashboard(
        ctx.spark,
        ctx.table(ctx.flags.history),
        lambda panel: ctx.table(ctx.flags.prefix + panel),
    )
    return True


def _run_query(ctx: CommandContext) -> bool:
    """Run one of the built-in analyses or simulations."""
    ctx.present(all_queries()[ctx.flags.name](ctx.spark, ctx.flags.data_dir))
    return True
