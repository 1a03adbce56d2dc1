"""Migrate tables between systems with Spark and validate the results.

A table is a path to Parquet files, catalog:DATABASE.TABLE, or CONNECTION:NAME for a connection in
the --connections file. The exit status is 0 on success, 3 if the job ran but a check failed or
input was rejected, 2 on invalid usage and 1 on error.
"""

from __future__ import annotations

import sys
import traceback
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tableferry import run_log
from tableferry.cli import checking, copying, loading, repairing, reporting
from tableferry.cli.command import CommandContext, CommandRegistry
from tableferry.connections import Connections

ERROR = 1
CHECK_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session and return the exit status."""
    flags = build_parser().parse_args(argv)
    run_log.configure(flags.log_level, flags.log_file)
    # DataFrame debugging captures the Python call site of every expression, at several JVM calls each.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    if flags.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", flags.checkpoint_dir)
    with builder.appName("tableferry").getOrCreate() as spark:
        return run(spark, flags)


def run(spark: SparkSession, flags: Namespace) -> int:
    """Run a parsed command in the given session and return the exit status. Secrets are redacted from errors."""
    connections = (
        Connections.read(flags.connections) if flags.connections else Connections()
    )
    ctx = CommandContext(spark, connections, flags)
    try:
        return 0 if flags.command(ctx) else CHECK_FAILED
    except Exception:
        sys.stderr.write(run_log.redact(traceback.format_exc(), ctx.secrets))
        return ERROR


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their flags."""
    parser = ArgumentParser(
        "tableferry", description=__doc__, formatter_class=RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "--connections", metavar="FILE", help="a TOML file of named connections"
    )
    parser.add_argument(
        "--checkpoint-dir",
        metavar="FOLDER",
        help="a shared folder for intermediate results",
    )
    parser.add_argument(
        "--log-level",
        default="INFO",
        type=str.upper,
        choices=["INFO", "WARNING", "ERROR"],
    )
    parser.add_argument(
        "--log-file", metavar="FILE", help="append the log to this file too"
    )
    registry = CommandRegistry(parser)
    for module in (copying, checking, repairing, loading, reporting):
        module.register(registry)
    return parser
