"""Context, registry and flags shared by all commands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tableferry.connections import Connections
from tableferry.reports import ReportStore
from tableferry.sources.jdbc_schema import JdbcSchema
from tableferry.sources.table import Table


@dataclass(frozen=True)
class CommandContext:
    """Context for one command invocation. ``secrets`` collects the credentials of opened tables for redaction."""

    spark: SparkSession
    connections: Connections
    flags: Namespace
    secrets: list[str] = field(default_factory=list, repr=False)

    def table(self, locator: str) -> Table:
        """Resolve a locator to a table, preserving any existing partitioning."""
        table = self.connections.table(locator)
        self.secrets.extend(table.secrets())
        return table.as_stored(self.spark)

    def schema(self, locator: str) -> JdbcSchema:
        """Resolve a locator to a database schema."""
        self.secrets.extend(self.connections.table(locator).secrets())
        return self.connections.schema(locator)

    def optional_table(self, locator: str | None) -> Table | None:
        """Like :meth:`table`, but return None if the locator is omitted."""
        return self.table(locator) if locator else None

    def sides(self) -> tuple[Table, Table]:
        """Return the source and target tables."""
        return self.table(self.flags.source), self.table(self.flags.target)

    def reports(self) -> ReportStore:
        """Return the report store configured by the flags from :func:`add_report_flags`."""
        return ReportStore(self.flags.reports, self.optional_table(self.flags.history))

    def present(self, df: DataFrame) -> None:
        """Write a result to the ``--output`` table (see :func:`add_output_flag`), or else show its first rows."""
        if self.flags.output:
            self.table(self.flags.output).write(df)
        else:
            df.show(truncate=60)


# A handler returns True on success, or False if a check failed or input was rejected.
CommandHandler = Callable[[CommandContext], bool]


class CommandRegistry:
    """Registers subcommands on an argument parser."""

    def __init__(self, parser: ArgumentParser):
        self._subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        self, name: str, handler: CommandHandler, *positionals: str
    ) -> ArgumentParser:
        """Register a command and return its subparser. The handler's docstring is used as the help text."""
        parser = self._subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(command=handler)
        for positional in positionals:
            parser.add_argument(positional)
        return parser


def add_report_flags(parser: ArgumentParser, needs_run_id: bool = False) -> None:
    """Add the flags for a command that validates a target and saves a report."""
    parser.add_argument(
        "--reports", metavar="FOLDER", required=True, help="where the report files go"
    )
    parser.add_argument(
        "--history", metavar="TABLE", help="add the report to this run history too"
    )
    parser.add_argument(
        "--check-values",
        action="store_true",
        help="compare checksums of columns and whole rows",
    )
    run_id_help = (
        "give the same id again to resume"
        if needs_run_id
        else "by default the UTC start time"
    )
    parser.add_argument("--run-id", required=needs_run_id, help=run_id_help)


def add_keys_flag(parser: ArgumentParser) -> None:
    """Add ``--keys`` to a command that requires the table's key columns."""
    parser.add_argument(
        "--keys",
        nargs="+",
        metavar="COLUMN",
        required=True,
        help="the columns of the key",
    )


def add_output_flag(parser: ArgumentParser) -> None:
    """Add ``--output`` to a command that produces a result DataFrame."""
    parser.add_argument(
        "--output",
        metavar="TABLE",
        help="store the result in a new table instead of showing its top",
    )
