"""Storage-independent interfaces for the sources and tables that jobs read and write."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry import files
from tableferry.functions.casts import strip_char_lengths
from tableferry.functions.columns import columns
from tableferry.operators.checks import TableMetrics
from tableferry.operators.upsert import find_changed_keys, overlay, drop_deletes
from tableferry.scratch import get_checkpoint_root
from tableferry.session import as_struct, create_small_df

SAVE_MODES = ("errorifexists", "ignore", "append", "overwrite")
BATCH_SIZE = 5_000
SAMPLE_ROWS = 1_000
# Matches the names of credential options. Most names containing "key", such as "keyspace", are not secrets.
SECRET_NAME_PATTERN = re.compile(
    r"pass(word|wd|phrase)|pwd|secret|token|credential|"
    r"(^|access|account|api|auth|client|encryption|licen[cs]e|master|private|sas|shared|signing)[._-]?key($|\W|_)",
    re.IGNORECASE,
)

MergeFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


class TableExistsError(Exception):
    """Raised when writing to an existing table in ``errorifexists`` mode."""


class WriteResult(NamedTuple):
    """The number of rows written and whether the write was skipped."""

    rows: int
    skipped: bool = False


class Source(ABC):
    """A readable data source. ``name`` appears in logs and reports and never contains credentials."""

    name: str

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows using the schema reported by the source."""

    def read_where(self, spark: SparkSession, condition: Column) -> DataFrame:
        """Read the rows matching ``condition``. Subclasses can use the predicate to optimize the read."""
        return self.read(spark).filter(condition)

    def measure(
        self,
        spark: SparkSession,
        condition: Column,
        checksum_columns: Sequence[str] = (),
    ) -> TableMetrics:
        """Compute the row count, null counts and checksums of ``checksum_columns`` for the matching rows."""
        return TableMetrics.of(self.read_where(spark, condition), checksum_columns)

    def schema(self, spark: SparkSession) -> StructType:
        """Return the schema without reading any rows."""
        return self.read(spark).schema

    def sample(
        self,
        spark: SparkSession,
        num_rows: int = SAMPLE_ROWS,
        order_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the first ``num_rows`` rows. Pass ``order_by`` for a deterministic sample."""
        df = self.read(spark)
        return (df.orderBy(columns(order_by)) if order_by else df).limit(num_rows)

    def reads_from(self, spark: SparkSession, table: Table) -> bool:
        """Return whether overwriting ``table`` would destroy this source's data."""
        return False

    def secrets(self) -> list[str]:
        """Return the values that must be redacted from logs."""
        return []


@dataclass(frozen=True)
class FrameSource(Source):
    """A source that wraps a DataFrame and names it for reporting.

    A migration won't write to its input files, the directories containing its part files, or its ``origins``.
    """

    name: str
    rows: DataFrame
    origins: Sequence[Source] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.rows

    def reads_from(self, spark: SparkSession, table: Table) -> bool:
        if any(origin.reads_from(spark, table) for origin in self.origins):
            return True
        locations = set()
        for path in self.rows.inputFiles():
            folder, _, name = unquote(path).rpartition("/")
            locations.add(folder if name.startswith("part-") else f"{folder}/{name}")
        table_location = table.address(spark)
        return any(
            _locations_overlap(files.qualify_path(spark, location), table_location)
            for location in locations
        )

    def secrets(self) -> list[str]:
        return [secret for origin in self.origins for secret in origin.secrets()]


class Table(Source):
    """Base class for writable sources. Subclasses implement the connector-specific operations."""

    options: Mapping[str, str]

    @abstractmethod
    def address(self, spark: SparkSession) -> str:
        """Return the canonical storage location, which is the same for all aliases of a table."""

    @abstractmethod
    def _is_stored(self, spark: SparkSession) -> bool:
        """Return whether the table exists in the storage backend."""

    @abstractmethod
    def _load(self, spark: SparkSession) -> DataFrame:
        """Read through the connector."""

    @abstractmethod
    def _save(self, df: DataFrame, mode: str, batch_size: int) -> None:
        """Write a DataFrame prepared by :meth:`_arrange` through the connector."""

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Partition the rows across write tasks."""
        return df

    def _create(
        self, spark: SparkSession, schema: StructType, keys: Sequence[str]
    ) -> None:
        """Create an empty table."""
        self._save(
            self._arrange(create_small_df(spark, [], strip_char_lengths(schema))),
            "errorifexists",
            BATCH_SIZE,
        )

    def as_stored(self, spark: SparkSession) -> Table:
        """Return the table configured with the layout recorded in its metadata, if any."""
        return self

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self._is_stored(spark) or self._pending_copy(spark) is not None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, using the staged copy if a :meth:`rewrite` was interrupted."""
        pending_path = self._pending_copy(spark)
        return (
            self._read_copy(spark, pending_path) if pending_path else self._load(spark)
        )

    def reads_from(self, spark: SparkSession, table: Table) -> bool:
        return _locations_overlap(self.address(spark), table.address(spark))

    def secrets(self) -> list[str]:
        return [
            str(value)
            for name, value in self.options.items()
            if value and SECRET_NAME_PATTERN.search(name)
        ]

    def write(
        self, df: DataFrame, mode: str = "errorifexists", batch_size: int = BATCH_SIZE
    ) -> WriteResult:
        """Write ``df`` using one of :data:`SAVE_MODES` and count the rows written.

        The count is observed in the write tasks, so a retried task counts only once. ``df`` must
        not read from this table; use :meth:`rewrite` for that.
        """
        if mode not in SAVE_MODES:
            raise ValueError(
                f"Unknown save mode {mode!r}; use one of {', '.join(SAVE_MODES)}"
            )
        spark = df.sparkSession
        self.recover(spark)
        if mode == "errorifexists" and self._is_stored(spark):
            raise TableExistsError(f"{self.name} exists already")
        if mode == "ignore" and self._is_stored(spark):
            return WriteResult(0, skipped=True)
        observation = Observation()
        self._save(
            self._arrange(df).observe(observation, F.count("*").alias("rows")),
            mode,
            batch_size,
        )
        return WriteResult(observation.get["rows"])

    def ensure(
        self, spark: SparkSession, schema: StructType | str, keys: Sequence[str] = ()
    ) -> None:
        """Create the table if it does not exist. ``keys`` and string lengths are enforced where supported."""
        if not self.exists(spark):
            self._create(spark, as_struct(schema), keys)

    def widen(self, spark: SparkSession, schema: StructType) -> None:
        """Evolve the table to a compatible schema: its existing columns, possibly widened, then any new ones."""
        raise NotImplementedError(
            f"Alter {self.name} in its own system first; it needs {schema.simpleString()}"
        )

    def merge(
        self, changes: DataFrame, keys: Sequence[str], schema: StructType | None = None
    ) -> None:
        """Upsert ``changes`` into the table by ``keys``.

        ``changes`` must contain full rows with unique, non-null keys. A row deletes its key if the optional
        ``_deleted`` column is true. A missing table is created, using ``schema`` if given.
        ``changes`` is evaluated more than once, so materialize it first if it is expensive or nondeterministic.
        """
        spark = changes.sparkSession
        if not self.exists(spark):
            inserts_df = drop_deletes(changes)
            self.ensure(spark, schema or inserts_df.schema, keys)
            self.write(inserts_df, "append")
        elif self._is_worth_patching(changes, keys):
            self.patch(changes, keys, overlay)

    def patch(
        self, changes: DataFrame, keys: Sequence[str], merge_fn: MergeFunction
    ) -> None:
        """Write ``merge_fn(existing rows, changes, keys)``, which must only affect keys present in ``changes``."""
        self.rewrite(merge_fn(self.read(changes.sparkSession), changes, keys))

    def delete_rows(self, spark: SparkSession, condition: Column) -> None:
        """Delete the rows where ``condition`` is true."""
        self.rewrite(self.read(spark).filter(~condition.eqNullSafe(True)))

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with a DataFrame that may be derived from the table itself.

        An overwrite truncates the table, so the rows are written to a staged copy first. A failure
        during staging leaves the table unchanged. After a later failure, :meth:`read` returns the
        staged copy, and the next write or :meth:`recover` completes the overwrite from any session.
        """
        spark = df.sparkSession
        pending_path = self._pending_copy(spark)
        staging_root = self._copies_folder(spark)
        if staging_root is None:
            raise RuntimeError(
                f"Set spark.checkpoint.dir to a lasting folder, for the safe copy of {self.name}"
            )
        staging_dir = files.ManagedFolder(
            spark, staging_root, f"{len(self._copies(spark)):06d}"
        )
        try:
            self._write_copy(df, staging_dir.path)
        except Exception:
            staging_dir.remove()
            raise
        files.write_text(spark, f"{staging_dir.path}/pending", self.name)
        if pending_path:
            files.rename(spark, f"{pending_path}/pending", f"{pending_path}/done")
        self._publish(spark, staging_dir.path)
        staging_dir.remove()

    def recover(self, spark: SparkSession) -> None:
        """Complete an interrupted :meth:`rewrite`, if any. Its staged copy is kept and marked as done."""
        pending_path = self._pending_copy(spark)
        if pending_path:
            self._publish(spark, pending_path)

    def _is_worth_patching(self, changes: DataFrame, keys: Sequence[str]) -> bool:
        """Return whether any row would change. This avoids a no-op rewrite, which would write all rows twice."""
        self.recover(changes.sparkSession)
        return not find_changed_keys(
            self.read(changes.sparkSession), changes, keys
        ).isEmpty()

    def _publish(self, spark: SparkSession, staging_path: str) -> None:
        self._take_over(spark, staging_path)
        files.rename(spark, f"{staging_path}/pending", f"{staging_path}/done")

    def _write_copy(self, df: DataFrame, staging_path: str) -> None:
        df.write.parquet(f"{staging_path}/rows")

    def _read_copy(self, spark: SparkSession, staging_path: str) -> DataFrame:
        return spark.read.parquet(f"{staging_path}/rows")

    def _take_over(self, spark: SparkSession, staging_path: str) -> None:
        self._save(
            self._arrange(self._read_copy(spark, staging_path)), "overwrite", BATCH_SIZE
        )

    def _copies_folder(self, spark: SparkSession) -> str | None:
        """Return a staging root that is stable across sessions: beside the table's files or in the checkpoint root."""
        location = self.address(spark)
        checkpoint_root = get_checkpoint_root(spark)
        if re.match(r"\w+:/", location):
            return f"{location}.rewrite"
        return (
            checkpoint_root
            and f"{checkpoint_root}/rewrites/{sha256(location.encode()).hexdigest()}"
        )

    def _copies(self, spark: SparkSession) -> list[str]:
        staging_root = self._copies_folder(spark)
        return (
            [
                f"{staging_root}/{name}"
                for name in files.list_folder(spark, staging_root)
            ]
            if staging_root
            else []
        )

    def _pending_copy(self, spark: SparkSession) -> str | None:
        pending_paths = (
            path
            for path in reversed(self._copies(spark))
            if files.exists(spark, f"{path}/pending")
        )
        return next(pending_paths, None)


def _locations_overlap(location: str, other: str) -> bool:
    """Return whether two locations are equal or one is nested under the other."""
    return f"{location}/".startswith(f"{other}/") or f"{other}/".startswith(
        f"{location}/"
    )
