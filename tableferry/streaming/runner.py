"""Run checkpointed streaming queries and append their micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tableferry import files
from tableferry.scratch import scratch_scope
from tableferry.session import cores, session_settings, session_defaults
from tableferry.sources.file_table import FileTable
from tableferry.sources.table import Source, Table

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query with a checkpoint location and a trigger interval such as ``"1 minute"``.

    Without an interval, the query processes the available data and stops, which suits scheduled jobs.
    ``partitions`` is the number of state stores, one per core by default, and is fixed on the first start.
    Every store writes files in every batch, so the session's shuffle partition count is usually too high.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query, calling ``process_batch`` with each micro-batch and its ID.

        Unless the session overrides it, the state store is RocksDB, so state can exceed executor memory.
        """
        spark = df.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        defaults = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            # The changelog makes commits cheap but is replayed on each start, so it only helps long-running queries.
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": bool(
                self.interval
            ),
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        }
        if files.qualify_path(spark, self.checkpoint).startswith("file:"):
            # On a locally mounted filesystem, the default manager spawns several shell commands per file.
            defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
                _FS_CHECKPOINT_MANAGER
            )
        writer = df.writeStream.outputMode(mode).foreachBatch(
            scratch_scope()(process_batch)
        )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": self.partitions or cores(spark)
        }
        # A streaming query copies the session's settings when it starts.
        with session_defaults(spark, defaults), session_settings(
            spark, shuffle_settings
        ):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)


@dataclass(frozen=True)
class BatchTable(Source):
    """An append-only Parquet table partitioned by batch ID. A replayed batch overwrites its partition."""

    name: str

    def ensure(self, spark: SparkSession, schema: StructType | str) -> None:
        """Create an empty partition, if missing, so the table is readable before its first batch."""
        self._batch(-1).ensure(spark, schema)

    def append(self, df: DataFrame, batch_id: int) -> int:
        """Write a batch and return its row count."""
        return self._batch(batch_id).write(df, "overwrite").rows

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including the ``batch_id`` partition column."""
        return spark.read.parquet(self.name)

    def reads_from(self, spark: SparkSession, table: Table) -> bool:
        return FileTable(self.name).reads_from(spark, table)

    def _batch(self, batch_id: int) -> FileTable:
        return FileTable(f"{self.name}/batch_id={batch_id}")
