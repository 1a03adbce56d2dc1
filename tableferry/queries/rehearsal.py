"""Temporary sandbox for running jobs on real data without modifying the original tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry import files
from tableferry.functions.hashing import deterministic_randint
from tableferry.operators.ordered import OrderedGroups, total
from tableferry.plans.migration import DEFAULT_NUM_PARTITIONS
from tableferry.reports import ReportStore
from tableferry.scratch import create_scratch_folder
from tableferry.session import cores, session_defaults
from tableferry.sources.file_table import FileTable, PartitionedTable, VersionedTable
from tableferry.sources.partitioning import Partitioning
from tableferry.sources.text_files import make_numeric_file_id
from tableferry.streaming.runner import BatchTable, StreamRunner

# Fixed run ids keep results deterministic. Queries with two runs use PREVIOUS_RUN_ID first.
PREVIOUS_RUN_ID = "20240907010000"
CURRENT_RUN_ID = "20240907020000"

NUM_MICRO_BATCHES = 3
# Sandbox checkpoints are temporary, so their files don't need checksum sidecars.
_TEMP_CHECKPOINT_CONF = {"spark.sql.streaming.checkpoint.fileChecksum.enabled": "false"}

extract_delivery_id = make_numeric_file_id(r"/file_id=(-?[0-9]+)/[^/]+$")


def get_table(data_dir: str, name: str) -> FileTable:
    """Return the named Parquet table in ``data_dir``."""
    return FileTable(f"{data_dir}/{name}.parquet")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return get_table(data_dir, name).read(spark)


def read_orders(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the source orders and the target warehouse orders."""
    return read(spark, data_dir, "customer_orders"), read(
        spark, data_dir, "warehouse_orders"
    )


def real_run_settings(
    spark: SparkSession, run_id: str = CURRENT_RUN_ID
) -> dict[str, object]:
    """Return migration settings with dry-run mode disabled and at least one write partition per cluster core."""
    return {
        "dry_run": False,
        "run_id": run_id,
        "partitions": max(DEFAULT_NUM_PARTITIONS, cores(spark)),
    }


class Sandbox:
    """A new folder under ``spark.checkpoint.dir``, which is removed when the application ends."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = create_scratch_folder(spark, "rehearsal")
        self.reports = ReportStore(self.path("reports"))
        self._streams: list[str] = []

    def path(self, name: str) -> str:
        """Return a path inside the sandbox."""
        return f"{self.folder}/{name}"

    def table(self, name: str, partitioning: Partitioning | None = None) -> FileTable:
        """Return a handle to a sandbox table without creating it."""
        path = self.path(name)
        return (
            PartitionedTable(path, partitioning=partitioning)
            if partitioning
            else FileTable(path)
        )

    def batch_table(self, name: str) -> BatchTable:
        """Return a sink table for a streaming query to append to."""
        return BatchTable(self.path(name))

    def copy(
        self, df: DataFrame, name: str, partitioning: Partitioning | None = None
    ) -> FileTable:
        """Write ``df`` to a sandbox table that is safe to modify, and return the table."""
        table = self.table(name, partitioning)
        table.write(df)
        return table

    def versioned_copy(self, df: DataFrame, name: str) -> VersionedTable:
        """Like :meth:`copy`, but return a versioned table that can be read during writes."""
        table = VersionedTable(self.path(name))
        table.write(df)
        return table

    def deliver(self, lines_df: DataFrame) -> str:
        """Write rows of ``file_id``, ``line_no`` and ``line_text`` as text files, and return their directory."""
        _write_files(lines_df, self.path("deliveries"), ["file_id"])
        return self.path("deliveries")

    def deliver_in_waves(self, lines_df: DataFrame) -> str:
        """Stage each file in a single micro-batch for :meth:`replay`, and return the landing directory."""
        batched_df = lines_df.withColumn("wave", _assign_micro_batch(F.col("file_id")))
        _write_files(batched_df, self.path("waiting/deliveries"), ["wave", "file_id"])
        return self._landing("deliveries")

    def stream(self, df: DataFrame, name: str) -> DataFrame:
        """Return a streaming DataFrame that receives the rows of ``df`` in arbitrary order during :meth:`replay`."""
        batched_df = df.withColumn(
            "wave", _assign_micro_batch(F.monotonically_increasing_id())
        )
        batched_df.write.partitionBy("wave").parquet(self.path(f"waiting/{name}"))
        return self.spark.readStream.schema(df.schema).parquet(
            self._landing(name), recursiveFileLookup=True
        )

    def replay(self, start_query: Callable[[StreamRunner], StreamingQuery]) -> None:
        """Process the staged micro-batches in turn. The query stops after each and restarts from its checkpoint."""
        for batch_id in range(NUM_MICRO_BATCHES):
            for name in self._streams:
                staging_dir = self.path(f"waiting/{name}/wave={batch_id}")
                if files.exists(self.spark, staging_dir):
                    files.rename(
                        self.spark,
                        staging_dir,
                        self.path(f"landing/{name}/wave-{batch_id}"),
                    )
            with session_defaults(self.spark, _TEMP_CHECKPOINT_CONF):
                start_query(StreamRunner(self.path("checkpoint"))).awaitTermination()

    def _landing(self, name: str) -> str:
        self._streams.append(name)
        files.make_folder(self.spark, self.path(f"landing/{name}"))
        return self.path(f"landing/{name}")


def _assign_micro_batch(identity: Column) -> Column:
    return deterministic_randint(identity, NUM_MICRO_BATCHES, seed=0, purpose="wave")


def _write_files(
    lines_df: DataFrame, output_dir: str, partition_cols: list[str]
) -> None:
    """Write lines as text. Several tasks may write a large file, as numbered parts in its ``file_id`` directory."""
    sorted_df = lines_df.repartitionByRange(
        *partition_cols, "line_no"
    ).sortWithinPartitions(*partition_cols, "line_no")
    sorted_df.select(*partition_cols, "line_text").write.partitionBy(
        *partition_cols
    ).text(output_dir, lineSep="\r\n")


def restore_line_numbers(
    result_df: DataFrame, lines_df: DataFrame, *names: str
) -> DataFrame:
    """Map line numbers in the written files back to the original ``line_no`` values, if those have gaps."""
    contiguity_df = lines_df.groupBy("file_id").agg(
        ((F.min("line_no") == 1) & (F.max("line_no") == F.count("*"))).alias("dense")
    )
    if contiguity_df.filter(~F.col("dense")).isEmpty():
        return result_df
    by_file = OrderedGroups(lines_df, ["file_id"], ["line_no"])
    offsets_df = by_file.look_back(
        lines_df.select("file_id", "line_no"), before=total(F.lit(1))
    )
    restored_df = result_df
    for name in names:
        mapping_df = offsets_df.select(
            "file_id",
            (F.col("before") + 1).alias(name),
            F.col("line_no").alias("stored"),
        )
        restored_df = (
            restored_df.join(mapping_df, ["file_id", name], "left")
            .drop(name)
            .withColumnRenamed("stored", name)
        )
    return restored_df.select(result_df.columns)
