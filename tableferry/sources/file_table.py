"""File-based tables with a flat, partitioned or versioned layout."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tableferry import files
from tableferry.functions.columns import column, columns
from tableferry.operators.conversion import align_to_schema
from tableferry.session import get_shuffle_partitions, create_small_df
from tableferry.sources.partitioning import NULL_PARTITION_LABEL, Partitioning
from tableferry.sources.table import BATCH_SIZE, MergeFunction, Table

# Minimum shuffle partitions for a partitioned write, to limit hash collisions. AQE coalesces the small ones.
FOLDER_SLOTS = 200
PARTITIONING_FILE = "_partitioning.json"
# Holds a numbered spec file for each subsequent refinement of the partitioning.
REFINEMENTS_FOLDER = "_refinements"
# Holds one empty pointer file, whose name encodes the current version's number and folder slot.
POINTER_FOLDER = "_current"


@dataclass(frozen=True)
class FileTable(Table):
    """A file or folder in any Spark file format; ``options`` are passed to both the reader and the writer."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def name(self) -> str:
        return self.path

    def address(self, spark: SparkSession) -> str:
        return files.qualify_path(spark, self.path)

    def as_stored(self, spark: SparkSession) -> FileTable:
        """Detect the stored layout and return a :class:`PartitionedTable`, a :class:`VersionedTable` or this table."""
        if files.is_folder(spark, self.path) and files.exists(
            spark, f"{self.path}/{POINTER_FOLDER}"
        ):
            return self.versioned()
        partitioning = self._stored_partitioning(spark)
        return self if partitioning is None else self.partitioned(partitioning)

    def partitioned(self, partitioning: Partitioning) -> PartitionedTable:
        """Return a table at the same path that uses the given partitioning."""
        return PartitionedTable(
            self.path, self.format, self.options, partitioning=partitioning
        )

    def versioned(self) -> VersionedTable:
        """Return a versioned table at the same path."""
        return VersionedTable(self.path, self.format, self.options)

    def widen(self, spark: SparkSession, schema: StructType) -> None:
        """Evolve the schema by rewriting all files, so that any reader sees a consistent schema."""
        self.rewrite(align_to_schema(self.read(spark), schema))

    def _stored_partitioning(self, spark: SparkSession) -> Partitioning | None:
        spec_path = f"{self.path}/{PARTITIONING_FILE}"
        if not (files.is_folder(spark, self.path) and files.exists(spark, spec_path)):
            return None
        return Partitioning.from_json(
            files.read_text(spark, [spec_path, *self._refinements(spark)][-1])
        )

    def _refinements(self, spark: SparkSession) -> list[str]:
        folder = f"{self.path}/{REFINEMENTS_FOLDER}"
        return [f"{folder}/{name}" for name in files.list_folder(spark, folder)]

    def _is_stored(self, spark: SparkSession) -> bool:
        return files.exists(spark, self.path)

    def _load(self, spark: SparkSession) -> DataFrame:
        return self._reader(spark).load(self.path)

    def _save(self, df: DataFrame, mode: str, batch_size: int) -> None:
        self._writer(df, mode).save(self.path)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.format).options(**self.options)

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        return df.write.format(self.format).options(**self.options).mode(mode)

    def _is_worth_patching(self, changes_df: DataFrame, keys: Sequence[str]) -> bool:
        return True

    def _write_copy(self, df: DataFrame, staging_path: str) -> None:
        """Stage the data in the table's own layout, so the files can be moved into place without a second write."""
        replace(self, path=f"{staging_path}/rows")._save(
            self._arrange(df), "errorifexists", BATCH_SIZE
        )
        files.write_text(df.sparkSession, f"{staging_path}/schema", df.schema.json())

    def _read_copy(self, spark: SparkSession, staging_path: str) -> DataFrame:
        paths = (
            [f"{staging_path}/rows", self.path]
            if files.exists(spark, f"{staging_path}/emptied")
            else [f"{staging_path}/rows"]
        )
        return (
            self._reader(spark)
            .schema(_read_version_schema(spark, staging_path))
            .load(paths, recursiveFileLookup=True)
        )

    def _take_over(self, spark: SparkSession, staging_path: str) -> None:
        if not files.exists(spark, f"{staging_path}/emptied"):
            self._save(
                self._arrange(
                    create_small_df(
                        spark, [], _read_version_schema(spark, staging_path)
                    )
                ),
                "overwrite",
                BATCH_SIZE,
            )
            files.write_text(spark, f"{staging_path}/emptied", "")
        files.move_data_files(spark, f"{staging_path}/rows", self.path)
        spark.catalog.refreshByPath(self.path)


@dataclass(frozen=True)
class VersionedTable(FileTable):
    """A file table that stays readable during overwrites, upserts and repairs.

    Each such change is written once to its own folder and committed by renaming a pointer file.
    A DataFrame is pinned to the version it was read from. Writes rotate through ``versions`` folders,
    so a scan survives up to ``versions - 1`` changes; beyond that it fails rather than mixing versions.
    """

    versions: int = field(default=3, kw_only=True)

    def __post_init__(self) -> None:
        if self.versions < 2:
            raise ValueError("A versioned table needs at least two folders")

    def versioned(self) -> VersionedTable:
        return self

    def draft(self, spark: SparkSession) -> FileTable:
        """Return the table to overwrite with the next version. Readers don't see it until :meth:`publish`."""
        if any(
            not name.startswith(("_", ".", "version-"))
            for name in files.list_folder(spark, self.path)
        ):
            raise ValueError(f"{self.name} was not written in versions")
        _, slot = self._pointer(spark) or (0, -1)
        return self._slot((slot + 1) % self.versions)

    def publish(self, spark: SparkSession, draft: FileTable) -> None:
        """Atomically make a completed draft the current version."""
        pointer = self._pointer(spark)
        slot = int(draft.path.rpartition("-")[2])
        if pointer is None:
            files.write_text(spark, self._pointer_path(1, slot), "")
        else:
            files.rename(
                spark,
                self._pointer_path(*pointer),
                self._pointer_path(pointer[0] + 1, slot),
            )

    def rewrite(self, df: DataFrame) -> None:
        self._save(df, "overwrite", BATCH_SIZE)

    def _pointer(self, spark: SparkSession) -> tuple[int, int] | None:
        """Return the latest (version, slot), if any. Stores that rename by copying can briefly list two pointers."""
        names = files.list_folder(spark, f"{self.path}/{POINTER_FOLDER}")
        return max((tuple(map(int, name.split("-"))) for name in names), default=None)

    def _pointer_path(self, version: int, slot: int) -> str:
        return f"{self.path}/{POINTER_FOLDER}/{version}-{slot}"

    def _slot(self, slot: int) -> FileTable:
        return FileTable(f"{self.path}/version-{slot}", self.format, self.options)

    def _current(self, spark: SparkSession) -> FileTable:
        pointer = self._pointer(spark)
        if pointer is None:
            raise FileNotFoundError(f"{self.name} has no published version")
        return self._slot(pointer[1])

    def _is_stored(self, spark: SparkSession) -> bool:
        return self._pointer(spark) is not None

    def _load(self, spark: SparkSession) -> DataFrame:
        return self._current(spark)._load(spark)

    def _save(self, df: DataFrame, mode: str, batch_size: int) -> None:
        spark = df.sparkSession
        if mode == "append" and self._is_stored(spark):
            self._current(spark)._save(df, mode, batch_size)
        else:
            draft = self.draft(spark)
            draft._save(df, "overwrite", batch_size)
            self.publish(spark, draft)


@dataclass(frozen=True)
class PartitionedTable(FileTable):
    """A file table that rewrites only the partitions affected by a change.

    The partition label column is internal: it is added on write and dropped on read. Partitions are
    replaced using Spark's dynamic partition overwrite, which commits them once all tasks succeed.
    The partition spec is stored with the table, so :meth:`FileTable.as_stored` can open it by path alone.
    """

    partitioning: Partitioning = field(kw_only=True)

    def claim(self, spark: SparkSession) -> None:
        """Record the partition spec in the table's folder. Raise if the existing data has a different layout."""
        if self._stored_partitioning(spark) is None:
            visible_names = (
                name
                for name in files.list_folder(spark, self.path)
                if not name.startswith(("_", "."))
            )
            if all(
                name.startswith(f"{self.partitioning.name}=")
                for name in map(unquote, visible_names)
            ):
                files.write_text(
                    spark,
                    f"{self.path}/{PARTITIONING_FILE}",
                    self.partitioning.to_json(),
                )
        stored_partitioning = self._stored_partitioning(spark)
        if (
            stored_partitioning is None
            or stored_partitioning.to_json() != self.partitioning.to_json()
        ):
            raise ValueError(
                f"{self.name} was not written with the partitioning {self.partitioning.name}"
            )

    def folder(self, label: str) -> FileTable:
        """Return one partition's folder as an independently writable table. ``label`` must not need escaping."""
        return FileTable(
            f"{self.path}/{self.partitioning.name}={label}", self.format, self.options
        )

    def labels_for(self, df: DataFrame) -> set[str]:
        """Return the labels of the partitions that the rows of ``df`` belong to."""
        return set(df.agg(F.collect_set(self.partitioning.label)).first()[0])

    def read_partitions(
        self, spark: SparkSession, labels: Collection[str]
    ) -> DataFrame:
        """Read the given partitions, using partition pruning to skip the rest."""
        partition_col = self.partitioning.name
        return (
            self._labelled(spark)
            .filter(column(partition_col).isin(list(labels)))
            .drop(partition_col)
        )

    def replace_partitions(self, df: DataFrame, labels: Collection[str]) -> int:
        """Overwrite the given partitions with ``df``, which may derive from this table, and return the row count."""
        if not labels:
            return 0
        self.claim(df.sparkSession)
        row_count, written_labels = self._save_partitions(
            self._arrange(df), "overwrite", "dynamic"
        )
        empty_labels = set(labels) - written_labels
        for folder in (
            files.list_folder(df.sparkSession, self.path) if empty_labels else []
        ):
            if unquote(folder.partition("=")[2]) in empty_labels:
                self._save_empty(df, folder, "overwrite")
        return row_count

    def refined(
        self, spark: SparkSession, new_partitioning: Partitioning
    ) -> PartitionedTable:
        """Switch to a finer partitioning with the same name, rewriting only the partitions that it splits.

        The new spec is recorded first, so the next write completes an interrupted change. Instances that
        still use the old partitioning can read the table but refuse to modify it.
        """
        if new_partitioning.name != self.partitioning.name:
            raise ValueError(
                f"{new_partitioning.name} is no refinement of the partitioning {self.partitioning.name}"
            )
        self.recover(spark)
        self.claim(spark)
        spec_path = f"{self.path}/{REFINEMENTS_FOLDER}/{len(self._refinements(spark)):06d}.pending"
        files.write_text(spark, spec_path, new_partitioning.to_json())
        table = self.partitioned(new_partitioning)
        table.recover(spark)
        return table

    def recover(self, spark: SparkSession) -> None:
        super().recover(spark)
        for spec_path in self._refinements(spark):
            if spec_path.endswith(".pending"):
                table = self.as_stored(spark)
                stored_label = column(table.partitioning.name)
                expected_label = table.partitioning.label
                labels = table._labels_of(
                    table._labelled(spark).filter(stored_label != expected_label)
                )
                table.replace_partitions(table.read_partitions(spark, labels), labels)
                files.rename(
                    spark, spec_path, f"{spec_path.removesuffix('.pending')}.json"
                )

    def patch(
        self, changes_df: DataFrame, keys: Sequence[str], merge_fn: MergeFunction
    ) -> None:
        spark = changes_df.sparkSession
        self.recover(spark)
        affected_labels = self.labels_for(changes_df)
        if not self.partitioning.columns <= set(keys):
            matched_df = self._labelled(spark).join(
                changes_df.select(columns(keys)), list(keys), "semi"
            )
            affected_labels |= self._labels_of(matched_df)
        self.replace_partitions(
            merge_fn(self.read_partitions(spark, affected_labels), changes_df, keys),
            affected_labels,
        )

    def delete_rows(self, spark: SparkSession, condition: Column) -> None:
        self.recover(spark)
        affected_labels = self._labels_of(self._labelled(spark).filter(condition))
        remaining_df = self.read_partitions(spark, affected_labels).filter(
            ~condition.eqNullSafe(True)
        )
        self.replace_partitions(remaining_df, affected_labels)

    def _load(self, spark: SparkSession) -> DataFrame:
        return self._labelled(spark).drop(self.partitioning.name)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Salt each partition's rows across a few tasks. The rebalance hint splits skewed partitions further."""
        partition_col = self.partitioning.name
        salt = F.spark_partition_id() % self.partitioning.lanes
        num_partitions = max(FOLDER_SLOTS, get_shuffle_partitions(df.sparkSession))
        labelled_df = df.withColumns(
            {partition_col: self.partitioning.label, "_lane": salt}
        )
        return labelled_df.hint(
            "rebalance", num_partitions, column(partition_col), "_lane"
        ).drop("_lane")

    def _save(self, df: DataFrame, mode: str, batch_size: int) -> None:
        if mode == "append":
            self.claim(df.sparkSession)
        row_count, _ = self._save_partitions(df, mode, "static")
        if not row_count:
            self._save_empty(
                df, f"{self.partitioning.name}={NULL_PARTITION_LABEL}", "append"
            )
        self.claim(df.sparkSession)

    def _labelled(self, spark: SparkSession) -> DataFrame:
        """Read the table with its partition column as a string, even if Spark would infer a numeric type."""
        df = super()._load(spark)
        partition_col = self.partitioning.name
        if partition_col not in df.columns:
            raise ValueError(
                f"{self.name} was not written with the partitioning {partition_col}"
            )
        if df.schema[partition_col].dataType == StringType():
            return df
        return (
            self._reader(spark)
            .schema(df.drop(partition_col).schema.add(partition_col, "string"))
            .load(self.path)
        )

    def _labels_of(self, labelled_df: DataFrame) -> set[str]:
        return set(
            labelled_df.agg(F.collect_set(column(self.partitioning.name))).first()[0]
        )

    def _save_partitions(
        self, labelled_df: DataFrame, mode: str, overwrite_mode: str
    ) -> tuple[int, set[str]]:
        """Write the DataFrame and return the row count and, in dynamic mode only, the partition labels written."""
        partition_col = self.partitioning.name
        observation = Observation()
        labels = F.collect_set(
            F.when(F.lit(overwrite_mode == "dynamic"), column(partition_col))
        )
        observed_df = labelled_df.observe(
            observation, F.count("*").alias("rows"), labels.alias("labels")
        )
        writer = self._writer(observed_df, mode).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(partition_col).save(self.path)
        return observation.get["rows"], set(observation.get["labels"])

    def _save_empty(self, template_df: DataFrame, folder: str, mode: str) -> None:
        """Write a zero-row file so that the schema stays readable when the table has no other data."""
        empty_df = create_small_df(
            template_df.sparkSession,
            [],
            template_df.drop(self.partitioning.name).schema,
        )
        self._writer(empty_df, mode).save(f"{self.path}/{folder}")


def _read_version_schema(spark: SparkSession, staging_path: str) -> StructType:
    return StructType.fromJson(
        json.loads(files.read_text(spark, f"{staging_path}/schema"))
    )
