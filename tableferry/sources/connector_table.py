"""Tables backed by any other Spark data source, such as a cloud warehouse connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tableferry import files
from tableferry.sources.database import can_truncate, finds_table
from tableferry.sources.table import BATCH_SIZE, SECRET_NAME_PATTERN, Table, WriteResult


@dataclass(frozen=True)
class ConnectorTable(Table):
    """A table identified by ``format`` and ``options``; ``name`` is its display name in reports.

    Write option names vary by connector. ``overwrite_options`` are added on overwrite to make the
    connector truncate instead of drop, and ``batch_size_option`` is the name of its batch size option.
    Many connectors overwrite by dropping the table, which loses its definition. Overwriting an existing
    table therefore requires either a truncate option (set automatically for ``jdbc`` where supported)
    or ``may_drop``.

    Neither is needed if ``name`` is registered in Spark's catalog with the same format and ``path``. Rows
    are then inserted by column name, using the catalog table's types and defaults.
    """

    name: str
    format: str
    options: Mapping[str, str] = field(repr=False)
    overwrite_options: Mapping[str, str] = field(default_factory=dict)
    batch_size_option: str = "batchsize"
    may_drop: bool = False

    def address(self, spark: SparkSession) -> str:
        if "path" in self.options:
            return files.qualify_path(spark, self.options["path"])
        settings = [
            f"{name}={value}"
            for name, value in self.options.items()
            if not SECRET_NAME_PATTERN.search(name)
        ]
        return f"{self.format}:{sha256(repr(sorted(map(str.lower, settings))).encode()).hexdigest()}"

    def write(
        self, df: DataFrame, mode: str = "errorifexists", batch_size: int = BATCH_SIZE
    ) -> WriteResult:
        """Write the DataFrame, falling back to a separate count since RDD-based connectors bypass row metrics."""
        result = super().write(df, mode, batch_size)
        return result if result.rows or result.skipped else WriteResult(df.count())

    def _write_copy(self, df: DataFrame, staging_path: str) -> None:
        """Check that the overwrite is allowed before staging, so a rejected rewrite leaves no pending copy."""
        self._truncation(df.sparkSession)
        super()._write_copy(df, staging_path)

    def _truncation(self, spark: SparkSession) -> Mapping[str, str]:
        """Return the write options that preserve the table definition on overwrite."""
        if (
            self.overwrite_options
            or self.may_drop
            or self._is_declared(spark)
            or not self._is_stored(spark)
        ):
            return self.overwrite_options
        if self.format == "jdbc" and can_truncate(spark, self.options["url"]):
            return {"truncate": "true"}
        raise ValueError(
            f"An overwrite may drop the definition of {self.name}; give overwrite_options or may_drop"
        )

    def _is_declared(self, spark: SparkSession) -> bool:
        """Return whether the catalog entry matches this format and path, and no overwrite behavior is configured."""
        if self.overwrite_options or self.may_drop or "path" not in self.options:
            return False
        metadata = _get_catalog_metadata(spark, self.name)
        if (
            metadata.get("Provider", "").lower() != self.format.lower()
            or "Location" not in metadata
        ):
            return False
        return files.qualify_path(spark, metadata["Location"]) == self.address(spark)

    def _is_stored(self, spark: SparkSession) -> bool:
        return finds_table(lambda: self._load(spark))

    def _load(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        return reader.load(
            schema=spark.table(self.name).schema if self._is_declared(spark) else None
        )

    def _save(self, df: DataFrame, mode: str, batch_size: int) -> None:
        options = {self.batch_size_option: batch_size, **self.options}
        if mode == "overwrite":
            options.update(self._truncation(df.sparkSession))
        if self._is_declared(df.sparkSession):
            self._insert(df, mode == "overwrite", options)
        else:
            df.write.format(self.format).options(**options).mode(mode).save()

    def _insert(
        self, df: DataFrame, overwrite: bool, options: Mapping[str, object]
    ) -> None:
        """Insert via SQL: ``insertInto`` resolves columns by position and doesn't pass options to file connectors."""
        # A dynamic overwrite would keep the partitions for which there are no new rows.
        write_options = (
            {**options, "partitionOverwriteMode": "static"} if overwrite else options
        )
        placeholders = ", ".join(
            f":key{i} = :value{i}" for i in range(len(write_options))
        )
        sql_args = {"name": self.name}
        for i, (key, value) in enumerate(write_options.items()):
            sql_args |= {f"key{i}": key, f"value{i}": str(value)}
        insert_sql = f"INSERT {'OVERWRITE' if overwrite else 'INTO'} IDENTIFIER(:name) WITH ({placeholders}) BY NAME"
        df.sparkSession.sql(insert_sql + " SELECT * FROM {rows}", sql_args, rows=df)


def _get_catalog_metadata(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's catalog metadata, or an empty dict if the table doesn't exist or the name is invalid."""
    try:
        if not spark.catalog.tableExists(name):
            return {}
    except AnalysisException:
        return {}
    details = spark.sql("DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": name}).collect()
    return {row.col_name: row.data_type for row in details}
