"""Tables registered in Spark's catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry import files
from tableferry.functions.columns import columns, quote_identifier
from tableferry.sources.table import Table


@dataclass(frozen=True)
class CatalogTable(Table):
    """A table named ``database.table``.

    The first write creates the database (in ``database_folder`` or the default location) and the table
    (with ``format`` and ``options``) if they don't exist. An existing table always keeps its definition.
    """

    name: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    database_folder: str | None = None

    def address(self, spark: SparkSession) -> str:
        if not self._is_stored(spark):
            path = self.options.get("path")
            return files.qualify_path(spark, path) if path else self.name.lower()
        details = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": self.name}
        ).collect()
        locations = [row.data_type for row in details if row.col_name == "Location"]
        return (
            files.qualify_path(spark, locations[-1]) if locations else self.name.lower()
        )

    def widen(self, spark: SparkSession, schema: StructType) -> None:
        """Evolve the schema without rewriting data. Type changes fail if the format doesn't support them."""
        existing_types = dict(self._load(spark).dtypes)
        alter_sql = "ALTER TABLE IDENTIFIER(:name)"
        sql_args = {"name": self.name}
        for schema_field in schema:
            data_type = schema_field.dataType.simpleString()
            if schema_field.name not in existing_types:
                spark.sql(
                    f"{alter_sql} ADD COLUMNS ({StructType([schema_field]).toDDL()})",
                    sql_args,
                )
            elif existing_types[schema_field.name] != data_type:
                spark.sql(
                    f"{alter_sql} ALTER COLUMN {quote_identifier(schema_field.name)} TYPE {data_type}",
                    sql_args,
                )

    def _create(
        self, spark: SparkSession, schema: StructType, keys: Sequence[str]
    ) -> None:
        self._ensure_database(spark)
        spark.catalog.createTable(
            self.name, source=self.format, schema=schema.toNullable(), **self.options
        )

    def _is_stored(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)

    def _load(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def _save(self, df: DataFrame, mode: str, batch_size: int) -> None:
        spark = df.sparkSession
        if not self._is_stored(spark):
            self._ensure_database(spark)
            df.write.format(self.format).options(**self.options).mode(mode).saveAsTable(
                self.name
            )
            return
        table_columns = self._load(spark).columns
        if sorted(table_columns) != sorted(df.columns):
            raise ValueError(
                f"{self.name} has the columns {table_columns}, but the rows have {df.columns}"
            )
        df.select(columns(table_columns)).write.insertInto(
            self.name, overwrite=mode == "overwrite"
        )

    def _ensure_database(self, spark: SparkSession) -> None:
        database = self.name.rpartition(".")[0]
        if database:
            location_clause = " LOCATION :folder" if self.database_folder else ""
            sql_args = {"name": database, "folder": self.database_folder}
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name){location_clause}",
                sql_args,
            )
