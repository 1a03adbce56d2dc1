"""CSV export and import with lossless round trips."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.functions.columns import column
from tableferry.session import as_struct

ROWS_PER_FILE = 1_000_000

# RFC 4180 quoting. An explicit line separator stops the parser from normalizing line endings inside values.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


def export_csv(df: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a flat DataFrame as CSV with a header and ISO 8601 dates and timestamps, overwriting existing output.

    Null is written as an empty field and the empty string as ``""``, so no string can be mistaken for
    null. Rows per file are capped because multiline CSV isn't splittable: one task reads each file.
    """
    df.write.options(
        **_CSV_OPTIONS,
        maxRecordsPerFile=rows_per_file,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        dateFormat="yyyy-MM-dd",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(folder, mode="overwrite")


def import_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the schema's columns, by header name, from a folder written by :func:`export_csv`.

    Fails on missing columns, values that can't be cast, or headers that differ between files.
    """
    # The reader parses any field equal to nullValue as null, even a quoted one. With a random
    # sentinel that never occurs in the data, only unquoted empty fields become null.
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        folder,
        nullValue=uuid4().hex,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return raw_df.select(
        [column(field.name).cast(field.dataType) for field in as_struct(schema)]
    )
