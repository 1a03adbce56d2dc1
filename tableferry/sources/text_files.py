"""Parallel text file reader with line numbers and per-file CSV headers.

Large files are read in splits by multiple tasks. Each task numbers its own lines, and a small lookup table
with one row per split supplies the offsets, so no file has to pass through a single task. The first scan
collects the headers and offsets, so the second can parse the records and materialize them only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tableferry.functions.csv_fields import header_indexes, split_fields, unquote
from tableferry.operators.skew import lookup_join, lookup_join_with_size, measured
from tableferry.scratch import materialize
from tableferry.session import cores, session_settings, session_defaults

FileIdExtractor = Callable[[Column], Column]

FILE_OPEN_COST_BYTES = 16 * 2**10
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_SPLIT_KEY = ["path", "split_start"]
_SIZE_COLUMNS = ["file_bytes", "line_bytes"]
_OFFSET_COLUMNS = ["first_position", "lines", "line_shift", "filled_before"]
_SPLIT_CONFIG_KEYS = [
    f"spark.sql.files.{name}"
    for name in ("maxPartitionBytes", "openCostInBytes", "minPartitionNum")
]
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def by_path(path: Column) -> Column:
    """Use the path as the file ID, so files are treated separately and ordered by path."""
    return path


def make_numeric_file_id(pattern: str) -> FileIdExtractor:
    """Build an extractor that identifies and orders files by the number in their path (regex group 1)."""
    return lambda path: F.regexp_extract(path, pattern, 1).cast("bigint")


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to list files with one task per core and balance read tasks by total file size.

    With the default open cost, every small file counts as 4 MB, so the largest ones all end up in one task.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores(spark),
        "spark.sql.files.openCostInBytes": FILE_OPEN_COST_BYTES,
    }
    return session_defaults(spark, settings)


def read_raw_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Recursively read LF- or CRLF-terminated lines from ``folder``, along with their file split metadata."""
    text = F.col("value")
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_size").alias("file_bytes"),
        (F.octet_length(text) + 1).alias("line_bytes"),
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line_text"),
    )


class TextFiles:
    """A set of text files, backed by the output of :func:`read_raw_lines`.

    ``file_id`` derives a file's ID from its path. Files with the same ID are chunks of one logical
    file and are concatenated in the numeric order of their names. A byte order mark (BOM) is
    kept in the CSV header unless ``strip_bom`` is set or the file is compressed.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        file_id: FileIdExtractor = by_path,
        strip_bom: bool = False,
    ):
        position = F.monotonically_increasing_id()
        is_non_empty = F.col("line_text") != ""
        self._scanned = raw_df.withColumns(
            {"position": position, "is_filled": is_non_empty}
        )
        self._file_id = file_id
        self._strip_bom = strip_bom

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        file_id: FileIdExtractor = by_path,
        strip_bom: bool = False,
    ) -> TextFiles:
        """Recursively read all files in ``folder``."""
        with tune_for_small_files(spark):
            return cls(read_raw_lines(spark.read, folder), file_id, strip_bom)

    def file_ids(self) -> DataFrame:
        """Return the distinct ``file_id`` values, including those of header-only files."""
        return (
            self._headers[0]
            .select(self._file_id(F.col("path")).alias("file_id"))
            .distinct()
        )

    def lines(self) -> DataFrame:
        """Materialize all lines and return their ``file_id``, 1-based ``line_no`` and ``line_text``."""
        return self._stored_and_numbered(self._scanned.drop(*_SIZE_COLUMNS)).select(
            "file_id", "line_no", "line_text"
        )

    def csv_records(
        self,
        names: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Parse and materialize one record per non-empty line after each file's header (its first non-empty line).

        ``fields`` holds the string value for each of ``names``. A value is null if the header lacks the name,
        the line has too few fields, or either has invalid quoting. ``malformed`` flags invalid quoting in the line.
        ``transform`` runs before materialization and may modify those two columns and ``line_text``, or add columns.
        ``record_no`` is the 1-based record number within a file. It requires a shuffle, but only if it is used.
        """
        headers_df, headers_size = self._headers
        lookup_df = headers_df.filter(F.col("split_start") == 0).select(
            "path",
            header_indexes(F.col("header.line_text"), names).alias("indexes"),
            F.col("header.position").alias("header_position"),
            F.col("header.is_filled").cast("int").alias("header_filled"),
        )
        lines_df = lookup_join_with_size(
            self._scanned.drop(*_SIZE_COLUMNS),
            lookup_df,
            headers_size,
            ["path"],
            "inner",
        )
        fields = [
            unquote(F.get("cells", F.col("indexes")[i])).alias(name)
            for i, name in enumerate(names)
        ]
        tokenized_df = lines_df.withColumn("cells", split_fields(F.col("line_text")))
        records_df = tokenized_df.withColumns(
            {"malformed": F.isnull("cells"), "fields": F.struct(*fields)}
        )
        records_df = (transform(records_df) if transform else records_df).drop(
            "cells", "indexes"
        )

        record_columns = [
            name
            for name in records_df.columns
            if name == "line_text" or name not in lines_df.columns
        ]
        is_record = F.col("is_filled") & (F.col("position") != F.col("header_position"))
        # Null out headers and empty lines; otherwise a scan for invalid records would read every page containing one.
        records_df = records_df.withColumns(
            {name: F.when(is_record, F.col(name)) for name in record_columns}
        )
        numbered_df = self._stored_and_numbered(records_df, headers_df).filter(
            "is_filled"
        )
        split_row_no = F.row_number().over(
            Window.partitionBy(*_SPLIT_KEY).orderBy("position")
        )
        numbered_df = numbered_df.withColumn(
            "record_no", F.col("filled_before") + split_row_no - F.col("header_filled")
        )
        return numbered_df.filter(is_record).select(
            "file_id", "line_no", "record_no", *record_columns
        )

    @cached_property
    def _headers(self) -> tuple[DataFrame, int]:
        """A materialized table of each split's offsets and its logical file's ``header``, plus that table's size.

        Spark's reader strips the BOM, so it is detected from the file size exceeding the total line size
        by three bytes, or by two if the last line has no trailing newline.
        """
        first_line = F.min(
            F.when(F.col("is_filled"), F.struct("position", "line_text"))
        ).alias("first")
        # File size is constant per split. Using collect_set lets Spark hash aggregate instead of sorting all lines.
        sizes = F.sum("line_bytes").alias("bytes"), F.collect_set("file_bytes")[
            0
        ].alias("file_bytes")
        splits = self._splits(self._scanned, first_line, *sizes)
        extra_bytes = F.col("file_bytes") - F.sum("bytes").over(
            Window.partitionBy("file_id", "path")
        )
        is_first_split = F.col("split_start") == 0
        keep_bom = (
            is_first_split
            & extra_bytes.isin(2, 3)
            & ~F.col("path").rlike(_COMPRESSED_FILE_PATTERN)
            & F.lit(not self._strip_bom)
        )

        def build_header(position_column: str, text: Column, prefix: str) -> Column:
            return F.struct(
                (F.col(position_column) + F.col("line_shift")).alias("line_no"),
                F.col(position_column).alias("position"),
                F.concat(F.lit(prefix), text).alias("line_text"),
                (text != "").alias("is_filled"),
            )

        first_text = F.col("first.line_text")
        bom_line_text = F.when(
            F.col("first.position") == F.col("first_position"), first_text
        ).otherwise("")
        bom_header = build_header("first_position", bom_line_text, BYTE_ORDER_MARK)
        plain_header = build_header("first.position", first_text, "")
        candidates_df = splits.withColumn(
            "header",
            F.when(keep_bom, bom_header).when(F.isnotnull("first"), plain_header),
        )
        headers_df = candidates_df.withColumn(
            "header", F.min("header").over(Window.partitionBy("file_id"))
        )
        with session_settings(splits.sparkSession, self._splitting):
            return measured(headers_df.select(*_SPLIT_KEY, *_OFFSET_COLUMNS, "header"))

    @cached_property
    def _splitting(self) -> dict[str, str]:
        """Spark settings that keep splits and positions stable across scans, even if the executor count changes."""
        spark = self._scanned.sparkSession
        parallelism = spark.conf.get(
            "spark.sql.leafNodeDefaultParallelism", None
        ) or cores(spark)
        with tune_for_small_files(spark), session_defaults(
            spark, {"spark.sql.files.minPartitionNum": parallelism}
        ):
            return {name: spark.conf.get(name) for name in _SPLIT_CONFIG_KEYS}

    def _stored_and_numbered(
        self, lines_df: DataFrame, splits: DataFrame | None = None
    ) -> DataFrame:
        """Materialize the lines and add line numbers, reusing the counts in ``splits`` if provided."""
        with session_settings(lines_df.sparkSession, self._splitting):
            materialized_df = materialize(lines_df)
        splits = self._splits(materialized_df) if splits is None else splits
        offsets_df = splits.select(
            *_SPLIT_KEY, *_OFFSET_COLUMNS, self._file_id(F.col("path")).alias("file_id")
        )
        is_in_range = (F.col("position") - F.col("first_position")).between(
            0, F.col("lines") - 1
        )
        file_changed_error = F.raise_error(
            F.concat("path", F.lit(" changed while it was read"))
        )
        line_no = F.when(
            is_in_range, F.col("position") + F.col("line_shift")
        ).otherwise(file_changed_error)
        return lookup_join(materialized_df, offsets_df, _SPLIT_KEY, "left").withColumn(
            "line_no", line_no
        )

    def _splits(self, lines_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Compute each split's file ID, line offsets from the preceding splits, and any extra ``aggregates``."""
        counts = F.count("*").alias("lines"), F.count_if("is_filled").alias("filled")
        splits = lines_df.groupBy(*_SPLIT_KEY).agg(
            *counts, F.min("position").alias("first_position"), *aggregates
        )
        cumulative_window = Window.partitionBy("file_id").orderBy(
            F.length("path"), *_SPLIT_KEY
        )
        return splits.withColumn("file_id", self._file_id(F.col("path"))).withColumns(
            {
                "line_shift": F.sum("lines").over(cumulative_window)
                - F.col("lines")
                - F.col("first_position")
                + 1,
                "filled_before": F.sum("filled").over(cumulative_window)
                - F.col("filled"),
            }
        )


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read small files, including empty ones, as rows of ``path``, ``file_name`` and ``body``."""
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return files_df.select(
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").cast("string").alias("body"),
    )
