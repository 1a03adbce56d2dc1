"""Parse and cross-check saved report files, given as ``worker_id``, ``file_name`` and ``body`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import first_matching_name, widen_to_decimal
from tableferry.functions.strict_json import (
    OBJECT,
    TEXT,
    json_boolean,
    json_integer,
    extract_json_fields,
    json_object_to_map,
)

FILE_KEY = ("worker_id", "file_name")

# The counts in both file formats, in order, and each format's file name prefix and suffix.
COUNT_NAMES = ("source_count", "target_count", "diff")
JSON_NAME_AFFIXES = ("validation_report_", ".json")
CSV_NAME_AFFIXES = ("validation_counts_", ".csv")

_REPORT_FIELD_TYPES = {
    "run_id": TEXT,
    "nulls": OBJECT,
    "schema_match": OBJECT,
    "counts": OBJECT,
}

_NEWLINE_PATTERN = r"(?:\r?\n)"
_COUNTS_LINE_PATTERNS = [
    "metric,value",
    *[f"{name},([+-]?[0-9]+)" for name in COUNT_NAMES],
]
_COUNTS_FILE_PATTERN = (
    rf"\A{_NEWLINE_PATTERN}*+"
    + f"{_NEWLINE_PATTERN}++".join(_COUNTS_LINE_PATTERNS)
    + rf"{_NEWLINE_PATTERN}*+\z"
)


def parse_reports(report_files: DataFrame) -> DataFrame:
    """Return one row per JSON report file with its typed ``report``, or its raw ``body`` if it is invalid.

    A valid file contains one complete object whose fields all have the expected JSON types.
    """
    fields = _parse_json_fields(report_files, _REPORT_FIELD_TYPES)
    is_valid = (
        F.col("run_id").isNotNull()
        & F.col("counts").isNotNull()
        & F.forall(
            F.map_values("nulls"),
            lambda value: F.is_variant_null(value) | json_integer(value).isNotNull(),
        )
        & F.forall(
            F.map_values("schema_match"), lambda value: json_boolean(value).isNotNull()
        )
    )
    report = F.struct(
        "run_id",
        F.col("nulls").try_cast("map<string, bigint>").alias("nulls"),
        F.col("schema_match").try_cast("map<string, boolean>").alias("schema_match"),
        "counts",
    )
    parsed_reports = fields.select(
        *FILE_KEY, "body", F.when(is_valid, report).alias("report")
    )
    return parsed_reports.withColumn(
        "body", F.when(F.col("report").isNull(), F.col("body"))
    )


def extract_column_results(parsed_reports: DataFrame) -> DataFrame:
    """Explode each valid report from :func:`parse_reports` into one row per column in its ``nulls`` map."""
    column_results = parsed_reports.select(
        *FILE_KEY,
        "report",
        F.explode("report.nulls").alias("column_name", "null_count"),
    )
    return column_results.select(
        *FILE_KEY,
        "report.run_id",
        "column_name",
        "null_count",
        F.try_element_at("report.schema_match", F.col("column_name")).alias(
            "type_matches"
        ),
        "report.counts.*",
    )


def audit_file_pairs(report_files: DataFrame) -> DataFrame:
    """Return a ``verdict`` per worker and file ``stem`` on whether a run's JSON and CSV files exist, parse and match."""
    body = F.col("body")
    csv_counts = _counts_struct_or_null(
        [
            F.regexp_extract(body, _COUNTS_FILE_PATTERN, group).try_cast("bigint")
            for group in (1, 2, 3)
        ]
    )
    json_reports = _parse_json_fields(report_files, {"counts": OBJECT})
    file_pairs = json_reports.select(
        "worker_id", "stem", F.struct("counts").alias("json")
    ).join(
        _filter_by_file_name(report_files, CSV_NAME_AFFIXES).select(
            "worker_id", "stem", F.struct(csv_counts.alias("counts")).alias("csv")
        ),
        ["worker_id", "stem"],
        "full",
    )
    source_count, target_count, diff = (
        widen_to_decimal(f"json.counts.{name}") for name in COUNT_NAMES
    )
    verdict = first_matching_name(
        {
            "json_missing": F.col("json").isNull(),
            "csv_missing": F.col("csv").isNull(),
            "json_broken": F.col("json.counts").isNull(),
            "csv_broken": F.col("csv.counts").isNull(),
            "disagree": F.col("json.counts") != F.col("csv.counts"),
            "wrong_diff": diff != source_count - target_count,
            "ok": F.lit(True),
        }
    )
    return file_pairs.select("worker_id", "stem", verdict.alias("verdict"))


def _parse_json_fields(
    report_files: DataFrame, field_types: dict[str, str]
) -> DataFrame:
    """Parse the JSON files, adding one column per field: a string, a map of variants, or the typed ``counts``."""
    json_reports = _filter_by_file_name(report_files, JSON_NAME_AFFIXES).select(
        "*", F.inline_outer(F.array(extract_json_fields(F.col("body"), field_types)))
    )
    fields = json_reports.withColumns(
        {
            name: json_object_to_map(F.col(name))
            for name in field_types
            if field_types[name] == OBJECT
        }
    )
    return fields.withColumn(
        "counts",
        _counts_struct_or_null(
            [json_integer(F.col("counts")[name]) for name in COUNT_NAMES]
        ),
    )


def _filter_by_file_name(
    report_files: DataFrame, affixes: tuple[str, str]
) -> DataFrame:
    """Filter files by name prefix and suffix, adding the text between them as ``stem``."""
    prefix, suffix = affixes
    file_name = F.col("file_name")
    stem = F.substring(
        file_name, len(prefix) + 1, F.length(file_name) - len(prefix + suffix)
    )
    return report_files.filter(
        file_name.startswith(prefix) & file_name.endswith(suffix)
    ).withColumn("stem", stem)


def _counts_struct_or_null(counts: list[Column]) -> Column:
    """Return the three counts as a struct, or null if any of them is null."""
    all_present = counts[0].isNotNull() & counts[1].isNotNull() & counts[2].isNotNull()
    return F.when(
        all_present,
        F.struct(*[count.alias(name) for count, name in zip(counts, COUNT_NAMES)]),
    )
