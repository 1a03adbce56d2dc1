"""Parsing and analysis of raw worker logs with the columns ``worker_id``, ``line_no`` and ``line_text``.

An entry starts with a line ``yyyy-MM-dd HH:mm:ss,SSS | LEVEL | logger | message`` with a valid timestamp.
Any other line continues the previous entry. Clocks can be set back, so lines are always ordered by
``line_no``, and duplicate lines count once. Each analysis projects only the fields it needs before the
first shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.casts import ISO_DATE
from tableferry.functions.columns import first_matching_name
from tableferry.functions.times import micros_between
from tableferry.operators.ordered import OrderedGroups, last_non_null, previous_value
from tableferry.operators.quantiles import compute_exact_quantiles
from tableferry.run_log import FINISHED, READING, ROWS_WRITTEN, SEPARATOR
from tableferry.scratch import materialize

LINE_KEY = ("worker_id", "line_no")
UNKNOWN = "unknown"

_TIMESTAMP_WIDTH = len("yyyy-MM-dd HH:mm:ss,SSS")
_SEPARATOR_PATTERN = re.escape(SEPARATOR)
_ENTRY_START_PATTERN = rf"(?s)\A{ISO_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}},[0-9]{{3}}{_SEPARATOR_PATTERN}(?>.*?{_SEPARATOR_PATTERN}){{2}}"
_ROWS_WRITTEN_PATTERN = rf"\A{ROWS_WRITTEN}: [0-9]{{1,18}}\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``logged_at``, ``level``, ``logger`` and ``message``, which are null for continuation lines."""
    fields = {
        name: F.when(F.col("_is_entry"), value)
        for name, value in _parse_entry_fields().items()
    }
    return (
        lines.withColumn("_is_entry", _is_entry_start())
        .withColumns(fields)
        .drop("_is_entry")
    )


def parse_log_entries(lines: DataFrame) -> DataFrame:
    """Parse the lines that start an entry, without deduplicating them. Also supports streaming input."""
    return lines.filter(_is_entry_start()).select(
        *LINE_KEY, *[value.alias(name) for name, value in _parse_entry_fields().items()]
    )


def assign_entry_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and add ``entry_line``, where each line's entry starts (null before a worker's first entry)."""
    entry_line = F.col("entry_line")
    marked_df = lines.select(
        *LINE_KEY,
        "line_text",
        F.when(_is_entry_start(), F.col("line_no")).alias("entry_line"),
    )
    filled_df = _group_by_worker(lines).look_back(
        marked_df.distinct(), earlier=last_non_null(entry_line)
    )
    return filled_df.withColumn("entry_line", F.coalesce(entry_line, "earlier")).drop(
        "earlier"
    )


def assemble_entries(assigned_lines: DataFrame) -> DataFrame:
    """Parse the entries in the output of :func:`assign_entry_lines`, with their continuation lines as ``detail``."""
    sorted_texts = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    details = (
        assigned_lines.filter(F.col("line_no") != F.col("entry_line"))
        .groupBy("worker_id", "entry_line")
        .agg(F.array_join(sorted_texts, "\n").alias("detail"))
        .withColumnRenamed("entry_line", "line_no")
    )
    return parse_log_entries(assigned_lines).join(details, list(LINE_KEY), "left")


def summarize_run_outcomes(lines: DataFrame) -> DataFrame:
    """One row per run, which lasts from a ``Reading source`` entry to just before the worker's next.

    Its ``outcome`` is ``failed`` if it logged an error, else ``finished`` or ``unfinished``.
    """
    message = F.col("message")
    start_prefix = f"{READING}: "
    events = parse_log_entries(lines).select(
        *LINE_KEY,
        "logged_at",
        F.when(
            message.startswith(start_prefix),
            F.substr(message, F.lit(len(start_prefix) + 1)),
        ).alias("source_table"),
        (F.col("level") == "ERROR").alias("failed"),
        (message == FINISHED).alias("finished"),
        F.when(
            message.rlike(_ROWS_WRITTEN_PATTERN),
            F.substring_index(message, " ", -1).cast("bigint"),
        ).alias("written"),
    )
    start_line = F.when(F.col("source_table").isNotNull(), F.col("line_no"))
    outcome_conditions = {
        "failed": F.bool_or("failed"),
        "finished": F.bool_or("finished"),
        "unfinished": F.lit(True),
    }
    return (
        _group_by_worker(lines)
        .look_back(events.distinct(), earlier_start=last_non_null(start_line))
        .withColumn("start_line", F.coalesce(start_line, "earlier_start"))
        .filter(F.col("start_line").isNotNull())
        .groupBy("worker_id", "start_line")
        .agg(
            F.min_by("logged_at", "line_no").alias("started_at"),
            F.max("source_table").alias("source_table"),
            F.max_by("logged_at", "line_no").alias("ended_at"),
            first_matching_name(outcome_conditions).alias("outcome"),
            F.max_by(
                "written", F.when(F.col("written").isNotNull(), F.col("line_no"))
            ).alias("rows_written"),
        )
    )


def find_retry_chains(lines: DataFrame) -> DataFrame:
    """Find each sequence of unsuccessful runs per worker and table, up to the next successful run.

    ``bad_attempts`` counts the failed and unfinished runs. ``recovered_at`` is the end time of the
    successful run, or null if there has not been one yet.
    """
    runs = materialize(summarize_run_outcomes(lines).drop("rows_written"))
    chain_keys = ["worker_id", "source_table"]
    is_finished = F.col("outcome") == "finished"
    next_success = last_non_null(
        F.when(is_finished, F.struct("start_line", "ended_at"))
    )
    return (
        OrderedGroups(runs, chain_keys, ["start_line"])
        .look_ahead(runs, success=next_success)
        .filter(~is_finished)
        .groupBy(*chain_keys, "success")
        .agg(
            F.min("start_line").alias("first_line"),
            F.count("*").alias("bad_attempts"),
            F.min_by("started_at", "start_line").alias("started_at"),
        )
        .withColumn("recovered_at", F.col("success.ended_at"))
        .drop("success")
    )


def compute_stage_durations(lines: DataFrame) -> DataFrame:
    """Summarize, per ``stage``, the milliseconds from each INFO entry to the next INFO entry of the same run.

    Idle time between runs and negative durations caused by a clock being set back are excluded.
    """
    steps = (
        parse_log_entries(lines)
        .filter(F.col("level") == "INFO")
        .select(*LINE_KEY, "logged_at", _extract_stage().alias("stage"))
    )
    lagged_df = _group_by_worker(lines).look_back(
        steps.distinct(), before=previous_value(F.struct("stage", "logged_at"))
    )
    millis = F.call_function(
        "div",
        micros_between(F.col("before.logged_at"), F.col("logged_at")),
        F.lit(1000),
    )
    durations = lagged_df.filter((F.col("stage") != READING) & (millis >= 0)).select(
        "before.stage", millis.alias("millis")
    )
    percentiles = {"max_ms": 100, "median_ms": 50, "p95_ms": 95}
    stats_df = compute_exact_quantiles(
        durations, ["stage"], "millis", percentiles, {"total_ms": F.col("millis")}
    )
    return stats_df.withColumnRenamed("value_count", "timed")


def summarize_errors(lines: DataFrame) -> DataFrame:
    """Aggregate ERROR entries by the ``stage`` they occurred in and the last ``error_class`` in their traceback."""
    is_entry = F.col("level").isNotNull()
    is_error = F.col("level") == "ERROR"
    parsed_df = parse_lines(lines).select(
        *LINE_KEY,
        "level",
        F.when(is_error, F.col("logged_at")).alias("failed_at"),
        F.when(F.col("level") == "INFO", _extract_stage()).alias("entered"),
        F.regexp_substr("line_text", F.lit(r"\A[A-Za-z]+Error(?=:)")).alias(
            "named_class"
        ),
    )
    error_line = F.when(is_error, F.col("line_no")).alias("error_line")
    filled_df = _group_by_worker(lines).look_back(
        parsed_df.filter(is_entry | F.col("named_class").isNotNull()).distinct(),
        stage=last_non_null(F.col("entered")),
        entry=last_non_null(F.when(is_entry, F.struct(error_line))),
    )
    errors = (
        filled_df.withColumn(
            "error_line",
            F.when(is_entry, error_line).otherwise(F.col("entry.error_line")),
        )
        .filter(F.col("error_line").isNotNull())
        .groupBy("worker_id", "error_line", "stage")
        .agg(
            F.max("failed_at").alias("failed_at"),
            F.max_by("named_class", "line_no").alias("error_class"),
        )
    )
    return (
        errors.fillna(UNKNOWN, ["stage", "error_class"])
        .groupBy("stage", "error_class")
        .agg(
            F.count("*").alias("errors"),
            F.count_distinct("worker_id").alias("workers"),
            F.min("failed_at").alias("first_at"),
            F.max("failed_at").alias("last_at"),
        )
    )


def _is_entry_start() -> Column:
    return (
        F.col("line_text").rlike(_ENTRY_START_PATTERN) & _parse_timestamp().isNotNull()
    )


def _parse_timestamp() -> Column:
    return F.replace(
        F.substring("line_text", 1, _TIMESTAMP_WIDTH), F.lit(","), F.lit(".")
    ).try_cast("timestamp_ntz")


def _parse_entry_fields() -> dict[str, Column]:
    def extract_field(position: int) -> Column:
        return F.split_part("line_text", F.lit(SEPARATOR), F.lit(position))

    level, logger = extract_field(2), extract_field(3)
    message_start = (
        F.length(level) + F.length(logger) + (_TIMESTAMP_WIDTH + 3 * len(SEPARATOR) + 1)
    )
    return {
        "logged_at": _parse_timestamp(),
        "level": level,
        "logger": logger,
        "message": F.substr("line_text", message_start),
    }


def _extract_stage() -> Column:
    return F.substring_index("message", ":", 1)


def _group_by_worker(lines: DataFrame) -> OrderedGroups:
    return OrderedGroups(lines, ["worker_id"], ["line_no"])
