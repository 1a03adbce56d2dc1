"""Queries that import and analyze the report files and logs written on workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import logs
from tableferry.operators.report_files import audit_file_pairs
from tableferry.plans.imports import import_logs, import_reports
from tableferry.queries.rehearsal import Sandbox, read

_JSON_FILES = """(
    SELECT *, [CASE WHEN json_type(doc, path) IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> path AS BIGINT) END
               FOR path IN ['$.counts.source_count', '$.counts.target_count', '$.counts.diff']] AS counts
    FROM (SELECT worker_id, file_name, file_name[19:-6] AS stem, try_cast(body AS JSON) AS doc FROM report_files
          WHERE starts_with(file_name, 'validation_report_') AND ends_with(file_name, '.json'))
)"""


def report_files_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the valid JSON reports into a typed history table, and read that table back."""
    sandbox = Sandbox(spark)
    history = sandbox.table("imported_reports")
    import_reports(
        read(spark, data_dir, "report_files"),
        history,
        sandbox.table("unreadable_reports"),
    )
    return history.read(spark)


IMPORTED_REPORTS_SQL = f"""
WITH readable AS (
    SELECT *, try_cast(doc -> 'nulls' AS MAP(TEXT, BIGINT)) AS found,
           try_cast(doc -> 'schema_match' AS MAP(TEXT, BOOLEAN)) AS matches
    FROM {_JSON_FILES}
    WHERE json_type(doc, ['$.run_id', '$.nulls', '$.schema_match']) = ['VARCHAR', 'OBJECT', 'OBJECT']
      AND list_count(counts) = 3 AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$.nulls.*'))
      AND list_has_all(['BOOLEAN'], json_type(doc, '$.schema_match.*')))
SELECT worker_id, file_name, doc ->> 'run_id' AS run_id, column_name, found[column_name] AS null_count,
       matches[column_name] AS type_matches, counts[1] AS source_count, counts[2] AS target_count, counts[3] AS diff
FROM (SELECT *, unnest(map_keys(found)) AS column_name FROM readable)
"""


def report_pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's JSON report and counts CSV both exist, are well-formed and are consistent."""
    return audit_file_pairs(read(spark, data_dir, "report_files"))


FILE_PAIR_AUDIT_SQL = rf"""
WITH csv_files AS (
    SELECT worker_id, stem, [try_cast(split_part(line, ',', 2) AS BIGINT) FOR line IN lines[2:]] AS counts,
           [regexp_replace(line, ',[+-]?[0-9]+$', ',') FOR line IN lines]
               = ['metric,value', 'source_count,', 'target_count,', 'diff,'] AND list_count(counts) = 3 AS whole
    FROM (SELECT worker_id, file_name[19:-5] AS stem,
                 [line FOR line IN regexp_split_to_array(body, '\r?\n') IF line <> ''] AS lines
          FROM report_files WHERE starts_with(file_name, 'validation_counts_') AND ends_with(file_name, '.csv')))
SELECT worker_id, stem,
       CASE WHEN j.stem IS NULL THEN 'json_missing' WHEN c.stem IS NULL THEN 'csv_missing'
            WHEN list_count(j.counts) < 3 THEN 'json_broken' WHEN NOT whole THEN 'csv_broken'
            WHEN j.counts <> c.counts THEN 'disagree'
            WHEN j.counts[3] <> j.counts[1]::HUGEINT - j.counts[2] THEN 'wrong_diff' ELSE 'ok' END AS verdict
FROM {_JSON_FILES} j FULL JOIN csv_files c USING (worker_id, stem)
"""

LOG_LINES = r"""(
    SELECT *, max(if(logged_at IS NULL, NULL, line_no)) OVER (PARTITION BY worker_id ORDER BY line_no) AS entry_line
    FROM (SELECT *, try_strptime(clock, '%Y-%m-%d %H:%M:%S,%g')::TIMESTAMP AS logged_at FROM (
          SELECT *, unnest(regexp_extract(
              line_text, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) \| (.*?) \| (.*?) \| (.*)$',
              ['clock', 'level', 'logger', 'message']))
          FROM (SELECT DISTINCT * FROM app_log_lines)))
)"""

LOG_ENTRIES = f"""(
    SELECT worker_id, line_no, logged_at, level, logger, message FROM {LOG_LINES} WHERE line_no = entry_line
)"""


def log_entries_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the raw logs as a table of entries with their tracebacks, and read that table back."""
    sandbox = Sandbox(spark)
    entries = sandbox.table("log_entries")
    import_logs(
        read(spark, data_dir, "app_log_lines"), entries, sandbox.table("stray_lines")
    )
    return entries.read(spark)


ENTRIES_WITH_DETAIL_SQL = f"""
SELECT * FROM {LOG_ENTRIES} LEFT JOIN (
    SELECT worker_id, entry_line AS line_no, string_agg(line_text, chr(10) ORDER BY l.line_no) AS detail
    FROM {LOG_LINES} l WHERE logged_at IS NULL GROUP BY worker_id, entry_line) USING (worker_id, line_no)
"""


def log_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every logged run, including failed and killed runs that never saved a report."""
    return logs.summarize_run_outcomes(read(spark, data_dir, "app_log_lines"))


RUN_OUTCOMES_SQL = f"""
SELECT worker_id, start_line, first(logged_at ORDER BY line_no) AS started_at,
       first(message ORDER BY line_no)[17:] AS source_table, last(logged_at ORDER BY line_no) AS ended_at,
       CASE WHEN bool_or(level = 'ERROR') THEN 'failed' WHEN bool_or(message = 'Run finished') THEN 'finished'
            ELSE 'unfinished' END AS outcome,
       (last(message ORDER BY line_no)
           FILTER (regexp_full_match(message, 'Rows written: [0-9]{{1,18}}')))[15:]::BIGINT AS rows_written
FROM (SELECT *, max(if(message ^@ 'Reading source: ', line_no, NULL))
                    OVER (PARTITION BY worker_id ORDER BY line_no) AS start_line FROM {LOG_ENTRIES})
WHERE start_line IS NOT NULL GROUP BY worker_id, start_line
"""


def log_retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consecutive unsuccessful attempts per worker and table, with the recovery time if a retry succeeded."""
    return logs.find_retry_chains(read(spark, data_dir, "app_log_lines"))


RETRY_CHAINS_SQL = f"""
SELECT worker_id, source_table, min(start_line) AS first_line, count(*) FILTER (outcome <> 'finished') AS bad_attempts,
       first(r.started_at ORDER BY start_line) AS started_at,
       max(ended_at) FILTER (outcome = 'finished') AS recovered_at
FROM (SELECT *, count(*) FILTER (outcome = 'finished')
                    OVER (PARTITION BY worker_id, source_table ORDER BY start_line DESC) AS successes_left
      FROM ({RUN_OUTCOMES_SQL})) r
GROUP BY worker_id, source_table, successes_left HAVING bad_attempts > 0
"""


def log_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics for each migration stage."""
    return logs.compute_stage_durations(read(spark, data_dir, "app_log_lines"))


STAGE_DURATIONS_SQL = f"""
WITH steps AS (
    SELECT split_part(message, ':', 1) AS stage, lead(split_part(message, ':', 1)) OVER log AS next_stage,
           epoch_ms(lead(logged_at) OVER log) - epoch_ms(logged_at) AS ms
    FROM {LOG_ENTRIES} WHERE level = 'INFO' WINDOW log AS (PARTITION BY worker_id ORDER BY line_no))
SELECT stage, count(*) AS timed, sum(ms)::BIGINT AS total_ms, max(ms) AS max_ms,
       list_sort(list(ms))[(count(*) + 1) // 2] AS median_ms, list_sort(list(ms))[(95 * count(*) + 99) // 100] AS p95_ms
FROM steps WHERE next_stage <> 'Reading source' AND ms >= 0 GROUP BY stage
"""


def log_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run failures by error class and stage."""
    return logs.summarize_errors(read(spark, data_dir, "app_log_lines"))


ERROR_CLASSES = f"""(
    SELECT worker_id, entry_line AS line_no, arg_max(split_part(line_text, ':', 1), l.line_no) AS error_class
    FROM {LOG_LINES} l WHERE regexp_matches(line_text, '^[A-Za-z]+Error:') GROUP BY worker_id, entry_line
)"""

ERROR_SUMMARY_SQL = f"""
SELECT coalesce(e.stage, 'unknown') AS stage, coalesce(c.error_class, 'unknown') AS error_class, count(*) AS errors,
       count(DISTINCT worker_id) AS workers, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM (SELECT *, last_value(if(level = 'INFO', split_part(message, ':', 1), NULL) IGNORE NULLS)
                    OVER (PARTITION BY worker_id ORDER BY line_no) AS stage FROM {LOG_ENTRIES}) e
LEFT JOIN {ERROR_CLASSES} c USING (worker_id, line_no)
WHERE level = 'ERROR' GROUP BY ALL
"""
