"""Forecasting, clustering and anomaly detection on run history, logs and orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.learning import runs
from tableferry.learning.suspects import build_order_features, rank_anomalies
from tableferry.learning.templates import assign_templates
from tableferry.operators.logs import LINE_KEY, parse_log_entries
from tableferry.queries.rehearsal import read, read_orders
from tableferry.queries.shared_sql import ALL_RUNS

# Models are trained on runs before this time and score the remaining runs.
CUTOFF = datetime(2024, 7, 1)


def learn_run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual duration of each recent run, for planning cutover windows."""
    return runs.predict_durations(read(spark, data_dir, "run_history"), CUTOFF)


def learn_count_mismatch_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent real run's risk of a row count mismatch, to select runs for full reconciliation."""
    return runs.predict_mismatches(read(spark, data_dir, "run_history"), CUTOFF)


def learn_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each table's daily growth and its row count 30 days after its last run, for capacity planning."""
    return runs.forecast_growth(read(spark, data_dir, "run_history"))


TABLE_GROWTH_SQL = f"""
SELECT table_id, count(*) AS runs, regr_slope(source_count, day) AS rows_per_day,
       greatest(regr_intercept(source_count, day) + 30 * regr_slope(source_count, day), 0) AS forecast_rows
FROM (SELECT *, (epoch_us(run_ts) - epoch_us(max(run_ts) OVER (PARTITION BY table_id))) / 86400e6 AS day
      FROM {ALL_RUNS})
GROUP BY table_id HAVING count(DISTINCT run_ts) >= 3
"""


def learn_error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each logged error to a cluster of messages that differ only in names and numbers."""
    errors_df = parse_log_entries(read(spark, data_dir, "app_log_lines")).filter(
        F.col("level") == "ERROR"
    )
    return assign_templates(errors_df.select(*LINE_KEY, "message").distinct()).drop(
        "template"
    )


def learn_suspect_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank target rows by anomaly score relative to the source orders."""
    return rank_anomalies(*read_orders(spark, data_dir), build_order_features())
