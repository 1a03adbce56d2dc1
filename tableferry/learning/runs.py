"""Predict run duration, row count mismatches and table growth from the run history.

The duration and mismatch models train on runs that started before a cutoff and score the later ones,
so the output can be used to evaluate accuracy without label leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tableferry.functions.columns import columns
from tableferry.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
    timestamp_ntz_literal,
)
from tableferry.operators.kpis import (
    filter_migration_runs,
    counts_differ,
    deduplicate_runs,
)
from tableferry.plans.migration import DEFAULT_NUM_PARTITIONS
from tableferry.scratch import materialize_with_metric
from tableferry.sources.table import BATCH_SIZE

# A small ridge penalty keeps the fit well defined when a feature is constant or the history is short.
RIDGE_REG_PARAM = 0.001
_RUN_FEATURES = ("source_count", "num_partitions", "batch_size")
_LOG_RUN_FEATURES = ("log_size", "log_partitions", "log_batch_size")


def predict_durations(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``actual_seconds`` and ``predicted_seconds`` for runs starting at or after ``cutoff``.

    Fixed overhead dominates small runs, while row count dominates large ones. Log duration is therefore
    fitted as a linear spline in log size with knots at powers of ten, separately for dry and real runs.
    Interaction terms let the effect of other settings grow with size. Predictions are null if there
    are no training runs.
    """
    seconds = micros_between(F.col("run_ts"), F.col("saved_at")) / MICROS_PER_SECOND
    num_columns = F.size("column_checks").alias("width")
    runs = deduplicate_runs(
        history.filter(seconds > 0),
        *_RUN_FEATURES,
        "dry_run",
        num_columns,
        seconds.alias("actual_seconds"),
    )
    hinge_terms = {
        f"bend_{power}": F.greatest(F.col("log_size") - log(10**power), F.lit(0.0))
        for power in range(3, 8)
    }
    features_df = _with_log_features(runs).withColumns(
        {**hinge_terms, "log_width": F.log1p("width")}
    )
    train_df, test_df, label_range = _train_test_split(
        features_df.withColumn("label", F.log("actual_seconds")), cutoff
    )
    if label_range.low == label_range.high:
        return test_df.select(
            "report_id",
            "actual_seconds",
            F.exp(F.lit(label_range.low)).alias("predicted_seconds"),
        )

    log_size, *settings = columns([*_LOG_RUN_FEATURES, "log_width"])
    setting_terms = [
        setting * factor
        for setting in settings
        for factor in (1, *columns(hinge_terms)[:3])
    ]
    is_dry_run = F.col("dry_run").cast("double")
    features = [
        indicator * term
        for indicator in (1 - is_dry_run, is_dry_run)
        for term in (1, log_size, *columns(hinge_terms), *setting_terms)
    ]
    log_prediction = _fit_linear_model(
        LinearRegression(solver="normal", regParam=RIDGE_REG_PARAM), train_df, features
    )
    # Clamp extrapolations to within a factor of e^2 of the observed range, so they never reach zero or infinity.
    clamped = F.least(
        F.greatest(log_prediction, F.lit(label_range.low - 2)),
        F.lit(label_range.high + 2),
    )
    return test_df.select(
        "report_id", "actual_seconds", F.exp(clamped).alias("predicted_seconds")
    )


def predict_mismatches(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict row count mismatches for real runs starting at or after ``cutoff``.

    Returns the actual ``mismatched`` flag and the ``risk`` from a logistic regression on size, settings
    and hour of day. The risk is null unless the training runs include both classes.
    """
    runs = _with_log_features(
        deduplicate_runs(
            filter_migration_runs(history),
            *_RUN_FEATURES,
            counts_differ().alias("mismatched"),
        )
    )
    train_df, test_df, label_range = _train_test_split(
        runs.withColumn("label", F.col("mismatched").cast("double")), cutoff
    )
    if label_range.low == label_range.high:
        return test_df.select(
            "report_id", "mismatched", F.lit(None).cast("double").alias("risk")
        )

    features = [
        *columns(_LOG_RUN_FEATURES),
        *[(F.hour("run_ts") == hour).cast("double") for hour in range(24)],
    ]
    log_odds = _fit_linear_model(
        LogisticRegression(regParam=RIDGE_REG_PARAM, tol=1e-4), train_df, features
    )
    return test_df.select(
        "report_id", "mismatched", (1 / (1 + F.exp(-log_odds))).alias("risk")
    )


def forecast_growth(history: DataFrame, days_ahead: float = 30) -> DataFrame:
    """Estimate each table's ``rows_per_day`` and its ``forecast_rows`` at ``days_ahead`` days after its last run.

    Tables with fewer than three distinct run timestamps are omitted. The least-squares fit uses
    partial aggregation, so a table's runs are never collected in a single task.
    """
    observations = deduplicate_runs(history, "source_count").select(
        "table_id",
        "source_count",
        micros_between(
            timestamp_ntz_literal(datetime(2000, 1, 1)), F.col("run_ts")
        ).alias("at"),
    )
    regression_stats = observations.groupBy("table_id").agg(
        F.count("*").alias("runs"),
        F.count_distinct("at").alias("moments"),
        F.regr_slope("source_count", "at").alias("slope"),
        F.avg("source_count").alias("mean_rows"),
        (F.max("at") - F.avg(F.col("at").cast("decimal(19,0)")))
        .cast("double")
        .alias("mean_to_last"),
        (F.min("source_count") == F.max("source_count")).alias("constant"),
    )
    slope = F.when(F.col("constant"), 0.0).otherwise(F.col("slope"))
    forecast = F.col("mean_rows") + slope * (
        F.col("mean_to_last") + days_ahead * MICROS_PER_DAY
    )
    return regression_stats.filter(F.col("moments") >= 3).select(
        "table_id",
        "runs",
        (slope * MICROS_PER_DAY).alias("rows_per_day"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_rows"),
    )


def _train_test_split(
    runs: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame, Row]:
    """Split at ``cutoff`` and return the training runs, test runs and training label range (``low``, ``high``)."""
    is_train = F.col("run_ts") < timestamp_ntz_literal(cutoff)
    train_label = F.when(is_train, F.col("label"))
    materialized_df, label_range = materialize_with_metric(
        runs,
        F.struct(F.min(train_label).alias("low"), F.max(train_label).alias("high")),
    )
    return (
        materialized_df.filter(is_train),
        materialized_df.filter(~is_train),
        label_range,
    )


def _with_log_features(runs: DataFrame) -> DataFrame:
    """Add log-transformed run size and settings, using the defaults for null settings."""
    values = [
        F.col("source_count"),
        F.nvl("num_partitions", F.lit(DEFAULT_NUM_PARTITIONS)),
        F.nvl("batch_size", F.lit(BATCH_SIZE)),
    ]
    return runs.withColumns(
        {
            name: F.log(F.greatest(value, F.lit(1)))
            for name, value in zip(_LOG_RUN_FEATURES, values)
        }
    )


def _fit_linear_model(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[Column],
) -> Column:
    """Train a linear model and return its linear predictor as a column expression, so scoring needs no UDF."""
    model = estimator.fit(
        train_df.select("label", array_to_vector(F.array(*features)).alias("features"))
    )
    weights = model.coefficients.toArray().tolist()
    return sum(
        (weight * feature for weight, feature in zip(weights, features)),
        F.lit(model.intercept),
    )
