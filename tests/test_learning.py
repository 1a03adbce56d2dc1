"""Tests that evaluate the models on held-out data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableferry.functions.times import timestamp_ntz_literal
from tableferry.learning import runs
from tableferry.learning.suspects import build_order_features, rank_anomalies
from tableferry.learning.templates import assign_templates
from tableferry.queries import forecasts
from tableferry.queries.rehearsal import read
from tableferry.queries.shared_sql import ALL_RUNS
from tableferry.queries.worker_files import ERROR_CLASSES, LOG_ENTRIES
from tableferry.session import create_small_df
from tests import awkward_tables
from tests.support import assert_matches_sql, to_multiset, run_sql


def test_duration_error_is_at_most_half_of_median_baseline(spark, large_data):
    training_sql = f"SELECT epoch(saved_at - run_ts) FROM {ALL_RUNS} WHERE run_ts < least(saved_at, '{forecasts.CUTOFF}')"
    median = np.median(run_sql(training_sql, large_data)[0])
    scored_pdf = forecasts.learn_run_duration(spark, large_data).toPandas()
    model_error, baseline_error = (
        np.log(prediction / scored_pdf.actual_seconds).abs().mean()
        for prediction in (scored_pdf.predicted_seconds, median)
    )
    assert scored_pdf.report_id.is_unique and model_error <= baseline_error / 2


def test_mismatched_runs_get_higher_risk_scores(spark, large_data):
    scored_pdf = forecasts.learn_count_mismatch_risk(spark, large_data).toPandas()
    num_positive = scored_pdf.mismatched.sum()
    num_negative = (~scored_pdf.mismatched).sum()
    concordant_pairs = (
        scored_pdf.risk.rank()[scored_pdf.mismatched].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert (
        scored_pdf.risk.between(0, 1).all()
        and concordant_pairs / (num_positive * num_negative) >= 0.65
    )


@pytest.mark.parametrize("predict", [runs.predict_durations, runs.predict_mismatches])
def test_holdout_labels_do_not_leak_into_scores(spark, awkward_data, predict):
    history_df = read(spark, awkward_data, "run_history")
    cutoff = awkward_tables.make_timestamp(15)
    is_holdout = (F.col("run_ts") >= timestamp_ntz_literal(cutoff)).cast("int")
    perturbed_outcomes = {
        "saved_at": F.col("saved_at")
        + (F.col("saved_at") - F.col("run_ts")) * is_holdout,
        "target_count": F.col("target_count") + is_holdout,
    }
    original_scores, perturbed_scores = (
        {row[0]: row[-1] for row in predict(df, cutoff).collect()}
        for df in (history_df, history_df.withColumns(perturbed_outcomes))
    )
    assert original_scores and original_scores == pytest.approx(perturbed_scores)
    assert all(0 <= score < np.inf for score in original_scores.values())


@pytest.mark.parametrize("predict", [runs.predict_durations, runs.predict_mismatches])
def test_scores_are_null_without_training_data(spark, awkward_data, predict):
    scored_df = predict(
        read(spark, awkward_data, "run_history"), awkward_tables.make_timestamp(-1)
    )
    assert {row[-1] for row in scored_df.collect()} == {None}


def test_templates_separate_error_classes(spark, large_data):
    errors_pdf = forecasts.learn_error_templates(spark, large_data).toPandas()
    labeled_pdf = errors_pdf.merge(
        run_sql(f"FROM {ERROR_CLASSES}", large_data).to_pandas(),
        on=["worker_id", "line_no"],
    )
    majority_class_counts = (
        labeled_pdf.groupby(["template_id", "error_class"])
        .size()
        .groupby("template_id")
        .max()
    )
    assert majority_class_counts.sum() >= 0.9 * len(labeled_pdf) >= 270
    assert errors_pdf.template_id.nunique() <= 3 * labeled_pdf.error_class.nunique()


def test_every_error_gets_a_template(spark, any_data):
    errors_df = (
        forecasts.learn_error_templates(spark, any_data).dropna().drop("template_id")
    )
    assert_matches_sql(
        errors_df,
        f"SELECT worker_id, line_no, message FROM {LOG_ENTRIES} WHERE level = 'ERROR'",
        any_data,
    )


def test_templates_exclude_identifiers_and_numbers(spark):
    # Synthetic error messages.
    messages = [
        (text,)
        for n in range(9)
        for text in (f"lock on t{n} timed out", f"disk full after {n} rows")
    ]
    templates_df = assign_templates(
        create_small_df(spark, [*messages, ("",)], "message string")
    )
    assert to_multiset(templates_df.select("template")) == to_multiset(
        [("lock on timed out",), ("disk full after rows",)] * 9 + [("",)]
    )


def test_corrupted_orders_rank_as_top_anomalies(spark, medium_data):
    orders_df = read(spark, medium_data, "customer_orders")
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(400))
    # Inject synthetic corruption: each type affects about 1% of the held-out orders.
    corruptions = {
        "amount": -F.col("amount"),
        "status": F.reverse("status"),
        "order_date": F.date_sub("order_date", 900),
    }
    holdout_df = orders_df.where(bucket < 100).dropna()
    corrupted_df = holdout_df.withColumns(
        {
            name: F.when(bucket == i, corrupt_value).otherwise(F.col(name))
            for i, (name, corrupt_value) in enumerate(corruptions.items())
        }
    )
    ranked_df = rank_anomalies(
        orders_df.where(bucket >= 100), corrupted_df, build_order_features()
    )
    ranks = [
        row["rank"] for row in ranked_df.where(bucket < len(corruptions)).collect()
    ]
    assert np.mean(np.array(ranks) <= 0.1 * holdout_df.count()) >= 0.9


def test_every_target_row_is_ranked_once(spark, any_data):
    ranked = forecasts.learn_suspect_orders(spark, any_data).orderBy("rank").collect()
    assert [row["rank"] for row in ranked] == list(range(1, len(ranked) + 1))
    assert all(higher.score >= lower.score for higher, lower in zip(ranked, ranked[1:]))
    assert to_multiset(
        row[:6] for row in ranked for _ in range(row.copies)
    ) == to_multiset(read(spark, any_data, "warehouse_orders"))
