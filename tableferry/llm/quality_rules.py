"""Filter documents by text quality rules and by the failure rate of their host.

A host with two failures in three documents has a higher rate than one with 40% failures in a million, but
on far less evidence. Each rate is therefore shrunk towards a beta prior fitted across all hosts. Only
built-in functions are used, and text is never shuffled unless the host table is too large to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column
from tableferry.llm.documents import (
    WORD_PATTERN,
    PassthroughColumns,
    index_range,
    let,
    null_to_empty,
    split_words,
)
from tableferry.operators.skew import lookup_join
from tableferry.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
SIGNAL_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Bounds on the prior's effective sample size, in documents, regardless of the variance between hosts.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum smoothed failure rate allowed per host."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    # A standalone symbol counts as a word, so even "word | word | word" has under 50 symbols per 100 words.
    max_symbols_per_100_words: int = 10
    max_host_rate: float = 0.5


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Add the :data:`SIGNAL_COLUMNS` for each ``text`` and the following verdict columns:

    - ``base_failed``: too few words, or too many words in repeated windows;
    - ``failed``: ``base_failed``, or too many symbols;
    - ``host_rate`` and ``host_rejected``: see :func:`evaluate_hosts`;
    - ``kept``: the document passed and its host isn't rejected.

    Null or empty text has no words and fails. A document with a null host is evaluated on its text alone and
    has a null rate. All rows count, including duplicates, and a rate equal to the threshold passes. Other
    columns pass through unless an output column has the same name. Empty input returns an empty result.
    """
    passthrough = PassthroughColumns(
        docs,
        host=column(host),
        signals=text_signals(F.col("text"), rules.repeat_window),
    )
    return passthrough.restored(
        _with_verdicts(passthrough.rows, rules), *SIGNAL_COLUMNS, *_VERDICT_COLUMNS
    )


def report_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the :func:`evaluate_documents` results with only ``doc_id`` and ``host``, to avoid materializing text."""
    signals = text_signals(F.col("text"), rules.repeat_window).alias("signals")
    evaluated_df = _with_verdicts(
        docs.select("doc_id", column(host).alias("host"), signals), rules
    )
    return evaluated_df.select("doc_id", *SIGNAL_COLUMNS, *_VERDICT_COLUMNS, "host")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the documents that :func:`evaluate_documents` marks as ``kept``, with all columns unchanged."""
    passthrough = PassthroughColumns(
        docs,
        host=column(host),
        signals=text_signals(F.col("text"), rules.repeat_window),
    )
    return passthrough.restored(_with_verdicts(passthrough.rows, rules).filter("kept"))


def evaluate_hosts(outcomes_df: DataFrame, max_rate: float) -> DataFrame:
    """Compute the smoothed failure rate (``host_rate``) per non-null ``host`` and flag those above ``max_rate``."""
    by_host = outcomes_df.filter(F.col("host").isNotNull()).groupBy("host")
    host_stats_df = materialize(
        by_host.agg(
            F.count("*").alias("documents"), F.count_if("failed").alias("failures")
        )
    )
    prior_mean, prior_strength = _fit_beta_prior(host_stats_df)
    smoothed_rate = (F.col("failures") + prior_mean * prior_strength) / (
        F.col("documents") + prior_strength
    )
    return host_stats_df.withColumns(
        {"host_rate": smoothed_rate, "host_rejected": smoothed_rate > max_rate}
    )


def text_signals(text: Column, repeat_window: int) -> Column:
    """Compute a text's quality signals as a struct of bigint counts.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts lines that contain a word and
    duplicate an earlier line. ``n_repeat_words`` counts words in any window that occurs more than once in the text.
    """
    text = null_to_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_signals(words: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            let(
                lines,
                lambda line_array: F.size(line_array)
                - F.size(F.array_distinct(line_array)),
            ),
            _count_repeated_words(words, repeat_window),
        )
        return F.struct(
            *[
                count.cast("bigint").alias(name)
                for name, count in zip(SIGNAL_COLUMNS, counts)
            ]
        )

    return let(split_words(text), build_signals)


_VERDICT_COLUMNS = ("base_failed", "kept", "failed", "host_rate", "host_rejected")


def _with_verdicts(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add verdict columns from ``host`` and ``signals``. The input is materialized because it is read twice."""
    word_count = F.col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    failed = base_failed | (
        100 * F.col("n_symbols") > rules.max_symbols_per_100_words * word_count
    )
    outcomes_df = (
        materialize(df)
        .select("*", "signals.*")
        .withColumns({"base_failed": base_failed, "failed": failed})
    )
    joined_df = lookup_join(
        outcomes_df.drop("signals"),
        evaluate_hosts(outcomes_df, rules.max_host_rate),
        ["host"],
        "left",
    )
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    return joined_df.withColumns(
        {"host_rejected": host_rejected, "kept": ~F.col("failed") & ~host_rejected}
    )


def _fit_beta_prior(host_stats_df: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (alpha + beta) of the prior on host failure rates by the method of moments.

    The variance of the observed rates, minus the sampling variance, is a fraction
    1 / (strength + 1) of the maximum possible variance (Kleinman, 1973).
    """
    doc_count = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    totals_df = host_stats_df.agg(
        F.count("*"),
        F.sum(doc_count),
        F.sum(failures),
        F.sum(doc_count * doc_count),
        F.sum(failures * failures / doc_count),
    )
    (
        num_hosts,
        total_docs,
        total_failures,
        sum_squared_counts,
        weighted_squared_rates,
    ) = totals_df.first()
    mean = total_failures / total_docs if num_hosts else 0.0
    if num_hosts < 2 or num_hosts == total_docs or mean in (0.0, 1.0):
        return mean, WEAKEST_PRIOR
    chi_squared = (weighted_squared_rates - mean * total_failures) / (mean * (1 - mean))
    overdispersion = (chi_squared - (num_hosts - 1)) / (
        total_docs - sum_squared_counts / total_docs - (num_hosts - 1)
    )
    return mean, max(
        WEAKEST_PRIOR, 1 / max(overdispersion, 1 / (STRONGEST_PRIOR + 1)) - 1
    )


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count words in repeated windows. Windows are sorted and compared only if the text has duplicate window hashes."""
    starts = index_range(F.size(words) - (window_size - 1))
    hashes = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda word_hashes: F.transform(
            starts,
            lambda start: F.xxhash64(F.slice(word_hashes, start + 1, window_size)),
        ),
    )

    def build_window(window_hash: Column, start: Column) -> Column:
        return F.struct(
            window_hash.alias("hash"),
            F.slice(words, start + 1, window_size).alias("words"),
            start.alias("start"),
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                F.get(sorted_windows, i - 1)["words"],
                F.get(sorted_windows, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        new_word_counts = F.transform(
            repeated_starts,
            lambda start, i: F.least(
                start - F.get(repeated_starts, i - 1), F.lit(window_size)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(window_hashes: Column) -> Column:
        exact_count = let(
            let(
                F.sort_array(F.transform(window_hashes, build_window)),
                find_repeated_starts,
            ),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(window_hashes)) == F.size(window_hashes), 0
        ).otherwise(exact_count)

    return let(hashes, count_from_hashes)
