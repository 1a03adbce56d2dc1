"""Mix a corpus to target weights by allocating a token budget over a tree, such as domain, language, source.

A node's capacity is its token count times the maximum epochs. Its budget is split among its children by
weight, and any excess over a child's capacity is redistributed to its siblings. The shortfall moves to an
ancestor's siblings only when all of them are saturated. The tree is a table, so it scales to any number of sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from math import isfinite
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import column, sum_or_zero
from tableferry.llm.documents import WORD_PATTERN, PassthroughColumns, split_words
from tableferry.operators.ordered import OrderedGroups, total
from tableferry.operators.skew import lookup_join
from tableferry.scratch import materialize, materialize_with_metric

ANY = "*"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a corpus mix.

    ``levels`` are the columns that form the tree. ``weights`` maps node paths, such as ``("books",)`` or
    ``(ANY, "en")``, to weights relative to their siblings. The matching path with the fewest :data:`ANY`
    wildcards takes precedence, and the default weight is 1. The budget is ``tokens`` if set, otherwise
    the fraction ``share`` of the corpus. No leaf is used for more than ``max_epochs``.
    """

    levels: Sequence[str] = ("domain", "lang", "source")
    weights: Mapping[tuple, float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = [self.tokens or 0, self.share, self.max_epochs, *self.weights.values()]
        if not all(isfinite(value) and value >= 0 for value in values):
            raise ValueError(
                "Weights, budget and epochs must be finite and not negative"
            )
        if not self.levels or any(
            not 0 < len(path) <= len(self.levels) for path in self.weights
        ):
            raise ValueError("There must be a level for each step of a path")


def mix(docs: DataFrame, recipe: MixConfig, tokens: Column | None = None) -> DataFrame:
    """Sample documents, returning one row for each zero-based ``epoch`` in which a document is used.

    A leaf's budget covers full epochs first, then a prefix of the next one. Each epoch is ordered by ``draw``,
    a hash of the seed, the epoch, ``doc_id`` and ``text``. The prefix includes documents whose midpoint it
    covers, so increasing the budget only adds rows. ``tokens`` is the document size and defaults to the word count.

    A null level value forms its own node. Documents with no tokens, including null texts, are dropped.
    Rows with the same leaf, ID and text all count, and are included or excluded together. Other columns
    pass through unless an output column has the same name. Empty input returns an empty result.
    """
    token_count, has_tokens = (
        (F.size(split_words("text")), F.col("text").rlike(WORD_PATTERN))
        if tokens is None
        else (tokens, tokens > 0)
    )
    leaf = F.array(*[column(level).cast("string") for level in recipe.levels])
    passthrough = PassthroughColumns(
        docs,
        leaf=leaf,
        identity=F.xxhash64("doc_id", "text"),
        tokens=token_count.cast("bigint"),
        usable=has_tokens,
    )
    doc_sizes_df = materialize(
        passthrough.rows.filter("usable").select("leaf", "identity", "tokens")
    )

    budgets_df = compute_leaf_budgets(doc_sizes_df, recipe)
    full_epochs = F.expr("budget DIV tokens")
    remainder = F.col("budget") % F.col("tokens")
    plans_df = materialize(
        budgets_df.select(
            "leaf", full_epochs.cast("int").alias("whole"), remainder.alias("remainder")
        )
    )
    plans_df = plans_df.join(
        _find_sampling_cutoffs(doc_sizes_df, plans_df, recipe.seed), "leaf", "left"
    )

    sample_hash = _sampling_hash(recipe.seed, "whole")
    cutoff = F.col("end")
    in_prefix = (sample_hash < cutoff) | (sample_hash == cutoff) & F.col("takes_end")
    num_epochs = F.col("whole") + F.zeroifnull(in_prefix.cast("int"))
    joined_df = lookup_join(passthrough.rows.filter("usable"), plans_df, ["leaf"])
    exploded_df = joined_df.withColumn(
        "epoch", F.explode(F.when(num_epochs > 0, F.sequence(F.lit(0), num_epochs - 1)))
    )
    return passthrough.restored(
        exploded_df.withColumn("draw", _sampling_hash(recipe.seed, "epoch")),
        "epoch",
        "draw",
    )


def compute_leaf_budgets(doc_sizes_df: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute ``tokens`` and ``budget`` per ``leaf`` (an array of level values), excluding zero-weight branches.

    Budgets are rounded to whole tokens. They sum to less than the configured budget only if all leaves are saturated.
    """
    leaf_totals_df = doc_sizes_df.groupBy("leaf").agg(F.sum("tokens").alias("tokens"))
    leaves_df, corpus_tokens = materialize_with_metric(
        leaf_totals_df, sum_or_zero("tokens")
    )
    total_budget = float(
        recipe.share * corpus_tokens if recipe.tokens is None else recipe.tokens
    )
    depths = range(1, len(recipe.levels) + 1)
    leaves_df = leaves_df.filter(
        reduce(
            and_, [_node_weight(recipe, F.col("leaf"), depth) > 0 for depth in depths]
        )
    )

    budgets_df = None
    for depth in depths:
        capacity = (F.sum("tokens") * float(recipe.max_epochs)).alias("supply")
        nodes_df = leaves_df.groupBy(F.slice("leaf", 1, depth).alias("path")).agg(
            capacity
        )
        weight = _node_weight(recipe, F.col("path"), depth)
        nodes_df = nodes_df.withColumns(
            {"parent": F.slice("path", 1, depth - 1), "weight": weight}
        )
        if budgets_df is None:
            nodes_df = nodes_df.withColumn("available", F.lit(total_budget))
        else:
            nodes_df = lookup_join(
                nodes_df, budgets_df.toDF("parent", "available"), ["parent"]
            )
        budgets_df = _allocate_sibling_budgets(nodes_df)
    return leaves_df.join(
        budgets_df.select("path", F.round("budget").cast("bigint")).toDF(
            "leaf", "budget"
        ),
        "leaf",
    )


def _sampling_hash(seed: int, epoch_col: str) -> Column:
    return F.xxhash64(F.lit(seed), epoch_col, "identity")


def _find_sampling_cutoffs(
    doc_sizes_df: DataFrame, plans_df: DataFrame, seed: int
) -> DataFrame:
    """Find the hash cutoff (``end``) that exhausts each leaf's ``remainder``, and whether it is inclusive (``takes_end``).

    Avoids sorting the leaves. Hashes are uniform, so tokens are summed into buckets by hash prefix, and only
    the bucket containing the cutoff is refined. The final pass aggregates about a millionth of each leaf.
    """
    cutoffs_df = plans_df.filter("remainder > 0")
    resolved_bits = 0
    for prefix_bits in (10, 20, 64):
        candidates_df = lookup_join(
            doc_sizes_df, cutoffs_df.drop("tokens"), ["leaf"]
        ).withColumn("draw", _sampling_hash(seed, "whole"))
        if resolved_bits:
            candidates_df = candidates_df.filter(
                F.shiftright("draw", 64 - resolved_bits) == F.col("end")
            )
        by_bucket = candidates_df.groupBy(
            "leaf",
            "whole",
            "remainder",
            F.shiftright("draw", 64 - prefix_bits).alias("end"),
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("leaf").orderBy("end")
        ) - F.col("tokens")
        buckets_df = by_bucket.agg(F.sum("tokens").alias("tokens")).withColumn(
            "remainder", F.col("remainder") - preceding_tokens
        )
        cutoffs_df = buckets_df.filter(F.col("remainder").between(1, F.col("tokens")))
        resolved_bits = prefix_bits
    return cutoffs_df.select(
        "leaf", "end", (F.col("tokens") <= 2 * F.col("remainder")).alias("takes_end")
    )


def _allocate_sibling_budgets(nodes_df: DataFrame) -> DataFrame:
    """Allocate budgets by water-filling: each ``path`` gets its weight times a per-parent level, up to its capacity.

    Children saturate in order of capacity per unit weight. Each child gives a candidate level by assuming that
    earlier siblings are saturated and the others split the remaining budget. No candidate overestimates the
    level and one is exact, so the maximum is used.
    """
    nodes_df = materialize(
        nodes_df.withColumn("dry_at", F.col("supply") / F.col("weight"))
    )
    sibling_groups = OrderedGroups(nodes_df, ["parent"], ["dry_at", "path"])
    running_totals_df = sibling_groups.look_ahead(
        sibling_groups.look_back(nodes_df, spent=total(F.col("supply"))),
        later=total(F.col("weight")),
    )
    candidate_level = (F.col("available") - F.col("spent")) / (
        F.col("weight") + F.col("later")
    )
    joined_df = lookup_join(
        nodes_df,
        running_totals_df.groupBy("parent").agg(F.max(candidate_level).alias("level")),
        ["parent"],
    )
    return joined_df.select(
        "path", F.least("supply", F.col("level") * F.col("weight")).alias("budget")
    )


def _node_weight(recipe: MixConfig, path: Column, depth: int) -> Column:
    """Return the weight of the node at ``depth`` along ``path``."""
    weight = F.lit(1.0)
    for pattern in sorted(
        (key for key in recipe.weights if len(key) == depth),
        key=lambda key: -key.count(ANY),
    ):
        conditions = [
            path[i].eqNullSafe(F.lit(segment).cast("string"))
            for i, segment in enumerate(pattern)
            if segment != ANY
        ]
        weight = F.when(
            reduce(and_, conditions, F.lit(True)), float(recipe.weights[pattern])
        ).otherwise(weight)
    return weight
