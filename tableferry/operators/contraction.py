"""Directed graph contraction that preserves paths between the remaining nodes.

Each pass contracts an independent set of low-degree nodes, replacing every pair of incoming and outgoing
edges with a shortcut. A chain, ring, ladder or tree loses a constant fraction of its nodes per pass,
regardless of its length or node IDs. Results computed on the remaining core are propagated back through
the passes in reverse order.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import stack_rows
from tableferry.scratch import materialize_with_metric

MOST_EDGES_BYPASSED = 16
# Stop when a pass would contract fewer nodes per edge than this, as the remaining graph is dense.
MIN_REDUCTION_RATIO = 0.01


class Contraction(NamedTuple):
    """The ``core`` edges, their count, and each pass's contracted nodes (``node``, ``ins``, ``outs``)."""

    core: DataFrame
    size: int
    passes: list[DataFrame]


def contract(edges: DataFrame, size: int, goal: float) -> Contraction:
    """Contract a graph of ``size`` distinct edges until at most ``goal`` remain or it is too dense to continue.

    Edges have a ``tail``, ``head``, ``length`` and ``origin``. A shortcut sums the lengths and takes the
    origin of its first edge. Parallel edges are deduplicated by minimum length, then origin. A null tail
    represents a virtual source node where paths start, and is never contracted.
    """
    passes = []
    while size > goal:
        contracted_nodes, count = materialize_with_metric(
            _select_independent_set(_find_low_degree_nodes(edges), len(passes)),
            F.count("*"),
        )
        if count < MIN_REDUCTION_RATIO * size:
            break
        edges, size = materialize_with_metric(
            _with_shortcut_edges(edges, contracted_nodes), F.count("*")
        )
        passes.append(contracted_nodes)
    return Contraction(edges, size, passes)


def _find_low_degree_nodes(edges: DataFrame) -> DataFrame:
    """Find low-degree nodes that need at most twice as many shortcuts as they have edges.

    Each task shuffles only the first few edges of a high-degree node.
    """
    edge = F.struct("tail", "head", "length", "origin")
    incident_edges = edges.select(
        stack_rows(
            {"node": F.col(endpoint), "edge": edge} for endpoint in ("tail", "head")
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy("edge.tail", "edge.head")
    )
    ranked_edges = incident_edges.dropna(subset="node").withColumn("number", row_number)
    nodes = (
        ranked_edges.filter(F.col("number") <= MOST_EDGES_BYPASSED + 1)
        .groupBy("node")
        .agg(
            F.collect_list(
                F.when(F.col("edge.head") == F.col("node"), F.col("edge"))
            ).alias("ins"),
            F.collect_list(
                F.when(F.col("edge.tail") == F.col("node"), F.col("edge"))
            ).alias("outs"),
        )
    )
    in_degree = F.size("ins")
    out_degree = F.size("outs")
    return nodes.filter(
        (in_degree + out_degree <= MOST_EDGES_BYPASSED)
        & (in_degree * out_degree <= 2 * (in_degree + out_degree))
    )


def _select_independent_set(nodes: DataFrame, seed: int) -> DataFrame:
    """Select the candidate nodes that rank ahead of all adjacent candidates.

    Nodes are ranked by fewest shortcuts (Markowitz, 1957), with ties broken by a seeded hash.
    """
    rank = F.struct(
        (F.size("ins") * F.size("outs")).alias("bypasses"),
        F.xxhash64(F.lit(seed), "node").alias("lot"),
    )
    neighbour_ranks = nodes.select(
        F.explode(F.concat("ins.tail", "outs.head")).alias("neighbour"),
        rank.alias("rank"),
    )
    min_ranks = (
        neighbour_ranks.dropna(subset="neighbour")
        .groupBy("neighbour")
        .agg(F.min("rank"))
        .toDF("node", "rival")
    )
    return (
        nodes.join(min_ranks, "node", "left")
        .filter(F.isnull("rival") | (rank < F.col("rival")))
        .drop("rival")
    )


def _with_shortcut_edges(edges: DataFrame, contracted_nodes: DataFrame) -> DataFrame:
    def build_shortcuts(in_edge: Column) -> Column:
        def extend_edge(out_edge: Column) -> Column:
            return in_edge.withField("head", out_edge["head"]).withField(
                "length", in_edge["length"] + out_edge["length"]
            )

        return F.transform("outs", extend_edge)

    shortcuts = contracted_nodes.select(
        F.inline(F.flatten(F.transform("ins", build_shortcuts)))
    ).filter("tail IS DISTINCT FROM head")
    removed = contracted_nodes.select(
        F.inline(F.concat("ins", "outs")), F.lit(True).alias("gone")
    )
    by_endpoints = (
        edges.unionByName(shortcuts)
        .withColumn("gone", F.lit(False))
        .unionByName(removed)
        .groupBy("tail", "head")
    )
    merged = by_endpoints.agg(
        F.min(F.struct("length", "origin")).alias("least"),
        F.bool_or("gone").alias("gone"),
    )
    return merged.filter(~F.col("gone")).select("tail", "head", "least.*")
