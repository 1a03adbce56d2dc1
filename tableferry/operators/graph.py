"""Paths, components and cycles in a directed graph of any size and depth.

Propagating values one edge at a time costs a shuffle per level of depth, so the graph is first
contracted (see :mod:`tableferry.operators.contraction`) to a single task's share of its original size.
If the core is too dense to contract that far, its edges are partitioned into bounded blocks across all CPU
cores. Each task fully traverses its block, and Spark only shuffles messages between blocks (Tian et al., "From
'Think Like a Vertex' to 'Think Like a Graph'", 2013). A high-degree node can span many blocks.
"""

from __future__ import annotations

from math import ceil

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators import graph_kernels
from tableferry.operators.contraction import Contraction, contract
from tableferry.operators.graph_kernels import (
    components_of_block,
    relax_block,
    strong_components_of_block,
)
from tableferry.operators.skew import lookup_join, lookup_join_with_size, measured
from tableferry.scratch import materialize, materialize_with_metric, scratch_scope
from tableferry.session import cores

LARGEST_BLOCK = 500_000
# Blocks are sized to keep all cores busy, down to this number of edges.
SMALLEST_BLOCK = 10_000
# A path costs one pass per block boundary it crosses. Halve the block count after this many passes.
PASSES_BEFORE_MERGING = 8

_SETTLED = -1
_MESSAGE_SCHEMA = "node bigint, cost bigint, origin bigint, block int"

cloudpickle.register_pickle_by_value(graph_kernels)


class Graph:
    """A directed graph of deduplicated, materialized edges from ``tail`` to ``head`` (both bigint)."""

    def __init__(self, edges: DataFrame):
        distinct_edges = (
            edges.select("tail", "head")
            .filter(F.col("tail") != F.col("head"))
            .distinct()
        )
        self.edges, self.size = materialize_with_metric(distinct_edges, F.count("*"))

    def nearest(self, starts: DataFrame) -> DataFrame:
        """Return each reachable ``node``, its nearest start node ``origin`` (smallest ID on ties) and ``hops``."""
        return self._least_paths(starts, step=1).select(
            "node", F.col("cost").cast("int").alias("hops"), "origin"
        )

    def depths(self) -> DataFrame:
        """Return each ``node`` with its ``depth``, the length of the longest path to it. The graph must be acyclic."""
        tails, heads = (
            self.edges.select(F.col(endpoint).alias("node")).distinct()
            for endpoint in ("tail", "head")
        )
        costs = self._least_paths(tails.join(heads, "node", "anti"), step=-1)
        return costs.select("node", (-F.col("cost")).cast("int").alias("depth"))

    def components(self) -> DataFrame:
        """Label each ``node`` with the smallest node ID in its weakly connected ``component``.

        Each block collapses its local components to their smallest nodes. Nodes that span several blocks
        link these into a smaller graph, which is solved recursively, so even a long chain needs few passes.
        """
        num_blocks = self._block_count(self.size)
        by_block = _in_blocks(self.edges, num_blocks).groupBy("block")
        roots = materialize(
            by_block.applyInArrow(components_of_block, "node bigint, root bigint")
        )
        if num_blocks <= 1:
            return roots.withColumnRenamed("root", "component")
        min_roots = roots.groupBy("node").agg(F.min("root").alias("least"))
        root_edges = roots.join(min_roots, "node").select(
            F.col("least").alias("tail"), F.col("root").alias("head")
        )
        merged = lookup_join(
            min_roots,
            Graph(root_edges).components().withColumnRenamed("node", "least"),
            ["least"],
            "left",
        )
        return merged.select(
            "node", F.coalesce("component", "least").alias("component")
        )

    def cycles(self) -> DataFrame:
        """Label each ``node`` on a cycle with the smallest node ID in its strongly connected ``component``."""
        with scratch_scope() as keep:
            node_pivots = keep(self._pivots(seed=0))
        component_ids = node_pivots.groupBy("pivot").agg(
            F.min(F.least("node", "pivot")).alias("component")
        )
        return (
            lookup_join(node_pivots, component_ids, ["pivot"])
            .drop("pivot")
            .union(component_ids)
        )

    def _block_count(self, size: int) -> int:
        parallelism = min(cores(self.edges.sparkSession), ceil(size / SMALLEST_BLOCK))
        return max(parallelism, ceil(size / LARGEST_BLOCK))

    def _contracted(self, edges: DataFrame, size: int) -> tuple[Contraction, int]:
        """Return the contracted graph and its core's block count, which is 1 if it fits a single task."""
        goal = min(LARGEST_BLOCK, ceil(size / cores(edges.sparkSession)))
        contraction = contract(edges, size, goal)
        return contraction, (
            1 if contraction.size <= goal else self._block_count(contraction.size)
        )

    def _weighted(self, length: int) -> DataFrame:
        return self.edges.withColumns(
            {"length": _bigint_literal(length), "origin": _bigint_literal(None)}
        )

    def _least_paths(self, starts: DataFrame, step: int) -> DataFrame:
        """Find each node's minimum (``cost``, ``origin``) over all paths from ``starts``, with edge weight ``step``."""
        source_edges = starts.distinct().select(
            _bigint_literal(None), "node", _bigint_literal(0), "node"
        )
        with scratch_scope() as keep:
            edges, size = materialize_with_metric(
                self._weighted(step).union(source_edges), F.count("*")
            )
            (core, size, passes), num_blocks = self._contracted(edges, size)
            initial_costs = core.filter(F.isnull("tail")).selectExpr(
                "head AS node", "length AS cost", "origin"
            )
            costs = _propagate_min_cost(
                core.dropna(subset="tail"), size, num_blocks, initial_costs
            )
            for contracted_nodes in reversed(passes):
                costs, size_bytes = measured(costs)
                tail_costs = costs.toDF("tail", "before", "start")
                in_edges = lookup_join_with_size(
                    contracted_nodes.select(F.inline("ins")),
                    tail_costs,
                    size_bytes,
                    ["tail"],
                    "left",
                )
                reachable_by_head = in_edges.filter(
                    F.isnull("tail") | F.isnotnull("before")
                ).groupBy("head")
                candidate = F.struct(
                    F.zeroifnull("before") + F.col("length"),
                    F.coalesce("start", "origin"),
                )
                costs = costs.union(
                    reachable_by_head.agg(F.min(candidate).alias("least")).select(
                        "head", "least.*"
                    )
                )
            return keep(costs)

    def _pivots(self, seed: int) -> DataFrame:
        """Map each non-pivot ``node`` on a cycle to the ``pivot`` of its strongly connected component.

        A contracted node belongs to the component, if any, that contains both a predecessor and a successor.
        """
        (core, size, passes), num_blocks = self._contracted(
            self._weighted(0), self.size
        )
        if num_blocks <= 1:
            single_block = _in_blocks(core, 1).groupBy("block")
            node_pivots = single_block.applyInArrow(
                strong_components_of_block, "node bigint, pivot bigint"
            )
        else:
            resolved, remaining_edges = _split_at_pivots(core, size, num_blocks, seed)
            node_pivots = resolved.unionByName(Graph(remaining_edges)._pivots(seed + 1))
        for contracted_nodes in reversed(passes):
            node_pivots, size_bytes = measured(node_pivots)
            edges = contracted_nodes.select("node", F.inline(F.concat("ins", "outs")))
            neighbours = edges.selectExpr(
                "node", "head = node AS is_in", "if(head = node, tail, head) AS other"
            )
            joined = lookup_join_with_size(
                neighbours,
                node_pivots.toDF("other", "pivot"),
                size_bytes,
                ["other"],
                "left",
            )
            by_component = joined.groupBy(
                "node", F.coalesce("pivot", "other").alias("pivot")
            )
            cycle_nodes = by_component.agg(
                (F.min("is_in") != F.max("is_in")).alias("both")
            ).filter("both")
            node_pivots = node_pivots.unionByName(cycle_nodes.drop("both"))
        return node_pivots


def _bigint_literal(value: int | None) -> Column:
    return F.lit(value).cast("bigint")


def _in_blocks(edges: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each edge a ``block`` by range-partitioning on node ID."""
    if num_blocks <= 1:
        return edges.withColumn("block", F.lit(0))
    partitioned = edges.repartitionByRange(
        num_blocks, F.greatest("tail", "head"), "tail", "head"
    )
    return materialize(partitioned.withColumn("block", F.spark_partition_id()))


def _split_at_pivots(
    edges: DataFrame, size: int, num_blocks: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return some strongly connected components, and a smaller edge set that contains the rest.

    Nodes get distinct random priorities. Nodes on the same cycle share the minimum priority among their
    ancestors and the minimum among their descendants, so an edge whose endpoints differ in either is not
    on a cycle. If a node's two minimums are equal, it is in the component of the pivot with that priority.
    """
    nodes = edges.select(F.explode(F.array("tail", "head")).alias("node")).distinct()
    priority = F.xxhash64(F.lit("pivot"), F.lit(seed), "node")
    priorities = nodes.withColumns({"cost": _bigint_literal(0), "origin": priority})
    reversed_edges = edges.withColumns({"tail": F.col("head"), "head": F.col("tail")})
    forward_labels, backward_labels = (
        _propagate_min_cost(directed_edges, size, num_blocks, priorities).select(
            "node", F.col("origin").alias(name)
        )
        for directed_edges, name in ((edges, "above"), (reversed_edges, "below"))
    )
    labels = materialize(forward_labels.join(backward_labels, "node"))
    is_resolved = F.col("above") == F.col("below")
    is_pivot = F.col("above") == priority
    pivots = labels.filter(is_resolved & is_pivot).select(
        "above", F.col("node").alias("pivot")
    )
    resolved = lookup_join(
        labels.filter(is_resolved & ~is_pivot), pivots, ["above"]
    ).select("node", "pivot")

    unresolved = labels.filter(~is_resolved)
    out_edges = lookup_join(
        edges, unresolved.withColumnRenamed("node", "tail"), ["tail"]
    )
    remaining_edges = lookup_join(
        out_edges,
        unresolved.withColumnRenamed("node", "head"),
        ["head", "above", "below"],
        "semi",
    )
    return resolved, remaining_edges


def _propagate_min_cost(
    edges: DataFrame, size: int, num_blocks: int, starts: DataFrame
) -> DataFrame:
    """Find each node's minimum (``cost``, ``origin``) over all paths, given initial values in ``starts``.

    A node's value is sent to every block where it has outgoing edges, except the block that produced
    the value. This repeats, with no iteration limit, until no messages remain. A deep graph could need
    one pass per level, so blocks are periodically merged, up to :data:`LARGEST_BLOCK` edges.
    """
    edges = _in_blocks(edges, num_blocks)
    num_merged_blocks = max(ceil(num_blocks / 2), ceil(size / LARGEST_BLOCK))
    routing_table = edges.select(
        F.col("tail").alias("node"), F.col("block").alias("to_block")
    ).distinct()
    costs = frontier = starts.select(
        "node", "cost", "origin", F.lit(_SETTLED).alias("block")
    )
    num_passes = 0
    while True:
        routed = (
            frontier.join(routing_table, "node")
            .filter(F.col("to_block") != F.col("block"))
            .drop("block")
        )
        messages, num_messages = materialize_with_metric(
            routed.withColumnRenamed("to_block", "block"), F.count("*")
        )
        if not num_messages:
            return costs.drop("block")
        if num_passes == PASSES_BEFORE_MERGING and num_merged_blocks < num_blocks:
            return _propagate_min_cost(
                edges.drop("block"), size, num_merged_blocks, costs
            )
        num_passes += 1
        updates = (
            edges.groupBy("block")
            .cogroup(messages.groupBy("block"))
            .applyInArrow(relax_block, _MESSAGE_SCHEMA)
        )
        candidates = costs.withColumn("block", F.lit(_SETTLED)).unionByName(updates)
        min_costs = candidates.groupBy("node").agg(
            F.min(F.struct("cost", "origin", "block")).alias("least")
        )
        costs = materialize(min_costs.select("node", "least.*"))
        frontier = costs.filter(F.col("block") != _SETTLED)
