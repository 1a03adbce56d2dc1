"""Tests for algorithms on contracted or block-partitioned graphs against a reference BFS from every node."""

from __future__ import annotations

from functools import cache
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from tableferry.operators import contraction, graph
from tableferry.operators.graph import Graph
from tableferry.session import create_small_df

_rng = Random(3)
CYCLE_EDGES = [(100 + i, 100 + (i + 1) % 30) for i in range(30)]
RANDOM_EDGES = [(_rng.randrange(-10, 20), _rng.randrange(-10, 20)) for _ in range(40)]
EDGES = [
    edge
    for edge in CYCLE_EDGES + RANDOM_EDGES + [(200, 201), (2**62, 201), (5, 110)]
    if edge[0] != edge[1]
]


def make_graph(spark, edges: list[tuple[int, int]]) -> Graph:
    return Graph(create_small_df(spark, edges, "tail bigint, head bigint"))


def compute_shortest_distances(
    edges: list[tuple[int, int]],
) -> dict[int, dict[int, int]]:
    """Return the shortest hop count from each node to every node reachable from it."""
    distances = {node: {node: 0} for edge in edges for node in edge}
    for hops in distances.values():
        queue = list(hops)
        for node in queue:
            for head in [
                head for tail, head in edges if tail == node and head not in hops
            ]:
                hops[head] = hops[node] + 1
                queue.append(head)
    return distances


@pytest.fixture(params=["contracted", "in blocks"])
def either_way(request, monkeypatch):
    """Run with default contraction, then as if the graph were too dense to contract and too large for one block."""
    if request.param == "in blocks":
        monkeypatch.setattr(contraction, "MOST_EDGES_BYPASSED", 0)
        monkeypatch.setattr(graph, "LARGEST_BLOCK", 25)


def test_connected_components(spark, small_blocks):
    distances = compute_shortest_distances(EDGES + [edge[::-1] for edge in EDGES])
    assert dict(make_graph(spark, EDGES).components().collect()) == {
        node: min(distances[node]) for node in distances
    }


def test_long_chain_with_random_ids_is_one_component(spark, small_blocks):
    nodes = Random(4).sample(range(-500, 500), 400)
    components_df = make_graph(spark, list(zip(nodes, nodes[1:]))).components()
    assert dict(components_df.collect()) == dict.fromkeys(nodes, min(nodes))


def test_cycles(spark, either_way):
    distances = compute_shortest_distances(EDGES)
    scc_by_node = {
        node: [other for other in distances[node] if node in distances[other]]
        for node in distances
    }
    expected = {
        node: min(members) for node, members in scc_by_node.items() if len(members) > 1
    }
    assert dict(make_graph(spark, EDGES).cycles().collect()) == expected


def test_nearest_source(spark, either_way):
    distances = compute_shortest_distances(EDGES)
    sources = [5, 6, 125, 200]
    candidates_by_node = {
        node: [
            (distances[source][node], source)
            for source in sources
            if node in distances[source]
        ]
        for node in distances
    }
    nearest_df = make_graph(spark, EDGES).nearest(
        create_small_df(spark, [(source,) for source in sources], "node bigint")
    )
    assert sorted(nearest_df.collect()) == sorted(
        (node, *min(candidates))
        for node, candidates in candidates_by_node.items()
        if candidates
    )


def test_depths(spark, either_way):
    edges = [(min(edge), max(edge)) for edge in EDGES]

    @cache
    def compute_depth(node: int) -> int:
        return max(
            (compute_depth(tail) + 1 for tail, head in edges if head == node), default=0
        )

    assert dict(make_graph(spark, edges).depths().collect()) == {
        node: compute_depth(node) for edge in edges for node in edge
    }


@pytest.mark.parametrize("length", [10_001, 200_000])
def test_pass_count_is_bounded_for_long_chains_and_rings_with_hashed_ids(
    spark, monkeypatch, stored_rows, length
):
    monkeypatch.setattr(graph, "cores", lambda _: 4)
    position = F.col("id")
    node = F.xxhash64(position)
    next_node = F.xxhash64(position + 1)
    chain = Graph(
        spark.range(length).select(node.alias("tail"), next_node.alias("head"))
    )
    ring = Graph(
        spark.range(length).select(
            node.alias("tail"), F.xxhash64((position + 1) % length).alias("head")
        )
    )
    source_df = spark.range(1).select(node.alias("node"))
    min_node = spark.range(length).agg(F.min(node)).first()[0]

    def assert_result_and_pass_count(
        actual_df, num_nodes: int, *expected_columns
    ) -> None:
        expected_df = spark.range(num_nodes).select(node, *expected_columns)
        assert (
            actual_df.count() == num_nodes and expected_df.subtract(actual_df).isEmpty()
        )
        assert len(stored_rows) <= 20
        stored_rows.clear()

    assert_result_and_pass_count(chain.depths(), length + 1, position)
    assert_result_and_pass_count(ring.cycles(), length, F.lit(min_node))
    assert_result_and_pass_count(
        ring.nearest(source_df), length, position, F.lit(source_df.first().node)
    )


@pytest.fixture
def block_sizes(monkeypatch, small_blocks) -> list[list[int]]:
    """Simulate four cores and record the edge count per block each time edges are partitioned."""
    sizes, original_in_blocks = [], graph._in_blocks

    def record_block_sizes(*args):
        edges_df = original_in_blocks(*args)
        if counts := [
            count for _, count in edges_df.groupBy("block").count().collect()
        ]:
            sizes.append(counts)
        return edges_df

    monkeypatch.setattr(graph, "cores", lambda _: 4)
    monkeypatch.setattr(graph, "_in_blocks", record_block_sizes)
    return sizes


def test_graph_too_dense_to_contract_is_partitioned_across_cores(spark, block_sizes):
    cliques = make_graph(
        spark, [*permutations(range(7), 2), *permutations(range(7, 14), 2), (6, 7)]
    )
    assert dict(cliques.cycles().collect()) == {
        node: node // 7 * 7 for node in range(14)
    }
    nearest_df = cliques.nearest(create_small_df(spark, [(0,)], "node bigint"))
    assert sorted(nearest_df.collect()) == [
        (node, hops, 0) for node, hops in enumerate([0, *[1] * 6, 2, *[3] * 6])
    ]
    dag = make_graph(spark, list(combinations(range(20), 2)))
    assert dict(dag.depths().collect()) == {node: node for node in range(20)}
    # (edge count, block count) for both cliques, the clique remaining after the other is resolved, and the DAG.
    assert {(sum(sizes), len(sizes)) for sizes in block_sizes} == {
        (85, 4),
        (42, 2),
        (190, 4),
    }
    assert all(max(sizes) < 4 / 3 * sum(sizes) / len(sizes) for sizes in block_sizes)


def test_deep_dense_graph_does_not_need_one_pass_per_level(
    spark, monkeypatch, block_sizes, stored_rows
):
    monkeypatch.setattr(graph, "PASSES_BEFORE_MERGING", 2)
    nodes = Random(5).sample(range(1000), 200)
    edges = [
        (tail, head) for i, tail in enumerate(nodes) for head in nodes[i + 1 : i + 18]
    ]
    assert dict(make_graph(spark, edges).depths().collect()) == {
        node: i for i, node in enumerate(nodes)
    }
    assert [len(sizes) for sizes in block_sizes] == [4, 2, 1]
    assert len(stored_rows) <= 20


def test_contraction_removes_all_tree_leaves_in_one_pass(spark):
    nodes_df = spark.range(2, 1024)
    tree_df = nodes_df.selectExpr(
        "id DIV 2 AS tail",
        "id AS head",
        "1L AS length",
        "CAST(NULL AS BIGINT) AS origin",
    )
    (first_pass_df,) = contraction.contract(tree_df, 1022, goal=1021).passes
    assert {row.node for row in first_pass_df.collect()} >= set(range(512, 1024))
