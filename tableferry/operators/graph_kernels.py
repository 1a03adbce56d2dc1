"""Per-task graph algorithms on a bounded block of edges, called by :mod:`tableferry.operators.graph`.

This module is sent to the executors with each task, so it imports nothing else from the package.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa

_MESSAGE_SCHEMA = pa.schema(
    {"node": pa.int64(), "cost": pa.int64(), "origin": pa.int64(), "block": pa.int32()}
)


def relax_block(edges: pa.Table, messages: pa.Table) -> pa.Table:
    """Propagate each message's ``cost`` and ``origin`` by edge relaxation, and return the improved nodes.

    Strongly connected components are processed in topological order, and their nodes in cost order.
    Each node is therefore visited once, provided that no edge on a cycle has a negative ``length``.
    """
    if not messages.num_rows:
        return messages
    tails, heads, lengths = (
        edges[name].to_pylist() for name in ("tail", "head", "length")
    )
    components = _strongly_connected_components(tails, heads)
    adjacency = _group_by_key(tails, list(zip(heads, lengths)))
    received = {
        message["node"]: (message["cost"], message["origin"])
        for message in messages.to_pylist()
    }
    best = dict(received)
    frontier = [(components[node], value, node) for node, value in received.items()]
    heapify(frontier)
    while frontier:
        _, (cost, origin), node = heappop(frontier)
        for head, length in adjacency.pop(node, ()):
            if head not in best or (cost + length, origin) < best[head]:
                best[head] = cost + length, origin
                heappush(frontier, (components[head], best[head], head))
    block = edges["block"][0].as_py()
    improved = [
        (node, *value, block)
        for node, value in best.items()
        if value != received.get(node)
    ]
    return pa.Table.from_struct_array(pa.array(improved, pa.struct(_MESSAGE_SCHEMA)))


def components_of_block(edges: pa.Table) -> pa.Table:
    """Label each ``node`` with its ``root``, the smallest node of its connected component within the block."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["tail"].to_numpy(), edges["head"].to_numpy()]),
        return_inverse=True,
    )
    (tails, heads), roots = np.split(endpoints, 2), np.arange(len(nodes))
    while len(tails):
        np.minimum.at(roots, np.maximum(tails, heads), np.minimum(tails, heads))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[tails] != roots[heads]
        tails = roots[tails[roots_differ]]
        heads = roots[heads[roots_differ]]
    return pa.table({"node": nodes, "root": nodes[roots]})


def strong_components_of_block(edges: pa.Table) -> pa.Table:
    """Label each ``node`` on a cycle with the ``pivot`` of its strongly connected component, omitting the pivots."""
    components = _strongly_connected_components(
        edges["tail"].to_pylist(), edges["head"].to_pylist()
    )
    pivot_by_node = {
        node: pivot for node, (_, pivot) in components.items() if node != pivot
    }
    return pa.table(
        {
            "node": pa.array(pivot_by_node.keys(), pa.int64()),
            "pivot": pa.array(pivot_by_node.values(), pa.int64()),
        }
    )


def _strongly_connected_components(
    tails: list[int], heads: list[int]
) -> dict[int, tuple[int, int]]:
    """Map each node to its component's topological rank and pivot node, using Kosaraju's algorithm."""
    adjacency = _group_by_key(tails, heads)
    postorder = []
    visited = set()
    path = [(None, iter(tails))]
    while path:
        next_node = next((head for head in path[-1][1] if head not in visited), None)
        if next_node is None:
            postorder.append(path.pop()[0])
        else:
            visited.add(next_node)
            path.append((next_node, iter(adjacency[next_node])))

    reverse_adjacency = _group_by_key(heads, tails)
    components = {}
    for rank, pivot in enumerate(reversed(postorder[:-1])):
        stack = [pivot]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = rank, pivot
                stack += reverse_adjacency[node]
    return components


def _group_by_key(keys: list[int], values: list) -> dict[int, list]:
    groups = defaultdict(list)
    for key, value in zip(keys, values):
        groups[key].append(value)
    return groups
