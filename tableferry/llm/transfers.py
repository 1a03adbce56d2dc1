"""Plan the cheapest transfers that fit shards into new capacities, as a minimum-cost flow problem.

Old shards supply bytes and new shards receive up to their capacity. Bytes that stay in place cost
nothing. Moved bytes are routed through a per-zone or cross-zone hub, so the network grows linearly
rather than quadratically with the number of shards.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

COST_WITHIN_ZONE, COST_BETWEEN_ZONES = 1, 2


class Transfer(NamedTuple):
    """Bytes to move from an old shard to a new one. They stay in place if ``origin`` equals ``destination``."""

    origin: int
    destination: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Assign all bytes to shards, minimizing first the total bytes moved, then the bytes moved across ``zones``."""
    total, zones = sum(sizes.values()), zones or {}
    if total > sum(capacities.values()) or min(capacities.values(), default=0) < 0:
        raise ValueError(
            f"The capacities must not be negative, and must hold {total} bytes"
        )
    network, in_place_arcs = _FlowNetwork(), {}
    inbound_arcs = defaultdict(list)
    outbound_arcs = defaultdict(deque)
    for shard, size in sorted(sizes.items()):
        network.connect("source", ("old", shard), size, 0)
        in_place_arcs[shard] = network.connect(("old", shard), ("new", shard), size, 0)
        for hub, cost in (
            (("zone", zones.get(shard)), COST_WITHIN_ZONE),
            ("between", COST_BETWEEN_ZONES),
        ):
            inbound_arcs[hub].append(
                (shard, network.connect(("old", shard), hub, size, cost))
            )
    for shard, capacity in sorted(capacities.items()):
        network.connect(("new", shard), "sink", capacity, 0)
        for hub in (("zone", zones.get(shard)), "between"):
            outbound_arcs[hub].append(
                (shard, network.connect(hub, ("new", shard), capacity, 0))
            )
    network.saturate("source", "sink")

    transfers = [
        Transfer(shard, shard, arc.reverse.room)
        for shard, arc in in_place_arcs.items()
        if arc.reverse.room
    ]
    for hub, arcs in inbound_arcs.items():
        for origin, in_arc in arcs:
            while in_arc.reverse.room:
                destination, out_arc = outbound_arcs[hub][0]
                if size := min(in_arc.reverse.room, out_arc.reverse.room):
                    transfers.append(Transfer(origin, destination, size))
                    in_arc.reverse.send(size)
                    out_arc.reverse.send(size)
                else:
                    outbound_arcs[hub].popleft()
    return transfers


@dataclass(eq=False)
class _Arc:
    """An arc of the residual network. ``room`` is its residual capacity, and ``reverse.room`` is its flow."""

    head: Hashable
    room: int
    cost: int
    reverse: _Arc | None = None

    def send(self, amount: int) -> None:
        self.room -= amount
        self.reverse.room += amount


class _FlowNetwork:
    def __init__(self) -> None:
        self._arcs = defaultdict(list)

    def connect(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> _Arc:
        arc = _Arc(head, capacity, cost)
        arc.reverse = _Arc(tail, 0, -cost, arc)
        self._arcs[tail].append(arc)
        self._arcs[head].append(arc.reverse)
        return arc

    def saturate(self, source: Hashable, sink: Hashable) -> None:
        """Compute a minimum-cost maximum flow using successive shortest paths.

        Each phase saturates all shortest paths with the same cost and hop count.
        """
        while sink in (distances := self._distances(source)):
            admissible_arcs = {
                node: [
                    arc
                    for arc in self._arcs[node][::-1]
                    if distances.get(arc.head) == (cost + arc.cost, hops + 1)
                ]
                for node, (cost, hops) in distances.items()
            }
            while self._push(source, sink, inf, admissible_arcs):
                pass

    def _push(
        self,
        node: Hashable,
        sink: Hashable,
        limit: float,
        admissible_arcs: Mapping[Hashable, list[_Arc]],
    ) -> int:
        """Push flow along one augmenting path, pruning dead-end arcs, and return the amount pushed."""
        if node == sink:
            return limit
        while admissible_arcs[node]:
            arc = admissible_arcs[node][-1]
            if arc.room and (
                flow := self._push(
                    arc.head, sink, min(limit, arc.room), admissible_arcs
                )
            ):
                arc.send(flow)
                return flow
            admissible_arcs[node].pop()
        return 0

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum ``(cost, hops)`` to each reachable node, using Bellman-Ford."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            cost, hops = distances[node]
            for arc in self._arcs[node]:
                if arc.room and (cost + arc.cost, hops + 1) < distances.get(
                    arc.head, (inf, 0)
                ):
                    distances[arc.head] = cost + arc.cost, hops + 1
                    queue.append(arc.head)
        return distances
