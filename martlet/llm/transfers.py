"""Plan the transfers that fit shards into new capacities by solving a minimum-cost flow.

The network has a few arcs per shard and does not model individual documents. Bytes either stay in
their shard at no cost or are routed through a hub node: their zone's hub or, at a higher cost, the
cross-zone hub.
"""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping, Sequence
from typing import NamedTuple

# Two intra-zone moves cost more than one cross-zone move, so an indirect route is never cheaper.
_COST_IN_ZONE, _COST_BETWEEN_ZONES = 2, 3


class Arc(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


class Transfer(NamedTuple):
    """A move of ``size`` bytes from ``old_shard`` to ``shard``; a no-op if the two are equal."""

    old_shard: int
    shard: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Allocate each old shard's bytes to new shards, minimizing movement within ``capacities``.

    Ties are broken by minimizing the bytes that leave their zone (for example, a rack).
    """
    if sum(sizes.values()) > sum(capacities.values()):
        raise ValueError(
            f"{sum(sizes.values())} bytes do not fit into {sum(capacities.values())}"
        )

    def get_hub_costs(shard: int) -> dict[tuple, int]:
        zone = (zones or {}).get(shard)
        return {
            ("stay", shard): 0,
            ("zone", zone): _COST_IN_ZONE,
            ("all", 0): _COST_BETWEEN_ZONES,
        }

    source = ("source", 0)
    sink = ("sink", 0)
    arcs = []
    for shard, size in sorted(sizes.items()):
        arcs.append(Arc(source, ("old", shard), size))
        arcs += [
            Arc(("old", shard), hub, size, cost)
            for hub, cost in get_hub_costs(shard).items()
        ]
    for shard, capacity in sorted(capacities.items()):
        arcs += [Arc(hub, ("new", shard), capacity) for hub in get_hub_costs(shard)]
        arcs.append(Arc(("new", shard), sink, capacity))

    inflows = defaultdict(list)
    outflows = defaultdict(list)
    for (tail, head, *_), flow in zip(arcs, min_cost_flow(arcs, source, sink)):
        if flow and tail[0] == "old":
            inflows[head].append((tail[1], flow))
        elif flow and head[0] == "new":
            outflows[tail].append((head[1], flow))
    return sorted(
        move for hub in inflows for move in _pair_flows(inflows[hub], outflows[hub])
    )


def _pair_flows(
    inflows: list[tuple[int, int]], outflows: list[tuple[int, int]]
) -> Iterator[Transfer]:
    """Match a hub's inflows to its outflows, yielding shard-to-shard transfers."""
    outflow_iter = iter(outflows)
    shard = None
    demand = 0
    for old_shard, supply in inflows:
        while supply:
            if not demand:
                shard, demand = next(outflow_iter)
            size = min(supply, demand)
            yield Transfer(old_shard, shard, size)
            supply, demand = supply - size, demand - size


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each arc in a minimum-cost maximum flow. Costs must be non-negative.

    Each phase saturates all shortest paths at once, so a network with few distinct path costs
    needs only a few phases, regardless of its node count.
    """
    # In the residual network, arc n has index 2n and its reverse arc has index 2n + 1.
    heads, costs, residual, out_arcs = [], [], [], defaultdict(list)
    for tail, head, capacity, cost in arcs:
        out_arcs[tail].append(len(heads))
        out_arcs[head].append(len(heads) + 1)
        heads += [head, tail]
        costs += [cost, -cost]
        residual += [capacity, 0]

    def find_shortest_path_arcs() -> dict[Hashable, list[int]]:
        # Break cost ties by hop count to rule out cycles.
        distance = {source: (0, 0)}
        queue = deque([source])

        def dist_via(node: Hashable, arc: int) -> tuple[int, int]:
            return distance[node][0] + costs[arc], distance[node][1] + 1

        while queue:
            node = queue.popleft()
            for arc in out_arcs[node]:
                if residual[arc] and dist_via(node, arc) < distance.get(
                    heads[arc], (math.inf, 0)
                ):
                    distance[heads[arc]] = dist_via(node, arc)
                    queue.append(heads[arc])
        return {
            node: [
                arc
                for arc in out_arcs[node]
                if dist_via(node, arc) == distance.get(heads[arc])
            ]
            for node in distance
        }

    def augment(
        node: Hashable, limit: float, admissible: dict[Hashable, list[int]]
    ) -> int:
        if node == sink:
            return int(limit)
        while admissible[node]:
            arc = admissible[node][-1]
            if residual[arc] and (
                flow := augment(heads[arc], min(limit, residual[arc]), admissible)
            ):
                residual[arc] -= flow
                residual[arc ^ 1] += flow
                return flow
            admissible[node].pop()
        return 0

    while sink in (admissible := find_shortest_path_arcs()):
        while augment(source, math.inf, admissible):
            continue
    return residual[1::2]
