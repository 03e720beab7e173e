"""Minimum-cost flow solver for the transportation problem, using successive shortest paths."""

from __future__ import annotations

import numpy as np


def solve_min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the optimal flow from each source ``i`` to each sink ``j``, given non-negative integer unit ``costs[i, j]``."""
    remaining_supply = np.array(supplies, np.int64)
    remaining_capacity = np.array(capacities, np.int64)
    if remaining_supply.sum() > remaining_capacity.sum():
        raise ValueError(
            f"{remaining_supply.sum()} units do not fit into a capacity of {remaining_capacity.sum()}."
        )
    flow = np.zeros(costs.shape, np.int64)
    # A zero-cost flow is optimal for its flow value, so it is a valid starting point.
    for source, sink in np.argwhere(costs == 0):
        flow[source, sink] = min(remaining_supply[source], remaining_capacity[sink])
        remaining_supply[source] -= flow[source, sink]
        remaining_capacity[sink] -= flow[source, sink]
    while remaining_supply.any():
        sources, sinks = _shortest_path(
            remaining_supply, remaining_capacity, costs, flow
        )
        reverse_arcs = sources[1:], sinks[:-1]
        bottleneck = min(
            remaining_supply[sources[0]],
            remaining_capacity[sinks[-1]],
            *flow[reverse_arcs],
        )
        flow[sources, sinks] += bottleneck
        flow[reverse_arcs] -= bottleneck
        remaining_supply[sources[0]] -= bottleneck
        remaining_capacity[sinks[-1]] -= bottleneck
    return flow


def _shortest_path(
    remaining_supply: np.ndarray,
    remaining_capacity: np.ndarray,
    costs: np.ndarray,
    flow: np.ndarray,
) -> np.ndarray:
    """Return the forward arcs of a shortest augmenting path, found with Bellman-Ford on the residual network."""
    source_dist = np.where(remaining_supply > 0, 0.0, np.inf)
    sink_dist = np.full(len(remaining_capacity), np.inf)
    prev_sink = np.full(len(remaining_supply), -1)
    prev_source = np.full(len(remaining_capacity), -1)
    reverse_costs = np.where(flow > 0, -costs, np.inf)
    while True:
        forward_dist = source_dist[:, None] + costs
        improved = forward_dist.min(axis=0) < sink_dist
        if not improved.any():
            break
        sink_dist[improved], prev_source[improved] = (
            forward_dist.min(axis=0)[improved],
            forward_dist.argmin(axis=0)[improved],
        )
        reverse_dist = sink_dist + reverse_costs
        improved = reverse_dist.min(axis=1) < source_dist
        source_dist[improved], prev_sink[improved] = (
            reverse_dist.min(axis=1)[improved],
            reverse_dist.argmin(axis=1)[improved],
        )
    arcs = []
    sink = np.where(remaining_capacity > 0, sink_dist, np.inf).argmin()
    while sink >= 0:
        arcs.append((prev_source[sink], sink))
        sink = prev_sink[prev_source[sink]]
    return np.array(arcs[::-1]).T
