"""Minimum-cost flow between old and new shards. The problem size depends only on the number of shards."""

from collections.abc import Sequence

import numpy as np


def solve_min_cost_flow(
    supplies: Sequence[int], capacities: Sequence[int], costs: np.ndarray
) -> np.ndarray:
    """Return the flow from each source (row) to each sink (column) that routes all supply at minimum total cost.

    ``costs`` holds the integer cost per unit of flow. Uses the successive shortest path algorithm, in which an
    augmenting path may cancel previously assigned flow.
    """
    excess = np.array(supplies, np.int64)
    spare_capacity = np.array(capacities, np.int64)
    if excess.sum() > spare_capacity.sum():
        raise ValueError(
            f"Capacities of {spare_capacity.sum()} in all can't hold {excess.sum()}"
        )
    flow = np.zeros(costs.shape, np.int64)
    while excess.any():
        sources, sinks = _find_augmenting_path(costs, flow, excess, spare_capacity)
        bottleneck = min(
            excess[sources[-1]],
            spare_capacity[sinks[0]],
            *flow[sources[:-1], sinks[1:]],
        )
        flow[sources, sinks] += bottleneck
        flow[sources[:-1], sinks[1:]] -= bottleneck
        excess[sources[-1]] -= bottleneck
        spare_capacity[sinks[0]] -= bottleneck
    return flow


def _find_augmenting_path(
    costs: np.ndarray, flow: np.ndarray, excess: np.ndarray, spare_capacity: np.ndarray
) -> tuple[list, list]:
    """Find a shortest augmenting path with Bellman-Ford and return its sources and sinks in reverse order."""
    source_dist = np.where(excess > 0, 0, np.inf)
    sink_dist = np.full(len(spare_capacity), np.inf)
    prev_sink = np.full(len(excess), -1)
    prev_source = np.full(len(spare_capacity), -1)
    while True:
        forward = source_dist[:, None] + costs
        improved = forward.min(axis=0) < sink_dist
        if not improved.any():
            break
        sink_dist[improved], prev_source[improved] = (
            forward.min(axis=0)[improved],
            forward.argmin(axis=0)[improved],
        )
        backward = np.where(flow > 0, sink_dist - costs, np.inf)
        improved = backward.min(axis=1) < source_dist
        source_dist[improved], prev_sink[improved] = (
            backward.min(axis=1)[improved],
            backward.argmin(axis=1)[improved],
        )

    sources = []
    sinks = [np.where(spare_capacity > 0, sink_dist, np.inf).argmin()]
    while sinks[-1] >= 0:
        sources.append(prev_source[sinks[-1]])
        sinks.append(prev_sink[sources[-1]])
    return sources, sinks[:-1]
