"""Topology-preserving Douglas-Peucker simplification of arcs (Saalfeld, 1999)."""

import numpy as np
import pyarrow as pa

from arpent.kernels.arrays import expand_groups, offsets
from arpent.kernels.paths import make_list_array, fields_to_numpy, flatten_lists

_MIN_CLEARANCE = 1e-9


def _point_segment_distances(
    point: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return point-to-segment distances. All coordinates are given as complex numbers."""
    projection = ((point - a) * (b - a).conj()).real / np.maximum(
        abs(b - a) ** 2, np.finfo(float).tiny
    )
    return abs(point - a - projection.clip(0, 1) * (b - a))


def _chord_breaks_topology(
    chain: np.ndarray, others: np.ndarray, max_deviation: float
) -> bool:
    """Check whether replacing ``chain`` with its chord would touch another vertex or leave it on the opposite side."""
    distance = _point_segment_distances(others, chain[0], chain[-1])
    is_near = (
        (distance <= max_deviation + _MIN_CLEARANCE)
        & (others != chain[0])
        & (others != chain[-1])
    )
    if (distance[is_near] <= _MIN_CLEARANCE).any():
        return True
    windings = (
        np.angle((np.roll(chain, -1) - other) * (chain - other).conj()).sum()
        for other in others[is_near]
    )
    return any(abs(winding) > np.pi for winding in windings)


def thin_arcs(
    arcs: pa.Array, obstacle_lists: pa.Array, force_split: pa.Array, tolerance: float
) -> pa.Array:
    """Simplify each arc. Arcs flagged by ``force_split`` keep an interior vertex; closed arcs keep a nonzero area."""
    vertices, sizes = flatten_lists(arcs)
    obstacles, obstacle_counts = flatten_lists(obstacle_lists)
    point, obstacle = (
        np.dot([1, 1j], fields_to_numpy(column, "x", "y"))
        for column in (vertices, obstacles)
    )
    arc_offsets = offsets(sizes)
    obstacle_offsets = offsets(obstacle_counts)
    arc = expand_groups(sizes)[0]
    first = arc_offsets[:-1]
    last = arc_offsets[1:] - 1
    keep = np.zeros(len(point), dtype=bool)
    keep[first] = keep[last] = True
    forced_splits = np.where(
        point[first] == point[last], 2, force_split.to_numpy(zero_copy_only=False)
    )
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        chord, position = expand_groups(last - first - 1)
        interior = first[chord] + 1 + position
        distance = _point_segment_distances(
            point[interior], point[first[chord]], point[last[chord]]
        )
        farthest = np.lexsort((-distance, chord))[position == 0]
        split = (distance[farthest] > tolerance) | (forced_splits[arc[first]] > 0)
        for i in np.flatnonzero(~split):
            a, b, n = first[i], last[i], arc[first[i]]
            others = (
                point[arc_offsets[n] : a],
                point[b + 1 : arc_offsets[n + 1]],
                obstacle[obstacle_offsets[n] : obstacle_offsets[n + 1]],
            )
            split[i] = _chord_breaks_topology(
                point[a : b + 1], np.concatenate(others), distance[farthest[i]]
            )
        split_vertex = interior[farthest[split]]
        keep[split_vertex] = True
        first = np.concatenate((first[split], split_vertex))
        last = np.concatenate((split_vertex, last[split]))
        forced_splits = forced_splits - 1
    return make_list_array(
        vertices.filter(keep), np.bincount(arc[keep], minlength=len(sizes))
    )
