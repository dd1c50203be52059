"""Grid-based DBSCAN for groups that fit in a single task. See ``arpent.operators.clustering`` for the algorithm."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from arpent.kernels.arrays import (
    distinct,
    expand_groups,
    offsets,
    flag_run_starts,
    label_components,
)
from arpent.kernels.paths import (
    make_list_array,
    fields_to_numpy,
    make_struct_array,
    flatten_lists,
)

# Just over the square root of two, so that a cell's diagonal stays within the radius.
CELLS_PER_RADIUS = 1.4143

_MAX_BRUTE_FORCE_PAIRS = 256
_PAIRS_PER_CHUNK = 20_000


class _Members(NamedTuple):
    """A subset of the points, indexed by grid cell."""

    points: np.ndarray
    counts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, mask: np.ndarray, cell: np.ndarray) -> "_Members":
        points = np.flatnonzero(mask)
        # A trailing sentinel cell, always empty, represents all unoccupied cells (index -1).
        counts = np.bincount(cell[points], minlength=cell.max(initial=0) + 2)
        return cls(
            points[np.argsort(cell[points], kind="stable")], counts, offsets(counts)
        )

    def within(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an (index into ``cells``, point) pair for every point in the given cells."""
        cell_idx, offset = expand_groups(self.counts[cells])
        return cell_idx, self.points[self.ends[cells][cell_idx] + offset]


def _euclidean_norm(delta: np.ndarray) -> np.ndarray:
    """Compute the norm with the same arithmetic as the joins for large groups, so that both agree on every pair."""
    return np.sqrt(delta.real * delta.real + delta.imag * delta.imag)


def _build_grid(
    space: np.ndarray, position: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cell and each cell's 5x5 neighbourhood, with -1 for unoccupied cells."""
    column, row = (
        np.floor(axis * CELLS_PER_RADIUS) for axis in (position.real, position.imag)
    )
    first_point, cell = distinct(space, column, row)
    column = column - column.min(initial=0)
    keys = (space * (column.max(initial=0) + 3) + column + 1j * row)[first_point]
    neighbour_keys = (
        keys[:, None] + np.add.outer(np.arange(-2, 3), 1j * np.arange(-2, 3)).ravel()
    )
    match_idx = np.searchsorted(keys, neighbour_keys).clip(max=len(keys) - 1)
    return cell, np.where(keys[match_idx] == neighbour_keys, match_idx, -1)


def _find_pairs_within_radius(
    queries: np.ndarray,
    neighbour_cells: np.ndarray,
    members: _Members,
    position: np.ndarray,
):
    cell_idx, candidate = members.within(neighbour_cells.ravel())
    query = queries[cell_idx // neighbour_cells.shape[1]]
    in_radius = _euclidean_norm(position[query] - position[candidate]) <= 1
    return query[in_radius], candidate[in_radius]


def _any_within_radius(left: np.ndarray, right: np.ndarray) -> bool:
    """Check if two dense cells have a pair within the radius, trying points nearest the other's bounding box first."""
    for _ in range(2):
        x = left.real.clip(right.real.min(), right.real.max())
        y = left.imag.clip(right.imag.min(), right.imag.max())
        bbox_distance = _euclidean_norm(left - x - 1j * y)
        left, right = (
            right,
            left[np.argsort(bbox_distance)[: np.count_nonzero(bbox_distance <= 1)]],
        )
        if not len(right):
            return False
    chunk_size = max(1, _PAIRS_PER_CHUNK // len(right))
    return any(
        (_euclidean_norm(left[start : start + chunk_size, None] - right) <= 1).any()
        for start in range(0, len(left), chunk_size)
    )


def _cell_components(
    neighbour_cells: np.ndarray, cores: _Members, position: np.ndarray
) -> np.ndarray:
    a, slot = np.nonzero(neighbour_cells > np.arange(len(neighbour_cells))[:, None])
    b = neighbour_cells[a, slot]
    use_brute_force = cores.counts[a] * cores.counts[b] <= _MAX_BRUTE_FORCE_PAIRS
    pair, point_a = cores.within(
        np.where(use_brute_force & (cores.counts[b] > 0), a, -1)
    )
    entry, point_b = cores.within(b[pair])
    is_connected = np.zeros(len(a), dtype=bool)
    is_connected[
        pair[entry[_euclidean_norm(position[point_a[entry]] - position[point_b]) <= 1]]
    ] = True
    core_positions = position[cores.points]
    for i in np.flatnonzero(~use_brute_force):
        is_connected[i] = _any_within_radius(
            *(
                core_positions[cores.ends[cell] : cores.ends[cell + 1]]
                for cell in (a[i], b[i])
            )
        )
    return label_components(len(neighbour_cells), a[is_connected], b[is_connected])


def cluster(groups: pa.Array, min_points: pa.Array) -> pa.Array:
    """Compute ``is_core`` and ``cid`` for each group's points, which must be sorted by ``space``, ``x`` and ``y``.

    The radius is 1. Points in different spaces are never neighbours. Clusters are numbered by their first core point.
    """
    points, sizes = flatten_lists(groups)
    group = expand_groups(sizes)[0]
    space, x, y = fields_to_numpy(points, "space", "x", "y")
    num_points = len(group)
    core_threshold = min_points.to_numpy()[group]
    position = x + 1j * y
    cell, neighbour_cells = _build_grid(
        np.cumsum(flag_run_starts(group, space)), position
    )

    all_points = _Members.of(np.ones(num_points, dtype=bool), cell)
    is_core = all_points.counts[cell] >= core_threshold
    sparse = np.flatnonzero(~is_core)
    is_core |= (
        np.bincount(
            _find_pairs_within_radius(
                sparse, neighbour_cells[cell[sparse]], all_points, position
            )[0],
            minlength=num_points,
        )
        >= core_threshold
    )

    cores = _Members.of(is_core, cell)
    component = _cell_components(neighbour_cells, cores, position)[cell]
    first_core = np.full(len(neighbour_cells), num_points)
    np.minimum.at(first_core, component[cores.points], cores.points)
    seed = np.where(is_core, first_core[component], num_points)
    non_core = np.flatnonzero(~is_core)
    border, core = _find_pairs_within_radius(
        non_core, neighbour_cells[cell[non_core]], cores, position
    )
    np.minimum.at(seed, border, seed[core])

    seeds_before = offsets(seed == np.arange(num_points))
    cid = seeds_before[seed] - seeds_before[offsets(sizes)[group]]
    return make_list_array(
        make_struct_array(
            is_core=is_core, cid=pa.array(cid, pa.int32(), mask=seed == num_points)
        ),
        sizes,
    )
