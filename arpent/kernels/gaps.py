"""Minimum distances between boundary pieces on the sphere, computed for two small blocks of pieces at a time."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from arpent.kernels.arrays import expand_groups, offsets
from arpent.kernels.paths import make_list_array, make_struct_array, flatten_lists

# Maximum distance that a segment, straight in lon/lat, can extend beyond the 3D bounding box of its endpoints.
_MAX_SAGITTA_M = 0.05
_PAIRS_PER_CHUNK = 1 << 14


class _BoundingBoxes(NamedTuple):
    """3D bounding boxes, each with a representative ``vertex`` and ``count`` children starting at index ``first``."""

    low: np.ndarray
    high: np.ndarray
    vertex: np.ndarray
    first: np.ndarray | None = None
    count: np.ndarray | None = None


def _to_cartesian(lon_lat: np.ndarray, radius: float) -> np.ndarray:
    lon, lat = np.radians(lon_lat.T)
    xy_radius = radius * np.cos(lat)
    return np.column_stack(
        (xy_radius * np.cos(lon), xy_radius * np.sin(lon), radius * np.sin(lat))
    )


def _dot(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", u, v)


def _norm(u: np.ndarray) -> np.ndarray:
    return np.sqrt(_dot(u, u))


class _SegmentHierarchy:
    """Bounding volume hierarchy of segments (``a`` to ``b`` in degrees, ``p`` to ``q`` in 3D), one root per piece."""

    def __init__(self, blocks: pa.Array, radius: float, fan: int):
        pieces, self.per_block = flatten_lists(blocks)
        values, sizes = flatten_lists(pieces)
        self.a, self.b = np.hsplit(values.to_numpy().reshape(-1, 4), 2)
        self.p, self.q = _to_cartesian(self.a, radius), _to_cartesian(self.b, radius)
        self.levels = [
            _BoundingBoxes(
                np.minimum(self.p, self.q), np.maximum(self.p, self.q), self.p
            )
        ]
        sizes = sizes // 4
        while sizes.max() > 1:
            low, high, vertex = self.levels[-1][:3]
            first = np.flatnonzero(expand_groups(sizes)[1] % fan == 0)
            count = np.diff(first, append=len(low))
            sizes = -(-sizes // fan)
            corners = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
            self.levels.append(
                _BoundingBoxes(*corners, vertex[first + count // 2], first, count)
            )

    def segments(self, indices: np.ndarray) -> list[np.ndarray]:
        return [endpoints[indices] for endpoints in (self.a, self.b, self.p, self.q)]


def _segment_distances(
    left: list[np.ndarray], right: list[np.ndarray], radius: float
) -> np.ndarray:
    """Return the minimum chord distance from an endpoint of either segment to the other segment, or 0 if they cross."""
    distances, is_crossing = [], True
    for query, (a, b, p, q) in ((left, right), (right, left)):
        delta, chord = b - a, q - p
        orientations = [
            delta[:, 0] * (end[:, 1] - a[:, 1]) - delta[:, 1] * (end[:, 0] - a[:, 0])
            for end in query[:2]
        ]
        is_crossing &= (np.minimum(*orientations) < -1e-15) & (
            np.maximum(*orientations) > 1e-15
        )
        for endpoint in query[2:]:
            fraction = (
                _dot(endpoint - p, chord) / np.maximum(_dot(chord, chord), 1e-300)
            ).clip(0, 1)
            distances.append(
                _norm(endpoint - _to_cartesian(a + delta * fraction[:, None], radius))
            )
    return np.where(is_crossing, 0, np.min(distances, axis=0))


def _min_distances(
    trees: list[_SegmentHierarchy],
    pieces: list[np.ndarray],
    reach: float,
    touching: float,
    radius: float,
) -> np.ndarray:
    """Find each piece pair's minimum distance by branch and bound. Results are exact from ``touching`` to ``reach``."""
    distances = np.full(len(pieces[0]), np.inf)
    stack = [
        (np.arange(len(distances)), pieces, [len(tree.levels) - 1 for tree in trees])
    ]
    while stack:
        pair, (i, j), depths = stack.pop()
        left, right = (tree.levels[depth] for tree, depth in zip(trees, depths))
        np.minimum.at(
            distances, pair, _norm(left.vertex.take(i, 0) - right.vertex.take(j, 0))
        )
        separation = np.maximum(
            left.low.take(i, 0) - right.high.take(j, 0),
            right.low.take(j, 0) - left.high.take(i, 0),
        )
        is_candidate = (
            _norm(separation.clip(0)) - 2 * _MAX_SAGITTA_M
            <= distances[pair].clip(max=reach)
        ) & (distances[pair] >= touching)
        pair, nodes = pair[is_candidate], [i[is_candidate], j[is_candidate]]
        if not any(depths):
            np.minimum.at(
                distances,
                pair,
                _segment_distances(
                    *map(_SegmentHierarchy.segments, trees, nodes), radius
                ),
            )
            continue
        expand_side = int(depths[1] > depths[0])
        boxes = (left, right)[expand_side]
        parent, child_offset = expand_groups(boxes.count[nodes[expand_side]])
        pair, nodes = pair[parent], [node[parent] for node in nodes]
        nodes[expand_side] = boxes.first[nodes[expand_side]] + child_offset
        depths = [depth - (side == expand_side) for side, depth in enumerate(depths)]
        for start in range(0, len(pair), _PAIRS_PER_CHUNK):
            chunk = slice(start, start + _PAIRS_PER_CHUNK)
            stack.append((pair[chunk], [node[chunk] for node in nodes], depths))
    return distances


def piece_gaps(
    blocks: pa.Array,
    other_blocks: pa.Array,
    is_same_block: pa.Array,
    reach: float,
    touching: float,
    radius: float,
    fan: int,
) -> pa.Array:
    """Return the indices ``i`` and ``j`` of pieces in two blocks whose chord distance (``gap``) is within ``reach``.

    A piece lists the longitude and latitude of each segment's endpoints. If ``is_same_block``, each pair appears once.
    """
    trees = [_SegmentHierarchy(side, radius, fan) for side in (blocks, other_blocks)]
    pair_offsets = offsets(trees[0].per_block * trees[1].per_block)
    is_same_block = is_same_block.to_numpy(zero_copy_only=False)
    matches = []
    for start in range(0, pair_offsets[-1], _PAIRS_PER_CHUNK):
        pair = np.arange(start, min(start + _PAIRS_PER_CHUNK, pair_offsets[-1]))
        row = np.searchsorted(pair_offsets, pair, "right") - 1
        i, j = np.divmod(pair - pair_offsets[row], trees[1].per_block[row])
        row, i, j = np.compress(~is_same_block[row] | (i < j), (row, i, j), axis=1)
        pieces = [
            offsets(tree.per_block)[row] + piece_idx
            for tree, piece_idx in zip(trees, (i, j))
        ]
        gap = _min_distances(trees, pieces, reach, touching, radius)
        matches.append([values[gap <= reach] for values in (row, i, j, gap)])
    row, i, j, gap = map(np.concatenate, zip(*matches))
    return make_list_array(
        make_struct_array(i=i.astype(np.int32), j=j.astype(np.int32), gap=gap),
        np.bincount(row, minlength=len(is_same_block)),
    )
