"""Build faces from noded segments, find the shapes that cover them, and dissolve selected faces into polygons."""

import itertools
from collections.abc import Iterator

import numpy as np

from arpent.kernels.arrays import (
    find_cycle_minima,
    decompose_cycles,
    expand_groups,
    offsets,
    flag_run_starts,
)
from arpent.kernels.noding import (
    Segments,
    node_segments,
    snap_distances,
    undirected_edges,
)
from arpent.kernels.paths import Paths

_PAIRS_PER_CHUNK = 1 << 18


def ring_segments(rings: Paths, job_of_owner: np.ndarray) -> Segments:
    """Convert rings to segments, using the ring index as each segment's source."""
    ring = rings.path_of_vertex
    return Segments(
        job_of_owner[rings.owner][ring],
        rings.x,
        rings.y,
        np.arange(len(ring)),
        rings.next_in_ring,
        ring,
    )


class PlanarSubdivision:
    """A planar subdivision. Edge ``e`` has half-edges (sides) ``2e`` and ``2e + 1``, each with its face on the left.

    Every cycle of half-edges counts as a face, so a region with a hole is two faces: its outer boundary, with a
    positive area, and the hole's boundary, with a negative one.
    """

    def __init__(self, segments: Segments):
        self.segments = node_segments(segments)
        self.job, self.x, self.y = self.segments[:3]
        self._snap = snap_distances(self.segments)
        low, high, edge_of = undirected_edges(self.segments)
        has_length = low != high
        self.edge_of_segment = np.where(has_length, np.cumsum(has_length) - 1, -1)[
            edge_of
        ]
        self.origin = np.column_stack((low[has_length], high[has_length])).ravel()

        half_edges = np.arange(len(self.origin))
        target = self.origin[half_edges ^ 1]
        angle = np.arctan2(
            self.y[target] - self.y[self.origin], self.x[target] - self.x[self.origin]
        )
        self._spoke = np.empty_like(half_edges)
        self._spoke[np.lexsort((angle, self.origin))] = half_edges
        self.degree = np.bincount(self.origin, minlength=len(self.x))
        self._first_spoke = offsets(self.degree)

        cycle_id = find_cycle_minima(
            self._successors(half_edges, np.zeros_like(half_edges))
        )
        self._first_side, self.face_of_side = np.unique(cycle_id, return_inverse=True)
        self.face_job = self.job[self.origin[self._first_side]]

    def _successors(
        self, half_edges: np.ndarray, group: np.ndarray, leftmost: bool = True
    ) -> np.ndarray:
        """Return the index in ``half_edges`` of each half-edge's successor: the sharpest turn within its group."""
        group_offset = group * len(self.origin)
        order = np.argsort(group_offset + self._spoke[half_edges])
        sorted_keys = (group_offset + self._spoke[half_edges])[order]
        target = self.origin[half_edges ^ 1]
        first = np.searchsorted(sorted_keys, group_offset + self._first_spoke[target])
        end = np.searchsorted(sorted_keys, group_offset + self._first_spoke[target + 1])
        twin_idx = np.searchsorted(
            sorted_keys, group_offset + self._spoke[half_edges ^ 1]
        )
        return order[
            (
                np.where(twin_idx > first, twin_idx, end) - 1
                if leftmost
                else np.where(twin_idx < end, twin_idx, first)
            )
        ]

    def _beside(
        self, half_edges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a probe point just left of each half-edge. Noding leaves enough clearance to keep it in the face."""
        a = self.origin[half_edges]
        b = self.origin[half_edges ^ 1]
        dx = self.x[b] - self.x[a]
        dy = self.y[b] - self.y[a]
        shift = self._snap[self.job[a]] / 4 / np.hypot(dx, dy)
        return (
            self.job[a],
            self.x[a] + dx / 2 - dy * shift,
            self.y[a] + dy / 2 + dx * shift,
        )

    def _passing_below(
        self, probes: tuple[np.ndarray, ...], edge: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (probe, index into ``edge``) pairs for every edge that passes below a probe.

        These pairs can far outnumber the edges, so they are yielded in chunks. A probe never spans two chunks.
        """
        job, x, y = probes
        order = np.lexsort((x, job))
        # NumPy orders complex numbers by their real part first, so they work as a composite search key.
        keys = (job + 1j * x)[order]
        vertex_rank = np.searchsorted(keys, self.job + 1j * self.x)
        a = self.origin[2 * edge]
        b = self.origin[2 * edge + 1]
        first, end = vertex_rank[a], vertex_rank[b]
        edges_per_probe = np.cumsum(
            np.bincount(first, minlength=len(x) + 1)
            - np.bincount(end, minlength=len(x) + 1)
        )
        chunk_starts = np.flatnonzero(
            flag_run_starts(
                np.cumsum(edges_per_probe) // max(_PAIRS_PER_CHUNK, len(edge))
            )
        )
        for start, stop in itertools.pairwise([*chunk_starts, len(x)]):
            edge_idx, offset = expand_groups(
                end.clip(start, stop) - first.clip(start, stop)
            )
            probe = order[first[edge_idx].clip(start) + offset]
            p = a[edge_idx]
            q = b[edge_idx]
            is_below = (self.x[q] - self.x[p]) * (y[probe] - self.y[p]) > (
                self.y[q] - self.y[p]
            ) * (x[probe] - self.x[p])
            yield probe[is_below], edge_idx[is_below]

    def _enclosed(
        self, probes: tuple[np.ndarray, ...], edge: np.ndarray, shape: np.ndarray
    ):
        """Return sorted (probe, shape) pairs where an odd number of the shape's edges pass below the probe."""
        num_shapes = shape.max(initial=0) + 1
        odd_pairs = []
        for probe, edge_idx in self._passing_below(probes, edge):
            pairs, crossings = np.unique(
                probe * num_shapes + shape[edge_idx], return_counts=True
            )
            odd_pairs.append(pairs[crossings % 2 == 1])
        return np.divmod(np.sort(np.concatenate(odd_pairs)), num_shapes)

    def windings(self, weight_of_source: np.ndarray) -> np.ndarray:
        """Compute each face's counter-clockwise winding number, weighting segments by their source."""
        has_length = self.edge_of_segment >= 0
        segments = self.segments
        signed_weights = (
            weight_of_source[segments.source] * np.sign(segments.head - segments.tail)
        )[has_length]
        crossings = self._passing_below(
            self._beside(self._first_side), self.edge_of_segment[has_length]
        )
        return sum(
            np.bincount(face, signed_weights[edge_idx], len(self.face_job))
            for face, edge_idx in crossings
        )

    def cover(self, shape_of_source: np.ndarray, vertices: np.ndarray | None = None):
        """Return sorted (face, shape) containment pairs by the even-odd rule, or such pairs for isolated ``vertices``.

        Sources beyond the end of ``shape_of_source`` are lines and points, which enclose nothing.
        """
        is_boundary = (self.edge_of_segment >= 0) & (
            self.segments.source < len(shape_of_source)
        )
        if vertices is None:
            probes = self._beside(self._first_side)
        else:
            probes = self.job[vertices], self.x[vertices], self.y[vertices]
        return self._enclosed(
            probes,
            self.edge_of_segment[is_boundary],
            shape_of_source[self.segments.source[is_boundary]],
        )

    def signed_areas(self) -> np.ndarray:
        anchor = self.origin[self._first_side][self.face_of_side]
        a = self.origin
        b = self.origin[np.arange(len(self.origin)) ^ 1]
        x, y = self.x, self.y
        cross_products = (x[a] - x[anchor]) * (y[b] - y[anchor]) - (
            y[a] - y[anchor]
        ) * (x[b] - x[anchor])
        return np.bincount(self.face_of_side, cross_products, len(self.face_job)) / 2

    def outline(
        self, owner_of_face: np.ndarray
    ) -> tuple[Paths, np.ndarray, np.ndarray]:
        """Dissolve each owner's faces into valid polygons, skipping faces whose owner is -1.

        Returns the rings, a mask of the shells, and each half-edge's ring index (-1 if none). Shells run
        counter-clockwise and holes clockwise, each starting at its smallest vertex, and polygons are sorted.
        """
        owner = owner_of_face[self.face_of_side]
        half_edges = np.flatnonzero(
            (owner >= 0) & (owner != owner[np.arange(len(owner)) ^ 1])
        )
        half_edges = half_edges[np.argsort(self._spoke[half_edges])]
        # Left turns separate parts that touch at a point. Right turns then separate a hole that touches its shell.
        cycle_id = find_cycle_minima(self._successors(half_edges, owner[half_edges]))
        order, sizes = decompose_cycles(
            self._successors(half_edges, cycle_id, leftmost=False)
        )
        half_edges = half_edges[order]
        first_half_edge = half_edges[offsets(sizes)[:-1]]
        rings = Paths(
            self.x[self.origin[half_edges]],
            self.y[self.origin[half_edges]],
            sizes,
            owner[first_half_edge],
        )
        ring = rings.path_of_vertex
        area = rings.signed_areas()

        holes = np.flatnonzero(area < 0)
        on_shell = area[ring] > 0
        probe, shell = self._enclosed(
            self._beside(first_half_edge[holes]),
            half_edges[on_shell] >> 1,
            ring[on_shell],
        )
        same_owner = rings.owner[holes[probe]] == rings.owner[shell]
        hole = holes[probe][same_owner]
        shell = shell[same_owner]
        by_area = np.lexsort((area[shell], hole))
        innermost = by_area[flag_run_starts(hole[by_area])]
        polygon = np.arange(len(sizes))
        polygon[hole[innermost]] = shell[innermost]

        order = np.lexsort((area < 0, polygon, rings.owner))
        ring_of_half_edge = np.full(len(owner), -1)
        ring_of_half_edge[half_edges] = np.argsort(order)[ring]
        return rings.take(order), area[order] > 0, ring_of_half_edge
