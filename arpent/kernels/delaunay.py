"""Hulls and Voronoi regions of a bounded point set, using exact integer arithmetic for geometric predicates."""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arpent.kernels.arrays import distinct, expand_groups, offsets
from arpent.kernels.faces import PlanarSubdivision, ring_segments
from arpent.kernels.noding import SNAP_DISTANCE
from arpent.kernels.paths import (
    Paths,
    concat_paths,
    make_list_array,
    fields_to_numpy,
    read_paths,
    make_struct_array,
    flatten_lists,
    write_geometry,
)

# Maps each directed edge of a counter-clockwise triangle to the opposite vertex.
Triangles = dict[tuple[int, int], int]

# Tolerance well above the rounding error in the distance from a circumcircle to its tile boundary.
_MARGIN = 1e-12


def _to_integer_coords(
    x: np.ndarray, y: np.ndarray
) -> tuple[list[int], list[int], int]:
    """Return exact integer offsets from the first point, in units of ``1 / scale``, along with the scale."""
    ratios = [[value.as_integer_ratio() for value in axis.tolist()] for axis in (x, y)]
    scale = max(denominator for axis in ratios for _, denominator in axis)
    xs, ys = (
        [numerator * (scale // denominator) for numerator, denominator in axis]
        for axis in ratios
    )
    return [value - xs[0] for value in xs], [value - ys[0] for value in ys], scale


def _insertion_order(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Order points in random batches of growing size, each sorted in strips, to limit point location and flip costs."""
    batch = np.log2(np.random.default_rng(0).permutation(len(x)) + 1).astype(int) // 2
    strip = np.argsort(np.argsort(x, kind="stable")) * 2**batch // len(x)
    return np.lexsort((np.where(strip % 2, -y, y), strip, batch)).tolist()


def _triangulate(xs: list[int], ys: list[int], order: list[int]) -> Triangles:
    """Compute the Delaunay triangulation of distinct points (Bowyer, 1981; Watson, 1981)."""
    num_points = len(xs)
    # Place the super-triangle's vertices outside the circumcircle of any three input points.
    extent = 1000 * (max(map(abs, xs + ys)) + 1) ** 3
    xs = [*xs, -extent, extent, 0]
    ys = [*ys, -extent, -extent, extent]
    a, b, c = num_points, num_points + 1, num_points + 2
    apex = {(a, b): c, (b, c): a, (c, a): b}
    for point in order:
        px, py = xs[point], ys[point]
        if (xs[a] - px) * (ys[b] - py) < (ys[a] - py) * (xs[b] - px):
            a, b = b, a
        while True:
            c = apex[a, b]
            cx, cy = xs[c] - px, ys[c] - py
            if (xs[b] - px) * cy < (ys[b] - py) * cx:
                a = c
            elif cx * (ys[a] - py) < cy * (xs[a] - px):
                b = c
            else:
                break
        cavity_edges = [(a, b), (b, c), (c, a)]
        while cavity_edges:
            a, b = cavity_edges.pop()
            c = apex.get((b, a))
            if c is not None:
                ax = xs[a] - px
                ay = ys[a] - py
                bx = xs[b] - px
                by = ys[b] - py
                cx = xs[c] - px
                cy = ys[c] - py
                partial_det = (ax * ax + ay * ay) * (bx * cy - by * cx) + (
                    bx * bx + by * by
                ) * (cx * ay - cy * ax)
                if partial_det + (cx * cx + cy * cy) * (ax * by - ay * bx) < 0:
                    del apex[a, b], apex[b, a]
                    cavity_edges += (a, c), (c, b)
                    continue
            apex[a, b], apex[b, point], apex[point, a] = point, a, b
    return {
        (a, b): c
        for (a, b), c in apex.items()
        if a < num_points and b < num_points and c < num_points
    }


def _erode_boundary(
    apex: Triangles, length: dict[tuple[int, int], float], limit: float
) -> list[int]:
    """Remove boundary triangles, longest edge first, and return the remaining boundary (Duckham et al., 2008)."""
    next_vertex = {a: b for a, b in apex if (b, a) not in apex}
    queue = sorted((-length[edge], edge) for edge in next_vertex.items())
    while queue and -queue[0][0] > limit:
        a, b = heapq.heappop(queue)[1]
        opposite = apex[a, b]
        if opposite not in next_vertex:
            next_vertex[a], next_vertex[opposite] = opposite, b
            for edge in ((a, opposite), (opposite, b)):
                heapq.heappush(queue, (-length[edge], edge))
    ring = [min(next_vertex)]
    while len(ring) < len(next_vertex):
        ring.append(next_vertex[ring[-1]])
    return ring


def _hull_geometry(
    x: np.ndarray, y: np.ndarray, boundaries: list[np.ndarray]
) -> pa.Array:
    """Convert boundaries over sorted points to polygons, or to lines and points if they are degenerate."""
    vertex = np.concatenate(boundaries)
    sizes = np.array([len(boundary) for boundary in boundaries])
    rings = Paths(x[vertex], y[vertex], sizes, np.arange(len(sizes)))
    endpoints = np.column_stack(
        (
            np.minimum.reduceat(vertex, rings.starts),
            np.maximum.reduceat(vertex, rings.starts),
        )
    )
    lines = Paths(
        x[endpoints.ravel()], y[endpoints.ravel()], np.full(len(sizes), 2), rings.owner
    )
    span = np.hypot(np.diff(x[endpoints]), np.diff(y[endpoints])).ravel()
    is_degenerate = rings.signed_areas() <= np.minimum(SNAP_DISTANCE * span, 1e-15)
    return write_geometry(
        len(sizes),
        rings.take(~is_degenerate),
        None,
        lines.take(is_degenerate & (sizes > 1)),
        rings.take(sizes == 1),
    )


class _DelaunayMesh:
    """Delaunay triangulation of distinct points, with the ``length`` of every edge."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.x = x
        self.y = y
        self._exact = _to_integer_coords(x, y)
        self.apex = _triangulate(*self._exact[:2], _insertion_order(x, y))
        positions = list(zip(x.tolist(), y.tolist()))
        self.length = {
            (a, b): math.dist(positions[a], positions[b]) for a, b in self.apex
        }

    def centre(self, a: int, b: int) -> tuple[float, float]:
        """Return the circumcentre of the triangle on directed edge ``(a, b)``, relative to the mesh's first point."""
        (xs, ys, scale), c = self._exact, self.apex[a, b]
        bx = xs[b] - xs[a]
        by = ys[b] - ys[a]
        cx = xs[c] - xs[a]
        cy = ys[c] - ys[a]
        b2 = bx * bx + by * by
        c2 = cx * cx + cy * cy
        divisor = 2 * (bx * cy - by * cx)
        return (
            (xs[a] * divisor + cy * b2 - by * c2) / (divisor * scale),
            (ys[a] * divisor + bx * c2 - cx * b2) / (divisor * scale),
        )

    def survey(self, *tilings: Sequence[int]) -> tuple[np.ndarray, ...]:
        """Return each triangle's vertices, longest edge length, and circumcircle-to-tile clearance for each tiling.

        A tiling assigns each point a level. The point's tile has area ``2 ** level`` and is at most twice as wide as
        it is high.
        """
        triangles = np.array(
            [(a, b, c) for (a, b), c in self.apex.items() if a < b and a < c], int
        ).reshape(-1, 3)
        points = np.column_stack((self.x, self.y))
        centres = points[0] + np.array(
            [self.centre(a, b) for a, b, _ in triangles.tolist()]
        ).reshape(-1, 2)
        first_vertex = points[triangles[:, 0]]
        clearances = []
        for levels in tilings:
            tile_size = 2.0 ** ((np.asarray(levels)[triangles[:, :1]] + [1, 0]) // 2)
            tile_offset = centres - np.floor(first_vertex / tile_size) * tile_size
            clearances.append(
                np.minimum(tile_offset, tile_size - tile_offset).min(axis=1)
                - np.hypot(*(first_vertex - centres).T)
            )
        edges = points[triangles] - points[np.roll(triangles, 1, axis=1)]
        return triangles, np.hypot(*edges.T).max(axis=0), *clearances


def thin_tiles(
    tiles: pa.Array, tile_stats: pa.Array, levels: pa.Array, ratio: float
) -> pa.Array:
    """Return each tile's ``kept`` points and the ``shortest`` and ``longest`` confirmed Delaunay edge lengths so far.

    See ``arpent.operators.hulls`` for the algorithm and the per-tile statistics.
    """
    points, sizes = flatten_lists(tiles)
    all_x, all_y = fields_to_numpy(points, "x", "y")
    kept_indices, edge_extremes = [], []
    for start, size, stats, level in zip(
        offsets(sizes), sizes, tile_stats.to_pylist(), levels.to_pylist()
    ):
        mesh = _DelaunayMesh(all_x[start : start + size], all_y[start : start + size])
        triangles, max_lengths, clearance, prev_clearance = mesh.survey(
            [level] * size, stats["levels"]
        )
        longest = max_lengths[
            (clearance > _MARGIN) & (prev_clearance <= 2 * _MARGIN)
        ].max(initial=stats["longest"])
        edge_extremes.append(
            (min(mesh.length.values(), default=math.inf), stats["shortest"], longest)
        )
        limit, boundary = ratio * longest - _MARGIN, [
            (a, b) for a, b in mesh.apex if (b, a) not in mesh.apex
        ]
        stack = [(a, b) for a, b, _ in triangles[clearance <= 3 * _MARGIN].tolist()]
        stack += [edge for edge in boundary if mesh.length[edge] > limit]
        visited = set()
        while stack:
            if (edge := stack.pop()) not in visited:
                for a, b in (
                    edge,
                    (edge[1], mesh.apex[edge]),
                    (mesh.apex[edge], edge[0]),
                ):
                    visited.add((a, b))
                    # Another task may triangulate cocircular points differently, so keep their triangles together.
                    if (b, a) in mesh.apex and (
                        mesh.length[a, b] > limit
                        or mesh.centre(a, b) == mesh.centre(b, a)
                    ):
                        stack.append((b, a))
        kept_indices.append(
            start
            + np.array(sorted({a for a, _ in [*visited, *boundary]}) or range(size))
        )
    shortest, prev_shortest, longest = np.array(edge_extremes).T
    kept_points = make_list_array(
        points.take(np.concatenate(kept_indices)),
        np.array([len(indices) for indices in kept_indices]),
    )
    return make_struct_array(
        kept=kept_points, shortest=np.minimum(shortest, prev_shortest), longest=longest
    )


def concave_hulls(
    groups: pa.Array, group_stats: pa.Array, ratios: Sequence[float]
) -> pa.Array:
    """Compute one concave hull per ratio for each sorted list of distinct points. Only thinned lists have stats."""
    points, sizes = flatten_lists(groups)
    all_x, all_y = fields_to_numpy(points, "x", "y")
    boundaries = []
    for start, size, stats in zip(offsets(sizes), sizes, group_stats.to_pylist()):
        mesh = _DelaunayMesh(all_x[start : start + size], all_y[start : start + size])
        if not mesh.apex:
            boundaries += [start + np.unique([0, size - 1])] * len(ratios)
            continue
        shortest, longest = min(mesh.length.values()), max(mesh.length.values())
        if stats:
            _, max_lengths, prev_clearance = mesh.survey(stats["levels"])
            shortest = min(shortest, stats["shortest"])
            longest = max_lengths[prev_clearance <= 2 * _MARGIN].max(
                initial=stats["longest"]
            )
        limits = [
            shortest + ratio * (longest - shortest) if ratio < 1 else math.inf
            for ratio in ratios
        ]
        boundaries += [
            start + np.array(_erode_boundary(mesh.apex, mesh.length, limit))
            for limit in limits
        ]
    return make_list_array(
        _hull_geometry(all_x, all_y, boundaries), np.full(len(sizes), len(ratios))
    )


def _convex_hull_indices(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Return the convex hull vertex indices of sorted distinct points, using the monotone chain (Andrew, 1979)."""
    xs, ys, _ = _to_integer_coords(x, y)
    hull = []
    for sweep in (range(len(xs)), reversed(range(len(xs)))):
        chain = []
        for c in sweep:
            while len(chain) > 1:
                a, b = chain[-2:]
                if (xs[b] - xs[a]) * (ys[c] - ys[a]) > (ys[b] - ys[a]) * (
                    xs[c] - xs[a]
                ):
                    break
                chain.pop()
            chain.append(c)
        hull += chain[:-1]
    return hull or [0]


def _diameter(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the diameter of a convex ring by comparing each edge's endpoints with its antipodal vertices."""
    angle = np.arctan2(np.roll(y, -1) - y, np.roll(x, -1) - x)
    order = np.argsort(angle)
    antipodal = order[
        np.searchsorted(angle[order], angle - np.copysign(np.pi, angle)) % len(x)
    ]
    candidates = (antipodal + np.array([[-1], [0], [1]])) % len(x)
    return max(
        np.hypot(
            x[candidates] - np.roll(x, -end), y[candidates] - np.roll(y, -end)
        ).max()
        for end in (0, 1)
    )


def convex_hulls(groups: pa.Array) -> pa.Array:
    """Compute the convex hull (``geom``) and ``diameter`` of each sorted list of distinct points."""
    points, sizes = flatten_lists(groups)
    x, y = fields_to_numpy(points, "x", "y")
    hulls = []
    for start, size in zip(offsets(sizes), sizes):
        # Prefilter: a hull vertex must be a running minimum or maximum of y, scanning from the left or the right.
        group_y = y[start : start + size]
        running_extremes = [
            ufunc.accumulate(group_y[::step])[::step]
            for ufunc in (np.minimum, np.maximum)
            for step in (1, -1)
        ]
        candidates = start + np.flatnonzero((group_y == running_extremes).any(axis=0))
        hulls.append(candidates[_convex_hull_indices(x[candidates], y[candidates])])
    diameters = np.array([_diameter(x[hull], y[hull]) for hull in hulls])
    return make_struct_array(geom=_hull_geometry(x, y, hulls), diameter=diameters)


def _voronoi_boundaries(
    x: np.ndarray, y: np.ndarray, label_id: np.ndarray, reach: float
) -> Paths:
    """Return the Voronoi edges between sites with different labels, once per label, closing cells beyond ``reach``."""
    x = np.append(x, x[0] + 4 * reach * np.array([-1, -1, 1, 1]))
    y = np.append(y, y[0] + 4 * reach * np.array([-1, 1, -1, 1]))
    padded_ids = [*label_id.tolist(), -1, -1, -1, -1]
    mesh = _DelaunayMesh(x, y)
    edges = [
        (a, b)
        for a, b in mesh.apex
        if padded_ids[a] >= 0 and padded_ids[a] != padded_ids[b]
    ]
    endpoints = np.array(
        [(mesh.centre(a, b), mesh.centre(b, a)) for a, b in edges]
    ).reshape(-1, 2)
    return Paths(
        x[0] + endpoints[:, 0],
        y[0] + endpoints[:, 1],
        np.full(len(edges), 2),
        label_id[[a for a, _ in edges]],
    )


def territories(regions: pa.Array, site_lists: pa.Array) -> pa.Array:
    """Split each region into the Voronoi cells of its distinct sites, dissolved into a list of ``label`` and ``geom``."""
    sites, sizes = flatten_lists(site_lists)
    row = expand_groups(sizes)[0]
    x, y = fields_to_numpy(sites, "x", "y")
    labels = pc.struct_field(sites, "label")
    first_site, label_id = distinct(row, labels.dictionary_encode().indices.to_numpy())
    num_labels = len(first_site)
    site_offsets = offsets(sizes)

    rings = read_paths(regions, "polygons")
    reach = np.zeros(len(sizes))
    for owner, px, py in (
        (row, x, y),
        (rings.owner[rings.path_of_vertex], rings.x, rings.y),
    ):
        np.maximum.at(
            reach,
            owner,
            np.hypot(px - x[site_offsets[owner]], py - y[site_offsets[owner]]) + 1e-6,
        )
    boundaries = [
        _voronoi_boundaries(x[a:b], y[a:b], label_id[a:b], limit)
        for a, b, limit in zip(site_offsets, site_offsets[1:], reach)
    ]
    paths = concat_paths([rings._replace(owner=rings.owner + num_labels), *boundaries])
    segments = ring_segments(paths, np.append(row[first_site], np.arange(len(sizes))))
    edge_ends = np.arange(len(rings.x) + 1, len(paths.x), 2)
    segments.head[edge_ends] = edge_ends

    faces = PlanarSubdivision(segments)
    face, shape = faces.cover(paths.owner)
    is_assigned = (shape < num_labels) & np.isin(face, face[shape >= num_labels])
    owner = np.full(len(faces.face_job), -1)
    owner[face[is_assigned]] = shape[is_assigned]
    outline, is_shell, _ = faces.outline(owner)
    labelled_geoms = make_struct_array(
        label=labels.take(first_site),
        geom=write_geometry(num_labels, outline, is_shell),
    )
    return make_list_array(
        labelled_geoms, np.bincount(row[first_site], minlength=len(sizes))
    )
