"""Brute-force reference implementations of the geometry jobs. They share no code with the library."""

import itertools
import math
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np

_GAUSS_NODES, _GAUSS_WEIGHTS = np.polynomial.legendre.leggauss(16)


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def polygon_wkt(*rings):
    return (
        "POLYGON("
        + ",".join("(" + ",".join(f"{x} {y}" for x, y in ring) + ")" for ring in rings)
        + ")"
    )


def _vertices(text):
    return [tuple(map(float, pair.split())) for pair in text.split(",")]


def parse_polygons(wkt):
    """Parse well-formed WKT into polygons, each a list of closed rings."""
    sections = re.findall(
        r"POLYGON([^GLMP]*)", (wkt or "").upper().replace("EMPTY", "")
    )
    bodies = re.findall(r"\(\s*((?:\([^()]*\)[\s,]*)+)\)", "".join(sections))
    return [
        [_vertices(ring) for ring in re.findall(r"\(([^()]*)\)", body)]
        for body in bodies
    ]


def rings_of(wkt):
    return [ring for polygon in parse_polygons(wkt) for ring in polygon]


def ring_edges(rings):
    return [(a, b) for ring in rings for a, b in itertools.pairwise(ring) if a != b]


def area_by_covering_set(shapes):
    """Map each set of shape indices to the area covered by exactly those shapes, using slab decomposition."""
    edges = [
        (*min(a, b), *max(a, b), n)
        for n, rings in enumerate(shapes)
        for a, b in ring_edges(rings)
        if a[0] != b[0]
    ]
    areas = defaultdict(float)
    if not edges:
        return areas
    x0, y0, x1, y1, shape_ids = np.array(sorted(edges), dtype=float).T.copy()
    slope = (y1 - y0) / (x1 - x0)
    slab_bounds = {*x0, *x1}
    for i, end in enumerate(np.searchsorted(x0, x1)):
        with np.errstate(all="ignore"):
            x = x0[i] + (y0[i:end] + slope[i:end] * (x0[i] - x0[i:end]) - y0[i]) / (
                slope[i] - slope[i:end]
            )
        slab_bounds.update(x[(x > x0[i:end]) & (x < np.minimum(x1[i:end], x1[i]))])
    active_edges = np.empty(0, dtype=int)
    next_edge = 0
    for left, right in itertools.pairwise(sorted(map(float, slab_bounds))):
        new_edges = np.arange(
            next_edge, next_edge := np.searchsorted(x0, left, "right")
        )
        active_edges = np.append(active_edges[x1[active_edges] > left], new_edges)
        heights = y0[active_edges] + slope[active_edges] * (
            left - x0[active_edges] + (right - left) / 2
        )
        order = np.argsort(heights)
        covering_set = frozenset()
        for shape_id, gap in zip(
            shape_ids[active_edges][order].astype(int).tolist(),
            np.diff(heights[order]).tolist(),
        ):
            covering_set ^= {shape_id}
            if covering_set and gap:
                areas[covering_set] += gap * (right - left)
    return areas


def area(*shapes):
    return sum(area_by_covering_set(shapes).values())


def perimeter(rings):
    return sum(math.dist(a, b) for a, b in ring_edges(rings))


def cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _is_on_segment(point, a, b):
    return min(a, b) <= point <= max(a, b) and cross_product(a, b, point) == 0


def _has_odd_crossings(point, edges):
    upward_edges = (sorted(edge, key=lambda endpoint: endpoint[1]) for edge in edges)
    return (
        sum(
            a[1] <= point[1] < b[1] and cross_product(a, b, point) > 0
            for a, b in upward_edges
        )
        % 2
        == 1
    )


def _exact(point):
    return int(point[0] * 2**150), int(point[1] * 2**150)


def distances_to_rings(points, rings):
    """Return the distance from each point to the nearest ring."""
    x, y = np.array(points, dtype=float).reshape(-1, 2).T
    min_distances = np.full(len(x), np.inf)
    for (x0, y0), (x1, y1) in ring_edges(rings):
        t = np.clip(
            ((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0))
            / ((x1 - x0) ** 2 + (y1 - y0) ** 2),
            0,
            1,
        )
        min_distances = np.minimum(
            min_distances, np.hypot(x - x0 - t * (x1 - x0), y - y0 - t * (y1 - y0))
        )
    return min_distances


def points_in_rings(points, rings):
    """Return a mask of the points inside the rings under the even-odd rule, excluding boundary points."""
    points = np.array(points, dtype=float).reshape(-1, 2)
    x, y = points.T
    inside = np.zeros(len(x), dtype=bool)
    for (x0, y0), (x1, y1) in ring_edges(rings):
        if x0 != x1:
            inside ^= ((x0 <= x) != (x1 <= x)) & (
                y < y0 + (x - x0) / (x1 - x0) * (y1 - y0)
            )
    inside[inside] = distances_to_rings(points[inside], rings) > 1e-13
    return inside


def is_valid(polygons):
    """Check the OGC validity of a multipolygon using exact arithmetic."""
    rings = [
        (n, ring_edges([list(map(_exact, ring))]))
        for n, polygon in enumerate(polygons)
        for ring in polygon
    ]
    if any(len(edges) < 3 for _, edges in rings):
        return False
    edges = sorted(
        (*sorted(edge), r, i)
        for r, (_, ring) in enumerate(rings)
        for i, edge in enumerate(ring)
    )
    touch_points = defaultdict(set)
    for start, (a, b, r, i) in enumerate(edges):
        for c, d, s, j in itertools.takewhile(
            lambda edge, end=b: edge[0] <= end, edges[start + 1 :]
        ):
            if max(a[1], b[1]) < min(c[1], d[1]) or max(c[1], d[1]) < min(a[1], b[1]):
                continue
            shared_points = {p for p in (a, b) if _is_on_segment(p, c, d)} | {
                p for p in (c, d) if _is_on_segment(p, a, b)
            }
            if len(shared_points) > 1 or (
                cross_product(a, b, c) * cross_product(a, b, d) < 0
                and cross_product(c, d, a) * cross_product(c, d, b) < 0
            ):
                return False
            if shared_points and r == s and abs(i - j) not in (1, len(rings[r][1]) - 1):
                return False
            if shared_points and r != s:
                touch_points[shared_points.pop()] |= {r, s}
    return _interiors_connected(rings, touch_points) and _is_properly_nested(
        rings, touch_points
    )


def _interiors_connected(rings, touch_points):
    parent = {}
    for point, ring_ids in touch_points.items():
        for r in ring_ids:
            roots = [r, (rings[r][0], point)]
            for k in (0, 1):
                while roots[k] in parent:
                    roots[k] = parent[roots[k]]
            if roots[0] == roots[1]:
                return False
            parent[roots[0]] = roots[1]
    return True


def _is_properly_nested(rings, touch_points):
    enclosing_rings, shells = [], {}
    for r, (n, edges) in enumerate(rings):
        noded_edges = [
            sorted({a, b, *(p for p in touch_points if _is_on_segment(p, a, b))})
            for a, b in edges
        ]
        segments = [
            segment for nodes in noded_edges for segment in itertools.pairwise(nodes)
        ]
        segments = segments[:1] + [
            (a, b) for a, b in segments if a in touch_points or b in touch_points
        ]
        midpoints = [((a[0] + b[0]) // 2, (a[1] + b[1]) // 2) for a, b in segments]
        enclosing_sets = {
            frozenset(
                s
                for s, (_, other) in enumerate(rings)
                if s != r and _has_odd_crossings(m, other)
            )
            for m in midpoints
        }
        enclosing_rings.append(enclosing_sets.pop())
        is_shell = shells.setdefault(n, r) == r
        if enclosing_sets or (
            len(enclosing_rings[r]) % 2
            if is_shell
            else enclosing_rings[r] != enclosing_rings[shells[n]] | {shells[n]}
        ):
            return False
    return True


def delaunay_triangles(points):
    """Compute the Delaunay triangulation by expanding edge by edge from the closest pair of points."""
    exact_points = [_exact(point) for point in points]
    a, b = min(
        itertools.combinations(range(len(points)), 2),
        key=lambda pair: math.dist(*(points[i] for i in pair)),
    )
    pending_edges, triangles = [(a, b), (b, a)], set()
    while pending_edges:
        a, b = pending_edges.pop()
        p, q = exact_points[a], exact_points[b]
        cotangents = [
            (
                Fraction(
                    (p[0] - r[0]) * (q[0] - r[0]) + (p[1] - r[1]) * (q[1] - r[1]), cross
                ),
                c,
            )
            for c, r in enumerate(exact_points)
            if (cross := cross_product(p, q, r)) > 0
        ]
        if (
            cotangents
            and (triangle := frozenset((a, b, c := min(cotangents)[1])))
            not in triangles
        ):
            triangles.add(triangle)
            pending_edges += [(a, c), (c, b)]
    return triangles


def concave_hull_area(points, ratio):
    points = sorted(set(points))
    triangles = delaunay_triangles(points) if len(points) > 2 else set()
    edge_lengths = {
        t - {c}: math.dist(*(points[i] for i in t - {c})) for t in triangles for c in t
    }
    while triangles and ratio < 1:
        threshold = min(edge_lengths.values()) + ratio * (
            max(edge_lengths.values()) - min(edge_lengths.values())
        )
        opposite_vertices = defaultdict(list)
        for triangle in triangles:
            for vertex in triangle:
                opposite_vertices[triangle - {vertex}].append(vertex)
        hull_edges = {
            edge: vertices[0]
            for edge, vertices in opposite_vertices.items()
            if len(vertices) == 1
        }
        hull_vertices = set().union(*hull_edges)
        removable = [
            edge
            for edge, vertex in hull_edges.items()
            if edge_lengths[edge] > threshold and vertex not in hull_vertices
        ]
        if not removable:
            break
        edge = max(removable, key=edge_lengths.get)
        triangles.remove(edge | {hull_edges[edge]})
    return sum(
        abs(cross_product(*(points[i] for i in triangle))) / 2 for triangle in triangles
    )


def dbscan(points, radius, min_points):
    """Run DBSCAN on all pairwise distances and return (role, smallest core point in the cluster) per point."""
    xy = np.array(points, dtype=float)
    adjacency = np.array([np.hypot(*(xy - point).T) <= radius for point in xy])
    core_mask = adjacency.sum(axis=1) >= min_points
    seeds = [None] * len(points)
    for seed_index in sorted(np.flatnonzero(core_mask), key=points.__getitem__):
        if seeds[seed_index] is None:
            members = adjacency[seed_index]
            while (
                expanded := adjacency[members & core_mask].any(axis=0)
            ).sum() > members.sum():
                members = expanded
            for member in np.flatnonzero(members):
                seeds[member] = seeds[member] or points[seed_index]
    return [
        ("core" if is_core else "border" if seed else "noise", seed)
        for is_core, seed in zip(core_mask, seeds)
    ]


def great_circle_distance(lon, lat, other_lon, other_lat):
    lon, lat, other_lon, other_lat = map(np.radians, (lon, lat, other_lon, other_lat))
    haversine = (
        np.sin((lat - other_lat) / 2) ** 2
        + np.cos(lat) * np.cos(other_lat) * np.sin((lon - other_lon) / 2) ** 2
    )
    return 2 * 6_371_008.8 * np.arcsin(np.sqrt(haversine))


def project(lon, lat, crs):
    """Project lon/lat to metres using Snyder (1987). Transverse Mercator is only accurate near the central meridian."""
    a = crs["semi_major_axis"] * crs["scale_factor"]
    flattening = 1 / crs["inverse_flattening"]
    e2 = flattening * (2 - flattening)
    phi = math.radians(lat)
    phi0 = math.radians(crs["origin_lat"])
    delta_lon = math.radians(lon - crs["origin_lon"])

    def m(angle):
        return math.cos(angle) / math.sqrt(1 - e2 * math.sin(angle) ** 2)

    def t(angle):
        e_sin = math.sqrt(e2) * math.sin(angle)
        return math.tan(math.pi / 4 - angle / 2) / ((1 - e_sin) / (1 + e_sin)) ** (
            math.sqrt(e2) / 2
        )

    if crs["projection"] == "lambert_conformal_conic":
        phi1 = math.radians(crs["parallel_1"])
        phi2 = math.radians(crs["parallel_2"])
        n = math.log(m(phi1) / m(phi2)) / math.log(t(phi1) / t(phi2))
        rho, rho0 = (
            a * m(phi1) / n * (t(angle) / t(phi1)) ** n for angle in (phi, phi0)
        )
        x = rho * math.sin(n * delta_lon)
        y = rho0 - rho * math.cos(n * delta_lon)
    else:
        angles = phi0 + (_GAUSS_NODES + 1) / 2 * (phi - phi0)
        meridian_arc = (
            (phi - phi0)
            / 2
            * (1 - e2)
            * float(_GAUSS_WEIGHTS @ (1 - e2 * np.sin(angles) ** 2) ** -1.5)
        )
        g = e2 / (1 - e2)
        nu = m(phi) / math.cos(phi)
        w = delta_lon * math.cos(phi)
        k, c = math.tan(phi) ** 2, g * math.cos(phi) ** 2
        x = (
            a
            * nu
            * (
                w
                + (1 - k + c) * w**3 / 6
                + (5 - 18 * k + k * k + 72 * c - 58 * g) * w**5 / 120
            )
        )
        northing_series = (
            w**2 / 2
            + (5 - k + 9 * c + 4 * c * c) * w**4 / 24
            + (61 - 58 * k + k * k + 600 * c - 330 * g) * w**6 / 720
        )
        y = a * (meridian_arc + nu * math.tan(phi) * northing_series)
    return crs["false_easting"] + x, crs["false_northing"] + y


class BoxIndex:
    """Bounding-box index for finding the WKT polygons that may intersect a query geometry."""

    def __init__(self, wkts):
        self.wkts = [wkt for wkt in wkts if rings_of(wkt)]
        self.boxes = np.array([self._box(wkt) for wkt in self.wkts]).reshape(-1, 2, 2)

    @staticmethod
    def _box(wkt):
        vertices = np.concatenate(rings_of(wkt))
        return vertices.min(axis=0) - 1e-9, vertices.max(axis=0) + 1e-9

    def around(self, wkt):
        if not rings_of(wkt):
            return []
        low, high = self._box(wkt)
        return list(
            itertools.compress(
                self.wkts,
                ((self.boxes[:, 0] <= high) & (self.boxes[:, 1] >= low)).all(axis=1),
            )
        )


def shared_border_lengths(rings_by_key):
    """Return the shared border length for each pair of keys, omitting lengths below 1e-6."""
    edges = sorted(
        (*min(edge), *max(edge), key)
        for key, rings in rings_by_key.items()
        for edge in ring_edges(rings)
    )
    a, b = (
        np.array([complex(*edge[start : start + 2]) for edge in edges])
        for start in (0, 2)
    )
    lengths = defaultdict(float)
    for i, end in enumerate(np.searchsorted(a.real, b.real + 1e-10)):
        length = abs(b[i] - a[i])
        p, q = (
            (endpoints[i + 1 : end] - a[i]) * length / (b[i] - a[i])
            for endpoints in (a, b)
        )
        overlap = abs(p.real.clip(0, length) - q.real.clip(0, length))
        for j in np.flatnonzero(
            (np.maximum(abs(p.imag), abs(q.imag)) < 1e-10) & (overlap > 0)
        ):
            lengths[tuple(sorted((edges[i][4], edges[i + 1 + j][4])))] += overlap[j]
    return {
        pair: length
        for pair, length in lengths.items()
        if pair[0] != pair[1] and length >= 1e-6
    }


def unproject(x, y, crs, initial_guess=None):
    """Convert projected coordinates in metres to lon/lat by iteratively inverting ``project``."""
    lon, lat = (
        initial_guess
        if initial_guess and math.dist(project(*initial_guess, crs), (x, y)) < 1e5
        else (crs["origin_lon"], crs["origin_lat"])
    )
    while math.dist(projected := project(lon, lat, crs), (x, y)) > 1e-5:
        lon = lon + (x - projected[0]) / 111_000 / math.cos(math.radians(lat))
        lat = lat + (y - projected[1]) / 111_000
    return lon, lat


def parse_vertices(wkt):
    return [
        (float(x), float(y))
        for x, y in re.findall(r"([-+.\d]\S*)\s+([-+.\d][^\s,)]*)", wkt)
    ]


def _is_ring(path):
    return len(path) >= 4 and path[0] == path[-1]


_GEOMETRY_VALIDATORS = {
    "Point": lambda coords: len(coords) == 1,
    "LineString": lambda coords: len(coords) >= 2,
    "Polygon": lambda coords: all(map(_is_ring, coords)),
    "MultiPoint": bool,
    "MultiLineString": lambda coords: min(map(len, coords)) >= 2,
    "MultiPolygon": lambda coords: all(map(_is_ring, itertools.chain(*coords))),
    "GeometryCollection": bool,
}


def parse_wkt(wkt):
    """Parse WKT into a GeoJSON geometry by recursive descent. Return None if it is malformed."""
    tokens = re.findall(r"[(),]|[^\s(),]+", (wkt or "").upper())[::-1]

    def parse_element():
        if tokens[-1].isalpha():
            geom_type = {name.upper(): name for name in _GEOMETRY_VALIDATORS}[
                tokens.pop()
            ]
            body = [] if tokens[-1] == "EMPTY" and tokens.pop() else parse_element()
            if body and not _GEOMETRY_VALIDATORS[geom_type](body):
                raise ValueError(geom_type)
            if body and geom_type.endswith("Point"):
                body = np.reshape(body, 2 if geom_type == "Point" else (-1, 2)).tolist()
            return {
                "type": geom_type,
                (
                    "geometries" if geom_type == "GeometryCollection" else "coordinates"
                ): body,
            }
        if tokens[-1] != "(":
            return [float(tokens.pop()), float(tokens.pop())]
        elements = []
        while (delimiter := tokens.pop()) != ")":
            if delimiter != ("," if elements else "("):
                raise ValueError(delimiter)
            elements.append(parse_element())
        return elements

    try:
        geometry = parse_element()
    except (LookupError, ValueError):
        return None
    return None if tokens else geometry
