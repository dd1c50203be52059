"""Constructors and planar measures for geometry columns. Areas and centroids require valid polygons."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from arpent.functions.binding import let_sql
from arpent.schemas import GEOMETRY, WGS84

EARTH_RADIUS_M = 6_371_008.8


def xy_sql(x: str, y: str) -> str:
    return f"named_struct('x', {x}, 'y', {y})"


def geometry_sql(
    kind: str,
    points: str = "array()",
    lines: str = "array()",
    polygons: str = "array()",
    layout: str = "NULL",
    srid: int = WGS84,
) -> str:
    return f"CAST(struct({kind}, {srid}, {points}, {lines}, {polygons}, {layout}) AS {GEOMETRY.simpleString()})"


def make_compact_point(lon: str, lat: str) -> Column:
    """Build a compact (x, y, srid) point for large tables, or null if either coordinate is null."""
    return expr(
        f"IF({lon} IS NULL OR {lat} IS NULL, NULL, named_struct('x', {lon}, 'y', {lat}, 'srid', {WGS84}))"
    )


def make_point(lon: str, lat: str) -> Column:
    point = geometry_sql("'Point'", points=f"array({xy_sql(lon, lat)})")
    return expr(f"IF({lon} IS NULL OR {lat} IS NULL, NULL, {point})")


def collect_points(lon: str, lat: str) -> Column:
    """Aggregate a group's positions into a MultiPoint, keeping duplicates. Return null if there are none."""
    positions = f"sort_array(collect_list(IF({lon} IS NULL OR {lat} IS NULL, NULL, {xy_sql(lon, lat)})))"
    multipoint = geometry_sql("'MultiPoint'", points="positions")
    return expr(
        let_sql(
            {"positions": positions}, f"IF(size(positions) = 0, NULL, {multipoint})"
        )
    )


def make_polygon(rings: str) -> Column:
    return expr(geometry_sql("'Polygon'", polygons=f"array({rings})"))


def make_rectangle(left: str, bottom: str, right: str, top: str) -> Column:
    corners = [
        (left, bottom),
        (right, bottom),
        (right, top),
        (left, top),
        (left, bottom),
    ]
    return make_polygon(
        f"array(array({', '.join(xy_sql(*corner) for corner in corners)}))"
    )


def geometry_hash(geom: str = "geom") -> Column:
    """Compute a 128-bit hash that is equal for identical geometries."""
    # Spark hashes only the flattened values, so include the array lengths to capture the nesting.
    line_sizes = f"transform({geom}.lines, line -> size(line))"
    ring_sizes = f"transform({geom}.polygons, rings -> transform(rings, ring -> size(ring)) || array(0))"
    hashes = (
        f"lpad(hex(xxhash64({seed}, {geom}, {line_sizes}, {ring_sizes})), 16, '0')"
        for seed in (1, 2)
    )
    return expr(f"unhex({' || '.join(hashes)})")


def has_polygons(geom: str = "geom") -> Column:
    return expr(f"size({geom}.polygons) > 0")


def is_empty_sql(geom: str = "geom") -> str:
    return f"size({geom}.points) + size({geom}.lines) + size({geom}.polygons) = 0"


def geometry_status(geom: str = "geom") -> Column:
    return expr(
        f"CASE WHEN {geom} IS NULL THEN 'null' WHEN {is_empty_sql(geom)} THEN 'empty' ELSE 'present' END"
    )


def vertices_sql(geom: str = "geom") -> str:
    return f"concat({geom}.points, flatten({geom}.lines), flatten(flatten({geom}.polygons)))"


def paths_sql(geom: str = "geom") -> str:
    """Return all rings and lines, plus each point as a zero-length line."""
    return f"flatten({geom}.polygons) || {geom}.lines || transform({geom}.points, point -> array(point, point))"


def first_vertex(geom: str = "geom") -> Column:
    """Return the first vertex in serialization order, or null if there are no vertices."""
    return expr(
        f"""CASE regexp_extract({geom}.layout, '([012])') WHEN '1' THEN {geom}.lines[0][0]
        WHEN '2' THEN {geom}.polygons[0][0][0] ELSE get({vertices_sql(geom)}, 0) END"""
    )


def vertex_count(geom: str = "geom") -> Column:
    """Count all vertices, including the closing vertex of each ring."""
    return expr(f"array_size({vertices_sql(geom)})")


def bbox_sql(vertices: str) -> str:
    return (
        f"named_struct('min_x', array_min({vertices}.x), 'min_y', array_min({vertices}.y), "
        f"'max_x', array_max({vertices}.x), 'max_y', array_max({vertices}.y))"
    )


def bbox_columns(vertices: str, x: str = "lon", y: str = "lat") -> list[Column]:
    """Return the bounding box of the vertices as columns ``min_<x>``, ``min_<y>``, ``max_<x>`` and ``max_<y>``."""
    return [
        expr(f"array_{bound}({vertices}.{axis}) AS {bound}_{name}")
        for bound in ("min", "max")
        for axis, name in (("x", x), ("y", y))
    ]


def array_sum_sql(items: str, item: str, term: str) -> str:
    return f"aggregate({items}, 0D, (total, {item}) -> total + ({term}))"


def sum_over_segments_sql(ring: str, term: str) -> str:
    """Sum ``term`` over a ring's segments, each from ``{a}`` to ``{b}``; ``{o}`` is the ring's first vertex."""
    segment_term = term.format(a=f"{ring}[i - 1]", b=f"{ring}[i]", o=f"{ring}[0]")
    return array_sum_sql(f"sequence(1, size({ring}) - 1)", "i", segment_term)


_PLANAR_AREA_TERM = "({a}.x - {b}.x) * (({a}.y - {o}.y) + ({b}.y - {o}.y)) / 2"
_SPHERICAL_AREA_TERM = (
    "radians({a}.x - {b}.x) * (sin(radians({a}.y + {b}.y) / 2) "
    "* coalesce(try_divide(sin(radians({b}.y - {a}.y) / 2), radians({b}.y - {a}.y) / 2), 1) - sin(radians({o}.y)))"
)


def _shell_minus_holes_sql(measure: str) -> str:
    """Evaluate ``measure`` for each ``ring`` in the polygon ``rings`` and subtract the holes from the shell."""
    return array_sum_sql(
        f"transform(rings, (ring, place) -> IF(place = 0, 1, -1) * {measure})",
        "signed",
        "signed",
    )


_RING_AREA = f"abs({sum_over_segments_sql('ring', _PLANAR_AREA_TERM)})"
_POLYGON_AREA = _shell_minus_holes_sql(_RING_AREA)


def area(geom: str = "geom") -> Column:
    return expr(array_sum_sql(f"{geom}.polygons", "rings", _POLYGON_AREA))


def area_km2(geom: str = "geom") -> Column:
    """Compute the spherical area in square kilometres, treating segments as straight in longitude and latitude."""
    steradians = _shell_minus_holes_sql(
        f"abs({sum_over_segments_sql('ring', _SPHERICAL_AREA_TERM)})"
    )
    return expr(
        f"{(EARTH_RADIUS_M / 1000) ** 2}D * {array_sum_sql(f'{geom}.polygons', 'rings', steradians)}"
    )


def length_sql(path: str) -> str:
    return sum_over_segments_sql(path, "hypot({b}.x - {a}.x, {b}.y - {a}.y)")


def perimeter(geom: str = "geom") -> Column:
    return expr(array_sum_sql(f"flatten({geom}.polygons)", "ring", length_sql("ring")))


def line_length(geom: str = "geom") -> Column:
    return expr(array_sum_sql(f"{geom}.lines", "line", length_sql("line")))


def polygon_count(geom: str = "geom", min_area: float = 0.0) -> Column:
    return expr(
        f"array_size(filter({geom}.polygons, rings -> {_POLYGON_AREA} >= {min_area}D))"
    )


def hole_count(geom: str = "geom", min_area: float = 0.0) -> Column:
    """Count interior rings, ignoring holes and polygons smaller than ``min_area``."""
    polygons = f"filter({geom}.polygons, rings -> {_POLYGON_AREA} >= {min_area}D)"
    holes = f"filter(rings, (ring, place) -> place > 0 AND {_RING_AREA} >= {min_area}D)"
    return expr(f"array_size(flatten(transform({polygons}, rings -> {holes})))")


def largest_polygon(geom: str = "geom") -> Column:
    """Return the ``area`` and ``rings`` of the largest polygon, or null if there are no polygons."""
    polygon_with_area = f"named_struct('area', {_POLYGON_AREA}, 'rings', rings)"
    return expr(f"array_max(transform({geom}.polygons, rings -> {polygon_with_area}))")


def centroid(axis: str, geom: str = "geom") -> Column:
    """Compute the ``x`` or ``y`` coordinate of the centroid. The geometry must have a positive area."""
    origin = f"{geom}.polygons[0][0][0].{axis}"
    triangle_area = (
        "(({a}.x - {o}.x) * ({b}.y - {o}.y) - ({a}.y - {o}.y) * ({b}.x - {o}.x)) / 2"
    )
    corner_sum = " + ".join(f"({{{corner}}}.{axis} - {origin})" for corner in "oab")
    ring_moment = sum_over_segments_sql("ring", f"{triangle_area} * ({corner_sum}) / 3")
    ccw_moment = f"sign({sum_over_segments_sql('ring', triangle_area)}) * {ring_moment}"
    total_moment = array_sum_sql(
        f"{geom}.polygons", "rings", _shell_minus_holes_sql(ccw_moment)
    )
    return expr(origin) + expr(total_moment) / area(geom)


def explode_segments(ring: str, outer: bool = False) -> Column:
    """Explode a ring into one row per segment, with endpoints ``a`` and ``b``. ``outer`` keeps rows with no ring."""
    starts = f"slice({ring}, 1, size({ring}) - 1)"
    ends = f"slice({ring}, 2, size({ring}) - 1)"
    return expr(
        f"{'inline_outer' if outer else 'inline'}(arrays_zip({starts}, {ends})) AS (a, b)"
    )


def distance_to_segment_sql(x: str, y: str, a: str, b: str) -> str:
    """Compute the distance from the point (``x``, ``y``) to the segment between vertices ``a`` and ``b``."""
    dx = f"({b}.x - {a}.x)"
    dy = f"({b}.y - {a}.y)"
    px = f"({x} - {a}.x)"
    py = f"({y} - {a}.y)"
    fraction = f"greatest(0D, least(1D, ({px} * {dx} + {py} * {dy}) / greatest({dx} * {dx} + {dy} * {dy}, 1E-300)))"
    return f"sqrt(pow({px} - {fraction} * {dx}, 2) + pow({py} - {fraction} * {dy}, 2))"
