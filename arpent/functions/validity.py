"""Conservative polygon validity check that runs in the JVM, so only potentially invalid polygons need repair."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from arpent.functions.binding import let_sql
from arpent.functions.geometry import sum_over_segments_sql

# Much larger than the overlay snapping tolerance, so an overlay cannot find an intersection that this check misses.
_MIN_CLEARANCE = "1E-9"
_BBOX_BOUNDS = {
    "west": ("min", "x"),
    "south": ("min", "y"),
    "east": ("max", "x"),
    "north": ("max", "y"),
}


def _boxes_intersect_sql(a: str, b: str) -> str:
    return f"{a}.west <= {b}.east AND {b}.west <= {a}.east AND {a}.south <= {b}.north AND {b}.south <= {a}.north"


def _segments_sql(rings: str) -> str:
    """Return all segments of non-zero length, each with a bounding box and an ``id`` that is sequential per ring."""
    segment = f"""struct(path[i].x AS x, path[i].y AS y, v.x - path[i].x AS dx, v.y - path[i].y AS dy,
        least(v.x, path[i].x) AS west, greatest(v.x, path[i].x) + {_MIN_CLEARANCE} AS east,
        least(v.y, path[i].y) AS south, greatest(v.y, path[i].y) + {_MIN_CLEARANCE} AS north,
        shiftleft(bigint(r), 32) + i AS id, size(path) - 1 AS sides)"""
    bindings = {"path": "filter(ring, (v, i) -> i = 0 OR v != ring[i - 1])"}
    ring_segments = let_sql(
        bindings, f"transform(slice(path, 2, size(path)), (v, i) -> {segment})"
    )
    return f"flatten(transform({rings}, (ring, r) -> {ring_segments}))"


def _segments_touch_sql() -> str:
    """Check whether segments ``s`` and ``t`` form a spike (if adjacent) or touch within tolerance (if not)."""

    def straddles(line: str, other: str) -> str:
        start = (
            f"({line}.dx * ({other}.y - {line}.y) - {line}.dy * ({other}.x - {line}.x))"
        )
        delta = f"({line}.dx * {other}.dy - {line}.dy * {other}.dx)"
        return f"abs(2 * {start} + {delta}) - abs({delta}) <= 2 * {_MIN_CLEARANCE} * (abs({line}.dx) + abs({line}.dy))"

    lengths = "(abs(s.dx) + abs(s.dy) + abs(t.dx) + abs(t.dy))"
    is_spike = f"s.dx * t.dx + s.dy * t.dy < 0 AND abs(s.dx * t.dy - s.dy * t.dx) <= {_MIN_CLEARANCE} * {lengths}"
    return f"IF(t.id - s.id IN (1, s.sides - 1), {is_spike}, {straddles('s', 't')} AND {straddles('t', 's')})"


def _any_segments_touch_sql(rings: str) -> str:
    """Check whether any segments touch, comparing them pairwise only in short runs whose bounding boxes intersect."""
    bbox = ", ".join(
        f"array_{bound}(members.{edge}) AS {edge}"
        for edge, (bound, _) in _BBOX_BOUNDS.items()
    )
    run_bindings = {
        "members": "transform(sequence(start, least(start + stride, size(sides)) - 1), i -> sides[i])"
    }
    run = let_sql(run_bindings, f"struct(start AS start, members AS members, {bbox})")
    bindings = {
        "sides": _segments_sql(rings),
        "stride": "int(greatest(4, cbrt(size(sides))))",
        "runs": f"transform(sequence(0, size(sides) - 1, stride), start -> {run})",
    }
    touches_run = f"exists(q.members, t -> s.id < t.id AND {_boxes_intersect_sql('s', 't')} AND {_segments_touch_sql()})"
    any_touches_run = f"exists(p.members, s -> (p.start = q.start OR {_boxes_intersect_sql('s', 'q')}) AND {touches_run})"
    runs_touch = (
        f"p.start <= q.start AND {_boxes_intersect_sql('p', 'q')} AND {any_touches_run}"
    )
    return let_sql(bindings, f"exists(runs, p -> exists(runs, q -> {runs_touch}))")


def _has_simple_nesting_sql(polygons: str) -> str:
    """Check that no ring contains a shell and each hole is inside only its own shell. Assumes rings do not touch."""
    bbox = ", ".join(
        f"array_{bound}(ring.{axis}) AS {edge}"
        for edge, (bound, axis) in _BBOX_BOUNDS.items()
    )
    ring_struct = f"struct(ring AS ring, ring[0].x AS x, ring[0].y AS y, p AS polygon, k AS place, {bbox})"
    ring_structs = f"flatten(transform({polygons}, (rings, p) -> transform(rings, (ring, k) -> {ring_struct})))"
    is_left = "({b}.x - {a}.x) * (own.y - {a}.y) > ({b}.y - {a}.y) * (own.x - {a}.x)"
    crosses = f"int(({{a}}.y <= own.y) != ({{b}}.y <= own.y) AND ({is_left}) = ({{a}}.y <= own.y))"
    contains = f"""{_boxes_intersect_sql("own", "other")} AND (own.polygon != other.polygon OR own.place != other.place)
        AND {sum_over_segments_sql("other.ring", crosses)} % 2 = 1"""
    enclosing_ids = f"transform(filter(loops, other -> {contains}), other -> IF(other.place = 0, other.polygon, -1))"
    expected_ids = "IF(own.place = 0, array(), array(own.polygon))"
    return let_sql(
        {"loops": ring_structs},
        f"forall(loops, own -> {enclosing_ids} = {expected_ids})",
    )


def is_definitely_valid(geom: str = "geom") -> Column:
    """Return true only if all polygons are valid, or null for a null geometry.

    False negatives are possible: rings that touch at a point and islands inside a hole may be valid but return false.
    """
    rings = f"flatten({geom}.polygons)"
    return expr(f"""CASE WHEN {geom} IS NULL THEN NULL
        WHEN size({geom}.polygons) = 0 THEN true
        WHEN exists({rings}, ring -> forall(ring, v -> v = ring[0])) THEN false
        WHEN {_any_segments_touch_sql(rings)} THEN false
        ELSE size({rings}) = 1 OR {_has_simple_nesting_sql(f"{geom}.polygons")} END""")
