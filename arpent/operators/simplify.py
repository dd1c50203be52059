"""Simplifies a layer of valid polygons without creating gaps between neighbours.

Rings are split into arcs at the junctions where borders meet or diverge. Each distinct arc is simplified once,
avoiding the other vertices of the shapes that use it, and the rings are then reassembled. Both sides of a shared
border therefore get identical vertices.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arpent.functions.geometry import (
    bbox_sql,
    geometry_sql,
    length_sql,
    explode_segments,
    xy_sql,
)
from arpent.kernels import thinning
from arpent.kernels.columns import apply_kernel
from arpent.operators.adjacency import (
    COLLINEAR_TOLERANCE,
    project_onto_segment_sql,
    extract_boundary_segments,
    find_overlapping_segments,
)
from arpent.operators.box_join import box_join
from arpent.operators.partitioning import repartition_by_keys
from arpent.storage import materialize

_VERTICES_PER_RUN = 32
_RING_KEYS = ["owner", "polygon_no", "ring_no"]


def _collect_ordered_sql(value: str, order_by: str) -> str:
    return f"sort_array(collect_list(struct({order_by}, {value} AS value))).value"


def _find_split_vertices(shapes: DataFrame) -> DataFrame:
    """Return the neighbours' vertices (``stops``) that lie in the interior of each shared edge (``a``, ``b``)."""
    symmetric_pairs_sql = "inline(array(struct(item AS side, other AS guest), struct(other AS side, item AS guest)))"
    return (
        find_overlapping_segments(extract_boundary_segments(shapes, "owner"))
        .selectExpr(symmetric_pairs_sql)
        .selectExpr("side", "explode(array(guest.a, guest.b)) AS stop")
        .selectExpr(
            "side.a",
            "side.b",
            "side.length",
            "stop",
            f"{project_onto_segment_sql('side', 'stop')} AS along",
        )
        .filter(
            f"along > {COLLINEAR_TOLERANCE}D AND along < length - {COLLINEAR_TOLERANCE}D"
        )
        .groupBy("a", "b")
        .agg(expr("sort_array(collect_set(struct(along, stop))).stop AS stops"))
    )


def _split_ring_edges(shapes: DataFrame) -> DataFrame:
    """Return each ring's edges (``a``, ``b``), split at the neighbours' vertices, with ``place`` as the sort key."""
    indexed_edges_sql = "inline(transform(sequence(1, size(ring) - 1), i -> struct(i, ring[i - 1], ring[i])))"
    return (
        shapes.selectExpr("owner", "posexplode(geom.polygons) AS (polygon_no, rings)")
        .selectExpr("owner", "polygon_no", "posexplode(rings) AS (ring_no, ring)")
        .selectExpr(*_RING_KEYS, f"{indexed_edges_sql} AS (side_no, a, b)")
        .join(_find_split_vertices(shapes), ["a", "b"], "left")
        .selectExpr(
            *_RING_KEYS,
            "side_no",
            "a AS start",
            "array(a) || coalesce(stops, array()) || array(b) AS path",
        )
        .select(*_RING_KEYS, "side_no", "start", explode_segments("path"))
        .selectExpr(
            *_RING_KEYS,
            "struct(side_no, hypot(a.x - start.x, a.y - start.y) AS along) AS place",
            "a",
            "b",
        )
    )


def _build_arcs(edges: DataFrame) -> DataFrame:
    """Split rings into numbered arcs, each normalized to start at its smaller end and marked ``flipped`` if reversed."""
    junctions = (
        edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        .groupBy("a")
        .agg(expr("count(DISTINCT b) > 2 AS is_junction"))
        .filter("is_junction")
    )
    rings = (
        edges.join(junctions, "a", "left")
        .groupBy(*_RING_KEYS)
        .agg(expr(f"{_collect_ordered_sql('struct(a, is_junction)', 'place')} AS walk"))
    )
    junction_indices_sql = "filter(transform(walk, (step, i) -> IF(step.is_junction, i + 1, NULL)), i -> i IS NOT NULL)"
    min_vertex_index_sql = "array(int(array_position(ring, array_min(ring))))"
    next_cuts_sql = "slice(cuts, 2, size(cuts)) || array(cuts[0] + size(ring))"
    arc_sql = "transform(sequence(i, j), k -> ring[(k - 1) % size(ring)])"
    return (
        rings.selectExpr(
            *_RING_KEYS, "walk.a AS ring", f"{junction_indices_sql} AS cuts"
        )
        .selectExpr(
            *_RING_KEYS,
            "ring",
            f"IF(size(cuts) > 0, cuts, {min_vertex_index_sql}) AS cuts",
        )
        .selectExpr(
            *_RING_KEYS,
            f"posexplode(zip_with(cuts, {next_cuts_sql}, (i, j) -> {arc_sql})) AS (place, arc)",
        )
        .selectExpr(
            *_RING_KEYS,
            "place",
            "least(arc, reverse(arc)) AS arc",
            "reverse(arc) < arc AS flipped",
        )
        .selectExpr(
            "*",
            "struct(arc[0].x, arc[0].y, arc[1].x AS next_x, arc[1].y AS next_y) AS arc_id",
        )
    )


def _find_arc_constraints(arcs: DataFrame) -> DataFrame:
    """Return each arc's ``obstacles`` and whether it must keep an interior vertex (``bent``).

    Obstacles are the vertices of its owners' other arcs that lie within its bounding box. When several arcs connect
    the same two junctions, only the shortest may be simplified to a straight line.
    """
    arcs_with_bbox = arcs.selectExpr(
        "owner",
        "arc_id",
        f"{bbox_sql('arc')} AS box",
        "array(arc[0], element_at(arc, -1)) AS ends",
        "arc",
        f"struct({length_sql('arc')} AS length, size(arc) AS size, arc_id) AS rank",
    )
    target_arcs = arcs_with_bbox.selectExpr(
        "owner", "arc_id", "box", "box AS frame", "ends", "rank"
    )
    # Split the other arcs into short chunks so that the join returns few vertices outside the target's bounding box.
    chunks_sql = f"transform(sequence(1, size(arc), {_VERTICES_PER_RUN}), first -> slice(arc, first, {_VERTICES_PER_RUN}))"
    arc_chunks = arcs_with_bbox.selectExpr(
        "owner",
        "arc_id AS guest_id",
        "ends AS guest_ends",
        "rank AS guest_rank",
        f"explode({chunks_sql}) AS guest",
    ).selectExpr("*", f"{bbox_sql('guest')} AS box")
    in_bbox_sql = " AND ".join(
        f"v.{axis} >= frame.min_{axis} AND v.{axis} <= frame.max_{axis}"
        for axis in "xy"
    )
    return (
        box_join(target_arcs, arc_chunks, ["owner"])
        .filter("arc_id != guest_id")
        .groupBy("arc_id")
        .agg(
            expr(
                f"flatten(collect_list(filter(guest, v -> {in_bbox_sql}))) AS obstacles"
            ),
            expr("any(ends = guest_ends AND guest_rank < rank) AS bent"),
        )
    )


def simplify_layer(shapes: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Return valid polygons per key, simplified to within ``tolerance`` using only points on the original border."""
    # Round coordinates, as an intersection computed separately for two neighbours may differ in its last digits.
    rounded_sql = xy_sql("rint(v.x * 1E12) / 1E12", "rint(v.y * 1E12) / 1E12")
    polygons_sql = f"transform(geom.polygons, rings -> transform(rings, ring -> transform(ring, v -> {rounded_sql})))"
    edges = materialize(
        _split_ring_edges(
            shapes.selectExpr(
                f"{key} AS owner", f"struct({polygons_sql} AS polygons) AS geom"
            )
        )
    )
    arcs = materialize(_build_arcs(edges))
    simplified_col = apply_kernel(
        thinning.thin_arcs,
        "array<struct<x:double,y:double>>",
        "arc",
        "obstacles",
        expr("bent IS TRUE"),
        tolerance=tolerance,
    )
    distinct_arcs = repartition_by_keys(
        arcs.select("arc_id", "arc"), ["arc_id"]
    ).dropDuplicates(["arc_id"])
    simplified_arcs = distinct_arcs.join(
        _find_arc_constraints(arcs), "arc_id", "left"
    ).select("arc_id", simplified_col.alias("thin"))
    return (
        arcs.join(simplified_arcs, "arc_id")
        .selectExpr(
            *_RING_KEYS,
            "place",
            "slice(IF(flipped, reverse(thin), thin), 1, size(thin) - 1) AS part",
        )
        .repartition("owner")
        .groupBy(*_RING_KEYS)
        .agg(expr(f"flatten({_collect_ordered_sql('part', 'place')}) AS ring"))
        .groupBy("owner", "polygon_no")
        .agg(
            expr(
                f"{_collect_ordered_sql('array_append(ring, ring[0])', 'ring_no')} AS rings"
            )
        )
        .groupBy("owner")
        .agg(expr(f"{_collect_ordered_sql('rings', 'polygon_no')} AS polygons"))
        .selectExpr(
            f"owner AS {key}",
            geometry_sql(
                "IF(size(polygons) > 1, 'MultiPolygon', 'Polygon')", polygons="polygons"
            )
            + " AS geom",
        )
    )
