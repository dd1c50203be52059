"""Exact proximity queries: radius search, nearest shape and k-th nearest neighbour."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from arpent.functions.geometry import (
    EARTH_RADIUS_M,
    bbox_sql,
    distance_to_segment_sql,
    explode_segments,
    xy_sql,
)
from arpent.kernels import neighbours
from arpent.kernels.columns import apply_kernel
from arpent.operators.box_join import box_join
from arpent.operators.partitioning import (
    join_summary,
    repartition_by_keys,
    union_all,
    with_blocks,
)
from arpent.operators.pyramid import MAX_LEAF_ITEMS, GridPyramid, distance_sql
from arpent.storage import materialize

POINTS_PER_BLOCK = 256

# 3D chord distances preserve great-circle ordering and need no special handling at the poles or the antimeridian.
_CARTESIAN_POINT_SQL = (
    f"named_struct('x', {EARTH_RADIUS_M}D * cos(radians(lat)) * cos(radians(lon)), "
    f"'y', {EARTH_RADIUS_M}D * cos(radians(lat)) * sin(radians(lon)), 'z', {EARTH_RADIUS_M}D * sin(radians(lat)))"
)


def _chord_length(arc_length_m: float) -> float:
    return 2 * EARTH_RADIUS_M * math.sin(arc_length_m / (2 * EARTH_RADIUS_M))


def _cell_key_sql(indices: Sequence[str]) -> str:
    """Return SQL packing 3D cell indices into one join key. Distant cells may collide, which only adds candidates."""
    return " | ".join(
        f"shiftleft({index} & {2**21 - 1}, {21 * axis})"
        for axis, index in enumerate(indices)
    )


def count_labels_within_radius(
    centres: DataFrame,
    points: DataFrame,
    label: str,
    radius_m: float,
    leaf_items: int = MAX_LEAF_ITEMS,
) -> DataFrame:
    """Count ``points`` by ``label`` within a great-circle radius of each distinct centre (``lon``, ``lat``).

    Each centre is joined to the 3D grid cells that its radius overlaps. Points in sparse cells are compared directly,
    and only dense cells use the hierarchical bounding box search.
    """
    radius = f"{_chord_length(radius_m)}D"
    in_radius = f"{distance_sql('a', 'at', 'xyz')} <= {radius}"
    output_cols = ["lon", "lat", label, "points"]
    point_counts = (
        points.filter("lon IS NOT NULL AND lat IS NOT NULL")
        .groupBy("lon", "lat", label)
        .count()
    )
    items = materialize(point_counts).selectExpr(
        f"{_CARTESIAN_POINT_SQL} AS a", label, "count AS points"
    )
    items = items.withColumn(
        "cube",
        expr(_cell_key_sql([f"floor(a.{axis} / (2 * {radius}))" for axis in "xyz"])),
    )
    probes = (
        centres.select("lon", "lat")
        .distinct()
        .selectExpr("*", f"{_CARTESIAN_POINT_SQL} AS at")
    )
    for axis in "xyz":
        first, last = (
            f"floor((at.{axis} {sign} {radius}) / (2 * {radius}))" for sign in "-+"
        )
        probes = probes.selectExpr("*", f"explode(sequence({first}, {last})) AS {axis}")
    probes = probes.selectExpr(
        "lon", "lat", "struct(x, y, z) AS cell", f"{_cell_key_sql('xyz')} AS cube"
    )
    cell_density = materialize(
        items.groupBy("cube").agg(expr(f"count(*) > {leaf_items} AS is_dense"))
    )
    probes = materialize(probes.join(cell_density, "cube")).selectExpr(
        "*", f"{_CARTESIAN_POINT_SQL} AS at"
    )
    match_dfs = [probes.filter("NOT is_dense").join(items, "cube").filter(in_radius)]
    dense = probes.filter("is_dense")
    if not dense.isEmpty():
        dense_items = materialize(
            items.join(materialize(dense.select("cube").distinct()), "cube").drop(
                "cube"
            )
        )
        boxes, box_items = GridPyramid(
            dense_items, f"2 * {radius}", axes="xyz", leaf_items=leaf_items
        ).search(
            dense.select("lon", "lat", "at", "cell"),
            radius,
            settled=f"farthest <= {radius}",
        )
        totals = box_items.groupBy("depth", "cell", label).agg(
            expr("sum(points) AS points")
        )
        match_dfs.append(
            join_summary(boxes.filter("settled"), totals, ["depth", "cell"])
        )
        match_dfs.append(
            join_summary(
                boxes.filter("NOT settled"), box_items, ["depth", "cell"]
            ).filter(in_radius)
        )
    matches = union_all(df.select(output_cols) for df in match_dfs)
    return matches.groupBy("lon", "lat", label).agg(expr("sum(points) AS points"))


def find_isolation_candidates(
    points: DataFrame, label: str, radius_m: float
) -> DataFrame:
    """Return each distinct point that is the only one with its label in a 3D cell whose diagonal fits the radius.

    The result includes every point with no same-label neighbour, and at most one point per cell and label.
    """
    cell_size = _chord_length(radius_m) / 1.7321
    cell_indices = ", ".join(
        f"floor({_CARTESIAN_POINT_SQL}.{axis} / {cell_size}D)" for axis in "xyz"
    )
    return (
        points.groupBy(label, expr(f"array({cell_indices})"))
        .agg(
            expr("min(lon) AS lon"),
            expr("min(lat) AS lat"),
            expr("struct(max(lon) AS lon, max(lat) AS lat) AS far"),
        )
        .filter("lon = far.lon AND lat = far.lat")
        .select(label, "lon", "lat")
    )


def find_nearest_shape(
    positions: DataFrame,
    shapes: DataFrame,
    key: str,
    tolerance: float = 0.0,
    leaf_items: int = MAX_LEAF_ITEMS,
) -> DataFrame:
    """For each distinct position, return the planar ``distance`` to the nearest ring and that shape's key.

    The search radius is unbounded. Shapes within ``tolerance`` of that distance are tied, and the smallest key is used.
    """
    edges = shapes.selectExpr(key, "explode(flatten(geom.polygons)) AS ring").select(
        key, explode_segments("ring")
    )
    quadrants = ", ".join(xy_sql(f"{x}L", f"{y}L") for x in (-1, 0) for y in (-1, 0))
    probes = positions.selectExpr(
        "lon",
        "lat",
        f"{xy_sql('lon', 'lat')} AS at",
        f"explode(array({quadrants})) AS cell",
    )
    pyramid = GridPyramid(edges, "256D", far_end="b", leaf_items=leaf_items)
    boxes, box_items = pyramid.search(probes, f"{tolerance}D", from_nearest=True)
    return (
        join_summary(boxes, box_items, ["depth", "cell"])
        .groupBy("lon", "lat", key)
        .agg(expr(f"min({distance_to_segment_sql('lon', 'lat', 'a', 'b')}) AS gap"))
        .selectExpr("*", "min(gap) OVER (PARTITION BY lon, lat) AS distance")
        .filter(f"gap <= distance + {tolerance}D")
        .groupBy("lon", "lat")
        .agg(expr(f"min({key}) AS {key}"), expr("min(distance) AS distance"))
    )


def compute_kth_neighbour_distances(
    points: DataFrame,
    keys: Sequence[str],
    k: int,
    x: str = "x",
    y: str = "y",
    block_points: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return each point's keys and the ``distance`` to its k-th nearest other point, or null if there is none.

    Neighbours in the point's own block give an upper bound, and only blocks within that bound are searched.
    """

    def find_nearest(queries: str, candidates: str) -> Column:
        return apply_kernel(
            neighbours.nearest_distances,
            "array<array<double>>",
            expr(queries),
            candidates,
            count=k + 1,
        )

    max_radius = "1E12"
    bounded_point = (
        f"struct(p.x, p.y, coalesce(get(found, {k}), {max_radius}) AS reach)"
    )
    block_keys = [*keys, "block"]
    blocked = with_blocks(
        points.selectExpr(*keys, f"{x} AS x", f"{y} AS y"), keys, "x", "y", block_points
    )
    blocks = materialize(
        repartition_by_keys(blocked, block_keys)
        .groupBy(*block_keys)
        .agg(
            expr(
                f"sort_array(collect_list(struct(x, y, {max_radius} AS reach))) AS points"
            )
        )
        .withColumn("own", find_nearest("points", "points"))
        .selectExpr(
            *block_keys,
            "own",
            f"zip_with(points, own, (p, found) -> {bounded_point}) AS points",
        )
    )
    corners = ", ".join(
        xy_sql(f"p.x {sign} p.reach", f"p.y {sign} p.reach") for sign in "-+"
    )
    search_bounds = blocks.selectExpr(
        *block_keys, f"flatten(transform(points, p -> array({corners}))) AS corners"
    )
    candidate_blocks = blocks.selectExpr(*keys, "block AS host", "points AS others")
    block_pairs = box_join(
        search_bounds.selectExpr(
            f"struct({', '.join(keys)}) AS _group",
            "block",
            f"{bbox_sql('corners')} AS box",
        ),
        candidate_blocks.selectExpr(
            f"struct({', '.join(keys)}) AS _group",
            "host",
            f"{bbox_sql('others')} AS box",
        ),
        ["_group"],
    )
    block_pairs = block_pairs.filter("block != host").selectExpr(
        "_group.*", "block", "host"
    )
    joined = join_summary(
        join_summary(
            repartition_by_keys(block_pairs, ["block", "host"]),
            blocks.drop("own"),
            block_keys,
        ),
        candidate_blocks,
        [*keys, "host"],
    )
    rank = f"row_number() OVER (PARTITION BY {', '.join(block_keys)}, place ORDER BY distance) AS rank"
    cross_block_distances = (
        joined.select(*block_keys, find_nearest("points", "others").alias("found"))
        .selectExpr(*block_keys, "posexplode(found) AS (place, distances)")
        .selectExpr(*block_keys, "place", "explode(distances) AS distance")
        .selectExpr("*", rank)
        .filter(f"rank <= {k}")
        .groupBy(*block_keys, "place")
        .agg(expr("collect_list(distance) AS visited"))
    )
    merged = join_summary(
        blocks.selectExpr(*block_keys, "posexplode(own) AS (place, own)"),
        cross_block_distances,
        [*block_keys, "place"],
        "left",
    )
    return merged.selectExpr(
        *keys, f"get(sort_array(own || coalesce(visited, array())), {k}) AS distance"
    )
