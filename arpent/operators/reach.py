"""Finds pairs of shapes within a given great-circle distance of each other.

Borders are split into short segments and bucketed into a 3D Cartesian grid, which needs no special handling at the
antimeridian or the poles. Each cell's segments are grouped into blocks of bounded size, and each pair of neighbouring
blocks is compared within one task. Only blocks and distances between shapes are shuffled, never segment pairs.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arpent.functions.geometry import EARTH_RADIUS_M, paths_sql, xy_sql
from arpent.kernels.columns import apply_kernel
from arpent.kernels.gaps import piece_gaps
from arpent.operators.containment import index_shapes, points_in_polygons
from arpent.operators.partitioning import repartition_if_needed, repartition_by_keys
from arpent.storage import materialize

TOUCH_TOLERANCE_M = 1.0
SEGMENTS_PER_BLOCK = 4096

_MAX_SEGMENT_DEGREES = 0.002
_MAX_SEGMENT_M = 320
# Each shape counts as this many segments towards the block size, which bounds the shape pairs per pair of blocks.
_SHAPE_WEIGHT = 16
_PAIR_KEYS = ["a", "b"]


def _to_cartesian_sql(at: str) -> str:
    parallel_radius = f"{EARTH_RADIUS_M}D * cos(radians({at}.y))"
    return (
        f"struct({parallel_radius} * cos(radians({at}.x)) AS x, {parallel_radius} * sin(radians({at}.x)) AS y, "
        f"{EARTH_RADIUS_M}D * sin(radians({at}.y)) AS z)"
    )


def _xyz_struct_sql(template: str) -> str:
    return (
        f"struct({', '.join(f'{template.format(axis)} AS {axis}' for axis in 'xyz')})"
    )


def _interpolate_sql(a: str, b: str, fraction: str) -> str:
    return xy_sql(
        *(f"{a}.{axis} + ({b}.{axis} - {a}.{axis}) * {fraction}" for axis in "xy")
    )


def _split_into_segments(paths: DataFrame, cell_size: float) -> DataFrame:
    """Split paths into short segments (``a``, ``b``) with their position (``side_no``, ``step``) and grid ``cell``."""
    edges = paths.selectExpr(
        "owner", "path_no", "posexplode(arrays_zip(path, slice(path, 2, size(path))))"
    )
    edges = edges.selectExpr("owner", "path_no", "pos", "col.*").toDF(
        "owner", "path_no", "side_no", "a", "b"
    )
    steps_sql = f"greatest(ceil(greatest(abs(b.x - a.x), abs(b.y - a.y)) / {_MAX_SEGMENT_DEGREES}D), 1) AS steps"
    segments = (
        edges.filter("b IS NOT NULL")
        .selectExpr("*", steps_sql)
        .selectExpr("*", "explode(sequence(1, steps)) AS step")
    )
    endpoints = (
        f"{_interpolate_sql('a', 'b', f'({step}) / steps')} AS {end}"
        for end, step in zip("ab", ("step - 1", "step"))
    )
    cell_sql = _xyz_struct_sql(f"floor({_to_cartesian_sql('a')}.{{0}} / {cell_size}D)")
    return segments.selectExpr(
        "owner", "path_no", "side_no", "step", *endpoints
    ).selectExpr("*", f"{cell_sql} AS cell")


def _group_into_blocks(segments: DataFrame, size: int) -> DataFrame:
    """Return one row per ``block`` of a cell, with its ``owners`` and their ordered segment endpoints (``pieces``)."""
    window_sql = "PARTITION BY cell ORDER BY owner, path_no, side_no, step"
    weighted = segments.selectExpr(
        "*", f"IF(lag(owner) OVER ({window_sql}) = owner, 1, {_SHAPE_WEIGHT}) AS weight"
    )
    return (
        weighted.selectExpr(
            "*", f"sum(weight) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) AS place"
        )
        .groupBy("cell", expr(f"place DIV {size} AS number"), "owner")
        .agg(
            expr(
                "flatten(sort_array(collect_list((place, array(a.x, a.y, b.x, b.y) AS ends))).ends) AS piece"
            )
        )
        .groupBy("cell", "number")
        .agg(expr("collect_list(struct(owner, piece)) AS owned"))
        .selectExpr(
            "struct(cell, number) AS block",
            "owned.owner AS owners",
            "owned.piece AS pieces",
        )
    )


def _compute_border_distances(
    paths: DataFrame, max_distance_m: float, leaf_pairs: int, block_segments: int
) -> DataFrame:
    """Return chord distances between the borders of owners ``a`` < ``b``, including the minimum if it is in range."""
    blocks = materialize(
        _group_into_blocks(
            _split_into_segments(paths, 2 * (max_distance_m + _MAX_SEGMENT_M)),
            block_segments,
        )
    )
    neighbour_cells_sql = ", ".join(
        f"struct({', '.join(f'block.cell.{axis} + {offset} AS {axis}' for axis, offset in zip('xyz', offsets))})"
        for offsets in itertools.product((-1, 0, 1), repeat=3)
    )
    block_pairs = (
        blocks.selectExpr("block", f"explode(array({neighbour_cells_sql})) AS cell")
        .join(blocks.selectExpr("block AS partner", "block.cell").hint("merge"), "cell")
        .filter("block <= partner")
        .join(blocks.hint("merge"), "block")
    )
    partner_blocks = blocks.toDF("partner", "others", "other_pieces").hint("merge")
    distances = apply_kernel(
        piece_gaps,
        "array<struct<i:int,j:int,gap:double>>",
        "pieces",
        "other_pieces",
        expr("block = partner"),
        reach=max_distance_m,
        touching=TOUCH_TOLERANCE_M,
        radius=EARTH_RADIUS_M,
        fan=max(2, math.isqrt(leaf_pairs)),
    )
    return (
        repartition_by_keys(block_pairs, ["partner"])
        .join(partner_blocks, "partner")
        .select("owners", "others", distances.alias("found"))
        .selectExpr("owners", "others", "inline(found)")
        .selectExpr(
            "least(owners[i], others[j]) AS a",
            "greatest(owners[i], others[j]) AS b",
            "gap",
        )
        .filter("a < b")
    )


def find_pairs_within_distance(
    shapes: DataFrame,
    key: str,
    max_distance_m: float,
    leaf_pairs: int = 16,
    block_segments: int = SEGMENTS_PER_BLOCK,
) -> DataFrame:
    """Return key pairs ``a`` < ``b`` whose shapes are within ``max_distance_m``, with the great-circle ``distance_m``.

    ``shapes`` must have one row per key. Shapes that overlap or are less than a metre apart have distance 0.
    ``leaf_pairs`` is the approximate number of segment pairs in two leaf bounding boxes, the smallest unit of pruning.
    """
    shapes = shapes.selectExpr(f"{key} AS owner", "geom")
    paths = repartition_if_needed(shapes).selectExpr(
        "owner", f"posexplode({paths_sql()}) AS (path_no, path)"
    )
    start_points = paths.selectExpr(
        "owner AS visitor", "path[0].x AS lon", "path[0].y AS lat"
    )
    contained = points_in_polygons(start_points, index_shapes(shapes, "owner")).filter(
        "visitor != owner"
    )
    contained = contained.selectExpr(
        "least(visitor, owner) AS a", "greatest(visitor, owner) AS b", "0D AS gap"
    )
    arc_length_sql = f"{2 * EARTH_RADIUS_M}D * asin(min(gap) / {2 * EARTH_RADIUS_M}D)"
    by_pair = (
        _compute_border_distances(paths, max_distance_m, leaf_pairs, block_segments)
        .union(contained)
        .groupBy(_PAIR_KEYS)
    )
    return by_pair.agg(
        expr(f"IF(min(gap) < {TOUCH_TOLERANCE_M}D, 0D, {arc_length_sql}) AS distance_m")
    ).filter(f"distance_m <= {max_distance_m}D")
