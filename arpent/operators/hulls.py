"""Convex and concave hulls of grouped points, treating degrees as planar coordinates.

A group with more than ``capacity`` rows is first thinned in parallel to the points that can affect its hull, so the
result is the same as if a single task had processed the whole group.

For a concave hull, each task triangulates one tile. A triangle whose circumcircle lies within the tile belongs to
the whole group's triangulation (Isenburg et al., 2006), and can only be eroded through a long edge. The task keeps
the vertices of the other triangles and of those reachable through long edges. Tiles are then merged and thinned
again until one is left.

Dropping points creates spurious triangles, but their circumcircles lie within the tile that dropped the points. Each
point therefore carries statistics (``survey``): its last tile's level, and the shortest and longest true edge there.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from arpent.functions.geometry import has_polygons, vertices_sql, xy_sql
from arpent.kernels import delaunay
from arpent.kernels.columns import GEOMETRY_DDL, apply_kernel
from arpent.operators.partitioning import (
    join_summary,
    split_skewed_groups,
    repartition_by_keys,
    union_all,
)
from arpent.schemas import XY
from arpent.storage import materialize

POINTS_PER_HULL = 50_000
# A tile's area is 2 ** level. A top-level tile is 512 degrees wide; the bottom level is below that of any real tile.
_TOP_LEVEL, _BOTTOM_LEVEL = 18, -200
_LEVELS_PER_SPLIT = 10
# After this many reductions, nearly all remaining points are hull vertices, which further passes cannot drop.
_MAX_REDUCTIONS = 3


def _select_positions(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, which sets of structs would otherwise treat as distinct.
    return points.filter("lon IS NOT NULL AND lat IS NOT NULL").selectExpr(
        *keys, "lon + 0D AS lon", "lat + 0D AS lat"
    )


def _collect_positions(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    members = expr(f"sort_array(collect_set({xy_sql('lon', 'lat')})) AS members")
    return repartition_by_keys(points, keys).groupBy(*keys).agg(members)


def _compute_convex_hulls(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    hull = apply_kernel(
        delaunay.convex_hulls, f"struct<geom:{GEOMETRY_DDL},diameter:double>", "members"
    )
    return (
        _collect_positions(points, keys)
        .withColumn("hull", hull)
        .selectExpr(*keys, "hull.*")
    )


def convex_hulls(
    points: DataFrame, keys: Sequence[str], capacity: int = POINTS_PER_HULL
) -> DataFrame:
    """Return one row per key with the convex hull of its points as ``geom``, and their ``diameter``."""
    remaining = _select_positions(points, keys)
    reduced_dfs = []
    for iteration in range(_MAX_REDUCTIONS):
        non_skewed, skewed = split_skewed_groups(remaining, keys, capacity)
        if skewed is None:
            break
        reduced_dfs.append(non_skewed)
        salt = f"pmod(xxhash64({iteration}, lon, lat), ceil(group_size / {capacity})) AS salt"
        partial_hulls = _compute_convex_hulls(
            skewed.selectExpr(*keys, "lon", "lat", salt).distinct(), [*keys, "salt"]
        )
        remaining = materialize(
            partial_hulls.selectExpr(*keys, f"inline({vertices_sql()}) AS (lon, lat)")
        )
    return _compute_convex_hulls(union_all([*reduced_dfs, remaining]), keys)


def buffered_hulls(
    points: DataFrame, keys: Sequence[str], distance: float
) -> DataFrame:
    """Return convex hulls buffered by ``distance`` degrees of latitude, capped at a quarter of their diameter.

    Every hull then has a nonzero area, even for collinear points or a single point.
    """
    vertices = convex_hulls(points, keys).selectExpr(
        *keys,
        f"least({distance}D, nullif(diameter, 0) / 4) AS width",
        f"inline({vertices_sql()})",
    )
    buffer_points = vertices.selectExpr(
        "*", "explode(sequence(0, 330, 30)) AS bearing"
    ).selectExpr(
        *keys,
        "x + width * sin(radians(bearing)) / cos(radians(y)) AS lon",
        "y + width * cos(radians(bearing)) AS lat",
    )
    return _compute_convex_hulls(buffer_points, keys).drop("diameter")


def _tile_sql(level: str) -> str:
    width, height = (
        f"pow(2, {rounding}({level} / 2))" for rounding in ("ceil", "floor")
    )
    return f"struct({level} AS level, floor(lon / {width}) AS x, floor(lat / {height}) AS y)"


def _assign_tile_levels(
    points: DataFrame, keys: Sequence[str], capacity: int
) -> DataFrame:
    """Add a ``level`` at which each point's tile contains at most ``capacity`` points of its group."""
    results = []
    skewed = points
    level = _TOP_LEVEL - _LEVELS_PER_SPLIT
    while skewed is not None:
        level -= _LEVELS_PER_SPLIT
        tiled = materialize(
            skewed.selectExpr(*points.columns, f"{_tile_sql(str(level))} AS tile")
        )
        non_skewed, skewed = split_skewed_groups(tiled, [*keys, "tile"], capacity)
        results.append(non_skewed)
    return union_all(results).select(*points.columns, "tile.level")


def _thin_points_once(
    points: DataFrame, keys: Sequence[str], ratio: float, capacity: int
) -> DataFrame:
    """Merge tiles into their largest ancestor with at most ``capacity`` points, then thin each merged tile."""
    points = points.selectExpr("*", f"{_tile_sql('level')} AS tile")
    tile_keys = [*keys, "tile"]
    ancestor_keys = [*keys, "around"]
    tiles = points.groupBy(*tile_keys).agg(
        expr("count(*) AS points"), expr("min(struct(lon, lat)) AS member")
    )
    ancestors = tiles.selectExpr(
        "*", "member.*", f"explode(sequence(tile.level, {_TOP_LEVEL})) AS level"
    )
    ancestors = materialize(
        ancestors.selectExpr(*tile_keys, "points", f"{_tile_sql('level')} AS around")
    )
    within_capacity = (
        ancestors.groupBy(*ancestor_keys)
        .agg(expr("sum(points) AS total"))
        .filter(f"total <= {capacity}")
    )
    tile_mapping = (
        join_summary(ancestors, within_capacity, ancestor_keys)
        .groupBy(*tile_keys)
        .agg(expr("max(around) AS around"))
    )

    return_type = (
        f"struct<kept:array<{XY.simpleString()}>,shortest:double,longest:double>"
    )
    thinned = apply_kernel(
        delaunay.thin_tiles,
        return_type,
        "members",
        "survey",
        col("around.level"),
        ratio=ratio,
    )
    return (
        _with_group_stats(join_summary(points, tile_mapping, tile_keys), ancestor_keys)
        .withColumn("thinned", thinned)
        .selectExpr(
            *keys,
            "inline(thinned.kept) AS (lon, lat)",
            "around.level",
            "around.level AS surveyed",
            "thinned.shortest",
            "thinned.longest",
        )
    )


def _with_group_stats(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    grouped = (
        repartition_by_keys(points, keys)
        .groupBy(*keys)
        .agg(
            expr(
                f"sort_array(collect_list(struct({xy_sql('lon', 'lat')} AS at, surveyed))) AS points"
            ),
            expr("min(shortest) AS shortest"),
            expr("max(longest) AS longest"),
        )
    )
    stats = "struct(points.surveyed AS levels, shortest, longest) AS survey"
    return grouped.selectExpr(*keys, "points.at AS members", stats)


def _thin_points(
    points: DataFrame, keys: Sequence[str], ratio: float, capacity: int
) -> DataFrame:
    """Thin each group iteratively and return its remaining points (``members``) and statistics (``survey``).

    If an iteration drops nothing, the outline itself needs more points than the capacity. Collinear groups are then
    reduced to their endpoints, and the capacity is doubled for all other groups.
    """
    initial_stats = (
        f"{_BOTTOM_LEVEL} AS surveyed",
        "double('Infinity') AS shortest",
        "0D AS longest",
    )
    skewed = _assign_tile_levels(points, keys, capacity).selectExpr("*", *initial_stats)
    results = []
    while skewed is not None:
        remaining = materialize(_thin_points_once(skewed, keys, ratio, capacity))
        if remaining.count() == skewed.count():
            collinear_hulls = materialize(
                convex_hulls(remaining, keys, capacity).filter(~has_polygons())
            )
            results.append(
                collinear_hulls.selectExpr(
                    *keys, f"{vertices_sql()} AS members", "NULL AS survey"
                )
            )
            remaining = join_summary(remaining, collinear_hulls, keys, "left_anti")
            capacity = 2 * capacity
        non_skewed, skewed = split_skewed_groups(remaining, keys, capacity)
        results.append(_with_group_stats(non_skewed, keys))
    return union_all(results)


def concave_hulls(
    points: DataFrame,
    keys: Sequence[str],
    ratios: Sequence[float] = (0.8,),
    capacity: int = POINTS_PER_HULL,
) -> DataFrame:
    """Return one row per key and ``ratio`` with a hull ``geom`` that covers all its points and has no holes.

    Boundary Delaunay triangles are removed while their outer edge is longer than
    ``shortest + ratio * (longest - shortest)``, over the edges of the triangulation. A ratio of 1 gives the convex
    hull. Collinear points give a line, and a single point gives a point geometry.
    """
    if not ratios or not all(0 <= ratio <= 1 for ratio in ratios):
        raise ValueError(f"Hull ratios must lie between 0 and 1, not {ratios}")
    non_skewed, skewed = split_skewed_groups(
        _select_positions(points, keys), keys, capacity
    )
    groups = _collect_positions(non_skewed, keys).selectExpr("*", "NULL AS survey")
    if skewed is not None:
        groups = groups.unionByName(
            _thin_points(
                skewed.drop("group_size").distinct(), keys, min(ratios), capacity
            )
        )
    hulls = apply_kernel(
        delaunay.concave_hulls,
        f"array<{GEOMETRY_DDL}>",
        "members",
        "survey",
        ratios=list(ratios),
    )
    by_ratio = f"inline(arrays_zip(array({', '.join(f'{ratio}D' for ratio in ratios)}), hulls)) AS (ratio, geom)"
    return groups.withColumn("hulls", hulls).selectExpr(*keys, by_ratio)
