"""Tiled overlay operations on whole layers: union, gaps and intersection areas.

Shapes are clipped to a grid that is subdivided wherever a tile has too many vertices, which bounds the input of each
task. Measures are summed over tiles. Polygons are reassembled as the connected components of the pieces that are
adjacent along tile boundaries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from arpent.functions.binding import let_sql, evaluate_once
from arpent.functions.geometry import (
    area,
    bbox_sql,
    has_polygons,
    hole_count,
    perimeter,
    make_polygon,
    make_rectangle,
    explode_segments,
)
from arpent.kernels import overlay
from arpent.kernels.columns import apply_kernel
from arpent.operators.adjacency import COLLINEAR_TOLERANCE, find_overlapping_segments
from arpent.operators.box_join import box_join
from arpent.operators.components import connected_components
from arpent.operators.overlay import (
    FAN_IN,
    split_by_grid,
    deduplicate_shapes,
    erase_by_key,
    union_by_key,
)
from arpent.operators.partitioning import (
    join_summary,
    split_skewed_groups,
    repartition_by_keys,
    union_all,
)
from arpent.storage import materialize

TILE_SIZE = 0.25
MAX_TILE_VERTICES = 20_000
MAX_MERGE_VERTICES = 200_000
TILE_KEY = ["tile_size", "tile_x", "tile_y"]

_MIN_TILE_SIZE = 2.0**-22
_OUTSIDE_LABEL = ""


def _tile_rectangle() -> Column:
    return make_rectangle(
        "tile_x * tile_size",
        "tile_y * tile_size",
        "(tile_x + 1) * tile_size",
        "(tile_y + 1) * tile_size",
    )


def clip_to_tiles(
    shapes: DataFrame, size: float = TILE_SIZE, capacity: int = MAX_TILE_VERTICES
) -> DataFrame:
    """Clip polygons to disjoint tiles of at most ``size`` (a power of two) and at most ``capacity`` vertices."""
    interior_vertex_count = "size(filter(flatten(flatten(geom.polygons)), v -> v.x % tile_size != 0 AND v.y % tile_size != 0))"
    results, skewed = [], shapes.filter(has_polygons())
    while skewed is not None:
        clipped = materialize(
            split_by_grid(skewed.selectExpr(*shapes.columns, f"{size}D AS tile_size"))
        )
        non_skewed, skewed = (
            split_skewed_groups(clipped, TILE_KEY, capacity, interior_vertex_count)
            if size > _MIN_TILE_SIZE
            else (clipped, None)
        )
        results.append(non_skewed)
        size /= 4
    return union_all(results)


def _explode_patches(tiles: DataFrame) -> DataFrame:
    """Explode each tile to one row per polygon, identified by ``patch``."""
    polygons = tiles.selectExpr(
        *TILE_KEY, "posexplode(geom.polygons) AS (place, rings)"
    )
    patch_id = expr(
        "concat_ws(' ', tile_x * tile_size, tile_y * tile_size, place) AS patch"
    )
    return polygons.select(patch_id, "tile_size", make_polygon("rings").alias("geom"))


def _tile_boundary_segments(patches: DataFrame) -> DataFrame:
    """Return the patch segments (``a``, ``b``) that lie on the boundary of their tile."""
    on_tile_boundary = " OR ".join(
        f"greatest(abs(a.{axis} - rint(a.{axis} / tile_size) * tile_size), abs(a.{axis} - b.{axis})) <= {COLLINEAR_TOLERANCE}D"
        for axis in "xy"
    )
    rings = patches.selectExpr("*", "explode(flatten(geom.polygons)) AS ring").drop(
        "geom"
    )
    return (
        rings.select("*", explode_segments("ring"))
        .filter(on_tile_boundary)
        .drop("ring")
    )


def _quantize_vertex_sql(vertex: str) -> str:
    """Build SQL that snaps a vertex to a grid coarse enough for adjacent tiles to produce the same value."""
    return f"struct({', '.join(f'floor({vertex}.{axis} * {2**32} + 0.382) AS {axis}' for axis in 'xy')})"


@dataclass(frozen=True)
class Mosaic:
    """Polygons stored as per-tile ``patches`` that share a ``component`` ID, plus their shared edges (``seams``)."""

    patches: DataFrame
    seams: DataFrame

    @classmethod
    def of(cls, patches: DataFrame) -> "Mosaic":
        """Group patches into connected components, dropping those connected to the exterior."""
        patches = materialize(patches)
        seams = materialize(
            find_overlapping_segments(
                _tile_boundary_segments(patches).withColumnRenamed("patch", "owner")
            )
        )
        components = connected_components(
            seams.selectExpr("item.owner AS a", "other.owner AS b").distinct()
        )
        joined = patches.join(
            components.withColumnRenamed("node", "patch"), "patch", "left"
        )
        joined = joined.withColumn("component", coalesce("component", "patch"))
        return cls(
            materialize(joined.filter(f"component != '{_OUTSIDE_LABEL}'")), seams
        )

    def polygons(self, max_vertices: int | None = None) -> DataFrame:
        """Merge each ``component`` into one valid polygon ``geom``. Those over ``max_vertices`` stay as patches."""
        within_limit, oversized = self.patches, None
        if max_vertices is not None:
            within_limit, oversized = split_skewed_groups(
                within_limit,
                ["component"],
                max_vertices,
                "size(flatten(geom.polygons[0]))",
            )
        merged = union_by_key(within_limit, ["component"]).selectExpr(
            "component", "explode(geom.polygons) AS rings"
        )
        merged_polygons = merged.select(
            "component", make_polygon("rings").alias("geom")
        )
        return (
            merged_polygons
            if oversized is None
            else merged_polygons.union(oversized.select("component", "geom"))
        )

    def measures(self, min_hole_area: float = 0.0) -> DataFrame:
        """Compute the ``area``, ``perimeter`` and ``holes`` of each ``component`` from its patches and seams.

        Holes are counted with Euler's formula: each additional patch at a vertex adds a cycle, and each seam
        segment removes one. A hole that spans tiles is counted regardless of ``min_hole_area``.
        """
        patch_measures = self.patches.select(
            "component",
            area().alias("area"),
            perimeter().alias("perimeter"),
            (hole_count(min_area=min_hole_area) - 1).alias("holes"),
        )
        endpoints = [
            ", ".join(_quantize_vertex_sql(f"{side}.{end}") for end in "ab")
            for side in ("item", "other")
        ]
        has_length = "greatest(least({0}), least({1})) < least(greatest({0}), greatest({1}))".format(
            *endpoints
        )
        seam_measures = self.seams.join(
            self.patches, expr("item.owner = patch")
        ).selectExpr(
            "component",
            "0D AS area",
            "-2 * overlap AS perimeter",
            f"-int({has_length}) AS holes",
        )
        vertex_cycles = (
            self._vertices()
            .groupBy("component", "spot")
            .agg(expr("count(DISTINCT patch) - 1 AS holes"))
        )
        contributions = union_all(
            [
                patch_measures,
                seam_measures,
                vertex_cycles.selectExpr(
                    "component", "0D AS area", "0D AS perimeter", "holes"
                ),
            ]
        )
        return contributions.groupBy("component").agg(
            expr("sum(area) AS area"),
            expr("sum(perimeter) AS perimeter"),
            expr("1 + sum(holes) AS holes"),
        )

    def _vertices(self) -> DataFrame:
        """Return each patch's quantized vertices (``spot``), plus other patches' vertices on its tile edges."""
        boundary_segments = _tile_boundary_segments(self.patches)
        padded_corners = ", ".join(
            f"struct(v.x {sign} {COLLINEAR_TOLERANCE}D AS x, v.y {sign} {COLLINEAR_TOLERANCE}D AS y)"
            for sign in "-+"
        )
        endpoints = boundary_segments.selectExpr(
            "component", "explode(array(a, b)) AS v"
        ).distinct()
        boundary_vertices = box_join(
            endpoints.selectExpr("*", f"{bbox_sql(f'array({padded_corners})')} AS box"),
            boundary_segments.selectExpr(
                "component", "patch", f"{bbox_sql('array(a, b)')} AS box"
            ),
            ["component"],
        )
        patch_vertices = self.patches.selectExpr(
            "component", "patch", "explode(flatten(geom.polygons[0])) AS v"
        )
        return patch_vertices.unionByName(boundary_vertices).selectExpr(
            "component", "patch", f"{_quantize_vertex_sql('v')} AS spot"
        )


def tiled_union(
    shapes: DataFrame, size: float = TILE_SIZE, capacity: int = MAX_TILE_VERTICES
) -> Mosaic:
    """Compute the union of all polygons in ``shapes``."""
    clipped = clip_to_tiles(deduplicate_shapes(shapes).select("geom"), size, capacity)
    return Mosaic.of(_explode_patches(union_by_key(clipped, TILE_KEY)))


def _gap_candidate_tiles(occupied_tiles: DataFrame) -> DataFrame:
    """Return the tiles within the occupied range of both their row and column. Only these can contain a gap."""
    spans = [
        occupied_tiles.groupBy(group_col).agg(
            expr(
                f"explode(sequence(min({range_col}), max({range_col}))) AS {range_col}"
            )
        )
        for group_col, range_col in (("tile_y", "tile_x"), ("tile_x", "tile_y"))
    ]
    return spans[0].join(spans[1], ["tile_x", "tile_y"])


def find_enclosed_gaps(
    shapes: DataFrame, size: float = TILE_SIZE, capacity: int = MAX_TILE_VERTICES
) -> DataFrame:
    """Return the enclosed areas that no shape covers, as one valid polygon ``geom`` per row."""
    rings = shapes.selectExpr("explode(flatten(geom.polygons)) AS ring")
    for axis in "xy":
        tile_range = f"sequence(floor(array_min(ring.{axis}) / {size}D), floor(array_max(ring.{axis}) / {size}D))"
        rings = rings.selectExpr("*", f"explode({tile_range}) AS tile_{axis}")
    inner_tiles = materialize(
        _gap_candidate_tiles(rings.select("tile_x", "tile_y").distinct())
    )
    neighbours = ", ".join(
        f"struct(tile_x + {dx} AS tile_x, tile_y + {dy} AS tile_y)"
        for dx, dy in ((1, 0), (-1, 0), (0, 1), (0, -1))
    )
    outer_tiles = (
        inner_tiles.selectExpr(f"inline(array({neighbours}))")
        .distinct()
        .join(inner_tiles, ["tile_x", "tile_y"], "left_anti")
    )
    background, exterior = (
        tiles.selectExpr("*", f"{size}D AS tile_size").withColumn(
            "geom", _tile_rectangle()
        )
        for tiles in (inner_tiles, outer_tiles)
    )

    layers = background.selectExpr("geom", "true AS is_ground").union(
        deduplicate_shapes(shapes).selectExpr("geom", "false")
    )
    clipped = clip_to_tiles(layers, size, capacity)
    uncovered = erase_by_key(
        clipped.filter("is_ground"), clipped.filter("NOT is_ground"), TILE_KEY
    )
    patches = _explode_patches(uncovered).union(
        exterior.selectExpr(f"'{_OUTSIDE_LABEL}'", "tile_size", "geom")
    )
    return Mosaic.of(patches).polygons().select("geom")


def shared_ground(
    shapes: DataFrame,
    size: float = TILE_SIZE,
    capacity: int = MAX_TILE_VERTICES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the ``shared_area`` of each owner pair ``a`` <= ``b``. Overlaps within one ``owner`` count once.

    Subdividing tiles cannot separate owners that all cover the same point. In a tile with over twice ``fan_in``
    pieces, owners are therefore hashed into blocks, and each pair of blocks is overlaid in a separate task.
    """
    clipped = clip_to_tiles(
        deduplicate_shapes(shapes, ["owner"]).drop("shape_id"), size, capacity
    )
    clipped, skewed = split_skewed_groups(clipped, TILE_KEY, 2 * fan_in)
    clipped = clipped.selectExpr("*", "0L AS block", "0L AS partner")
    if skewed is not None:
        owner_unions = materialize(union_by_key(skewed, [*TILE_KEY, "owner"], fan_in))
        block_counts = owner_unions.groupBy(*TILE_KEY).agg(
            expr(f"ceil(count(*) / {fan_in}) AS blocks")
        )
        replicated = join_summary(owner_unions, block_counts, TILE_KEY).selectExpr(
            *owner_unions.columns,
            "pmod(xxhash64(owner), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS partner",
        )
        clipped = clipped.unionByName(replicated)
    partition_keys = [*TILE_KEY, "blocks"]
    return_type = "array<struct<a:int,b:int,area:double>>"
    owner_indices = expr(
        let_sql(
            {"owners": "pieces.owner"},
            "transform(owners, own -> array_position(owners, own) - 1)",
        )
    )
    pair = """struct(pieces[p.a].owner AS a, pieces[p.b].owner AS b, p.area AS area,
        sort_array(array(pieces[p.a].block, pieces[p.b].block)) = blocks AS counts_here)"""
    return (
        repartition_by_keys(
            clipped.withColumn("blocks", expr("sort_array(array(block, partner))")),
            partition_keys,
        )
        .groupBy(*partition_keys)
        .agg(expr("sort_array(collect_list(struct(owner, block, geom))) AS pieces"))
        .withColumn("numbers", evaluate_once(owner_indices))
        .withColumn(
            "found",
            apply_kernel(
                overlay.shared_ground, return_type, expr("pieces.geom"), "numbers"
            ),
        )
        .selectExpr(f"inline(transform(found, p -> {pair}))")
        .filter("counts_here")
        .groupBy("a", "b")
        .agg(expr("sum(area) AS shared_area"))
    )


def _with_area_fractions(shared_areas: DataFrame, pair_filter: str) -> DataFrame:
    shared_areas = materialize(shared_areas.filter(f"a = b OR {pair_filter}"))
    pairs = shared_areas.filter("a != b AND shared_area > 0")
    for side in "ab":
        pairs = join_summary(
            pairs,
            shared_areas.filter("a = b").selectExpr(
                side, f"shared_area AS area_{side}"
            ),
            [side],
        )
    fractions = (
        f"least(try_divide(shared_area, area_{side}), 1D) AS share_{side}"
        for side in "ab"
    )
    return pairs.selectExpr("a", "b", "shared_area", *fractions)


def find_overlaps(
    shapes: DataFrame,
    key: str,
    size: float = TILE_SIZE,
    capacity: int = MAX_TILE_VERTICES,
) -> DataFrame:
    """Return overlapping key pairs ``a`` < ``b``, with their ``shared_area`` and its fraction of each key's area."""
    keyed_shapes = shapes.filter(f"{key} IS NOT NULL").selectExpr(
        f"{key} AS owner", "geom"
    )
    return _with_area_fractions(shared_ground(keyed_shapes, size, capacity), "true")


def build_crosswalk(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Return overlaps as in ``find_overlaps``, between keys ``a`` of ``left`` and keys ``b`` of ``right``."""
    layers = (
        shapes.filter(f"{key} IS NOT NULL").selectExpr(
            f"'{side}' AS layer", f"{key} AS {side}", "geom"
        )
        for shapes, key, side in ((left, left_key, "a"), (right, right_key, "b"))
    )
    keyed_shapes = DataFrame.unionByName(*layers, allowMissingColumns=True).selectExpr(
        "struct(layer, a, b) AS owner", "geom"
    )
    return _with_area_fractions(
        shared_ground(keyed_shapes), "a.layer != b.layer"
    ).withColumns({"a": col("a.a"), "b": col("b.b")})
