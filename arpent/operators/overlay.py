"""Polygon overlay operators: repair, dissolve, union by key and erase.

Spark groups related shapes into batches of at most ``fan_in``, or fewer if they have many vertices. Larger groups use
a tree reduction: neighbours are unioned first to remove interior borders early, and polygons that are disjoint from
all remaining shapes are excluded from later overlays.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, when

from arpent.functions.binding import evaluate_once
from arpent.functions.geometry import (
    sum_over_segments_sql,
    area,
    bbox_sql,
    geometry_hash,
    geometry_sql,
    has_polygons,
    largest_polygon,
    paths_sql,
    explode_segments,
    vertex_count,
    vertices_sql,
)
from arpent.functions.validity import is_definitely_valid
from arpent.kernels import clipping, overlay
from arpent.kernels.columns import GEOMETRY_DDL, apply_kernel
from arpent.operators.box_join import box_join
from arpent.operators.partitioning import (
    join_summary,
    split_skewed_groups,
    repartition_by_keys,
    union_all,
    with_blocks,
)
from arpent.schemas import XY
from arpent.storage import materialize

FAN_IN = 256
VERTICES_PER_WEIGHT_UNIT = 512
MAX_MASK_VERTICES = 2048
TILE_PIECES_TYPE = f"array<struct<tile_x:bigint,tile_y:bigint,geom:{GEOMETRY_DDL}>>"

# Merges each key's shapes into one. Each group must be small enough for a single task.
UnionFn = Callable[[DataFrame, Sequence[str]], DataFrame]


def repair_polygons(df: DataFrame) -> DataFrame:
    """Add ``was_valid`` and rebuild invalid shapes as valid polygons covering the same even-odd region.

    A native Spark check identifies shapes that are definitely valid, so only the rest are sent to the overlay kernel.
    """
    prechecked = df.withColumn("_is_plain", evaluate_once(is_definitely_valid()))
    unverified_geom = expr("IF(_is_plain, NULL, geom)")
    checked = prechecked.withColumn(
        "_repair",
        apply_kernel(
            overlay.repair,
            f"struct<geom:{GEOMETRY_DDL},was_valid:boolean>",
            unverified_geom,
        ),
    )
    was_valid = expr("_is_plain OR _repair.was_valid")
    repaired = {
        "geom": when(was_valid, col("geom")).otherwise(col("_repair.geom")),
        "was_valid": was_valid,
    }
    return checked.withColumns(repaired).drop("_is_plain", "_repair")


def with_region_area(df: DataFrame, output_col: str = "area") -> DataFrame:
    """Add the area of each shape's region, whether or not the shape is valid."""
    with_area = repair_polygons(df.selectExpr("*", "geom AS _original")).withColumn(
        output_col, area()
    )
    return with_area.drop("geom", "was_valid").withColumnRenamed("_original", "geom")


def with_label_point(df: DataFrame) -> DataFrame:
    """Add ``label_point``, strictly inside the largest polygon of each shape. All shapes must have a non-zero area."""
    label_point = apply_kernel(overlay.interior_points, XY.simpleString(), "_rings")
    largest = df.withColumn("_rings", evaluate_once(largest_polygon()["rings"]))
    return largest.withColumn("label_point", label_point).drop("_rings")


def union_geometries(shapes: Column | str) -> Column:
    """Return the valid union of an array of shapes. Lines and points are kept only where nothing else covers them."""
    return apply_kernel(overlay.union, GEOMETRY_DDL, shapes)


def subtract_geometries(target: Column | str, masks: Column | str) -> Column:
    """Return the valid difference between ``target`` and the regions in the ``masks`` array, which may be null."""
    return apply_kernel(overlay.difference, GEOMETRY_DDL, target, masks)


def deduplicate_shapes(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by ``keys`` and geometry, adding the geometry hash as ``shape_id``."""
    return df.select(*keys, "geom", geometry_hash().alias("shape_id")).dropDuplicates(
        [*keys, "shape_id"]
    )


def split_by_grid(df: DataFrame) -> DataFrame:
    """Clip each region to a grid of its ``tile_size``, returning one row per piece with ``tile_x`` and ``tile_y``."""
    passthrough_cols = [
        name for name in df.columns if name not in ("geom", "tile_x", "tile_y")
    ]
    pieces = apply_kernel(clipping.square_tiles, TILE_PIECES_TYPE, "geom", "tile_size")
    return df.withColumn("_pieces", pieces).selectExpr(
        *passthrough_cols, "inline(_pieces)"
    )


def _collect_shapes(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        repartition_by_keys(shapes, keys)
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(geom)) AS parts"))
    )


def _union_shapes(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _collect_shapes(shapes, keys).select(
        *keys, union_geometries("parts").alias("geom")
    )


def _dissolve_shapes(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Orient each edge with the interior on its left, cancel opposite edges, and trace the remaining boundary."""
    signed_area = sum_over_segments_sql(
        "ring", "({a}.x - {b}.x) * (({a}.y - {o}.y) + ({b}.y - {o}.y))"
    )
    oriented_ring = (
        f"struct(ring AS ring, IF(({signed_area} > 0) = (place = 0), 1, -1) AS way)"
    )
    rings = f"flatten(transform(geom.polygons, rings -> transform(rings, (ring, place) -> {oriented_ring})))"
    endpoints = (
        f"IF(a < b, {end}.{k}, {other}.{k}) AS {k}{index}"
        for end, other, index in ("ab1", "ba2")
        for k in "xy"
    )
    return (
        repartition_by_keys(repair_polygons(shapes), keys)
        .selectExpr(*keys, "geom IS NOT NULL AS has_shape", f"inline_outer({rings})")
        .select(*keys, "has_shape", "way", explode_segments("ring", outer=True))
        .selectExpr(*keys, "has_shape", *endpoints, "IF(a < b, way, -way) AS count")
        .groupBy(*keys, "x1", "y1", "x2", "y2")
        .agg(expr("sum(count) AS count"), expr("bool_or(has_shape) AS has_shape"))
        .groupBy(*keys)
        .agg(
            expr(
                "collect_list(struct(x1, y1, x2, y2, count)) FILTER (WHERE count != 0) AS sides"
            ),
            expr("bool_or(has_shape) AS has_shape"),
        )
        .select(
            *keys,
            apply_kernel(
                overlay.trace, GEOMETRY_DDL, expr("IF(has_shape, sides, NULL)")
            ).alias("geom"),
        )
    )


def _split_isolated_polygons(
    shapes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid shape of each ``block`` without polygons isolated from other blocks, and their ``rings``."""
    block_keys = ["group", "block"]
    polygon_keys = ["group", "block", "place"]
    shapes = shapes.withColumn("group", struct(*keys))
    polygons = shapes.selectExpr(
        *keys, *block_keys, "posexplode(geom.polygons) AS (place, rings)"
    )
    paths = shapes.selectExpr(
        "group", "block AS other", f"explode({paths_sql()}) AS path"
    )
    overlaps = box_join(
        polygons.selectExpr(*polygon_keys, f"{bbox_sql('rings[0]')} AS box"),
        paths.selectExpr("group", "other", f"{bbox_sql('path')} AS box"),
        ["group"],
    )
    overlaps = materialize(
        overlaps.filter("block != other").select(polygon_keys).distinct()
    )
    overlapping = (
        join_summary(polygons, overlaps, polygon_keys)
        .groupBy(block_keys)
        .agg(expr("sort_array(collect_list(rings)) AS kept"))
    )
    remaining_geom = (
        col("geom").withField("polygons", expr("coalesce(kept, array())")).alias("geom")
    )
    isolated = join_summary(polygons, overlaps, polygon_keys, "left_anti").select(
        *keys, "rings"
    )
    return (
        materialize(
            join_summary(shapes, overlapping, block_keys, "left").select(
                *keys, remaining_geom
            )
        ),
        isolated,
    )


def _limit_shapes_per_key(
    shapes: DataFrame,
    keys: Sequence[str],
    fan_in: int,
    union_fn: UnionFn,
    set_aside: bool,
) -> tuple[DataFrame, list[DataFrame]]:
    """Reduce each key's shapes to fit one task. Return them and, with ``set_aside``, any isolated polygons.

    Together, the outputs have the same union as the input. Shapes are weighted by vertex count, capped so that any
    two fit in a block, so each iteration at least halves the shape count of every skewed key.
    """
    if fan_in < 2:
        raise ValueError(f"Uniting needs a fan-in of two or more, not {fan_in}")
    weight = f"least(greatest(ceil(array_size({vertices_sql()}) / {VERTICES_PER_WEIGHT_UNIT}), 1), {fan_in // 2})"
    remaining = shapes.select(*keys, "geom")
    reduced_dfs = []
    isolated_dfs = []
    while True:
        unskewed, skewed = split_skewed_groups(remaining, keys, fan_in, weight)
        reduced_dfs.append(unskewed)
        if skewed is None:
            return union_all(reduced_dfs), isolated_dfs
        anchored = materialize(
            deduplicate_shapes(skewed, keys).selectExpr(
                "*", f"get({vertices_sql()}, 0) AS anchor"
            )
        )
        blocks = with_blocks(
            anchored, keys, "anchor.x", "anchor.y", fan_in, weight
        ).select(*keys, "block", "geom")
        merged = materialize(union_fn(blocks, [*keys, "block"]))
        if len(reduced_dfs) > 1 and merged.count() >= remaining.count():
            raise RuntimeError(
                "A turn of the union did not reduce the number of shapes"
            )
        remaining = merged.drop("block")
        if set_aside:
            remaining, isolated = _split_isolated_polygons(merged, keys)
            isolated_dfs.append(isolated)


def _tree_reduce_shapes(
    shapes: DataFrame, keys: Sequence[str], fan_in: int, union_fn: UnionFn
) -> DataFrame:
    reduced, isolated_dfs = _limit_shapes_per_key(
        shapes, keys, fan_in, union_fn, set_aside=True
    )
    if not isolated_dfs:
        return union_fn(reduced, keys)
    isolated = (
        union_all(isolated_dfs).groupBy(*keys).agg(expr("collect_list(rings) AS apart"))
    )
    kind = """CASE WHEN size(geom.points) + size(geom.lines) > 0 THEN 'GeometryCollection'
        WHEN size(geom.polygons) + size(apart) > 1 THEN 'MultiPolygon' ELSE 'Polygon' END"""
    combined_geom = expr(
        geometry_sql(
            kind, "geom.points", "geom.lines", "sort_array(geom.polygons || apart)"
        )
    )
    joined = join_summary(union_fn(reduced, keys), isolated, keys, "left")
    return joined.select(
        *keys, when(isnull("apart"), col("geom")).otherwise(combined_geom).alias("geom")
    )


def collect_shapes_by_key(
    shapes: DataFrame, keys: Sequence[str], fan_in: int = FAN_IN
) -> DataFrame:
    """Return one row per key with ``parts``: at most ``fan_in`` shapes with the same union as the key's input."""
    return _collect_shapes(
        _limit_shapes_per_key(shapes, keys, fan_in, _union_shapes, set_aside=False)[0],
        keys,
    )


def union_by_key(
    shapes: DataFrame, keys: Sequence[str], fan_in: int = FAN_IN
) -> DataFrame:
    """Union each key's shapes, of any geometry type, into one valid ``geom``, or null if the key has none."""
    return _tree_reduce_shapes(shapes, keys, fan_in, _union_shapes)


def dissolve(shapes: DataFrame, keys: Sequence[str], fan_in: int = FAN_IN) -> DataFrame:
    """Like ``union_by_key``, but for mostly adjacent regions: an aggregation removes shared edges first."""
    return _tree_reduce_shapes(shapes, keys, fan_in, _dissolve_shapes)


def erase_by_key(
    targets: DataFrame, masks: DataFrame, keys: Sequence[str], fan_in: int = FAN_IN
) -> DataFrame:
    """Subtract the masks with matching ``keys`` from each target. Unmatched targets are returned unchanged."""
    joined = repartition_by_keys(
        join_summary(targets, collect_shapes_by_key(masks, keys, fan_in), keys, "left")
    )
    erased = joined.withColumn(
        "_rest", subtract_geometries(expr("IF(parts IS NULL, NULL, geom)"), "parts")
    )
    return erased.withColumn("geom", coalesce("_rest", "geom")).drop("parts", "_rest")


def _build_mask_pieces(masks: DataFrame, fan_in: int, limit: int) -> DataFrame:
    """Return deduplicated pieces covering the same region as the masks, to limit the data joined to each target.

    Dense clusters of similarly sized masks are unioned once for all targets. Masks over ``limit`` vertices are tiled.
    """
    geom_and_bbox = ["geom", f"{bbox_sql(vertices_sql())} AS box"]
    span = "greatest(box.max_x - box.min_x, box.max_y - box.min_y, 1E-6)"
    bucketed = (
        masks.filter(has_polygons())
        .selectExpr(*geom_and_bbox)
        .selectExpr("*", f"pow(2, ceil(log2({span}))) AS size")
        .selectExpr(
            "geom",
            "struct(size, floor(box.min_x / size) AS x, floor(box.min_y / size) AS y) AS spot",
        )
    )
    unskewed, skewed = split_skewed_groups(bucketed, ["spot"], fan_in)
    if skewed is not None:
        unskewed = unskewed.unionByName(
            materialize(union_by_key(skewed, ["spot"], fan_in))
        )
    distinct = (
        deduplicate_shapes(unskewed)
        .selectExpr(*geom_and_bbox)
        .withColumn("vertices", vertex_count())
    )
    tile_size = (
        f"pow(2, floor(log2({span} / least(2 * vertices / {limit}, 128)))) AS tile_size"
    )
    tiled = split_by_grid(
        distinct.filter(f"vertices > {limit}").selectExpr("geom", tile_size)
    )
    pieces = (
        distinct.filter(f"vertices <= {limit}")
        .select("geom")
        .union(tiled.select("geom"))
    )
    return pieces.select("geom", geometry_hash().alias("mask_id"))


def _get_ring_bboxes(shapes: DataFrame, key: str) -> DataFrame:
    rings = shapes.selectExpr(key, "explode(flatten(geom.polygons)) AS ring")
    return rings.selectExpr(key, f"{bbox_sql('ring')} AS box")


def erase(
    targets: DataFrame,
    masks: DataFrame,
    fan_in: int = FAN_IN,
    mask_vertices: int = MAX_MASK_VERTICES,
) -> DataFrame:
    """Subtract all mask regions from each valid target. Fully covered targets are kept as EMPTY geometries."""
    targets = targets.withColumn("target_id", geometry_hash())
    pieces = materialize(_build_mask_pieces(masks, fan_in, mask_vertices))
    overlaps = box_join(
        _get_ring_bboxes(targets, "target_id"), _get_ring_bboxes(pieces, "mask_id")
    ).distinct()
    return erase_by_key(
        targets, materialize(overlaps.join(pieces, "mask_id")), ["target_id"], fan_in
    ).drop("target_id")
