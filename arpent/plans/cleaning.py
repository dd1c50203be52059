"""Cleans layers for mapping: removes overlaps, fills slivers and tightens hulls stretched by outlier addresses."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, try_divide

from arpent.functions.geometry import area, geometry_hash, perimeter
from arpent.operators.adjacency import extract_boundary_segments, find_shared_borders
from arpent.operators.coverage import find_enclosed_gaps, find_overlaps
from arpent.operators.hulls import buffered_hulls
from arpent.operators.overlay import erase_by_key, union_by_key
from arpent.plans.boundaries import (
    CODE_KEY,
    BoundaryBuild,
    cluster_points,
    build_third_tier,
)
from arpent.session import run_concurrently
from arpent.storage import materialize

MAX_SLIVER_WIDTH = 2e-4
SETTLEMENT_GAP_M = 500.0
PATCH_MARGIN = 5e-4


def compactness(geom: str = "geom") -> Column:
    """Return the ratio of a shape's area to that of a circle with the same perimeter (Polsby and Popper, 1991)."""
    return try_divide(expr("4 * pi()") * area(geom), F.pow(perimeter(geom), 2))


def remove_overlaps(shapes: DataFrame, key: str) -> DataFrame:
    """Assign each overlap to the smallest shape involved, to preserve enclaves. Requires one row per key."""
    overlaps = find_overlaps(shapes, key).selectExpr(
        "a", "b", "round(share_a / share_b, 9) >= 1 AS a_wins"
    )
    erase_pairs = overlaps.selectExpr(
        f"IF(a_wins, b, a) AS {key}", "IF(a_wins, a, b) AS winner"
    )
    return erase_by_key(
        shapes,
        materialize(erase_pairs).join(
            shapes.selectExpr(f"{key} AS winner", "geom"), "winner"
        ),
        [key],
    )


def _assign_by_longest_border(
    slivers: DataFrame, shapes: DataFrame, key: str
) -> DataFrame:
    """Assign each sliver the key of the shape with the longest shared border, dropping slivers with no neighbour."""
    slivers = slivers.withColumn("scrap", F.hex(geometry_hash()))
    sliver_edges = extract_boundary_segments(
        slivers, "struct(0 AS layer, scrap AS name)"
    )
    shape_edges = extract_boundary_segments(
        shapes, f"struct(1 AS layer, {key} AS name)"
    )
    borders = find_shared_borders(sliver_edges.union(shape_edges), min_length=0).filter(
        "a.layer = 0 AND b.layer = 1"
    )
    assignments = borders.groupBy(expr("a.name AS scrap")).agg(
        expr(f"min_by(b.name, (round(-shared_length, 12), b.name)) AS {key}")
    )
    return slivers.join(assignments, "scrap").drop("scrap")


def clean_coverage(
    shapes: DataFrame, key: str, max_width: float = MAX_SLIVER_WIDTH
) -> DataFrame:
    """Remove overlaps and fill slivers, returning one row per key with its geometry and the area lost and gained.

    An enclosed gap is a sliver if its mean width is at most ``max_width`` degrees, about 20 m by default. It is merged
    into the neighbour with the longest shared border. Wider gaps are treated as lakes and kept, regardless of length.
    """
    is_sliver = 2 * area() / perimeter() <= max_width
    trimmed, slivers = run_concurrently(
        shapes.sparkSession,
        lambda: materialize(
            remove_overlaps(
                shapes.select(key, "geom", area().alias("area_before")), key
            )
        ),
        lambda: materialize(find_enclosed_gaps(shapes).filter(is_sliver)),
    )
    assigned_slivers = materialize(_assign_by_longest_border(slivers, trimmed, key))
    sliver_stats = assigned_slivers.groupBy(key).agg(
        expr("count(*) AS slivers_filled"), F.sum(area()).alias("sliver_area")
    )
    overlap_stats = trimmed.select(
        key,
        "area_before",
        greatest(col("area_before") - area(), lit(0.0)).alias("overlap_area"),
    )
    cleaned = union_by_key(
        trimmed.select(key, "geom").unionByName(assigned_slivers), [key]
    )
    return (
        overlap_stats.join(sliver_stats, key, "left")
        .fillna(0, ["slivers_filled", "sliver_area"])
        .join(cleaned, key)
    )


def _cluster_settlements(build: BoundaryBuild, gap_m: float) -> DataFrame:
    """Recluster the non-noise points into settlements, identified by ``cid`` within each postal code."""
    members = build.clustered.filter("cid IS NOT NULL").drop("cid", "point_role")
    single_linkage_settings = replace(build.settings, radius_m=gap_m, min_points=1)
    return materialize(
        cluster_points(members, build.sources.crs_definitions, single_linkage_settings)
    )


def clean_boundaries(
    build: BoundaryBuild,
    gap_m: float = SETTLEMENT_GAP_M,
    buffer_distance: float = PATCH_MARGIN,
) -> DataFrame:
    """Return a build's codes and tiers with compact hulls and no overlapping polygons.

    A few outlier addresses can stretch a hull across several neighbours. Each cluster is therefore split into
    settlements wherever its addresses are more than ``gap_m`` apart. Every settlement, even a single address,
    becomes a convex hull buffered by ``buffer_distance``, and the area between settlements stays with the zones.
    """
    settlement_hulls = buffered_hulls(
        _cluster_settlements(build, gap_m), [*CODE_KEY, "cid"], buffer_distance
    )
    second_tier = union_by_key(materialize(settlement_hulls), CODE_KEY).selectExpr(
        "*", "2 AS tier"
    )
    polygons = materialize(build.first_tier.unionByName(second_tier))
    return remove_overlaps(polygons, "code_postal").unionByName(
        build_third_tier(build.sources.postal_registry, polygons)
    )
