"""Map layers and planning tables derived from the boundaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from arpent.functions import geometry
from arpent.functions.geojson import to_feature
from arpent.functions.wkt import to_wkt
from arpent.operators.adjacency import extract_boundary_segments, find_shared_borders
from arpent.operators.containment import COVER_MARGIN, index_shapes, points_in_polygons
from arpent.operators.coverage import build_crosswalk
from arpent.operators.grouping import group_neighbours
from arpent.operators.overlay import dissolve, with_label_point
from arpent.operators.partitioning import join_summary, repartition_if_needed
from arpent.operators.reach import find_pairs_within_distance
from arpent.operators.simplify import simplify_layer
from arpent.plans.boundaries import CODE_KEY, BoundaryBuild
from arpent.plans.cleaning import compactness, clean_boundaries
from arpent.plans.map_tiles import DEFAULT_ZOOM, build_map_tiles, write_tiles
from arpent.sources.geojson import write_feature_collections
from arpent.storage import get_job_output, materialize


def boundary_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each boundary's surface area in square kilometres and its postal code's address density."""
    build = BoundaryBuild.from_folder(spark, folder)
    counts = build.sources.addresses.groupBy(CODE_KEY).agg(
        expr("count(*) AS address_rows")
    )
    boundary_stats = build.boundaries.select(
        *CODE_KEY, "tier", geometry.area_km2().alias("area_km2")
    ).join(counts, CODE_KEY, "left")
    return boundary_stats.fillna(0, "address_rows").selectExpr(
        "*", "try_divide(address_rows, area_km2) AS addresses_per_km2"
    )


def boundary_label_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each area's centroid and bounding box, and a label point guaranteed to lie inside it."""
    areas = BoundaryBuild.from_folder(spark, folder).boundaries.filter(
        geometry.has_polygons()
    )
    return with_label_point(areas).select(
        *CODE_KEY,
        geometry.centroid("x").alias("centre_lon"),
        geometry.centroid("y").alias("centre_lat"),
        *geometry.bbox_columns("flatten(flatten(geom.polygons))"),
        expr("label_point.x AS label_lon"),
        expr("label_point.y AS label_lat"),
    )


def boundary_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Find adjacent zone-based areas, with the shared border's length and its fraction of each perimeter."""
    areas = BoundaryBuild.from_folder(spark, folder).first_tier
    pairs = find_shared_borders(extract_boundary_segments(areas, "code_postal"))
    for side in "ab":
        pairs = join_summary(
            pairs,
            areas.select(
                col("code_postal").alias(side),
                geometry.perimeter().alias(f"length_{side}"),
            ),
            [side],
        )
    share_exprs = (
        f"least(shared_length / length_{side}, 1D) AS share_{side}" for side in "ab"
    )
    return pairs.selectExpr("a AS code_a", "b AS code_b", "shared_length", *share_exprs)


def code_municipality_crosswalk(
    spark: SparkSession, folder: str, min_area: float = 1e-8
) -> DataFrame:
    """Build an area-weighted crosswalk between postal codes and municipalities."""
    build = BoundaryBuild.from_folder(spark, folder)
    pairs = build_crosswalk(
        build.boundaries, "struct(code_postal, tier)", build.sources.zones, "code_insee"
    )
    return pairs.filter(f"shared_area >= {min_area}D").selectExpr(
        "a.code_postal",
        "b AS code_insee",
        "a.tier",
        "shared_area",
        "share_a AS code_share",
        "share_b AS municipality_share",
    )


def boundary_map_tiles(
    spark: SparkSession, folder: str, zoom: int = DEFAULT_ZOOM
) -> DataFrame:
    """Clip the boundaries to web map tiles and write them for per-tile lookup."""
    boundaries = BoundaryBuild.from_folder(spark, folder).boundaries
    return write_tiles(
        build_map_tiles(boundaries, zoom), get_job_output(spark, "tiles")
    )


def simplify_boundaries(
    spark: SparkSession, folder: str, tolerance: float = 0.001
) -> DataFrame:
    """Simplify the zone-based boundaries, preserving shared borders, and write a lightweight GeoJSON layer."""
    areas = BoundaryBuild.from_folder(spark, folder).first_tier
    simplified = materialize(simplify_layer(areas, "code_postal", tolerance))
    with get_job_output(spark, "light-layer").new() as output:
        write_feature_collections(
            simplified.select(to_feature(CODE_KEY, decimals=None).alias("feature")),
            output,
        )
    return simplified.join(
        areas.select(*CODE_KEY, geometry.area().alias("area_before")), CODE_KEY
    ).select(
        *CODE_KEY,
        "area_before",
        geometry.area().alias("area_after"),
        geometry.vertex_count().cast("bigint").alias("vertices"),
        to_wkt().alias("wkt"),
    )


def tidy_cluster_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Write boundaries with compact hulls and no overlaps, and report shape metrics and point coverage before and after."""
    build = BoundaryBuild.from_folder(spark, folder)

    def build_metric_columns(suffix: str) -> list[Column]:
        metrics = {
            "area": geometry.area(),
            "compactness": compactness(),
            "polygons": geometry.polygon_count(),
            "holes": geometry.hole_count(),
        }
        return [metric.alias(f"{name}_{suffix}") for name, metric in metrics.items()]

    metrics_before = build.boundaries.select(
        *CODE_KEY, "tier", *build_metric_columns("before")
    )
    cleaned = get_job_output(spark, "tidy-boundaries").write(clean_boundaries(build))
    members = build.clustered.filter("cid IS NOT NULL").select(*CODE_KEY, "lon", "lat")

    def find_covered_points(boundaries: DataFrame) -> DataFrame:
        hulls = boundaries.filter("tier = 2").withColumnRenamed("code_postal", "hull")
        matched = points_in_polygons(
            members, index_shapes(hulls, "hull", COVER_MARGIN), with_rings=True
        )
        return matched.filter("hull = code_postal")

    points_by_metric = {
        "members": members,
        "covered_before": find_covered_points(build.boundaries),
        "covered_after": find_covered_points(cleaned),
    }
    report = metrics_before.join(
        cleaned.select(
            *CODE_KEY, *build_metric_columns("after"), to_wkt().alias("wkt")
        ),
        CODE_KEY,
    )
    for name, points in points_by_metric.items():
        report = report.join(
            points.groupBy(CODE_KEY).agg(count("*").alias(name)), CODE_KEY, "left"
        )
    return report.fillna(0, list(points_by_metric))


def codes_within_reach(
    spark: SparkSession, folder: str, max_distance_m: float = 5000.0
) -> DataFrame:
    """Find code pairs whose boundaries lie within ``max_distance_m`` metres, for radius searches and catchment areas."""
    boundaries = BoundaryBuild.from_folder(spark, folder).boundaries
    return find_pairs_within_distance(
        boundaries, "struct(code_postal, tier)", max_distance_m
    ).selectExpr(
        "a.code_postal AS code_a",
        "b.code_postal AS code_b",
        "a.tier AS tier_a",
        "b.tier AS tier_b",
        "distance_m",
    )


def plan_territories(
    spark: SparkSession, folder: str, max_load: int = 1000
) -> DataFrame:
    """Group neighbouring zone-based areas into territories of limited address load, and write their boundaries."""
    build = BoundaryBuild.from_folder(spark, folder)
    areas = build.first_tier.filter(geometry.has_polygons())
    index = index_shapes(areas, "code_postal", COVER_MARGIN)
    covered_addresses = points_in_polygons(
        repartition_if_needed(build.sources.addresses.select("lon", "lat")),
        index,
        with_rings=True,
    )
    loads = areas.join(
        covered_addresses.groupBy(CODE_KEY).count(), CODE_KEY, "left"
    ).selectExpr("code_postal AS node", "coalesce(count, 0) AS load")
    borders = find_shared_borders(
        extract_boundary_segments(areas, "code_postal")
    ).withColumnRenamed("shared_length", "strength")
    members = group_neighbours(loads, borders, max_load)
    territories = members.groupBy("group").agg(
        expr("min(node) AS territory"),
        expr("count(*) AS territory_codes"),
        expr("sum(load) AS territory_load"),
    )
    assignments = join_summary(members, territories, ["group"]).drop("group")
    assignments = assignments.withColumnsRenamed(
        {"node": "code_postal", "load": "address_rows"}
    )
    get_job_output(spark, "territories").write(
        dissolve(materialize(areas.join(assignments, CODE_KEY)), ["territory"])
    )
    return assignments
