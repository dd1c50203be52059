"""Quality metrics for the final boundaries, and address lookups against them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from arpent.functions.codes import department_code
from arpent.functions.geometry import (
    area,
    has_polygons,
    hole_count,
    largest_polygon,
    polygon_count,
    geometry_status,
)
from arpent.operators.containment import COVER_MARGIN, index_shapes, points_in_polygons
from arpent.operators.coverage import build_crosswalk, find_overlaps
from arpent.operators.partitioning import join_summary, repartition_if_needed
from arpent.operators.proximity import find_nearest_shape
from arpent.plans.boundaries import CODE_KEY, BoundaryBuild
from arpent.storage import materialize

POSITION_COLUMNS = ["lon", "lat"]


def _join_covering_boundaries(points: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Join each point to every boundary that covers it, adding that boundary's postal code as ``boundary``."""
    index = index_shapes(
        boundaries.withColumnRenamed("code_postal", "boundary"),
        "boundary",
        COVER_MARGIN,
    )
    return points_in_polygons(points, index, with_rings=True)


def _select_best_boundary(points: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return each covered position's ``candidates`` count and ``best`` match: hulls first, then the smallest code."""
    return (
        _join_covering_boundaries(
            points.select(POSITION_COLUMNS).distinct(), boundaries
        )
        .join(boundaries.selectExpr("code_postal AS boundary", "tier"), "boundary")
        .groupBy(POSITION_COLUMNS)
        .agg(
            expr("int(count(*)) AS candidates"),
            expr("min(struct(-tier, boundary, tier)) AS best"),
        )
    )


def boundary_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recall and purity for each boundary.

    Recall is the fraction of the postal code's addresses that the boundary covers.
    Purity is the fraction of covered addresses that have the boundary's postal code.
    """
    build = BoundaryBuild.from_folder(spark, folder)
    addresses = build.sources.addresses.select(*CODE_KEY, *POSITION_COLUMNS).dropna()
    address_counts = addresses.groupBy(CODE_KEY).agg(expr("count(*) AS own_addresses"))
    covered_counts = (
        _join_covering_boundaries(repartition_if_needed(addresses), build.boundaries)
        .selectExpr("boundary AS code_postal", "code_postal = boundary AS is_own")
        .groupBy(CODE_KEY)
        .agg(
            expr("count_if(is_own) AS own_covered"),
            expr("count_if(NOT is_own) AS foreign_covered"),
        )
    )
    counts = (
        build.boundaries.select(*CODE_KEY, "tier")
        .join(address_counts, CODE_KEY, "left")
        .join(covered_counts, CODE_KEY, "left")
        .fillna(0)
    )
    return counts.selectExpr(
        "*",
        "try_divide(own_covered, own_addresses) AS recall",
        "try_divide(own_covered, own_covered + foreign_covered) AS purity",
    )


def assign_missing_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing postal codes from the boundaries that cover each address. Hulls take precedence over zones."""
    build = BoundaryBuild.from_folder(spark, folder)
    addresses_without_code = build.sources.addresses.filter(
        "code_postal IS NULL OR code_postal = ''"
    ).select("id", *POSITION_COLUMNS)
    return join_summary(
        addresses_without_code,
        _select_best_boundary(addresses_without_code, build.boundaries),
        POSITION_COLUMNS,
        "left",
    ).selectExpr(
        *addresses_without_code.columns,
        "coalesce(candidates, 0) AS candidates",
        "best.boundary AS assigned_code",
        "best.tier",
    )


def fallback_point_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Match each point-only postal code to its covering area, falling back to the nearest, for use on area maps."""
    boundaries = BoundaryBuild.from_folder(spark, folder).boundaries
    points = boundaries.filter("tier = 3").selectExpr(
        *CODE_KEY, "inline(geom.points) AS (lon, lat)"
    )
    covered = materialize(_select_best_boundary(points, boundaries))
    uncovered = (
        points.join(covered, POSITION_COLUMNS, "left_anti")
        .select(POSITION_COLUMNS)
        .distinct()
    )
    nearest = find_nearest_shape(
        materialize(uncovered),
        boundaries.withColumnRenamed("code_postal", "host_code"),
        "host_code",
        COVER_MARGIN,
    )
    hosts = covered.selectExpr(
        *POSITION_COLUMNS, "best.boundary AS host_code", "0D AS distance"
    ).unionByName(nearest)
    return join_summary(points, hosts, POSITION_COLUMNS, "left")


def nearest_boundary(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest boundary to each address position that no boundary covers."""
    build = BoundaryBuild.from_folder(spark, folder)
    positions = materialize(
        build.sources.addresses.dropna(subset=POSITION_COLUMNS)
        .groupBy(POSITION_COLUMNS)
        .agg(expr("count(*) AS address_rows"))
    )
    uncovered = materialize(
        positions.join(
            _join_covering_boundaries(
                positions.select(POSITION_COLUMNS), build.boundaries
            ),
            POSITION_COLUMNS,
            "left_anti",
        )
    )
    nearest = find_nearest_shape(
        uncovered, build.boundaries, "code_postal", COVER_MARGIN
    )
    return uncovered.join(
        nearest.withColumnRenamed("code_postal", "nearest_code"),
        POSITION_COLUMNS,
        "left",
    )


def boundary_overlaps(
    spark: SparkSession, folder: str, min_area: float = 1e-8
) -> DataFrame:
    """Find pairs of postal codes whose boundaries overlap by at least ``min_area``."""
    boundaries = BoundaryBuild.from_folder(spark, folder).boundaries
    pairs = find_overlaps(boundaries, "struct(code_postal, tier)").filter(
        f"shared_area >= {min_area}D"
    )
    return pairs.selectExpr(
        "a.code_postal AS code_a",
        "b.code_postal AS code_b",
        "a.tier AS tier_a",
        "b.tier AS tier_b",
        "shared_area",
        "share_a",
        "share_b",
    )


def boundary_fragmentation(
    spark: SparkSession, folder: str, min_area: float = 1e-10
) -> DataFrame:
    """Measure how subtracting address hulls fragmented each zone-based boundary, and list those hulls' codes."""
    build = BoundaryBuild.from_folder(spark, folder)
    metrics_after, metrics_before = (
        df.select(
            *CODE_KEY,
            polygon_count(min_area=min_area).alias(f"polygons_{suffix}"),
            hole_count(min_area=min_area).alias(f"holes_{suffix}"),
            area().alias(f"area_{suffix}"),
            largest_polygon()["area"].alias(f"largest_{suffix}"),
        )
        for df, suffix in ((build.boundaries, "after"), (build.first_tier, "before"))
    )
    hull_overlaps = build_crosswalk(
        build.first_tier, "code_postal", build.hulls, "struct(code_postal, cid)"
    )
    overlapping_codes = (
        hull_overlaps.filter(f"shared_area >= {min_area}D")
        .groupBy(expr("a AS code_postal"))
        .agg(expr("sort_array(collect_set(b.code_postal)) AS cutting_codes"))
    )
    return (
        metrics_before.filter("area_before > 0")
        .join(metrics_after, CODE_KEY)
        .join(overlapping_codes, CODE_KEY, "left")
        .selectExpr(
            *CODE_KEY,
            "polygons_before",
            "holes_before",
            "polygons_after",
            "holes_after",
            "coalesce(cutting_codes, array()) AS cutting_codes",
            "least(area_after / area_before, 1D) AS kept_share",
            "try_divide(largest_after, area_after) AS largest_share",
        )
    )


def coverage_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Count postal codes with a polygon, only a point, or no boundary, per department and overall."""
    build = BoundaryBuild.from_folder(spark, folder)
    address_counts = build.sources.addresses.groupBy(CODE_KEY).agg(
        expr("count(*) AS address_rows")
    )
    registry_counts = build.sources.postal_registry.groupBy(CODE_KEY).agg(
        expr("count(*) AS registry_rows")
    )
    boundary_status = build.boundaries.select(
        *CODE_KEY,
        "tier",
        geometry_status().alias("state"),
        has_polygons().alias("has_area"),
    )
    codes = (
        address_counts.join(registry_counts, CODE_KEY, "full")
        .filter("code_postal IS NOT NULL")
        .join(boundary_status, CODE_KEY, "left")
    )
    count_exprs = [
        "count(*) AS codes",
        *(f"count_if(tier = {tier}) AS tier{tier}_codes" for tier in (1, 2, 3)),
        "count_if(tier IS NULL) AS absent_codes",
        "count_if(state = 'null') AS null_geometries",
        "count_if(state = 'empty') AS empty_geometries",
        "count_if(tier IS NOT NULL AND registry_rows IS NULL) AS unlisted_codes",
        "coalesce(sum(address_rows) FILTER (WHERE has_area IS NOT TRUE), 0) AS addresses_without_area",
    ]
    departments = codes.groupBy(department_code("code_postal").alias("department")).agg(
        *map(expr, count_exprs)
    )
    return departments.union(codes.selectExpr("'ALL'", *count_exprs))


def trace_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each address through the build: its zone votes, its cluster, or the reason it was excluded."""
    build = BoundaryBuild.from_folder(spark, folder)
    point_keys = [*CODE_KEY, *POSITION_COLUMNS]
    addresses = build.sources.addresses.select(
        "id", *CODE_KEY, "code_insee", *POSITION_COLUMNS
    )
    voting_zones = build.labelled_zones.filter("label_rule != 'registry'")
    zone_counts = voting_zones.groupBy(
        "shape_id", col("code_postal").alias("label")
    ).count()
    zone_matches = points_in_polygons(
        addresses.select(point_keys).distinct(), index_shapes(voting_zones)
    )
    votes = (
        join_summary(zone_matches, zone_counts, ["shape_id"])
        .groupBy(point_keys)
        .agg(
            expr("sum(count) AS votes_cast"),
            expr("sum(count) FILTER (WHERE label = code_postal) AS votes_won"),
        )
    )
    regions = build.sources.municipalities.filter("com IS NOT NULL").groupBy(
        col("com").alias("code_insee")
    )
    points = build.clustered.filter("cid IS NOT NULL").groupBy(point_keys)
    lookups = [
        (build.boundaries.select(*CODE_KEY, "tier"), CODE_KEY),
        (regions.agg(expr("collect_set(struct(reg)) AS regions")), ["code_insee"]),
        (votes, point_keys),
        (points.agg(expr("collect_list(struct(reg, cid)) AS points")), point_keys),
    ]
    enriched = addresses
    for lookup, join_keys in lookups:
        enriched = join_summary(enriched, lookup, join_keys, "left")
    cluster_id_sql = "array_min(filter(points, point -> exists(regions, region -> region.reg <=> point.reg)).cid) AS cid"
    outcome_sql = """CASE WHEN lon IS NULL OR lat IS NULL THEN 'no_position' WHEN code_postal IS NULL THEN 'no_code'
        WHEN tier = 1 THEN 'zone_code' WHEN regions IS NULL THEN 'unknown_municipality'
        WHEN cid IS NOT NULL THEN 'clustered' ELSE 'noise' END AS fate"""
    count_exprs = (
        f"int(coalesce({name}, 0)) AS {name}" for name in ("votes_cast", "votes_won")
    )
    return enriched.selectExpr("*", cluster_id_sql).selectExpr(
        *addresses.columns, *count_exprs, "tier", outcome_sql, "cid"
    )
