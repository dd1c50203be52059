"""Address density clusters, their boundaries, and statistics for tuning the clustering parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from arpent.functions.codes import department_code
from arpent.functions.geometry import area
from arpent.functions.wkt import to_wkt
from arpent.operators.clustering import dbscan
from arpent.operators.overlay import union_by_key
from arpent.operators.projection import project_points
from arpent.operators.proximity import compute_kth_neighbour_distances
from arpent.plans.boundaries import (
    CODE_KEY,
    BoundaryBuild,
    Settings,
    cluster_points,
    build_cluster_hulls,
    select_points_to_cluster,
)
from arpent.sources.tables import read_table
from arpent.storage import materialize


def _read_clustering_points(spark: SparkSession, folder: str) -> DataFrame:
    return select_points_to_cluster(
        *(
            read_table(spark, folder, name)
            for name in ("addresses", "municipalities", "crs_lookup")
        )
    )


def clustering_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct address positions, with region and metric SRID, of postal codes that have no zone."""
    return BoundaryBuild.from_folder(spark, folder).candidates


def address_density_clusters(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Run DBSCAN per postal code and return each position's cluster ID and role (core, border or noise)."""
    return cluster_points(
        _read_clustering_points(spark, folder),
        read_table(spark, folder, "crs_definitions"),
        settings,
    )


def address_only_boundaries(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Build postal code boundaries from address clusters alone, for places without census zones."""
    clustered = materialize(address_density_clusters(spark, folder, settings))
    counts = clustered.groupBy(CODE_KEY).agg(
        expr("max(cid) + 1 AS clusters"),
        expr("count(cid) AS clustered_points"),
        expr("count_if(cid IS NULL AND lon IS NOT NULL) AS noise_points"),
    )
    boundaries = union_by_key(
        materialize(build_cluster_hulls(clustered, settings.hull_ratio)), CODE_KEY
    )
    return boundaries.join(counts, CODE_KEY).select(
        *counts.columns, area().alias("area"), to_wkt().alias("wkt")
    )


def cluster_parameter_sweep(
    spark: SparkSession,
    folder: str,
    radii_m: Sequence[int] = (500, 1000, 2000, 4000),
    min_points_values: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Count the codes without a zone that would get a boundary for each DBSCAN parameter pair, in a single pass."""
    build = BoundaryBuild.from_folder(spark, folder)
    param_columns = ["radius_m", "min_points"]
    param_structs = ", ".join(
        f"struct({radius}, {min_points})"
        for radius in radii_m
        for min_points in min_points_values
    )
    param_grid_sql = f"inline(array({param_structs})) AS (radius_m, min_points)"
    points = project_points(
        build.candidates.filter("lon IS NOT NULL"), build.sources.crs_definitions
    )
    points_with_params = points.selectExpr(
        *CODE_KEY, "srid", "easting", "northing", param_grid_sql
    )
    roles = ("core", "border", "noise")
    counts_by_code = (
        dbscan(
            points_with_params,
            [*param_columns, *CODE_KEY],
            "radius_m",
            "min_points",
            separate_by=["srid"],
        )
        .groupBy(*param_columns, *CODE_KEY)
        .agg(
            expr("max(cid) + 1 AS found"),
            *(expr(f"count_if(point_role = '{role}') AS {role}") for role in roles),
        )
    )
    totals = counts_by_code.groupBy(param_columns).agg(
        expr("sum(found) AS clusters"),
        expr("count(found) AS codes_clustered"),
        expr("count_if(found > 1) AS codes_split"),
        *(expr(f"sum({role}) AS {role}_points") for role in roles),
    )
    return (
        spark.sql(f"SELECT {param_grid_sql}")
        .join(totals, param_columns, "left")
        .fillna(0)
    )


def approx_core_distance_quantiles(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Estimate, per SRID, quantiles of the core distance: the radius at which an address becomes a core point."""
    geocoded = _read_clustering_points(spark, folder).filter("lon IS NOT NULL")
    points = materialize(
        project_points(geocoded, read_table(spark, folder, "crs_definitions")).drop(
            "lon", "lat", "reg"
        )
    )
    distances = compute_kth_neighbour_distances(
        points, [*CODE_KEY, "srid"], settings.min_points - 1, "easting", "northing"
    )
    summary = distances.groupBy("srid").agg(
        expr("count(distance) AS measured_points"),
        expr("count_if(distance IS NULL) AS unmeasured_points"),
        expr("percentile_approx(distance, array(0.5, 0.9, 0.99), 10000) AS levels"),
    )
    return summary.selectExpr(
        "*", "levels[0] AS p50", "levels[1] AS p90", "levels[2] AS p99"
    ).drop("levels")


def approx_distinct_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct position counts per postal code, per department and overall, for sizing a clustering run.

    Addresses are scanned once to build a theta sketch per code; the rollups merge those sketches.
    """
    addresses = (
        read_table(spark, folder, "addresses").select(*CODE_KEY, "lon", "lat").dropna()
    )
    sketches = addresses.groupBy(CODE_KEY).agg(
        expr("count(*) AS address_rows"),
        expr("theta_sketch_agg(xxhash64(lon, lat), 14) AS sketch"),
    )
    group_levels_sql = "stack(3, 'code', code_postal, 'department', department, 'all', 'ALL') AS (group_level, group_key)"
    return (
        sketches.withColumn("department", department_code("code_postal"))
        .selectExpr(group_levels_sql, "address_rows", "sketch")
        .groupBy("group_level", "group_key")
        .agg(
            expr("sum(address_rows) AS address_rows"),
            expr("theta_sketch_estimate(theta_union_agg(sketch, 14)) AS positions"),
        )
    )
