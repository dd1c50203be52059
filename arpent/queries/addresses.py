"""Audit, geometry and maintenance jobs for the address table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from arpent.functions.binding import evaluate_once
from arpent.functions.codes import unpadded
from arpent.functions.geometry import area, collect_points
from arpent.functions.wkt import to_wkt
from arpent.operators.centres import geometric_medians, kmeans_sectors
from arpent.operators.hulls import concave_hulls, convex_hulls
from arpent.operators.labeling import select_top_labels
from arpent.operators.partitioning import join_summary, repartition_if_needed
from arpent.operators.prediction import GridVoteModel
from arpent.operators.projection import with_srid, project_points, unproject_points
from arpent.operators.proximity import (
    count_labels_within_radius,
    find_isolation_candidates,
)
from arpent.plans.changes import AddressTable
from arpent.sources.tables import read_table
from arpent.storage import get_job_output, materialize


def _read_geocoded_addresses(spark: SparkSession, folder: str, *keys: str) -> DataFrame:
    """Read the address key columns and coordinates, dropping rows where any is null."""
    return read_table(spark, folder, "addresses").select(*keys, "lon", "lat").dropna()


def _count_distinct_positions(points: DataFrame, keys: list[str]) -> DataFrame:
    return points.distinct().groupBy(keys).agg(expr("count(*) AS positions"))


def project_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Project each address to its region's CRS, in metres."""
    municipalities = read_table(spark, folder, "municipalities").filter(
        "com IS NOT NULL"
    )
    regions = municipalities.groupBy(expr("com AS code_insee")).agg(
        expr("min(reg) AS reg")
    )
    addresses = read_table(spark, folder, "addresses").select(
        "id", "code_insee", "lon", "lat"
    )
    addresses_with_srid = with_srid(
        join_summary(addresses, regions, ["code_insee"], "left"),
        read_table(spark, folder, "crs_lookup"),
    )
    return project_points(
        addresses_with_srid, read_table(spark, folder, "crs_definitions")
    )


def address_coordinate_audit(
    spark: SparkSession, folder: str, tolerance_deg: float = 0.0001
) -> DataFrame:
    """Find addresses whose projected x/y does not match their lon/lat, or that are missing either pair."""
    crs_definitions = read_table(spark, folder, "crs_definitions")
    layers = (
        read_table(spark, folder, "zone_layers")
        .filter("code_insee IS NOT NULL")
        .join(crs_definitions, "srid", "left_semi")
    )
    srids = layers.groupBy("code_insee").agg(expr("min(srid) AS srid"))
    addresses = join_summary(
        read_table(spark, folder, "addresses").select(
            "id", "code_insee", "x", "y", "lon", "lat"
        ),
        srids,
        ["code_insee"],
    )
    fault_expr = f"""CASE WHEN x + y IS NULL THEN IF(lon + lat IS NULL, 'unplaced', 'no_xy')
        WHEN lon + lat IS NULL THEN 'recoverable'
        WHEN hypot(lon - xy_lon, lat - xy_lat) > {tolerance_deg}D THEN 'mismatch' END"""
    unprojected = unproject_points(
        addresses, crs_definitions, "x", "y", "xy_lon", "xy_lat"
    )
    audit = unprojected.select(
        "id",
        "code_insee",
        "srid",
        evaluate_once(expr(fault_expr)).alias("fault"),
        "lon",
        "lat",
        "xy_lon",
        "xy_lat",
    )
    return audit.filter("fault IS NOT NULL")


def projection_choice_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report, for each raw region code, whether zero-padding changes the SRID assigned to its addresses."""
    regions = (
        read_table(spark, folder, "municipalities")
        .selectExpr("com AS code_insee", "reg")
        .distinct()
    )
    address_counts = (
        read_table(spark, folder, "addresses")
        .groupBy("code_insee", "code_postal")
        .count()
    )
    audit = (
        regions.join(address_counts, "code_insee", "left")
        .groupBy("reg")
        .agg(
            expr("count(DISTINCT code_insee) AS municipality_codes"),
            expr("coalesce(sum(count), 0) AS address_rows"),
            expr("count(DISTINCT code_postal) AS postal_codes"),
        )
    )
    crs_lookup = read_table(spark, folder, "crs_lookup")
    audit = with_srid(audit, crs_lookup).withColumnRenamed("srid", "srid_exact")
    audit = with_srid(audit, crs_lookup, ignore_padding=True).withColumnRenamed(
        "srid", "srid_unpadded"
    )
    return audit.selectExpr("*", "srid_exact != srid_unpadded AS differs")


def registry_address_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the (municipality, postal code) pairs in the address table against the registry."""
    address_counts, registry_counts = (
        read_table(spark, folder, table_name)
        .select(unpadded(municipality_col).alias("match_key"), "code_postal")
        .dropna()
        .groupBy("match_key", "code_postal")
        .agg(expr(f"count(*) AS {count_col}"))
        for table_name, municipality_col, count_col in (
            ("addresses", "code_insee", "address_rows"),
            ("postal_registry", "code_commune_insee", "registry_rows"),
        )
    )
    return (
        address_counts.join(registry_counts, ["match_key", "code_postal"], "full")
        .fillna(0)
        .selectExpr(
            "*",
            "IF(registry_rows = 0, 'addresses', IF(address_rows = 0, 'registry', 'both')) AS found_in",
            "try_divide(address_rows, sum(address_rows) OVER (PARTITION BY match_key)) AS address_share",
        )
    )


def isolated_address_codes(
    spark: SparkSession, folder: str, radius_m: float = 100.0, min_neighbours: int = 5
) -> DataFrame:
    """Find addresses whose postal code no neighbour shares, and suggest the most frequent neighbouring code."""
    points = materialize(
        _read_geocoded_addresses(spark, folder, "code_postal").distinct()
    )
    candidates = materialize(find_isolation_candidates(points, "code_postal", radius_m))
    nearby_counts = count_labels_within_radius(
        candidates, points.withColumnRenamed("code_postal", "other"), "other", radius_m
    )
    # Any number of codes may share a position, so compare each with only the top two codes around that position.
    window_spec = (
        "OVER (PARTITION BY lon, lat ORDER BY points DESC, other "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    first, second = (
        f"nth_value(struct(other, points), {rank}) {window_spec}" for rank in (1, 2)
    )
    return (
        nearby_counts.selectExpr(
            "*",
            "other AS code_postal",
            f"sum(points) {window_spec} - 1 AS neighbours",
            f"IF(({first}).other = other, {second}, {first}) AS leader",
        )
        .filter(f"points = 1 AND neighbours >= {max(min_neighbours, 1)}")
        .join(candidates, points.columns, "left_semi")
        .selectExpr(
            *points.columns,
            "neighbours",
            "leader.other AS suggested_code",
            "leader.points AS suggested_votes",
        )
    )


def addresses_within_radius(
    spark: SparkSession, folder: str, radius_m: float = 2000.0
) -> DataFrame:
    """Count the addresses and distinct postal codes within ``radius_m`` of each registry position."""
    registry = read_table(spark, folder, "postal_registry")
    centres = (
        registry.selectExpr("code_postal", "longitude AS lon", "latitude AS lat")
        .dropna()
        .distinct()
    )
    nearby_counts = materialize(
        count_labels_within_radius(
            centres, read_table(spark, folder, "addresses"), "code_postal", radius_m
        )
    )
    totals = nearby_counts.groupBy("lon", "lat").agg(
        expr("sum(points) AS nearby_addresses"),
        expr("count(code_postal) AS nearby_codes"),
    )
    centres_with_counts = (
        centres.join(totals, ["lon", "lat"], "left")
        .join(nearby_counts, centres.columns, "left")
        .fillna(0)
    )
    return centres_with_counts.selectExpr(
        "code_postal",
        "lon AS longitude",
        "lat AS latitude",
        "nearby_addresses",
        "points AS own_addresses",
        "nearby_codes",
    )


def street_multipoints(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each street's address positions into a multipoint and compute their centroid."""
    geocoded_filter = "FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL)"
    streets = (
        read_table(spark, folder, "addresses")
        .groupBy("code_insee", "nom_voie")
        .agg(
            expr("count(*) AS address_rows"),
            expr(f"count(*) {geocoded_filter} AS point_count"),
            expr(f"avg(lon) {geocoded_filter} AS centre_lon"),
            expr(f"avg(lat) {geocoded_filter} AS centre_lat"),
            collect_points("lon", "lat").alias("geom"),
        )
    )
    return streets.withColumn("wkt", to_wkt()).drop("geom")


def split_streets(spark: SparkSession, folder: str) -> DataFrame:
    """Find streets with multiple postal codes, with each code's house number range.

    Boundaries can only approximate these streets.
    """
    street_keys = ["code_insee", "nom_voie"]
    street_window = f"OVER (PARTITION BY {', '.join(street_keys)})"
    return (
        read_table(spark, folder, "addresses")
        .dropna(subset=[*street_keys, "code_postal"])
        .withColumn(
            "number", expr("try_cast(regexp_extract(numero, '^([0-9]+)') AS INT)")
        )
        .groupBy(*street_keys, "code_postal")
        .agg(
            expr("count(*) AS address_rows"),
            expr("min(number) AS first_number"),
            expr("max(number) AS last_number"),
        )
        .selectExpr(
            "*",
            f"count(*) {street_window} AS street_codes",
            f"address_rows / sum(address_rows) {street_window} AS share",
        )
        .filter("street_codes > 1")
    )


def code_convex_hulls(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the convex hull of each postal code's addresses. A large diameter reveals outliers."""
    points = _read_geocoded_addresses(spark, folder, "code_postal")
    hulls = convex_hulls(points, ["code_postal"]).join(
        _count_distinct_positions(points, ["code_postal"]), "code_postal"
    )
    return hulls.select(
        "code_postal",
        "positions",
        "geom.kind",
        area().alias("area"),
        "diameter",
        to_wkt().alias("wkt"),
    )


def locality_concave_hulls(
    spark: SparkSession, folder: str, ratios: Sequence[float] = (0.4, 0.8, 1.0)
) -> DataFrame:
    """Compute the concave hull of every named locality at each of the given ratios."""
    locality_keys = ["code_insee", "nom_ld"]
    points = _read_geocoded_addresses(spark, folder, *locality_keys)
    return (
        concave_hulls(points, locality_keys, ratios)
        .join(_count_distinct_positions(points, locality_keys), locality_keys)
        .select(
            *locality_keys,
            expr("int(round(100 * ratio)) AS ratio_percent"),
            "positions",
            "geom.kind",
            area().alias("area"),
            to_wkt().alias("wkt"),
        )
    )


def code_median_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each postal code's geometric median, a central point that is robust to outliers."""
    medians = geometric_medians(
        _read_geocoded_addresses(spark, folder, "code_postal"), "code_postal"
    )
    return medians.withColumnRenamed("points", "address_rows")


def learn_code_sectors(
    spark: SparkSession, folder: str, points_per_sector: int = 100, max_sectors: int = 8
) -> DataFrame:
    """Cluster each postal code's address positions into compact sectors with k-means, for door-to-door work."""
    return kmeans_sectors(
        _read_geocoded_addresses(spark, folder, "code_postal"),
        "code_postal",
        points_per_sector,
        max_sectors,
    )


def learn_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Predict postal codes for a holdout set (house numbers ending in 0 or 5), training on all other addresses.

    The baseline is the most frequent postal code in each municipality's training rows.
    """
    addresses = read_table(spark, folder, "addresses").dropna(
        subset=["code_postal", "lon", "lat"]
    )
    is_holdout = "(right(numero, 1) IN ('0', '5')) IS TRUE"
    train_df = addresses.filter(f"NOT ({is_holdout})").select(
        "code_postal", "code_insee", "lon", "lat"
    )
    votes = (
        train_df.filter("code_insee IS NOT NULL")
        .groupBy("code_insee", "code_postal")
        .agg(expr("count(*) AS votes"))
    )
    baseline = select_top_labels(votes, ["code_insee"]).selectExpr(
        "code_insee", "code_postal AS baseline_code"
    )
    test_df = join_summary(
        addresses.filter(is_holdout).select("id", *train_df.columns),
        baseline,
        ["code_insee"],
        "left",
    )
    predictions = GridVoteModel.fit(
        repartition_if_needed(train_df), "code_postal", "code_insee"
    ).predict(test_df, "predicted_code")
    return predictions.select(
        "id", "lon", "lat", "code_postal", "baseline_code", "predicted_code"
    )


def merge_address_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the address table, merge in the change feed of upserts and deletes, and return the stored table."""
    table = AddressTable(get_job_output(spark, "addresses"))
    table.create(read_table(spark, folder, "addresses"))
    return table.merge(read_table(spark, folder, "address_changes"))
