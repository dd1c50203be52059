"""Jobs that build, store, export and refresh the postal boundaries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from arpent.functions.geometry import area, perimeter, geometry_status
from arpent.functions.wkt import to_wkt
from arpent.operators.keys import validate_keys
from arpent.operators.partitioning import union_all
from arpent.plans.boundaries import (
    CODE_KEY,
    BoundaryBuild,
    Settings,
    insert_missing_codes,
    dissolve_zones,
    compute_registry_centroids,
    filter_uncovered_codes,
)
from arpent.plans.changes import (
    apply_changes,
    get_latest_changes,
    get_affected_addresses,
)
from arpent.plans.exports import CSV, GEOJSON, ExportFormat, publish_exports
from arpent.plans.layers import prepare_zone_file
from arpent.plans.refresh import StoredBuild
from arpent.plans.release import Release
from arpent.schemas import ADDRESS_VALUE_COLUMNS
from arpent.sources.tables import Sources, materialize_shapes, read_table
from arpent.storage import get_job_output, materialize


def _count_zones_per_code(build: BoundaryBuild) -> DataFrame:
    return build.labelled_zones.groupBy(CODE_KEY).agg(expr("count(*) AS zone_rows"))


def zone_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Dissolve the labelled zones into one first-tier boundary per postal code and store the result."""
    build = BoundaryBuild.from_folder(spark, folder)
    validate_keys(build.zone_codes.dropna().distinct(), "code_postal")
    first_tier = get_job_output(spark, "first-tier").write(
        dissolve_zones(build.labelled_zones)
    )
    return first_tier.join(_count_zones_per_code(build), CODE_KEY).select(
        *CODE_KEY,
        "zone_rows",
        area().alias("area"),
        perimeter().alias("perimeter"),
        to_wkt().alias("wkt"),
    )


def cluster_hulls(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return one concave hull per address cluster for postal codes that have no zone."""
    build = BoundaryBuild.from_folder(spark, folder, settings)
    cluster_keys = [*CODE_KEY, "cid"]
    cluster_sizes = build.clustered.groupBy(cluster_keys).agg(
        expr("count(*) AS point_count")
    )
    return build.hulls.join(cluster_sizes, cluster_keys).select(
        *cluster_keys,
        "point_count",
        "geom.kind",
        area().alias("area"),
        to_wkt().alias("wkt"),
    )


def fallback_points(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the registry centroid of each postal code that has neither a zone nor a cluster."""
    build = BoundaryBuild.from_folder(spark, folder, settings)
    clustered_points = build.clustered.filter("cid IS NOT NULL")
    return compute_registry_centroids(
        filter_uncovered_codes(
            build.sources.postal_registry, build.zone_codes, clustered_points
        )
    )


def build_boundaries(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Build and store one geometry per postal code from zones, falling back to address clusters, then the registry."""
    with get_job_output(spark, "boundaries").new() as output_folder:
        boundaries = BoundaryBuild.from_folder(spark, folder, settings).store(
            output_folder
        )
    return boundaries.select(
        *CODE_KEY,
        "tier",
        geometry_status().alias("geom_state"),
        area().alias("area"),
        expr("IF(tier = 3, geom.points[0].x, NULL) AS lon"),
        expr("IF(tier = 3, geom.points[0].y, NULL) AS lat"),
        to_wkt().alias("wkt"),
    )


def complete_boundaries(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Store the first tier, update it with hulls and fallback points, and report the outcome per postal code."""
    sources = Sources.read(spark, folder)
    table = get_job_output(spark, "boundaries")
    before = table.write(dissolve_zones(BoundaryBuild(sources).labelled_zones)).select(
        *CODE_KEY, area().alias("area_before")
    )
    after = insert_missing_codes(table, sources, settings).select(
        *CODE_KEY, "tier", area().alias("area_after")
    )
    outcome_expr = """CASE WHEN tier = 2 THEN 'hull' WHEN tier = 3 THEN 'point'
        WHEN area_before > 0 AND area_after = 0 THEN 'emptied'
        WHEN area_before - area_after > 1E-14 THEN 'cut' ELSE 'kept' END AS outcome"""
    return after.join(before, CODE_KEY, "left").selectExpr(
        *CODE_KEY,
        outcome_expr,
        "area_before",
        "least(area_before, area_after) AS area_after",
    )


def export_boundaries_csv(
    spark: SparkSession, folder: str, single_file: bool = False
) -> DataFrame:
    """Export the boundaries as CSV with WKT, and read the exported records back."""
    return _round_trip_export(
        spark, folder, replace(CSV, single_file=single_file), "wkt_geom"
    )


def export_boundaries_geojson(
    spark: SparkSession, folder: str, single_file: bool = False
) -> DataFrame:
    """Export the boundaries as GeoJSON, and read the exported records back."""
    return _round_trip_export(
        spark, folder, replace(GEOJSON, single_file=single_file), "geometry"
    )


def _round_trip_export(
    spark: SparkSession, folder: str, export: ExportFormat, text: str
) -> DataFrame:
    boundaries = BoundaryBuild.from_folder(spark, folder).boundaries
    export_folder = publish_exports(
        boundaries, get_job_output(spark, f"export-{export.file_format}"), (export,)
    )
    return export.read(spark, export_folder).select(
        *CODE_KEY, geometry_status().alias("geom_state"), area().alias("area"), text
    )


def publish_release(spark: SparkSession, folder: str) -> DataFrame:
    """Run the release pipeline, then read back both exports and their compressed copies to report metrics on each."""
    release = Release.from_tables(spark, folder)
    release.run()
    export_folder = release.output("export").current()
    return union_all(
        export.read(spark, export_folder)
        .select(*CODE_KEY, geometry_status().alias("state"), area().alias("area"))
        .selectExpr(
            f"'{export.file_format}' AS export_format",
            f"{export.compressed} AS compressed",
            "count(*) AS records",
            "count(DISTINCT code_postal) AS codes",
            "count_if(state = 'null') AS null_geometries",
            "count_if(state = 'empty') AS empty_geometries",
            "coalesce(sum(area), 0D) AS total_area",
        )
        for export in release.exports
    )


def build_from_layers(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Build and export the boundaries for a new zone edition, delivered as regional layers."""
    layers, crs_definitions = (
        read_table(spark, folder, name) for name in ("zone_layers", "crs_definitions")
    )
    zones = materialize_shapes(
        prepare_zone_file(layers, crs_definitions, get_job_output(spark, "zone-file"))
    )
    build = BoundaryBuild(Sources.read(spark, folder, zones), settings)
    publish_exports(
        build.boundaries, get_job_output(spark, "edition-export"), (CSV, GEOJSON)
    )
    boundaries_with_counts = build.boundaries.join(
        _count_zones_per_code(build), CODE_KEY, "left"
    ).fillna(0, "zone_rows")
    return boundaries_with_counts.select(
        *CODE_KEY,
        "tier",
        "zone_rows",
        geometry_status().alias("geom_state"),
        area().alias("area"),
        to_wkt().alias("wkt"),
    )


def refresh_boundaries(
    spark: SparkSession, folder: str, min_changed_area: float = 1e-8
) -> DataFrame:
    """Incrementally refresh stored boundaries from the address changes, and return the postal codes that changed."""
    initial_build = BoundaryBuild.from_folder(spark, folder)
    stored_build = StoredBuild(get_job_output(spark, "build"))
    stored_build.save(initial_build)
    addresses = initial_build.sources.addresses.select("id", *ADDRESS_VALUE_COLUMNS)
    changes = materialize(
        get_latest_changes(read_table(spark, folder, "address_changes"))
    )
    sources = replace(
        initial_build.sources, addresses=apply_changes(addresses, changes)
    )
    boundary_diff = stored_build.refresh(
        sources, get_affected_addresses(addresses, changes)
    )
    change_kind_expr = f"""CASE WHEN tier_before IS NULL THEN 'added' WHEN tier_after IS NULL THEN 'removed'
        WHEN tier_before != tier_after THEN 'tier_changed'
        WHEN changed_area >= {min_changed_area}D THEN 'reshaped' END"""
    report = boundary_diff.selectExpr(
        *CODE_KEY, f"{change_kind_expr} AS change_kind", *boundary_diff.columns[1:]
    )
    return report.filter("change_kind IS NOT NULL")
