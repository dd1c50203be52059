"""Data quality checks and derived datasets for the zone layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from arpent.functions.geometry import (
    area,
    bbox_columns,
    hole_count,
    perimeter,
    polygon_count,
    vertices_sql,
)
from arpent.functions.wkt import to_wkt
from arpent.operators.adjacency import (
    extract_boundary_segments,
    find_shared_borders,
    propagate_labels,
)
from arpent.operators.components import connected_components
from arpent.operators.containment import index_shapes, points_in_polygons
from arpent.operators.coverage import build_crosswalk, find_enclosed_gaps, find_overlaps
from arpent.operators.overlay import dissolve, erase, repair_polygons, union_by_key
from arpent.operators.partitioning import join_summary, repartition_if_needed
from arpent.operators.projection import shapes_to_wgs84
from arpent.operators.territories import split_by_nearest_site
from arpent.plans.boundaries import BoundaryBuild
from arpent.plans.cleaning import clean_coverage
from arpent.session import run_concurrently
from arpent.sources.geopackage import decode_geometry
from arpent.sources.tables import read_shapes, read_table
from arpent.storage import get_job_output, materialize


def repair_zone_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild invalid zone geometries as valid polygons, leaving valid ones unchanged."""
    return repair_polygons(read_shapes(spark, folder, "zones")).select(
        "code_iris",
        "was_valid",
        polygon_count().alias("polygons"),
        hole_count().alias("holes"),
        area().alias("area"),
        to_wkt().alias("wkt"),
    )


def dissolve_municipalities(
    spark: SparkSession, folder: str, min_area: float = 1e-12
) -> DataFrame:
    """Dissolve zones into one geometry per municipality."""
    zones = read_shapes(spark, folder, "zones").filter("code_insee IS NOT NULL")
    zone_counts = zones.groupBy("code_insee").agg(expr("count(*) AS zone_rows"))
    return (
        dissolve(zones, ["code_insee"])
        .join(zone_counts, "code_insee")
        .select(
            "code_insee",
            "zone_rows",
            area().alias("area"),
            perimeter().alias("perimeter"),
            polygon_count(min_area=min_area).alias("polygons"),
            hole_count(min_area=min_area).alias("holes"),
            to_wkt().alias("wkt"),
        )
    )


def erase_areas_from_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Subtract all drawn areas from each zone and return the remaining geometry."""
    zones = repair_polygons(read_shapes(spark, folder, "zones")).select(
        "code_iris", "geom", area().alias("area_before")
    )
    zones, masks = run_concurrently(
        spark,
        lambda: materialize(zones),
        lambda: read_shapes(spark, folder, "drawn_areas"),
    )
    return erase(zones, masks).select(
        "code_iris",
        "area_before",
        area().alias("area_after"),
        perimeter().alias("perimeter_after"),
        expr("(area_before > 0 AND size(geom.polygons) = 0) IS TRUE AS emptied"),
        to_wkt().alias("wkt"),
    )


def zone_overlaps(
    spark: SparkSession, folder: str, min_area: float = 1e-8
) -> DataFrame:
    """Return pairs of distinct zones that overlap."""
    pairs = find_overlaps(read_shapes(spark, folder, "zones"), "code_iris").filter(
        f"shared_area >= {min_area}D"
    )
    return pairs.selectExpr(
        "a AS iris_a",
        "b AS iris_b",
        "shared_area",
        "greatest(share_a, share_b) AS smaller_share",
    )


def zone_coverage_gaps(
    spark: SparkSession, folder: str, min_area: float = 1e-8
) -> DataFrame:
    """Return enclosed gaps in the zone coverage, including lakes and slivers."""
    gaps = find_enclosed_gaps(read_shapes(spark, folder, "zones")).filter(
        area() >= min_area
    )
    return gaps.select(
        area().alias("area"),
        perimeter().alias("perimeter"),
        *bbox_columns(vertices_sql()),
        to_wkt().alias("wkt"),
    )


def zone_edition_crosswalk(
    spark: SparkSession, folder: str, min_share: float = 0.05
) -> DataFrame:
    """Match zones to their next edition by overlap to identify splits, merges and code changes."""
    layers = decode_geometry(
        repartition_if_needed(
            read_table(spark, folder, "zone_layers").select("code_iris", "srid", "geom")
        )
    )
    new_zones = shapes_to_wgs84(layers, read_table(spark, folder, "crs_definitions"))
    pairs = build_crosswalk(
        read_shapes(spark, folder, "zones"), "code_iris", new_zones, "code_iris"
    )
    with_counts = matches = materialize(
        pairs.filter(f"greatest(share_a, share_b) >= {min_share}D")
    )
    for join_key, count_col in (("a", "successors"), ("b", "predecessors")):
        with_counts = join_summary(
            with_counts,
            matches.groupBy(join_key).agg(expr(f"int(count(*)) AS {count_col}")),
            [join_key],
        )
    return with_counts.selectExpr(
        "a AS old_iris",
        "b AS new_iris",
        "shared_area",
        "share_a AS old_share",
        "share_b AS new_share",
        "successors",
        "predecessors",
    )


def _union_zones_by_code(zones: DataFrame) -> DataFrame:
    return materialize(
        union_by_key(zones.filter("code_iris IS NOT NULL"), ["code_iris"])
    )


def clean_zone_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Remove overlaps and fill sliver gaps, reporting the area each zone lost and gained. Lakes are preserved.

    Rows sharing a ``code_iris`` are merged. A geometry with a null code becomes its own zone, so no area is dropped.
    """
    zone_key_expr = "coalesce('code ' || code_iris, 'shape ' || hex(shape_id)) AS zone"
    zones = read_shapes(spark, folder, "zones").selectExpr(
        zone_key_expr, "code_iris", "geom"
    )
    cleaned = clean_coverage(materialize(union_by_key(zones, ["zone"])), "zone")
    with_codes = cleaned.join(
        zones.select("zone", "code_iris").distinct(), "zone"
    ).drop("zone")
    return (
        get_job_output(spark, "clean-zones")
        .write(with_codes)
        .select(
            "code_iris",
            "area_before",
            "overlap_area",
            "slivers_filled",
            "sliver_area",
            area().alias("area_after"),
            to_wkt().alias("wkt"),
        )
    )


def _build_zone_graph(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Build the adjacency graph: zones with their labels as nodes, and shared borders as edges."""
    build = BoundaryBuild.from_folder(spark, folder)

    def build_nodes() -> DataFrame:
        zones_with_code = build.labelled_zones.filter("code_iris IS NOT NULL")
        return zones_with_code.groupBy(expr("code_iris AS node")).agg(
            expr("min(code_postal) AS label")
        )

    return run_concurrently(
        spark,
        build_nodes,
        lambda: materialize(
            find_shared_borders(
                extract_boundary_segments(
                    _union_zones_by_code(build.sources.zones), "code_iris"
                )
            )
        ),
    )


def contiguous_zone_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group each postal code's zones into connected components to identify non-contiguous codes."""
    nodes, edges = _build_zone_graph(spark, folder)
    nodes = nodes.filter("label IS NOT NULL")
    nodes_a, nodes_b = (nodes.withColumnRenamed("node", endpoint) for endpoint in "ab")
    same_code_edges = edges.join(nodes_a, "a").join(nodes_b, ["b", "label"])
    members = materialize(
        nodes.join(connected_components(same_code_edges), "node", "left").selectExpr(
            "node AS code_iris",
            "label AS code_postal",
            "coalesce(component, node) AS block_iris",
        )
    )
    component_sizes = members.groupBy("block_iris").agg(expr("count(*) AS block_zones"))
    component_counts = members.groupBy("code_postal").agg(
        expr("count_if(code_iris = block_iris) AS code_blocks")
    )
    return join_summary(
        join_summary(members, component_sizes, ["block_iris"]),
        component_counts,
        ["code_postal"],
    )


def fill_unlabelled_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Fill unlabelled zones by iteratively propagating postal codes from labelled neighbours."""
    filled = propagate_labels(*_build_zone_graph(spark, folder))
    return filled.selectExpr(
        "node AS code_iris",
        "label AS code_postal",
        "wave AS fill_round",
        "int(votes) AS supporters",
    )


def split_mixed_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Split zones with multiple postal codes by nearest address to show the area hidden by the majority label."""
    zones = read_shapes(spark, folder, "zones")
    addresses = repartition_if_needed(
        read_table(spark, folder, "addresses")
        .select("code_postal", "lon", "lat")
        .dropna()
    )
    matched_addresses = points_in_polygons(addresses, index_shapes(zones))
    sites = materialize(
        matched_addresses.groupBy("shape_id", "lon", "lat").agg(
            expr("min(code_postal) AS label")
        )
    )
    site_counts = sites.groupBy("shape_id", "label").agg(expr("count(*) AS sites"))
    mixed_zones = site_counts.groupBy("shape_id").count().filter("count > 1")
    regions = materialize(
        zones.select("shape_id", "geom")
        .join(mixed_zones, "shape_id", "left_semi")
        .dropDuplicates(["shape_id"])
    )
    subregions = (
        split_by_nearest_site(
            regions, sites.join(regions, "shape_id", "left_semi"), "shape_id"
        )
        .join(site_counts, ["shape_id", "label"])
        .select(
            "shape_id", "label", "sites", area().alias("area"), to_wkt().alias("wkt")
        )
        .selectExpr(
            "*", "try_divide(area, sum(area) OVER (PARTITION BY shape_id)) AS share"
        )
    )
    return join_summary(zones, subregions, ["shape_id"]).selectExpr(
        "code_iris", "label AS code_postal", "sites", "area", "share", "wkt"
    )
