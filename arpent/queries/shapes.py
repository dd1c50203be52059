"""Parsing, serialization and union of hand-drawn shapes of any geometry type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from arpent.functions.codes import department_code
from arpent.functions.geojson import DEFAULT_DECIMALS, to_feature
from arpent.functions.geometry import (
    area,
    bbox_columns,
    first_vertex,
    is_empty_sql,
    line_length,
    perimeter,
    vertex_count,
    vertices_sql,
)
from arpent.functions.wkt import to_wkt
from arpent.operators.coverage import MAX_MERGE_VERTICES, tiled_union
from arpent.operators.keys import find_key_violations
from arpent.operators.overlay import union_by_key, with_region_area
from arpent.operators.partitioning import repartition_if_needed
from arpent.plans.exports import WKT_DECIMALS
from arpent.sources.geojson import CLOSING, OPENING, write_feature_collections
from arpent.sources.tables import read_shapes, read_table, with_geometry
from arpent.storage import get_job_output, materialize


def _read_drawn_areas(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    return with_geometry(
        repartition_if_needed(read_table(spark, folder, "drawn_areas")), strict=strict
    )


def parse_wkt_shapes(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Parse and summarize each WKT geometry. Flag malformed WKT, or fail on it if ``strict``."""
    status_sql = f"""CASE WHEN wkt IS NULL THEN 'null' WHEN geom IS NULL THEN 'malformed'
        WHEN {is_empty_sql()} THEN 'empty' ELSE 'ok' END"""
    return _read_drawn_areas(spark, folder, strict).select(
        "area_id",
        expr(f"{status_sql} AS status"),
        "geom.kind",
        *(
            expr(f"array_size(geom.{part_type}) AS {part_type}")
            for part_type in ("points", "lines", "polygons")
        ),
        expr("array_size(flatten(geom.polygons)) - array_size(geom.polygons) AS holes"),
        vertex_count().alias("vertices"),
        *bbox_columns(vertices_sql()),
    )


def shapes_to_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each shape to WKT in the format used by the CSV export."""
    return _read_drawn_areas(spark, folder).select(
        "area_id", "code_postal", to_wkt(decimals=WKT_DECIMALS).alias("wkt_geom")
    )


def shapes_to_geojson_features(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each shape to a GeoJSON Feature with its postal code as a property."""
    return _read_drawn_areas(spark, folder).select(
        "area_id",
        "code_postal",
        expr("geom.kind AS geometry_type"),
        vertex_count().alias("vertices"),
        F.round(first_vertex()["x"], DEFAULT_DECIMALS).alias("first_lon"),
        F.round(first_vertex()["y"], DEFAULT_DECIMALS).alias("first_lat"),
        to_feature(["code_postal"]).alias("feature"),
    )


def department_feature_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Write one GeoJSON file per department, small enough for a map viewer, and return each document."""
    features = materialize(
        shapes_to_geojson_features(spark, folder).withColumn(
            "department", department_code("code_postal")
        )
    )
    with get_job_output(spark, "departments").new() as output:
        document_features = features.selectExpr(
            "coalesce('department-' || url_encode(department), 'uncoded') AS document",
            "feature",
        )
        write_feature_collections(
            document_features, output, folder_by="document", single_file=True
        )
    return features.groupBy("department").agg(
        expr("count(*) AS features"),
        expr("count_if(geometry_type IS NULL) AS null_geometries"),
        expr("bigint(size(collect_set(code_postal))) AS codes"),
        expr("coalesce(sum(vertices), 0) AS vertices"),
        expr(
            f"'{OPENING}' || array_join(sort_array(collect_list(feature)), ',') || '{CLOSING}' AS collection"
        ),
    )


def boundary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find postal codes in the drawn areas that would violate a boundaries table's primary key."""
    return find_key_violations(
        read_table(spark, folder, "drawn_areas"),
        "code_postal",
        expr("min(area_id) AS first_area_id"),
    )


def union_areas_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Union each postal code's overlapping polygons, lines and points into one geometry."""
    areas = read_shapes(spark, folder, "drawn_areas").filter("code_postal IS NOT NULL")
    counts = areas.groupBy("code_postal").agg(expr("count(geom.kind) AS shapes"))
    return (
        union_by_key(areas, ["code_postal"])
        .join(counts, "code_postal")
        .select(
            "code_postal",
            "shapes",
            area().alias("area"),
            perimeter().alias("perimeter"),
            line_length().alias("loose_length"),
            expr("array_size(geom.points) AS loose_points"),
            to_wkt().alias("wkt"),
        )
    )


def union_all_areas(
    spark: SparkSession, folder: str, min_area: float = 1e-12
) -> DataFrame:
    """Write the union of all drawn areas as separate polygons, and return its coverage metrics.

    A polygon with too many vertices for one task is written as adjacent parts that share a ``component``.
    """
    areas = read_shapes(spark, folder, "drawn_areas")
    mask = tiled_union(areas)
    get_job_output(spark, "mask").write(mask.polygons(MAX_MERGE_VERTICES))
    input_areas = (
        with_region_area(areas, "drawn_area")
        .filter("drawn_area > 0")
        .select("drawn_area")
    )
    union_metrics = mask.measures(min_area).selectExpr(
        "area AS piece", "perimeter AS border", "holes AS inner_rings"
    )
    return input_areas.unionByName(union_metrics, allowMissingColumns=True).selectExpr(
        "count(drawn_area) AS shapes",
        "sum(drawn_area) AS summed_area",
        "least(sum(piece), sum(drawn_area)) AS area",
        "sum(border) AS perimeter",
        f"sum(int(piece >= {min_area}D)) AS polygons",
        "sum(inner_rings) AS holes",
        "max(piece) AS largest_area",
    )
