"""Ingestion and export of source data: CSV deliveries, GeoPackage layers and GeoJSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType

from arpent.functions.geojson import to_feature
from arpent.functions.geometry import bbox_columns, vertex_count, vertices_sql
from arpent.functions.wkt import to_wkt
from arpent.operators.overlay import with_region_area
from arpent.operators.partitioning import repartition_if_needed, union_all
from arpent.plans import layers
from arpent.plans.loading import SOURCE_TABLES
from arpent.plans.release import Release
from arpent.schemas import ZONE_ATTRIBUTES
from arpent.sources.deliveries import (
    find_malformed_lines,
    read_delivery,
    write_delivery_files,
)
from arpent.sources.geojson import write_documents, write_feature_collections
from arpent.sources.geopackage import (
    decode_geometry,
    read_geopackages,
    write_geopackages,
)
from arpent.sources.tables import read_table, with_geometry
from arpent.storage import get_job_output, scratch_folder


def _new_staging_folder(spark: SparkSession) -> str:
    """Return an unused path for staging a table as files, which are needed only while the application runs."""
    return f"{scratch_folder(spark, 'layout')}/files"


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = []
    for field in df.schema:
        string_stats_sql = "bigint(NULL), bigint(NULL)"
        if field.dataType == StringType():
            string_stats_sql = (
                f"count_if({field.name} = ''), coalesce(sum(length({field.name})), 0)"
            )
        column_stats.append(
            f"struct('{table_name}', '{field.name}', count(*), count(*) - count({field.name}), {string_stats_sql})"
        )
    profile = df.selectExpr(f"array({', '.join(column_stats)}) AS columns").selectExpr(
        "inline(columns)"
    )
    return profile.toDF(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "empty_count",
        "char_count",
    )


def load_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four source files into Parquet tables with geometry, and profile every column."""
    release = Release.from_tables(spark, folder)
    release.run(until="load")
    load_path = release.output("load").current()
    return union_all(
        _profile_table(name, spark.read.parquet(f"{load_path}/{name}"))
        for name in SOURCE_TABLES
    )


def malformed_source_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every source line that would abort a load, with its raw text and rejection reason."""
    quarantine = get_job_output(spark, "quarantine")
    return quarantine.write(
        find_malformed_lines(read_table(spark, folder, "source_lines"))
    ).drop("line_text")


def _read_delivery_records(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    staging_folder = _new_staging_folder(spark)
    write_delivery_files(
        read_table(spark, folder, "source_lines"), dataset, staging_folder
    )
    delivery = read_delivery(spark, staging_folder, dataset)
    get_job_output(spark, f"rejected-{dataset}-files").write(delivery.rejected)
    return delivery.records


def read_address_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all valid address files, which are gzipped and semicolon-delimited."""
    return _read_delivery_records(spark, folder, "addresses").selectExpr(
        "*", "lon IS NOT NULL AND lat IS NOT NULL AS has_position"
    )


def read_registry_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all valid registry files, in which latitude comes before longitude."""
    records = _read_delivery_records(spark, folder, "registry")
    return records.selectExpr(
        "*", "latitude IS NOT NULL AND longitude IS NOT NULL AS has_position"
    )


def read_municipality_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all valid municipality files."""
    return _read_delivery_records(spark, folder, "municipalities")


def read_zone_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all valid zone files, adding each zone's geometry type, vertex count and area."""
    zones = with_region_area(_read_delivery_records(spark, folder, "zones"))
    return zones.select(
        "file_name",
        *ZONE_ATTRIBUTES,
        "geom.kind",
        vertex_count().alias("vertices"),
        "area",
    )


def read_geopackage_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Read all regional GeoPackage features, with geometry statistics in each layer's native CRS (metres)."""
    staging_folder = _new_staging_folder(spark)
    write_geopackages(
        read_table(spark, folder, "zone_layers"),
        staging_folder,
        layers.LAYER_ATTRIBUTES,
    )
    return decode_geometry(
        read_geopackages(spark, staging_folder, ZONE_ATTRIBUTES).features
    ).select(
        "feature_id",
        "layer_name",
        "srid",
        *ZONE_ATTRIBUTES,
        "geom.kind",
        expr("array_size(geom.polygons) AS polygons"),
        expr("array_size(flatten(geom.polygons)) AS rings"),
        vertex_count().alias("vertices"),
        *bbox_columns(vertices_sql(), "x", "y"),
    )


def prepare_zone_table(spark: SparkSession, folder: str) -> DataFrame:
    """Reproject the regional layers to lon/lat, merge them into one zone file and return its records."""
    features, crs_definitions = (
        read_table(spark, folder, name) for name in ("zone_layers", "crs_definitions")
    )
    zones = with_geometry(
        layers.prepare_zone_file(
            features, crs_definitions, get_job_output(spark, "zone-file")
        )
    )
    return zones.select(
        *ZONE_ATTRIBUTES,
        vertex_count().alias("vertices"),
        *bbox_columns(vertices_sql()),
        "wkt",
    )


def layers_to_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each regional layer to GeoJSON in lon/lat, and return the written features."""
    output = get_job_output(spark, "geojson-layers")
    features, crs_definitions = (
        read_table(spark, folder, name) for name in ("zone_layers", "crs_definitions")
    )
    layers.write_geojson_layers(features, crs_definitions, output)
    ring_vertices_sql = "flatten(transform(flatten(geom.polygons), ring -> slice(ring, 2, size(ring)))) AS corners"
    mean_exprs = (
        f"try_divide(aggregate(corners.{axis}, 0D, (total, value) -> total + value), size(corners)) AS mean_{name}"
        for axis, name in (("x", "lon"), ("y", "lat"))
    )
    return (
        layers.read_geojson_layers(output)
        .selectExpr("*", ring_vertices_sql)
        .selectExpr(
            "feature_id",
            "layer_name",
            "code_iris",
            "geom.kind",
            "array_size(corners) AS vertices",
            *mean_exprs,
            "geometry",
        )
    )


def merge_geojson_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge GeoJSON documents with differing properties into one flat zone file."""
    staging_folder = _new_staging_folder(spark)
    write_documents(read_table(spark, folder, "layer_documents"), staging_folder)
    zones = with_region_area(
        layers.merge_documents(
            staging_folder, get_job_output(spark, "merged-documents")
        )
    )
    return zones.select(
        "file_name",
        col("feature_no").cast("int"),
        *ZONE_ATTRIBUTES,
        "geom.kind",
        vertex_count().alias("vertices"),
        "area",
        to_wkt().alias("wkt"),
    )


def flatten_national_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the national zone layer, delivered as one single-line GeoJSON document, into a zone file."""
    staging_folder = _new_staging_folder(spark)
    zones = with_geometry(repartition_if_needed(read_table(spark, folder, "zones")))
    features = zones.select(to_feature(ZONE_ATTRIBUTES).alias("feature"))
    write_feature_collections(features, staging_folder, single_file=True, line_end=" ")
    flattened = layers.flatten_document(
        staging_folder, get_job_output(spark, "national-zone-file")
    )
    return with_region_area(with_geometry(flattened)).select(
        *ZONE_ATTRIBUTES, "geom.kind", vertex_count().alias("vertices"), "area", "wkt"
    )
