"""Converts regional zone layers, each in its own projection, to WGS84 files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arpent.functions.geojson import to_feature
from arpent.functions.wkt import to_wkt
from arpent.operators.partitioning import repartition_if_needed
from arpent.operators.projection import shapes_to_wgs84
from arpent.schemas import TABLE_SCHEMAS, ZONE_ATTRIBUTES
from arpent.sources.csv_files import MalformedFileError, read_csv, write_csv
from arpent.sources.folders import partition_value_sql
from arpent.sources.geojson import (
    read_documents,
    read_feature_lines,
    write_feature_collections,
)
from arpent.sources.geopackage import decode_geometry
from arpent.storage import Versions, materialize, list_subfolders

LAYER_ATTRIBUTES = [*ZONE_ATTRIBUTES, "type_iris"]

log = logging.getLogger(__name__)


def _write_zone_file(
    zones: DataFrame, folder: str, errors: DataFrame, error_message: str
) -> None:
    write_csv(
        zones.select(to_wkt().alias("wkt"), *ZONE_ATTRIBUTES), f"{folder}/zones.csv"
    )
    if count := errors.count():
        write_csv(errors, f"{folder}/problems.csv")
        log.warning("%d %s; see %s/problems.csv", count, error_message, folder)


def zone_file_path(output: Versions) -> str:
    return f"{output.current()}/zones.csv"


def prepare_zone_file(
    features: DataFrame, crs_definitions: DataFrame, output: Versions
) -> DataFrame:
    """Merge the layers' features into one zone file, unless a completed version exists, and read it."""
    if not output.number():
        decoded = decode_geometry(
            repartition_if_needed(features).selectExpr(
                "*", "geom IS NOT NULL AS delivered"
            )
        )
        zones = materialize(
            shapes_to_wgs84(
                decoded.selectExpr("*", "geom IS NOT NULL AS readable"), crs_definitions
            )
        )
        errors = zones.filter("delivered AND geom IS NULL").selectExpr(
            "layer_name",
            "feature_id",
            "srid",
            "IF(readable, 'undefined_srid', 'unreadable_geometry') AS reason",
        )
        with output.new() as folder:
            _write_zone_file(zones, folder, errors, "features could not be converted")
    return read_csv(output.spark, zone_file_path(output), TABLE_SCHEMAS["zones"])


def merge_documents(document_folder: str, output: Versions) -> DataFrame:
    """Merge all GeoJSON files in a folder into a new zone file, and return their features."""
    documents = read_documents(output.spark, document_folder, ZONE_ATTRIBUTES)
    zones = materialize(documents.features.drop("geometry", "feature_id"))
    with output.new() as folder:
        _write_zone_file(
            zones, folder, documents.unreadable, "documents are unreadable"
        )
    return zones


def flatten_document(path: str, output: Versions) -> DataFrame:
    """Convert a FeatureCollection of any size to a new zone file and read it. Malformed input raises before writing."""
    documents = read_documents(output.spark, path, ZONE_ATTRIBUTES)
    if malformed := documents.unreadable.first():
        raise MalformedFileError(
            f"{malformed.file_name} is no whole FeatureCollection ({malformed.reason})"
        )
    if documents.files.isEmpty():
        raise MalformedFileError(f"{path} is empty")
    with output.new() as folder:
        _write_zone_file(
            documents.features, folder, documents.unreadable, "documents are unreadable"
        )
    return read_csv(output.spark, zone_file_path(output), TABLE_SCHEMAS["zones"])


def write_geojson_layers(
    features: DataFrame, crs_definitions: DataFrame, output: Versions
) -> None:
    """Write full-precision GeoJSON partitioned by layer, superseding the earlier output of each layer written."""
    zones = shapes_to_wgs84(
        decode_geometry(repartition_if_needed(features)), crs_definitions
    )
    serialized = zones.select(
        "layer_name",
        to_feature(LAYER_ATTRIBUTES, decimals=None, feature_id="feature_id").alias(
            "feature"
        ),
    )
    with output.new() as folder:
        write_feature_collections(serialized, folder, folder_by="layer_name")


def read_geojson_layers(output: Versions) -> DataFrame:
    """Read the features from the latest version of each layer."""
    latest_paths = {
        layer: f"{version}/{layer}"
        for version in reversed(output.history())
        for layer in list_subfolders(output.spark, version)
    }
    features = read_feature_lines(
        output.spark, list(latest_paths.values()), LAYER_ATTRIBUTES
    )
    id_columns = {
        "layer_name": expr(partition_value_sql("path", "layer_name")),
        "feature_id": expr("bigint(feature_id)"),
    }
    return features.withColumns(id_columns).drop("path")
