"""Loads the four source files into Parquet tables with their geometry."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr
from pyspark.sql.types import StructType

from arpent.functions.geometry import geometry_hash, make_compact_point
from arpent.operators.partitioning import join_summary, repartition_if_needed
from arpent.schemas import GEOMETRY, TABLE_SCHEMAS, XY, ZONE_ATTRIBUTES
from arpent.session import run_concurrently
from arpent.sources.csv_files import SOURCE_FORMATS, SourceFormat, read_csv, write_csv
from arpent.sources.tables import Sources, with_geometry

SOURCE_TABLES = [source.table for source in SOURCE_FORMATS.values()]

_COORDINATE_COLUMNS = {
    "addresses": ("lon", "lat"),
    "postal_registry": ("longitude", "latitude"),
}
# These are only staging files, so use fast compression and keep each small enough for a single task to read.
_WRITE_OPTIONS = {"zlib.compress.level": "BEST_SPEED", "maxRecordsPerFile": 250_000}

log = logging.getLogger(__name__)


def write_source_files(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write the four source tables in their delivery format to ``<folder>/<table>.csv``."""

    def write_source(source: SourceFormat) -> None:
        df = repartition_if_needed(tables[source.table])
        path = f"{folder}/{source.table}.csv"
        write_csv(df, path, source.separator, source.compression, **_WRITE_OPTIONS)

    run_concurrently(
        tables["zones"].sparkSession,
        *(partial(write_source, source) for source in SOURCE_FORMATS.values()),
    )


def _get_stored_schema(table: str) -> StructType:
    schema = StructType(
        [field for field in TABLE_SCHEMAS[table] if field.name != "wkt"]
    )
    if table in _COORDINATE_COLUMNS:
        return schema.add("geom", StructType([*XY]).add("srid", "integer"))
    return schema.add("geom", GEOMETRY) if table == "zones" else schema


def _write_zones(zones: DataFrame, folder: str, strict: bool) -> None:
    """Malformed WKT is counted during the write. To list any, only the zones left without a shape are parsed again."""
    observation = Observation()
    is_malformed = expr("wkt IS NOT NULL AND geom IS NULL")
    parsed = (
        with_geometry(zones, strict=strict)
        .observe(observation, count_if(is_malformed).alias("count"))
        .drop("wkt")
    )
    parsed.write.parquet(f"{folder}/zones")
    if count := observation.get["count"]:
        null_geom_zones = (
            zones.sparkSession.read.schema(parsed.schema)
            .parquet(f"{folder}/zones")
            .filter("geom.kind IS NULL")
        )
        candidates = join_summary(
            zones, null_geom_zones.select(ZONE_ATTRIBUTES), ZONE_ATTRIBUTES, "left_semi"
        )
        with_geometry(candidates).filter(is_malformed).drop("geom").write.parquet(
            f"{folder}/malformed_zones"
        )
        log.warning(
            "%d zones have malformed WKT and no shape; see %s/malformed_zones",
            count,
            folder,
        )


def source_paths(folder: str) -> dict[str, str]:
    """Map each source table to a glob matching ``<table>.csv`` or ``<table>.csv.gz`` in ``folder``."""
    return {name: f"{folder}/{name}.{{csv,csv.gz}}" for name in SOURCE_TABLES}


def load_sources(
    paths: Mapping[str, str], folder: str, crs_lookup: DataFrame, strict: bool = False
) -> None:
    """Load each table's source file or folder, optionally gzipped, into Parquet at ``<folder>/<table>``.

    A malformed record fails the load. Malformed WKT fails it only if ``strict`` is set, and is otherwise reported in
    ``<folder>/malformed_zones``.
    """
    spark = crs_lookup.sparkSession

    def load_source(source: SourceFormat) -> None:
        df = repartition_if_needed(
            read_csv(spark, paths[source.table], source.schema, source.separator),
            splittable=False,
        )
        if source.table in _COORDINATE_COLUMNS:
            df = df.withColumn(
                "geom", make_compact_point(*_COORDINATE_COLUMNS[source.table])
            )
        if source.table == "zones":
            _write_zones(df, folder, strict)
        else:
            df.write.parquet(f"{folder}/{source.table}")

    run_concurrently(
        spark,
        partial(crs_lookup.write.parquet, f"{folder}/crs_lookup"),
        *(partial(load_source, source) for source in SOURCE_FORMATS.values()),
    )


def read_loaded_sources(
    spark: SparkSession, folder: str, crs_definitions: DataFrame
) -> Sources:
    """Read the tables that ``load_sources`` wrote to ``folder``."""
    tables = {
        name: spark.read.schema(_get_stored_schema(name)).parquet(f"{folder}/{name}")
        for name in SOURCE_TABLES
    }
    tables["zones"] = tables["zones"].withColumn("shape_id", geometry_hash())
    return Sources(
        **tables,
        crs_lookup=spark.read.parquet(f"{folder}/crs_lookup"),
        crs_definitions=crs_definitions,
    )
