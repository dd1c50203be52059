"""Input tables stored as ``<folder>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from arpent.functions.binding import evaluate_once
from arpent.functions.geometry import geometry_hash
from arpent.functions.wkt import from_wkt
from arpent.operators.partitioning import repartition_if_needed
from arpent.schemas import TABLE_SCHEMAS
from arpent.storage import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def with_geometry(
    df: DataFrame, wkt_col: str = "wkt", strict: bool = False
) -> DataFrame:
    """Add ``geom`` by parsing a WKT column. Malformed WKT yields null, or fails the job if ``strict`` is set."""
    parsed = df.withColumn("geom", evaluate_once(from_wkt(wkt_col)))
    if not strict:
        return parsed
    return parsed.filter(
        f"assert_true(geom IS NOT NULL OR {wkt_col} IS NULL, 'Malformed WKT: ' || left({wkt_col}, 200)) IS NULL"
    )


def materialize_shapes(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with ``wkt`` replaced by ``geom`` and a ``shape_id`` shared by duplicate geometries."""
    return materialize(
        with_geometry(repartition_if_needed(df))
        .drop("wkt")
        .withColumn("shape_id", geometry_hash())
    )


def read_shapes(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return materialize_shapes(read_table(spark, folder, name))


@dataclass(frozen=True)
class Sources:
    """The input tables for a build. ``zones`` includes the ``geom`` and ``shape_id`` columns."""

    zones: DataFrame
    addresses: DataFrame
    postal_registry: DataFrame
    municipalities: DataFrame
    crs_lookup: DataFrame
    crs_definitions: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, zones: DataFrame | None = None
    ) -> "Sources":
        """Read the input tables from ``folder``, optionally overriding ``zones``."""
        names = (
            "addresses",
            "postal_registry",
            "municipalities",
            "crs_lookup",
            "crs_definitions",
        )
        tables = {name: read_table(spark, folder, name) for name in names}
        return cls(
            zones=read_shapes(spark, folder, "zones") if zones is None else zones,
            **tables,
        )
