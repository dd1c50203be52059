"""Derives one geometry per postal code, from the first of three tiers that has the code.

1. Census zones labelled with the code, dissolved, minus the area covered by tier 2.
2. Concave hulls around the density clusters of the code's addresses.
3. The centroid of the code's registry rows.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from arpent.functions.geometry import make_point
from arpent.operators.clustering import dbscan
from arpent.operators.hulls import concave_hulls
from arpent.operators.keys import validate_keys
from arpent.operators.labeling import label_zones
from arpent.operators.overlay import dissolve, erase, union_by_key
from arpent.operators.partitioning import join_summary, union_all
from arpent.operators.projection import with_srid, project_points
from arpent.session import run_concurrently
from arpent.sources.tables import Sources
from arpent.storage import Versions, materialize, scratch_folder

CODE_KEY = ["code_postal"]


@dataclass(frozen=True)
class Settings:
    """Parameters for address clustering and concave hull generation."""

    radius_m: float = 2000.0
    min_points: int = 5
    hull_ratio: float = 0.8

    def __post_init__(self):
        if self.radius_m <= 0 or self.min_points < 1 or not 0 <= self.hull_ratio <= 1:
            raise ValueError(
                f"Expected a positive radius and minimum, and a ratio from 0 to 1: {self}"
            )


def filter_uncovered_codes(df: DataFrame, *covered: DataFrame) -> DataFrame:
    """Return rows with a non-null postal code that is not in any of the ``covered`` tables."""
    covered_codes = union_all(table.select(CODE_KEY) for table in covered).distinct()
    return join_summary(
        df.filter("code_postal IS NOT NULL"), covered_codes, CODE_KEY, "left_anti"
    )


def dissolve_zones(labelled_zones: DataFrame) -> DataFrame:
    """Build tier 1: one dissolved ``geom`` per postal code, before any hulls are subtracted."""
    return dissolve(
        labelled_zones.filter("code_postal IS NOT NULL"), CODE_KEY
    ).selectExpr("code_postal", "1 AS tier", "geom")


def select_points_to_cluster(
    addresses: DataFrame, municipalities: DataFrame, crs_lookup: DataFrame
) -> DataFrame:
    """Return the distinct code, coordinates, region and regional ``srid`` of addresses in a known municipality."""
    regions = (
        municipalities.filter("com IS NOT NULL")
        .selectExpr("com AS code_insee", "reg")
        .distinct()
    )
    points = addresses.filter("code_postal IS NOT NULL").selectExpr(
        "code_postal",
        "code_insee",
        "IF(lat IS NULL, NULL, lon) AS lon",
        "IF(lon IS NULL, NULL, lat) AS lat",
    )
    return with_srid(
        join_summary(points, regions, ["code_insee"]).drop("code_insee").distinct(),
        crs_lookup,
    )


def cluster_points(
    points: DataFrame, crs_definitions: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Run DBSCAN per postal code on coordinates projected to metres, adding ``point_role`` and ``cid``."""
    projected = project_points(points, crs_definitions)
    clustered = dbscan(
        projected,
        CODE_KEY,
        settings.radius_m,
        settings.min_points,
        separate_by=["srid"],
    )
    return clustered.drop("easting", "northing")


def build_cluster_hulls(clustered: DataFrame, hull_ratio: float) -> DataFrame:
    """Return one concave hull ``geom`` per postal code and ``cid``, in degrees."""
    return concave_hulls(
        clustered.filter("cid IS NOT NULL"), [*CODE_KEY, "cid"], [hull_ratio]
    ).drop("ratio")


def compute_registry_centroids(registry: DataFrame) -> DataFrame:
    """Average each code's registry coordinates, including duplicates and ignoring rows missing either coordinate."""
    coords_filter_sql = "FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL)"
    return registry.groupBy(CODE_KEY).agg(
        expr("count(*) AS registry_rows"),
        expr(f"count(*) {coords_filter_sql} AS placed_rows"),
        expr(f"avg(longitude) {coords_filter_sql} AS lon"),
        expr(f"avg(latitude) {coords_filter_sql} AS lat"),
    )


def build_third_tier(registry: DataFrame, *covered: DataFrame) -> DataFrame:
    """Return the centroid of each registry code not in any ``covered`` table, or null if it has no coordinates."""
    covered_codes = union_all(table.select(CODE_KEY) for table in covered)
    centroids = compute_registry_centroids(
        registry.filter("code_postal IS NOT NULL")
    ).join(covered_codes, CODE_KEY, "left_anti")
    return centroids.select(
        "code_postal", lit(3).alias("tier"), make_point("lon", "lat").alias("geom")
    )


def _build_lower_tiers(
    existing: DataFrame, hulls: DataFrame, registry: DataFrame
) -> DataFrame:
    second_tier = union_by_key(hulls, CODE_KEY).selectExpr(
        "code_postal", "2 AS tier", "geom"
    )
    return second_tier.union(build_third_tier(registry, existing, hulls))


def insert_missing_codes(
    table: Versions, sources: Sources, settings: Settings = Settings()
) -> DataFrame:
    """Insert missing codes into a stored boundaries table and subtract their hulls from the existing geometries.

    Both changes are written as one new version. If no codes are missing, the table is left unchanged.
    """
    existing = table.read()
    hulls = BoundaryBuild(sources, settings, existing=existing).hulls
    new_rows = materialize(_build_lower_tiers(existing, hulls, sources.postal_registry))
    if new_rows.isEmpty():
        return existing
    validate_keys(existing.unionByName(new_rows), "code_postal")
    return table.write(erase(existing, hulls).unionByName(new_rows))


@dataclass(frozen=True)
class BoundaryBuild:
    """The tables of one build, each computed lazily and cached on first access.

    Pass ``existing`` to reuse the first tier from an earlier stage instead of labelling and dissolving the zones.
    """

    sources: Sources
    settings: Settings = Settings()
    existing: DataFrame | None = None

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, settings: Settings = Settings()
    ) -> "BoundaryBuild":
        return cls(Sources.read(spark, folder), settings)

    @cached_property
    def labelled_zones(self) -> DataFrame:
        return materialize(
            label_zones(
                self.sources.zones, self.sources.postal_registry, self.sources.addresses
            )
        )

    @cached_property
    def zone_codes(self) -> DataFrame:
        return (self.labelled_zones if self.existing is None else self.existing).select(
            CODE_KEY
        )

    @cached_property
    def first_tier(self) -> DataFrame:
        return (
            materialize(dissolve_zones(self.labelled_zones))
            if self.existing is None
            else self.existing
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """Address points of the postal codes that were not assigned to any zone."""
        # Materialize the codes without geometries so their small size is known, which avoids shuffling the addresses.
        addresses = filter_uncovered_codes(
            self.sources.addresses, materialize(self.zone_codes.distinct())
        )
        return select_points_to_cluster(
            addresses, self.sources.municipalities, self.sources.crs_lookup
        )

    @cached_property
    def clustered(self) -> DataFrame:
        return materialize(
            cluster_points(self.candidates, self.sources.crs_definitions, self.settings)
        )

    @cached_property
    def hulls(self) -> DataFrame:
        return materialize(
            build_cluster_hulls(self.clustered, self.settings.hull_ratio)
        )

    @cached_property
    def boundaries(self) -> DataFrame:
        """One row per ``code_postal`` with its ``tier`` and ``geom``. Raises if key validation fails."""
        return self.store(
            f"{scratch_folder(self.zone_codes.sparkSession, 'boundaries')}/rows"
        )

    def store(self, folder: str) -> DataFrame:
        """Write the ``boundaries`` directly to a new folder, validate their keys, and return the stored table."""
        spark = self.zone_codes.sparkSession
        first_tier, hulls = run_concurrently(
            spark, lambda: self.first_tier, lambda: self.hulls
        )
        tiers = union_all(
            run_concurrently(
                spark,
                lambda: erase(first_tier, hulls),
                lambda: _build_lower_tiers(
                    first_tier, hulls, self.sources.postal_registry
                ),
            )
        )
        tiers.write.parquet(folder)
        stored = spark.read.schema(tiers.schema).parquet(folder)
        validate_keys(stored, "code_postal")
        return stored
