"""Incrementally refresh a stored build, recomputing only the zones and postal codes affected by address changes."""

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, zeroifnull

from arpent.functions.geometry import area
from arpent.operators.containment import index_shapes, find_candidate_shapes
from arpent.operators.labeling import apply_labels, count_votes
from arpent.operators.overlay import subtract_geometries
from arpent.operators.partitioning import join_summary, repartition_by_keys
from arpent.plans.boundaries import (
    CODE_KEY,
    BoundaryBuild,
    Settings,
    dissolve_zones,
    build_cluster_hulls,
    select_points_to_cluster,
    filter_uncovered_codes,
)
from arpent.session import run_concurrently
from arpent.sources.tables import Sources
from arpent.storage import Versions, materialize, scratch_folder

_INTERMEDIATE_TABLES = ("labelled_zones", "first_tier", "hulls")


@dataclass(frozen=True)
class StoredBuild:
    """A build's ``boundaries``, stored with the intermediate tables needed for an incremental refresh."""

    versions: Versions

    def table(self, name: str = "boundaries") -> DataFrame:
        return self.versions.spark.read.parquet(f"{self.versions.current()}/{name}")

    def save(self, build: BoundaryBuild) -> None:
        self._save(build, build.boundaries)

    def refresh(
        self,
        sources: Sources,
        changed_addresses: DataFrame,
        settings: Settings = Settings(),
    ) -> DataFrame:
        """Upsert changed boundaries and delete those that no longer exist. Skip the write if nothing changed.

        ``sources`` must hold the current addresses; all other inputs, including settings, must match the stored build.
        ``changed_addresses`` holds the old and new rows of each changed address. Returns the changed postal codes with
        their tier and area before and after, and the area of the symmetric difference as ``changed_area``.
        """
        build = _IncrementalBuild(
            sources,
            settings,
            earlier=self,
            touched=materialize(changed_addresses.select(*CODE_KEY, "lon", "lat")),
        )
        stored = self.table()
        mismatches = materialize(_find_mismatches(stored, build.boundaries))
        if not (mismatches.isEmpty() and build.relabelled.isEmpty()):
            upserts = mismatches.selectExpr(
                *CODE_KEY, "tier_after AS tier", "after AS geom"
            ).filter("tier IS NOT NULL")
            self._save(build, _replace_rows_for_codes(stored, mismatches, upserts))
        return (
            repartition_by_keys(mismatches)
            .withColumn("lost", subtract_geometries("before", array("after")))
            .withColumn("gained", subtract_geometries("after", array("before")))
            .select(
                *CODE_KEY,
                "tier_before",
                "tier_after",
                area("before").alias("area_before"),
                area("after").alias("area_after"),
                (zeroifnull(area("lost")) + zeroifnull(area("gained"))).alias(
                    "changed_area"
                ),
            )
        )

    def _save(self, build: BoundaryBuild, boundaries: DataFrame) -> None:
        tables = {name: getattr(build, name) for name in _INTERMEDIATE_TABLES} | {
            "boundaries": boundaries
        }
        with self.versions.new() as folder:
            write_tasks = (
                partial(table.write.parquet, f"{folder}/{name}")
                for name, table in tables.items()
            )
            run_concurrently(self.versions.spark, *write_tasks)


def _replace_rows_for_codes(
    table: DataFrame, codes: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Return ``table`` with all rows for ``codes`` replaced by ``new_rows``."""
    return join_summary(
        table, codes.select(CODE_KEY), CODE_KEY, "left_anti"
    ).unionByName(new_rows)


def _find_mismatches(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    before, after = (
        df.selectExpr(*CODE_KEY, f"tier AS tier_{snapshot}", f"geom AS {snapshot}")
        for df, snapshot in ((stored, "before"), (rebuilt, "after"))
    )
    # Skip the geometry comparison for tier 3: its points depend only on the registry, which a refresh never changes.
    is_unchanged = (
        "tier_before <=> tier_after AND (tier_before = 3 OR before <=> after)"
    )
    return before.join(after, CODE_KEY, "full").filter(f"NOT ({is_unchanged})")


@dataclass(frozen=True, kw_only=True)
class _IncrementalBuild(BoundaryBuild):
    """A build that reuses the ``earlier`` build's results wherever the ``touched`` addresses cannot affect them."""

    earlier: StoredBuild
    touched: DataFrame

    @cached_property
    def earlier_zones(self) -> DataFrame:
        # The same shape may also appear in a registry-labelled row, whose label does not depend on votes.
        return self.earlier.table("labelled_zones").selectExpr(
            "*", "label_rule != 'registry' AS is_voting"
        )

    @cached_property
    def stirred(self) -> DataFrame:
        """Zones subject to voting that may contain a changed address, with their previous label as ``code_before``."""
        voting_zones = self.earlier_zones.filter("is_voting")
        zones = join_summary(
            voting_zones,
            find_candidate_shapes(self.touched, index_shapes(voting_zones)),
            ["shape_id"],
        )
        zones = zones.withColumnRenamed("code_postal", "code_before").drop("label_rule")
        return materialize(zones.selectExpr("*", "string(NULL) AS registry_code"))

    @cached_property
    def addresses(self) -> DataFrame:
        """The current addresses, materialized once for both vote counting and hull building.

        Partitioned by ``keeps_zone`` so that hull building can skip codes that keep a zone regardless of the vote.
        """
        covered_codes = materialize(
            self._zones_besides(self.stirred)
            .selectExpr(*CODE_KEY, "1 AS keeps_zone")
            .distinct()
        )
        addresses = self.sources.addresses.select(*CODE_KEY, "code_insee", "lon", "lat")
        flagged = join_summary(addresses, covered_codes, CODE_KEY, "left").fillna(
            0, "keeps_zone"
        )
        folder = f"{scratch_folder(flagged.sparkSession, 'addresses')}/rows"
        flagged.write.partitionBy("keeps_zone").parquet(folder)
        return flagged.sparkSession.read.schema(flagged.schema).parquet(folder)

    @cached_property
    def relabelled(self) -> DataFrame:
        """Zones whose label changed after recounting votes, with the previous label as ``code_before``."""
        recounted_zones = apply_labels(
            self.stirred, count_votes(self.stirred, self.addresses)
        )
        return materialize(
            recounted_zones.filter("NOT code_postal <=> code_before").drop(
                "registry_code"
            )
        )

    @cached_property
    def regrouped_codes(self) -> DataFrame:
        return self.relabelled.selectExpr(
            "explode(array(code_before, code_postal)) AS code_postal"
        )

    @cached_property
    def touched_codes(self) -> DataFrame:
        return materialize(
            self.touched.select(CODE_KEY).union(self.regrouped_codes).distinct()
        )

    @cached_property
    def labelled_zones(self) -> DataFrame:
        return (
            self._zones_besides(self.relabelled)
            .unionByName(self.relabelled.drop("code_before"))
            .drop("is_voting")
        )

    @cached_property
    def first_tier(self) -> DataFrame:
        dissolved = dissolve_zones(
            materialize(
                join_summary(
                    self.labelled_zones, self.regrouped_codes, CODE_KEY, "left_semi"
                )
            )
        )
        return materialize(
            _replace_rows_for_codes(
                self.earlier.table("first_tier"), self.regrouped_codes, dissolved
            )
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """The points to cluster for affected postal codes that have no zone."""
        uncovered_codes = materialize(
            filter_uncovered_codes(self.touched_codes, self.zone_codes)
        )
        addresses = join_summary(
            self.addresses.filter("keeps_zone = 0"),
            uncovered_codes,
            CODE_KEY,
            "left_semi",
        )
        return select_points_to_cluster(
            addresses, self.sources.municipalities, self.sources.crs_lookup
        )

    @cached_property
    def hulls(self) -> DataFrame:
        rebuilt_hulls = build_cluster_hulls(self.clustered, self.settings.hull_ratio)
        return materialize(
            _replace_rows_for_codes(
                self.earlier.table("hulls"), self.touched_codes, rebuilt_hulls
            )
        )

    def _zones_besides(self, excluded_zones: DataFrame) -> DataFrame:
        join_keys = ["shape_id", "is_voting"]
        return join_summary(
            self.earlier_zones, excluded_zones.select(join_keys), join_keys, "left_anti"
        )
