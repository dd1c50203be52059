"""Applies a change feed of upserts and deletes to the addresses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arpent.operators.partitioning import join_summary, union_all
from arpent.schemas import ADDRESS_VALUE_COLUMNS
from arpent.storage import Versions, exists

_CHANGE_COLUMNS = ["changed_at", "change_id", "change_type", *ADDRESS_VALUE_COLUMNS]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per ``id`` by event time, regardless of arrival order or duplicates."""
    return (
        changes.groupBy("id")
        .agg(expr(f"max(struct({', '.join(_CHANGE_COLUMNS)})) AS last"))
        .select("id", "last.*")
    )


def apply_changes(addresses: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Remove the rows of changed ids and add one row per upsert. ``latest_changes`` must have one row per id."""
    # Null ids never match and would skew the join by all landing in one partition.
    unchanged = join_summary(
        addresses.filter("id IS NOT NULL"),
        latest_changes.select("id"),
        ["id"],
        "left_anti",
    )
    upserts = latest_changes.filter("change_type = 'upsert'").select(addresses.columns)
    return union_all([unchanged, addresses.filter("id IS NULL"), upserts])


def get_affected_addresses(
    addresses: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Return the rows that ``apply_changes`` removes and those that it adds."""
    removed = join_summary(
        addresses.filter("id IS NOT NULL"),
        latest_changes.select("id"),
        ["id"],
        "left_semi",
    )
    return removed.union(
        latest_changes.filter("change_type = 'upsert'").select(addresses.columns)
    )


@dataclass(frozen=True)
class AddressTable:
    """A versioned address table. Tracks the latest change per id so that late arrivals never overwrite newer data."""

    versions: Versions

    def create(self, addresses: DataFrame) -> None:
        with self.versions.new() as folder:
            df = addresses.selectExpr(
                "id",
                *ADDRESS_VALUE_COLUMNS,
                "'kept' AS origin",
                "bigint(NULL) AS change_id",
            )
            df.write.parquet(f"{folder}/addresses")

    def read(self) -> DataFrame:
        """Read the addresses with their ``origin`` (kept, updated or inserted) and last applied ``change_id``."""
        return self.versions.spark.read.parquet(f"{self.versions.current()}/addresses")

    def merge(self, changes: DataFrame) -> DataFrame:
        """Atomically apply a feed of upserts and deletes, and return the merged table."""
        spark = self.versions.spark
        applied_path = f"{self.versions.current()}/applied"
        unchanged = self.read().filter("origin = 'kept'")
        changes = changes.select("id", *_CHANGE_COLUMNS)
        original_ids = unchanged.select("id")
        if exists(spark, applied_path):
            previous_changes = spark.read.parquet(applied_path)
            changes = changes.union(previous_changes.select(changes.columns))
            if (
                get_latest_changes(changes)
                .join(previous_changes, "change_id", "left_anti")
                .isEmpty()
            ):
                return self.read()
            original_ids = original_ids.union(
                previous_changes.filter("origin = 'updated'").select("id")
            )
        updated_ids = (
            original_ids.join(changes, "id", "left_semi")
            .distinct()
            .selectExpr("id", "'updated' AS origin")
        )
        applied = (
            get_latest_changes(changes)
            .join(updated_ids, "id", "left")
            .fillna("inserted", "origin")
        )
        with self.versions.new() as folder:
            applied.write.parquet(f"{folder}/applied")
            applied = spark.read.schema(applied.schema).parquet(f"{folder}/applied")
            apply_changes(unchanged, applied).write.parquet(f"{folder}/addresses")
        return self.read()
