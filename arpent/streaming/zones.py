"""Streaming jobs that spatially join address changes to zones and incrementally update zone labels."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from arpent.operators.containment import ShapeIndex, index_shapes, points_in_polygons
from arpent.operators.labeling import apply_labels, with_registry_code
from arpent.operators.partitioning import join_summary, repartition_if_needed, union_all
from arpent.plans.changes import get_latest_changes
from arpent.storage import Versions, materialize
from arpent.streaming.buckets import BucketedTable
from arpent.streaming.feed import (
    FIRST_BATCH_VERSION,
    process_available_batches,
    get_job_table,
)

_LOCATED_CHANGES_SCHEMA = (
    "change_id bigint, id string, code_postal string, "
    "zone_rows int, code_iris string, zone_label string, agrees boolean"
)
_ADDRESS_VOTES_SCHEMA = (
    "id string, changed_at timestamp, change_id bigint, "
    "shape_id binary, code_postal string, votes bigint, is_opening boolean, is_first boolean"
)
_ZONE_VOTES_SCHEMA = "shape_id binary, code_postal string, votes bigint"
_ZONE_COLUMNS = ["code_iris", "shape_id", "registry_code"]
_LABELS_SCHEMA = (
    "code_iris string, shape_id binary, registry_code string, "
    "code_before string, code_postal string, label_rule string, total_votes bigint"
)


def locate_changes(feed: DataFrame, labelled_zones: DataFrame, root: str) -> DataFrame:
    """Append each new upsert to the output table, with its zone and whether its postal code matches the zone's label."""
    spark = feed.sparkSession
    table = get_job_table(spark, root)
    index = index_shapes(labelled_zones).materialized()
    first_zone_expr = "min(struct(code_iris IS NULL, code_iris, code_postal IS NULL, code_postal AS label)) AS zone"
    shapes = materialize(
        labelled_zones.groupBy("shape_id").agg(
            expr("count(*) AS zone_rows"), expr(first_zone_expr)
        )
    )

    def append_batch(batch: DataFrame, version: int) -> None:
        zone_matches = (
            points_in_polygons(batch.select("change_id", "lon", "lat"), index)
            .join(shapes, "shape_id")
            .groupBy("change_id")
            .agg(expr("int(sum(zone_rows)) AS zone_rows"), expr("min(zone) AS zone"))
        )
        located_changes = batch.join(zone_matches, "change_id", "left").selectExpr(
            "change_id",
            "id",
            "code_postal",
            "coalesce(zone_rows, 0) AS zone_rows",
            "zone.code_iris",
            "zone.label AS zone_label",
            "code_postal = zone.label AS agrees",
        )
        table.write(located_changes, version)

    upserts = feed.filter("change_type = 'upsert'").select(
        "change_id", "id", "code_postal", "lon", "lat"
    )
    process_available_batches(upserts.dropDuplicates(["change_id"]), root, append_batch)
    return spark.read.schema(_LOCATED_CHANGES_SCHEMA).parquet(*table.history())


def _sum_votes(*vote_dfs: DataFrame) -> DataFrame:
    all_votes = union_all(
        df.select("shape_id", "code_postal", "votes") for df in vote_dfs
    )
    return (
        all_votes.groupBy("shape_id", "code_postal")
        .agg(expr("sum(votes) AS votes"))
        .filter("votes != 0")
    )


def _get_latest_address_votes(
    existing_votes: DataFrame, batch: DataFrame, index: ShapeIndex
) -> DataFrame:
    """Return the votes from each id's latest change, whether stored or in the batch.

    A zero-vote row records the change's timestamp. ``is_first`` is true if the id had no rows in ``existing_votes``.
    """
    change_cols = ["id", "changed_at", "change_id"]
    latest_changes = get_latest_changes(batch)
    zone_matches = points_in_polygons(
        latest_changes.filter("change_type = 'upsert'").select(
            *change_cols, "code_postal", "lon", "lat"
        ),
        index,
    )
    new_votes = zone_matches.selectExpr(
        *change_cols, "shape_id", "code_postal", "1L AS votes"
    ).union(latest_changes.selectExpr(*change_cols, "NULL", "NULL", "0L"))
    candidates = new_votes.selectExpr("*", "true AS is_new").union(
        existing_votes.selectExpr(*new_votes.columns, "false")
    )
    # An existing change wins ties, but any new change supersedes it if its change_id is null.
    order_by = (
        "is_new OR change_id IS NOT NULL DESC, changed_at DESC, change_id DESC, is_new"
    )
    ranked = candidates.selectExpr(
        *new_votes.columns,
        "bool_and(is_new) OVER (PARTITION BY id) AS is_first",
        f"rank() OVER (PARTITION BY id ORDER BY {order_by}) AS place",
    )
    return ranked.filter("place = 1").drop("place")


def _label_zones(zones: DataFrame, votes: DataFrame) -> DataFrame:
    totals = votes.groupBy("shape_id").agg(expr("sum(votes) AS total_votes"))
    return join_summary(
        apply_labels(zones, votes), totals, ["shape_id"], "left"
    ).fillna(0, "total_votes")


def _get_state_tables(table: Versions, before: float) -> list[BucketedTable]:
    """Open the state tables: votes per address, vote totals per zone and postal code, and zone labels."""
    table_specs = (
        ("ballots", _ADDRESS_VOTES_SCHEMA, "id"),
        ("votes", _ZONE_VOTES_SCHEMA, "shape_id"),
        ("labels", _LABELS_SCHEMA, "shape_id"),
    )
    return [BucketedTable.open(table, before, *spec) for spec in table_specs]


def track_zone_labels(
    feed: DataFrame,
    zones: DataFrame,
    registry: DataFrame,
    addresses: DataFrame,
    root: str,
) -> DataFrame:
    """Update and return each zone's label, bootstrapping from ``addresses``. ``code_before`` is the initial label.

    Only changed addresses are joined to zones. A change replaces its id's votes, and the delta is applied to the zone
    totals, so a batch reads and rewrites only the buckets of its ids and of the zones whose totals changed. The initial
    votes from ``addresses`` remain in the first version; later versions store only the votes of changed ids.
    """
    table = get_job_table(feed.sparkSession, root)
    index = index_shapes(zones).materialized()
    if not table.number():
        address_votes, zone_votes, labels = _get_state_tables(table, math.inf)
        with table.new() as initial_folder:
            zone_matches = points_in_polygons(
                repartition_if_needed(
                    addresses.select("id", "code_postal", "lon", "lat")
                ),
                index,
            )
            initial_votes = zone_matches.selectExpr(
                "id", "shape_id", "code_postal", "1L AS votes", "true AS is_opening"
            )
            address_votes = address_votes.write(initial_votes, initial_folder)
            zone_votes = zone_votes.write(
                _sum_votes(address_votes.read()), initial_folder
            )
            initial_labels = _label_zones(
                with_registry_code(zones, registry).select(_ZONE_COLUMNS),
                zone_votes.read(),
            )
            labels.write(
                initial_labels.withColumn("code_before", col("code_postal")),
                initial_folder,
            )
    initial_snapshot = _get_state_tables(table, FIRST_BATCH_VERSION)[0]

    def update_labels(batch: DataFrame, version: int) -> None:
        address_votes, zone_votes, labels = _get_state_tables(table, version)
        id_buckets = address_votes.touched_by(batch)
        existing_votes = address_votes.read(id_buckets).filter("is_opening IS NULL")
        with table.new(version) as folder:
            latest_votes = address_votes.write(
                _get_latest_address_votes(existing_votes, batch, index),
                folder,
                id_buckets,
            ).read(id_buckets)
            # Addresses with a null id never match a change, so their votes are never retracted.
            superseded_votes = initial_snapshot.read(id_buckets).join(
                latest_votes.filter("is_first AND votes = 0"), "id", "left_semi"
            )
            vote_deltas = materialize(
                _sum_votes(
                    latest_votes,
                    existing_votes.unionByName(superseded_votes).withColumn(
                        "votes", -col("votes")
                    ),
                )
            )
            zone_buckets = zone_votes.touched_by(vote_deltas)
            zone_votes = zone_votes.write(
                _sum_votes(zone_votes.read(zone_buckets), vote_deltas),
                folder,
                zone_buckets,
            )
            updated_labels = _label_zones(
                labels.read(zone_buckets).select(*_ZONE_COLUMNS, "code_before"),
                zone_votes.read(zone_buckets),
            )
            labels.write(updated_labels, folder, zone_buckets)

    process_available_batches(feed, root, update_labels)
    return (
        _get_state_tables(table, math.inf)[-1].read().drop("shape_id", "registry_code")
    )
