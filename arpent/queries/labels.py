"""Postal code labelling of zones, and checks on the reliability of the labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from arpent.functions.codes import unpadded
from arpent.functions.geometry import has_polygons
from arpent.operators import labeling
from arpent.operators.containment import index_shapes, points_in_polygons
from arpent.operators.overlay import repair_polygons
from arpent.operators.partitioning import join_summary, repartition_if_needed
from arpent.sources.tables import Sources, read_shapes, read_table
from arpent.storage import get_job_output, materialize


def label_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Label every zone from the registry or by address vote, and write the labelled zones with their geometries."""
    sources = Sources.read(spark, folder)
    labelled = labeling.label_zones(
        sources.zones, sources.postal_registry, sources.addresses
    )
    stored = get_job_output(spark, "labelled-zones").write(labelled)
    return stored.select("code_iris", "code_insee", "code_postal", "label_rule")


def municipality_code_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registry codes of each municipality with zones. Those with a null ``only_code`` need a vote."""
    municipalities = (
        read_table(spark, folder, "zones")
        .groupBy("code_insee")
        .agg(expr("count(*) AS zone_rows"))
    )
    registry_codes = labeling.collect_registry_codes(
        read_table(spark, folder, "postal_registry")
    )
    matched = municipalities.withColumn("match_key", unpadded("code_insee")).join(
        registry_codes, "match_key"
    )
    return matched.selectExpr(
        "code_insee",
        "match_key",
        "codes",
        "size(codes) AS code_count",
        "IF(size(codes) = 1, codes[0], NULL) AS only_code",
        "zone_rows",
        "registry_rows",
    )


def addresses_in_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Spatially join each address to every zone that strictly contains it."""
    zones = read_shapes(spark, folder, "zones")
    addresses = repartition_if_needed(
        read_table(spark, folder, "addresses").select("id", "code_postal", "lon", "lat")
    )
    matched = points_in_polygons(addresses, index_shapes(zones)).join(zones, "shape_id")
    return matched.selectExpr(
        *addresses.columns, "code_iris", "code_insee AS zone_insee"
    )


def zone_vote_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count addresses per zone and code. The shares are weights for apportioning census data to postal codes."""
    zones = read_shapes(spark, folder, "zones")
    votes = labeling.count_votes(zones, read_table(spark, folder, "addresses"))
    shares = votes.selectExpr(
        "*", "votes / sum(votes) OVER (PARTITION BY shape_id) AS share"
    )
    return join_summary(zones, shares, ["shape_id"]).select(
        "code_iris", "code_postal", "votes", "share"
    )


def zone_majority_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top two postal codes by address votes for each zone, and flag ties."""
    zones = read_shapes(spark, folder, "zones")
    votes = labeling.count_votes(zones, read_table(spark, folder, "addresses"))
    vote_summary = (
        labeling.rank_votes(votes, ["shape_id"])
        .groupBy("shape_id")
        .agg(
            expr("max(code_postal) FILTER (WHERE place = 1) AS winner"),
            expr("max(votes) FILTER (WHERE place = 1) AS winner_votes"),
            expr("max(code_postal) FILTER (WHERE place = 2) AS runner_up"),
            expr("max(votes) FILTER (WHERE place = 2) AS runner_up_votes"),
            expr("sum(votes) AS total_votes"),
            expr("max(place) AS candidates"),
        )
    )
    zone_results = (
        join_summary(
            zones.select("code_iris", "shape_id"), vote_summary, ["shape_id"], "left"
        )
        .drop("shape_id")
        .fillna(0)
    )
    return zone_results.selectExpr(
        "*", "winner_votes > 0 AND winner_votes = runner_up_votes AS tied"
    )


def label_rule_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find registry-labelled zones where another postal code has more addresses than the registry code."""
    sources = Sources.read(spark, folder)
    zones = labeling.with_registry_code(sources.zones, sources.postal_registry).filter(
        "registry_code IS NOT NULL"
    )
    votes = materialize(
        labeling.count_votes(zones, sources.addresses.filter("code_postal IS NOT NULL"))
    )
    top_labels = labeling.select_top_labels(votes, ["shape_id"]).selectExpr(
        "shape_id", "code_postal AS address_code", "votes AS address_votes"
    )
    registry_votes = votes.selectExpr(
        "shape_id", "code_postal AS registry_code", "votes AS registry_votes"
    )
    registry_codes = sources.postal_registry.selectExpr(
        "code_postal AS address_code", "true AS listed"
    ).distinct()
    zone_votes = join_summary(
        join_summary(zones, top_labels, ["shape_id"]),
        registry_votes,
        ["shape_id", "registry_code"],
        "left",
    )
    conflicts = zone_votes.fillna(0, "registry_votes").filter(
        "address_votes > registry_votes"
    )
    return join_summary(conflicts, registry_codes, ["address_code"], "left").selectExpr(
        "code_iris",
        "code_insee",
        "registry_code",
        "registry_votes",
        "address_code",
        "address_votes",
        "listed IS TRUE AS listed",
    )


def misplaced_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses outside all zones of their declared municipality, and summarize the zones that contain them."""
    zones = read_shapes(spark, folder, "zones")
    zone_municipalities = materialize(
        repair_polygons(zones)
        .filter(has_polygons())
        .groupBy("shape_id", unpadded("code_insee").alias("zone_key"))
        .agg(expr("count(*) AS zone_rows"), expr("min(code_insee) AS zone_insee"))
    )
    columns = ["id", "code_insee", "code_postal", "lon", "lat"]
    join_keys = ["lon", "lat", "match_key"]
    addresses = read_table(spark, folder, "addresses").select(
        *columns, unpadded("code_insee").alias("match_key")
    )
    eligible_addresses = join_summary(
        addresses.dropna(subset=join_keys),
        zone_municipalities.selectExpr("zone_key AS match_key").distinct(),
        ["match_key"],
    )
    zone_matches = (
        points_in_polygons(
            eligible_addresses.select(join_keys).distinct(),
            index_shapes(zones),
            with_rings=True,
        )
        .join(zone_municipalities, "shape_id")
        .groupBy(join_keys)
        .agg(
            expr("any(zone_key = match_key) AS at_home"),
            expr("sum(zone_rows) FILTER (WHERE NOT on_ring) AS zone_rows"),
            expr("min(zone_insee) FILTER (WHERE NOT on_ring) AS found_insee"),
        )
    )
    misplaced = join_summary(
        eligible_addresses, zone_matches, join_keys, "left"
    ).filter("at_home IS NOT TRUE")
    return misplaced.selectExpr(
        *columns, "int(coalesce(zone_rows, 0)) AS zone_rows", "found_insee"
    )
