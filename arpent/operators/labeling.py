"""Assigns each zone a postal code, from the registry if unambiguous and otherwise by plurality vote of addresses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arpent.functions.codes import unpadded
from arpent.operators.containment import index_shapes, points_in_polygons
from arpent.operators.partitioning import join_summary, repartition_if_needed


def collect_registry_codes(registry: DataFrame) -> DataFrame:
    """Return the sorted distinct ``codes`` (including null) and ``registry_rows`` per municipality ``match_key``."""
    code_counts = registry.groupBy(
        unpadded("code_commune_insee").alias("match_key"), "code_postal"
    ).count()
    return code_counts.groupBy("match_key").agg(
        expr("sort_array(collect_list(struct(code_postal))).code_postal AS codes"),
        expr("sum(count) AS registry_rows"),
    )


def with_registry_code(zones: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``registry_code``: the municipality's postal code, if unambiguous. A null entry makes it ambiguous."""
    unambiguous_codes = (
        registry.groupBy(unpadded("code_commune_insee").alias("match_key"))
        .agg(
            expr("min(code_postal) AS registry_code"),
            expr(
                "min(code_postal) = max(code_postal) AND count(code_postal) = count(*) AS is_only"
            ),
        )
        .filter("is_only AND match_key IS NOT NULL")
        .drop("is_only")
    )
    keyed_zones = zones.withColumn("match_key", unpadded("code_insee"))
    return join_summary(keyed_zones, unambiguous_codes, ["match_key"], "left").drop(
        "match_key"
    )


def count_votes(zones: DataFrame, addresses: DataFrame) -> DataFrame:
    """Count ``votes`` per ``shape_id`` and ``code_postal``: one per address in the zone, including null codes."""
    address_points = repartition_if_needed(
        addresses.select("code_postal", "lon", "lat")
    )
    matched = points_in_polygons(address_points, index_shapes(zones))
    return matched.groupBy("shape_id", "code_postal").agg(expr("count(*) AS votes"))


def rank_votes(
    votes: DataFrame, keys: Sequence[str], label: str = "code_postal"
) -> DataFrame:
    """Add each label's rank in its group as ``place``: by ``votes`` descending, then by label with nulls last."""
    order = f"votes DESC, {label} NULLS LAST"
    return votes.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS place",
    )


def select_top_labels(
    votes: DataFrame, keys: Sequence[str], label: str = "code_postal"
) -> DataFrame:
    return rank_votes(votes, keys, label).filter("place = 1").drop("place")


def apply_labels(zones: DataFrame, votes: DataFrame) -> DataFrame:
    """Add ``code_postal`` and ``label_rule`` to zones that have ``registry_code`` and ``shape_id`` columns."""
    top_labels = select_top_labels(votes, ["shape_id"]).selectExpr(
        "shape_id", "code_postal AS winner"
    )
    return join_summary(zones, top_labels, ["shape_id"], "left").selectExpr(
        *zones.columns,
        "coalesce(registry_code, winner) AS code_postal",
        "CASE WHEN registry_code IS NOT NULL THEN 'registry' WHEN winner IS NOT NULL THEN 'vote' ELSE 'none' END "
        "AS label_rule",
    )


def label_zones(
    zones: DataFrame, registry: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Add ``code_postal`` and the ``label_rule`` used. Votes are counted only for zones with no registry code."""
    zones = with_registry_code(zones, registry)
    return apply_labels(
        zones, count_votes(zones.filter("registry_code IS NULL"), addresses)
    ).drop("registry_code")
