"""Clusters adjacent nodes into connected groups with a bounded total load."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from arpent.operators.partitioning import join_summary
from arpent.storage import materialize


def _moves(edges: DataFrame, turn: int) -> DataFrame:
    """Return this iteration's candidate merges of a ``group`` into a ``host``.

    Hosts are the groups that outrank all their mergeable neighbours. Ranks are pseudorandom, except that a group of
    much higher degree takes priority: merging a hub into its leaves would take one iteration per leaf.
    """
    rank = f"struct(floor(log(8, count(*))) AS reach, xxhash64({turn}, own) AS luck, own AS name)"
    ranks = edges.groupBy("own").agg(expr(f"{rank} AS rank"))
    max_neighbour_ranks = (
        join_summary(edges, ranks.toDF("other", "rank"), ["other"])
        .groupBy("own")
        .agg(expr("max(rank) AS rival"))
    )
    hosts = ranks.join(max_neighbour_ranks, "own").filter("rank > rival")
    host_edges = join_summary(edges, hosts.selectExpr("own AS other"), ["other"])
    strongest_edges = host_edges.groupBy("own").agg(
        expr("max(struct(round(strength, 12), other, own_load, other_load)) AS best")
    )
    cumulative_load = "sum(best.own_load) OVER (PARTITION BY best.other ORDER BY best.own_load, own) + best.other_load"
    return strongest_edges.selectExpr(
        "own AS group", "best.other AS host", f"{cumulative_load} AS joint_load"
    )


def group_neighbours(nodes: DataFrame, links: DataFrame, limit: int) -> DataFrame:
    """Add ``group`` to the nodes (``node``, ``load``), given links (``a``, ``b``) weighted by ``strength``.

    Every group is connected, no multi-node group has a load over ``limit``, and no two adjacent groups could merge
    within it. In each iteration, groups merge into their most strongly linked host, in ascending order of load up to
    the limit. All hosts grow in parallel, so few iterations are needed regardless of the size of the map.
    """
    assignments = materialize(nodes.withColumn("group", col("node")))
    edges = links.selectExpr(
        "inline(array((a AS own, b AS other), (b AS own, a AS other)))", "strength"
    )
    for turn in itertools.count():
        loads = assignments.groupBy("group").sum("load")
        for endpoint in ("own", "other"):
            edges = join_summary(
                edges, loads.toDF(endpoint, f"{endpoint}_load"), [endpoint]
            )
        edges = materialize(edges.filter(f"own_load + other_load <= {limit}"))
        if edges.isEmpty():
            return assignments
        with_hosts = join_summary(
            assignments,
            _moves(edges, turn).filter(f"joint_load <= {limit}"),
            ["group"],
            "left",
        )
        assignments = materialize(
            with_hosts.selectExpr(*nodes.columns, "coalesce(host, group) AS group")
        )
        for endpoint in ("own", "other"):
            with_groups = join_summary(
                edges,
                assignments.selectExpr(f"node AS {endpoint}", "group"),
                [endpoint],
            )
            edges = with_groups.drop(endpoint).withColumnRenamed("group", endpoint)
        edges = (
            edges.filter("own != other")
            .groupBy("own", "other")
            .agg(expr("sum(strength) AS strength"))
        )
