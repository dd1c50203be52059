"""Exact DBSCAN (Ester et al., 1996) on a grid (Gan and Tao, 2015).

Cells are small enough that all points in a cell are neighbours. A cell with at least ``min_points`` points therefore
contains only core points, and neighbour counts are only needed in sparse cells. Clusters are connected components of
cells rather than points, so dense regions generate no more pairs than sparse ones.

Unskewed keys need one shuffle and are each clustered within a single task. For skewed keys, the same steps run as
joins and aggregations over cells, where the struct ``a`` is a point's position and ``at`` is a query point's position.
Coordinates are normalized by the radius, and both paths apply the same distance test to the same values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arpent.functions.geometry import xy_sql
from arpent.kernels import density
from arpent.kernels.columns import apply_kernel
from arpent.operators.components import connected_components
from arpent.operators.partitioning import (
    join_summary,
    split_skewed_groups,
    repartition_by_keys,
    union_all,
)
from arpent.operators.pyramid import MAX_LEAF_ITEMS, GridPyramid, distance_sql, norm_sql
from arpent.storage import materialize

POINTS_PER_TASK = 50_000

_DIRECTIONS = ("a.x", "a.y", "a.x + a.y", "a.x - a.y")
_CELL_SIDE = f"(1 / {density.CELLS_PER_RADIUS}D)"
# Pad the radius so that rounding errors cannot separate points that are exactly one radius apart.
_RADIUS_SLACK = 1 + 1e-10


def _join_neighbours(
    queries: DataFrame, candidates: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Join each distinct query position (``at``) to every candidate point within the radius."""
    probes = queries.selectExpr(*group_cols, "a AS at").distinct()
    for axis in "xy":
        first, last = (f"floor((at.{axis} {sign} 1) / {_CELL_SIDE})" for sign in "-+")
        probes = probes.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS _{axis}"
        )
    probes = probes.selectExpr(*group_cols, "at", f"{xy_sql('_x', '_y')} AS cell")
    return join_summary(candidates, probes.hint("merge"), [*group_cols, "cell"]).filter(
        f"{distance_sql('a', 'at')} <= 1"
    )


def _with_core_flags(
    points: DataFrame, group_cols: list[str], min_points: str
) -> DataFrame:
    positions = points.selectExpr(*group_cols, "cell", "a")
    sparse_cells = (
        positions.groupBy(*group_cols, "cell").count().filter(f"count < {min_points}")
    )
    sparse_points = join_summary(
        positions, sparse_cells, [*group_cols, "cell"], "left_semi"
    )
    non_core = (
        _join_neighbours(sparse_points, positions, group_cols)
        .groupBy(*group_cols, "at")
        .count()
        .filter(f"count < {min_points}")
    )
    flagged = join_summary(
        points,
        non_core.withColumnsRenamed({"at": "a", "count": "_few"}),
        [*group_cols, "a"],
        "left",
    )
    return flagged.selectExpr(*points.columns, "_few IS NULL AS is_core")


def _box_distance_sql(low: str, high: str, other_low: str, other_high: str) -> str:
    return norm_sql(
        [
            f"greatest({low}.{axis} - {other_high}.{axis}, {other_low}.{axis} - {high}.{axis}, 0D)"
            for axis in "xy"
        ]
    )


def _candidate_cell_pairs(core_points: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return pairs of cells that may be connected, including self-pairs.

    ``sure`` marks pairs known to be connected because they have extreme points within the radius of each other.
    """
    extreme_points = ", ".join(
        xy_sql(f"{extremum}_by(a.x, {direction})", f"{extremum}_by(a.y, {direction})")
        for direction in _DIRECTIONS
        for extremum in ("min", "max")
    )
    summary = f"""named_struct('points', count(*), 'cell', cell, 'outposts', array({extreme_points}),
        'low', {xy_sql("min(a.x)", "min(a.y)")}, 'high', {xy_sql("max(a.x)", "max(a.y)")})"""
    cells = core_points.groupBy(*group_cols, "cell").agg(expr(f"{summary} AS one"))
    offsets = [(dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) >= (0, 0)]
    neighbour_cells = ", ".join(
        xy_sql(f"cell.x + {dx}", f"cell.y + {dy}") for dx, dy in offsets
    )
    probes = cells.selectExpr(
        *group_cols, "one AS two", f"explode(array({neighbour_cells})) AS cell"
    )
    return (
        join_summary(probes, cells, [*group_cols, "cell"])
        .filter(
            f"{_box_distance_sql('one.low', 'one.high', 'two.low', 'two.high')} <= 1"
        )
        .selectExpr(
            *group_cols,
            "greatest(one, two) AS large",
            "least(one, two) AS small",
            f"exists(one.outposts, p -> exists(two.outposts, q -> {distance_sql('p', 'q')} <= 1)) AS sure",
        )
    )


def _find_cell_links(
    core_points: DataFrame, pairs: DataFrame, group_cols: list[str], leaf_items: int
) -> DataFrame:
    """Return the cell pairs (``source``, ``target``) that have core points within the radius of each other."""
    edge_cols = [*group_cols, "large.cell AS source", "small.cell AS target"]

    def build_probes(unresolved_pairs: DataFrame) -> DataFrame:
        target_boxes = unresolved_pairs.selectExpr(
            *edge_cols, "large.cell AS cell", "small.low", "small.high"
        )
        nearby_points = join_summary(
            core_points, target_boxes, [*group_cols, "cell"]
        ).filter(f"{_box_distance_sql('a', 'a', 'low', 'high')} <= 1")
        return nearby_points.selectExpr(
            *group_cols, "source", "target", "a AS at", "target AS cell"
        )

    within_radius = f"{distance_sql('a', 'at')} <= 1"
    direct_probes = build_probes(
        pairs.filter(f"NOT sure AND small.points <= {leaf_items}")
    )
    edges = [
        pairs.filter("sure").selectExpr(*edge_cols),
        join_summary(direct_probes, core_points, [*group_cols, "cell"]).filter(
            within_radius
        ),
    ]
    dense_pairs = pairs.filter(f"NOT sure AND small.points > {leaf_items}")
    if not dense_pairs.isEmpty():
        boxes, members = GridPyramid(
            core_points.drop("cell"), _CELL_SIDE, group_cols, leaf_items=leaf_items
        ).search(build_probes(dense_pairs), "1D", settled="sampled <= 1")
        edges += [
            boxes.filter("settled"),
            join_summary(
                boxes.filter("NOT settled"), members, [*group_cols, "depth", "cell"]
            ).filter(within_radius),
        ]
    return union_all(
        df.selectExpr(*group_cols, "source", "target") for df in edges
    ).distinct()


def _cluster_by_joins(
    points: DataFrame,
    keys: list[str],
    separate_by: list[str],
    min_points: str,
    leaf_items: int,
) -> DataFrame:
    group_cols = keys + separate_by
    cell = xy_sql(*(f"floor(a.{axis} / {_CELL_SIDE})" for axis in "xy"))
    gridded = materialize(
        points.selectExpr(*group_cols, "_row", "a", f"{cell} AS cell")
    )
    flagged = materialize(_with_core_flags(gridded, group_cols, min_points))
    core_points = flagged.filter("is_core").selectExpr(*group_cols, "cell", "a")

    def node_id_sql(cell_col: str) -> str:
        return f"to_json(array({', '.join(f'string({part})' for part in (*group_cols, f'{cell_col}.x', f'{cell_col}.y'))}))"

    pairs = materialize(_candidate_cell_pairs(core_points, group_cols))
    edges = _find_cell_links(core_points, pairs, group_cols, leaf_items)
    components = connected_components(
        edges.selectExpr(
            f"{node_id_sql('source')} AS a", f"{node_id_sql('target')} AS b"
        )
    )
    cells = (
        pairs.filter("large.cell = small.cell")
        .selectExpr(
            *group_cols,
            "large.cell",
            "large.outposts[0] AS westmost",
            f"{node_id_sql('large.cell')} AS node",
        )
        .join(components, "node")
    )
    cluster_id_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join([*separate_by, 'seed'])}) - 1"
    seeds = cells.groupBy(*group_cols, "component").agg(expr("min(westmost) AS seed"))
    numbered = join_summary(
        cells, seeds.selectExpr("component", f"{cluster_id_sql} AS cid"), ["component"]
    )
    cell_clusters = materialize(numbered.selectExpr(*group_cols, "cell", "cid"))

    core_members = join_summary(
        flagged.filter("is_core"), cell_clusters, [*group_cols, "cell"]
    )
    non_core = flagged.filter("NOT is_core")
    core_neighbours = _join_neighbours(
        non_core, core_members.selectExpr(*group_cols, "cell", "a", "cid"), group_cols
    )
    border_clusters = (
        core_neighbours.groupBy(*group_cols, "at")
        .agg(expr("min(cid) AS cid"))
        .withColumnRenamed("at", "a")
    )
    return core_members.unionByName(
        join_summary(non_core, border_clusters, [*group_cols, "a"], "left")
    ).select("_row", "is_core", "cid")


def _cluster_in_tasks(
    points: DataFrame, keys: list[str], separate_by: list[str], min_points: str
) -> DataFrame:
    subgroup_sql = ", ".join(separate_by) or "0"
    member_sql = f"struct(struct({subgroup_sql}) AS rank, struct(xxhash64({subgroup_sql}) AS space, a.x, a.y) AS point, _row)"
    roles = apply_kernel(
        density.cluster,
        "array<struct<is_core:boolean,cid:int>>",
        expr("members.point"),
        expr(min_points),
    )
    return (
        repartition_by_keys(points, keys)
        .groupBy(keys)
        .agg(expr(f"sort_array(collect_list({member_sql})) AS members"))
        .withColumn("roles", roles)
        .selectExpr("inline(arrays_zip(members._row, roles)) AS (_row, role)")
        .select("_row", "role.*")
    )


def dbscan(
    points: DataFrame,
    keys: Sequence[str],
    radius: float | str,
    min_points: int | str,
    x_col: str = "easting",
    y_col: str = "northing",
    separate_by: Sequence[str] = (),
    capacity: int = POINTS_PER_TASK,
    leaf_items: int = MAX_LEAF_ITEMS,
) -> DataFrame:
    """Cluster each key independently, adding ``point_role`` (core, border or noise) and ``cid`` to every row.

    Points that differ in ``separate_by`` are never neighbours. Within a key, cluster IDs (``cid``) start at 0 and are
    ordered by ``separate_by``, then by smallest core point. A border point gets the lowest ID within the radius.
    ``radius`` and ``min_points`` can be numbers or the names of key columns.
    """
    cluster_args = list(keys), list(separate_by), str(min_points)
    scaled_coords = (
        f"{axis} / ({radius} * {_RADIUS_SLACK}D) + 0D" for axis in (x_col, y_col)
    )
    position = f"IF({x_col} IS NULL OR {y_col} IS NULL, NULL, {xy_sql(*scaled_coords)})"
    points = materialize(
        points.selectExpr(*keys, *separate_by, "struct(*) AS _row", f"{position} AS a")
    )
    unskewed, skewed = split_skewed_groups(
        points.filter("a IS NOT NULL"), keys, capacity
    )
    results = [
        _cluster_in_tasks(unskewed, *cluster_args),
        points.filter("a IS NULL").selectExpr(
            "_row", "false AS is_core", "int(NULL) AS cid"
        ),
    ]
    if skewed is not None:
        results.append(_cluster_by_joins(skewed, *cluster_args, leaf_items))
    role_sql = "CASE WHEN is_core THEN 'core' WHEN cid IS NOT NULL THEN 'border' ELSE 'noise' END"
    return union_all(results).selectExpr("_row.*", f"{role_sql} AS point_role", "cid")
