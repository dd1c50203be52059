"""Splits regions by nearest site (a Voronoi diagram dissolved by label)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arpent.functions.geometry import bbox_sql, vertices_sql, xy_sql
from arpent.kernels import delaunay
from arpent.kernels.columns import GEOMETRY_DDL, apply_kernel
from arpent.operators.overlay import split_by_grid, union_by_key
from arpent.operators.partitioning import (
    join_summary,
    split_skewed_groups,
    repartition_by_keys,
    union_all,
)
from arpent.operators.pyramid import distance_sql
from arpent.storage import materialize

MAX_SITES_PER_TASK = 20_000
_MAX_REFINEMENTS = 12


def _split_into_voronoi_cells(
    regions: DataFrame, sites: DataFrame, keys: list[str]
) -> DataFrame:
    grouped_sites = sites.groupBy(*keys).agg(
        expr("sort_array(collect_list(site)) AS sites")
    )
    cells = apply_kernel(
        delaunay.territories,
        f"array<struct<label:string,geom:{GEOMETRY_DDL}>>",
        "geom",
        "sites",
    )
    return (
        repartition_by_keys(regions.join(grouped_sites, keys), keys)
        .withColumn("shares", cells)
        .selectExpr(keys[0], "inline(shares)")
    )


def _prune_candidate_sites(sites: DataFrame, key: str) -> DataFrame:
    """Drop sites that are farther from all four tile corners than the tile's most central site is."""

    def tile_point_sql(dx: float, dy: float) -> str:
        return xy_sql(f"(tile.x + {dx}D) * tile.size", f"(tile.y + {dy}D) * tile.size")

    central_site_sql = f"min(struct({distance_sql('site', tile_point_sql(0.5, 0.5))} AS distance, site)).site AS rival"
    central_sites = sites.groupBy(key, "tile").agg(
        expr(central_site_sql), expr("min(site.label) != max(site.label) AS mixed")
    )
    corners = [tile_point_sql(dx, dy) for dx in (0, 1) for dy in (0, 1)]
    is_candidate_sql = " OR ".join(
        f"{distance_sql('site', corner)} <= {distance_sql('rival', corner)}"
        for corner in corners
    )
    return (
        join_summary(sites, central_sites, [key, "tile"])
        .filter(f"site = rival OR mixed AND ({is_candidate_sql})")
        .select(key, "tile", "site")
    )


def _split_by_tiles(
    regions: DataFrame, sites: DataFrame, key: str, max_sites: int
) -> DataFrame:
    """Compute Voronoi cells per tile, subdividing tiles 4x4 until each has at most ``max_sites`` candidate sites."""
    extent_sql = "greatest(box.max_x - box.min_x, box.max_y - box.min_y)"
    root_tile_sql = (
        f"struct(pow(2, ceil(log2({extent_sql}))) AS size, 0L AS x, 0L AS y) AS tile"
    )
    regions = regions.selectExpr(
        key, "geom", f"{bbox_sql(vertices_sql())} AS box"
    ).selectExpr(key, "geom", root_tile_sql)
    sites = sites.select(key, "site").join(regions.select(key, "tile"), key)
    cells_by_level = []
    for refinement in range(1, _MAX_REFINEMENTS + 1):
        parents = regions.join(
            sites.select(key, "tile").distinct(), [key, "tile"], "left_semi"
        )
        children = materialize(
            split_by_grid(
                parents.selectExpr(key, "tile", "geom", "tile.size / 4 AS tile_size")
            )
        )
        children = children.selectExpr(
            "*", "struct(tile_size AS size, tile_x AS x, tile_y AS y) AS child"
        )
        candidates = sites.join(
            children.select(key, "tile", "child"), [key, "tile"]
        ).selectExpr(key, "child AS tile", "site")
        regions = children.selectExpr(key, "child AS tile", "geom")
        pruned_sites = materialize(_prune_candidate_sites(candidates, key))
        unskewed, sites = (
            split_skewed_groups(pruned_sites, [key, "tile"], max_sites)
            if refinement < _MAX_REFINEMENTS
            else (pruned_sites, None)
        )
        cells_by_level.append(
            _split_into_voronoi_cells(regions, unskewed, [key, "tile"])
        )
        if sites is None:
            break
    return union_by_key(materialize(union_all(cells_by_level)), [key, "label"])


def split_by_nearest_site(
    regions: DataFrame, sites: DataFrame, key: str, max_sites: int = MAX_SITES_PER_TASK
) -> DataFrame:
    """Return one valid ``geom`` per key and ``label``: the part of the key's region nearest to that label's sites.

    ``regions`` must have one row per key. Sites (``lon``, ``lat``, ``label``) must lie inside their region and have
    distinct coordinates.
    """
    unskewed, skewed = split_skewed_groups(
        sites.selectExpr(key, "struct(lon AS x, lat AS y, label) AS site"),
        [key],
        max_sites,
    )
    cells = _split_into_voronoi_cells(regions.select(key, "geom"), unskewed, [key])
    return (
        cells
        if skewed is None
        else cells.unionByName(_split_by_tiles(regions, skewed, key, max_sites))
    )
