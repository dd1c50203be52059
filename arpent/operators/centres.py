"""Geometric medians and k-means sectors per key.

Spark first aggregates each key into a coreset: the centroids of a polar grid whose cells grow with distance from the
key's centre (Har-Peled and Mazumdar, 2004). The coreset's size is bounded regardless of the number of points, so a
single task can solve the problem on it. The solution is then validated against all points and refined until it is
within tolerance.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arpent.kernels import centres
from arpent.kernels.columns import apply_kernel
from arpent.operators.partitioning import join_summary, repartition_by_keys, union_all
from arpent.storage import materialize

DEFAULT_ANGULAR_BINS = 128
_MAX_ITERATIONS = 100


class ConvergenceError(RuntimeError):
    """Raised when an iterative solver does not converge to the requested tolerance."""


def _initial_centres(points: DataFrame, key: str) -> DataFrame:
    median_sql = "struct(percentile_approx(lon, 0.5, 200) AS x, percentile_approx(lat, 0.5, 200) AS y) AS pole"
    return points.groupBy(key).agg(expr(median_sql))


def _aggregate_polar_cells(
    points: DataFrame, origins: DataFrame, key: str, spokes: int
) -> DataFrame:
    """Return one row per key with ``cells``: the centroid and ``weight`` of each non-empty cell around its ``pole``."""
    bin_width = f"{2 * math.pi / spokes}D"
    radial_bin = (
        f"floor(ln(greatest(hypot(lon - pole.x, lat - pole.y), 1E-15)) / {bin_width})"
    )
    angular_bin = f"floor(atan2(lat - pole.y, lon - pole.x) / {bin_width})"
    centroid = "struct(pole.x + avg(lon - pole.x) AS x, pole.y + avg(lat - pole.y) AS y, double(count(*)) AS weight)"
    cells = (
        join_summary(points, origins, [key])
        .groupBy(key, "pole", expr(radial_bin), expr(angular_bin))
        .agg(expr(f"{centroid} AS cell"))
    )
    return (
        repartition_by_keys(cells, [key])
        .groupBy(key)
        .agg(expr("sort_array(collect_list(cell)) AS cells"))
    )


def geometric_medians(
    points: DataFrame,
    key: str,
    tolerance: float = 0.001,
    spokes: int = DEFAULT_ANGULAR_BINS,
) -> DataFrame:
    """Find the ``lon`` and ``lat`` that minimize ``mean_distance`` to each key's ``points``, within ``tolerance``.

    Replacing points with their centroid never increases their mean distance to any location, so the coreset's
    optimum is a lower bound on the true optimum and can be used to verify convergence.
    """
    points = points.select(key, "lon", "lat")
    results = []
    origins = _initial_centres(points, key)
    median_expr = apply_kernel(
        centres.geometric_medians, "struct<x:double,y:double,floor:double>", "cells"
    )
    for iteration in range(_MAX_ITERATIONS):
        medians = materialize(
            _aggregate_polar_cells(
                points, origins, key, spokes * (iteration + 1)
            ).select(key, median_expr.alias("pole"))
        )
        evaluated = materialize(
            join_summary(points, medians, [key])
            .groupBy(key, "pole")
            .agg(
                expr("count(*) AS points"),
                expr("avg(hypot(lon - pole.x, lat - pole.y)) AS mean_distance"),
            )
            .selectExpr(
                "*",
                f"mean_distance <= {1 + tolerance}D * pole.floor + 1E-13 AS certified",
            )
        )
        results.append(evaluated.filter("certified"))
        origins = evaluated.filter("NOT certified").select(key, "pole")
        if origins.isEmpty():
            return union_all(results).selectExpr(
                key, "points", "mean_distance", "pole.x AS lon", "pole.y AS lat"
            )
    raise ConvergenceError(f"Some medians are not within {tolerance} of their optimum")


def _assign_nearest_centre(points: DataFrame, models: DataFrame, key: str) -> DataFrame:
    """Add ``sector``, the index of the nearest of the key's ``centres``, and ``cost``, the squared distance to it."""
    costs_sql = "transform(centres, c -> (lon - c.x) * (lon - c.x) + (lat - c.y) * (lat - c.y)) AS costs"
    return (
        join_summary(points, models, [key])
        .selectExpr("*", costs_sql)
        .selectExpr(
            "*",
            "array_min(costs) AS cost",
            "int(array_position(costs, array_min(costs))) - 1 AS sector",
        )
    )


def kmeans_sectors(
    points: DataFrame,
    key: str,
    points_per_sector: int,
    max_sectors: int,
    tolerance: float = 0.01,
    spokes: int = DEFAULT_ANGULAR_BINS,
) -> DataFrame:
    """Cluster each key's distinct points into compact, non-empty sectors using k-means.

    Add the sector count (``sectors``), each point's ``sector`` and that sector's centroid (``centre_lon``,
    ``centre_lat``). Reassigning all points to their nearest centroid would reduce the squared error by a fraction of
    at most ``tolerance``.
    """
    points = materialize(points.select(key, "lon", "lat").distinct())
    results = []
    num_sectors_sql = f"int(least(ceil(aggregate(cells, 0D, (n, c) -> n + c.weight) / {points_per_sector}), {max_sectors}))"
    centres_expr = apply_kernel(
        centres.kmeans_centres, "array<struct<x:double,y:double>>", "cells", "sectors"
    )
    coresets = _aggregate_polar_cells(
        points, _initial_centres(points, key), key, spokes
    ).selectExpr("*", f"{num_sectors_sql} AS sectors")
    models = materialize(coresets.select(key, "sectors", centres_expr.alias("centres")))
    for _ in range(_MAX_ITERATIONS):
        sector_stats = (
            _assign_nearest_centre(points, models, key)
            .groupBy(key, "sector")
            .agg(
                expr("struct(avg(lon) AS x, avg(lat) AS y) AS mean"),
                expr("count(*) * (var_pop(lon) + var_pop(lat)) AS error"),
                expr(
                    "struct(max_by(lon, cost) AS x, max_by(lat, cost) AS y) AS straggler"
                ),
            )
        )
        means = sector_stats.groupBy(key).agg(
            expr("sort_array(collect_list(struct(sector, mean))).mean AS means"),
            expr("sum(error) AS error"),
            expr("max_by(straggler, error) AS straggler"),
        )
        updated_models = materialize(models.join(means, key))
        reassigned_costs = (
            _assign_nearest_centre(
                points, updated_models.selectExpr(key, "means AS centres"), key
            )
            .groupBy(key)
            .agg(expr("sum(cost) AS moved"))
        )
        converged_sql = f"size(means) = sectors AND (sectors = 1 OR moved >= {1 - tolerance / 2}D * error) AS settled"
        evaluated = materialize(
            updated_models.join(reassigned_costs, key).selectExpr("*", converged_sql)
        )
        results.append(
            evaluated.filter("settled").select(key, "sectors", "centres", "means")
        )
        next_centres_sql = "IF(size(means) < sectors, array_append(means, straggler), means) AS centres"
        models = evaluated.filter("NOT settled").selectExpr(
            key, "sectors", next_centres_sql
        )
        if models.isEmpty():
            return _assign_nearest_centre(points, union_all(results), key).selectExpr(
                *points.columns,
                "sectors",
                "sector",
                "means[sector].x AS centre_lon",
                "means[sector].y AS centre_lat",
            )
    raise ConvergenceError(f"Some sectors still improve by more than {tolerance}")
