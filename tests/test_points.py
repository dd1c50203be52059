"""Tests for clustering, hulls, distances and projections. Small capacities force the code paths used for dense data."""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from arpent.functions.geometry import area
from arpent.kernels import delaunay
from arpent.operators import projection
from arpent.operators.centres import geometric_medians, kmeans_sectors
from arpent.operators.clustering import dbscan
from arpent.operators.hulls import concave_hulls, convex_hulls
from arpent.operators.proximity import (
    compute_kth_neighbour_distances,
    count_labels_within_radius,
    find_nearest_shape,
)
from arpent.queries.addresses import learn_postal_codes
from arpent.storage import materialize
from tests import brute
from tests.helpers import (
    assert_sectors_converged,
    to_multiset,
    make_df,
    group_rows,
    make_shapes_df,
    texts,
)

PARAMETRIZE_CAPACITY = pytest.mark.parametrize(
    "capacity", [100_000, 3], ids=["in tasks", "by joins"]
)


def make_points_df(spark, groups):
    rows = [
        (key, *map(float, point)) for key, points in groups.items() for point in points
    ]
    return make_df(spark, rows, "key string, lon double, lat double")


@PARAMETRIZE_CAPACITY
def test_dbscan_assigns_border_point_at_exact_radius_to_lowest_cluster_id(
    spark, capacity
):
    eastings = [0, 100, 200, 300, 1000, 3000, 5000, 5700, 5800, 5900, 6000, 20000]
    rows = (
        [("k", 7, float(x), 0.0) for x in eastings]
        + [("k", 7, None, 0.0)]
        + [("k", 3, 20000.0, 0.0)] * 5
    )
    points_df = make_df(
        spark, rows, "key string, srid int, easting double, northing double"
    )
    assignments = (
        [("core", 1)] * 5
        + [("border", 1)]
        + [("core", 2)] * 5
        + [("noise", None)] * 2
        + [("core", 0)] * 5
    )
    clustered_df = dbscan(
        points_df, ["key"], 2000, 5, separate_by=["srid"], capacity=capacity
    )
    assert to_multiset(clustered_df.collect()) == to_multiset(
        row + assignment for row, assignment in zip(rows, assignments)
    )


@PARAMETRIZE_CAPACITY
def test_dbscan_matches_brute_force(spark, capacity):
    rng = np.random.default_rng(5)
    line_points = np.linspace(0, 30, 150)[:, None] * [math.cos(0.4), math.sin(0.4)]
    unit_normal = np.array([-math.sin(0.4), math.cos(0.4)])
    groups = {
        "sparse": rng.uniform(-60, 60, (200, 2)),
        None: np.concatenate(
            [rng.normal(centre, 2, (60, 2)) for centre in rng.uniform(0, 70, (8, 2))]
        ),
        "just apart": np.vstack((line_points, line_points + 10.001 * unit_normal)),
        "one bridge": np.vstack(
            (
                line_points,
                line_points + 10.001 * unit_normal,
                line_points[77] + 0.002 * unit_normal,
            )
        ),
    }
    expected = []
    for key, points in groups.items():
        points = list(map(tuple, points.tolist()))
        assignments = brute.dbscan(points, 10, 5)
        cluster_ids = {
            seed: n
            for n, seed in enumerate(sorted({seed for _, seed in assignments if seed}))
        }
        expected += [
            (key, *point, role, cluster_ids.get(seed))
            for point, (role, seed) in zip(points, assignments)
        ]
    clustered_df = dbscan(
        make_points_df(spark, groups),
        ["key"],
        10,
        5,
        "lon",
        "lat",
        capacity=capacity,
        leaf_items=4,
    )
    assert to_multiset(clustered_df.collect()) == to_multiset(expected)


def test_in_task_and_join_based_dbscan_agree_near_radius_threshold(spark):
    distances = 2000 * (
        1
        + np.concatenate(
            [np.linspace(-2e-10, 2e-10, 21), 1e-10 + np.linspace(-1e-12, 1e-12, 60)]
        )
    )
    start = np.array([700_000, 6_600_000])
    pairs = {
        str(n): [start, start + distance * np.array([math.cos(n), math.sin(n)])]
        for n, distance in enumerate(distances)
    }
    points_df = make_points_df(spark, pairs)
    in_task_rows, join_based_rows = (
        dbscan(points_df, ["key"], 2000, 2, "lon", "lat", capacity=capacity).collect()
        for capacity in (2, 1)
    )
    assert sorted(in_task_rows) == sorted(join_based_rows) and {
        row.point_role for row in in_task_rows
    } == {"core", "noise"}


def test_concave_hulls_of_small_and_degenerate_groups(spark):
    groups = {
        "dent": [(0, 0), (10, 0), (9, 4), (1, 4), (5, 1)],
        "row": [(n, 2 * n) for n in range(5)],
        "spot": [(0.0, 1), (-0.0, 1)],
    }
    hulls_df = concave_hulls(make_points_df(spark, groups), ["key"], [0.8, 1]).select(
        "key", "ratio", "geom.kind", area()
    )
    degenerate_hulls = [
        (key, ratio, kind, 0)
        for key, kind in (("row", "LineString"), ("spot", "Point"))
        for ratio in (0.8, 1)
    ]
    assert to_multiset(hulls_df.collect()) == to_multiset(
        [("dent", 0.8, "Polygon", 31), ("dent", 1, "Polygon", 36), *degenerate_hulls]
    )


def test_thinning_large_groups_preserves_hulls(spark):
    cloud = np.random.default_rng(6).uniform(-1, 1, (9000, 2))
    radius = np.hypot(*cloud.T)
    groups = {
        "square": cloud[:4000],
        "around a lake": cloud[(radius > 0.4) & (radius < 1)],
        None: cloud[(radius > 0.5) & ((cloud[:, 0] < 0) | (abs(cloud[:, 1]) > 0.45))],
        "notched lattice": [
            (x, y) for x in range(50) for y in range(50) if not (20 < x < 24 and y > 10)
        ],
        "row": [(n, 3) for n in range(900)],
        "copies": [(1, 1)] * 900,
    }
    points_df = make_points_df(spark, groups)
    for compute_hulls in (
        lambda **options: concave_hulls(points_df, ["key"], [0.4, 0.8], **options),
        lambda **options: convex_hulls(points_df, ["key"], **options),
    ):
        assert to_multiset(texts(compute_hulls(capacity=500), "key")) == to_multiset(
            texts(compute_hulls(), "key")
        )


def test_concave_hull_tasks_respect_capacity_for_dense_disc_and_street_grid(
    spark, watch
):
    rng = np.random.default_rng(12)
    cloud = rng.uniform(-1, 1, (255_000, 2))
    jittered_grid = cloud.round(1) + rng.normal(0, 1e-4, cloud.shape)
    street_points = np.where(
        np.arange(len(cloud))[:, None] % 2 == [0, 1], cloud, jittered_grid
    )
    group_dfs = (
        spark.createDataFrame(
            pa.table(
                dict(
                    zip(
                        ("lon", "lat"),
                        (0.1 * points[np.hypot(*points.T) < 1] + [0.03, 44]).T,
                    )
                )
            )
        )
        for points in (cloud, street_points)
    )
    points_df = materialize(
        next(group_dfs)
        .selectExpr("*", "'disc' AS key")
        .union(next(group_dfs).selectExpr("*", "'streets'"))
    )
    expected = texts(concave_hulls(points_df, ["key"], capacity=1_000_000), "key")
    input_size_getters = [
        watch(delaunay, kernel, len) for kernel in ("thin_tiles", "concave_hulls")
    ]
    assert to_multiset(texts(concave_hulls(points_df, ["key"]), "key")) == to_multiset(
        expected
    )
    assert all(
        0 < max(get_input_sizes()) <= 50_000 for get_input_sizes in input_size_getters
    )


def test_kth_neighbour_distances(spark):
    rng = np.random.default_rng(7)
    groups = {
        "town": [*rng.normal(0, 1, (300, 2)), (1e6, 0), *[(2, 2)] * 20],
        None: rng.uniform(0, 9, (5, 2)),
        "few": [(0, 0)] * 4,
    }
    distances_df = compute_kth_neighbour_distances(
        make_points_df(spark, groups), ["key"], 4, "lon", "lat", block_points=8
    )
    assert to_multiset(distances_df.collect()) == to_multiset(
        (
            key,
            (
                sorted(math.dist(point, other) for other in points)[4]
                if len(points) > 4
                else None
            ),
        )
        for key, points in groups.items()
        for point in points
    )


def test_radius_counts_are_correct_across_the_antimeridian(spark):
    rng = np.random.default_rng(8)
    lon = (rng.normal(180, 0.01, 600) + 180) % 360 - 180
    lat = rng.normal(70, 0.004, 600)
    labels = [["A", "B", None][n % 3] for n in range(600)]
    points_df = make_df(
        spark,
        [*zip(labels, lon.tolist(), lat.tolist())] * 2 + [("A", None, 70.0)],
        "key string, lon double, lat double",
    )
    centres = [(180.0, 70.0), (-179.99, 70.003), (0.0, 0.0)]
    counts_df = count_labels_within_radius(
        make_df(spark, centres, "lon double, lat double"),
        points_df,
        "key",
        500,
        leaf_items=4,
    )
    assert {row[:3]: row[3] for row in counts_df.collect()} == Counter(
        (*centre, label)
        for centre in centres * 2
        for label in itertools.compress(
            labels, brute.great_circle_distance(*centre, lon, lat) <= 500
        )
    )


def test_nearest_shape_uses_edge_distance_and_breaks_ties_by_smallest_key(spark):
    shapes_df = make_shapes_df(
        spark,
        [
            ("b", brute.polygon_wkt(brute.box(0, 0, 100, 10), brute.box(4, 4, 6, 6))),
            ("a", brute.polygon_wkt(brute.box(49, 12, 51, 14))),
        ],
    )
    expected = [
        (50.0, 11.0, "a", 1),
        (60.0, 10.5, "b", 0.5),
        (5.0, 5.25, "b", 0.75),
        (-180.0, 5.0, "b", 180),
    ]
    points_df = make_df(spark, [row[:2] for row in expected], "lon double, lat double")
    assert to_multiset(
        find_nearest_shape(points_df, shapes_df, "key", 1e-8, leaf_items=2).collect()
    ) == to_multiset(expected)


def test_geometric_medians_are_within_tolerance_with_coarse_summary(spark):
    cloud = np.random.default_rng(9).exponential(1, (400, 2))
    groups = {
        "mirrored": [*(cloud + 3), *(3 - cloud)],
        "heavy": [(1, 1)] * 3 + [(50, 1), (1, 50)],
        "single": [(0.1, 0.7)] * 3,
    }
    medians = {
        row.key: row
        for row in geometric_medians(
            make_points_df(spark, groups), "key", spokes=16
        ).collect()
    }
    assert medians["mirrored"].mean_distance <= 1.001 * np.hypot(*cloud.T).mean()
    assert medians["heavy"].mean_distance <= 1.001 * 98 / 5
    assert tuple(medians["single"]) == ("single", 3, 0, 0.1, 0.7)


def test_kmeans_sectors_converge_with_coarse_summary(spark):
    groups = {
        "spread": np.random.default_rng(10).normal(0, 1, (350, 2)),
        "pair": [(0, 0), (1, 1), (1, 1)],
    }
    sectors = group_rows(
        kmeans_sectors(make_points_df(spark, groups), "key", 100, 8, spokes=2)
        .toArrow()
        .to_pylist(),
        "key",
    )
    assert_sectors_converged(sectors["spread"], 4)
    assert_sectors_converged(sectors["pair"], 1)


def test_held_out_codes_do_not_leak_into_training(spark, make_tables):
    def make_address(house_number, postal_code, lon, municipality="M"):
        return {
            "numero": house_number,
            "code_postal": postal_code,
            "lon": lon,
            "lat": 44.0,
            "code_insee": municipality,
        }

    training = [make_address("1", "WEST", 0.1)] * 9 + [
        make_address(None, "EAST", 0.2)
    ] * 3
    held_out = [
        *[make_address("10", "LEAK", 0.2)] * 20,
        make_address("5", "LEAK", 90.0, None),
    ]
    predictions_df = learn_postal_codes(
        spark, make_tables(addresses=training + held_out)
    ).select("baseline_code", "predicted_code")
    assert to_multiset(predictions_df.collect()) == {
        ("WEST", "EAST"): 20,
        (None, "WEST"): 1,
    }


def test_projection_control_points_and_round_trips(spark):
    crs_definitions = projection.build_default_crs_definitions(spark)
    control_points = {
        (2154, 3.0, 46.5): (700000, 6600000),
        (2972, -51.0, 0.0): (500000, 0),
        (2975, 57.0, 0.0): (500000, 1e7),
    }
    other_points = [
        (2154, -60.0, -20.0),
        (2970, -61.5, 16.2),
        (4467, -53.1, 80.0),
        (4471, 41.0, -12.8),
    ]
    projected_df = projection.project_points(
        make_df(
            spark, [*control_points, *other_points], "srid int, lon double, lat double"
        ),
        crs_definitions,
    )
    round_trip_df = projection.unproject_points(
        projected_df, crs_definitions, "easting", "northing", "back_lon", "back_lat"
    )
    for row in round_trip_df.collect():
        assert math.dist(row[3:5], control_points.get(row[:3], row[3:5])) < 1e-6
        assert math.dist(row[1:3], row[5:]) < 1e-10


def test_project_points_raises_on_undefined_srid(spark):
    points_df = make_df(spark, [(9999, 3.0, 46.5)], "srid int, lon double, lat double")
    with pytest.raises(PySparkException, match="srid 9999"):
        projection.project_points(
            points_df, projection.build_default_crs_definitions(spark)
        ).collect()


@pytest.mark.parametrize(("ignore_padding", "padded"), [(False, 2154), (True, 2970)])
def test_with_srid_maps_region_codes_to_srids(spark, ignore_padding, padded):
    regions_df = make_df(spark, [("1",), ("01",), ("11",), (None,)], "reg string")
    srids_df = projection.with_srid(
        regions_df,
        projection.build_default_crs_lookup(spark),
        ignore_padding=ignore_padding,
    )
    assert dict(srids_df.collect()) == {"1": 2970, "01": padded, "11": 2154, None: 2154}
