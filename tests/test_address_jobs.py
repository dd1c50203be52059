"""Compare the address and clustering jobs with brute-force results computed from the input tables."""

import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from arpent.queries import addresses, boundaries, clusters
from tests import brute
from tests.helpers import (
    assert_sectors_converged,
    to_multiset,
    drop_null_rows,
    group_rows,
    approx_or_none,
    get_positions,
)


@pytest.fixture(scope="module")
def definitions(table):
    return {row["srid"]: row for row in table("crs_definitions")}


def project_to_metres(rows, definitions):
    return [
        brute.project(row["lon"], row["lat"], definitions[row["srid"]]) for row in rows
    ]


def clustered(points, definitions, radius=2000, min_points=5):
    labelled_points = [
        row | {"point_role": "noise", "cid": None}
        for row in points
        if row["lon"] is None
    ]
    for rows in group_rows(drop_null_rows(points, "lon"), "code_postal").values():
        assignments = [
            (row, role, seed and (srid, seed))
            for srid, members in group_rows(rows, "srid").items()
            for row, (role, seed) in zip(
                members,
                brute.dbscan(
                    project_to_metres(members, definitions), radius, min_points
                ),
            )
        ]
        cluster_ids = {
            seed: n
            for n, seed in enumerate(
                sorted({seed for _, _, seed in assignments if seed})
            )
        }
        labelled_points += [
            row | {"point_role": role, "cid": cluster_ids.get(seed)}
            for row, role, seed in assignments
        ]
    return labelled_points


def covers_all_points(wkt, points):
    rings = brute.rings_of(wkt)
    return (
        brute.points_in_rings(points, rings)
        | (brute.distances_to_rings(points, rings) < 1e-11)
    ).all()


def test_clusters_match_brute_force(table, result, definitions):
    municipalities = group_rows(drop_null_rows(table("municipalities"), "com"), "com")
    points = result(clusters.address_density_clusters)
    assert to_multiset(tuple(row.values())[:4] for row in points) == to_multiset(
        {
            (
                row["code_postal"],
                *(get_positions([row]) or [(None, None)])[0],
                municipality["reg"],
            )
            for row in drop_null_rows(table("addresses"), "code_postal")
            for municipality in municipalities[row["code_insee"]]
        }
    )
    assert to_multiset(points) == to_multiset(clustered(points, definitions))


def test_cluster_hulls_for_uncovered_postal_codes(result, definitions):
    points_by_cluster = group_rows(
        drop_null_rows(
            clustered(result(clusters.clustering_candidates), definitions), "cid"
        ),
        "code_postal",
        "cid",
    )
    actual = {
        (row["code_postal"], row["cid"]): (row["point_count"], row["area"])
        for row in result(boundaries.cluster_hulls)
    }
    assert actual == {
        cluster: (
            len(rows),
            approx_or_none(brute.concave_hull_area(get_positions(rows), 0.8)),
        )
        for cluster, rows in points_by_cluster.items()
    }


def test_address_only_boundaries(result):
    points_by_code = group_rows(
        drop_null_rows(result(clusters.address_density_clusters), "lon"), "code_postal"
    )
    boundaries_by_code = {
        row["code_postal"]: row for row in result(clusters.address_only_boundaries)
    }
    assert boundaries_by_code.keys() == {
        code for code, rows in points_by_code.items() if drop_null_rows(rows, "cid")
    }
    for code, row in boundaries_by_code.items():
        clustered_points = drop_null_rows(points_by_code[code], "cid")
        assert tuple(row.values())[1:4] == (
            len(group_rows(clustered_points, "cid")),
            len(clustered_points),
            len(points_by_code[code]) - len(clustered_points),
        )
        assert brute.is_valid(brute.parse_polygons(row["wkt"]))
        assert re.search("POINT|LINE", row["wkt"]) or covers_all_points(
            row["wkt"], get_positions(clustered_points)
        )
    for row in result(boundaries.build_boundaries):
        assert (
            row["tier"] != 2
            or row["wkt"] == boundaries_by_code[row["code_postal"]]["wkt"]
        )


def test_parameter_sweep(result, definitions):
    expected = []
    for params in itertools.product((500, 1000, 2000, 4000), (3, 5, 10)):
        points = clustered(
            drop_null_rows(result(clusters.clustering_candidates), "lon"),
            definitions,
            *params,
        )
        cluster_counts = Counter(
            code
            for code, _ in group_rows(
                drop_null_rows(points, "cid"), "code_postal", "cid"
            )
        )
        roles = Counter(row["point_role"] for row in points)
        num_split_codes = sum(count > 1 for count in cluster_counts.values())
        expected.append(
            (
                *params,
                cluster_counts.total(),
                len(cluster_counts),
                num_split_codes,
                roles["core"],
                roles["border"],
                roles["noise"],
            )
        )
    assert to_multiset(result(clusters.cluster_parameter_sweep)) == to_multiset(
        expected
    )


def test_core_distance_quantiles(result, definitions):
    core_distances = defaultdict(list)
    unmeasured_counts = Counter()
    geocoded_points = drop_null_rows(result(clusters.address_density_clusters), "lon")
    for (_, srid), rows in group_rows(geocoded_points, "code_postal", "srid").items():
        xy = np.array(project_to_metres(rows, definitions))
        unmeasured_counts[srid] += len(rows) * (len(rows) < 5)
        core_distances[srid] += [
            np.partition(np.hypot(*(xy - point).T), 4)[4]
            for point in xy
            if len(rows) >= 5
        ]
    assert {
        row["srid"] for row in result(clusters.approx_core_distance_quantiles)
    } == core_distances.keys()
    for row in result(clusters.approx_core_distance_quantiles):
        assert (row["measured_points"], row["unmeasured_points"]) == (
            len(core_distances[row["srid"]]),
            unmeasured_counts[row["srid"]],
        )
        for column, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            low, high = np.quantile(
                core_distances[row["srid"]],
                [q - 0.005, q + 0.005],
                method="inverted_cdf",
            )
            # The reference projection's series expansion is inaccurate for outliers on another continent.
            assert (
                low - 0.01 <= row[column] <= high + 0.01
                or min(high, row[column]) > 400_000
            )


def test_distinct_position_estimates(table, result):
    groups = defaultdict(list)
    for row in drop_null_rows(table("addresses"), "code_postal", "lon", "lat"):
        for group in (
            ("code", row["code_postal"]),
            ("department", row["code_postal"][:2]),
            ("all", "ALL"),
        ):
            groups[group] += get_positions([row])
    assert {
        tuple(row.values())[:2]: tuple(row.values())[2:]
        for row in result(clusters.approx_distinct_positions)
    } == {
        group: (len(points), pytest.approx(len(set(points)), rel=0.05))
        for group, points in groups.items()
    }


def test_projected_addresses(table, result, definitions):
    municipalities = group_rows(
        drop_null_rows(table("municipalities"), "com", "reg"), "com"
    )
    srid_by_region = {row["region_code"]: row["srid"] for row in table("crs_lookup")}
    assert len(result(addresses.project_addresses)) == len(table("addresses"))
    for row in result(addresses.project_addresses):
        region = min(
            (municipality["reg"] for municipality in municipalities[row["code_insee"]]),
            default=None,
        )
        assert (row["reg"], row["srid"]) == (region, srid_by_region.get(region, 2154))
        if not get_positions([row]):
            assert row["easting"] is row["northing"] is None
        elif (
            row["srid"] == 2154
            or abs(row["lon"] - definitions[row["srid"]]["origin_lon"]) <= 4
        ):
            assert (
                math.dist(
                    (row["easting"], row["northing"]),
                    project_to_metres([row], definitions)[0],
                )
                < 0.001
            )


def test_coordinate_audit(table, result, definitions):
    layers = group_rows(
        drop_null_rows(table("zone_layers"), "code_insee"), "code_insee"
    )
    expected = defaultdict(list)
    for row in (row for row in table("addresses") if layers[row["code_insee"]]):
        srid, (position,) = min(
            layer["srid"] for layer in layers[row["code_insee"]]
        ), get_positions([row]) or [None]
        unprojected = (
            brute.unproject(row["x"], row["y"], definitions[srid], position)
            if drop_null_rows([row], "x", "y")
            else None
        )
        if not (
            position and unprojected and math.dist(position, unprojected) <= 0.0001
        ):
            fault = [["unplaced", "recoverable"], ["no_xy", "mismatch"]][
                bool(position)
            ][bool(unprojected)]
            expected[
                row["id"], row["code_insee"], srid, fault, row["lon"], row["lat"]
            ] += unprojected or [0, 0]
    actual = group_rows(
        result(addresses.address_coordinate_audit),
        "id",
        "code_insee",
        "srid",
        "fault",
        "lon",
        "lat",
    )
    actual = {
        key: sorted(row[axis] or 0 for row in rows for axis in ("xy_lon", "xy_lat"))
        for key, rows in actual.items()
    }
    assert actual == {
        key: pytest.approx(sorted(values), abs=1e-8, rel=0)
        for key, values in expected.items()
    }


def test_street_multipoints(table, result):
    addresses_by_street = group_rows(table("addresses"), "code_insee", "nom_voie")
    assert len(result(addresses.street_multipoints)) == len(addresses_by_street)
    for row in result(addresses.street_multipoints):
        street_addresses = addresses_by_street[row["code_insee"], row["nom_voie"]]
        points = sorted(get_positions(street_addresses))
        centroid = np.mean(points, axis=0) if points else (None, None)
        assert tuple(row.values())[2:6] == approx_or_none(
            (len(street_addresses), len(points), *centroid)
        )
        assert row["wkt"].startswith("MULTIPOINT") if points else row["wkt"] is None
        assert (
            sorted(
                (float(x), float(y))
                for x, y in re.findall(r"([-\d.]+) ([-\d.]+)", row["wkt"] or "")
            )
            == points
        )


def test_convex_hulls(table, result):
    addresses_by_code = group_rows(
        drop_null_rows(table("addresses"), "code_postal", "lon", "lat"), "code_postal"
    )
    assert len(result(addresses.code_convex_hulls)) == len(addresses_by_code)
    for row in result(addresses.code_convex_hulls):
        vertices = points = sorted(
            set(get_positions(addresses_by_code[row["code_postal"]]))
        )
        assert row["positions"] == len(points) and (row["kind"] == "Point") == (
            len(points) == 1
        )
        if row["kind"] == "Polygon":
            (vertices,) = brute.rings_of(row["wkt"])
            assert (
                set(vertices) <= set(points)
                and covers_all_points(row["wkt"], points)
                and row["area"] == approx_or_none(brute.area([vertices]))
            )
            assert all(
                brute.cross_product(a, b, c) > -1e-15
                for a, b in brute.ring_edges([vertices])
                for c in vertices
            )
        assert row["diameter"] == approx_or_none(
            max(math.dist(a, b) for a in vertices for b in vertices)
        )


def test_locality_concave_hulls(table, result):
    localities = group_rows(
        drop_null_rows(table("addresses"), "code_insee", "nom_ld", "lon", "lat"),
        "code_insee",
        "nom_ld",
    )
    assert {
        tuple(row.values())[:4]: row["area"]
        for row in result(addresses.locality_concave_hulls)
    } == {
        (*locality, percent, len(set(get_positions(rows)))): approx_or_none(
            brute.concave_hull_area(get_positions(rows), percent / 100)
        )
        for locality, rows in localities.items()
        for percent in (40, 80, 100)
    }


def test_geometric_medians_minimize_mean_distance_within_tolerance(table, result):
    addresses_by_code = group_rows(
        drop_null_rows(table("addresses"), "code_postal", "lon", "lat"), "code_postal"
    )
    assert len(result(addresses.code_median_points)) == len(addresses_by_code)
    for row in result(addresses.code_median_points):
        points = np.array(get_positions(addresses_by_code[row["code_postal"]])) @ [
            1,
            1j,
        ]
        reference_median = points.mean()
        for _ in range(200):
            reference_median = np.average(
                points, weights=1 / np.maximum(abs(points - reference_median), 1e-15)
            )
        assert row["address_rows"] == len(points)
        assert row["mean_distance"] == approx_or_none(
            abs(points - complex(row["lon"], row["lat"])).mean()
        )
        assert row["mean_distance"] <= 1.001 * abs(points - reference_median).mean() * (
            len(set(points)) > 1
        )


def test_sectors_converge(table, result):
    rows = result(addresses.learn_code_sectors)
    assert to_multiset(tuple(row.values())[:3] for row in rows) == to_multiset(
        group_rows(
            drop_null_rows(table("addresses"), "code_postal", "lon", "lat"),
            "code_postal",
            "lon",
            "lat",
        )
    )
    for members in group_rows(rows, "code_postal").values():
        assert_sectors_converged(members, min(math.ceil(len(members) / 100), 8))


def test_predicted_codes_beat_most_frequent_baseline_on_held_out_addresses(
    table, result
):
    labelled_rows = drop_null_rows(table("addresses"), "code_postal", "lon", "lat")
    held_out = [
        row for row in labelled_rows if (row["numero"] or "").endswith(("0", "5"))
    ]
    rows = result(addresses.learn_postal_codes)
    assert to_multiset(tuple(row.values())[:4] for row in rows) == to_multiset(
        (row["id"], row["lon"], row["lat"], row["code_postal"]) for row in held_out
    )
    training = group_rows(
        [
            row
            for row in labelled_rows
            if not (row["numero"] or "").endswith(("0", "5"))
        ],
        "code_insee",
    )
    code_counts = {
        key: Counter(row["code_postal"] for row in members)
        for key, members in training.items()
    }
    baseline_codes = {
        key: max(sorted(counts), key=counts.get)
        for key, counts in code_counts.items()
        if key is not None
    }
    assert to_multiset(
        (row["id"], row["baseline_code"]) for row in rows
    ) == to_multiset(
        (row["id"], baseline_codes.get(row["code_insee"])) for row in held_out
    )
    error_counts = {
        column: sum(row[column] != row["code_postal"] for row in rows)
        for column in ("baseline_code", "predicted_code")
    }
    assert error_counts["predicted_code"] <= 5 + 0.7 * error_counts["baseline_code"]
