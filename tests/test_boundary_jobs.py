"""Test the boundary build and its downstream jobs against brute-force results from the input tables."""

import itertools
import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from arpent.queries import addresses, boundaries, files, labels, maps, quality, zones
from tests import brute
from tests.helpers import (
    assert_region,
    to_multiset,
    drop_null_rows,
    group_rows,
    approx_or_none,
    get_positions,
    compute_overlap_areas,
)


def index_by_code(rows):
    rows_by_code = {row["code_postal"]: row for row in rows}
    assert len(rows_by_code) == len(rows)
    return rows_by_code


@pytest.fixture(scope="module")
def built(result):
    return index_by_code(result(boundaries.build_boundaries))


@pytest.fixture(scope="module")
def regions(built):
    return {
        code: brute.rings_of(row["wkt"]) for code, row in built.items() if row["area"]
    }


@pytest.fixture(scope="module")
def covering(table, regions):
    """Map each address position to the postal codes whose boundaries cover it."""
    points = np.array(sorted(set(get_positions(table("addresses")))))
    codes_by_point = defaultdict(list)
    for code, rings in regions.items():
        vertices = np.concatenate(rings)
        candidates = points[
            (
                (points >= vertices.min(axis=0) - 1e-7)
                & (points <= vertices.max(axis=0) + 1e-7)
            ).all(axis=1)
        ]
        for point in candidates[
            brute.points_in_rings(candidates, rings)
            | (brute.distances_to_rings(candidates, rings) <= 1e-8)
        ]:
            codes_by_point[tuple(point)].append(code)
    return codes_by_point


def test_each_code_uses_first_available_tier(table, result, built):
    first_tier = index_by_code(result(boundaries.zone_boundaries))
    hulls = group_rows(result(boundaries.cluster_hulls), "code_postal")
    registry = group_rows(
        drop_null_rows(table("postal_registry"), "code_postal"), "code_postal"
    )
    tiers = (
        dict.fromkeys(registry, 3)
        | dict.fromkeys(hulls, 2)
        | dict.fromkeys(first_tier, 1)
    )
    assert {code: row["tier"] for code, row in built.items()} == tiers
    masks = brute.BoxIndex(row["wkt"] for row in result(boundaries.cluster_hulls))
    fallbacks = {}
    for code, row in built.items():
        assert row["geom_state"] == (
            "null"
            if row["wkt"] is None
            else "empty" if "EMPTY" in row["wkt"] else "present"
        )
        if row["tier"] == 1 and (zone_wkt := first_tier[code]["wkt"]):
            assert row["area"] == approx_or_none(
                assert_region(row["wkt"], [zone_wkt], masks.around(zone_wkt))
            )
        elif row["tier"] == 2:
            assert row["area"] == approx_or_none(
                assert_region(row["wkt"], [hull["wkt"] for hull in hulls[code]])
            )
        elif row["tier"] == 3:
            positions = [
                (entry["longitude"], entry["latitude"])
                for entry in drop_null_rows(registry[code], "longitude", "latitude")
            ]
            mean = np.mean(positions, axis=0).tolist() if positions else [None, None]
            assert [row["lon"], row["lat"], row["area"]] == approx_or_none(
                [*mean, 0 if positions else None]
            )
            fallbacks[code] = approx_or_none(
                (len(registry[code]), len(positions), *mean)
            )
    assert {
        row["code_postal"]: tuple(row.values())[1:]
        for row in result(boundaries.fallback_points)
    } == fallbacks


def test_completing_stored_table_matches_full_build(result, built):
    first_tier = index_by_code(result(boundaries.zone_boundaries))
    completed = index_by_code(result(boundaries.complete_boundaries))
    assert completed.keys() == built.keys()
    for code, row in completed.items():
        area_before = first_tier.get(code, {}).get("area")
        area_after = built[code]["area"]
        assert (row["area_before"], row["area_after"]) == approx_or_none(
            (area_before, area_after)
        )
        if built[code]["tier"] == 1:
            area_loss = (area_before or 0) - (area_after or 0)
            allowed = (
                {"emptied"}
                if area_loss and not area_after
                else (
                    {"cut"} if area_loss >= 1e-10 else {"kept", "cut" * (area_loss > 0)}
                )
            )
            assert row["outcome"] in allowed
        else:
            assert row["outcome"] == {2: "hull", 3: "point"}[built[code]["tier"]]


def test_exports_match_built_boundaries(result, built):
    csv_rows = index_by_code(result(boundaries.export_boundaries_csv))
    geojson_rows = index_by_code(result(boundaries.export_boundaries_geojson))
    assert csv_rows.keys() == geojson_rows.keys() == built.keys()
    for code, row in built.items():
        assert (
            csv_rows[code]["geom_state"]
            == geojson_rows[code]["geom_state"]
            == row["geom_state"]
        )
        assert csv_rows[code]["area"] == approx_or_none(row["area"])
        assert geojson_rows[code]["area"] == pytest.approx(
            row["area"], abs=1e-9 * brute.perimeter(brute.rings_of(row["wkt"]))
        )
        assert row["wkt"] is None or row["wkt"].startswith(
            json.loads(geojson_rows[code]["geometry"])["type"].upper()
        )


def test_all_four_published_outputs_match_build(result, built):
    state_counts = Counter(row["geom_state"] for row in built.values())
    total_area = sum(row["area"] or 0 for row in built.values())
    expected = (
        len(built),
        len(built),
        state_counts["null"],
        state_counts["empty"],
        pytest.approx(total_area, rel=1e-6),
    )
    published = {
        tuple(row.values())[:2]: tuple(row.values())[2:]
        for row in result(boundaries.publish_release)
    }
    assert published == dict.fromkeys(
        itertools.product(("csv", "geojson"), (False, True)), expected
    )


@pytest.fixture
def run_with(spark, table, make_tables):
    """Return a function that runs a job with some input tables overridden."""
    table_names = (
        "zones",
        "addresses",
        "postal_registry",
        "municipalities",
        "crs_lookup",
        "crs_definitions",
    )
    default_tables = {name: table(name) for name in table_names}
    return (
        lambda job, **overrides: job(spark, make_tables(**default_tables | overrides))
        .toArrow()
        .to_pylist()
    )


def test_build_from_layers_matches_build_from_prepared_zones(result, run_with):
    prepared_zones = result(files.prepare_zone_table)
    zone_counts = Counter(
        row["code_postal"] for row in run_with(labels.label_zones, zones=prepared_zones)
    )
    actual = index_by_code(result(boundaries.build_from_layers))
    assert {
        code: (row["tier"], row["zone_rows"], row["geom_state"], row["area"])
        for code, row in actual.items()
    } == {
        code: (
            row["tier"],
            zone_counts[code],
            row["geom_state"],
            approx_or_none(row["area"]),
        )
        for code, row in index_by_code(
            run_with(boundaries.build_boundaries, zones=prepared_zones)
        ).items()
    }


def test_refresh_reports_diff_between_build_and_rebuild(result, built, run_with):
    rebuilt = index_by_code(
        run_with(
            boundaries.build_boundaries,
            addresses=result(addresses.merge_address_changes),
        )
    )
    expected = {}
    for code in built | rebuilt:
        tiers, areas, wkts = (
            [rows.get(code, {}).get(column) for rows in (built, rebuilt)]
            for column in ("tier", "area", "wkt")
        )
        changed_area = sum(
            area
            for covering_set, area in brute.area_by_covering_set(
                list(map(brute.rings_of, wkts))
            ).items()
            if len(covering_set) == 1
        )
        change_flags = {
            "added": not tiers[0],
            "removed": not tiers[1],
            "tier_changed": tiers[0] != tiers[1],
            "reshaped": changed_area >= 1e-8,
        }
        if change_type := next(filter(change_flags.get, change_flags), None):
            expected[code] = (
                change_type,
                *tiers,
                *approx_or_none([*areas, changed_area]),
            )
    assert {
        row["code_postal"]: tuple(row.values())[1:]
        for row in result(boundaries.refresh_boundaries)
    } == expected


def test_fallback_points_map_to_covering_or_nearest_boundary(result, built, regions):
    actual = index_by_code(result(quality.fallback_point_hosts))
    assert actual.keys() == index_by_code(drop_null_rows(built.values(), "lon")).keys()
    points = get_positions(actual.values())
    distances_by_code = {
        code: brute.distances_to_rings(points, rings)
        * ~brute.points_in_rings(points, rings)
        for code, rings in regions.items()
    }
    for i, row in enumerate(actual.values()):
        min_distance = min(distances[i] for distances in distances_by_code.values())
        assert (
            row["distance"],
            distances_by_code[row["host_code"]][i],
        ) == pytest.approx((min_distance, min_distance), abs=1e-8)


def test_boundary_accuracy(table, result, built, covering):
    counts = {code: [0, 0, 0] for code in built}
    for row in drop_null_rows(table("addresses"), "code_postal", "lon", "lat"):
        counts.get(row["code_postal"], [0])[0] += 1
        for code in covering[row["lon"], row["lat"]]:
            counts[code][1 if code == row["code_postal"] else 2] += 1
    assert to_multiset(result(quality.boundary_accuracy)) == to_multiset(
        (
            code,
            built[code]["tier"],
            address_count,
            true_positives,
            false_positives,
            true_positives / address_count if address_count else None,
            (
                true_positives / (true_positives + false_positives)
                if true_positives + false_positives
                else None
            ),
        )
        for code, (address_count, true_positives, false_positives) in counts.items()
    )


def test_assign_missing_codes_prefers_hulls_over_zones(table, result, built, covering):
    expected = []
    for row in table("addresses"):
        if not row["code_postal"]:
            codes = sorted(
                covering[row["lon"], row["lat"]],
                key=lambda code: (-built[code]["tier"], code),
            )
            best_match = (codes[0], built[codes[0]]["tier"]) if codes else (None, None)
            expected.append(
                (row["id"], row["lon"], row["lat"], len(codes), *best_match)
            )
    assert to_multiset(result(quality.assign_missing_codes)) == to_multiset(expected)


def test_nearest_boundary(table, result, regions, covering):
    uncovered_counts = Counter(
        point for point in get_positions(table("addresses")) if not covering[point]
    )
    codes = sorted(regions)
    distance_matrix = np.array(
        [
            brute.distances_to_rings(list(uncovered_counts), regions[code])
            for code in codes
        ]
    ).T
    assert {
        tuple(row.values())[:2]: tuple(row.values())[2:]
        for row in result(quality.nearest_boundary)
    } == {
        point: (
            count,
            codes[np.argmax(distances <= distances.min() + 1e-8)],
            approx_or_none(distances.min()),
        )
        for (point, count), distances in zip(uncovered_counts.items(), distance_matrix)
    }


def test_overlaps_and_crosswalk(result, built):
    boundary_shapes = [((0, code), row["wkt"]) for code, row in built.items()]
    overlap_areas = compute_overlap_areas(
        boundary_shapes
        + [
            ((1, row["code_insee"]), row["wkt"])
            for row in result(zones.dissolve_municipalities)
        ]
    )
    pairs = {
        (a, b): (area, area / overlap_areas[a, a], area / overlap_areas[b, b])
        for (a, b), area in overlap_areas.items()
        if a < b and area >= 1e-8
    }
    assert {
        tuple(row.values())[:4]: tuple(row.values())[4:]
        for row in result(quality.boundary_overlaps)
    } == {
        (
            a,
            b,
            built[a]["tier"],
            built[b]["tier"],
        ): approx_or_none(values)
        for ((_, a), (layer, b)), values in pairs.items()
        if not layer
    }
    assert {
        tuple(row.values())[:3]: tuple(row.values())[3:]
        for row in result(maps.code_municipality_crosswalk)
    } == {
        (a[1], b[1], built[a[1]]["tier"]): approx_or_none(values)
        for (a, b), values in pairs.items()
        if a[0] < b[0]
    }


def test_boundary_fragmentation(result, built):
    hulls = group_rows(result(boundaries.cluster_hulls), "wkt")
    index, expected = brute.BoxIndex(hulls), {}

    def count_parts_and_holes(wkt):
        parts = [
            polygon
            for polygon in brute.parse_polygons(wkt)
            if brute.area(polygon) >= 1e-10
        ]
        return len(parts), sum(
            brute.area([ring]) >= 1e-10 for polygon in parts for ring in polygon[1:]
        )

    for before in (row for row in result(boundaries.zone_boundaries) if row["area"]):
        after = built[before["code_postal"]]
        overlap_areas = compute_overlap_areas(
            [
                ("zone", before["wkt"]),
                *((hull, hull) for hull in index.around(before["wkt"])),
            ]
        )
        overlapping_codes = {
            row["code_postal"]
            for hull, rows in hulls.items()
            if overlap_areas["zone", hull] >= 1e-10
            for row in rows
        }
        largest_part_ratio = (
            max(map(brute.area, brute.parse_polygons(after["wkt"]))) / after["area"]
            if after["area"]
            else None
        )
        area_ratios = approx_or_none(after["area"] / before["area"]), approx_or_none(
            largest_part_ratio
        )
        expected[after["code_postal"]] = (
            *count_parts_and_holes(before["wkt"]),
            *count_parts_and_holes(after["wkt"]),
            sorted(overlapping_codes),
            *area_ratios,
        )
    assert {
        row["code_postal"]: tuple(row.values())[1:]
        for row in result(quality.boundary_fragmentation)
    } == expected


def test_coverage_by_department(table, result, built):
    address_counts, registry_counts = (
        Counter(row["code_postal"] for row in table(name))
        for name in ("addresses", "postal_registry")
    )
    expected = defaultdict(lambda: np.zeros(9, dtype=int))
    for code in (address_counts | registry_counts).keys() - {None}:
        tier, state, area = (
            built.get(code, {}).get(column) for column in ("tier", "geom_state", "area")
        )
        tier_flags = [tier == value for value in (1, 2, 3, None)]
        for department in (code[:2], "ALL"):
            expected[department] += [
                1,
                *tier_flags,
                state == "null",
                state == "empty",
                bool(tier and not registry_counts[code]),
                address_counts[code] * (not area),
            ]
    assert to_multiset(result(quality.coverage_by_department)) == to_multiset(
        (name, *counts) for name, counts in expected.items()
    )


def test_all_addresses_are_traced_and_hulls_cover_their_clusters(table, result):
    traced = result(quality.trace_addresses)
    columns = ("id", "code_postal", "code_insee", "lon", "lat")
    assert to_multiset(map(row.get, columns) for row in traced) == to_multiset(
        map(row.get, columns) for row in table("addresses")
    )
    members = group_rows(
        [row for row in traced if row["fate"] == "clustered"], "code_postal", "cid"
    )
    hulls = {
        (row["code_postal"], row["cid"]): brute.rings_of(row["wkt"])
        for row in result(boundaries.cluster_hulls)
    }
    assert members.keys() == hulls.keys() and len(drop_null_rows(traced, "cid")) == sum(
        map(len, members.values())
    )
    for cluster, rings in hulls.items():
        points = get_positions(members[cluster])
        assert (
            not rings
            or (
                brute.points_in_rings(points, rings)
                | (brute.distances_to_rings(points, rings) < 1e-9)
            ).all()
        )


def test_codes_within_reach_matches_brute_force_edge_search(result, built):
    def extract_paths(row):
        return brute.rings_of(row["wkt"]) + [
            brute.parse_vertices(part) * (1 + (geom_type == "POINT"))
            for geom_type, parts in re.findall(
                r"(POINT|LINESTRING)([^A-Z]*)", row["wkt"]
            )
            for part in re.findall(r"\(([^()]+)\)", parts)
        ]

    def min_vertex_to_edge_distance(source_paths, target_paths):
        points = np.concatenate(source_paths)[:, None]
        a, b = np.array(
            [edge for path in target_paths for edge in itertools.pairwise(path)]
        ).transpose(1, 0, 2)

        def distances_at(fraction):
            return brute.great_circle_distance(
                *points.T, *(a + fraction[..., None] * (b - a)).T
            ).T

        low = np.zeros((len(points), len(a)))
        high = np.ones((len(points), len(a)))
        for _ in range(16):
            mid = (low + high) / 2
            is_decreasing = distances_at(mid + 1e-6) < distances_at(mid - 1e-6)
            low = np.where(is_decreasing, mid, low)
            high = np.where(is_decreasing, high, mid)
        return min(distances_at(low).min(), distances_at(high).min())

    paths = {
        code: extract_paths(row)
        for code, row in built.items()
        if row["geom_state"] == "present"
    }
    vertices = {code: np.concatenate(parts) for code, parts in paths.items()}
    sampled_codes = sorted(paths)[:: 1 + len(paths) // 25]
    expected = {}
    for a, b in {tuple(sorted((a, b))) for a in sampled_codes for b in paths if a != b}:
        if (
            np.maximum(
                vertices[a].min(0) - vertices[b].max(0),
                vertices[b].min(0) - vertices[a].max(0),
            ).max()
            < 0.1
        ):
            rings = {code: brute.rings_of(built[code]["wkt"]) for code in (a, b)}
            intersects = any(
                brute.points_in_rings(vertices[source], rings[target]).any()
                for source, target in ((a, b), (b, a))
            )
            intersects = (
                intersects
                or brute.area_by_covering_set(list(rings.values()))[frozenset({0, 1})]
                > 0
            )
            distance = (
                0
                if intersects
                else min(
                    min_vertex_to_edge_distance(paths[a], paths[b]),
                    min_vertex_to_edge_distance(paths[b], paths[a]),
                )
            )
            if distance <= 5000:
                expected[a, b, built[a]["tier"], built[b]["tier"]] = pytest.approx(
                    distance * (distance >= 1), abs=0.01
                )
    actual = {
        tuple(row.values())[:4]: row["distance_m"]
        for row in result(maps.codes_within_reach)
    }
    assert {
        pair: distance
        for pair, distance in actual.items()
        if pair[0] in sampled_codes or pair[1] in sampled_codes
    } == expected


def test_territories_are_connected_within_load_limit_and_cannot_be_merged(
    table, result
):
    plan = index_by_code(result(maps.plan_territories))
    points = get_positions(table("addresses"))
    first_tier = index_by_code(result(boundaries.zone_boundaries))
    rings_by_code = {
        code: brute.rings_of(row["wkt"])
        for code, row in first_tier.items()
        if row["area"]
    }
    assert {code: row["address_rows"] for code, row in plan.items()} == {
        code: (
            brute.points_in_rings(points, rings)
            | (brute.distances_to_rings(points, rings) <= 1e-8)
        ).sum()
        for code, rings in rings_by_code.items()
    }
    adjacent_pairs = [
        (plan[row["code_a"]], plan[row["code_b"]])
        for row in result(maps.boundary_adjacency)
    ]
    assert all(
        a["territory"] == b["territory"]
        or a["territory_load"] + b["territory_load"] > 1000
        for a, b in adjacent_pairs
    )
    for territory, members in group_rows(plan.values(), "territory").items():
        codes = index_by_code(members).keys()
        load = sum(row["address_rows"] for row in members)
        visited = {territory}
        assert {tuple(row.values())[2:] for row in members} == {
            (min(codes), len(codes), load)
        }
        assert load <= 1000 or len(codes) == 1
        for pair in adjacent_pairs * len(codes):
            if visited & index_by_code(pair).keys():
                visited |= index_by_code(pair).keys() & codes
        assert visited == codes


def test_boundary_density_uses_spherical_area(table, result, built):
    address_counts = Counter(row["code_postal"] for row in table("addresses"))
    assert index_by_code(result(maps.boundary_density)).keys() == built.keys()
    for row in result(maps.boundary_density):
        wkt = built[row["code_postal"]]["wkt"]
        edges = np.radians(brute.ring_edges(brute.rings_of(wkt)))
        simpson_integral = sum(
            (x0 - x1) * (math.sin(y0) + 4 * math.sin((y0 + y1) / 2) + math.sin(y1)) / 6
            for (x0, y0), (x1, y1) in edges
        )
        area = simpson_integral * 6371.0088**2 if wkt else None
        count = address_counts[row["code_postal"]]
        assert tuple(row.values())[2:] == approx_or_none(
            (area, count, count / area if area else None), rel=1e-5
        )


def test_label_points(result, built, regions):
    assert index_by_code(result(maps.boundary_label_points)).keys() == regions.keys()
    for row in result(maps.boundary_label_points):
        rings = regions[row["code_postal"]]
        vertices = np.concatenate(rings)
        a, b = (np.array(brute.ring_edges(rings)) - vertices[0]).transpose(1, 0, 2)
        weights = a[:, 0] * b[:, 1] - a[:, 1] * b[:, 0]
        centroid = vertices[0] + weights @ (a + b) / (3 * weights.sum())
        assert list(row.values())[1:7] == pytest.approx(
            [*centroid, *vertices.min(axis=0), *vertices.max(axis=0)], abs=1e-8, rel=0
        )
        largest_polygon = max(
            brute.parse_polygons(built[row["code_postal"]]["wkt"]), key=brute.area
        )
        assert brute.points_in_rings(
            [(row["label_lon"], row["label_lat"])], largest_polygon
        ).all()


def test_map_tiles_contain_valid_clipped_boundaries(result, built, regions):
    tiles = group_rows(result(maps.boundary_map_tiles), "code_postal")
    assert tiles.keys() <= regions.keys()
    for code in regions:
        assert sum(row["area"] for row in tiles[code]) == pytest.approx(
            built[code]["area"], abs=2e-8
        )
        for row in tiles[code]:
            west, east = (
                (row["tile_x"] + offset) / 4096 * 360 - 180 for offset in (0, 1)
            )
            north, south = (
                math.degrees(
                    math.atan(
                        math.sinh(math.pi * (1 - (row["tile_y"] + offset) / 2048))
                    )
                )
                for offset in (0, 1)
            )
            expected_area = brute.area_by_covering_set(
                [regions[code], [brute.box(west, south, east, north)]]
            )[frozenset({0, 1})]
            geom = json.loads(row["geometry"])
            assert row["area"] == approx_or_none(expected_area)
            assert brute.is_valid(
                [geom["coordinates"]]
                if geom["type"] == "Polygon"
                else geom["coordinates"]
            )


def count_douglas_peucker_vertices(ring):
    if len(ring) == 2:
        return 2
    distances = np.fmin(
        brute.distances_to_rings(ring, [[ring[0], ring[-1]]]),
        [math.dist(ring[0], vertex) for vertex in ring],
    )
    farthest = distances.argmax()
    return (
        2
        if distances[farthest] <= 0.001
        else count_douglas_peucker_vertices(ring[: farthest + 1])
        + count_douglas_peucker_vertices(ring[farthest:])
        - 1
    )


def test_simplification_preserves_topology_within_tolerance_and_vertex_limit(result):
    before = {
        row["code_postal"]: brute.rings_of(row["wkt"])
        for row in result(boundaries.zone_boundaries)
        if row["area"]
    }
    simplified = index_by_code(result(maps.simplify_boundaries))
    after = {code: brute.rings_of(row["wkt"]) for code, row in simplified.items()}
    assert after.keys() == before.keys()
    for code, rings in after.items():
        assert brute.is_valid(brute.parse_polygons(simplified[code]["wkt"]))
        assert (
            brute.distances_to_rings(np.concatenate(rings), before[code]).max() < 1e-10
        )
        assert (
            brute.distances_to_rings(np.concatenate(before[code]), rings).max()
            <= 0.001 + 1e-12
        )
        assert (
            brute.distances_to_rings(
                np.array(brute.ring_edges(rings)).mean(axis=1), before[code]
            ).max()
            <= 0.001 + 1e-12
        )
    for a, b in brute.shared_border_lengths(before):
        shared_edges = set(map(frozenset, brute.ring_edges(after[a]))) & set(
            map(frozenset, brute.ring_edges(after[b]))
        )
        midpoints = np.array(brute.ring_edges(before[a])).mean(axis=1)
        shared_midpoints = midpoints[
            brute.distances_to_rings(midpoints, before[b]) < 1e-11
        ]
        assert (
            shared_edges
            and (
                brute.distances_to_rings(shared_midpoints, shared_edges)
                <= 0.001 + 1e-12
            ).all()
        )
    baseline_vertex_count = sum(
        max(4, count_douglas_peucker_vertices(ring))
        for rings in before.values()
        for ring in rings
    )
    assert (
        sum(row["vertices"] for row in simplified.values()) <= 2 * baseline_vertex_count
    )


def test_tidy_boundaries_are_compact_and_do_not_overlap(table, result, built):
    actual = index_by_code(result(maps.tidy_cluster_boundaries))
    assert {code: row["tier"] for code, row in actual.items()} == {
        code: row["tier"] for code, row in built.items()
    }
    zone_shapes = [(None, row["wkt"]) for row in result(boundaries.zone_boundaries)]
    overlap_areas = compute_overlap_areas(
        [*zone_shapes, *((code, row["wkt"]) for code, row in actual.items())]
    )
    assert (
        sum(
            area
            for (a, b), area in overlap_areas.items()
            if a != b and None not in (a, b)
        )
        < 1e-12
    )
    assert sum(overlap_areas[None, code] for code in actual) == approx_or_none(
        overlap_areas[None, None]
    )
    hulls = [row for row in actual.values() if row["tier"] == 2 and row["area_before"]]
    assert all(
        row["area_after"] > 0 and brute.is_valid(brute.parse_polygons(row["wkt"]))
        for row in hulls
    )
    assert sum(row["compactness_after"] for row in hulls) > sum(
        row["compactness_before"] for row in hulls
    )
