"""Test point-in-polygon containment and zone labelling on hand-written cases."""

import itertools

import numpy as np
import pytest

from arpent.operators.containment import index_shapes, points_in_polygons
from arpent.operators.keys import KeyViolationError, find_key_violations, validate_keys
from arpent.queries import labels
from arpent.storage import materialize
from tests import brute
from tests.brute import box, polygon_wkt
from tests.helpers import to_multiset, make_df, get_query_plan, make_shapes_df

ZONES = {
    "holed": polygon_wkt(box(0, 0, 4, 4), box(1, 1, 2, 2)),
    "diamond": "POLYGON((2 0,0 2,2 4,4 2,2 0))",
    "bow-tie": "POLYGON((0 0,4 4,4 0,0 4,0 0))",
    "spiked": "POLYGON((0 0,4 0,4 2,1 2,4 2,4 4,4 4,0 4,0 0))",
    "scattered": "MULTIPOLYGON(((-1 -1,0 -1,0 0,-1 0,-1 -1)),((170 80,171 80,171 81,170 81,170 80)))",
    "tiny": polygon_wkt(box(2.9999999, 2.9999999, 3.0000001, 3.0000001)),
    "world": polygon_wkt(box(-180, -85, 180, 85)),
    "flat": "POLYGON((0 1,4 1,2 1,0 1))",
    "line": "LINESTRING(0 0,4 4)",
    "empty": "POLYGON EMPTY",
    "missing": None,
}
GRID_POINTS = [
    *itertools.product(np.arange(-1, 4.6, 0.5).tolist(), repeat=2),
    (170.5, 80.5),
]


@pytest.fixture(scope="module")
def points(spark):
    return materialize(
        make_df(
            spark, [*GRID_POINTS, (None, 1.0), (1.0, None)], "lon double, lat double"
        )
    )


@pytest.mark.parametrize("broadcast_entries", [0, 100_000])
def test_containment_excludes_rings_and_holes(spark, points, broadcast_entries):
    index = index_shapes(
        make_shapes_df(spark, [*ZONES.items()] * 2),
        "key",
        broadcast_entries=broadcast_entries,
    )
    actual_df = points_in_polygons(points, index)
    assert to_multiset(actual_df.collect()) == to_multiset(
        (*point, key)
        for key, wkt in ZONES.items()
        for point in itertools.compress(
            GRID_POINTS, brute.points_in_rings(GRID_POINTS, brute.rings_of(wkt))
        )
    )
    plan = get_query_plan(actual_df)
    assert ("BroadcastHashJoin" in plan) == bool(broadcast_entries)
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_margin_applies_across_cells_and_bands(spark, points):
    actual_df = points_in_polygons(
        points,
        index_shapes(make_shapes_df(spark, ZONES.items()), "key", margin=0.6),
        with_rings=True,
    )
    expected = []
    for key, rings in zip(ZONES, map(brute.rings_of, ZONES.values())):
        outcomes = zip(
            GRID_POINTS,
            brute.points_in_rings(GRID_POINTS, rings),
            brute.distances_to_rings(GRID_POINTS, rings) <= 0.6,
        )
        expected += [
            (*point, key, within_margin)
            for point, inside, within_margin in outcomes
            if inside or within_margin
        ]
    assert to_multiset(actual_df.collect()) == to_multiset(expected)


@pytest.mark.parametrize("margin", [0, 0.3])
def test_index_subdivides_wide_shape_with_many_holes(spark, margin):
    rng = np.random.default_rng(0)
    hole_vertices = (
        rng.integers(0, 12, (500, 1, 2)) + rng.integers(0, 4, (500, 3, 2))
    ) * 1.0
    hole_vertices[:, :, 0] += rng.choice(
        [*range(0, 150, 10), *range(400, 600, 10)], (500, 1)
    )
    rings = [
        [(-2, 1), (620, 0), (610, 13), (0, 12), (-2, 1)],
        *([*hole, hole[0]] for hole in hole_vertices.tolist()),
    ]
    query_points = (rng.integers([-10, -2], [1260, 32], (6000, 2)) / 2).tolist()
    index = index_shapes(
        make_shapes_df(spark, [("k", polygon_wkt(*rings))]), "key", margin
    )
    actual_df = points_in_polygons(
        make_df(spark, query_points, "lon double, lat double"), index
    )
    inside = brute.points_in_rings(query_points, rings) & (
        brute.distances_to_rings(query_points, rings) > margin
    )
    assert to_multiset(actual_df.drop("key").collect()) == to_multiset(
        itertools.compress(query_points, inside)
    )
    assert index.plots.selectExpr("max(size(_sides))").first()[0] < 100


def test_label_rules(spark, make_tables):
    # Each case: (zone INSEE code, registry INSEE code, registry postal codes, address votes, expected label).
    cases = [
        ("01001", "1001", ["A", "A"], ["B"], ("A", "registry")),
        ("2A004", "2A004", [""], [], ("", "registry")),
        ("3", "3", ["A", "B"], ["B", "B", "A"], ("B", "vote")),
        ("4", "4", ["A", None], ["C", "B", None], ("B", "vote")),
        ("5", "5", [None], [None, None, "A"], (None, "none")),
        ("6", " 6", ["A"], [], (None, "none")),
        (None, None, ["A"], ["C"], ("C", "vote")),
    ]
    zones = []
    registry = []
    addresses = []
    expected = []
    for x, (zone_insee, registry_insee, codes, votes, expected_label) in enumerate(
        cases
    ):
        zones += [
            {"code_insee": zone_insee, "wkt": polygon_wkt(box(x, 0, x + 1, 1))}
        ] * 2
        registry += [
            {"code_commune_insee": registry_insee, "code_postal": code}
            for code in codes
        ]
        addresses += [
            {"code_postal": code, "lon": x + 0.5, "lat": 0.5} for code in votes
        ]
        addresses += [{"code_postal": "EDGE", "lon": x, "lat": 0.5}] * 9
        expected += [(None, zone_insee, *expected_label)] * 2
    actual_df = labels.label_zones(
        spark, make_tables(zones=zones, postal_registry=registry, addresses=addresses)
    )
    assert to_multiset(actual_df.collect()) == to_multiset(expected)


def test_key_violations(spark):
    keys_df = make_df(
        spark,
        [("01000",), ("01000",), (None,), (None,), ("123456",), ("ééééé",), ("",)],
        "code string",
    )
    expected = [("01000", "duplicate", 2), (None, "null", 2), ("123456", "too_long", 1)]
    assert to_multiset(find_key_violations(keys_df, "code").collect()) == to_multiset(
        expected
    )
    with pytest.raises(KeyViolationError, match="too_long"):
        validate_keys(keys_df, "code")
