"""Test jobs on small tables against hand-computed results."""

import math

import pytest

from arpent.operators import grouping
from arpent.operators.reach import find_pairs_within_distance
from arpent.queries import addresses, labels, zones
from arpent.queries import shapes as shape_jobs
from tests.brute import box, polygon_wkt
from tests.helpers import to_multiset, make_df, group_rows, make_shapes_df

METRES_PER_DEGREE = math.radians(6_371_008.8)


def make_address(code, lon, municipality="1", lat=0.5, **extra_fields):
    return {
        "code_postal": code,
        "code_insee": municipality,
        "lon": lon,
        "lat": lat,
    } | extra_fields


SOURCE_TABLES = {
    "zones": [
        {
            "code_iris": name,
            "code_insee": municipality,
            "wkt": polygon_wkt(box(x, 0, x + 1, 1)),
        }
        for x, (name, municipality) in enumerate(
            [("west", "01"), ("east", "2"), ("void", "3")]
        )
    ],
    "postal_registry": [
        {
            "code_commune_insee": "1",
            "code_postal": "A",
            "longitude": 0.5,
            "latitude": 0.51,
        },
        {
            "code_commune_insee": "3",
            "code_postal": "C",
            "longitude": 1.5,
            "latitude": 0.52,
        },
    ],
    "municipalities": [
        {"com": "1", "reg": "01"},
        {"com": "2", "reg": "1"},
        {"com": "2"},
        {"com": "3", "reg": "11"},
    ],
    "addresses": [
        make_address("A", 0.5, nom_voie="High", numero="1"),
        *(
            make_address("B", 0.5 + i / 10_000, nom_voie="High", numero=f"{2 * i} bis")
            for i in range(1, 6)
        ),
        make_address("C", 1.5, id="stray"),
        make_address(None, 1.6, "2"),
        make_address("C", 1.0, "2"),
    ],
}
EXPECTED_ROWS_BY_JOB = {
    labels.zone_vote_counts: [
        ("west", "A", 1, 1 / 6),
        ("west", "B", 5, 5 / 6),
        ("east", "C", 1, 0.5),
        ("east", None, 1, 0.5),
    ],
    labels.zone_majority_codes: [
        ("west", "B", 5, "A", 1, 6, 2, False),
        ("east", "C", 1, None, 1, 2, 2, True),
        ("void", None, 0, None, 0, 0, 0, False),
    ],
    labels.label_rule_conflicts: [("west", "01", "A", 1, "B", 5, False)],
    labels.misplaced_addresses: [("stray", "1", "C", 1.5, 0.5, 1, "2")],
    addresses.projection_choice_audit: [
        ("01", 1, 7, 3, 2154, 2970, True),
        ("1", 1, 2, 1, 2970, 2970, False),
        (None, 1, 2, 1, 2154, 2154, False),
        ("11", 1, 0, 0, 2154, 2154, False),
    ],
    addresses.registry_address_reconciliation: [
        ("1", "A", 1, 1, "both", 1 / 7),
        ("1", "B", 5, 0, "addresses", 5 / 7),
        ("1", "C", 1, 0, "addresses", 1 / 7),
        ("2", "C", 1, 0, "addresses", 1.0),
        ("3", "C", 0, 1, "registry", None),
    ],
    addresses.isolated_address_codes: [("A", 0.5, 0.5, 5, "B", 5)],
    addresses.addresses_within_radius: [
        ("A", 0.5, 0.51, 6, 1, 2),
        ("C", 1.5, 0.52, 0, 0, 0),
    ],
    addresses.split_streets: [
        ("1", "High", "A", 1, 1, 1, 2, 1 / 6),
        ("1", "High", "B", 5, 2, 10, 2, 5 / 6),
    ],
}


@pytest.fixture(scope="module")
def village(make_tables):
    return make_tables(**SOURCE_TABLES)


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, village, job):
    assert to_multiset(job(spark, village).collect()) == to_multiset(
        EXPECTED_ROWS_BY_JOB[job]
    )


def test_union_and_erase_metrics_for_drawn_areas(spark, make_tables):
    wkts = [
        polygon_wkt(box(0, 0, 3, 3), box(1, 1, 2, 2)),
        polygon_wkt(box(2, 0, 4, 1)),
        polygon_wkt(box(4, 1, 5, 2)),
        "LINESTRING(-2 1.5,3.5 1.5)",
        "MULTIPOINT(0.5 0.5,-1 1.5,9 9)",
    ]
    data_dir = make_tables(
        drawn_areas=[
            {"area_id": i, "code_postal": "A", "wkt": wkt} for i, wkt in enumerate(wkts)
        ],
        zones=[{"code_iris": "z", "wkt": polygon_wkt(box(1, 1, 4, 2))}],
    )
    assert shape_jobs.union_areas_by_code(spark, data_dir).first()[:-1] == (
        "A",
        5,
        10,
        22,
        3.5,
        1,
    )
    assert shape_jobs.union_all_areas(spark, data_dir).first()[:] == (
        3,
        11,
        10,
        22,
        2,
        1,
        9,
    )
    assert zones.erase_areas_from_zones(spark, data_dir).first()[:-1] == (
        "z",
        3,
        2,
        8,
        False,
    )


def test_first_coordinate_of_feature_follows_wkt_order(spark, make_tables):
    expected_by_wkt = {
        "GEOMETRYCOLLECTION(LINESTRING(1 2,3 4),POINT(9 8))": (1, 2),
        "GEOMETRYCOLLECTION(POINT EMPTY,GEOMETRYCOLLECTION(POLYGON((5 6,7 6,7 7,5 6))),POINT(9 8))": (
            5,
            6,
        ),
        "GEOMETRYCOLLECTION(POINT(9 8),LINESTRING(1 2,3 4))": (9, 8),
        "GEOMETRYCOLLECTION(POINT EMPTY)": (None, None),
    }
    data_dir = make_tables(
        drawn_areas=[
            {"area_id": i, "wkt": wkt} for i, wkt in enumerate(expected_by_wkt)
        ]
    )
    actual_df = (
        shape_jobs.shapes_to_geojson_features(spark, data_dir)
        .orderBy("area_id")
        .select("first_lon", "first_lat")
    )
    assert actual_df.collect() == list(expected_by_wkt.values())


@pytest.mark.parametrize("leaf_pairs", [16, 1])
def test_distances_between_shapes(spark, leaf_pairs):
    wkt_by_key = {
        "moat": polygon_wkt(box(-0.2, -0.2, 0.2, 0.2), box(-0.05, -0.02, 0.05, 0.05)),
        "keep": "POINT(0.001 0)",
        "buried": "POINT(0.12 -0.12)",
        "beyond": "POINT(0 0.246)",
        "road": "LINESTRING(10 0,10.5 0.001)",
        "track": "LINESTRING(10.2007 -0.3,10.2 0.3001)",
        "east": "LINESTRING(179.99 -1,179.99 1)",
        "west": "MULTIPOINT(-179.98 0,50 50)",
        "empty": "POLYGON EMPTY",
        "missing": None,
    }
    actual = find_pairs_within_distance(
        make_shapes_df(spark, wkt_by_key.items()), "key", 5000, leaf_pairs
    ).collect()
    expected_degrees = {
        ("keep", "moat"): 0.02,
        ("buried", "moat"): 0,
        ("road", "track"): 0,
        ("east", "west"): 0.03,
    }
    assert {row[:2]: row[2] / METRES_PER_DEGREE for row in actual} == pytest.approx(
        expected_degrees, rel=1e-8
    )


def test_grouping_merges_star_graph_in_one_iteration_except_overloaded_node(
    spark, monkeypatch
):
    iterations, original_moves = [], grouping._moves
    monkeypatch.setattr(
        grouping,
        "_moves",
        lambda directed_edges, iteration: iterations.append(iteration)
        or original_moves(directed_edges, iteration),
    )
    loads = {"hub": 4, "heavy": 11, "island": 0} | {f"leaf {n}": 0 for n in range(300)}
    edges = [("hub", node, 1.0) for node in loads if node not in ("hub", "island")]
    nodes_df = make_df(spark, loads.items(), "node string, load long")
    actual_df = grouping.group_neighbours(
        nodes_df, make_df(spark, edges, "a string, b string, strength double"), limit=10
    )
    assert sorted(map(len, group_rows(actual_df.collect(), "group").values())) == [
        1,
        1,
        301,
    ] and iterations == [0]
