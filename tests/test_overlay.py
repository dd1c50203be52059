"""Tests for union, erase and layer-wide overlays. Small capacities force the code paths used for dense data."""

import itertools
import math

import numpy as np
import pytest

from arpent.functions.geometry import (
    area,
    hole_count,
    line_length,
    perimeter,
    polygon_count,
)
from arpent.functions.validity import is_definitely_valid
from arpent.kernels import overlay as overlay_kernels
from arpent.operators import overlay
from arpent.operators.adjacency import (
    extract_boundary_segments,
    find_shared_borders,
    propagate_labels,
)
from arpent.operators.box_join import box_join
from arpent.operators.components import connected_components
from arpent.operators.coverage import (
    find_enclosed_gaps,
    find_overlaps,
    shared_ground,
    tiled_union,
)
from arpent.operators.overlay import (
    dissolve,
    erase,
    collect_shapes_by_key,
    repair_polygons,
    union_by_key,
)
from arpent.operators.simplify import simplify_layer
from arpent.operators.territories import split_by_nearest_site
from arpent.plans.cleaning import clean_coverage
from tests import brute
from tests.brute import box, polygon_wkt
from tests.helpers import (
    assert_voronoi_region,
    assert_region,
    to_multiset,
    make_df,
    approx_or_none,
    make_shapes_df,
    compute_overlap_areas,
    texts,
)


def make_square_wkt(x, y, size=1):
    return polygon_wkt(box(x, y, x + size, y + size))


def make_random_triangles(count, extent, seed=0):
    rng = np.random.default_rng(seed)
    vertices = (
        (rng.uniform(-extent, extent, (count, 1, 2)) + rng.uniform(0, 1, (count, 3, 2)))
        .round(2)
        .tolist()
    )
    return [polygon_wkt([*triangle, triangle[0]]) for triangle in vertices]


def measures(df, *keys):
    return to_multiset(
        df.select(*keys, area(), perimeter(), polygon_count(), hole_count()).collect()
    )


@pytest.mark.parametrize("unite", [union_by_key, dissolve])
def test_union_merges_shapes_by_key(spark, unite):
    groups = {
        "ring": [
            make_square_wkt(x, y)
            for x in range(3)
            for y in range(3)
            if (x, y) != (1, 1)
        ],
        "corner": [make_square_wkt(0, 0), make_square_wkt(1, 1)],
        "overlap": [
            make_square_wkt(0, 0, 2),
            make_square_wkt(1, 1, 2),
            make_square_wkt(1, 1, 2),
            None,
        ],
        "unequal vertices": [
            "POLYGON((0 0,3 4,0 4,0 0))",
            "POLYGON((0 0,0.3 0.4,3 4,3 0,0 0))",
        ],
        "empty": ["POLYGON EMPTY", None],
        None: [None],
    }
    union_df = unite(
        make_shapes_df(
            spark, [(key, wkt) for key, wkts in groups.items() for wkt in wkts]
        ),
        ["key"],
    )
    expected = [
        (8, 16, 1, 1),
        (2, 8, 2, 0),
        (7, 12, 1, 0),
        (12, 14, 1, 0),
        (0, 0, 0, 0),
        (None,) * 4,
    ]
    assert measures(union_df, "key") == to_multiset(
        (key, *values) for key, values in zip(groups, expected)
    )


def test_union_keeps_only_uncovered_lines_and_points(spark):
    wkts = [
        "POLYGON((0 0,2 0,2 2,8.5 8.5,2 2,0 2,0 0))",
        "MULTILINESTRING((-1 1,4 1),(3 1,5 1),(0 0,0 3))",
        "MULTIPOINT(1 1.5,2 0.5,3.5 1,5 1,9 9,9 9,8 8)",
    ]
    union_df = union_by_key(
        make_shapes_df(spark, zip("kkk", wkts)), ["key"]
    ).withColumn("length", line_length())
    assert texts(union_df, "length") == [
        (
            5,
            "GEOMETRYCOLLECTION(POINT(8 8),POINT(9 9),LINESTRING(-1 1,0 1),LINESTRING(2 1,3 1,3.5 1,4 1),"
            "LINESTRING(4 1,5 1),LINESTRING(0 2,0 3),POLYGON((0 0,2 0,2 0.5,2 1,2 2,0 2,0 1,0 0)))",
        )
    ]


def test_union_of_hot_key_respects_fan_in(spark):
    wkts = [
        *make_random_triangles(150, 2),
        *[make_square_wkt(0, 0)] * 100,
        None,
        "POLYGON EMPTY",
    ]
    shapes_df = make_shapes_df(
        spark, [("calm", make_square_wkt(5, 5)), *((None, wkt) for wkt in wkts)]
    )
    assert (
        collect_shapes_by_key(shapes_df, ["key"], fan_in=12)
        .selectExpr("max(size(parts))")
        .first()[0]
        <= 12
    )
    unions = dict(texts(union_by_key(shapes_df, ["key"], fan_in=12), "key"))
    assert_region(unions[None], wkts)
    assert_region(unions["calm"], [make_square_wkt(5, 5)])


def test_union_reduces_by_fan_in_with_more_partitions_than_shapes(
    spark, configure, uncoalesced, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "40"})
    rows_per_round = []
    with_blocks = overlay.with_blocks
    monkeypatch.setattr(
        overlay,
        "with_blocks",
        lambda df, *args: rows_per_round.append(df.count()) or with_blocks(df, *args),
    )
    shapes_df = make_shapes_df(
        spark, [("k", make_square_wkt(n % 6, n // 6)) for n in range(30)]
    )
    assert measures(union_by_key(shapes_df, ["key"], fan_in=4)) == to_multiset(
        [(30, 22, 1, 0)]
    )
    assert rows_per_round == [30, 8]


def test_disjoint_polygons_are_overlaid_only_once(spark, watch):
    wkts = [
        *(make_square_wkt(2 * (n % 20), 2 * (n // 20)) for n in range(400)),
        "LINESTRING(0.5 0.5,0.5 50)",
    ]
    get_polygon_counts = watch(
        overlay_kernels,
        "union",
        lambda parts: sum(len(part["polygons"]) for part in parts),
    )
    union_df = union_by_key(
        make_shapes_df(spark, [("k", wkt) for wkt in wkts]), ["key"], fan_in=32
    )
    assert union_df.select(
        "geom.kind", area(), polygon_count(), line_length()
    ).collect() == [("GeometryCollection", 400, 400, 30)]
    assert max(get_polygon_counts()) <= 32


def test_shapes_with_many_vertices_are_collected_in_smaller_batches(spark):
    def make_disc_wkt(x):
        return polygon_wkt(
            [
                (x + math.cos(step / 300), math.sin(step / 300))
                for step in [*range(1880), 0]
            ]
        )

    shapes_df = make_shapes_df(
        spark,
        [
            row
            for n in range(8)
            for row in (
                ("discs", make_disc_wkt(3 * n)),
                ("squares", make_square_wkt(3 * n, 0)),
            )
        ],
    )
    collected_df = collect_shapes_by_key(shapes_df, ["key"], fan_in=16)
    assert dict(collected_df.selectExpr("key", "size(parts)").collect()) == {
        "discs": 2,
        "squares": 8,
    }


def test_dissolve_does_not_send_valid_shapes_or_shared_borders_to_python(spark, watch):
    get_repair_calls = watch(overlay_kernels, "repair", lambda _: 1)
    get_trace_sizes = watch(overlay_kernels, "trace", len)
    grid = [
        ("grid", polygon_wkt(box(x, y, x + 1, y + 1)[:: (-1) ** x]))
        for x in range(10)
        for y in range(10)
    ]
    shapes_df = make_shapes_df(
        spark, [*grid, ("bow tie", "POLYGON((0 0,3 4,3 0,0 4,0 0))")]
    )
    assert measures(dissolve(shapes_df, ["key"]), "key") == to_multiset(
        [("grid", 100, 40, 1, 0), ("bow tie", 6, 18, 2, 0)]
    )
    assert get_repair_calls() == [1] and sorted(get_trace_sizes()) == [6, 40]


def test_dissolve_of_hot_key_counts_overlaps_and_duplicates_once(spark):
    wkts = [
        *make_random_triangles(60, 2),
        *[make_square_wkt(0, 0)] * 30,
        polygon_wkt(box(5, 5, 9, 9), box(6, 6, 7, 7)),
        None,
    ]
    ((dissolved_wkt,),) = texts(
        dissolve(
            make_shapes_df(spark, [("k", wkt) for wkt in wkts]), ["key"], fan_in=12
        )
    )
    assert_region(dissolved_wkt, wkts)


def test_is_definitely_valid_has_no_false_positives(spark):
    rng = np.random.default_rng(11)

    def make_random_ring():
        vertices = rng.integers(0, 12, 2) + rng.integers(
            0, rng.choice([3, 16]), (rng.integers(3, 6), 2)
        )
        return f"({','.join(f'{x / 4} {y / 4}' for x, y in [*vertices, vertices[0]])})"

    def make_concentric_rings(*sizes):
        return polygon_wkt(
            *(box(-size, -size, size, size) for size in sizes)
        ).removeprefix("POLYGON")

    random_wkts = [
        f"MULTIPOLYGON(({separator.join(make_random_ring() for _ in range(ring_count))}))"
        for separator, ring_count in itertools.product((",", "),("), [1, 2] * 400)
    ]
    spiral = [
        (angle * math.cos(angle), angle * math.sin(angle))
        for angle in np.arange(3, 30, 0.1)
    ]
    spiral_ring = [
        *spiral,
        *((0.9 * x, 0.9 * y) for x, y in reversed(spiral)),
        spiral[0],
    ]
    known_cases = {
        polygon_wkt(spiral_ring): True,
        polygon_wkt([*spiral_ring[:200], (0.0, 0.0), *spiral_ring[200:]]): False,
        f"POLYGON{make_concentric_rings(3, 2)}": True,
        f"POLYGON{make_concentric_rings(2, 3)}": False,
        f"POLYGON{make_concentric_rings(3, 2, 1)}": False,
        f"MULTIPOLYGON({make_concentric_rings(3)},{make_concentric_rings(2)})": False,
    }
    wkts = [*random_wkts, *known_cases]
    validity_by_wkt = dict(
        make_shapes_df(spark, zip(wkts, wkts))
        .select("key", is_definitely_valid())
        .collect()
    )
    assert {wkt: validity_by_wkt[wkt] for wkt in known_cases} == known_cases
    accepted_wkts = set(filter(validity_by_wkt.get, random_wkts))
    valid_wkts = {
        wkt for wkt in random_wkts if brute.is_valid(brute.parse_polygons(wkt))
    }
    assert accepted_wkts <= valid_wkts and len(accepted_wkts) > 0.9 * len(valid_wkts)


def test_repair_fixes_invalid_polygons_and_is_idempotent(spark):
    cases = {
        "POLYGON((0 0,2 2,2 0,0 2,0 0))": (False, 2, 2, 0),
        "POLYGON((0 0,2 0,5 0,2 0,2 2,0 2,0 0))": (False, 4, 1, 0),
        "POLYGON((0 0,4 0,4 4,0 4,0 0,1 2,2 1,0 0))": (False, 14.5, 1, 1),
        "POLYGON((0 0,4 0,4 4,0 4,0 0),(0 0,1 2,2 1,0 0))": (True, 14.5, 1, 1),
        "POLYGON((0 0,0 1,0 1,1 1,1 0,0 0))": (True, 1, 1, 0),
        polygon_wkt(box(0, 0, 1, 1), box(2, 2, 3, 3)): (False, 2, 2, 0),
        "POLYGON((1 1,1 1,1 1,1 1))": (False, 0, 0, 0),
        "MULTIPOLYGON EMPTY": (True, 0, 0, 0),
        None: (None,) * 4,
    }
    repaired_df = repair_polygons(make_shapes_df(spark, zip(cases, cases)))
    assert {
        row[0]: row[1:]
        for row in repaired_df.select(
            "key", "was_valid", area(), polygon_count(), hole_count()
        ).collect()
    } == cases
    assert to_multiset(texts(repair_polygons(repaired_df), "key")) == to_multiset(
        texts(repaired_df, "key")
    )


def test_erase_subtracts_masks_from_targets(spark):
    targets_df = make_shapes_df(
        spark,
        [
            ("holed", make_square_wkt(0, 0, 4)),
            ("covered", make_square_wkt(1, 1)),
            ("touched", make_square_wkt(2, 1)),
            ("missing", None),
        ]
        * 2,
    )
    masks_df = make_shapes_df(
        spark,
        zip(
            "abcd",
            [make_square_wkt(1, 1), "LINESTRING(0 0,9 9)", "POLYGON EMPTY", None],
        ),
    )
    expected = [
        ("holed", 15, 20, 1, 1),
        ("covered", 0, 0, 0, 0),
        ("touched", 1, 4, 1, 0),
        ("missing", *[None] * 4),
    ]
    assert measures(erase(targets_df, masks_df), "key") == to_multiset(expected * 2)
    assert measures(erase(targets_df, masks_df.limit(0)), "key") == measures(
        targets_df, "key"
    )


def test_erase_handles_scattered_overlapping_and_high_vertex_masks(spark):
    circle = [
        (round(3 + 2 * math.cos(step / 32), 6), round(2 * math.sin(step / 32), 6))
        for step in [*range(200), 0]
    ]
    masks = [
        *make_random_triangles(80, 3),
        *make_random_triangles(40, 0),
        polygon_wkt(circle),
    ]
    targets = [make_square_wkt(-3, -3, 6), make_square_wkt(3, 0), make_square_wkt(4, 1)]
    erased_df = erase(
        make_shapes_df(spark, zip(targets, targets)),
        make_shapes_df(spark, zip(masks, masks)),
        fan_in=20,
        mask_vertices=40,
    )
    for target, remainder in texts(erased_df, "key"):
        assert_region(remainder, [target], masks)


def test_tiled_overlays_match_untiled_results(spark):
    wkts = [
        *make_random_triangles(90, 2, seed=1),
        *(make_square_wkt(x, y) for x in (4, 5) for y in (0, 1)),
    ]
    shapes_df = make_shapes_df(
        spark, [(str(n % 30), wkt) for n, wkt in enumerate(wkts)]
    )
    ((untiled_wkt,),) = texts(
        union_by_key(shapes_df.selectExpr("1 AS key", "geom"), ["key"])
    )
    expected = sorted(
        (brute.area(rings), brute.perimeter(rings), len(rings) - 1)
        for rings in brute.parse_polygons(untiled_wkt)
    )
    tiled = tiled_union(shapes_df, size=1, capacity=12)
    for actual_df in (
        tiled.polygons().select(area(), perimeter(), hole_count()),
        tiled.measures().drop("component"),
    ):
        assert sorted(map(tuple, actual_df.collect())) == approx_or_none(expected)
    overlap_areas = compute_overlap_areas(
        (str(n % 30), wkt) for n, wkt in enumerate(wkts)
    )
    assert {
        row[:2]: row[2:]
        for row in find_overlaps(shapes_df, "key", size=1, capacity=12).collect()
    } == {
        (a, b): approx_or_none(
            (overlap, overlap / overlap_areas[a, a], overlap / overlap_areas[b, b])
        )
        for (a, b), overlap in overlap_areas.items()
        if a < b and overlap > 1e-12
    }


def test_oversized_polygon_is_measured_without_merging_tiles(spark):
    # Hole cases: inside a tile, across a tile corner, touching the shell, touching each other, vertex on a tile edge.
    holes = [
        box(0.5, 0.5, 1, 1),
        box(3, 3, 5, 5),
        [(0, 6), (1, 7), (3, 6.5), (0, 6)],
        box(5, 5, 7, 7),
    ]
    holes += [box(6, 0.5, 7, 1.5), [(6, 1), (5, 0.5), (5, 1.5), (6, 1)]]
    wkt = polygon_wkt(box(0, 0, 8, 8), *holes)
    tiled = tiled_union(make_shapes_df(spark, [("k", wkt)]), size=2)
    rings = brute.rings_of(wkt)
    assert tiled.measures().drop("component").first()[:] == approx_or_none(
        (brute.area(rings), brute.perimeter(rings), 6)
    )
    piece_areas = [
        piece_area
        for (piece_area,) in tiled.polygons(max_vertices=50).select(area()).collect()
    ]
    assert max(piece_areas) <= 4 and sum(piece_areas) == approx_or_none(
        brute.area(rings)
    )


def test_many_overlapping_owners_are_overlaid_in_blocks(spark, watch):
    owner_shapes = [
        (f"{n:02}", make_square_wkt(-n / 64, -n / 128, 1 + n / 32)) for n in range(48)
    ]
    get_input_sizes = watch(overlay_kernels, "shared_ground", len)
    actual = shared_ground(
        make_shapes_df(spark, owner_shapes).selectExpr("key AS owner", "geom"),
        size=1,
        fan_in=6,
    ).collect()
    expected = {
        pair: overlap
        for pair, overlap in compute_overlap_areas(owner_shapes).items()
        if pair[0] <= pair[1]
    }
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected)
    assert max(get_input_sizes()) <= 24


def test_clean_coverage_fills_sliver_but_keeps_elongated_hole(spark):
    land_wkt = polygon_wkt(
        box(0, 0, 1, 1), box(0.1, 0.1, 0.3, 0.12), box(0.1, 0.6, 0.9, 0.60001)
    )
    (row,) = (
        clean_coverage(make_shapes_df(spark, [("land", land_wkt)]), "key")
        .select("slivers_filled", area())
        .collect()
    )
    assert row[:] == (1, approx_or_none(1 - 0.2 * 0.02))


def test_shared_areas_do_not_double_count_overlaps_within_an_owner(spark):
    triangles = make_random_triangles(60, 0)
    square = make_square_wkt(0.5, 0.5)
    shapes_df = make_shapes_df(
        spark, [("other", square), *(("pile", wkt) for wkt in triangles)]
    ).selectExpr("key AS owner", "geom")
    overlap_areas = compute_overlap_areas(
        [("other", square), *(("pile", wkt) for wkt in triangles)]
    )
    expected = {
        pair: overlap for pair, overlap in overlap_areas.items() if pair[0] <= pair[1]
    }
    actual = {
        row[:2]: row[2] for row in shared_ground(shapes_df, size=2, fan_in=20).collect()
    }
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(("size", "capacity"), [(1, 1000), (16, 8)])
def test_gaps_are_enclosed_areas_excluding_islands(spark, size, capacity):
    hole_with_island = [
        polygon_wkt(box(0, 0, 10, 10), box(1, 1, 9, 9)),
        polygon_wkt(box(3, 3, 6, 6), box(4.25, 4.25, 4.75, 4.75)),
    ]
    corner_touching = [
        make_square_wkt(21, 0),
        make_square_wkt(20, 1),
        make_square_wkt(22, 1),
        make_square_wkt(21, 2),
    ]
    open_concavity = [
        "POLYGON((30 0,39 0,39 9,32 9,32 8,38 8,38 1,31 1,31 9,30 9,30 0))"
    ]
    gaps_df = find_enclosed_gaps(
        make_shapes_df(
            spark,
            zip(
                itertools.repeat("k"),
                [*hole_with_island, *corner_touching, *open_concavity, None],
            ),
        ),
        size,
        capacity,
    )
    assert measures(gaps_df) == to_multiset(
        [(55, 44, 1, 1), (0.25, 2, 1, 0), (1, 4, 1, 0)]
    )


def test_box_join_finds_each_pair_once(spark):
    rng = np.random.default_rng(2)
    corners = rng.integers(-20, 20, (200, 2)) / 4
    sizes = rng.choice([0, 0.01, 0.25, 1, 30], (200, 2))
    boxes = [
        (n, tuple(bounds))
        for n, bounds in enumerate(np.hstack((corners, corners + sizes)).tolist())
    ]
    boxes_df = make_df(
        spark,
        boxes,
        "a int, box struct<min_x:double,min_y:double,max_x:double,max_y:double>",
    )
    assert to_multiset(
        box_join(
            boxes_df.filter("a < 90"),
            boxes_df.filter("a >= 90").withColumnRenamed("a", "b"),
        ).collect()
    ) == to_multiset(
        (a, b)
        for a, p in boxes[:90]
        for b, q in boxes[90:]
        if p[0] <= q[2] and q[0] <= p[2] and p[1] <= q[3] and q[1] <= p[3]
    )


def test_shared_borders_do_not_require_shared_vertices(spark):
    layer = {
        "a": "POLYGON((0 0,3 4,0 4,0 0))",
        "b": "POLYGON((0.3 0.4,1.5 2,3 0,0.3 0.4))",
        "c": make_square_wkt(3, 4),
        "d": make_square_wkt(-1, 3, 2),
    }
    assert to_multiset(
        find_shared_borders(
            extract_boundary_segments(make_shapes_df(spark, layer.items()), "key")
        ).collect()
    ) == to_multiset([("a", "b", 2)])


def test_densified_straight_border_is_measured_without_pairing_all_segments(spark):
    def interpolate_border(segment_count):
        return [
            (0.003 * step / segment_count, 0.004 * step / segment_count)
            for step in range(segment_count + 1)
        ]

    layer = {
        "a": [*interpolate_border(30_000), (0, 0.004), (0.0, 0.0)],
        "b": [*interpolate_border(20_011), (0.003, 0), (0.0, 0.0)],
    }
    shapes_df = make_shapes_df(
        spark, [(key, polygon_wkt(ring)) for key, ring in layer.items()]
    )
    assert find_shared_borders(
        extract_boundary_segments(shapes_df, "key")
    ).collect() == [("a", "b", approx_or_none(0.005))]


def test_connected_components_of_graph_too_large_for_one_task(spark):
    shuffled_nodes = np.random.default_rng(3).permutation(300).tolist()
    edges = [
        *itertools.pairwise(shuffled_nodes),
        *((999, n) for n in range(400, 600)),
        (700, 700),
    ]
    components_df = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), links_per_task=100
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        shuffled_nodes, 0
    ) | dict.fromkeys([*range(400, 600), 999], 400) | {700: 700}


def test_labels_propagate_from_both_ends_of_a_chain(spark):
    nodes_df = make_df(
        spark,
        [*zip("abcdefgz", ["Y", None, None, None, None, None, "X", None])],
        "node string, label string",
    )
    propagated_df = propagate_labels(
        nodes_df,
        make_df(spark, list(itertools.pairwise("abcdefg")), "a string, b string"),
    )
    assert to_multiset(propagated_df.collect()) == to_multiset(
        [*zip("bcdef", "YYXXX", [1, 2, 3, 2, 1], [1] * 5), ("z", None, None, None)]
    )


@pytest.mark.parametrize("capacity", [1000, 60])
def test_voronoi_regions_of_lattice_and_random_sites(spark, capacity):
    region = polygon_wkt(box(-0.5, -0.5, 6.5, 6.5), box(2.2, 2.2, 2.8, 2.8))
    rng = np.random.default_rng(4)
    coordinates = [
        *itertools.product(map(float, range(7)), repeat=2),
        *map(tuple, rng.uniform(4, 5, (150, 2)).tolist()),
    ]
    sites = dict(zip(coordinates, rng.choice(list("ABC"), len(coordinates)).tolist()))
    sites_df = make_df(
        spark,
        [("k", *point, label) for point, label in sites.items()],
        "key string, lon double, lat double, label string",
    )
    wkt_by_label = dict(
        texts(
            split_by_nearest_site(
                make_shapes_df(spark, [("k", region)]), sites_df, "key", capacity
            ),
            "label",
        )
    )
    assert sum(
        brute.area(brute.rings_of(wkt)) for wkt in wkt_by_label.values()
    ) == approx_or_none(49 - 0.36)
    for label, wkt in wkt_by_label.items():
        assert_voronoi_region(wkt, label, sites)


def test_simplify_preserves_islands_and_shared_borders(spark):
    zigzag_border = [(10 + 0.2 * (y % 2), y) for y in range(11)]
    layer = {
        "west": polygon_wkt(
            [(0, 0), (5, -0.9), *zigzag_border, (0, 10), (0, 0)],
            box(4.9, -0.5, 5.1, -0.3),
        ),
        "east": polygon_wkt(
            [(10.1, 0.5), *zigzag_border[1:], (20, 10), (20, 0.5), (10.1, 0.5)]
        ),
        "speck": polygon_wkt(box(4.9, -0.5, 5.1, -0.3)),
    }
    simplified = dict(
        texts(
            simplify_layer(make_shapes_df(spark, layer.items()), "key", tolerance=1),
            "key",
        )
    )
    assert all(brute.is_valid(brute.parse_polygons(wkt)) for wkt in simplified.values())
    edges = {
        key: set(map(frozenset, brute.ring_edges(brute.rings_of(wkt))))
        for key, wkt in simplified.items()
    }
    assert edges["west"] & edges["east"] == {frozenset({(10.1, 0.5), (10, 10)})}
    assert edges["speck"] < edges["west"]
