"""Property-based tests for the kernels, on small grids where shared edges and touching vertices are common."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_type

from arpent.kernels import clipping, delaunay, overlay
from arpent.kernels.arrays import label_components
from arpent.schemas import GEOMETRY, XY
from tests import brute

SHAPE = to_arrow_type(GEOMETRY)
POINTS = pa.list_(to_arrow_type(XY))
hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)

grid_points = st.tuples(st.integers(0, 6), st.integers(0, 6))
grid_rings = st.lists(
    st.lists(grid_points, min_size=3, max_size=6), min_size=1, max_size=3
)
# Decimal steps far from the origin add floating-point error, turning exact coincidences into near misses.
grid_transforms = st.sampled_from(
    [(0, 0, 1), (55.012986, -21.984643, 0.001), (-0.851296, 44.001466, 0.00003)]
)


def transform_rings(rings, transform):
    x0, y0, step = transform
    return [
        [
            (round(x0 + x * step, 6), round(y0 + y * step, 6))
            for x, y in [*ring, ring[0]]
        ]
        for ring in rings
    ]


def make_multipolygon(*polygons):
    coordinates = [
        [[{"x": x, "y": y} for x, y in ring] for ring in polygon]
        for polygon in polygons
    ]
    return {
        "kind": "MultiPolygon",
        "srid": 4326,
        "points": [],
        "lines": [],
        "polygons": coordinates,
    }


def extract_polygons(geom):
    return [
        [[(vertex["x"], vertex["y"]) for vertex in ring] for ring in polygon]
        for polygon in geom["polygons"]
    ]


def rings_in(geom):
    return list(itertools.chain(*extract_polygons(geom)))


def approx_area(area, transform):
    return pytest.approx(area, abs=1e-7 * transform[2] ** 2)


@hypothesis_settings
@given(st.lists(grid_rings, min_size=1, max_size=4), grid_transforms)
def test_union_is_valid_and_preserves_covered_area(polygons, transform):
    polygons = [transform_rings(rings, transform) for rings in polygons]
    union = overlay.union(
        pa.array([[make_multipolygon(rings) for rings in polygons]], pa.list_(SHAPE))
    )
    assert brute.is_valid(extract_polygons(union[0].as_py()))
    assert brute.area(rings_in(union[0].as_py())) == approx_area(
        brute.area(*polygons), transform
    )
    assert overlay.repair(union).to_pylist() == [
        {"geom": union[0].as_py(), "was_valid": True}
    ]


@hypothesis_settings
@given(grid_rings, grid_rings, grid_transforms)
def test_union_of_difference_and_mask_has_no_gaps(target, mask, transform):
    target = make_multipolygon(transform_rings(target, transform))
    mask = make_multipolygon(transform_rings(mask, transform))
    difference = overlay.difference(
        pa.array([target], SHAPE), pa.array([[mask]], pa.list_(SHAPE))
    )[0].as_py()
    assert brute.is_valid(extract_polygons(difference))
    expected = brute.area_by_covering_set([rings_in(target), rings_in(mask)])[
        frozenset({0})
    ]
    assert brute.area(rings_in(difference)) == approx_area(expected, transform)
    direct_union, reassembled = overlay.union(
        pa.array([[target, mask], [difference, mask]], pa.list_(SHAPE))
    ).to_pylist()
    assert brute.perimeter(rings_in(reassembled)) == pytest.approx(
        brute.perimeter(rings_in(direct_union))
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.lists(grid_points, min_size=3, max_size=4), min_size=1, max_size=2),
        min_size=1,
        max_size=2,
    )
)
def test_validity_follows_simple_features_rules(raw_polygons):
    polygons = [transform_rings(rings, (0, 0, 1)) for rings in raw_polygons]
    with_outer_shell = [[brute.box(0, 0, 7, 7), *polygons[0]], *polygons[1:]]
    repaired = overlay.repair(
        pa.array(
            [make_multipolygon(*polygons), make_multipolygon(*with_outer_shell)], SHAPE
        )
    ).to_pylist()
    assert [row["was_valid"] for row in repaired] == [
        brute.is_valid(polygons),
        brute.is_valid(with_outer_shell),
    ]


@hypothesis_settings
@given(grid_rings, grid_transforms)
def test_union_of_tiles_matches_original_shape(rings, transform):
    original = pa.array([make_multipolygon(transform_rings(rings, transform))], SHAPE)
    tile_size = 2.0 ** math.ceil(math.log2(transform[2]))
    tiles = clipping.square_tiles(original, pa.array([tile_size]))[0].as_py()
    for tile in tiles:
        for x, y in itertools.chain(*rings_in(tile["geom"])):
            assert (
                0 <= x / tile_size - tile["tile_x"] <= 1
                and 0 <= y / tile_size - tile["tile_y"] <= 1
            )
    tile_geoms = [make_multipolygon(), *(tile["geom"] for tile in tiles)]
    direct_union, reassembled = map(
        rings_in,
        overlay.union(
            pa.array([original.to_pylist(), tile_geoms], pa.list_(SHAPE))
        ).to_pylist(),
    )
    assert brute.area(reassembled) == approx_area(brute.area(direct_union), transform)
    assert brute.perimeter(reassembled) == pytest.approx(brute.perimeter(direct_union))


@hypothesis_settings
@given(grid_rings, grid_transforms)
def test_interior_points_are_inside_polygons(rings, transform):
    repaired = overlay.repair(
        pa.array(
            [
                make_multipolygon(transform_rings(rings, transform)),
                make_multipolygon([brute.box(0, 0, 1, 1)]),
            ],
            SHAPE,
        )
    )
    polygons = repaired.field("geom").field("polygons").flatten()
    for polygon, point in zip(
        polygons.to_pylist(), overlay.interior_points(polygons).to_pylist(), strict=True
    ):
        assert brute.points_in_rings(
            [(point["x"], point["y"])], rings_in({"polygons": [polygon]})
        ).all()


@hypothesis_settings
@given(st.sets(grid_points, min_size=1, max_size=30))
def test_hulls_of_grid_points_are_valid_and_nested(points):
    point_array = pa.array([sorted(points)], POINTS)
    hulls = delaunay.concave_hulls(point_array, pa.nulls(1), [0, 0.4, 0.8, 1])[
        0
    ].as_py()
    convex_hull = delaunay.convex_hulls(point_array)[0].as_py()
    areas = [round(brute.area(rings_in(hull)), 9) for hull in hulls]
    assert areas == sorted(areas) and areas[-1] == pytest.approx(
        brute.area(rings_in(convex_hull["geom"]))
    )
    assert convex_hull["diameter"] == pytest.approx(
        max(math.dist(a, b) for a in points for b in points)
    )
    assert {hull["kind"] for hull in hulls} == {convex_hull["geom"]["kind"]}
    for rings in filter(None, map(rings_in, hulls)):
        assert brute.is_valid([rings])
        assert (
            brute.points_in_rings(list(points), rings)
            | (brute.distances_to_rings(list(points), rings) < 1e-12)
        ).all()


@pytest.mark.parametrize("seed", range(20))
def test_concave_hull_matches_brute_force(seed):
    points = sorted(
        map(
            tuple,
            np.random.default_rng(seed).normal(44, 0.01, (5 + 2 * seed, 2)).tolist(),
        )
    )
    ratios = [0.1, 0.4, 0.8]
    for ratio, hull in zip(
        ratios,
        delaunay.concave_hulls(pa.array([points], POINTS), pa.nulls(1), ratios)[
            0
        ].as_py(),
    ):
        assert brute.area(rings_in(hull)) == pytest.approx(
            brute.concave_hull_area(points, ratio)
        )


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1, max_size=25)
)
def test_connected_components_are_labelled_by_min_node_id(edges):
    expected = list(range(20))
    for _, (a, b) in itertools.product(range(20), edges):
        expected[a] = expected[b] = min(expected[a], expected[b])
    assert label_components(20, *np.array(edges).T).tolist() == expected
