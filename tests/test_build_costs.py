"""Test that large builds avoid unnecessary per-address and per-vertex work. The malformed WKT is synthetic."""

import gzip
import itertools
import math
import re

import pytest

from arpent.functions import wkt
from arpent.functions.geometry import make_point, make_rectangle
from arpent.operators import containment
from arpent.operators.containment import index_shapes, points_in_polygons
from arpent.plans.loading import SOURCE_TABLES, write_source_files
from tests import brute
from tests.helpers import to_multiset, make_df, get_query_plan, make_shapes_df

RING = "(0 0,4.25 -0.5,04. 4,0 0)"
SIMPLE_WKTS = [
    f"POLYGON({RING})",
    f"POLYGON ({RING},{RING})".replace(",", ", "),
    f"MULTIPOLYGON(({RING}))",
    f"MULTIPOLYGON (({RING},{RING}), ({RING}))",
]
MALFORMED_WKTS = [
    "POLYGON((0 0,1 1,0 0))",
    "POLYGON((0 0,1 0,1 1,0 1))",
    "POLYGON((0 0,1 0 0,1 1,0 0))",
    "POLYGON((0 0,1.2.3 0,1 1,0 0))",
    f"POLYGON({RING}))",
    f"POLYGON(({RING}))",
    f"POLYGON({RING},)",
    f"POLYGON({RING})\nx",
    f"MULTIPOLYGON({RING})",
]


def parse_wkts(spark, wkts):
    return [
        geom
        for (geom,) in make_df(spark, [*zip(wkts)], "text string")
        .select(wkt.from_wkt("text"))
        .collect()
    ]


def test_simple_polygon_wkt_is_parsed_without_normalization(spark, monkeypatch):
    expected = parse_wkts(spark, map(str.lower, SIMPLE_WKTS))
    assert all(expected) and not any(parse_wkts(spark, MALFORMED_WKTS))
    monkeypatch.setattr(wkt, "_tidy_sql", lambda text: "''")
    assert parse_wkts(spark, SIMPLE_WKTS) == expected


def test_short_and_long_numbers_are_rounded_consistently(spark):
    expected_text = {
        1.25: "1.25",
        1.2345: "1.235",
        -1.125: "-1.125",
        3.0: "3",
        0.9996: "1",
        9e-4: "0.001",
        1e7: "10000000",
    }
    points_df = make_df(spark, [*zip(expected_text)], "x double").select(
        "x", make_point("x", "0D").alias("geom")
    )
    actual = dict(points_df.select("x", wkt.to_wkt(decimals=3)).collect())
    assert actual == {
        number: f"POINT({digits} 0)" for number, digits in expected_text.items()
    }


@pytest.mark.parametrize(("span", "levels"), [(0.26, [-1]), (7.0, [-1, 0])])
def test_single_large_shape_adds_grid_level_only_when_needed(spark, span, levels):
    bounds_df = spark.range(1000).selectExpr(
        "id", "id / 10 AS x", f"IF(id = 0, {span}D, 0.05D) AS span"
    )
    squares_df = bounds_df.select(
        "id", make_rectangle("x", "0D", "x + span", "span").alias("geom")
    )
    index = index_shapes(squares_df, "id", broadcast_entries=0)
    points_df = make_df(
        spark,
        [(0.12, 0.01), (0.255, 0.255), (9.02, 0.01), (9.07, 0.01)],
        "lon double, lat double",
    )
    assert index.levels == levels
    assert to_multiset(points_in_polygons(points_df, index).collect()) == to_multiset(
        [(0.12, 0.01, 0), (0.12, 0.01, 1), (0.255, 0.255, 0), (9.02, 0.01, 90)]
    )


def test_containment_uses_single_hash_join_key_and_handles_collisions(
    spark, monkeypatch
):
    original_plot_sql = containment._plot_sql
    monkeypatch.setattr(
        containment,
        "_plot_sql",
        lambda *key_parts: [
            f"({key_parts[1]}) % 2 AS _hash",
            original_plot_sql(*key_parts)[1],
        ],
    )
    star = [
        (
            (3 + i % 2) * math.cos(i * math.pi / 30),
            (3 + i % 2) * math.sin(i * math.pi / 30),
        )
        for i in range(60)
    ]
    rings = [[*star, star[0]]]
    points = [
        *star,
        *itertools.product([i / 5 + 0.01 for i in range(-21, 21)], repeat=2),
    ]
    index = index_shapes(
        make_shapes_df(spark, [("k", brute.polygon_wkt(*rings))]),
        "key",
        broadcast_entries=0,
    )
    actual_df = points_in_polygons(
        make_df(spark, points, "lon double, lat double"), index
    ).drop("key")
    assert to_multiset(actual_df.collect()) == to_multiset(
        itertools.compress(points, brute.points_in_rings(points, rings))
    )
    assert re.search(r"Left keys \[1\]: \[_hash#", get_query_plan(actual_df))
    min_segments, max_segments = index.plots.selectExpr(
        "min(size(_sides))", "max(size(_sides))"
    ).first()
    assert min_segments < containment._UNROLLED_SEGMENTS < max_segments


def test_large_partition_is_written_to_multiple_gzip_files(spark, tmp_path):
    tables = dict.fromkeys(SOURCE_TABLES, spark.range(1)) | {
        "addresses": spark.range(300_000, numPartitions=1)
    }
    write_source_files(tables, str(tmp_path))
    files = [
        gzip.decompress(file.read_bytes()).split()
        for file in (tmp_path / "addresses.csv").glob("part-*")
    ]
    assert len(files) > 1 and {lines[0] for lines in files} == {b"id"}
    assert sorted(int(line) for lines in files for line in lines[1:]) == [
        *range(300_000)
    ]
