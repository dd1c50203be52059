"""Tests for WKT and GeoJSON parsing and serialization. The malformed inputs are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from arpent.functions.geojson import from_geojson, to_feature, to_geojson
from arpent.functions.geometry import geometry_hash
from arpent.functions.wkt import to_wkt
from arpent.queries import shapes as shape_jobs
from arpent.sources.tables import with_geometry
from arpent.storage import materialize
from tests import brute
from tests.helpers import drop_null_rows, make_df, group_rows, make_shapes_df

TRIANGLE = "((0 0,1 0,0 1,0 0))"
NESTED_COLLECTION_WKT = (
    f"GEOMETRYCOLLECTION(POLYGON{TRIANGLE},POINT EMPTY,GEOMETRYCOLLECTION(MULTIPOINT((5 6),EMPTY,(7 8)),"
    "GEOMETRYCOLLECTION EMPTY),LINESTRING(1 2,3 4),POINT(9 9))"
)
NORMALIZED_WKT_BY_INPUT = {
    " point\t( +0.50\n 44. ) ": "POINT(0.5 44)",
    "POINT(1e-7 -1.25E+2)": "POINT(0.0000001 -125)",
    "POINT(.000123 12345678)": "POINT(0.000123 12345678)",
    "POINT(0.12345678901234567 -1e-20)": "POINT(0.123456789012346 0)",
    "POINT(100 -0.0)": "POINT(100 0)",
    "MULTIPOINT (1 2, (3 4) ,5 6)": "MULTIPOINT((1 2),(3 4),(5 6))",
    "MULTIPOINT(1 2)": "MULTIPOINT((1 2))",
    "LineString(1 2 , 1 2)": "LINESTRING(1 2,1 2)",
    "MULTILINESTRING((1 2,3 4),(5 6,7 8))": "MULTILINESTRING((1 2,3 4),(5 6,7 8))",
    "polygon  empty": "POLYGON EMPTY",
    "GEOMETRYCOLLECTION EMPTY": "GEOMETRYCOLLECTION EMPTY",
    "POLYGON ( (0 0,1 0,0 1,0.0 0e0) )": f"POLYGON{TRIANGLE}",
    f"MULTIPOLYGON({TRIANGLE}, EMPTY, {TRIANGLE})": f"MULTIPOLYGON({TRIANGLE},EMPTY,{TRIANGLE})",
    "GEOMETRYCOLLECTION(MULTIPOINT(1 2,3 4),LINESTRING(1 2,3 4))": (
        "GEOMETRYCOLLECTION(MULTIPOINT((1 2),(3 4)),LINESTRING(1 2,3 4))"
    ),
    NESTED_COLLECTION_WKT.lower(): NESTED_COLLECTION_WKT,
}
MALFORMED_WKTS = [
    *(
        "",
        " ",
        "EMPTY",
        "g",
        "POINT",
        "POINTEMPTY",
        "POINT()",
        "POINT(1)",
        "POINT(1 2 3)",
        "POINT Z (1 2 3)",
    ),
    *(
        "POINT(1,2)",
        "POINT(1 2,3 4)",
        "POINT(1 2))",
        "POINT(1 2),POINT(3 4)",
        "POINT(NaN 2)",
        "POINT(1e999 2)",
    ),
    *(
        "POINT(1d 2)",
        "POINT(1.2.3 4)",
        "SRID=4326;POINT(1 2)",
        "CIRCLE(1 2)",
        "MULTI POINT(1 2)",
        "MULTIPOINT(1 2,)",
    ),
    *(
        "LINESTRING(1 2)",
        "LINESTRING((1 2,3 4))",
        "MULTILINESTRING(1 2,3 4)",
        "MULTIPOINT((1 2,3 4))",
    ),
    *(
        "POLYGON((0 0,1 0,0 0))",
        "POLYGON((0 0,1 0,0 1,1 1))",
        "POLYGON((0 0,1 0,0 1,0",
        f"MULTIPOLYGON{TRIANGLE}",
    ),
    *(
        "GEOMETRYCOLLECTION()",
        "GEOMETRYCOLLECTION(POINT(1 2)",
        "GEOMETRYCOLLECTION(EMPTY)",
        f"{NESTED_COLLECTION_WKT},{NESTED_COLLECTION_WKT}",
    ),
]


def test_wkt_normalization_is_canonical_and_idempotent(spark):
    expected = (
        NORMALIZED_WKT_BY_INPUT
        | {wkt: wkt for wkt in NORMALIZED_WKT_BY_INPUT.values()}
        | dict.fromkeys([None, *MALFORMED_WKTS])
    )
    parsed_df = make_shapes_df(spark, zip(expected, expected))
    assert dict(parsed_df.select("key", to_wkt(decimals=15)).collect()) == expected


def test_large_wkt_round_trips_without_precision_loss(spark):
    line = (
        "LINESTRING("
        + ",".join(f"{i / 7 + 0.01} {-i / 3 - 0.01}" for i in range(50_000))
        + ")"
    )
    points = "MULTIPOINT(" + ",".join(f"({i} 0.5)" for i in range(20_000)) + ")"
    assert dict(
        make_shapes_df(spark, [("a", line), ("b", points)])
        .select("key", to_wkt())
        .collect()
    ) == {"a": line, "b": points}


def test_strict_parsing_fails_only_on_malformed_wkt(spark):
    assert (
        with_geometry(
            make_df(spark, [("POINT(1 2)",), (None,)], "wkt string"), strict=True
        ).count()
        == 2
    )
    with pytest.raises(PySparkException, match="Malformed WKT"):
        with_geometry(make_df(spark, [("POINT(1",)], "wkt string"), strict=True).count()


def test_geojson_preserves_collection_order_and_nesting(spark):
    ((geojson,),) = (
        make_shapes_df(spark, [("nested", NESTED_COLLECTION_WKT)])
        .select(to_geojson())
        .collect()
    )
    nested_geometries = [
        {"type": "MultiPoint", "coordinates": [[5, 6], [], [7, 8]]},
        {"type": "GeometryCollection", "geometries": []},
    ]
    assert json.loads(geojson)["geometries"] == [
        {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 1], [0, 0]]]},
        {"type": "Point", "coordinates": []},
        {"type": "GeometryCollection", "geometries": nested_geometries},
        {"type": "LineString", "coordinates": [[1, 2], [3, 4]]},
        {"type": "Point", "coordinates": [9, 9]},
    ]


def test_features_include_explicit_nulls_and_round_to_nine_decimals(spark):
    features_df = make_shapes_df(
        spark, [(None, None), (' "é\\\n', "POINT(0.1234567896 1e-12)")]
    ).select("key", to_feature(["key"]))
    for key, geojson in features_df.collect():
        geometry = key and {"type": "Point", "coordinates": [0.12345679, 0]}
        assert json.loads(geojson) == {
            "type": "Feature",
            "geometry": geometry,
            "properties": {"key": key},
        }


def test_geojson_round_trips(spark):
    flat_wkts = [
        wkt
        for wkt in NORMALIZED_WKT_BY_INPUT.values()
        if "COLLECTION(" not in wkt and ",EMPTY" not in wkt
    ]
    flat_wkts.append(
        f"GEOMETRYCOLLECTION(POINT(1 2),LINESTRING(1 2,3 4),POLYGON{TRIANGLE})"
    )
    serialized_rows = (
        make_shapes_df(spark, zip(flat_wkts, flat_wkts))
        .select("key", to_geojson(decimals=None))
        .collect()
    )
    malformed_geojson = [
        "{",
        '{"type":"Circle"}',
        '{"type":"Polygon","coordinates":[[1,2]]}',
        '{"type":"Point","coordinates":[1]}',
    ]
    geojson_df = make_df(
        spark,
        serialized_rows + [(None, geojson) for geojson in malformed_geojson],
        "key string, text string",
    )
    for expected, actual in (
        materialize(geojson_df.withColumn("geom", from_geojson("text")))
        .select("key", to_wkt())
        .collect()
    ):
        assert actual == expected


def test_geometry_hash_distinguishes_shapes_with_same_vertices(spark):
    ring = TRIANGLE[1:-1]
    wkts = [
        f"MULTIPOLYGON(({ring},{ring}))",
        f"MULTIPOLYGON(({ring}),({ring}))",
        f"MULTILINESTRING({ring},{ring})",
        None,
    ]
    assert make_shapes_df(spark, zip(wkts * 2, wkts * 2)).select(
        geometry_hash()
    ).distinct().count() == len(wkts)


def test_drawn_areas_are_consistent_across_formats(table, result):
    jobs = (
        shape_jobs.parse_wkt_shapes,
        shape_jobs.shapes_to_wkt,
        shape_jobs.shapes_to_geojson_features,
    )
    job_results = [group_rows(rows, "area_id") for rows in map(result, jobs)]
    for area in table("drawn_areas"):
        (parsed,), (normalized,), (feature,) = (
            rows_by_area[area["area_id"]] for rows_by_area in job_results
        )
        shape = brute.parse_wkt(area["wkt"])
        assert (
            brute.parse_wkt(normalized["wkt_geom"])
            == json.loads(feature["feature"])["geometry"]
            == shape
        )
        if shape is None:
            assert set(parsed.values()) == {
                area["area_id"],
                "null" if area["wkt"] is None else "malformed",
                None,
            }
            continue
        vertices, polygons = brute.parse_vertices(area["wkt"]), brute.parse_polygons(
            area["wkt"]
        )
        extent = [
            agg_func(axis) for agg_func in (min, max) for axis in zip(*vertices)
        ] or [None] * 4
        assert (parsed["status"], parsed["kind"]) == (
            "ok" if vertices else "empty",
            shape["type"],
        )
        assert list(parsed.values())[5:] == [
            len(polygons),
            sum(map(len, polygons)) - len(polygons),
            len(vertices),
            *extent,
        ]
        assert list(feature.values())[2:6] == [
            shape["type"],
            len(vertices),
            *(vertices or [(None, None)])[0],
        ]


def test_builds_one_complete_feature_collection_per_department(result):
    features = [
        row | {"department": row["code_postal"] and row["code_postal"][:2]}
        for row in result(shape_jobs.shapes_to_geojson_features)
    ]
    features_by_department = group_rows(features, "department")
    assert len(result(shape_jobs.department_feature_collections)) == len(
        features_by_department
    )
    for row in result(shape_jobs.department_feature_collections):
        expected_features, collection = features_by_department[
            row["department"]
        ], json.loads(row["collection"])
        features_with_geometry, features_by_code = drop_null_rows(
            expected_features, "vertices"
        ), group_rows(drop_null_rows(expected_features, "code_postal"), "code_postal")
        assert sorted(map(str, collection["features"])) == sorted(
            str(json.loads(feature["feature"])) for feature in expected_features
        )
        assert tuple(row.values())[1:5] == (
            len(expected_features),
            len(expected_features) - len(features_with_geometry),
            len(features_by_code),
            sum(feature["vertices"] for feature in features_with_geometry),
        )
