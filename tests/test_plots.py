"""Tests for the schema of the rows shuffled by the point-in-polygon join."""

from pyspark.sql.types import DoubleType

from arpent.operators.containment import COVER_MARGIN, index_shapes, points_in_polygons
from tests.brute import box, polygon_wkt
from tests.helpers import make_df, make_shapes_df


def test_index_plots_omit_shape_key_and_store_edges_as_doubles(spark):
    index = index_shapes(
        make_shapes_df(spark, [(None, polygon_wkt(box(0, 0, 1, 1)))]),
        "key",
        COVER_MARGIN,
        0,
    )
    points_df = make_df(
        spark, [(0.5, 0.5), (1.0, 0.5), (1.5, 0.5)], "lon double, lat double"
    )
    matches = points_in_polygons(points_df, index, with_rings=True).collect()
    assert sorted(map(tuple, matches)) == [
        (0.5, 0.5, None, False),
        (1.0, 0.5, None, True),
    ]
    assert "key" not in index.plots.columns
    assert {
        field.dataType for field in index.plots.schema["_sides"].dataType.elementType
    } == {DoubleType()}
