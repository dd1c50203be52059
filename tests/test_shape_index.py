"""Tests for the cost of building and reusing the spatial index of a large layer."""

from dataclasses import replace

from arpent.functions.geometry import make_rectangle
from arpent.operators import containment
from tests.helpers import make_df, get_query_plan


def make_squares_df(spark):
    return spark.range(20).select(
        "id", make_rectangle("double(id)", "0D", "id + 1D", "1D").alias("geom")
    )


def test_skips_detailed_entry_count_when_edge_count_exceeds_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.delattr(containment, "_entries_sql")
    assert (
        containment.index_shapes(
            make_squares_df(spark), "id", broadcast_entries=79
        ).join_strategy
        == "merge"
    )


def test_materialized_index_uses_bucketed_join(spark):
    index = containment.index_shapes(
        make_squares_df(spark), "id", broadcast_entries=0
    ).materialized()
    points_df = spark.range(25).selectExpr("id + 0.5D AS lon", "0.5D AS lat")
    matched_df = containment.points_in_polygons(points_df, index)
    assert sorted(map(tuple, matched_df.collect())) == [
        (n + 0.5, 0.5, n) for n in range(20)
    ]
    assert "Bucketed: true" in get_query_plan(
        matched_df
    ) and not spark.catalog.listTables(pattern="arpent_*")


def test_find_candidate_shapes_does_not_read_index_plots(spark):
    index = replace(
        containment.index_shapes(make_squares_df(spark), "id", broadcast_entries=0),
        plots=None,
    )
    points = [(0.5, 0.5), (0.5, 0.5), (3.0, 0.5), (7.5, 1.5), (9.5, None), (None, None)]
    candidates_df = containment.find_candidate_shapes(
        make_df(spark, points, "lon double, lat double"), index
    )
    assert sorted(row.id for row in candidates_df.collect()) == [0, 2, 3]
