"""Tests for the candidates that the top-down GridPyramid search passes to downstream joins."""

from arpent.operators.pyramid import GridPyramid


def test_search_returns_only_items_in_visited_boxes_without_duplicates(spark):
    items_df = spark.range(4096).selectExpr(
        "id", "struct(id % 64 / 64 AS x, id DIV 64 / 64 AS y) AS a"
    )
    probes_df = spark.range(1).selectExpr(
        "struct(0.501D AS x, 0.501D AS y) AS at", "struct(0L AS x, 0L AS y) AS cell"
    )
    _, candidates_df = GridPyramid(items_df, "1D", leaf_items=4).search(
        probes_df, "0D", from_nearest=True
    )
    assert [row.id for row in candidates_df.collect()] == [32 * 64 + 32]
