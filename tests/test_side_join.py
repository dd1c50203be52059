"""Tests for the join that finds overlapping boundary segments."""

import re

from arpent.operators.adjacency import (
    extract_boundary_segments,
    find_overlapping_segments,
)
from tests.brute import box, polygon_wkt
from tests.helpers import make_shapes_df

MAX_COMPILED_METHOD_BYTES = 8000


def test_segment_join_codegen_stays_below_jit_method_size_limit(
    spark, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    shapes_df = make_shapes_df(
        spark,
        [
            ("west", polygon_wkt(box(0, 0, 1, 1))),
            ("east", polygon_wkt(box(1, 0.5, 2, 2))),
        ],
    )
    pairs_df = find_overlapping_segments(extract_boundary_segments(shapes_df, "key"))
    assert [
        (row.item.owner, row.other.owner, row.overlap) for row in pairs_df.collect()
    ] == [("east", "west", 0.5)]
    pairs_df.explain("codegen")
    stages = re.findall(
        r"maxMethodCodeSize:(\d+)(.*?)Generated code",
        capsys.readouterr().out,
        re.DOTALL,
    )
    assert (
        max(int(size) for size, plan in stages if "SortMergeJoin" in plan)
        < MAX_COMPILED_METHOD_BYTES
    )
