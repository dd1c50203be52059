"""Tests for the physical plan and storage properties that the jobs rely on at scale."""

import re
from pathlib import Path

import pytest

from arpent.functions.geometry import make_rectangle
from arpent.operators.containment import index_shapes, points_in_polygons
from arpent.operators.labeling import label_zones
from arpent.operators.overlay import repair_polygons
from arpent.operators.partitioning import join_summary, with_blocks
from arpent.session import run_concurrently
from arpent.sources.deliveries import read_delivery
from arpent.sources.tables import Sources
from arpent.storage import materialize, scratch_scope
from tests.brute import box, polygon_wkt
from tests.helpers import to_multiset, get_query_plan, make_shapes_df


@pytest.fixture(scope="module")
def crowded_points(spark):
    """Return a skewed points DataFrame in which a third of the rows share the same coordinates."""
    coordinate_exprs = (
        f"IF(id % 3 = 0, 0.5D, pmod(xxhash64('{axis}', id), 9973) / 1000) AS {axis}"
        for axis in ("lon", "lat")
    )
    return materialize(
        spark.range(60_000, numPartitions=8).selectExpr(
            "xxhash64(id) AS id", *coordinate_exprs
        )
    )


def test_aqe_splits_skewed_join_partitions(spark, crowded_points, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        }
    )
    zones_df = make_shapes_df(
        spark,
        [
            (f"{x} {y}", polygon_wkt(box(x, y, x + 1, y + 1)))
            for x in range(10)
            for y in range(10)
        ],
    )
    matched_df = points_in_polygons(
        crowded_points, index_shapes(zones_df, "key", broadcast_entries=0)
    )
    with_counts_df = join_summary(
        crowded_points, crowded_points.groupBy("lon", "lat").count(), ["lon", "lat"]
    )
    for joined_df, expected_skew_joins in ((matched_df, 2), (with_counts_df, 1)):
        joined_df.collect()
        assert (
            len(
                re.findall(
                    r"\(\d+\) SortMergeJoin\(skew=true\)", get_query_plan(joined_df)
                )
            )
            == expected_skew_joins
        )


def test_index_with_few_vertices_but_many_cells_is_not_broadcast(spark, crowded_points):
    corners_df = spark.range(10_000).selectExpr(
        "id AS key", "id % 100 / 4 AS x", "id DIV 100 / 4 AS y"
    )
    squares_df = materialize(
        corners_df.select(
            "key", make_rectangle("x", "y", "x + 0.24D", "y + 0.24D").alias("geom")
        )
    )
    shuffle_join_df = points_in_polygons(
        crowded_points, index_shapes(squares_df, "key")
    )
    broadcast_join_df = points_in_polygons(
        crowded_points, index_shapes(squares_df.filter("key < 4000"), "key")
    )
    assert "Broadcast" not in get_query_plan(
        shuffle_join_df
    ) and "Broadcast" in get_query_plan(broadcast_join_df)
    assert to_multiset(shuffle_join_df.collect()) == to_multiset(
        broadcast_join_df.collect()
    )


def test_block_size_is_bounded_with_duplicate_points(crowded_points):
    blocks_df = with_blocks(
        crowded_points.selectExpr("'k' AS key", "lon", "lat"),
        ["key"],
        "lon",
        "lat",
        100,
    )
    assert blocks_df.groupBy("block").count().selectExpr(
        "max(count)", "sum(count)"
    ).first()[:] == (100, 60_000)


def test_join_summary_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        join_summary(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_label_zones_prunes_address_columns_and_avoids_python_udfs(spark, folder):
    sources = Sources.read(spark, folder)
    plan = get_query_plan(
        label_zones(sources.zones, sources.postal_registry, sources.addresses)
    )
    assert "ReadSchema: struct<code_postal:string,lon:double,lat:double>" in plan
    assert "PushedFilters: [IsNotNull(lon), IsNotNull(lat)]" in plan
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_filter_does_not_evaluate_kernel_twice(spark):
    invalid_df = repair_polygons(make_shapes_df(spark, [("k", "POINT(0 0)")])).filter(
        "NOT was_valid"
    )
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", get_query_plan(invalid_df))) == 1


def test_header_is_skipped_only_in_first_file_split(spark, tmp_path, configure):
    (tmp_path / "long.csv").write_text("same,,,,,,,\n" * 1000)
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    assert read_delivery(spark, str(tmp_path), "registry").records.count() == 999


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, crowded_points):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in crowded_points.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark, crowded_points):
    with scratch_scope(spark):
        scratch_dfs = run_concurrently(
            spark, *[lambda: materialize(spark.range(3))] * 2
        )
        files = [Path.from_uri(file) for df in scratch_dfs for file in df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert crowded_points.count() == 60_000
