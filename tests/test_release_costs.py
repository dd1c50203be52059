"""Tests that a release avoids redundant reads and writes. The malformed inputs are synthetic."""

from pathlib import Path
from unittest.mock import Mock

from arpent import storage
from arpent.operators.projection import (
    build_default_crs_definitions,
    build_default_crs_lookup,
)
from arpent.plans.loading import (
    SOURCE_TABLES,
    load_sources,
    read_loaded_sources,
    source_paths,
)
from tests.helpers import to_multiset


def load(spark, tmp_path, *zone_records):
    for table in SOURCE_TABLES:
        (tmp_path / f"{table}.csv").write_text(
            "\n".join(["header", *(zone_records if table == "zones" else ())])
        )
    load_sources(
        source_paths(str(tmp_path)),
        f"{tmp_path}/loaded",
        build_default_crs_lookup(spark),
    )
    return f"{tmp_path}/loaded"


def test_zones_are_written_without_temporary_copy(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "scratch_folder", Mock(wraps=storage.scratch_folder))
    output_dir = load(spark, tmp_path, "POINT(1 2),1,,,,", ",2,,,,")
    assert (
        spark.read.parquet(f"{output_dir}/zones").count() == 2
        and not Path(output_dir, "malformed_zones").exists()
    )
    storage.scratch_folder.assert_not_called()


def test_reports_all_malformed_zones_with_null_and_duplicate_attributes(
    spark, tmp_path
):
    output_dir = load(
        spark,
        tmp_path,
        *["POINT(1,,,,,"] * 2,
        "POINT(1 2),,,,,",
        ",,,,,",
        'POINT(2,1,"",,,',
        ",2,,,,",
    )
    expected_malformed = [
        *[("POINT(1", *[None] * 5)] * 2,
        ("POINT(2", "1", "", *[None] * 3),
    ]
    assert to_multiset(
        spark.read.parquet(f"{output_dir}/malformed_zones").collect()
    ) == to_multiset(expected_malformed)
    assert to_multiset(
        spark.read.parquet(f"{output_dir}/zones").select("geom.kind").collect()
    ) == {("Point",): 1, (None,): 5}


def test_read_loaded_sources_avoids_schema_inference_job_per_table(spark, tmp_path):
    output_dir = load(spark, tmp_path)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", output_dir)
    try:
        sources = read_loaded_sources(
            spark, output_dir, build_default_crs_definitions(spark)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    for table in SOURCE_TABLES:
        assert (
            getattr(sources, table).drop("shape_id").schema
            == spark.read.parquet(f"{output_dir}/{table}").schema
        )
    assert len(sc.statusTracker().getJobIdsForGroup(output_dir)) <= 1
