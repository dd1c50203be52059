"""Tests for the boundary build, its stored tables and the CLI, using a small synthetic country dataset."""

import csv
import gzip
import json
from dataclasses import replace
from pathlib import Path

import pytest

from arpent.__main__ import main
from arpent.functions.geometry import area, geometry_status
from arpent.operators.keys import KeyViolationError
from arpent.plans.boundaries import BoundaryBuild, Settings, insert_missing_codes
from arpent.plans.changes import AddressTable
from arpent.plans.exports import ALL_EXPORT_FORMATS, CSV, GEOJSON, publish_exports
from arpent.plans.loading import source_paths
from arpent.plans.map_tiles import build_map_tiles, read_tile, write_tiles
from arpent.plans.refresh import StoredBuild
from arpent.plans.release import STAGES, Release, StageFailedError
from arpent.queries.files import load_source_tables
from arpent.queries.maps import tidy_cluster_boundaries
from arpent.queries.quality import trace_addresses
from arpent.sources.geopackage import write_geopackages
from arpent.sources.tables import read_table
from arpent.storage import OUTPUT_DIR_CONF, Versions
from tests.brute import box, points_in_rings, polygon_wkt, rings_of
from tests.helpers import (
    to_multiset,
    make_change,
    make_feature,
    approx_or_none,
    get_query_plan,
    get_positions,
    snapshot_mtimes,
    texts,
)


def make_address_cluster(code, lon, municipality="1", houses=5):
    """Return address rows at the corners and centre of a square with 0.004-degree sides."""
    offsets = [(0, 0), (0.004, 0), (0.004, 0.004), (0, 0.004), (0.002, 0.002)][:houses]
    return [
        {
            "code_postal": code,
            "code_insee": municipality,
            "lon": round(lon + dx, 6),
            "lat": 44.5 + dy,
        }
        for dx, dy in offsets
    ]


SOURCE_TABLES = {
    "zones": [
        {"code_insee": "1", "wkt": polygon_wkt(box(1, 44, 2, 45))},
        {"code_insee": "2", "wkt": polygon_wkt(box(3.001, 44.501, 3.002, 44.502))},
        {"code_insee": "3", "wkt": None},
    ],
    "postal_registry": [
        *(
            {
                "code_commune_insee": n,
                "code_postal": code,
                "longitude": 9.0,
                "latitude": 9.0,
            }
            for n, code in zip("123", ("01000", "GONE", ""))
        ),
        *(
            {"code_postal": "POINT", "longitude": x, "latitude": y}
            for x, y in [(0.0, 0.0), (0.0, 0.0), (3.0, 3.0), (9.0, None)]
        ),
        {"code_postal": ' ",'},
    ],
    "municipalities": [
        {"com": "1", "reg": "11"},
        {"com": "twice", "reg": "11"},
        {"com": "twice", "reg": None},
    ],
    "addresses": [
        *make_address_cluster("WEST", 1.5),
        *make_address_cluster("EAST", 1.502),
        *make_address_cluster("OVER", 3),
        *make_address_cluster("TWICE", 5, "twice", houses=3),
        *make_address_cluster("LOST", 6, "unknown"),
        *make_address_cluster("SAME", 7, houses=1) * 5,
    ],
}
CONVEX_HULL_SETTINGS = Settings(hull_ratio=1)
EXPECTED_BOUNDARIES = {
    "01000": (1, "present", 1 - 24e-6),
    "GONE": (1, "empty", 0),
    "": (1, "null", None),
    "WEST": (2, "present", 16e-6),
    "EAST": (2, "present", 16e-6),
    "OVER": (2, "present", 16e-6),
    "TWICE": (2, "present", 8e-6),
    "POINT": (3, "present", 0),
    ' ",': (3, "null", None),
}


def assert_boundaries(boundaries_df, expected=EXPECTED_BOUNDARIES):
    actual = boundaries_df.select(
        "code_postal", "tier", geometry_status(), area()
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (code, tier, status, approx_or_none(expected_area))
        for code, (tier, status, expected_area) in sorted(expected.items())
    ]


@pytest.fixture(scope="module")
def country(make_tables):
    return make_tables(**SOURCE_TABLES)


@pytest.fixture(scope="module")
def build(spark, country):
    return BoundaryBuild.from_folder(spark, country, CONVEX_HULL_SETTINGS)


def test_builds_boundaries_for_all_three_tiers(build):
    assert_boundaries(build.boundaries)
    assert dict(texts(build.boundaries, "code_postal"))["POINT"] == "POINT(1 1)"


def test_zones_are_not_clipped_without_clusters(build):
    unclustered_build = replace(
        build, settings=Settings(min_points=99), existing=build.first_tier
    )
    non_cluster_boundaries = {
        code: row for code, row in EXPECTED_BOUNDARIES.items() if row[0] != 2
    }
    assert_boundaries(
        unclustered_build.boundaries,
        non_cluster_boundaries
        | {"01000": (1, "present", 1), "GONE": (1, "present", 1e-6)},
    )


def test_build_fails_when_postal_code_is_too_long(spark, make_tables):
    with pytest.raises(KeyViolationError, match="123456"):
        assert BoundaryBuild.from_folder(
            spark, make_tables(postal_registry=[{"code_postal": "123456"}])
        ).boundaries


def test_insert_missing_codes_is_idempotent(spark, build, tmp_path):
    table = Versions(spark, str(tmp_path))
    table.write(build.first_tier)
    assert_boundaries(insert_missing_codes(table, build.sources, CONVEX_HULL_SETTINGS))
    mtimes_before = snapshot_mtimes(tmp_path)
    assert_boundaries(insert_missing_codes(table, build.sources, CONVEX_HULL_SETTINGS))
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, make_tables, tmp_path):
    voting_addresses = [{"code_postal": "EAST", "lon": 10.5, "lat": 44.5}]
    zones = [*SOURCE_TABLES["zones"], {"wkt": polygon_wkt(box(10, 44, 11, 45))}]
    removed = [*make_address_cluster("OVER", 3), *voting_addresses]
    added = [
        *make_address_cluster("NEW", 1.2),
        voting_addresses[0] | {"code_postal": "POINT"},
    ]
    unchanged = [row for row in SOURCE_TABLES["addresses"] if row not in removed]
    old_build, new_build = (
        BoundaryBuild.from_folder(
            spark,
            make_tables(
                **SOURCE_TABLES | {"zones": zones, "addresses": unchanged + rows}
            ),
            CONVEX_HULL_SETTINGS,
        )
        for rows in (removed, added)
    )
    stored_build = StoredBuild(Versions(spark, str(tmp_path)))
    changed_addresses_df = read_table(
        spark, make_tables(addresses=removed + added), "addresses"
    )
    stored_build.save(old_build)
    changed_areas = dict(
        stored_build.refresh(
            new_build.sources, changed_addresses_df, CONVEX_HULL_SETTINGS
        )
        .select("code_postal", "changed_area")
        .collect()
    )
    assert changed_areas == pytest.approx(
        {
            "01000": 24e-6,
            "GONE": 1e-6,
            "OVER": 16e-6,
            "NEW": 16e-6,
            "EAST": 1 + 16e-6,
            "POINT": 1,
        }
    )
    assert to_multiset(
        texts(stored_build.table(), "code_postal", "tier")
    ) == to_multiset(texts(new_build.boundaries, "code_postal", "tier"))
    mtimes_before = snapshot_mtimes(tmp_path)
    assert (
        stored_build.refresh(
            new_build.sources, changed_addresses_df, CONVEX_HULL_SETTINGS
        ).isEmpty()
        and snapshot_mtimes(tmp_path) == mtimes_before
    )


def test_refresh_preserves_registry_zone_with_same_geometry_as_relabelled_zone(
    spark, make_tables, tmp_path
):
    square = polygon_wkt(box(0, 44, 1, 45))
    tables = {
        "zones": [{"code_insee": "1", "wkt": square}, {"wkt": square}],
        "postal_registry": [{"code_commune_insee": "1", "code_postal": "A"}],
    }
    old_address, new_address = (
        {"code_postal": code, "lon": 0.5, "lat": 44.5} for code in "AB"
    )
    old_build, new_build = (
        BoundaryBuild.from_folder(spark, make_tables(**tables, addresses=[row]))
        for row in (old_address, new_address)
    )
    stored_build = StoredBuild(Versions(spark, str(tmp_path)))
    stored_build.save(old_build)
    changed_df = stored_build.refresh(
        new_build.sources,
        read_table(
            spark, make_tables(addresses=[old_address, new_address]), "addresses"
        ),
    )
    assert [row.code_postal for row in changed_df.collect()] == ["B"]
    assert_boundaries(stored_build.table(), dict.fromkeys("AB", (1, "present", 1)))


def test_refresh_evaluates_addresses_once_and_builds_hull_for_code_that_lost_its_zone(
    spark, make_tables, tmp_path
):
    zones = [
        *[{"wkt": polygon_wkt(box(10, 44, 11, 45))}] * 2,
        {"wkt": "POLYGON((20 44,21 44,20 45,20 44))"},
        {},
    ]

    def make_address(code, lon):
        return {"code_postal": code, "code_insee": "1", "lon": lon, "lat": 44.5}

    unchanged = [
        *make_address_cluster("OLD", 1.5),
        *make_address_cluster("STAYS", 3),
        make_address("OLD", 10.5),
        make_address("STAYS", 20.1),
        make_address(None, 10.5),
        {},
    ]
    added = [
        *[make_address("NEW", 10.6), make_address("NEAR", 20.9)] * 2,
        make_address("NEW", None),
        make_address("STAYS", 3.001),
        make_address(None, 1.5),
        {},
    ]
    old_build, new_build = (
        BoundaryBuild.from_folder(
            spark,
            make_tables(
                zones=zones,
                municipalities=SOURCE_TABLES["municipalities"],
                addresses=rows,
            ),
            CONVEX_HULL_SETTINGS,
        )
        for rows in (unchanged, unchanged + added)
    )
    row_counter = spark.sparkContext.accumulator(0)
    addresses_df = new_build.sources.addresses

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    stored_build = StoredBuild(Versions(spark, str(tmp_path)))
    stored_build.save(old_build)
    sources = replace(
        new_build.sources,
        addresses=addresses_df.mapInArrow(count_rows, addresses_df.schema),
    )
    stored_build.refresh(
        sources,
        read_table(spark, make_tables(addresses=added), "addresses"),
        CONVEX_HULL_SETTINGS,
    )
    expected = {
        "NEW": (1, "present", 1),
        "OLD": (2, "present", 16e-6),
        "STAYS": (1, "present", 0.5),
    }
    assert_boundaries(stored_build.table(), expected)
    assert row_counter.value == len(unchanged + added)


def test_tidy_cluster_boundaries_still_covers_three_address_cluster(spark, make_tables):
    addresses = [
        *make_address_cluster("WEST", 1.5),
        *make_address_cluster("WEST", 1.52, houses=3),
    ]
    report_df = tidy_cluster_boundaries(
        spark, make_tables(**SOURCE_TABLES | {"addresses": addresses})
    )
    row = report_df.filter("code_postal = 'WEST'").first()
    assert points_in_rings(
        [*get_positions(addresses), (1.512, 44.502)], rings_of(row.wkt)
    ).tolist() == [True] * 8 + [False]
    assert (row.members, row.covered_before, row.covered_after) == (8, 8, 8)


def test_trace_addresses_reports_every_outcome(spark, make_tables):
    edge_cases = [
        ("01000", 1.1),
        (None, 10.5),
        ("VOTE", 10.5),
        ("VOTE", 10.5),
        ("VOTE", None),
        ("WEST", 10.6),
    ]
    addresses = [
        {"code_postal": code, "code_insee": "1", "lon": lon, "lat": 44.5}
        for code, lon in edge_cases
    ]
    addresses += [
        *make_address_cluster("WEST", 1.5),
        *make_address_cluster("WEST", 1.5, "unknown", houses=1),
    ]
    zones = [*SOURCE_TABLES["zones"], *[{"wkt": polygon_wkt(box(10, 44, 11, 45))}] * 2]
    traced_df = trace_addresses(
        spark, make_tables(**SOURCE_TABLES | {"zones": zones, "addresses": addresses})
    )
    assert to_multiset(
        traced_df.select(
            "code_postal", "votes_cast", "votes_won", "tier", "fate", "cid"
        ).collect()
    ) == {
        ("01000", 0, 0, 1, "zone_code", None): 1,
        (None, 2, 0, None, "no_code", None): 1,
        ("VOTE", 2, 2, 1, "zone_code", None): 2,
        ("VOTE", 0, 0, 1, "no_position", None): 1,
        ("WEST", 2, 0, 2, "noise", None): 1,
        ("WEST", 0, 0, 2, "clustered", 0): 5,
        ("WEST", 0, 0, 2, "unknown_municipality", None): 1,
    }


def test_new_export_fully_replaces_previous_version(spark, build, tmp_path):
    output = Versions(spark, str(tmp_path))
    for boundaries_df in (
        build.boundaries,
        build.boundaries.filter("tier = 3"),
        build.boundaries.limit(0),
    ):
        publish_exports(boundaries_df, output, (CSV, GEOJSON))
        for export_format in (CSV, GEOJSON):
            exported_df = export_format.read(spark, output.current())
            assert to_multiset(
                exported_df.select("code_postal", geometry_status()).collect()
            ) == to_multiset(
                boundaries_df.select("code_postal", geometry_status()).collect()
            )


def test_read_tile_uses_partition_pruning(spark, build, tmp_path):
    output = Versions(spark, str(tmp_path))
    expected_row = (
        write_tiles(build_map_tiles(build.boundaries), output)
        .filter("code_postal = 'TWICE'")
        .first()
    )
    tile_df = read_tile(output, expected_row.tile_x, expected_row.tile_y)
    assert tile_df.collect() == [expected_row]
    assert "PartitionFilters: [isnotnull(block_x" in get_query_plan(tile_df)


def get_source_dir(release):
    return str(Path(release.source_paths["zones"]).parent)


def test_cli_resumes_failed_release(spark, country, monkeypatch, capsys):
    release = replace(
        Release.from_tables(spark, country), settings=CONVEX_HULL_SETTINGS
    )

    def fail_mid_stage(_, output_dir):
        release.output("dissolve").read().write.parquet(output_dir)
        raise OSError("the executors are gone")

    with monkeypatch.context() as patch, pytest.raises(
        StageFailedError, match="'complete'"
    ):
        patch.setattr(Release, "_complete", fail_mid_stage)
        release.run()
    assert [release.output(stage).number() for stage in STAGES] == [1, 2, 3, 0, 0]
    mtimes_before = snapshot_mtimes(release.result_folder)

    command = [
        "release",
        get_source_dir(release),
        release.result_folder,
        "--hull-ratio",
        "1",
        "--single-file",
    ]
    main(command)
    published_dir = Path(capsys.readouterr().out.strip())
    assert [release.output(stage).number() for stage in STAGES] == [1, 2, 3, 4, 5]
    assert mtimes_before.items() <= snapshot_mtimes(release.result_folder).items()
    assert_boundaries(release.output("complete").read())
    assert (
        Path(release.result_folder, Path(release.result_folder, "CURRENT").read_text())
        == published_dir
    )
    content = {
        export_format.folder("")[1:]: Path(
            release.fixed_path(export_format)
        ).read_bytes()
        for export_format in ALL_EXPORT_FORMATS
    }
    assert {
        row["code_postal"]
        for row in csv.DictReader(content["csv"].decode().splitlines())
    } == EXPECTED_BOUNDARIES.keys()
    assert len(json.loads(content["geojson"])["features"]) == len(EXPECTED_BOUNDARIES)
    assert sorted(gzip.decompress(content["csv_gzip"]).splitlines()) == sorted(
        content["csv"].splitlines()
    )

    mtimes_before = snapshot_mtimes(release.result_folder)
    main(command)
    assert snapshot_mtimes(release.result_folder) == mtimes_before
    main([*command, "--min-points", "99"])
    assert [release.output(stage).number() for stage in STAGES] == [1, 2, 3, 6, 7]
    assert "WEST" not in Path(release.fixed_path(CSV)).read_text() and not list(
        published_dir.parents[1].glob("_drafts*")
    )
    release.run_stage("label")
    assert release.run(until="dissolve") == {
        "load": True,
        "label": True,
        "dissolve": False,
    }


@pytest.mark.parametrize(
    ("name", "record", "strict"),
    [
        # Synthetic malformed records.
        ("postal_registry", "too,few", False),
        ("postal_registry", ",,,,,,north,1", False),
        ("municipalities", ',,,,,,,,,,,"never closed\n,,,,,,,,,,,', False),
        ("zones", "POINT(1,,,,,", True),
    ],
)
def test_malformed_source_file_fails_load_without_committing(
    spark, tmp_path, name, record, strict
):
    for table in ("addresses", "zones", "postal_registry", "municipalities"):
        (tmp_path / f"{table}.csv").write_text(
            "header\n" + (record if table == name else "")
        )
    release = Release(
        spark, source_paths(str(tmp_path)), f"{tmp_path}/results", strict_wkt=strict
    )
    with pytest.raises(StageFailedError, match="'load'"):
        release.run()
    assert not any(release.output(stage).number() for stage in STAGES)
    if strict:
        replace(release, strict_wkt=False).run(until="load")
        assert (
            spark.read.parquet(f"{release.output('load').current()}/malformed_zones")
            .first()
            .wkt
            == "POINT(1"
        )


def test_release_loads_zones_from_geopackage_layers(
    spark, country, make_tables, tmp_path
):
    layers_df = read_table(
        spark,
        make_tables(
            zone_layers=[make_feature(1, code_iris="north"), make_feature(2, "isles")]
        ),
        "zone_layers",
    )
    write_geopackages(layers_df, f"{tmp_path}/layers", ["code_iris"])
    release = Release.from_tables(spark, country)
    main(
        [
            "release",
            get_source_dir(release),
            release.result_folder,
            "--layers",
            f"{tmp_path}/layers",
            "--stage=load",
        ]
    )
    corners_df = release.sources().zones.selectExpr(
        "code_iris", "geom.polygons[0][0][0].x", "geom.polygons[0][0][0].y"
    )
    assert to_multiset(corners_df.collect()) == to_multiset(
        [("north", 3.0, 46.5), (None, 3.0, 46.5)]
    )


def test_load_writes_to_output_dir_and_reruns_only_for_different_sources(
    spark, country, make_tables, tmp_path, configure
):
    configure({OUTPUT_DIR_CONF: str(tmp_path)})
    checkpoint_mtimes = snapshot_mtimes(spark.conf.get("spark.checkpoint.dir"))
    for source_dir, expected_version in (
        (country, 1),
        (country, 1),
        (make_tables(), 2),
    ):
        load_source_tables(spark, source_dir)
        assert Versions(spark, f"{tmp_path}/release/load").number() == expected_version
    assert snapshot_mtimes(spark.conf.get("spark.checkpoint.dir")) == checkpoint_mtimes


def test_cli_lists_and_runs_jobs(spark, country, tmp_path, capsys):
    main(["jobs"])
    assert "label_zones" in capsys.readouterr().out
    try:
        main(["run", "label_zones", country, "--output", str(tmp_path)])
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    for name in ("label_zones", "labelled-zones"):
        assert Versions(spark, f"{tmp_path}/{name}").read().count() == len(
            SOURCE_TABLES["zones"]
        )


def test_merge_ignores_duplicate_and_stale_changes(spark, make_tables, tmp_path):
    initial_changes = [
        make_change(5, "a", "NEW"),
        make_change(6, "b", None, "delete"),
        make_change(7, "c", "NEW"),
        make_change(8, "d", None, "delete"),
    ]
    stale_changes = [
        make_change(1, "a", "LATE"),
        make_change(2, "b", "LATE"),
        make_change(3, "d", "LATE"),
    ]
    table = AddressTable(Versions(spark, str(tmp_path)))
    table.create(
        read_table(
            spark,
            make_tables(
                addresses=[
                    {"id": address_id, "code_postal": "OLD"}
                    for address_id in [*"aabee", None]
                ]
            ),
            "addresses",
        )
    )
    expected = [
        ("a", "NEW", "updated", 5),
        ("c", "NEW", "inserted", 7),
        *((address_id, "OLD", "kept", None) for address_id in ["e", "e", None]),
    ]
    for changes in (initial_changes, initial_changes, stale_changes):
        merged_df = table.merge(
            read_table(spark, make_tables(address_changes=changes), "address_changes")
        )
        assert to_multiset(
            merged_df.select("id", "code_postal", "origin", "change_id").collect()
        ) == to_multiset(expected)
        assert table.versions.number() == 2
