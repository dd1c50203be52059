"""Tests that streaming jobs match their reference SQL despite late data, duplicate events and a crash."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from arpent.plans.boundaries import BoundaryBuild
from arpent.queries import streams, streams_sql
from arpent.sources.tables import read_table
from arpent.storage import OUTPUT_DIR_CONF, Versions
from arpent.streaming.activity import (
    get_alerts_table,
    track_daily_activity,
    watch_unknown_codes,
)
from arpent.streaming.buckets import NUM_BUCKETS_CONF, BucketedTable
from arpent.streaming.feed import FIRST_BATCH_VERSION, get_job_table, read_feed
from arpent.streaming.zones import locate_changes, track_zone_labels
from tests.brute import box, polygon_wkt
from tests.helpers import to_multiset, make_change, run_sql

SOURCE_TABLES = {
    "zones": [
        {"code_iris": name, "wkt": polygon_wkt(box(x, 0, x + 1, 1))}
        for name, x in [("west", 0), ("east", 1), (None, 1)]
    ],
    "addresses": [
        {"id": address_id, "code_postal": code, "lon": lon, "lat": 0.5}
        for address_id, code, lon in [
            ("a", "A", 0.5),
            ("a", "A", 0.6),
            ("b", "B", 0.7),
            ("c", "B", 1.5),
            (None, None, 1.5),
        ]
    ],
    "postal_registry": [
        {"code_postal": "A"},
        {"code_postal": "B"},
        {"code_postal": None},
    ],
}
NEW_ADDRESS_CHANGES = [
    make_change(30 + n, f"new {n}", "NEW", lon=1.1 + n / 10) for n in range(7)
]
MICRO_BATCHES = [
    [
        make_change(10, "a", "B", lon=1.5),
        make_change(11, "c", None, "delete"),
        make_change(23, "d", None),
        *NEW_ADDRESS_CHANGES[:3],
    ],
    [
        make_change(5, "a", "A", lon=0.5, delay_hours=200),
        make_change(6, "c", "B", lon=0.5, delay_hours=24),
        *NEW_ADDRESS_CHANGES[2:],
    ],
    [
        make_change(1, "early", "NEW", lon=NEW_ADDRESS_CHANGES[6]["lon"]),
        make_change(50, "new 0", None, "delete"),
        make_change(51, "a", "A", lon=1.0),
        NEW_ADDRESS_CHANGES[0],
    ],
]
JOBS = {
    "activity": (
        streams_sql.DAILY_CODE_ACTIVITY,
        track_daily_activity,
        lambda build: (),
    ),
    "alerts": (
        streams_sql.UNKNOWN_CODE_ALERTS,
        watch_unknown_codes,
        lambda build: (build.sources.postal_registry,),
    ),
    "located": (
        streams_sql.LOCATED_CHANGES,
        locate_changes,
        lambda build: (build.labelled_zones,),
    ),
    "labels": (
        streams_sql.CURRENT_ZONE_LABELS,
        track_zone_labels,
        lambda build: (
            build.sources.zones,
            build.sources.postal_registry,
            build.sources.addresses,
        ),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_crash_between_batch_write_and_commit_creates_no_duplicates(
    spark, make_tables, tmp_path, monkeypatch, name
):
    reference_sql, job, get_job_args = JOBS[name]
    source_dir = make_tables(**SOURCE_TABLES, address_changes=sum(MICRO_BATCHES, []))
    job_args = get_job_args(BoundaryBuild.from_folder(spark, source_dir))

    def run_batch(changes):
        read_table(
            spark, make_tables(address_changes=changes), "address_changes"
        ).write.parquet(f"{tmp_path}/feed", "append")
        return job(read_feed(spark, f"{tmp_path}/feed"), *job_args, f"{tmp_path}/job")

    @contextmanager
    def write_then_crash(output, number=None, original_new=Versions.new):
        with original_new(output, number) as target:
            yield target
        if number == FIRST_BATCH_VERSION + 1:
            raise OSError("the cluster is gone")

    run_batch(MICRO_BATCHES[0])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the cluster is gone"
    ):
        patch.setattr(Versions, "new", write_then_crash)
        run_batch(MICRO_BATCHES[1])
    assert to_multiset(
        run_batch(MICRO_BATCHES[2]).toArrow().to_pylist()
    ) == to_multiset(run_sql(reference_sql, source_dir))


def test_jobs_match_manually_computed_results(spark, make_tables):
    source_dir = make_tables(
        **SOURCE_TABLES,
        address_changes=[
            *MICRO_BATCHES[0][:3],
            *MICRO_BATCHES[1][:2],
            MICRO_BATCHES[0][0],
        ],
    )
    day = date(2025, 3, 1)
    assert to_multiset(
        streams.stream_daily_code_activity(spark, source_dir).collect()
    ) == to_multiset(
        [
            (day, "A", 1, 1, 0, *[0.5] * 4),
            (day, "B", 2, 0, 0, 0.5, 0.5, 1.5, 0.5),
            (day, None, 1, 0, 1, *[None] * 4),
        ]
    )
    assert to_multiset(
        streams.stream_locate_changes(spark, source_dir).collect()
    ) == to_multiset(
        [
            (5, "a", "A", 1, "west", "A", True),
            (6, "c", "B", 1, "west", "A", False),
            (10, "a", "B", 2, "east", "B", True),
            (23, "d", None, 0, None, None, None),
        ]
    )
    assert to_multiset(
        streams.stream_zone_labels(spark, source_dir).collect()
    ) == to_multiset(
        [
            ("west", "A", "B", "vote", 1),
            ("east", "B", "B", "vote", 2),
            (None, "B", "B", "vote", 2),
        ]
    )


def test_alert_job_stores_current_alert_and_resumes_from_output_dir(
    spark, make_tables, tmp_path, configure
):
    configure({OUTPUT_DIR_CONF: str(tmp_path)})
    table = get_job_table(spark, f"{tmp_path}/alerts")
    earliest_change = MICRO_BATCHES[2][0]

    def run_alert_job(*changes):
        streams.stream_unknown_code_alerts(
            spark, make_tables(**SOURCE_TABLES, address_changes=list(changes))
        )
        return to_multiset(get_alerts_table(table).read().toArrow().to_pylist())

    initial_changes = [*NEW_ADDRESS_CHANGES, make_change(2, "lone", "FEW", lon=0.5)]
    assert run_alert_job(*initial_changes) == to_multiset(
        [
            (
                "NEW",
                7,
                NEW_ADDRESS_CHANGES[0]["changed_at"],
                NEW_ADDRESS_CHANGES[4]["changed_at"],
            )
        ]
    )
    version_before = table.number()
    assert run_alert_job(*initial_changes, earliest_change) == to_multiset(
        [
            (
                "NEW",
                7,
                earliest_change["changed_at"],
                NEW_ADDRESS_CHANGES[3]["changed_at"],
            )
        ]
    )
    assert table.number() == version_before + 1
    assert list(tmp_path.glob("alerts/checkpoint/state/*/*/*.changelog"))


def test_small_batch_reads_and_rewrites_only_affected_buckets(
    spark, make_tables, tmp_path, configure, monkeypatch
):
    configure({NUM_BUCKETS_CONF: "16"})
    source_dir = make_tables(
        zones=[
            {"code_iris": str(x), "wkt": polygon_wkt(box(x, 0, x + 1, 1))}
            for x in range(60)
        ],
        addresses=[
            {"id": str(x), "code_postal": "OLD", "lon": x + 0.5, "lat": 0.5}
            for x in range(60)
        ],
        address_changes=[make_change(1, "7", "NEW", lon=7.5)],
    )
    sources = BoundaryBuild.from_folder(spark, source_dir).sources
    original_read = BucketedTable.read

    def run_label_job():
        feed_df = read_feed(spark, f"{tmp_path}/feed")
        return track_zone_labels(
            feed_df,
            sources.zones,
            sources.postal_registry,
            sources.addresses,
            f"{tmp_path}/job",
        )

    (tmp_path / "feed").mkdir()
    assert len(run_label_job().inputFiles()) > 12
    read_table(spark, source_dir, "address_changes").write.parquet(
        f"{tmp_path}/feed", "append"
    )
    captured_reads = []
    monkeypatch.setattr(
        BucketedTable,
        "read",
        lambda *args: captured_reads.append(original_read(*args)) or captured_reads[-1],
    )
    assert [
        row.code_iris for row in run_label_job().filter("code_postal = 'NEW'").collect()
    ] == ["7"]
    assert {len(df.inputFiles()) for df in captured_reads[:-1]} == {1}
    written_buckets = Path(get_job_table(spark, f"{tmp_path}/job").current()).glob(
        "*/bucket=*"
    )
    assert sorted(bucket.parent.name for bucket in written_buckets) == [
        "ballots",
        "labels",
        "votes",
    ]


@pytest.fixture
def deliver(spark, make_tables, tmp_path):
    """Provide a function that runs one label job batch and returns (label, total votes) for the west and east zones."""
    sources = BoundaryBuild.from_folder(spark, make_tables(**SOURCE_TABLES)).sources

    def run_batch(*changes):
        batch_df = read_table(
            spark, make_tables(address_changes=list(changes)), "address_changes"
        )
        batch_df.write.parquet(f"{tmp_path}/feed", "append")
        feed_df = read_feed(spark, f"{tmp_path}/feed")
        labels_df = track_zone_labels(
            feed_df,
            sources.zones,
            sources.postal_registry,
            sources.addresses,
            f"{tmp_path}/job",
        )
        results_by_zone = {
            row.code_iris: (row.code_postal, row.total_votes)
            for row in labels_df.collect()
        }
        return results_by_zone["west"], results_by_zone["east"]

    return run_batch


def test_batch_does_not_rewrite_votes_of_unchanged_addresses(
    spark, deliver, tmp_path, configure
):
    configure({NUM_BUCKETS_CONF: "1"})
    assert deliver(make_change(1, "b", "B", lon=1.5)) == (("A", 2), ("B", 3))
    written_df = spark.read.parquet(
        f"{get_job_table(spark, f'{tmp_path}/job').current()}/ballots"
    )
    assert {row.id for row in written_df.collect()} == {"b"}


def test_initial_votes_are_retracted_once_and_never_for_null_ids(deliver):
    change_without_change_id = make_change(3, "b", "C", lon=0.5) | {"change_id": None}
    assert deliver(
        make_change(1, "a", "B", lon=1.5),
        make_change(2, None, "C", lon=0.5),
        change_without_change_id,
    ) == (("C", 2), ("B", 3))
    deletes = (
        make_change(4 + n, address_id, None, "delete")
        for n, address_id in enumerate(["a", "b", None])
    )
    assert deliver(*deletes) == ((None, 0), ("B", 2))
