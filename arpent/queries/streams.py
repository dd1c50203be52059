"""Streaming jobs that replay the full address changes table in micro-batches.

When an output folder is set, a rerun resumes from the previous run and processes only newly added rows.
"""

from pyspark.sql import DataFrame, SparkSession

from arpent.plans.boundaries import BoundaryBuild
from arpent.sources.tables import Sources, read_table
from arpent.storage import get_job_input_path, get_job_output
from arpent.streaming.activity import track_daily_activity, watch_unknown_codes
from arpent.streaming.feed import replay_feed
from arpent.streaming.zones import locate_changes, track_zone_labels


def _prepare_stream_job(
    spark: SparkSession, folder: str, job_name: str
) -> tuple[DataFrame, str]:
    feed = replay_feed(
        read_table(spark, folder, "address_changes"),
        f"{get_job_input_path(spark, job_name)}/feed",
    )
    return feed, get_job_output(spark, job_name).root


def stream_daily_code_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate upsert counts and bounding boxes by day and postal code to detect stale boundaries."""
    return track_daily_activity(*_prepare_stream_job(spark, folder, "daily-activity"))


def stream_unknown_code_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each postal code missing from the registry once it has enough positions to form a cluster."""
    feed, output_root = _prepare_stream_job(spark, folder, "alerts")
    return watch_unknown_codes(
        feed, read_table(spark, folder, "postal_registry"), output_root
    )


def stream_locate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Join each upsert to its zone and flag whether its postal code matches the zone's label."""
    feed, output_root = _prepare_stream_job(spark, folder, "located-changes")
    return locate_changes(
        feed, BoundaryBuild.from_folder(spark, folder).labelled_zones, output_root
    )


def stream_zone_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update zone labels as addresses are added, moved, recoded and deleted."""
    sources, (feed, output_root) = Sources.read(spark, folder), _prepare_stream_job(
        spark, folder, "zone-labels"
    )
    return track_zone_labels(
        feed, sources.zones, sources.postal_registry, sources.addresses, output_root
    )
