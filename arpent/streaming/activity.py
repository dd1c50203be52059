"""Streaming aggregations of the change feed: daily activity per postal code and alerts for unregistered codes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arpent.storage import Versions
from arpent.streaming.buckets import BucketedTable
from arpent.streaming.feed import process_available_batches, get_job_table

WATERMARK_HOURS = 24
ALERT_MIN_POSITIONS = 5

_HAS_COORDINATES = "lon IS NOT NULL AND lat IS NOT NULL"
_POSITION_KEYS = ["code_postal", "lon", "lat"]
_CODE_STATS_SCHEMA = "code_postal string, positions bigint, earliest array<struct<seen_at: timestamp, lon: double, lat: double>>"
_ALERTS_SCHEMA = (
    "code_postal string, positions bigint, first_seen_at timestamp, alert_at timestamp"
)


def track_daily_activity(feed: DataFrame, root: str) -> DataFrame:
    """Update and return upsert statistics per UTC day and postal code. Changes are deduplicated by ``change_id``."""
    keys = ["change_day", "code_postal"]
    delay_micros = "unix_micros(received_at) - unix_micros(changed_at)"
    daily_stats = (
        feed.filter("change_type = 'upsert'")
        .dropDuplicates(["change_id"])
        .withColumn(
            "change_day",
            expr("date_from_unix_date(int(floor(unix_seconds(changed_at) / 86400)))"),
        )
        .groupBy(keys)
        .agg(
            expr("count(*) AS upserts"),
            expr(
                f"count_if({delay_micros} > {WATERMARK_HOURS * 3600 * 10**6}) AS late_upserts"
            ),
            expr(f"count_if(NOT ({_HAS_COORDINATES})) AS unplaced"),
            *(
                expr(
                    f"{agg_func}(IF({_HAS_COORDINATES}, {axis}, NULL)) AS {agg_func}_{axis}"
                )
                for agg_func in ("min", "max")
                for axis in ("lon", "lat")
            ),
        )
    )
    table = get_job_table(feed.sparkSession, root)

    def open_snapshot(before: float) -> BucketedTable:
        return BucketedTable.open(
            table, before, "days", daily_stats.schema, key="change_day"
        )

    def upsert_batch(updates: DataFrame, version: int) -> None:
        snapshot = open_snapshot(version)
        affected_buckets = snapshot.touched_by(updates)
        combined = snapshot.read(affected_buckets).unionByName(updates)
        # Counts only increase, so the row with the highest count is the latest.
        latest = combined.groupBy(keys).agg(expr("max_by(struct(*), upserts) AS day"))
        with table.new(version) as folder:
            snapshot.write(latest.select("day.*"), folder, affected_buckets)

    process_available_batches(daily_stats, root, upsert_batch, "update")
    return open_snapshot(math.inf).read()


def get_alerts_table(table: Versions, before: float = math.inf) -> BucketedTable:
    """Open the alerts table at the latest version below ``before``. It holds one current alert per postal code."""
    return BucketedTable.open(
        table, before, "alerts", _ALERTS_SCHEMA, key="code_postal"
    )


def _update_code_stats(
    code_stats: DataFrame, observations: DataFrame, threshold: int
) -> DataFrame:
    """Merge new observations into each postal code's ``positions`` count and its ``earliest`` positions."""
    counts = code_stats.select("code_postal", "positions").union(
        observations.select("code_postal", "positions")
    )
    return (
        code_stats.selectExpr("code_postal", "inline(earliest)")
        .unionByName(observations.drop("positions"))
        .groupBy(_POSITION_KEYS)
        .agg(expr("min(seen_at) AS seen_at"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY code_postal ORDER BY seen_at, lon, lat) AS place",
        )
        .filter(f"place <= {threshold}")
        .groupBy("code_postal")
        .agg(expr("sort_array(collect_list(struct(seen_at, lon, lat))) AS earliest"))
        .join(
            counts.groupBy("code_postal").agg(expr("sum(positions) AS positions")),
            "code_postal",
        )
    )


def watch_unknown_codes(
    feed: DataFrame,
    registry: DataFrame,
    root: str,
    threshold: int = ALERT_MIN_POSITIONS,
) -> DataFrame:
    """Update and return one stored alert per unregistered postal code with at least ``threshold`` distinct positions.

    Streaming state is keyed by position to avoid skew from high-volume codes. Any observation can lower a position's
    first-seen timestamp, but only the first one for that position increments the code's count.
    """
    table = get_job_table(feed.sparkSession, root)
    registered_codes = (
        registry.select("code_postal").distinct().selectExpr("*", "true AS registered")
    )
    observations = (
        feed.filter(
            f"change_type = 'upsert' AND code_postal IS NOT NULL AND {_HAS_COORDINATES}"
        )
        .join(registered_codes, "code_postal", "left")
        .filter("registered IS NULL")
        .selectExpr(
            "code_postal", "lon + 0D AS lon", "lat + 0D AS lat", "changed_at AS seen_at"
        )
    )
    distinct_positions = observations.dropDuplicates(_POSITION_KEYS).selectExpr(
        "*", "1L AS positions"
    )

    def update_alerts(batch: DataFrame, version: int) -> None:
        code_stats = BucketedTable.open(
            table, version, "tally", _CODE_STATS_SCHEMA, key="code_postal"
        )
        affected_buckets = code_stats.touched_by(batch)
        with table.new(version) as folder:
            code_stats = code_stats.write(
                _update_code_stats(code_stats.read(affected_buckets), batch, threshold),
                folder,
                affected_buckets,
            )
            alerts = (
                code_stats.read(affected_buckets)
                .filter(f"positions >= {threshold}")
                .selectExpr(
                    "code_postal",
                    "positions",
                    "array_min(earliest.seen_at) AS first_seen_at",
                    "array_max(earliest.seen_at) AS alert_at",
                )
            )
            get_alerts_table(table, version).write(alerts, folder, affected_buckets)

    process_available_batches(
        distinct_positions.union(observations.selectExpr("*", "0L")),
        root,
        update_alerts,
    )
    return get_alerts_table(table).read()
