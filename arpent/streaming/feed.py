"""Streaming Parquet source for the address change feed, and helpers for writing job results.

Batch ``n`` derives version ``n + 2`` of the job's table from earlier versions; version 1 is reserved for the initial
state. Writes are idempotent: a batch replayed after a restart rewrites the same version, so nothing is lost or duplicated.
No watermark is set, because changes must be counted however late they arrive. The resulting state is kept off-heap
in RocksDB, unless the session configures another state store.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from arpent.schemas import TABLE_SCHEMAS
from arpent.storage import Versions, exists, scratch_scope

FIRST_BATCH_VERSION = 2

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    reader = spark.readStream.schema(TABLE_SCHEMAS["address_changes"]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay_feed(changes: DataFrame, folder: str, num_batches: int = 3) -> DataFrame:
    """Append the changes not yet in ``folder``, then stream it in roughly ``num_batches`` micro-batches."""
    num_files = max(num_batches, changes.rdd.getNumPartitions())
    if is_resuming := exists(changes.sparkSession, folder):
        changes = changes.exceptAll(
            changes.sparkSession.read.schema(changes.schema).parquet(folder)
        )
    if not (is_resuming and changes.isEmpty()):
        changes.repartitionByRange(num_files, "received_at", "change_id").write.parquet(
            folder, "append"
        )
    return read_feed(changes.sparkSession, folder, math.ceil(num_files / num_batches))


def get_job_table(spark: SparkSession, root: str) -> Versions:
    return Versions(spark, f"{root}/table")


def process_available_batches(
    stream: DataFrame,
    root: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` with each new micro-batch and its version number, resuming from the checkpoint in ``root``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # Force full evaluation: Spark commits a batch's state only if every partition was computed.
            batch.write.format("noop").mode("append").save()
            with scratch_scope(batch.sparkSession):
                write_batch(batch, batch_id + FIRST_BATCH_VERSION)
        finally:
            batch.unpersist()

    conf = stream.sparkSession.conf
    for key, value in _ROCKSDB_STATE_CONF.items():
        conf.set(key, conf.get(key, value))
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
