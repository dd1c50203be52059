"""Copy-on-write tables in which each batch rewrites only the buckets containing its keys."""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from arpent.storage import Versions, read_text_file, list_subfolders, write_text_file

NUM_BUCKETS_CONF = "spark.arpent.streamBuckets"


@dataclass(frozen=True)
class BucketedTable:
    """A snapshot of a table hash-partitioned by ``key`` into ``count`` buckets.

    Each version stores the changed buckets and a manifest mapping each bucket to the version that last wrote it (``homes``).
    """

    versions: Versions
    name: str
    schema: StructType | str
    key: str
    count: int
    homes: Mapping[int, str]

    @classmethod
    def open(
        cls,
        versions: Versions,
        before: float,
        name: str,
        schema: StructType | str,
        key: str,
    ) -> "BucketedTable":
        """Open the snapshot at the latest version below ``before``, or an empty table if there is none.

        A new table's bucket count is ``spark.arpent.streamBuckets``, defaulting to the number of shuffle partitions.
        """
        conf = versions.spark.conf
        manifest = {
            "count": conf.get(
                NUM_BUCKETS_CONF, conf.get("spark.sql.shuffle.partitions")
            ),
            "homes": [],
        }
        for folder in versions.history(before, limit=1):
            manifest = json.loads(
                read_text_file(versions.spark, f"{folder}/{name}.json")
            )
        return cls(
            versions, name, schema, key, int(manifest["count"]), dict(manifest["homes"])
        )

    def _bucket(self) -> Column:
        return expr(f"int(pmod(xxhash64({self.key}), {self.count}))")

    def touched_by(self, df: DataFrame) -> list[int]:
        return [bucket for (bucket,) in df.select(self._bucket()).distinct().collect()]

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets, or all buckets by default."""
        selected_buckets = (
            self.homes.keys() if buckets is None else self.homes.keys() & buckets
        )
        folders = (
            f"{self.versions.root}/{self.homes[bucket]}/{self.name}/bucket={bucket}"
            for bucket in selected_buckets
        )
        return self.versions.spark.read.schema(self.schema).parquet(*folders)

    def write(
        self, df: DataFrame, folder: str, replaced_buckets: Collection[int] = ()
    ) -> "BucketedTable":
        """Write ``df`` to the new version ``folder``, replacing the given buckets, and return the new snapshot."""
        spark = self.versions.spark
        target = f"{folder}/{self.name}"
        bucketed = df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        bucketed.write.partitionBy("bucket").parquet(target)
        bucket_versions = {
            bucket: self.homes[bucket]
            for bucket in self.homes.keys() - replaced_buckets
        }
        bucket_versions |= {
            int(name.removeprefix("bucket=")): folder.rpartition("/")[2]
            for name in list_subfolders(spark, target)
        }
        write_text_file(
            spark,
            f"{target}.json",
            json.dumps({"count": self.count, "homes": sorted(bucket_versions.items())}),
        )
        return replace(self, homes=bucket_versions)
