"""Partitioning helpers that keep tasks balanced when keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from arpent.storage import get_file_size, materialize

# Below this count, skewed keys are embedded in the query plan, so filtering on them needs no shuffle.
_MAX_COLLECTED_KEYS = 1000
_SMALL_INPUT_BYTES_PER_CORE = 32 << 20
_TINY_INPUT_BYTES_PER_CORE = 64 << 10


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def repartition_if_needed(df: DataFrame, splittable: bool = True) -> DataFrame:
    """Repartition input with fewer files than cores before costly per-row work, unless the scan is already parallel."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(files) >= cores:
        return df
    total_bytes = sum(get_file_size(spark, file) for file in files)
    num_partitions = min(cores, total_bytes // _TINY_INPUT_BYTES_PER_CORE)
    scan_is_parallel = splittable and total_bytes >= cores * _SMALL_INPUT_BYTES_PER_CORE
    return (
        df
        if scan_is_parallel or num_partitions <= len(files)
        else df.repartition(num_partitions)
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Repartition by ``keys``, or round-robin, with a fixed count so AQE cannot coalesce small but costly tasks."""
    spark = df.sparkSession
    num_partitions = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return df.repartition(int(num_partitions), *keys)


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key summary back to its rows with null-safe key matching.

    AQE splits a skewed partition only if both sides come directly from a shuffle. Joining on a struct of the keys,
    instead of the summary's grouping columns, forces that shuffle. The hash is the first join key because a number
    sorts much faster than a struct.
    """
    if mismatched_keys := [
        key for key in keys if dict(df.dtypes)[key] != dict(summary.dtypes)[key]
    ]:
        raise TypeError(
            f"The keys {mismatched_keys} must have the same type on both sides"
        )
    join_keys = (
        f"xxhash64({', '.join(keys)}) AS _hash",
        f"struct({', '.join(keys)}) AS _key",
    )
    right = summary.selectExpr(
        *join_keys, *(name for name in summary.columns if name not in keys)
    )
    return (
        df.selectExpr("*", *join_keys)
        .join(right, ["_hash", "_key"], how)
        .drop("_hash", "_key")
    )


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], threshold: int, weight: str = "1"
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups weighing up to ``threshold`` and skewed groups with their ``group_size`` (or None)."""
    hot_keys = (
        df.groupBy(*keys)
        .agg(expr(f"sum({weight}) AS group_size"))
        .filter(f"group_size > {threshold}")
    )
    collected = hot_keys.limit(_MAX_COLLECTED_KEYS).toArrow()
    if not len(collected):
        return df, None
    hot_keys = (
        df.sparkSession.createDataFrame(collected)
        if len(collected) < _MAX_COLLECTED_KEYS
        else materialize(hot_keys)
    )
    return join_summary(df, hot_keys, keys, "left_anti"), join_summary(
        df, hot_keys, keys
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum of ``amount`` over preceding rows per key. An amount of 1 gives a zero-based rank.

    Rows are range-partitioned and each partition is offset by the total of the preceding ones, so no task needs a
    whole group. The partitions are materialized because their bounds are sampled and would change on recomputation.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partitioned = partitioned.selectExpr(
        "*", f"bigint({amount}) AS _amount", "true AS _is_row"
    )

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum("_amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("_amount")

    totals = partitioned.groupBy(*keys, "_range").agg(F.sum("_amount").alias("_amount"))
    offset_window = Window.partitionBy(*keys).orderBy("_range")
    row_window = Window.partitionBy(*keys, "_range").orderBy("_is_row", *order_by)
    offsets = totals.withColumns(
        {"_amount": sum_preceding(offset_window), "_is_row": lit(False)}
    )
    summed = partitioned.unionByName(offsets, allowMissingColumns=True).withColumn(
        output_col, sum_preceding(row_window)
    )
    return summed.filter("_is_row").select(*df.columns, output_col)


def with_blocks(
    df: DataFrame, keys: Sequence[str], x: str, y: str, size: int, weight: str = "1"
) -> DataFrame:
    """Add ``block``, splitting each group into the fewest Z-ordered blocks with a total ``weight`` of ``size`` each.

    Blocks are derived from each row's rank within its group, so they do not depend on the input partitioning. Only a
    block's last row can push it over ``size``.
    """
    extents = df.groupBy(*keys).agg(
        expr(
            f"struct(min({x}) AS x, min({y}) AS y, greatest(max({x}) - min({x}), max({y}) - min({y}), 1E-9) AS span)"
        ).alias("_extent")
    )
    # Parsing binary digits as base 4 spreads the bits, so that the two axes interleave into a Z-order value.
    spread_bits = [
        f"bigint(conv(bin(bigint(({value} - _extent.{axis}) / _extent.span * {2**31 - 1})), 4, 10))"
        for axis, value in (("x", x), ("y", y))
    ]
    z_indexed = join_summary(df, extents, keys).selectExpr(
        *df.columns,
        f"{spread_bits[0]} * 2 + {spread_bits[1]} AS _z",
        f"xxhash64({', '.join(df.columns)}) AS _tie",
    )
    ordered = with_running_total(z_indexed, keys, ["_z", "_tie"], weight, "_before")
    return ordered.selectExpr(*df.columns, f"_before DIV {size} AS block")
