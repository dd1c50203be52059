"""Blockwise comparison within hash buckets, which splits a skewed bucket into many tasks of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from arpent.operators.partitioning import join_summary, repartition_by_keys
from arpent.storage import materialize


def assign_blocks(
    members: DataFrame, bucket_cols: Sequence[str], id_col: str, block_size: int
) -> DataFrame:
    """Add each member's ``block`` index and its bucket's block count, ``blocks``.

    Each block holds up to roughly ``block_size`` members. Singleton buckets have no pairs to compare and are dropped.
    """
    bucket_sizes = members.groupBy(*bucket_cols).count().filter("count > 1")
    block_counts = materialize(
        bucket_sizes.selectExpr(
            *bucket_cols, f"int(ceil(count / {block_size})) AS blocks"
        )
    )
    return join_summary(members, block_counts, bucket_cols).withColumn(
        "block", expr(f"int(pmod(xxhash64({id_col}), blocks))")
    )


def build_block_pairs(
    blocked_df: DataFrame, bucket_cols: Sequence[str], member: Column
) -> DataFrame:
    """Return one row per pair of blocks in each bucket, with their members in the arrays ``left`` and ``right``.

    Each pair of members in a bucket is compared in exactly one row. A block paired with itself is flagged
    ``diagonal`` and populates only ``left``.
    """
    replicated = blocked_df.select(
        *bucket_cols,
        "block",
        member.alias("member"),
        expr("explode(sequence(0, blocks - 1)) AS other"),
    )
    replicated = replicated.selectExpr(
        *bucket_cols,
        "member",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block <= other AS is_left",
    )
    pair_key = [*bucket_cols, "low", "high"]
    block_pairs = (
        repartition_by_keys(replicated, pair_key)
        .groupBy(*pair_key)
        .agg(
            expr("collect_list(member) FILTER (WHERE is_left) AS left"),
            expr("collect_list(member) FILTER (WHERE NOT is_left) AS right"),
        )
    )
    return block_pairs.selectExpr(
        *bucket_cols, "low = high AS diagonal", "left", "right"
    ).filter("size(left) > 0 AND (diagonal OR size(right) > 0)")
