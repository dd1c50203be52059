"""Document keys, row replication and size-bounded chunking of texts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, row_number, struct, xxhash64

# IDs may be null or non-unique, so the key combines the ID with a hash of the text. Duplicate rows share a key.
DOC_KEY = ["doc_id", "digest"]


def key_columns() -> list[Column]:
    return [col("doc_id"), xxhash64("doc_id", "text").alias("digest")]


def replicate_rows(
    docs: DataFrame, copy_counts: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Replicate the rows of ``docs``, keeping all columns, so that each document appears ``copies`` times in total.

    ``copy_counts`` contains ``DOC_KEY``, the ``also_by`` columns and ``copies``, which is summed per key. If a
    document has duplicate rows in ``docs``, its copies are distributed evenly among them.
    """
    # The join and the window share a single key column, so the texts are shuffled only once.
    join_key = concat_ws(" ", "digest", "doc_id", *also_by).alias("key")
    copy_counts = (
        copy_counts.filter("copies > 0")
        .groupBy(join_key)
        .agg(F.sum("copies").alias("copies"), count("*").alias("rows"))
    )
    joined = (
        docs.select(*key_columns(), *also_by, struct("*").alias("row"))
        .select(join_key, "row")
        .join(copy_counts, "key")
    )
    joined = joined.withColumn(
        "turn", row_number().over(Window.partitionBy("key").orderBy("key"))
    )
    return joined.selectExpr(
        "row",
        "explode(array_repeat(0, if(turn <= rows, int((copies + rows - turn) DIV rows), 0)))",
    ).select("row.*")


def chunk_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose ``sizes`` sum to at most ``limit``.

    An oversized row gets its own slice. Null sizes count as 0.
    """
    cumulative_sizes = np.cumsum(pc.fill_null(sizes, 0).to_numpy(), dtype=np.int64)
    start, consumed = 0, 0
    while start < len(cumulative_sizes):
        stop = max(
            start + 1, int(np.searchsorted(cumulative_sizes, consumed + limit, "right"))
        )
        yield slice(start, stop)
        start, consumed = stop, cumulative_sizes[stop - 1]
