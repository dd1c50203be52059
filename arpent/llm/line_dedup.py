"""Line-level deduplication across documents.

Only line hashes are sorted. The result is a run-length encoded bitmap of the lines to keep in each document, which
is much smaller than the text and can be stored, inspected and applied later.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    count_distinct,
    expr,
    length,
    lit,
    struct,
    translate,
)

from arpent.kernels.arrays import flag_run_starts
from arpent.llm.documents import DOC_KEY, key_columns
from arpent.operators.partitioning import join_summary
from arpent.storage import materialize

# Use two 64-bit hashes, because a single one would collide among the lines of a large corpus.
_HASH_COLUMNS = ["high", "low"]
_LOCATION_COLUMNS = [*DOC_KEY, "position"]
_SPLIT_LINES_SQL = r"split(coalesce({}, ''), '\n')"


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = docs.select(*key_columns(), "text").selectExpr(
        *DOC_KEY, f"posexplode({_SPLIT_LINES_SQL.format('text')})"
    )
    normalized = translate(
        btrim("col", lit(string.whitespace)),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    is_long_enough = length(btrim("col", lit(string.whitespace))) >= min_length
    keyed_lines = lines.filter(is_long_enough).select(
        *DOC_KEY, col("pos").alias("position"), normalized.alias("key")
    )
    return keyed_lines.selectExpr(
        "xxhash64(key) AS high", "xxhash64(1, key) AS low", *_LOCATION_COLUMNS
    )


def _scan_occurrences(
    min_documents: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan sorted line occurrences and yield those to drop and those still unresolved (flagged ``open``).

    A line's document frequency counts only its first occurrence in each document. The first and last lines of a batch
    may continue in other batches, so their occurrences in the first ``min_documents`` documents stay unresolved.
    Occurrences beyond those are dropped regardless of what other batches contain.
    """
    for batch in filter(len, batches):
        high, low, digest, position = (
            batch[name].to_numpy() for name in (*_HASH_COLUMNS, "digest", "position")
        )
        first_of_line = flag_run_starts(high, low)
        first_in_document = flag_run_starts(high, low, digest)
        line_idx = np.cumsum(first_of_line) - 1
        cumulative_docs = np.cumsum(first_in_document)
        doc_rank = cumulative_docs - cumulative_docs[first_of_line][line_idx]
        is_duplicate = (
            np.bincount(line_idx[first_in_document])[line_idx] >= min_documents
        )
        is_unresolved = ((line_idx == 0) | (line_idx == line_idx[-1])) & (
            doc_rank < min_documents
        )
        is_first = (doc_rank == 0) & (position == position[first_of_line][line_idx])
        is_dropped = is_duplicate & ~(is_first & keep_first)
        yield batch.append_column("open", pa.array(is_unresolved)).filter(
            is_unresolved | is_dropped
        )


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Return ``runs`` for each document with lines to drop: alternating keep and drop counts, starting with keep.

    Lines after the last run are kept. Texts are split on line feeds, and lines are compared after trimming ASCII
    whitespace and lowercasing ASCII letters. A line of at least ``min_length`` code points that appears in at least
    ``min_documents`` documents is dropped everywhere. With ``keep_first``, its first occurrence by ID (nulls first)
    and position is kept. A very frequent line can span multiple range partitions, which avoids skew.

    A null or empty text counts as one empty line. Duplicate rows count as one document and have the same lines dropped.
    """
    occurrences = materialize(_hash_lines(docs, min_length))
    sorted_df = occurrences.repartitionByRange(
        *_HASH_COLUMNS, *_LOCATION_COLUMNS
    ).sortWithinPartitions(*_HASH_COLUMNS, *_LOCATION_COLUMNS)
    schema = occurrences.withColumn("open", lit(True)).schema.toNullable()
    scanned = materialize(
        sorted_df.mapInArrow(
            partial(_scan_occurrences, min_documents, keep_first), schema
        )
    )

    unresolved = scanned.filter("open")
    location = struct(*_LOCATION_COLUMNS)
    line_stats = unresolved.groupBy(*_HASH_COLUMNS).agg(
        count_distinct("digest").alias("documents"), F.min(location).alias("first")
    )
    boundary_drops = join_summary(
        unresolved, line_stats.filter(col("documents") >= min_documents), _HASH_COLUMNS
    )
    if keep_first:
        boundary_drops = boundary_drops.filter(location != col("first"))
    dropped = (
        scanned.filter("NOT open")
        .select(*_LOCATION_COLUMNS)
        .unionByName(boundary_drops.select(*_LOCATION_COLUMNS))
    )

    drops_by_doc = dropped.groupBy(*DOC_KEY).agg(collect_list("position").alias("at"))
    drops_by_doc = drops_by_doc.withColumn(
        "after", expr("transform(at, position -> position + 1)")
    )
    boundaries_sql = (
        "sort_array(concat(array_except(at, after), array_except(after, at))) AS flips"
    )
    runs_sql = (
        "transform(flips, (flip, i) -> flip - if(i = 0, 0, flips[i - 1])) AS runs"
    )
    return drops_by_doc.selectExpr(*DOC_KEY, boundaries_sql).selectExpr(
        *DOC_KEY, runs_sql
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row of ``docs`` as the struct ``row``, with ``n_lines``, ``n_dropped`` and the filtered ``kept_text``.

    If every line is dropped, ``kept_text`` is empty. A null text stays null.
    """
    joined = join_summary(
        docs.select(*key_columns(), struct("*").alias("row")), bitmaps, DOC_KEY, "left"
    )
    joined = joined.selectExpr(
        "row", "runs", f"{_SPLIT_LINES_SQL.format('row.text')} AS lines"
    )
    drop_mask_sql = "flatten(transform(runs, (run, i) -> array_repeat(i % 2 = 1, run)))"
    kept_text_sql = rf"array_join(zip_with(lines, {drop_mask_sql}, (line, dropped) -> if(dropped, NULL, line)), '\n')"
    return joined.selectExpr(
        "row",
        "bigint(size(lines)) AS n_lines",
        "coalesce(aggregate(filter(runs, (run, i) -> i % 2 = 1), 0L, (total, run) -> total + run), 0) AS n_dropped",
        f"if(runs IS NULL, row.text, {kept_text_sql}) AS kept_text",
    )
