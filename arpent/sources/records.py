"""Splits CSV and JSON files of any size into records, using multiple tasks per file.

Whether a character is a record boundary depends on all preceding text, since it may be quoted or nested in brackets.
Each file is therefore first read as chunks, each with its quote parity and change in nesting depth. Prefix sums then
give each chunk its initial parser state, and the few records that span chunks are reassembled by an aggregation.
"""

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from arpent.operators.partitioning import with_running_total
from arpent.storage import materialize

# Parquet is read in batches of several thousand rows, so chunks must be small.
CHUNK_BYTES = 1 << 13

_CHUNK_KEYS = ["path", "block", "place"]


@dataclass(frozen=True)
class RecordSyntax:
    """Record boundary rules. Chunks start at ``separator``, as do records unless ``nests`` is set (e.g. for JSON)."""

    separator: str
    nests: bool

    def scan(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each byte's value, cumulative quote parity, and change in nesting depth if unquoted."""
        byte_values = np.frombuffer(
            re.sub(rb"(?s)\\.", b"  ", text) if self.nests else text, np.uint8
        )
        depth_deltas = np.zeros(256, np.int8)
        if self.nests:
            depth_deltas[list(b"[{")], depth_deltas[list(b"]}")] = 1, -1
        return (
            byte_values,
            np.logical_xor.accumulate(byte_values == ord('"')),
            depth_deltas[byte_values],
        )

    def starts(self, text: bytes, quoted: bool, depth: int) -> list[int]:
        """Return the record start offsets in a chunk, given its initial quote state and nesting depth."""
        byte_values, parity, depth_deltas = self.scan(text)
        unquoted = parity == quoted
        if not self.nests:
            return np.flatnonzero(
                unquoted & (byte_values == ord(self.separator))
            ).tolist()
        level = depth + np.cumsum(depth_deltas * unquoted) + (depth_deltas < 0)
        return np.flatnonzero(
            unquoted & (level == 2) & ((depth_deltas != 0) | (byte_values == ord(",")))
        ).tolist()


# Every record except the first includes its leading newline.
CSV_LINES = RecordSyntax("\n", nests=False)
# A record starts at each bracket and comma of the arrays and objects that are direct children of the root.
JSON_MEMBERS = RecordSyntax("{", nests=True)


def _split_into_chunks(
    syntax: RecordSyntax, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    separator = syntax.separator.encode()
    chunk_ids = itertools.count()
    seen_blocks = set()
    for batch in filter(len, batches):
        paths, blocks, texts = batch.to_pydict().values()
        chunk_groups = np.cumsum([len(text) + 1 for text in texts]) // size
        chunks = []
        for (path, block, _), rows in itertools.groupby(
            zip(paths, blocks, chunk_groups, texts), lambda row: row[:3]
        ):
            is_file_start = block == 0 and (path, block) not in seen_blocks
            seen_blocks.add((path, block))
            text = separator * (not is_file_start) + separator.join(
                row[3] for row in rows
            )
            _, parity, depth_deltas = syntax.scan(text)
            state_deltas = (
                parity[-1:].sum(),
                depth_deltas[~parity].sum(),
                depth_deltas[parity].sum(),
            )
            chunks.append((path, block, next(chunk_ids), text, *map(int, state_deltas)))
        yield pa.record_batch(
            list(zip(*chunks)),
            names=[*_CHUNK_KEYS, "text", "quotes", "rise", "rise_if_quoted"],
        )


def _split_at_record_starts(
    syntax: RecordSyntax, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [
            [
                text[start:end]
                for start, end in itertools.pairwise(
                    [0, *syntax.starts(text, quoted, depth), len(text)]
                )
            ]
            for text, quoted, depth in zip(
                *batch.select(["text", "quoted", "depth"]).to_pydict().values()
            )
        ]
        yield batch.select(_CHUNK_KEYS).append_column(
            "parts", pa.array(parts, pa.list_(pa.binary()))
        )


def _with_prefix_sum(chunks: DataFrame, value_expr: str, output_col: str) -> DataFrame:
    return with_running_total(
        chunks, ["path"], ["block", "place"], value_expr, output_col
    )


def split_records(
    spark: SparkSession,
    paths: str | list[str],
    syntax: RecordSyntax,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the ``path``, zero-based ``number`` and ``text`` of each record in the files at or under ``paths``."""
    fragments = spark.read.text(
        paths, lineSep=syntax.separator, recursiveFileLookup=True
    ).selectExpr("_metadata.file_path", "_metadata.file_block_start", "binary(value)")
    key_schema = "path string, block long, place long"
    schema = f"{key_schema}, text binary, quotes long, rise long, rise_if_quoted long"
    chunks = materialize(
        fragments.mapInArrow(partial(_split_into_chunks, syntax, size), schema)
    )

    states = _with_prefix_sum(chunks.drop("text"), "quotes", "earlier").withColumn(
        "quoted", expr("earlier % 2 = 1")
    )
    if syntax.nests:
        states = _with_prefix_sum(states, "IF(quoted, rise_if_quoted, rise)", "depth")
    states = states.selectExpr(
        *_CHUNK_KEYS, "quoted", "depth" if syntax.nests else "0 AS depth"
    )
    split_chunks = chunks.join(states, _CHUNK_KEYS).mapInArrow(
        partial(_split_at_record_starts, syntax), f"{key_schema}, parts array<binary>"
    )
    split_chunks = materialize(split_chunks.withColumn("starts", F.size("parts") - 1))

    parts = split_chunks.join(
        _with_prefix_sum(split_chunks.drop("parts"), "starts", "first").drop("starts"),
        _CHUNK_KEYS,
    )
    parts = parts.selectExpr("*", "posexplode(parts)").selectExpr(
        *_CHUNK_KEYS,
        "first + pos AS number",
        "string(col) AS text",
        "pos IN (0, starts) AS at_edge",
    )
    merged_text = expr(
        "array_join(sort_array(collect_list(struct(block, place, text))).text, '') AS text"
    )
    boundary_records = (
        parts.filter("at_edge").groupBy("path", "number").agg(merged_text)
    )
    return (
        parts.filter("NOT at_edge")
        .select("path", "number", "text")
        .union(boundary_records)
    )
