"""Pack documents into training sequences with best-fit decreasing bin packing (Ding et al., 2024).

Packing is planned on a histogram of chunk lengths, whose size depends on the sequence length rather than the corpus
size (Krell et al., 2021). Chunks are then assigned to the planned slots by their rank among chunks of equal length.
"""

import bisect
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from arpent.llm.tokenizing import (
    encode_by_words,
    encode_whole,
    load_tokenizer,
    encodes_words_independently,
)
from arpent.operators.partitioning import with_running_total
from arpent.storage import materialize


class SlotRun(NamedTuple):
    """A run of consecutive ``sequences``, with ``each`` slots of size ``length`` per sequence starting at ``offset``."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def chunk_documents(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool = False
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of ``capacity`` tokens (the last may be shorter).

    Each chunk has ``doc_id``, its index ``piece``, ``start``, ``length``, ``ids_crc32`` (a checksum of its token ids as
    little-endian 32-bit integers) and, if ``with_ids`` is set, ``ids``. Null or empty text yields one chunk containing
    only ``end_id``. Rows are chunked independently, including duplicates and rows with a null id. ``tokenizer`` is a
    JSON definition.
    """
    encode = encode_by_words if encodes_words_independently(tokenizer) else encode_whole

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_tokenizer = None
        for batch in filter(len, batches):
            loaded_tokenizer = loaded_tokenizer or load_tokenizer(tokenizer)
            chunks = []
            for row, ids in enumerate(
                encode(loaded_tokenizer, pc.fill_null(batch["text"], ""))
            ):
                ids = np.append(ids, end_id).astype("<u4")
                for start in range(0, len(ids), capacity):
                    chunk = ids[start : start + capacity]
                    chunks.append(
                        (
                            row,
                            start,
                            len(chunk),
                            zlib.crc32(chunk),
                            chunk.view("<i4") if with_ids else None,
                        )
                    )
            row, start, length, checksum, ids = zip(*chunks)
            columns = {
                "doc_id": batch["doc_id"].take(pa.array(row)),
                "piece": pa.array(np.array(start) // capacity, pa.int32()),
                "start": pa.array(start),
                "length": pa.array(length),
                "ids_crc32": pa.array(checksum),
                "ids": pa.array(ids, pa.list_(pa.int32())),
            }
            yield pa.record_batch(columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, ids array<int>"
    chunks = docs.select("doc_id", "text").mapInArrow(chunk_batches, schema)
    return chunks if with_ids else chunks.drop("ids")


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing on a histogram of chunk lengths, filling sequences with identical layouts in bulk."""
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    free_sizes: list[int] = []
    slots, next_sequence = [], 0

    def add_open_run(free_size: int, first_sequence: int, num_sequences: int) -> None:
        if free_size and num_sequences:
            if not open_runs[free_size]:
                bisect.insort(free_sizes, free_size)
            open_runs[free_size].append((first_sequence, num_sequences))

    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit = bisect.bisect_left(free_sizes, length)
            if best_fit < len(free_sizes):
                free_size = free_sizes[best_fit]
                first_sequence, num_available = open_runs[free_size].pop()
                if not open_runs[free_size]:
                    del free_sizes[best_fit]
            else:
                free_size, first_sequence, num_available = (
                    capacity,
                    next_sequence,
                    -(-remaining // (capacity // length)),
                )
                next_sequence += num_available
            chunks_per_sequence = min(free_size // length, remaining)
            num_sequences = min(num_available, remaining // chunks_per_sequence)
            slots.append(
                SlotRun(
                    length,
                    rank,
                    first_sequence,
                    num_sequences,
                    chunks_per_sequence,
                    capacity - free_size,
                )
            )
            add_open_run(
                free_size - chunks_per_sequence * length, first_sequence, num_sequences
            )
            add_open_run(
                free_size, first_sequence + num_sequences, num_available - num_sequences
            )
            rank += num_sequences * chunks_per_sequence
    return slots


def bin_slots(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Return the planned slot runs, with one row for each ``bin`` of ``stride`` ranks that a run overlaps.

    A frequent short length can fill gaps in thousands of runs. Giving it as many bins as runs limits the fan-out of
    the range join: each chunk is compared with about two runs instead of all of them.
    """
    slots, rows = plan_slots(histogram, capacity), []
    runs_per_length = Counter(run.length for run in slots)
    for run in slots:
        stride, last_rank = (
            -(-histogram[run.length] // runs_per_length[run.length]),
            run.first_rank + run.sequences * run.each - 1,
        )
        rows += [
            (*run, stride, bin_id)
            for bin_id in range(run.first_rank // stride, last_rank // stride + 1)
        ]
    column_names = [*SlotRun._fields, "stride", "bin"]
    return pa.table(
        dict(
            zip(column_names, np.array(rows, np.int64).reshape(-1, len(column_names)).T)
        )
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``chunk_documents``. Sequences fill from 0 without gaps.

    Chunks of equal length are ordered by document id and chunk index, so the result is deterministic.
    """
    chunks = materialize(chunks)
    # Both tables are bounded: there are at most ``capacity`` lengths, and each splits only a few runs of sequences.
    plan = chunks.sparkSession.createDataFrame(
        bin_slots(dict(chunks.groupBy("length").count().collect()), capacity)
    )
    strides = plan.filter("first_rank = 0 AND bin = 0").select("length", "stride")

    ranked = with_running_total(
        chunks, ["length"], ["doc_id", "piece", "ids_crc32"], "1", "rank"
    )
    binned = ranked.join(broadcast(strides), "length").selectExpr(
        *ranked.columns, "rank DIV stride AS bin"
    )
    candidate_slots = binned.join(broadcast(plan), ["length", "bin"]).withColumn(
        "slot", expr("rank - first_rank")
    )
    return candidate_slots.filter("slot >= 0 AND slot < sequences * each").selectExpr(
        *chunks.columns,
        "first_sequence + slot DIV each AS sequence_id",
        "offset + slot % each * length AS offset",
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool = False
) -> DataFrame:
    """Chunk the documents and assign each chunk a position in a sequence of at most ``capacity`` tokens."""
    return pack_chunks(
        chunk_documents(docs, tokenizer, capacity, end_id, with_ids), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids`` and chunk start ``offsets``. Requires chunks packed with ``with_ids=True``."""
    grouped = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, ids))) AS pieces")
    )
    return grouped.selectExpr(
        "sequence_id", "flatten(pieces.ids) AS ids", "pieces.offset AS offsets"
    )
