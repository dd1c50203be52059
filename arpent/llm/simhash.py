"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), using exact tiled comparison.

Fingerprints are sorted by popcount and split into tiles. Each tile pair is compared with one XOR and one popcount,
unless its popcount ranges already rule out a match within the Hamming radius. To avoid cost quadratic in the corpus
size, blocking keys first partition the fingerprints into groups of a few thousand without missing any matching pair.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
)

from arpent.kernels.arrays import label_components
from arpent.llm.blocks import build_block_pairs, assign_blocks
from arpent.llm.documents import DOC_KEY, key_columns
from arpent.operators.components import connected_components
from arpent.operators.partitioning import join_summary
from arpent.storage import materialize

_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15
_TILE_SIZE = 256


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, offset, None) for offset in range(width))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def simhash_fingerprint(text_col: str = "text", shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash: the bitwise majority of the XXH64 hashes of a text's word shingles, ignoring ASCII case.

    Text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            (_compute_simhash(text.as_py() or b"", shingle_words) for text in encoded),
            pa.int64(),
        )

    return arrow_udf(compute_fingerprints, "long")(text_col)


def build_blocking_masks(radius: int, min_bits: int) -> list[int]:
    """Build masks of at least ``min_bits`` bits such that fingerprints within ``radius`` match under at least one.

    By the pigeonhole principle, at least ``k`` of ``radius + k`` disjoint bit fields must be identical, so there is one
    mask for each combination of ``k`` fields.
    """
    fields_per_mask = next(
        (k for k in range(1, 4) if k * (64 // (radius + k)) >= min_bits), None
    )
    fields_per_mask, width = (
        (fields_per_mask, math.ceil(min_bits / fields_per_mask))
        if fields_per_mask
        else (1, 64 // (radius + 1))
    )
    fields = [(2**width - 1) << (width * i) for i in range(radius + fields_per_mask)]
    masks = np.array(
        [
            sum(combination)
            for combination in itertools.combinations(fields, fields_per_mask)
        ],
        np.uint64,
    )
    return masks.view(np.int64).tolist()


def find_candidate_tile_pairs(
    left: np.ndarray, right: np.ndarray, radius: int, diagonal: bool
) -> np.ndarray:
    """Return the start offsets of tile pairs that may contain a match, given the sorted popcounts of both sides."""
    (left_min, left_max), (right_min, right_max) = (
        (
            popcounts[::_TILE_SIZE].astype(int),
            np.maximum.reduceat(popcounts, range(0, len(popcounts), _TILE_SIZE)).astype(
                int
            ),
        )
        for popcounts in (left, right)
    )
    is_candidate = (right_min - left_max[:, None] <= radius) & (
        left_min[:, None] - right_max <= radius
    )
    return np.argwhere(np.triu(is_candidate) if diagonal else is_candidate) * _TILE_SIZE


def _spanning_forest_edges(
    left: np.ndarray, right: np.ndarray, radius: int, diagonal: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per fingerprint, preserving the connected components of all pairs within ``radius``."""
    left, right = (
        side[np.argsort(np.bitwise_count(side), kind="stable")]
        for side in (left, right)
    )
    nodes = np.concatenate([left, right])
    right, right_offset = (left, 0) if diagonal else (right, len(left))
    root = np.arange(len(nodes))
    for row, column in find_candidate_tile_pairs(
        np.bitwise_count(left), np.bitwise_count(right), radius, diagonal
    ):
        is_match = (
            np.bitwise_count(
                left[row : row + _TILE_SIZE, None] ^ right[column : column + _TILE_SIZE]
            )
            <= radius
        )
        src, dst = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
        src = root[row + src]
        dst = root[right_offset + column + dst]
        if (src != dst).any():
            root = label_components(len(nodes), src, dst)[root]
    has_parent = root != np.arange(len(nodes))
    return nodes[root[has_parent]], nodes[has_parent]


def _link_blocks(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for diagonal, *blocks in zip(batch["diagonal"], batch["left"], batch["right"]):
            left, right = (block.values.to_numpy().view(np.uint64) for block in blocks)
            src, dst = _spanning_forest_edges(left, right, radius, diagonal.as_py())
            yield pa.record_batch({"a": src.view(np.int64), "b": dst.view(np.int64)})


def link_fingerprints(
    fingerprints: DataFrame, radius: int, group_size: int = 8192
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all ``fingerprint`` values within Hamming distance ``radius``.

    Each group holds about ``group_size`` distinct fingerprints. Skewed groups are split into blocks and compared pairwise.
    """
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    min_bits = max(
        (radius + 1).bit_length(),
        (distinct_fingerprints.count() // group_size).bit_length(),
    )
    masks = array(
        *(lit(mask).cast("long") for mask in build_blocking_masks(radius, min_bits))
    )
    members = distinct_fingerprints.select("fingerprint", explode(masks).alias("mask"))
    members = members.withColumn("masked", expr("fingerprint & mask"))
    blocking_key = ["mask", "masked"]
    block_pairs = build_block_pairs(
        assign_blocks(members, blocking_key, "fingerprint", 2 * group_size),
        blocking_key,
        col("fingerprint"),
    )
    return block_pairs.mapInArrow(
        partial(_link_blocks, radius), "a long, b long"
    ).distinct()


def find_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, group_size: int = 8192
) -> DataFrame:
    """Return each row's ``fingerprint``, ``component_id`` (the smallest id in its cluster) and ``kept`` flag.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and no such pair is missed. Texts with
    no words all have fingerprint 0 and so form one cluster. Each cluster keeps the document with the smallest id, with
    nulls last and ties broken by a hash of the text. Duplicate rows count as one document and get the same result.
    """
    hashed_docs = materialize(
        docs.select(
            *key_columns(),
            simhash_fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    components = connected_components(
        link_fingerprints(hashed_docs, radius, group_size)
    )
    hashed_docs = join_summary(
        hashed_docs,
        materialize(components.withColumnRenamed("node", "fingerprint")),
        ["fingerprint"],
        "left",
    )
    hashed_docs = hashed_docs.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOC_KEY)
    representatives = hashed_docs.groupBy("component").agg(
        F.min(sort_key).alias("leader")
    )
    return join_summary(hashed_docs, representatives, ["component"]).select(
        *DOC_KEY,
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("kept")
    )
