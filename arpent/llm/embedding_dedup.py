"""Embedding deduplication by random-hyperplane LSH (Charikar, 2002), exact cosine checks and connected components."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from arpent.kernels.arrays import label_components
from arpent.llm.blocks import build_block_pairs, assign_blocks
from arpent.llm.vectors import (
    INNER_PRODUCT_TOLERANCE,
    to_list_array,
    to_matrix,
    batch_by_dimension,
    inner_products,
    is_valid_vector,
    rescale_rows,
)
from arpent.operators.components import LINKS_PER_TASK, connected_components
from arpent.operators.partitioning import join_summary
from arpent.storage import materialize

_MAX_TABLES = 128
_BUCKET_KEY = ["scope", "dimension", "table", "signature"]


def choose_lsh_params(
    num_vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Choose table and bit counts so that a pair at the threshold is missed with probability at most ``miss_rate``.

    Uses enough bits to put most unrelated vectors in singleton buckets, unless that would require too many tables.
    """
    collision_prob = 1 - math.acos(min(threshold, 1 - 1e-9)) / math.pi
    for bits in range(min(num_vectors.bit_length() + 1, 31), 0, -1):
        tables = math.ceil(math.log(miss_rate) / math.log1p(-(collision_prob**bits)))
        if tables <= _MAX_TABLES:
            break
    return tables, bits


def _compute_signatures(
    tables: int, bits: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hyperplanes = {}
    for batch, vectors in batch_by_dimension(batches):
        dim = vectors.shape[1]
        if dim not in hyperplanes:
            hyperplanes = {
                dim: np.random.default_rng(seed).standard_normal((dim, tables * bits))
            }
        signs = (rescale_rows(vectors) @ hyperplanes[dim] > 0).reshape(
            len(batch), tables, bits
        )
        signatures = signs @ (1 << np.arange(bits, dtype=np.int32))
        yield batch.append_column("signatures", to_list_array(signatures))


def _flag_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Flag the pairs whose cosine similarity is at least ``threshold``.

    Pairs within the fast matrix product's rounding error of the threshold are recomputed individually.
    """
    left, right = rescale_rows(left), rescale_rows(right)
    norms = np.outer(
        *(np.sqrt(np.cumsum(side * side, axis=1)[:, -1]) for side in (left, right))
    )
    cosines = left @ right.T / norms
    a, b = np.nonzero(np.abs(cosines - threshold) < INNER_PRODUCT_TOLERANCE)
    cosines[a, b] = inner_products(left, right, a, b) / norms[a, b]
    return cosines >= threshold


def _verify_candidates(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each matched ``node`` of a block pair with its matching row count (``links``) and local component ``root``."""
    for batch in filter(len, batches):
        members = pa.concat_arrays([batch["left"].flatten(), batch["right"].flatten()])
        node, copies = (members.field(name).to_numpy() for name in ("node", "copies"))
        vectors = members.field("embedding")
        signatures = to_matrix(members.field("signatures"), np.int32)
        bounds = np.cumsum(
            [
                0,
                *(
                    size
                    for side in ("left", "right")
                    for size in batch[side].value_lengths().tolist()
                ),
            ]
        )
        link_counts = np.zeros(len(node), np.int64)
        root = node.copy()
        for row, (table, diagonal) in enumerate(
            zip(batch["table"].tolist(), batch["diagonal"].tolist())
        ):
            left = slice(*bounds[row : row + 2])
            right = left if diagonal else slice(*bounds[len(batch) + row :][:2])
            is_similar = _flag_similar_pairs(
                to_matrix(vectors[left]), to_matrix(vectors[right]), threshold
            )
            a, b = np.nonzero(np.triu(is_similar, 1) if diagonal else is_similar)
            a, b = a + left.start, b + right.start
            # Count each pair only in the first hash table where it shares a bucket.
            for prior_signatures in signatures.T[:table]:
                if not len(a):
                    break
                is_new = prior_signatures[a] != prior_signatures[b]
                a, b = a[is_new], b[is_new]
            if len(a):
                np.add.at(
                    link_counts, np.concatenate([a, b]), copies[np.concatenate([b, a])]
                )
                linked, endpoints = np.unique([a, b], return_inverse=True)
                root[linked] = node[linked[label_components(len(linked), *endpoints)]]
        yield pa.record_batch(
            {"node": node, "root": root, "links": link_counts}
        ).filter(link_counts > 0)


def find_redundant_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets whose members' ``signatures`` all match in an earlier table, which already covers every pair."""
    prior_buckets = members.selectExpr(
        *_BUCKET_KEY, "posexplode(slice(signatures, 1, table)) AS (earlier, home)"
    )
    compared = prior_buckets.groupBy(*_BUCKET_KEY, "earlier").agg(
        expr("min(home) = max(home) AS together")
    )
    return compared.filter("together").select(*_BUCKET_KEY).distinct()


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    miss_rate: float = 1e-6,
    block_size: int = 512,
    links_per_task: int = LINKS_PER_TASK,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``n_links``, ``component_id`` (the smallest ``vec_id`` in its component) and ``kept`` flag.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold`` and, if ``within``
    names a column, their values in it are equal and non-null. There are no false positives, and each link is missed
    with probability below ``miss_rate``. Exact duplicates are hashed once, and pairs are counted without being
    materialized. An oversized bucket is compared in blocks, and skipped if a single bucket of an earlier hash table
    contained all its members.

    Vectors of different dimensions are never linked. A vector that is null, zero or has a null or non-finite element
    has no links. Duplicate rows are linked to each other. A row with a null ID is linked as usual but never kept.
    """
    scope = col(within) if within else lit(0)
    scoped_df = embeddings.select("vec_id", "embedding", scope.alias("scope"))
    is_valid = is_valid_vector() & col("scope").isNotNull()
    dedup_key = ["scope", "embedding"]
    valid_df = scoped_df.filter(is_valid)

    tables, bits = choose_lsh_params(embeddings.count(), threshold, miss_rate)
    nodes = valid_df.groupBy(*dedup_key).agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = nodes.withColumn("node", monotonically_increasing_id())
    schema = nodes.withColumn(
        "signatures", lit(None).cast("array<int>")
    ).schema.toNullable()
    nodes = materialize(
        nodes.mapInArrow(partial(_compute_signatures, tables, bits, seed), schema)
    )

    members = nodes.selectExpr(
        "node",
        "scope",
        "size(embedding) AS dimension",
        "posexplode(signatures) AS (table, signature)",
    )
    member_cols = ["node", "copies", "embedding", "signatures"]
    blocked_df = materialize(assign_blocks(members, _BUCKET_KEY, "node", block_size))
    oversized_df = blocked_df.filter("blocks > 1").join(
        nodes.select("node", "signatures"), "node"
    )
    blocked_df = join_summary(
        blocked_df,
        materialize(find_redundant_buckets(oversized_df)),
        _BUCKET_KEY,
        "left_anti",
    )
    block_pairs = build_block_pairs(
        blocked_df.join(nodes.select(*member_cols), "node"),
        _BUCKET_KEY,
        struct(*member_cols),
    )
    matches = materialize(
        block_pairs.mapInArrow(
            partial(_verify_candidates, threshold), "node long, root long, links long"
        )
    )

    links = (
        matches.filter("node != root")
        .selectExpr("least(node, root) AS a", "greatest(node, root) AS b")
        .distinct()
    )
    labelled = nodes.join(
        materialize(connected_components(links, links_per_task)), "node", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = join_summary(labelled, component_ids, ["component"]).join(
        matches.groupBy("node").sum("links"), "node", "left"
    )
    node_results = labelled.selectExpr(
        *dedup_key, "copies - 1 + coalesce(`sum(links)`, 0) AS n_links", "component_id"
    )
    invalid_df = scoped_df.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    result = (
        join_summary(valid_df, node_results, dedup_key)
        .select(*invalid_df.columns)
        .unionByName(invalid_df)
    )
    return result.withColumn("kept", expr("coalesce(vec_id = component_id, false)"))
