"""Approximate nearest neighbour search with cross-polytope LSH (Andoni et al., 2015).

Each hash table applies fast Hadamard pseudo-rotations to a vector and buckets it by the nearest signed axis. A query
probes its nearest buckets in every table, and the resulting candidates are reranked by exact inner product.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    isnotnull,
    lit,
    xxhash64,
)

from arpent.kernels.arrays import expand_groups, run_lengths, flag_run_starts
from arpent.llm.vectors import (
    INNER_PRODUCT_TOLERANCE,
    to_list_array,
    to_matrix,
    batch_by_dimension,
    inner_products,
    is_valid_vector,
    rescale_rows,
)
from arpent.operators.partitioning import join_summary, repartition_by_keys
from arpent.storage import materialize

_BUCKET_KEY = ["dimension", "table", "bucket"]
_ROWS_PER_BUCKET = 256
_MIN_AXES = 16


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    size = len(vectors)
    for level in range(size.bit_length() - 1):
        halves = vectors.reshape(1 << level, 2, -1)
        vectors = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], 1
        ).reshape(vectors.shape)
    return vectors / size**0.5


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Hash functions for an index of ``rows`` vectors. Large indexes concatenate several hashes into each bucket id."""

    rows: int
    tables: int
    seed: int

    def shape(self, dimension: int) -> tuple[int, int]:
        """Return the padded number of axes and the number of rotations per bucket id."""
        num_axes = max(1 << (dimension - 1).bit_length(), _MIN_AXES)
        num_rotations = 1
        while self.rows >= _ROWS_PER_BUCKET * (2 * num_axes) ** (num_rotations + 1):
            num_rotations += 1
        return num_axes, num_rotations

    def buckets(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest bucket ids for each vector and hash table, nearest first."""
        num_axes, num_rotations = self.shape(vectors.shape[1])
        vectors = rescale_rows(vectors)
        normalized = np.zeros((num_axes, len(vectors), 1), np.float32)
        normalized[: vectors.shape[1], :, 0] = vectors.T / np.linalg.norm(
            vectors, axis=1
        )
        sign_flips = np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (num_rotations, 3, num_axes, 1, self.tables)
        )
        scores = np.zeros((len(vectors), self.tables, 1), np.float32)
        bucket_ids = np.zeros(scores.shape, np.int64)
        for rotation in sign_flips:
            rotated = normalized
            for signs in rotation:
                rotated = hadamard_transform(rotated * signs)
            projections = np.concatenate([rotated, -rotated]).transpose(1, 2, 0)
            top_axes = _top_indices(projections, num_probes)
            probe_scores = (
                scores[..., None]
                + np.take_along_axis(projections, top_axes, -1)[..., None, :]
            )
            probe_ids = bucket_ids[..., None] * 2 * num_axes + top_axes[..., None, :]
            probe_scores, probe_ids = (
                array.reshape(len(vectors), self.tables, -1)
                for array in (probe_scores, probe_ids)
            )
            top_probes = _top_indices(probe_scores, num_probes)
            scores = np.take_along_axis(probe_scores, top_probes, -1)
            bucket_ids = np.take_along_axis(probe_ids, top_probes, -1)
        return bucket_ids


def _top_indices(values: np.ndarray, count: int) -> np.ndarray:
    return (
        values.argmax(-1, keepdims=True)
        if count == 1
        else np.argsort(-values, kind="stable")[..., :count]
    )


def _assign_buckets(
    vectors: DataFrame, lsh: CrossPolytopeLSH, num_probes: int
) -> DataFrame:
    """Materialize ``vectors`` with a ``buckets`` array of the bucket ids to probe, ordered by hash table."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in batch_by_dimension(batches, max(1, 512 // num_probes)):
            yield batch.append_column(
                "buckets",
                to_list_array(lsh.buckets(matrix, num_probes).reshape(len(batch), -1)),
            )

    schema = vectors.withColumn(
        "buckets", lit(None).cast("array<long>")
    ).schema.toNullable()
    return materialize(vectors.mapInArrow(hash_batches, schema))


def _rank_duplicates(index: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct embedding, so that heavy duplication does not increase query cost.

    Exact duplicates share every bucket and score, and ties are broken by the smaller id. Only the first ``k`` can reach
    the top k, plus one more if the query itself is among them. Spark applies this limit on both sides of the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        index.withColumn("place", row_number)
        .filter(col("place") <= k + 1)
        .drop("place")
    )


def _explode_buckets(bucketed: DataFrame, num_tables: int) -> DataFrame:
    """Explode ``buckets`` into one row per vector, hash table and probed bucket."""
    exploded = bucketed.selectExpr(
        "*", f"size(buckets) DIV {num_tables} AS probes"
    ).selectExpr("*", "posexplode(buckets)")
    return exploded.selectExpr(
        *bucketed.drop("buckets").columns,
        "int(pos DIV probes) AS table",
        "col AS bucket",
    )


def _assign_single_bucket(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("*", "0 AS table", "0L AS bucket")


def _top_k_per_query(
    k: int, query_id: np.ndarray, vec_id: np.ndarray, score: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the ``k`` highest-scoring distinct ids for each query."""
    order = np.lexsort((-score, vec_id, query_id))
    order = order[flag_run_starts(query_id[order], vec_id[order])]
    order = order[np.lexsort((-score[order], query_id[order]))]
    order = order[expand_groups(run_lengths(flag_run_starts(query_id[order])))[1] < k]
    return query_id[order], vec_id[order], score[order]


def _rerank(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        results = []
        for block_pair in zip(batch["queries"], batch["rows"]):
            query_id, vec_id = (
                block.values.field("vec_id").to_numpy() for block in block_pair
            )
            queries, candidates = (
                to_matrix(block.values.field("embedding")) for block in block_pair
            )
            approx_scores = queries @ candidates.T
            not_self = query_id[:, None] != vec_id
            # Widen the shortlist to allow for self-matches, duplicate ids and rounding error in the matrix product.
            shortlist_size = min(
                k + 1 + len(vec_id) - len(np.unique(vec_id)), len(vec_id)
            )
            tolerance = (
                INNER_PRODUCT_TOLERANCE
                * np.linalg.norm(queries, axis=1)
                * np.linalg.norm(candidates, axis=1).max()
            )
            i, j = np.nonzero(
                not_self
                & (
                    approx_scores
                    >= (
                        np.partition(approx_scores, -shortlist_size)[:, -shortlist_size]
                        - tolerance
                    )[:, None]
                )
            )
            results.append(
                _top_k_per_query(
                    k, query_id[i], vec_id[j], inner_products(queries, candidates, i, j)
                )
            )
        yield pa.record_batch(
            list(_top_k_per_query(k, *map(np.concatenate, zip(*results)))),
            ["query_id", "vec_id", "score"],
        )


def _search_buckets(
    queries: DataFrame, corpus: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return each query's top ``k`` matches within its buckets. Both sides of a skewed bucket are split into blocks."""
    members = queries.withColumn("asks", lit(True)).unionByName(
        corpus.withColumn("asks", lit(False))
    )
    block_counts = members.groupBy(*_BUCKET_KEY).agg(
        expr(f"int(ceil(count_if(asks) / {block_size})) AS query_blocks"),
        expr(f"int(ceil(count_if(NOT asks) / {block_size})) AS row_blocks"),
    )
    members = join_summary(
        members,
        materialize(block_counts.filter("query_blocks > 0 AND row_blocks > 0")),
        _BUCKET_KEY,
    )
    members = members.selectExpr(
        "*",
        "int(pmod(xxhash64(vec_id), if(asks, query_blocks, row_blocks))) AS own",
        "explode(sequence(0, if(asks, row_blocks, query_blocks) - 1)) AS other",
    ).selectExpr(
        *_BUCKET_KEY,
        "if(asks, own, other) AS query_block",
        "if(asks, other, own) AS row_block",
        "asks",
        "struct(vec_id, embedding) AS member",
    )
    pair_key = [*_BUCKET_KEY, "query_block", "row_block"]
    block_pairs = (
        repartition_by_keys(members, pair_key)
        .groupBy(*pair_key)
        .agg(
            expr("collect_list(member) FILTER (WHERE asks) AS queries"),
            expr("collect_list(member) FILTER (WHERE NOT asks) AS rows"),
        )
    )
    block_pairs = block_pairs.select("queries", "rows").filter(
        "size(queries) > 0 AND size(rows) > 0"
    )
    matches = block_pairs.mapInArrow(
        partial(_rerank, k), "query_id long, vec_id long, score double"
    )
    matches = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(col("vec_id").cast("long"), "embedding").filter(
        isnotnull("vec_id") & is_valid_vector()
    )
    return materialize(vectors.distinct().withColumn("dimension", F.size("embedding")))


def _tune_probe_count(
    queries: DataFrame,
    corpus: DataFrame,
    ground_truth: DataFrame,
    lsh: CrossPolytopeLSH,
    recall: float,
) -> int:
    """Find the fewest probes per table that reach ``recall`` on ``ground_truth``, which must be small enough to collect."""
    ground_truth = ground_truth.join(
        queries.selectExpr("vec_id AS query_id", "embedding AS query"), "query_id"
    )
    pairs = corpus.join(broadcast(ground_truth), "vec_id").filter(
        "size(query) = dimension"
    )
    pairs = (
        pairs.groupBy("query").agg(collect_list("embedding").alias("nearest")).toArrow()
    )
    query_vectors = [np.array([query.as_py()]) for query in pairs["query"]]
    neighbour_buckets = [
        lsh.buckets(to_matrix(neighbours.values), 1) for neighbours in pairs["nearest"]
    ]
    num_probes = 1
    while query_vectors:
        hits = [
            (buckets == lsh.buckets(query, num_probes)).any((1, 2))
            for query, buckets in zip(query_vectors, neighbour_buckets)
        ]
        if np.concatenate(hits).mean() >= recall:
            break
        num_probes += 1 + num_probes // 4
    return num_probes


def exact_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 20, block_size: int = 1024
) -> DataFrame:
    """Run a blocked brute-force search, as ground truth for measuring the recall of ``nearest_neighbours``."""
    return _search_buckets(
        _assign_single_bucket(_prepare_vectors(queries)),
        _assign_single_bucket(_prepare_vectors(corpus)),
        k,
        block_size,
    )


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    num_tables: int = 8,
    sample_queries: int = 64,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` by inner product.

    The whole corpus is indexed. The probe count is the smallest that reaches the target ``recall`` on a sample of at
    most ``sample_queries`` queries. A query with fewer than ``k`` candidates in its buckets falls back to brute-force
    search. Scores are exact, ties are broken by the smaller id, and a query never matches its own id.

    Rows with a null id are ignored, as are vectors that are null, zero or have a null or non-finite component.
    Vectors of different dimensions are never compared. Duplicate rows count once, and an id with several vectors
    gets its highest score.
    """
    queries = _prepare_vectors(queries)
    corpus = _prepare_vectors(corpus)
    lsh = CrossPolytopeLSH(corpus.count(), num_tables, seed)
    sample = materialize(
        queries.orderBy(xxhash64(lit(seed), "vec_id", "embedding")).limit(
            sample_queries
        )
    )
    ground_truth = _search_buckets(
        _assign_single_bucket(sample), _assign_single_bucket(corpus), k, block_size
    )
    num_probes = _tune_probe_count(sample, corpus, ground_truth, lsh, recall)

    bucketed_queries = _assign_buckets(queries, lsh, num_probes)
    index = _assign_buckets(corpus, lsh, 1)
    candidates = materialize(_rank_duplicates(index, k))
    matches = materialize(
        _search_buckets(
            _explode_buckets(bucketed_queries, num_tables),
            _explode_buckets(candidates, num_tables),
            k,
            block_size,
        )
    )
    complete_query_ids = matches.filter(col("rank") == k).select("query_id")
    incomplete_queries = materialize(
        queries.join(complete_query_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return matches
    fallback_matches = _search_buckets(
        _assign_single_bucket(incomplete_queries),
        _assign_single_bucket(corpus),
        k,
        block_size,
    )
    return matches.join(complete_query_ids, "query_id", "left_semi").unionByName(
        fallback_matches
    )
