import math

import numpy as np
import pytest

from arpent.llm.embedding_dedup import (
    find_embedding_duplicates,
    find_redundant_buckets,
    choose_lsh_params,
)
from arpent.llm.neighbours import (
    CrossPolytopeLSH,
    exact_neighbours,
    hadamard_transform,
    nearest_neighbours,
)
from arpent.llm.queries import embedding_duplicates, nearest_embeddings
from tests.llm.samples import sort_by_repr, rows, reference_connected_components

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]


def make_clustered_vectors():
    """Return random vectors, a cluster about as wide as the threshold (a third of rows), duplicates and an arc chain."""
    rng = np.random.default_rng(0)
    unrelated = rng.normal(size=(300, 24))
    angles = np.arange(25)[:, None] * 0.19
    cluster = unrelated[0] + rng.normal(size=(200, 24)) * 0.14
    chain = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    vectors = np.concatenate(
        [
            unrelated * rng.uniform(0.5, 2, (300, 1)),
            cluster,
            np.tile(cluster[0], (60, 1)),
            chain,
        ]
    )
    return rng.permutation(vectors).astype(np.float32).astype(float)


def brute_force_neighbours(input_rows, k=20):
    ids = np.array([row[0] for row in input_rows])
    vectors = np.array([row[1] for row in input_rows])
    for query_id, query in zip(ids[ids % 20 == 0].tolist(), vectors[ids % 20 == 0]):
        scores = np.cumsum(vectors * query, 1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        )


def assert_recall(result, input_rows):
    expected = list(brute_force_neighbours(input_rows))
    vectors_by_id = {row[0]: np.array(row[1]) for row in input_rows}
    assert sorted(row[:2] for row in result) == sorted(row[:2] for row in expected)
    assert sorted(result) == sorted(result, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, neighbour_id, score in result:
        assert query_id != neighbour_id and score == pytest.approx(
            vectors_by_id[query_id] @ vectors_by_id[neighbour_id]
        )
    assert len(
        {row[::2] for row in result} & {row[::2] for row in expected}
    ) >= 0.93 * len(expected)


@pytest.mark.parametrize("limits", [{}, {"block_size": 16, "links_per_task": 150}])
def test_duplicate_counts_and_components_match_brute_force(embeddings, limits):
    vectors = make_clustered_vectors()
    labels = (np.arange(len(vectors)) % 9 == 0).astype(int)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    component_ids = reference_connected_components(
        {i: np.flatnonzero(row).tolist() for i, row in enumerate(adjacency)}
    )
    embeddings_df = embeddings(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    )
    expected = [
        (i, int(row.sum()), component_ids[i], component_ids[i] == i)
        for i, row in enumerate(adjacency)
    ]
    assert rows(
        find_embedding_duplicates(embeddings_df, within="label", **limits)
    ) == sort_by_repr(expected)


def test_counts_all_duplicate_pairs_in_dense_cluster(embeddings):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=24) + rng.normal(size=(150, 24)) * 0.02
    result_df = find_embedding_duplicates(
        embeddings(list(enumerate(cluster.tolist()))), block_size=16
    )
    assert rows(result_df) == sort_by_repr((i, 149, 0, i == 0) for i in range(150))


def test_bucket_is_redundant_only_if_subset_of_bucket_in_earlier_table(spark):
    signatures = [[1, 4, 6, 7], [1, 5, 6, 7], [2, 5, 6, 7]]
    members_df = spark.createDataFrame(
        zip(signatures), "signatures array<int>"
    ).selectExpr(
        "*",
        "0 AS scope",
        "2 AS dimension",
        "posexplode(signatures) AS (table, signature)",
    )
    assert rows(find_redundant_buckets(members_df), "table", "signature") == [
        (1, 4),
        (3, 7),
    ]


def test_deduplication_handles_edge_case_vectors(spark, corpus):
    invalid_rows = [(10 + i, vector, 0) for i, vector in enumerate(INVALID_VECTORS * 2)]
    input_rows = [
        (1, [1, 2], 0),
        (1, [1, 2], 0),
        (2, [1e30, 2e30], 0),
        (None, [2, 4], 0),
        (3, [1, 2, 0], 0),
    ]
    input_rows += [(4, [1, 2], None), (5, [1, 2], None), (6, [1, 2], 1), *invalid_rows]
    expected = [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (None, 3, 1, False)]
    expected += [(i, 0, i, True) for i, *_ in input_rows[4:]]
    assert rows(
        embedding_duplicates(spark, corpus(embeddings=input_rows))
    ) == sort_by_repr(expected)


@pytest.mark.parametrize("vectors", [0, 10**3, 10**11])
@pytest.mark.parametrize("threshold", [0.8, 0.98, 1.0])
def test_lsh_params_bound_false_negative_rate_across_sizes(vectors, threshold):
    num_tables, num_bits = choose_lsh_params(vectors, threshold, 1e-6)
    assert (
        1 - (1 - math.acos(threshold) / math.pi) ** num_bits
    ) ** num_tables <= 1e-6 and num_tables <= 128


def test_fast_transform_matches_hadamard_matrix():
    index = np.arange(16)
    assert np.array_equal(
        hadamard_transform(np.eye(16)) * 4,
        np.where(np.bitwise_count(index[:, None] & index) % 2, -1, 1),
    )


def test_large_index_probes_axis_combinations_starting_with_primary_bucket():
    lsh = CrossPolytopeLSH(rows=10**6, tables=3, seed=0)
    vectors = np.random.default_rng(0).normal(size=(5, 10))
    probed_buckets = lsh.buckets(vectors, 32 * 32)
    assert (np.sort(probed_buckets) == np.arange(32 * 32)).all()
    assert np.array_equal(lsh.buckets(vectors * 4, 1), probed_buckets[..., :1])
    assert np.array_equal(lsh.buckets(vectors, 7), probed_buckets[..., :7])


def test_recall_on_embeddings_table(spark, folder, table):
    input_rows = [
        (row["vec_id"], row["embedding"])
        for row in table("embeddings")
        if row["embedding"]
    ]
    assert_recall(rows(nearest_embeddings(spark, folder)), input_rows)


def test_recall_with_unequal_norms_and_skewed_buckets(embeddings):
    input_rows = list(enumerate(make_clustered_vectors().tolist()))
    embeddings_df = embeddings(input_rows)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert_recall(
        rows(
            nearest_neighbours(
                queries_df, embeddings_df, sample_queries=16, block_size=32
            )
        ),
        input_rows,
    )
    assert rows(
        exact_neighbours(queries_df, embeddings_df, block_size=16)
    ) == sort_by_repr(brute_force_neighbours(input_rows))


def test_ranking_matches_brute_force_with_many_duplicate_vectors(embeddings):
    vectors = np.random.default_rng(0).normal(size=(900, 8)).astype(np.float32)
    vectors[::3] = 10 * vectors[0]
    input_rows = list(enumerate(vectors.tolist()))
    embeddings_df = embeddings(input_rows)
    result_df = nearest_neighbours(
        embeddings_df.filter("vec_id % 60 = 0"), embeddings_df, block_size=16
    )
    assert rows(result_df) == sort_by_repr(
        row for row in brute_force_neighbours(input_rows) if row[0] % 60 == 0
    )


def test_small_table_with_edge_cases_returns_all_valid_candidates(spark, corpus):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [0.5, 3.0]),
        (3, [0.5, -3.0]),
        (20, [0.0, 1.0]),
    ]
    excluded_rows = [
        (40 + 20 * i, vector) for i, vector in enumerate(INVALID_VECTORS)
    ] + [(None, [9.0, 9.0]), (5, [1.0, 1.0, 1.0])]
    result_df = nearest_embeddings(
        spark, corpus(embeddings=valid_rows * 2 + excluded_rows)
    )
    assert rows(result_df) == sort_by_repr(brute_force_neighbours(valid_rows))
