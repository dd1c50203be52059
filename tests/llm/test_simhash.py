import random

import numpy as np
import pytest
import xxhash

from arpent.llm.queries import simhash_duplicates
from arpent.llm.simhash import (
    build_blocking_masks,
    link_fingerprints,
    find_candidate_tile_pairs,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    sort_by_repr,
    generate_text,
    rows,
    reference_connected_components,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_hamming_components(fingerprints, radius):
    unique_fps = np.array(sorted(set(fingerprints)), np.uint64)
    return reference_connected_components(
        {
            int(fp): unique_fps[np.bitwise_count(unique_fps ^ fp) <= radius].tolist()
            for fp in unique_fps
        }
    )


def assert_duplicate_groups(spark, folder, input_rows):
    doc_fingerprints = [(i, reference_simhash(text)) for i, text in input_rows]
    components = reference_hamming_components([fp for _, fp in doc_fingerprints], 4)
    min_doc_ids = {}
    for i, fp in sorted(pair for pair in doc_fingerprints if pair[0] is not None):
        min_doc_ids.setdefault(components[fp], i)
    result = rows(simhash_duplicates(spark, folder))
    assert [row[:3] for row in result] == sort_by_repr(
        (i, f"{fp:016x}", min_doc_ids.get(components[fp])) for i, fp in doc_fingerprints
    )
    assert len({row for row in result if row[3]}) == len(set(components.values()))


def test_duplicate_groups_match_reference_on_input_tables(spark, folder, table):
    assert_duplicate_groups(
        spark, folder, [(row["doc_id"], row["text"]) for row in table("documents")]
    )


def test_edge_cases_and_near_duplicates_match_reference(spark, corpus):
    near_duplicates = [
        (100 + i, f"{generate_text(i % 3, 400)} {generate_text(i, i % 9)}")
        for i in range(60)
    ]
    input_rows = [*EDGE_CASE_ROWS, *near_duplicates, (50, "ONE two three")]
    assert_duplicate_groups(spark, corpus(documents=input_rows), input_rows)


@pytest.mark.parametrize(
    "radius, bits",
    [(0, 1), (0, 64), (3, 3), (4, 12), (4, 13), (4, 27), (4, 40), (10, 4)],
)
def test_fingerprints_within_radius_share_a_blocking_key(radius, bits):
    masks = build_blocking_masks(radius, bits)
    rng = random.Random(0)
    covered_bits = [bit for bit in range(64) if any(mask >> bit & 1 for mask in masks)]
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(covered_bits, radius))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_tile_pairs_are_pruned_only_beyond_radius():
    popcounts = np.repeat(np.uint8([20, 24, 25, 40]), 256)
    assert (
        find_candidate_tile_pairs(popcounts, popcounts, 4, True) // 256
    ).tolist() == [[0, 0], [0, 1], [1, 1], [1, 2], [2, 2], [3, 3]]


@pytest.mark.parametrize("group_size", [100, 8192])
def test_components_match_reference_for_chains_and_skewed_groups(spark, group_size):
    rng, fingerprints = random.Random(1), []
    for chain in range(400):
        fp = rng.getrandbits(64) & (-1 << 40 if chain % 2 else -1)
        for _ in range(12):
            fp ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(40 * (chain % 2), 64), rng.choice([1, 4, 4, 5])
                )
            )
            fingerprints.append(fp)
    signed_fps = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    adjacency = {fp: [] for fp in fingerprints}
    for a, b in link_fingerprints(
        spark.createDataFrame(zip(signed_fps), "fingerprint long"), 4, group_size
    ).collect():
        adjacency[a % 2**64].append(b % 2**64)
        adjacency[b % 2**64].append(a % 2**64)
    assert reference_connected_components(adjacency) == reference_hamming_components(
        fingerprints, 4
    )
