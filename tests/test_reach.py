"""Tests for pairwise distances between shapes that span many blocks."""

import itertools

import numpy as np
import pytest

from arpent.operators import reach
from tests import brute
from tests.helpers import make_shapes_df


def test_distance_join_of_dense_shapes_matches_brute_force_with_bounded_blocks(
    spark, watch
):
    clouds = (
        np.random.default_rng(3).uniform([2, 45], [2.3, 45.2], (40, 12, 2)).round(6)
    )
    layer = [
        (f"{n:02}", f"MULTIPOINT({','.join(f'{x} {y}' for x, y in cloud)})")
        for n, cloud in enumerate(clouds)
    ]
    min_distances = {
        (f"{a:02}", f"{b:02}"): min(
            brute.great_circle_distance(*point, *clouds[b].T).min()
            for point in clouds[a]
        )
        for a, b in itertools.combinations(range(len(clouds)), 2)
    }
    get_segment_counts = watch(
        reach, "piece_gaps", lambda block: sum(map(len, block.as_py())) // 4
    )
    actual = reach.find_pairs_within_distance(
        make_shapes_df(spark, layer), "key", 1500, block_segments=40
    ).collect()
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        {pair: distance for pair, distance in min_distances.items() if distance <= 1500}
    )
    assert 0 < max(get_segment_counts()) <= 40
