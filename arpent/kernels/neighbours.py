"""Nearest-neighbour search between two small blocks of points."""

import numpy as np
import pyarrow as pa

from arpent.kernels.arrays import offsets
from arpent.kernels.paths import make_list_array, fields_to_numpy, flatten_lists


def nearest_distances(
    query_blocks: pa.Array, candidate_blocks: pa.Array, count: int
) -> pa.Array:
    """For each query point, return up to ``count`` smallest distances to the candidates that are below its ``reach``."""
    queries, sizes = flatten_lists(query_blocks)
    candidates, candidate_sizes = flatten_lists(candidate_blocks)
    x, y, reach = fields_to_numpy(queries, "x", "y", "reach")
    candidate_x, candidate_y = fields_to_numpy(candidates, "x", "y")
    distances = np.full((len(x), count), np.inf)
    for start, size, candidate_start, candidate_size in zip(
        offsets(sizes), sizes, offsets(candidate_sizes), candidate_sizes
    ):
        query_idx = np.arange(start, start + size)
        cx = candidate_x[candidate_start : candidate_start + candidate_size]
        cy = candidate_y[candidate_start : candidate_start + candidate_size]
        bbox_distance = np.hypot(
            x[query_idx] - x[query_idx].clip(cx.min(), cx.max()),
            y[query_idx] - y[query_idx].clip(cy.min(), cy.max()),
        )
        query_idx = query_idx[bbox_distance < reach[query_idx]]
        squared_distances = (x[query_idx, None] - cx) ** 2 + (
            y[query_idx, None] - cy
        ) ** 2
        distances[query_idx, : min(count, candidate_size)] = np.sqrt(
            np.sort(squared_distances, axis=1)[:, :count]
        )
    in_range = distances < reach[:, None]
    return make_list_array(
        make_list_array(pa.array(distances[in_range]), in_range.sum(axis=1)), sizes
    )
