"""Geometric medians and k-means for bounded-size groups of weighted points."""

import numpy as np
import pyarrow as pa

from arpent.kernels.arrays import expand_groups, offsets
from arpent.kernels.paths import (
    make_list_array,
    fields_to_numpy,
    make_struct_array,
    flatten_lists,
)

_MEDIAN_TOLERANCE = 1e-7
_KMEANS_TOLERANCE = 1e-4
_MAX_ITERATIONS = 500


def geometric_medians(groups: pa.Array) -> pa.Array:
    """Compute each group's geometric median (``x``, ``y``) and a lower bound (``floor``) on the optimal mean distance.

    The ellipsoid method does not require a smooth objective, so a median that coincides with an input point needs no
    special handling.
    """
    points, sizes = flatten_lists(groups)
    group_ids = expand_groups(sizes)[0]
    num_groups = len(sizes)
    x, y, weight = fields_to_numpy(points, "x", "y", "weight")
    coords = np.column_stack((x, y))
    normalized_weight = weight / np.bincount(group_ids, weight)[group_ids]

    def group_mean(values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(group_ids, normalized_weight * column, num_groups)
                for column in values.T
            ]
        )

    origin = coords[offsets(sizes)[:-1]]
    centre = origin + group_mean(coords - origin[group_ids])
    best_centre = centre.copy()
    best_cost = np.full(num_groups, np.inf)
    lower_bound = np.zeros(num_groups)
    # Initial ellipsoid: the distance from any point to the median is at most twice its mean distance to the inputs.
    axes = (
        2
        * group_mean(np.linalg.norm(centre[group_ids] - coords, axis=1, keepdims=True))[
            :, None
        ]
        * np.eye(2)
    )
    for _ in range(_MAX_ITERATIONS):
        offset = centre[group_ids] - coords
        distance = np.linalg.norm(offset, axis=1, keepdims=True)
        cost = group_mean(distance)[:, 0]
        gradient = np.einsum(
            "gij,gi->gj",
            axes,
            group_mean(offset / np.maximum(distance, np.finfo(float).tiny)),
        )
        gradient_norm = np.linalg.norm(gradient, axis=1)
        best_centre[cost < best_cost] = centre[cost < best_cost]
        best_cost = np.minimum(best_cost, cost)
        lower_bound = np.maximum(lower_bound, cost - gradient_norm)
        active = best_cost - lower_bound > _MEDIAN_TOLERANCE * best_cost
        if not active.any():
            break
        direction = gradient[active] / gradient_norm[active, None]
        step = np.einsum("gij,gj->gi", axes[active], direction)
        centre[active] -= step / 3
        axes[active] = (
            np.sqrt(4 / 3) * axes[active]
            + (2 / 3 - np.sqrt(4 / 3)) * step[:, :, None] * direction[:, None]
        )
    return make_struct_array(
        x=best_centre[:, 0], y=best_centre[:, 1], floor=lower_bound
    )


def _kmeans(coords: np.ndarray, weight: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ seeding (Arthur and Vassilvitskii, 2007). Coordinates are complex numbers."""
    rng = np.random.default_rng(0)
    centres = np.empty(0, dtype=complex)
    sampling_weight = weight
    while len(centres) < k and sampling_weight.any():
        centres = np.append(
            centres, rng.choice(coords, p=sampling_weight / sampling_weight.sum())
        )
        sampling_weight = weight * abs(coords[:, None] - centres).min(axis=1) ** 2
    cost = np.inf
    for _ in range(_MAX_ITERATIONS):
        distance = abs(coords[:, None] - centres)
        labels = np.unique(distance.argmin(axis=1), return_inverse=True)[1]
        weighted_sum = np.bincount(labels, weight * coords.real) + 1j * np.bincount(
            labels, weight * coords.imag
        )
        centres = weighted_sum / np.bincount(labels, weight)
        cost, prev_cost = weight @ distance.min(axis=1) ** 2, cost
        if prev_cost - cost <= _KMEANS_TOLERANCE * cost:
            break
    return centres


def kmeans_centres(groups: pa.Array, cluster_counts: pa.Array) -> pa.Array:
    """Run k-means on each group and return at most ``cluster_counts`` centres per group."""
    points, sizes = flatten_lists(groups)
    x, y, weight = fields_to_numpy(points, "x", "y", "weight")
    bounds = offsets(sizes)
    group_centres = [
        _kmeans(x[a:b] + 1j * y[a:b], weight[a:b], k)
        for a, b, k in zip(bounds, bounds[1:], cluster_counts.to_pylist())
    ]
    centres = np.concatenate(group_centres)
    return make_list_array(
        make_struct_array(x=centres.real, y=centres.imag),
        [len(group) for group in group_centres],
    )
