"""Node segments by splitting them until they intersect only at their endpoints.

A vertex within the snap distance of a segment is snapped to it, and vertices within twice that distance are
merged. The distance is far above double-precision rounding error and far below any map detail, so rounding
introduces no gaps, and plain floating-point predicates are reliable on the result.

Many independent overlays are batched into one call, each identified by ``job``.
"""

from typing import NamedTuple

import numpy as np

from arpent.kernels.arrays import (
    distinct,
    expand_groups,
    offsets,
    run_lengths,
    flag_run_starts,
    label_components,
)

SNAP_DISTANCE = 5e-12
_PASSES_PER_DISTANCE = 8
_MAX_PASSES = 64
_QUANTIZATION_STEPS = 1 << 24


class Segments(NamedTuple):
    """Vertices (``job``, ``x``, ``y``) and the directed segments between them, each with its ``source`` path."""

    job: np.ndarray
    x: np.ndarray
    y: np.ndarray
    tail: np.ndarray
    head: np.ndarray
    source: np.ndarray


def snap_distances(segments: Segments) -> np.ndarray:
    """Return each job's snap distance, scaled up when its coordinates exceed 180 in magnitude."""
    magnitude = np.full(segments.job.max(initial=0) + 1, 180.0)
    np.maximum.at(magnitude, segments.job, np.maximum(abs(segments.x), abs(segments.y)))
    return SNAP_DISTANCE * magnitude / 180


def undirected_edges(segments: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate segments into undirected edges, returning their low and high vertices and each segment's edge."""
    low = np.minimum(segments.tail, segments.head)
    high = np.maximum(segments.tail, segments.head)
    num_vertices = max(len(segments.x), 1)
    keys, edge = np.unique(low * num_vertices + high, return_inverse=True)
    return keys // num_vertices, keys % num_vertices, edge


def _quantize_intervals(
    starts: np.ndarray,
    job: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    margin: np.ndarray,
):
    """Pad intervals by ``margin`` and quantize them to integer steps across their job's extent."""
    low = np.minimum(a, b) - margin
    high = np.maximum(a, b) + margin
    origin = np.minimum.reduceat(low, starts)[job]
    scale = (_QUANTIZATION_STEPS - 1) / (
        np.maximum.reduceat(high, starts)[job] - origin
    )
    return ((low - origin) * scale).astype(np.int64), ((high - origin) * scale).astype(
        np.int64
    )


def _find_candidate_pairs(
    segments: Segments, low: np.ndarray, high: np.ndarray, margin: np.ndarray
):
    """Find edge pairs whose padded bounding boxes intersect by sweeping horizontal strips of equal edge count."""
    is_job_start = flag_run_starts(segments.job[low])
    starts = np.flatnonzero(is_job_start)
    job = np.cumsum(is_job_start) - 1
    left, right = _quantize_intervals(
        starts, job, segments.x[low], segments.x[high], margin
    )
    bottom, top = (
        job * _QUANTIZATION_STEPS + bound
        for bound in _quantize_intervals(
            starts, job, segments.y[low], segments.y[high], margin
        )
    )

    edges_per_strip = 2 * np.sqrt(run_lengths(is_job_start)).astype(np.int64) + 32
    strip_bounds = np.sort(bottom)[
        (np.arange(len(job)) - starts[job]) % edges_per_strip[job] == 0
    ]
    first_strip = np.searchsorted(strip_bounds, bottom, "right")
    last_strip = np.searchsorted(strip_bounds, top, "right")
    edge, strip_offset = expand_groups(last_strip - first_strip + 1)
    strip = first_strip[edge] + strip_offset
    order = np.argsort(strip * _QUANTIZATION_STEPS + left[edge])
    edge, strip = edge[order], strip[order]

    sweep_end = np.searchsorted(
        strip * _QUANTIZATION_STEPS + left[edge],
        strip * _QUANTIZATION_STEPS + right[edge],
        "right",
    )
    entry, step = expand_groups(sweep_end - np.arange(len(edge)) - 1)
    i, j = edge[entry], edge[entry + step + 1]
    is_candidate = (
        (bottom[i] <= top[j])
        & (bottom[j] <= top[i])
        & (np.maximum(first_strip[i], first_strip[j]) == strip[entry])
    )
    return np.minimum(i[is_candidate], j[is_candidate]), np.maximum(
        i[is_candidate], j[is_candidate]
    )


def _find_intersections(
    segments: Segments,
    low: np.ndarray,
    high: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
    snap: np.ndarray,
):
    """Return the segments with intersection vertices added, the (edge, vertex) splits, and vertex pairs to merge."""
    x, y = segments.x, segments.y
    dx, dy = x[high] - x[low], y[high] - y[low]
    length = np.maximum(np.hypot(dx, dy), np.finfo(float).tiny)
    signed_dists, splits, merges = [], [], []
    for edge, vertex in ((i, low[j]), (i, high[j]), (j, low[i]), (j, high[i])):
        px = x[vertex] - x[low[edge]]
        py = y[vertex] - y[low[edge]]
        signed_dists.append((dx[edge] * py - dy[edge] * px) / length[edge])
        nearby = np.flatnonzero(
            (abs(signed_dists[-1]) <= 2 * snap)
            & (vertex != low[edge])
            & (vertex != high[edge])
        )
        edge, vertex, tolerance = edge[nearby], vertex[nearby], snap[nearby]
        projection = (dx[edge] * px[nearby] + dy[edge] * py[nearby]) / length[edge]
        on_edge = (
            (abs(signed_dists[-1][nearby]) <= tolerance)
            & (projection > 0)
            & (projection < length[edge])
        )
        splits.append((edge[on_edge], vertex[on_edge]))
        for endpoint in (low[edge], high[edge]):
            is_coincident = (
                np.hypot(x[endpoint] - x[vertex], y[endpoint] - y[vertex])
                <= 2 * tolerance
            )
            merges.append((endpoint[is_coincident], vertex[is_coincident]))

    is_crossing = (
        (signed_dists[0] * signed_dists[1] < 0)
        & (signed_dists[2] * signed_dists[3] < 0)
        & (np.abs(signed_dists).min(axis=0) > snap)
    )
    i, j, fraction = (
        i[is_crossing],
        j[is_crossing],
        signed_dists[2][is_crossing]
        / (signed_dists[2][is_crossing] - signed_dists[3][is_crossing]),
    )
    splits += [(edge, len(x) + np.arange(len(i))) for edge in (i, j)]
    segments = segments._replace(
        job=np.concatenate((segments.job, segments.job[low[i]])),
        x=np.concatenate(
            (x, np.where(dx[j] == 0, x[low[j]], x[low[i]] + fraction * dx[i]))
        ),
        y=np.concatenate(
            (y, np.where(dy[j] == 0, y[low[j]], y[low[i]] + fraction * dy[i]))
        ),
    )
    return segments, np.unique(np.hstack(splits), axis=1), np.hstack(merges)


def _split_segments(
    segments: Segments,
    low: np.ndarray,
    high: np.ndarray,
    edge_of: np.ndarray,
    splits: np.ndarray,
) -> Segments:
    """Split segments at the given vertices, preserving their direction and order."""
    x, y = segments.x, segments.y
    edge, vertex = splits
    a, b = low[edge], high[edge]
    projection = (x[vertex] - x[a]) * (x[b] - x[a]) + (y[vertex] - y[a]) * (y[b] - y[a])
    vertex = vertex[np.lexsort((projection, edge))]
    counts = np.bincount(edge, minlength=len(low))

    parent, piece_idx = expand_groups(counts[edge_of] + 1)
    tail = segments.tail[parent]
    head = segments.head[parent]
    non_first = np.flatnonzero(piece_idx)
    edge = edge_of[parent[non_first]]
    split_idx = np.where(
        tail[non_first] < head[non_first],
        piece_idx[non_first] - 1,
        counts[edge] - piece_idx[non_first],
    )
    tail[non_first] = head[non_first - 1] = vertex[offsets(counts)[edge] + split_idx]
    return segments._replace(tail=tail, head=head, source=segments.source[parent])


def _renumber_vertices(segments: Segments) -> Segments:
    job, x, y, tail, head, source = segments
    first, vertex = distinct(job, x, y)
    return Segments(job[first], x[first], y[first], vertex[tail], vertex[head], source)


def node_segments(segments: Segments) -> Segments:
    """Split segments so that they intersect only at endpoints. Vertices are returned in (job, x, y) order."""
    snap = snap_distances(segments)
    is_pending = np.ones(len(snap), dtype=bool)
    for iteration in range(_MAX_PASSES):
        segments = _renumber_vertices(segments)
        low, high, edge_of = undirected_edges(segments)
        edge_job = segments.job[low]
        active_edges = np.flatnonzero(is_pending[edge_job])
        if not len(active_edges):
            return segments
        tolerance = snap[edge_job] * 2 ** (iteration // _PASSES_PER_DISTANCE)
        i, j = (
            active_edges[side]
            for side in _find_candidate_pairs(
                segments,
                low[active_edges],
                high[active_edges],
                1.5 * tolerance[active_edges],
            )
        )
        segments, splits, merges = _find_intersections(
            segments, low, high, i, j, tolerance[i]
        )
        if not splits.size and not merges.size:
            return segments
        is_pending[:] = False
        is_pending[edge_job[splits[0]]] = is_pending[segments.job[merges[0]]] = True
        segments = _split_segments(segments, low, high, edge_of, splits)
        merged_vertex = label_components(len(segments.x), *merges)
        segments = segments._replace(
            tail=merged_vertex[segments.tail], head=merged_vertex[segments.head]
        )
    raise ArithmeticError("The segments of an overlay did not settle.")
