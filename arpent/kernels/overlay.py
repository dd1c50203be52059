"""Row-wise union, difference, repair and intersection area kernels for batches of geometries."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arpent.kernels.arrays import (
    distinct,
    expand_groups,
    offsets,
    run_lengths,
    flag_run_starts,
)
from arpent.kernels.faces import PlanarSubdivision, ring_segments
from arpent.kernels.noding import Segments
from arpent.kernels.paths import (
    Paths,
    concat_paths,
    make_list_array,
    null_where,
    fields_to_numpy,
    read_paths,
    make_struct_array,
    flatten_lists,
    write_geometry,
)

# A cascaded union over small chunks discards covered edges early, which limits the number of edge intersections.
_SHAPES_PER_CHUNK = 16
_FACES_PER_CHUNK = 2048


def _extract_uncovered_lines(
    faces: PlanarSubdivision, is_line: np.ndarray, is_uncovered: np.ndarray
) -> Paths:
    """Return the line segments on uncovered edges, deduplicated and merged into paths in input order."""
    segments = faces.segments
    edge = faces.edge_of_segment
    selected = np.flatnonzero(is_line & (edge >= 0))
    selected = selected[is_uncovered[edge[selected]]]
    selected = np.sort(selected[distinct(edge[selected])[0]])
    tail = segments.tail[selected]
    head = segments.head[selected]
    is_start = flag_run_starts(segments.source[selected]) | (tail != np.roll(head, 1))
    vertex = np.insert(head, np.flatnonzero(is_start), tail[is_start])
    return Paths(
        faces.x[vertex],
        faces.y[vertex],
        run_lengths(is_start) + 1,
        faces.job[tail[is_start]],
    )


def _extract_isolated_points(
    faces: PlanarSubdivision,
    is_line: np.ndarray,
    is_uncovered: np.ndarray,
    shape_of_ring: np.ndarray,
) -> Paths:
    """Return the points (represented as zero-length lines) that intersect no line, boundary or polygon interior."""
    is_occupied = ~is_uncovered
    is_occupied[faces.edge_of_segment[is_line & (faces.edge_of_segment >= 0)]] = True
    vertex = np.unique(faces.segments.tail[is_line])
    vertex = vertex[~np.isin(vertex, faces.origin.reshape(-1, 2)[is_occupied])]
    isolated = vertex[faces.degree[vertex] == 0]
    vertex = np.setdiff1d(vertex, isolated[faces.cover(shape_of_ring, isolated)[0]])
    return Paths(
        faces.x[vertex], faces.y[vertex], np.ones_like(vertex), faces.job[vertex]
    )


def _compute_overlay(
    geoms: pa.Array, job: np.ndarray, num_jobs: int, is_mask: np.ndarray
) -> pa.Array:
    """Return the union of each job's geometries minus the polygons of its masks."""
    rings = read_paths(geoms, "polygons")
    lines_and_points = concat_paths(
        [read_paths(geoms, "lines"), read_paths(geoms, "points")]
    )
    paths = concat_paths(
        [rings, lines_and_points.take(~is_mask[lines_and_points.owner])]
    )
    segments = ring_segments(paths, job)
    line_ends = offsets(paths.sizes)[len(rings.sizes) + 1 :] - 1
    segments.head[line_ends] = line_ends

    faces = PlanarSubdivision(segments)
    face, shape = faces.cover(rings.owner)
    is_covered = np.bincount(face, minlength=len(faces.face_job)) > 0
    owner = np.where(is_covered, faces.face_job, -1)
    owner[face[is_mask[shape]]] = -1
    outline, is_shell, _ = faces.outline(owner)
    is_line = faces.segments.source >= len(rings.sizes)
    is_uncovered = ~is_covered[faces.face_of_side].reshape(-1, 2).any(axis=1)
    lines = _extract_uncovered_lines(faces, is_line, is_uncovered)
    points = _extract_isolated_points(faces, is_line, is_uncovered, rings.owner)
    return write_geometry(num_jobs, outline, is_shell, lines, points)


def union(geom_lists: pa.Array) -> pa.Array:
    """Return the union of each list of geometries, or null for an empty list."""
    geoms, sizes = flatten_lists(geom_lists)
    is_empty = sizes == 0
    while True:
        row, position = expand_groups(sizes)
        sizes = np.maximum(-(-sizes // _SHAPES_PER_CHUNK), 1)
        job = offsets(sizes)[row] + position // _SHAPES_PER_CHUNK
        geoms = _compute_overlay(
            geoms, job, sizes.sum(), np.zeros(len(job), dtype=bool)
        )
        if len(geoms) == len(geom_lists):
            return null_where(geoms, is_empty)


def trace(edge_lists: pa.Array) -> pa.Array:
    """Polygonize each list of directed edges, keeping the faces with a positive winding number.

    Each edge runs from (``x1``, ``y1``) to (``x2``, ``y2``) with multiplicity ``count``.
    """
    edges, sizes = flatten_lists(edge_lists)
    x, y = np.concatenate(
        [fields_to_numpy(edges, f"x{end}", f"y{end}") for end in "12"], axis=1
    )
    edge_idx = np.arange(len(edges))
    faces = PlanarSubdivision(
        Segments(
            np.tile(expand_groups(sizes)[0], 2),
            x,
            y,
            edge_idx,
            edge_idx + len(edge_idx),
            edge_idx,
        )
    )
    outline, is_shell, _ = faces.outline(
        np.where(
            faces.windings(*fields_to_numpy(edges, "count")) > 0, faces.face_job, -1
        )
    )
    geoms = write_geometry(len(sizes), outline, is_shell)
    return null_where(geoms, edge_lists.is_null().to_numpy(zero_copy_only=False))


def difference(targets: pa.Array, mask_lists: pa.Array) -> pa.Array:
    """Subtract each list of masks from its target geometry. A null target yields null."""
    masks, sizes = flatten_lists(mask_lists)
    if sizes.max(initial=0) > _SHAPES_PER_CHUNK:
        masks = union(mask_lists)
        sizes = np.ones_like(sizes)
    rows = np.arange(len(targets))
    job = np.concatenate((rows, np.repeat(rows, sizes)))
    geoms = pa.concat_arrays([targets, masks.cast(targets.type)])
    remainder = _compute_overlay(
        geoms, job, len(rows), np.arange(len(job)) >= len(rows)
    )
    return null_where(remainder, targets.is_null().to_numpy(zero_copy_only=False))


def repair(geoms: pa.Array) -> pa.Array:
    """Rebuild each geometry as valid polygons (``geom``) and flag whether its input polygons were valid (``was_valid``).

    Polygons are valid if and only if rebuilding them yields the same rings with the same shell and hole structure.
    """
    num_rows = len(geoms)
    rings = read_paths(geoms, "polygons")
    faces = PlanarSubdivision(ring_segments(rings, np.arange(num_rows)))
    face, shape = faces.cover(rings.owner)
    owner = np.full(len(faces.face_job), -1)
    owner[face] = shape
    rebuilt, is_shell, ring_of_side = faces.outline(owner)

    has_edge = faces.edge_of_segment >= 0
    edge = faces.edge_of_segment[has_edge]
    old_ring = faces.segments.source[has_edge]
    new_ring = ring_of_side.reshape(-1, 2).max(axis=1)[edge]
    old_to_new = np.full(len(rings.sizes), -1)
    old_to_new[old_ring] = new_ring
    changed = old_to_new < 0
    changed[
        old_ring[(new_ring != old_to_new[old_ring]) | (np.bincount(edge)[edge] > 1)]
    ] = True
    old_shell = (
        np.arange(len(old_to_new))
        - expand_groups(flatten_lists(pc.struct_field(geoms, "polygons").flatten())[1])[
            1
        ]
    )
    new_shell = np.append(np.flatnonzero(is_shell)[np.cumsum(is_shell) - 1], -1)
    changed |= new_shell[old_to_new] != old_to_new[old_shell]

    was_valid = np.bincount(rings.owner[changed], minlength=num_rows) == 0
    result = make_struct_array(
        geom=write_geometry(num_rows, rebuilt, is_shell), was_valid=was_valid
    )
    return null_where(result, geoms.is_null().to_numpy(zero_copy_only=False))


def shared_ground(geom_lists: pa.Array, owner_lists: pa.Array) -> pa.Array:
    """Return the intersection ``area`` of each pair of owners ``a`` <= ``b`` within each list of geometries.

    ``owner_lists`` holds the zero-based owner index of each geometry.
    """
    geoms, sizes = flatten_lists(geom_lists)
    rings = read_paths(geoms, "polygons")
    owners = flatten_lists(owner_lists)[0].to_numpy()
    faces = PlanarSubdivision(ring_segments(rings, expand_groups(sizes)[0]))
    (face, shape), areas, results = faces.cover(rings.owner), faces.signed_areas(), []
    for row, size in enumerate(sizes):
        shared_areas = np.zeros((size, size))
        first, end = np.searchsorted(faces.face_job, [row, row + 1])
        for start in range(first, end, _FACES_PER_CHUNK):
            stop = min(start + _FACES_PER_CHUNK, end)
            incidence, pairs = np.zeros((size, stop - start)), slice(
                *np.searchsorted(face, [start, stop])
            )
            incidence[owners[shape[pairs]], face[pairs] - start] = 1
            shared_areas += incidence * areas[start:stop] @ incidence.T
        a, b = np.nonzero(np.triu(shared_areas))
        results.append(
            make_struct_array(
                a=a.astype(np.int32), b=b.astype(np.int32), area=shared_areas[a, b]
            )
        )
    return make_list_array(
        pa.concat_arrays(results), np.array([len(pairs) for pairs in results])
    )


def interior_points(polygons: pa.Array) -> pa.Array:
    """Return the midpoint of each valid polygon's widest interior interval on a scanline near half its height."""
    rings = read_paths(
        make_struct_array(
            polygons=make_list_array(polygons, np.ones(len(polygons), dtype=np.int64))
        ),
        "polygons",
    )
    row = rings.owner[rings.path_of_vertex]
    x = rings.x
    y = rings.y
    next_vertex = rings.next_in_ring

    def find_widest_midpoints(owner, low, high, weight):
        order = np.lexsort((-(high - low) * weight, owner))
        return ((low + high) / 2)[order[flag_run_starts(owner[order])]]

    sorted_y = y[np.lexsort((y, row))]
    row_offsets = offsets(np.bincount(row))
    min_y = sorted_y[row_offsets[:-1]][row[1:]]
    max_y = sorted_y[row_offsets[1:] - 1][row[1:]]
    centrality = (
        (sorted_y[1:] - min_y) * (max_y - sorted_y[:-1]) * (row[1:] == row[:-1])
    )
    scan_y = find_widest_midpoints(row[1:], sorted_y[:-1], sorted_y[1:], centrality**4)

    a = np.flatnonzero((y < scan_y[row]) != (y[next_vertex] < scan_y[row]))
    b = next_vertex[a]
    crossing_x = x[a] + (scan_y[row[a]] - y[a]) / (y[b] - y[a]) * (x[b] - x[a])
    crossing_x = crossing_x[np.lexsort((crossing_x, row[a]))]
    return make_struct_array(
        x=find_widest_midpoints(row[a][::2], crossing_x[::2], crossing_x[1::2], 1),
        y=scan_y,
    )
