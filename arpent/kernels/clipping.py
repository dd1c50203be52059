"""Clip rings to a grid (Sutherland and Hodgman, 1974).

Each ring is clipped independently, which preserves the even-odd region within every tile. The output may contain
overlapping edges along tile boundaries; a subsequent overlay or repair removes them.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from arpent.kernels.arrays import distinct
from arpent.kernels.paths import (
    Paths,
    concat_paths,
    make_list_array,
    read_paths,
    make_struct_array,
    write_geometry,
)


class GridAxis(NamedTuple):
    """Grid lines along one axis. Both functions take the input row indices as their second argument."""

    slab_of: Callable[[np.ndarray, np.ndarray], np.ndarray]
    start_of: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _bisect_rings(rings: Paths, split_x: np.ndarray) -> Paths:
    """Split each ring into left and right parts at its vertical line ``split_x``."""
    ring_ids = rings.path_of_vertex
    next_vertex = rings.next_in_ring
    x, y = rings.x, rings.y
    side = np.sign(x - split_x[ring_ids])
    crosses = side * side[next_vertex] < 0
    start = np.flatnonzero(crosses)
    # Always interpolate from the left endpoint, so rings that share an edge get the same intersection point.
    a, b = np.where(
        side[start] < 0, (start, next_vertex[start]), (next_vertex[start], start)
    )
    crossing_y = np.zeros(len(x))
    crossing_y[start] = y[a] + (split_x[ring_ids[a]] - x[a]) / (x[b] - x[a]) * (
        y[b] - y[a]
    )
    xs = np.column_stack((x, split_x[ring_ids]))
    ys = np.column_stack((y, crossing_y))
    halves = []
    for inside in (side <= 0, side >= 0):
        mask = np.column_stack((inside, crosses))
        halves.append(
            Paths(
                xs[mask],
                ys[mask],
                np.add.reduceat(mask.sum(axis=1), rings.starts),
                rings.owner,
            )
        )
    return concat_paths(halves)


def _first_slab(rings: Paths, axis: GridAxis) -> np.ndarray:
    return axis.slab_of(np.minimum.reduceat(rings.x, rings.starts), rings.owner)


def _split_into_slabs(rings: Paths, axis: GridAxis) -> Paths:
    """Bisect the rings until each lies between two adjacent vertical grid lines."""
    clipped = []
    while len(rings.sizes):
        max_x = np.maximum.reduceat(rings.x, rings.starts)
        first = _first_slab(rings, axis)
        last = axis.slab_of(max_x, rings.owner)
        last -= axis.start_of(last, rings.owner) == max_x
        needs_split = first < last
        clipped.append(rings.take(~needs_split))
        rings = _bisect_rings(
            rings.take(needs_split),
            axis.start_of((first + last + 1) // 2, rings.owner)[needs_split],
        )
    return concat_paths(clipped)


def _swap_axes(rings: Paths) -> Paths:
    return rings._replace(x=rings.y, y=rings.x)


def _clip_to_grid(geoms: pa.Array, x_axis: GridAxis, y_axis: GridAxis) -> pa.Array:
    rings = _swap_axes(
        _split_into_slabs(
            _swap_axes(_split_into_slabs(read_paths(geoms, "polygons"), x_axis)), y_axis
        )
    )
    tile_x = _first_slab(rings, x_axis)
    tile_y = _first_slab(_swap_axes(rings), y_axis)
    first_ring, piece_ids = distinct(rings.owner, tile_x, tile_y)
    pieces = write_geometry(
        len(first_ring),
        rings._replace(owner=piece_ids).take(np.argsort(piece_ids, kind="stable")),
    )
    tiles = make_struct_array(
        tile_x=tile_x[first_ring], tile_y=tile_y[first_ring], geom=pieces
    )
    return make_list_array(
        tiles, np.bincount(rings.owner[first_ring], minlength=len(geoms))
    )


def square_tiles(geoms: pa.Array, tile_sizes: pa.Array) -> pa.Array:
    """Clip each geometry to a square grid using its row's tile size, which must be a power of two."""
    size = tile_sizes.to_numpy()
    axis = GridAxis(
        lambda value, row: np.floor(value / size[row]).astype(np.int64),
        lambda slab, row: slab * size[row],
    )
    return _clip_to_grid(geoms, axis, axis)


def mercator_tiles(geoms: pa.Array, zoom: int) -> pa.Array:
    """Clip each geometry to Web Mercator tiles, with rows numbered from the south. -1 and 2**zoom are out of bounds."""

    def make_axis(lines: np.ndarray) -> GridAxis:
        return GridAxis(
            lambda value, _: np.searchsorted(lines, value, "right") - 1,
            lambda slab, _: lines[slab],
        )

    edges = np.arange(2**zoom + 1) / 2**zoom * 2 - 1
    return _clip_to_grid(
        geoms,
        make_axis(180 * edges),
        make_axis(np.degrees(np.arctan(np.sinh(np.pi * edges)))),
    )
