"""Conversion of geometries between Arrow batches and flat coordinate arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arpent.kernels.arrays import expand_groups, offsets, run_lengths
from arpent.schemas import WGS84


class Paths(NamedTuple):
    """Vertex sequences: rings (without the closing vertex), lines or points. ``owner`` is each path's row index."""

    x: np.ndarray
    y: np.ndarray
    sizes: np.ndarray
    owner: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return offsets(self.sizes)[:-1]

    @property
    def path_of_vertex(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @property
    def next_in_ring(self) -> np.ndarray:
        next_vertex = np.arange(1, len(self.x) + 1)
        next_vertex[self.starts + self.sizes - 1] = self.starts
        return next_vertex

    def take(self, selection: np.ndarray) -> "Paths":
        path, position = expand_groups(self.sizes[selection])
        vertex = self.starts[selection][path] + position
        return Paths(
            self.x[vertex], self.y[vertex], self.sizes[selection], self.owner[selection]
        )

    def signed_areas(self) -> np.ndarray:
        """Return the signed area of each ring, positive for counter-clockwise rings."""
        ring = self.path_of_vertex
        next_vertex = self.next_in_ring
        x = self.x - self.x[self.starts][ring]
        y = self.y - self.y[self.starts][ring]
        return (
            np.bincount(ring, x * y[next_vertex] - y * x[next_vertex], len(self.sizes))
            / 2
        )


EMPTY_PATHS = Paths(
    np.empty(0), np.empty(0), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
)


def concat_paths(groups: list[Paths]) -> Paths:
    return Paths(*(np.concatenate(column) for column in zip(EMPTY_PATHS, *groups)))


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values of a list array and the size of each list."""
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy().astype(
        np.int64
    )


def make_list_array(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def fields_to_numpy(structs: pa.Array, *fields: str) -> list[np.ndarray]:
    return [
        pc.struct_field(structs, field).to_numpy(zero_copy_only=False)
        for field in fields
    ]


def make_struct_array(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def read_paths(geoms: pa.Array, field: str) -> Paths:
    """Read the ``points``, the ``lines`` or the rings of the ``polygons`` from a geometry column."""
    values = pc.struct_field(geoms, field)
    owner = np.arange(len(geoms))
    for _ in range(2 if field == "polygons" else 1):
        values, sizes = flatten_lists(values)
        owner = np.repeat(owner, sizes)
    values, sizes = (
        (values, np.ones_like(owner)) if field == "points" else flatten_lists(values)
    )
    x, y = fields_to_numpy(values, "x", "y")
    if field == "polygons":
        closing_idx = offsets(sizes)[1:] - 1
        return Paths(
            np.delete(x, closing_idx), np.delete(y, closing_idx), sizes - 1, owner
        )
    return Paths(x, y, sizes, owner)


def _infer_geometry_types(
    n_points: np.ndarray, n_lines: np.ndarray, n_polygons: np.ndarray
) -> np.ndarray:
    is_mixed = np.count_nonzero([n_points, n_lines, n_polygons], axis=0) > 1
    return np.select(
        [
            is_mixed,
            n_points == 1,
            n_points > 1,
            n_lines == 1,
            n_lines > 1,
            n_polygons > 1,
        ],
        [
            "GeometryCollection",
            "Point",
            "MultiPoint",
            "LineString",
            "MultiLineString",
            "MultiPolygon",
        ],
        "Polygon",
    )


def write_geometry(
    num_rows: int,
    rings: Paths,
    is_shell: np.ndarray | None = None,
    lines: Paths = EMPTY_PATHS,
    points: Paths = EMPTY_PATHS,
) -> pa.Array:
    """Build a geometry column from paths sorted by owner. Holes follow their shell; by default all rings are shells."""
    if is_shell is None:
        is_shell = np.ones(len(rings.sizes), dtype=bool)
    ring, position = expand_groups(rings.sizes + 1)
    vertex = rings.starts[ring] + position % rings.sizes[ring]
    closed_rings = make_list_array(
        make_struct_array(x=rings.x[vertex], y=rings.y[vertex]), rings.sizes + 1
    )
    counts = [
        np.bincount(owner, minlength=num_rows)
        for owner in (points.owner, lines.owner, rings.owner[is_shell])
    ]
    return make_struct_array(
        kind=pa.array(_infer_geometry_types(*counts), pa.string()),
        srid=np.full(num_rows, WGS84, dtype=np.int32),
        points=make_list_array(make_struct_array(x=points.x, y=points.y), counts[0]),
        lines=make_list_array(
            make_list_array(make_struct_array(x=lines.x, y=lines.y), lines.sizes),
            counts[1],
        ),
        polygons=make_list_array(
            make_list_array(closed_rings, run_lengths(is_shell)), counts[2]
        ),
        layout=pa.nulls(num_rows, pa.string()),
    )


def null_where(column: pa.Array, mask: np.ndarray) -> pa.Array:
    return (
        column.take(pa.array(np.arange(len(column)), mask=mask))
        if mask.any()
        else column
    )
