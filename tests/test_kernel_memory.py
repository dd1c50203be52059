"""The working memory of the steps that run inside a task."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from arpent.kernels import columns, overlay
from arpent.kernels.paths import Paths, make_list_array, write_geometry


def test_large_rows_among_many_small_ones_do_not_share_a_slice():
    batch = pa.array([b"x" * 600_000] * 8 + [b""] * 5000)
    slices = [column for (column,) in columns._slice_batch([batch])]
    assert (
        pa.concat_arrays(slices) == batch
        and max(column.nbytes for column in slices) <= 1 << 20
    )


def test_many_long_shapes_in_one_tile_are_overlaid_in_bounded_memory():
    strip = np.arange(1500)
    x = np.tile([0.0, 1, 1, 0], len(strip))
    y = (strip[:, None] + [0, 0, 0.5, 0.5]).ravel() / 1000
    geoms = write_geometry(len(strip), Paths(x, y, np.full(len(strip), 4), strip))
    sizes = np.array([len(strip)])
    tracemalloc.start()
    try:
        (found,) = overlay.shared_ground(
            make_list_array(geoms, sizes), make_list_array(pa.array(strip), sizes)
        ).to_pylist()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert {(pair["a"], pair["b"]): pair["area"] for pair in found} == pytest.approx(
        {(n, n): 5e-4 for n in strip}
    )
    assert peak < 150e6
