"""Calls a kernel from a DataFrame."""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from arpent.functions.binding import evaluate_once
from arpent.schemas import GEOMETRY

GEOMETRY_DDL = GEOMETRY.simpleString()

# Kernels need working memory of some tens of times their input.
_MAX_SLICE_BYTES = 1 << 20


def _slice_batch(batch: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    """Consecutive rows of bounded size, however unevenly the bytes are spread. A larger row stands alone."""
    rows = len(batch[0])
    size = sum(column.nbytes for column in batch)
    if rows == 1 or size <= _MAX_SLICE_BYTES:
        yield batch
        return
    step = math.ceil(rows / math.ceil(size / _MAX_SLICE_BYTES))
    for start in range(0, rows, step):
        yield from _slice_batch([column.slice(start, step) for column in batch])


def apply_kernel(
    kernel: Callable[..., pa.Array], returns: str, *arguments: Column | str, **options
) -> Column:
    """``kernel`` applied to Arrow batches of the arguments, as a whole output column of type ``returns``."""

    def run(*batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(*columns, **options) for columns in _slice_batch(batch)]
        )

    run.__name__ = kernel.__name__
    return evaluate_once(arrow_udf(run, returns)(*arguments))
