"""Shared utilities for the text classifiers: bounded training samples, hashed character n-grams and an optimizer."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from arpent.kernels.arrays import offsets

_CHARS_PER_CHUNK = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def sample_balanced(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows with a non-null ``label``, ordered by ``turn``.

    The sample is stratified with an equal share per label, so rare labels are still represented.
    """
    df = df.filter("label IS NOT NULL")
    counts = (
        df.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(max_rows)
        .collect()
    )
    label_count = (
        create_map(*(lit(value) for pair in counts for value in pair))[col("label")]
        if counts
        else lit(0)
    )
    ranked_df = df.withColumn(
        "turn", shiftrightunsigned(xxhash64(*df.columns), 11) / 2.0**53 * label_count
    )
    return (
        ranked_df.filter(col("turn") * len(counts) < max_rows)
        .orderBy("turn", *df.columns)
        .limit(max_rows)
    )


def collect_texts(sampled_df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect ``text`` and ``label`` from the first sampled rows, up to ``max_rows`` rows and ``max_bytes`` of text.

    Skips texts that are null, empty or larger than a quarter of ``max_bytes``.
    """
    size = octet_length("text")
    sort_cols = ["turn", "label", "text"]
    eligible_df = (
        sampled_df.filter(size.between(1, max_bytes // 4))
        .orderBy(*sort_cols)
        .limit(max_rows)
    )
    cumulative_bytes = F.sum(size).over(
        Window.orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        eligible_df.withColumn("bytes", cumulative_bytes)
        .filter(col("bytes") <= max_bytes)
        .select("text", "label")
        .toArrow()
    )


def hashed_ngrams(
    texts: Sequence[str], lengths: range, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and ``bits``-bit hash of every character n-gram in ``texts``, in chunks of bounded size."""
    joined = "".join(texts)
    starts = offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
    for start in range(0, len(joined), _CHARS_PER_CHUNK):
        window = joined[start : start + _CHARS_PER_CHUNK + lengths[-1] - 1]
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        first, last = np.searchsorted(
            starts, [start, start + len(code_points) - 1], "right"
        )
        bounds = starts[first - 1 : last + 1].clip(start, start + len(code_points))
        text_idx = np.repeat(
            np.arange(first - 1, last, dtype=np.int32), np.diff(bounds)
        )
        hashes = np.zeros_like(code_points)
        for length in range(1, min(lengths[-1], len(code_points)) + 1):
            count = min(len(code_points) - length + 1, _CHARS_PER_CHUNK)
            last_chars = slice(length - 1, length - 1 + count)
            hashes = (hashes[:count] ^ code_points[last_chars]) * _HASH_MULTIPLIER
            if length in lengths:
                same_text = text_idx[:count] == text_idx[last_chars]
                yield text_idx[:count][same_text], (
                    hashes[same_text] >> np.uint32(32 - bits)
                ).view(np.int32)


def minimize_adam(
    grad_fn: Callable[..., Sequence[np.ndarray]],
    parameters: Sequence[np.ndarray],
    learning_rates: Sequence,
    steps: int,
) -> None:
    """Optimize ``parameters`` in place with Adam (Kingma and Ba, 2015), decaying the learning rates linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        lr_scale = (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for parameter, gradient, m, v, lr in zip(
            parameters,
            grad_fn(*parameters),
            first_moments,
            second_moments,
            learning_rates,
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= lr * lr_scale * m / (np.sqrt(v) + 1e-12)
