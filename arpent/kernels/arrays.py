"""Index utilities for vectorizing NumPy operations across many small groups."""

import numpy as np


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group ID and its index within that group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - offsets(sizes)[group_ids]


def flag_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that start a run of equal keys."""
    is_start = np.ones(len(keys[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def run_lengths(is_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct key, in key order, and the inverse indices, as in ``np.unique``."""
    order = np.lexsort(keys[::-1])
    is_start = flag_run_starts(*(key[order] for key in keys))
    inverse = np.empty(len(order), dtype=np.int64)
    inverse[order] = np.cumsum(is_start) - 1
    return order[is_start], inverse


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given undirected ``src``-``dst`` edges."""
    root = np.arange(num_nodes)
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
    return root


def find_cycle_minima(successor: np.ndarray) -> np.ndarray:
    """Find the smallest member of each element's cycle in a permutation, using pointer doubling."""
    cycle_min = np.arange(len(successor))
    while not np.array_equal(
        next_min := np.minimum(cycle_min, cycle_min[successor]), cycle_min
    ):
        cycle_min = next_min
        successor = successor[successor]
    return cycle_min


def decompose_cycles(successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation's elements in cycle order, each cycle starting at its minimum, and the cycle sizes."""
    cycle_min = find_cycle_minima(successor)
    is_last = successor == cycle_min
    pointer = np.where(is_last, np.arange(len(cycle_min)), successor)
    steps_to_end = (~is_last).astype(np.int64)
    while not is_last[pointer].all():
        steps_to_end = steps_to_end + steps_to_end[pointer]
        pointer = pointer[pointer]
    order = np.lexsort((-steps_to_end, cycle_min))
    return order, run_lengths(flag_run_starts(cycle_min[order]))
