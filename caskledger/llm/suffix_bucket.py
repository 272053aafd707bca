"""Sort one bucket of suffixes and find its duplicate windows, within a single task.

A suffix represents the windows starting ``min_distance`` to ``max_distance`` bytes before it. Their
bytes are stored in ``ahead`` (from the suffix start on) and ``behind`` (preceding bytes, reversed).
Equal windows always start at the same distance from their suffixes, so only those are compared.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_BYTES = 8


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of ``keys`` (Bentley and Sedgewick, 1997).

    Each partition is split three ways on one column. Only rows equal to the pivot advance to the
    next column, so a shared prefix is read once. Splits are vectorized across each level.
    """
    order = np.arange(len(keys))
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        source_indices = (
            np.arange(len(partition_ids))
            + (starts - np.cumsum(sizes) + sizes)[partition_ids]
        )
        rows = order[source_indices]
        values = keys[rows, depths[partition_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][partition_ids]
        subpartitions = []
        for mask, step in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            counts = np.bincount(partition_ids[mask], minlength=len(sizes))
            target_indices = (
                np.arange(counts.sum())
                + (starts - np.cumsum(counts) + counts)[partition_ids[mask]]
            )
            order[target_indices] = rows[mask]
            subpartitions.append((starts, counts, depths + step))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*subpartitions))
    return order


class SortedStrings:
    """Sort ranks and longest common prefix (LCP) array for a collection of byte strings."""

    def __init__(self, strings: pa.Array, max_length: int):
        width = (max_length // _WORD_BYTES + 1) * _WORD_BYTES
        padded = strings.to_numpy(zero_copy_only=False).astype(f"S{width}")
        rows = padded.view(np.uint8).reshape(len(strings), width)
        order = multikey_quicksort(rows.view(">u8").astype(np.uint64))
        mismatches = np.diff(rows[order], axis=0).astype(bool)
        mismatches[:, -1] = True
        self._shared = mismatches.argmax(axis=1)
        self._ranks = np.argsort(order)
        self._width = width

    def prefix_classes(self, length: int) -> np.ndarray:
        """Return a group id per string, shared by strings with the same first ``length`` bytes."""
        return np.append(0, np.cumsum(self._shared < length))[self._ranks]

    def shared_with_ends(self) -> np.ndarray:
        """Return each string's maximum LCP length with the first or last string in sort order."""
        lcp_with_first = np.minimum.accumulate(np.append(self._width, self._shared))
        lcp_with_last = np.minimum.accumulate(
            np.append(self._width, self._shared[::-1])
        )[::-1]
        return np.maximum(lcp_with_first, lcp_with_last)[self._ranks]


def compare_windows(
    bucket: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distances back from each suffix to its nearest and farthest windows duplicated
    in this bucket (-1 if none), and to the nearest that may be duplicated in another bucket.
    """
    ahead = SortedStrings(bucket["ahead"].combine_chunks(), window)
    behind = SortedStrings(bucket["behind"].combine_chunks(), window)
    min_distance = window - pc.binary_length(bucket["ahead"]).to_numpy()
    max_distance = pc.binary_length(bucket["behind"]).to_numpy()

    first_match, last_match = np.full((2, len(bucket)), -1)
    for distance in range(min_distance.min(), max_distance.max() + 1):
        candidates = np.flatnonzero(
            (min_distance <= distance) & (distance <= max_distance)
        )
        window_ids = ahead.prefix_classes(window - distance)[candidates] * len(bucket)
        window_ids += behind.prefix_classes(distance)[candidates]
        _, inverse, counts = np.unique(
            window_ids, return_inverse=True, return_counts=True
        )
        duplicates = candidates[counts[inverse] > 1]
        first_match[duplicates[first_match[duplicates] < 0]] = distance
        last_match[duplicates] = distance
    return (
        first_match,
        last_match,
        np.maximum(min_distance, window - ahead.shared_with_ends()),
    )
