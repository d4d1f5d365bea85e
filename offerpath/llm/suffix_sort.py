"""Per-task steps of suffix array construction: selecting suffixes and sorting a bucket.

A *window* is a string of ``length`` bytes. Its *anchor* is the position of its minimizer: the
k-gram with the smallest hash that starts in the first ``spread`` bytes (Roberts et al., 2004).
Equal windows have their anchors at the same offset and adjacent windows usually share one, so only
the suffixes at the anchors need sorting. From its anchor, each window covers at least the *core*:

    | some of the bytes before | core | some of the bytes after |
                               ^ anchor

A record holds a ``suffix`` (the core and one side) and a ``flank`` (the other side), with both
sides read outwards from the core. It represents all the windows it contains.

The same applies to symbols wider than one byte. Positions and lengths are then measured in symbols.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from offerpath.llm.arrays import HASH_MULTIPLIER, run_starts

_WINDOWS_PER_STEP = 2**16


@dataclass(frozen=True)
class WindowGeometry:
    """The geometry of windows of ``length`` symbols, each ``width`` bytes wide (at most 8)."""

    length: int
    width: int = 1

    @property
    def spread(self) -> int:
        return max(1, self.length // 2)

    @property
    def core(self) -> int:
        return self.length - self.spread + 1

    def anchors(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield four-row arrays of anchor positions, window starts, window ends and core hashes."""
        for offset in range(
            0, len(text) // self.width - self.length + 1, _WINDOWS_PER_STEP
        ):
            end = offset + _WINDOWS_PER_STEP + self.length - 1
            block = self._anchors_in(text[offset * self.width : end * self.width])
            block[:3] += offset
            yield block

    def _anchors_in(self, text: bytes) -> np.ndarray:
        n_symbols = len(text) // self.width
        k = min(8 // self.width, self.core)
        kgrams = np.ndarray(n_symbols, "<u8", text + bytes(8), strides=(self.width,))
        hashes = (
            (kgrams << np.uint64(64 - 8 * k * self.width)) + np.uint64(1)
        ) * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        # Pack the position into the low 32 bits so that hash ties resolve to the leftmost k-gram.
        minimizers = (hashes << np.uint64(32)) | np.arange(n_symbols, dtype=np.uint64)
        covered = 1
        while covered < self.spread:
            step = min(covered, self.spread - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        n_windows = n_symbols - self.length + 1
        starts = run_starts(minimizers[:n_windows])
        anchors = minimizers[starts].astype(np.uint32).astype(np.int64)
        ends = np.append(starts[1:], n_windows) - 1 + self.length
        prefix_sums = np.cumsum(hashes)
        core_hashes = (
            prefix_sums[anchors + self.core - k]
            - prefix_sums[anchors]
            + hashes[anchors]
        )
        return np.array([anchors, starts, ends, core_hashes.view(np.int64)])


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of ``keys`` (Bentley and Sedgewick, 1997).

    Each partition is split three ways around a random pivot in its current column, and only rows
    equal to the pivot advance to the next column. Each step is vectorised across all unsorted
    partitions.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    unsorted = np.arange(len(keys))
    partition, depth = np.zeros((2, len(keys)), np.int64)
    while len(unsorted):
        starts = run_starts(partition)
        sizes = np.diff(starts, append=len(partition))
        values = keys[order[unsorted], depth]
        pivots = np.repeat(values[starts + rng.integers(sizes)], sizes)
        partition = (
            3 * np.repeat(starts, sizes) + (values >= pivots) + (values > pivots)
        )
        permutation = np.argsort(partition, kind="stable")
        order[unsorted] = order[unsorted[permutation]]
        partition = partition[permutation]
        depth = (depth + (values == pivots))[permutation]
        same_partition = np.concatenate(
            [[False], partition[1:] == partition[:-1], [False]]
        )
        is_active = (same_partition[1:] | same_partition[:-1]) & (depth < keys.shape[1])
        unsorted = unsorted[is_active]
        partition = partition[is_active]
        depth = depth[is_active]
    return order


def _to_padded_matrix(
    strings: pa.ChunkedArray, length: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as rows zero-padded to whole 8-byte words, and their symbol counts."""
    values = strings.to_numpy()
    matrix = values.astype(f"S{8 * (length * width // 8 + 1)}").view(np.uint8)
    return (
        matrix.reshape(len(values), -1),
        np.fromiter(map(len, values), np.int32) // width,
    )


def _sort_with_lcp(matrix: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row sort order and the longest common prefix (LCP) array, measured in symbols."""
    order = multikey_quicksort(matrix.view(">u8"))
    mismatches = matrix[order[1:]] != matrix[order[:-1]]
    mismatches[:, -1] = True
    return order, np.concatenate([[-1], mismatches.argmax(axis=1) // width]).astype(
        np.int32
    )


def compare_windows(
    records: pa.Table, windows: WindowGeometry
) -> tuple[np.ndarray, np.ndarray]:
    """Sort a bucket of records and find its duplicate windows.

    Returns two boolean matrices, indexed by reach (how far a window extends past the core into the
    suffix) and by record. The first flags windows that occur more than once in the bucket. The
    second flags one representative of each set of equal windows that may also occur in another
    bucket: those that match the bucket's first or last suffix up to their reach.
    """
    slack = windows.spread - 1
    suffixes, suffix_lengths = _to_padded_matrix(
        records["suffix"], windows.length, windows.width
    )
    flanks, flank_lengths = _to_padded_matrix(records["flank"], slack, windows.width)
    order, suffix_lcp = _sort_with_lcp(suffixes, windows.width)
    flank_order, flank_lcp = _sort_with_lcp(flanks[order], windows.width)
    flank_rank = np.argsort(flank_order)
    min_reach = slack - flank_lengths[order]
    max_reach = suffix_lengths[order] - windows.core

    is_duplicate, at_boundary = np.zeros((2, windows.spread, len(order)), bool)
    for reach in range(windows.spread):
        rows = np.flatnonzero((min_reach <= reach) & (reach <= max_reach))
        suffix_runs = np.cumsum(suffix_lcp < windows.core + reach)
        flank_runs = np.cumsum(flank_lcp < slack - reach)
        window_keys = (
            suffix_runs[rows] * (len(order) + 1) + flank_runs[flank_rank[rows]]
        )
        _, first_idx, inverse, counts = np.unique(window_keys, True, True, True)
        is_duplicate[reach, order[rows[counts[inverse] > 1]]] = True
        first_rows = rows[first_idx]
        in_edge_run = (suffix_runs[first_rows] == 1) | (
            suffix_runs[first_rows] == suffix_runs[-1]
        )
        at_boundary[reach, order[first_rows[in_edge_run]]] = True
    return is_duplicate, at_boundary
