"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized over many small groups of suffixes.

Suffixes are bucketed by their first two bytes, then partitioned by multikey quicksort up to a shallow depth.
Suffixes still tied at that depth share a long prefix and are sorted with a blind trie, which reads each one in full
only once. Every step processes all groups at once, so it takes a few NumPy calls regardless of the number of groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from touchledger.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)

SHALLOW_DEPTH = 16
# Building a trie takes one iteration per suffix, so quicksort keeps partitioning groups larger than this.
MAX_TRIE_SIZE = 32


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by group id, then by their first ``depth`` bytes (at least 8).

    Returns:
        The suffix array, as indices into ``starts``, and a mask of the entries that differ from their predecessor.
    """
    buckets = group_ids << 16 | data[starts].astype(np.int64) << 8 | data[starts + 1]
    order = np.argsort(buckets)
    is_run_start = mark_run_starts(buckets[order])
    group_starts, sizes = _multikey_quicksort(data, starts, order, is_run_start, depth)
    if len(group_starts):
        positions = concat_ranges(group_starts, sizes)
        tails = sliding_window_view(data, depth - SHALLOW_DEPTH)[
            starts[order[positions]] + SHALLOW_DEPTH
        ]
        ranks = _BlindTries(tails, sizes).ranks()
        sort_idx = np.argsort(ranks, kind="stable")
        order[positions], is_run_start[positions] = order[
            positions[sort_idx]
        ], mark_run_starts(ranks[sort_idx])
    return order, is_run_start


def _multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    is_run_start: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Refine ``order`` and ``is_run_start`` in place; return the start and size of each group that needs a trie sort.

    Each group is partitioned three ways around an 8-byte pivot. Only the partition equal to the pivot advances to
    the next 8 bytes.
    """
    packed_bytes = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(
        np.uint64
    )
    group_starts, sizes = find_runs(is_run_start)
    prefix_lengths = np.full(len(group_starts), 2)
    deep_sizes = np.zeros(len(order), np.int64)
    while len(group_starts):
        is_unsorted = (sizes > 1) & (prefix_lengths < depth)
        is_deep = (
            is_unsorted & (prefix_lengths >= SHALLOW_DEPTH) & (sizes <= MAX_TRIE_SIZE)
        )
        deep_sizes[group_starts[is_deep]] = sizes[is_deep]
        shallow_idx = np.flatnonzero(is_unsorted & ~is_deep)
        group_starts = group_starts[shallow_idx]
        sizes = sizes[shallow_idx]
        prefix_lengths = prefix_lengths[shallow_idx]

        positions = concat_ranges(group_starts, sizes)
        group_idx = parent_indices(sizes)
        suffix_idx = order[positions]
        keys = packed_bytes[
            starts[suffix_idx] + np.minimum(prefix_lengths, depth - 8)[group_idx]
        ]
        pivots = keys[lengths_to_offsets(sizes)[:-1] + sizes // 2][group_idx]
        partition_ids = 3 * group_idx + (keys >= pivots) + (keys > pivots)
        sort_idx = np.argsort(partition_ids, kind="stable")
        order[positions], partition_ids = suffix_idx[sort_idx], partition_ids[sort_idx]

        partition_starts, sizes = find_runs(mark_run_starts(partition_ids))
        parents, sides = np.divmod(partition_ids[partition_starts], 3)
        group_starts = positions[partition_starts]
        prefix_lengths = prefix_lengths[parents] + 8 * (sides == 1)
        is_run_start[group_starts] = True
    return np.flatnonzero(deep_sizes), deep_sizes[deep_sizes > 0]


class _BlindTries:
    """One compressed binary trie for each group of consecutive rows of a byte matrix.

    A node stores only the index of the bit it branches on. Node ``n`` is created when row ``n`` is inserted, and its
    children are links ``2n`` and ``2n + 1``; root links come last. A link holds a node index, or ``~row`` for a leaf.
    """

    def __init__(self, strings: np.ndarray, sizes: np.ndarray):
        self._strings = strings
        self._bits = np.zeros(len(strings), np.int64)
        self._leaves = np.arange(len(strings))
        group_starts = lengths_to_offsets(sizes)[:-1]
        self._links = np.concatenate(
            [np.zeros(2 * len(strings), np.int64), ~group_starts]
        )
        active_groups = np.arange(len(sizes))
        for offset in range(1, sizes.max()):
            active_groups = active_groups[sizes[active_groups] > offset]
            self._insert(
                2 * len(strings) + active_groups, group_starts[active_groups] + offset
            )

    def ranks(self) -> np.ndarray:
        """Return the left-to-right rank of each row's leaf across all tries. Equal rows share a leaf."""
        frontier = self._links[2 * len(self._strings) :]
        while (is_node := frontier >= 0).any():
            nodes = frontier[is_node]
            positions = lengths_to_offsets(1 + is_node)[:-1][is_node]
            frontier = np.repeat(frontier, 1 + is_node)
            frontier[positions], frontier[positions + 1] = (
                self._links[2 * nodes],
                self._links[2 * nodes + 1],
            )
        ranks = np.empty(len(self._strings), np.int64)
        ranks[~frontier] = np.arange(len(frontier))
        return ranks[self._leaves]

    def _insert(self, roots: np.ndarray, rows: np.ndarray) -> None:
        """Insert each row: descend to a leaf, compare with its string, and branch at the first differing bit."""
        leaf_rows = ~self._links[
            self._descend(roots, rows, np.full(len(rows), 8 * self._strings.shape[1]))
        ]
        diff = self._strings.take(rows, axis=0) ^ self._strings.take(leaf_rows, axis=0)
        byte_idx = (diff != 0).argmax(axis=1)
        diff_bits = diff[np.arange(len(rows)), byte_idx]
        is_new = diff_bits > 0
        self._leaves[rows] = np.where(is_new, rows, leaf_rows)

        rows = rows[is_new]
        bit_idx = 8 * byte_idx[is_new] + 8 - np.frexp(diff_bits[is_new])[1]
        links = self._descend(roots[is_new], rows, bit_idx)
        sides = self._bit(rows, bit_idx)
        self._bits[rows] = bit_idx
        self._links[2 * rows + sides], self._links[2 * rows + 1 - sides] = (
            ~rows,
            self._links[links],
        )
        self._links[links] = rows

    def _descend(
        self, roots: np.ndarray, rows: np.ndarray, stop_bits: np.ndarray
    ) -> np.ndarray:
        """Return the first link on each row's path to a leaf or to a node branching at or after ``stop_bits``."""
        links = roots.copy()
        active_idx = np.arange(len(rows))
        while len(active_idx):
            active_idx = active_idx[self._links[links[active_idx]] >= 0]
            active_idx = active_idx[
                self._bits[self._links[links[active_idx]]] < stop_bits[active_idx]
            ]
            nodes = self._links[links[active_idx]]
            links[active_idx] = 2 * nodes + self._bit(
                rows[active_idx], self._bits[nodes]
            )
        return links

    def _bit(self, rows: np.ndarray, bit_idx: np.ndarray) -> np.ndarray:
        return self._strings[rows, bit_idx >> 3] >> (7 - (bit_idx & 7)) & 1
