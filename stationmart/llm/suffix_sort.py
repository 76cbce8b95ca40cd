"""Deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 2004) for the suffixes within a single task.

Suffixes are bucketed by their first two bytes, and multikey quicksort sorts each bucket to a shallow depth.
Suffixes that are still tied tend to share much longer prefixes, so each tied group is sorted with a blind trie,
which inspects only the bits where its members differ. Every step is vectorized across all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stationmart.llm.batches import (
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

KEY_BYTES = 8
SHALLOW_BYTES = 2 * KEY_BYTES
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts` by `group_ids`, then by their first `depth` bytes.

    Returns the suffix array and the start index of each run of suffixes that are equal up to that depth.
    Each suffix must have at least `depth` bytes, and `depth` must exceed `SHALLOW_BYTES`.
    """
    keys = sliding_uint64_view(data).astype(np.uint64)
    buckets = (group_ids << 16) | (keys[starts] >> np.uint64(48)).view(np.int64)
    order = np.argsort(buckets)
    suffixes = starts[order]
    is_group_start = np.zeros(len(suffixes), bool)
    is_group_start[run_starts(buckets[order])] = True
    _multikey_quicksort(keys, suffixes, is_group_start)
    _blind_sort(
        sliding_window_view(data[SHALLOW_BYTES:], depth - SHALLOW_BYTES),
        suffixes,
        is_group_start,
    )
    return suffixes, np.flatnonzero(is_group_start)


def _tied_groups(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each group with more than one suffix."""
    starts = np.flatnonzero(is_group_start)
    sizes = np.diff(starts, append=len(is_group_start))
    return starts[sizes > 1], sizes[sizes > 1]


def _multikey_quicksort(
    keys: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray
) -> None:
    """Sort each group in place by repeated three-way partitioning. Ties with the pivot advance to the next key."""
    starts, sizes = _tied_groups(is_group_start)
    depths = np.zeros(len(starts), np.int64)
    while len(starts):
        positions = concat_ranges(starts, sizes)
        group_ids = np.repeat(np.arange(len(starts)), sizes)
        members = suffixes[positions]
        key = keys[members + depths[group_ids]]
        pivot = keys[suffixes[starts + sizes // 2] + depths][group_ids]
        partition_ids = 4 * group_ids + (key >= pivot) + (key > pivot)
        order = np.argsort(partition_ids, kind="stable")
        suffixes[positions], partition_ids = members[order], partition_ids[order]

        partition_starts = run_starts(partition_ids)
        starts = positions[partition_starts]
        sizes = np.diff(partition_starts, append=len(partition_ids))
        partition_ids = partition_ids[partition_starts]
        is_group_start[starts] = True
        depths = depths[partition_ids >> 2] + KEY_BYTES * (partition_ids & 3 == 1)
        is_unsorted = (sizes > 1) & (depths < SHALLOW_BYTES)
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]


def _blind_sort(
    tails: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray
) -> None:
    """Sort each tied group in place by the rows of `tails`, the bytes beyond the shallow sort depth."""
    starts, sizes = _tied_groups(is_group_start)
    positions = concat_ranges(starts, sizes)
    ranks = _BlindTries(tails[suffixes[positions]], sizes).ranks()
    order = np.argsort(ranks, kind="stable")
    suffixes[positions] = suffixes[positions[order]]
    is_group_start[positions[run_starts(ranks[order])]] = True


class _BlindTries:
    """One binary blind trie per group of consecutive strings. A node stores only the bit position it branches on.

    `links` stores the two children of node `i` at `2 * i` and `2 * i + 1`, followed by the root of each trie. A
    link is a node index, or `~s` for the leaf of string `s`. Inserting string `s` creates node `s`.
    """

    def __init__(self, strings: np.ndarray, sizes: np.ndarray):
        n = len(strings)
        self.strings = strings
        self.firsts = lengths_to_offsets(sizes)[:-1]
        self.branch_bits = np.zeros(n, np.int64)
        self.links = np.concatenate([np.zeros(2 * n, np.int64), ~self.firsts])
        self.root_of = np.repeat(2 * n + np.arange(len(sizes)), sizes)
        self.leaf_of = np.arange(n)
        pending = np.delete(self.leaf_of, self.firsts)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return ranks that sort the strings by group and content, by traversing the leaves from left to right."""
        leaf_ranks = np.arange(len(self.strings))
        roots = self.links[2 * len(self.strings) :]
        frontier = roots[roots >= 0]
        group_starts = self.firsts[roots >= 0]
        while (is_node := frontier >= 0).any():
            children = self.links[2 * frontier[is_node, None] + [0, 1]].ravel()
            frontier = np.repeat(frontier, 1 + is_node)
            group_starts = np.repeat(group_starts, 1 + is_node)
            frontier[frontier >= 0] = children
        leaf_ranks[~frontier] = (
            group_starts
            + np.arange(len(frontier))
            - group_starts.searchsorted(group_starts)
        )
        return leaf_ranks[self.leaf_of]

    def _insert(self, pending: np.ndarray) -> np.ndarray:
        """Run one round of insertions and return the indices of the strings to retry.

        Each string is compared with the leaf its bits lead to, and shares that leaf if they are equal. When several
        strings need a new node on the same link, only one is inserted per round.
        """
        leaves = ~self.links[
            self._descend(pending, np.full(len(pending), 8 * self.strings.shape[1]))
        ]
        mismatch_offsets = (self.strings[pending] != self.strings[leaves]).argmax(
            axis=1
        )
        xor_bytes = (
            self.strings[pending, mismatch_offsets]
            ^ self.strings[leaves, mismatch_offsets]
        )
        differs = xor_bytes != 0
        self.leaf_of[pending] = np.where(differs, pending, leaves)
        pending = pending[differs]
        bit_positions = (
            8 * mismatch_offsets[differs] + _LEADING_ZEROS[xor_bytes[differs]]
        )

        slots, selected = np.unique(
            self._descend(pending, bit_positions), return_index=True
        )
        nodes = pending[selected]
        side = self._bit(pending[selected], bit_positions[selected])
        self.branch_bits[nodes] = bit_positions[selected]
        self.links[2 * nodes + side], self.links[2 * nodes + 1 - side] = (
            ~nodes,
            self.links[slots],
        )
        self.links[slots] = nodes
        return np.delete(pending, selected)

    def _descend(self, string_ids: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the slot of each string's first link to a leaf, or to a node branching at or past its bit limit."""
        slots = self.root_of[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            nodes = self.links[slots[active]]
            can_descend = (nodes >= 0) & (self.branch_bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self._bit(
                string_ids[active], self.branch_bits[nodes]
            )
        return slots

    def _bit(self, string_ids: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return (
            self.strings[string_ids, bit_positions >> 3] >> (7 - (bit_positions & 7))
        ) & 1
