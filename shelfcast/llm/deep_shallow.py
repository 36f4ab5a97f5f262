"""Deep-shallow suffix sorting, vectorized across buckets of suffixes.

Multikey quicksort sorts the suffixes to a shallow depth. Those still tied are likely to share a
long common prefix, so they are sorted with blind tries, which read each suffix in full only once.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
)

KEY_BYTES = 8
SHALLOW_DEPTH = 16
# Quicksort keeps partitioning a deep group until it has at most this many suffixes.
MAX_TRIE_LEAVES = 32


def sort_suffixes(
    text: np.ndarray, suffixes: np.ndarray, bounds: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket ``suffixes[bounds[i]:bounds[i + 1]]`` by the first ``depth`` bytes.

    Returns the suffix array and a mask of entries that tie with the previous entry on those bytes.
    Every suffix must have at least ``depth`` bytes, and ``depth`` must be at least ``KEY_BYTES``.
    """
    order = suffixes.copy()
    ties = np.zeros(len(suffixes), bool)
    starts, sizes = _multikey_quicksort(text, order, ties, bounds, depth)
    deep_indices = concat_ranges(starts, sizes)
    tries = BlindTries(text, order[deep_indices], sizes, depth)
    ranks, is_tied = tries.leaf_order()
    order[deep_indices[ranks]], ties[deep_indices[ranks]] = tries.suffixes, is_tied
    return order, ties


def _multikey_quicksort(
    text: np.ndarray,
    order: np.ndarray,
    ties: np.ndarray,
    bounds: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``order`` in place, except for deep groups, and return their starts and sizes."""
    keys_at = np.ndarray(len(text) - KEY_BYTES + 1, ">u8", text, strides=(1,))
    starts, sizes = bounds[:-1], np.diff(bounds)
    prefix_lengths = np.zeros(len(starts), np.int64)
    deep_groups = [np.empty((2, 0), np.int64)]
    while len(starts):
        is_tied = prefix_lengths >= depth
        ties[concat_ranges(starts[is_tied] + 1, sizes[is_tied] - 1)] = True
        is_unsorted = (sizes > 1) & ~is_tied
        is_deep = (
            is_unsorted & (prefix_lengths >= SHALLOW_DEPTH) & (sizes <= MAX_TRIE_LEAVES)
        )
        deep_groups.append(np.stack([starts[is_deep], sizes[is_deep]]))
        starts, sizes, prefix_lengths = (
            column[is_unsorted & ~is_deep] for column in (starts, sizes, prefix_lengths)
        )

        positions = concat_ranges(starts, sizes)
        group_ids = lengths_to_segment_ids(sizes)
        suffixes = order[positions]
        keys = keys_at[
            suffixes + np.minimum(prefix_lengths, depth - KEY_BYTES)[group_ids]
        ].astype(np.uint64)
        pivots = keys[lengths_to_offsets(sizes)[:-1] + sizes // 2][group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        permutation = np.argsort(partition_ids, kind="stable")
        order[positions], partition_ids = (
            suffixes[permutation],
            partition_ids[permutation],
        )
        partition_bounds = run_offsets(partition_ids)
        parents, sides = np.divmod(partition_ids[partition_bounds[:-1]], 3)
        starts, sizes = positions[partition_bounds[:-1]], np.diff(partition_bounds)
        prefix_lengths = prefix_lengths[parents] + KEY_BYTES * (sides == 1)
    return tuple(np.concatenate(deep_groups, axis=1))


class BlindTries:
    """One binary trie per group of suffixes, with nodes that store only their branching bit.

    With ``n`` suffixes, node ``i`` is the leaf for suffix ``i`` and node ``n + i`` is the branch
    created to insert it. A group's first suffix needs no branch, so that node points to the root.
    """

    def __init__(
        self, text: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self.suffixes, self._text = suffixes, text
        self._prefixes = sliding_window_view(text, depth)
        self._end_bit = 8 * depth
        self._firsts = lengths_to_offsets(sizes)[:-1]
        count = len(suffixes)
        self._branch_bits = np.full(2 * count, self._end_bit)
        self._leaves_below = np.ones(2 * count, np.int64)
        # The children of node i are stored at links 2i and 2i + 1.
        self._children = np.zeros(4 * count, np.int64)
        self._root_links = 2 * (count + self._firsts)
        self._children[self._root_links] = self._firsts
        active_groups = np.arange(len(sizes))
        for offset in range(1, sizes.max(initial=0)):
            active_groups = active_groups[sizes[active_groups] > offset]
            self._insert(
                self._root_links[active_groups], self._firsts[active_groups] + offset
            )

    def leaf_order(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's left-to-right rank and whether it ties with the previous suffix."""
        count = len(self.suffixes)
        ranks = np.zeros(2 * count, np.int64)
        nodes = self._children[self._root_links]
        ranks[nodes] = self._firsts
        while len(nodes := nodes[nodes >= count]):
            left = self._children[2 * nodes]
            right = self._children[2 * nodes + 1]
            ranks[left], ranks[right] = (
                ranks[nodes],
                ranks[nodes] + self._leaves_below[left],
            )
            nodes = np.concatenate([left, right])
        is_tied = self._branch_bits[count:] == self._end_bit
        is_tied[self._firsts] = False
        return ranks[:count], is_tied

    def _insert(self, root_links: np.ndarray, leaves: np.ndarray) -> None:
        """Insert leaves: find a candidate by blind search and branch at the first differing bit."""
        suffixes = self.suffixes[leaves]
        count = len(self.suffixes)
        candidate_links = self._descend(
            root_links, suffixes, np.full(len(leaves), self._end_bit), 0
        )
        bits = self._first_different_bit(
            suffixes, self.suffixes[self._children[candidate_links] % count]
        )
        links = self._descend(root_links, suffixes, bits, 1)
        sides = np.ones(len(leaves), np.int64)
        differs = bits < self._end_bit
        sides[differs] = self._bit(suffixes[differs], bits[differs])
        branches = count + leaves
        siblings = self._children[links]
        self._branch_bits[branches] = bits
        self._leaves_below[branches] = self._leaves_below[siblings] + 1
        self._children[2 * branches + sides] = leaves
        self._children[2 * branches + 1 - sides] = siblings
        self._children[links] = branches

    def _descend(
        self, links, suffixes: np.ndarray, stop_bits: np.ndarray, leaf_increment: int
    ):
        """Return the links to the first nodes that branch at or after ``stop_bits``."""
        links, active = links.copy(), np.arange(len(links))
        while len(active):
            nodes = self._children[links[active]]
            should_descend = self._branch_bits[nodes] < stop_bits[active]
            active = active[should_descend]
            nodes = nodes[should_descend]
            self._leaves_below[nodes] += leaf_increment
            links[active] = 2 * nodes + self._bit(
                suffixes[active], self._branch_bits[nodes]
            )
        return links

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._text[suffixes + (bits >> 3)] >> (7 - (bits & 7)) & 1

    def _first_different_bit(
        self, suffixes: np.ndarray, others: np.ndarray
    ) -> np.ndarray:
        offsets = (self._prefixes[suffixes] != self._prefixes[others]).argmax(axis=1)
        difference = self._text[suffixes + offsets] ^ self._text[others + offsets]
        _, bit_length = np.frexp(difference.astype(np.float32))
        return np.where(difference > 0, 8 * offsets + 8 - bit_length, self._end_bit)
