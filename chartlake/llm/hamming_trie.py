"""Hamming-distance self-join over binary tries of 64-bit fingerprints, within a single task.

A sorted array of fingerprints forms an implicit trie: each node is the index range sharing a
prefix, and its children are the subranges where the next bit is 0 and 1.
"""

from collections.abc import Iterator

import numpy as np

# Maximum node pairs expanded per batch. A larger frontier is split and processed depth first.
_FRONTIER = 2**16


def find_close_pairs(
    fingerprints: np.ndarray, roots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs in each trie that differ in at most `max_distance` bits.

    Each trie starts at an offset in `roots` and must hold distinct unsigned fingerprints in
    ascending order. Nodes are traversed in pairs, accumulating the Hamming distance between their
    prefixes. A pair and its subtrees are pruned as soon as that distance exceeds `max_distance`.
    """
    cumulative_ones = np.zeros((64, len(fingerprints) + 1), np.int32)
    for bit in range(64):
        cumulative_ones[bit, 1:] = np.cumsum(
            (fingerprints >> np.uint64(bit)) & np.uint64(1)
        )
    ends = np.append(roots[1:], len(fingerprints))
    stack = [(63, np.stack([roots, ends, roots, ends, np.zeros_like(roots)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _FRONTIER:
            stack += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
        elif bit < 0:
            yield pairs[0], pairs[2]
        elif pairs.size:
            stack.append(
                (
                    bit - 1,
                    _expand_child_pairs(pairs, cumulative_ones[bit], max_distance),
                )
            )


def _expand_child_pairs(
    pairs: np.ndarray, cumulative_ones: np.ndarray, max_distance: int
) -> np.ndarray:
    """Expand node pairs one level. Each column holds two index ranges and their prefix distance."""

    def split_node(
        low: np.ndarray, high: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        middle = high - (cumulative_ones[high] - cumulative_ones[low])
        return [(low, middle), (middle, high)]

    child_pairs = []
    right_children = split_node(pairs[2], pairs[3])
    for left_bit, (left, left_end) in enumerate(split_node(pairs[0], pairs[1])):
        for right_bit, (right, right_end) in enumerate(right_children):
            distances = pairs[4] + (left_bit != right_bit)
            non_empty = (left < left_end) & (right < right_end)
            # Exclude leaf self-pairs and symmetric duplicates.
            is_canonical = left + 1 < right_end
            pair = np.stack([left, left_end, right, right_end, distances])
            child_pairs.append(
                pair[:, non_empty & is_canonical & (distances <= max_distance)]
            )
    return np.concatenate(child_pairs, axis=1)


def find_connected_components(
    fingerprints: np.ndarray, roots: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component of close pairs."""
    parents = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, roots, max_distance):
        while (unmerged := parents[left] != parents[right]).any():
            left = parents[left[unmerged]]
            right = parents[right[unmerged]]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
    return parents
