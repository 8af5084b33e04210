"""Relative Lempel-Ziv parsing of passages against a reference block, within a single task.

The block is indexed by a word-level suffix array. Each passage is greedily parsed into factors,
where a factor is the longest prefix of the remaining words that also occurs elsewhere in the block.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartlake.llm.arrays import expand_ranges


class ReferenceBlock:
    """A longest-match index over passages whose words are separated by single spaces.

    A passage flagged in `has_duplicate` represents several identical ones, so it may match itself.
    """

    def __init__(self, passages: pa.Array, has_duplicate: np.ndarray):
        words = pc.split_pattern(passages, b" ")
        lengths = words.value_lengths().to_numpy()
        encoded = words.flatten().dictionary_encode()
        # Terminate each passage with a unique sentinel so that matches cannot span passages.
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        symbols = np.empty(self.ends[-1] + 1, np.int64)
        symbols[expand_ranges(self.starts, lengths)[1]] = encoded.indices.to_numpy()
        symbols[self.ends] = len(encoded.dictionary) + np.arange(len(lengths))
        self._twin_ends = np.repeat(self.ends * has_duplicate, lengths + 1)
        self._index(symbols, lengths.max())

    def _index(self, symbols: np.ndarray, max_length: int) -> None:
        """Build the suffix array by prefix doubling.

        Level k ranks the substrings of 2**k symbols, and the last level ranks all suffixes.
        """
        self._ranks = [symbols]
        for level in range(int(max_length).bit_length()):
            ranks = self._ranks[-1]
            sort_keys = ranks * len(ranks) + np.roll(ranks, -(2**level))
            self._suffixes = np.argsort(sort_keys)
            ranks = np.zeros_like(ranks)
            ranks[self._suffixes[1:]] = np.cumsum(
                np.diff(sort_keys[self._suffixes]) != 0
            )
            self._ranks.append(ranks)

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match elsewhere in the block."""
        ranks = self._ranks[-1][positions]
        size = len(self._suffixes)
        lcp_lengths = [
            self._common_length(positions, self._suffixes[(ranks + step) % size])
            for step in (-1, 1)
        ]
        return np.maximum.reduce([*lcp_lengths, self._twin_ends[positions] - positions])

    def _common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = np.zeros_like(left)
        for level, ranks in reversed(list(enumerate(self._ranks[:-1]))):
            length += (ranks[left + length] == ranks[right + length]) * 2**level
        return length

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Greedily parse all passages and return the factor starts and ends, sorted by start.

        A word that occurs nowhere else is skipped and yields a zero-length factor.
        """
        starts = []
        ends = []
        cursor = self.starts
        limit = self.ends
        while len(cursor):
            starts.append(cursor)
            ends.append(cursor + self.longest_match(cursor))
            cursor = np.maximum(ends[-1], cursor + 1)
            cursor, limit = cursor[cursor < limit], limit[cursor < limit]
        order = np.argsort(np.concatenate(starts))
        return np.concatenate(starts)[order], np.concatenate(ends)[order]

    def repeated_spans(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (passage, offset, length) of spans covered by repeats of at least `window` words.

        Long enough factors qualify directly, but the greedy parse misses repeats that cross a
        factor boundary. Such a repeat cannot extend past the next factor, or that factor would be
        longer, so only starts at least one window before that factor's end are checked.
        """
        starts, ends = self.factors()
        first = np.maximum(starts[:-1] + 1, ends[:-1] - window + 1)
        last = np.minimum(ends[:-1] - 1, ends[1:] - window)
        crossing_starts = expand_ranges(first, np.maximum(last - first + 1, 0))[1]
        starts = np.append(starts, crossing_starts)
        ends = np.append(ends, crossing_starts + self.longest_match(crossing_starts))
        is_long = ends - starts >= window
        size = len(self._suffixes)
        start_counts = np.bincount(starts[is_long], minlength=size)
        end_counts = np.bincount(ends[is_long], minlength=size)
        edges = np.flatnonzero(
            np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
        )
        passages = np.searchsorted(self.ends, edges[::2])
        return passages, edges[::2] - self.starts[passages], edges[1::2] - edges[::2]
