"""Apply BPE merges within a single task, using a priority queue backed by a hierarchical bitmap.

The symbols of many pre-tokens are stored in one linked list. Each candidate merge is queued as a
list position in the bucket for its rank. Find-first-set on a bitmap over the ranks locates the
lowest non-empty bucket; stale entries are skipped and the rest are merged in one batch. Nothing is
rescanned, so a million-byte pre-token costs no more per byte than a ten-byte one.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from chartlake.llm.arrays import distinct, find_run_starts

# Sentinel rank for pairs not in the vocabulary. Also the id of the separator between pre-tokens.
_NO_RANK = 2**31 - 1
_MERGED_SYMBOL = -1


class RankQueue:
    """A bucket queue of linked-list positions, keyed by merge rank.

    The lowest bitmap level has one bit set per non-empty bucket. Each higher level has one bit set
    per non-zero 64-bit word in the level below.
    """

    def __init__(self, max_rank: int):
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._levels = [[0] * (max_rank // 64 + 1)]
        while (num_words := len(self._levels[-1])) > 1:
            self._levels.append([0] * ((num_words + 63) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping those with `_NO_RANK`."""
        order = np.flatnonzero(ranks != _NO_RANK)
        order = order[np.argsort(ranks[order])]
        ranks, positions = ranks[order], positions[order]
        for start, end in pairwise([*find_run_starts(ranks).tolist(), len(ranks)]):
            index = rank = int(ranks[start])
            if rank not in self._buckets:
                for words in self._levels:
                    index, bit = divmod(index, 64)
                    words[index] |= 1 << bit
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and positions."""
        rank = 0
        for words in reversed(self._levels):
            rank = 64 * rank + (words[rank] & -words[rank]).bit_length() - 1
        index = rank
        for words in self._levels:
            index, bit = divmod(index, 64)
            words[index] &= ~(1 << bit)
            if words[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class MergeTable:
    """Maps each token pair whose concatenation is in the vocabulary to the merged token's rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merge_rules = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pairs, merged_ranks = np.array([*sorted(merge_rules), (2**63 - 1, _NO_RANK)]).T
        self._pairs = pairs.copy()
        self._results = merged_ranks.astype(np.int32)

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or `_NO_RANK` if it cannot merge."""
        pairs = np.int64(left) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._results[indices], _NO_RANK)

    def apply(self, pieces: Sequence[bytes]) -> pa.ListArray:
        """Encode each pre-token as token ids, merging lowest rank first and leftmost on ties.

        A pre-token that is already in the vocabulary maps directly to its id.
        """
        ranks = np.array(
            [self._ranks.get(piece, _NO_RANK) for piece in pieces], np.int32
        )
        masked_pieces = [b"?" if piece in self._ranks else piece for piece in pieces]
        bounds = np.cumsum([0, *(len(piece) + 1 for piece in masked_pieces)])
        ids = self._byte_ids[
            np.frombuffer(b" ".join([b"", *masked_pieces, b""]), np.uint8)
        ]
        ids[bounds], ids[bounds[:-1][ranks != _NO_RANK] + 1] = (
            _NO_RANK,
            ranks[ranks != _NO_RANK],
        )
        _SymbolList(ids, bounds, self, RankQueue(max(self._ranks.values()))).merge_all()
        ids = ids[ids != _MERGED_SYMBOL]
        offsets = np.flatnonzero(ids == _NO_RANK) - np.arange(len(bounds))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[ids != _NO_RANK])


class _SymbolList:
    """A doubly linked list that updates `ids` in place. Each merge reuses the left node."""

    def __init__(
        self, ids: np.ndarray, bounds: np.ndarray, merges: MergeTable, queue: RankQueue
    ):
        self._ids = ids
        self._gaps = bounds
        self._rank_of = merges.rank_of
        self._queue = queue
        positions = np.arange(len(ids), dtype=np.int32)
        self._following = positions + 1
        self._preceding = positions - 1
        # Merge rank of each symbol with its successor. Queue entries with another rank are stale.
        self._pair_ranks = self._rank_of(ids, np.roll(ids, -1))
        queue.push(self._pair_ranks, positions)

    def merge_all(self) -> None:
        while self._queue:
            rank, positions = self._queue.pop()
            if len(valid_positions := positions[self._pair_ranks[positions] == rank]):
                self._merge_bucket(rank, distinct(valid_positions))

    def _merge_bucket(self, rank: int, positions: np.ndarray) -> None:
        ids = self._ids
        next_pos = self._following
        prev_pos = self._preceding
        starts = self._without_overlaps(positions)
        ends = next_pos[next_pos[starts]]
        prev_ids = ids[prev_pos[starts]]
        prev_ids[1:][ends[:-1] == starts[1:]] = rank
        left = self._rank_of(prev_ids, rank)
        right = self._rank_of(rank, ids[ends])
        if (preempts := np.minimum(left, right) < rank).any():
            # A new lower-rank pair takes priority, so defer the later merges in the same pre-token.
            num_prior = np.cumsum(preempts) - preempts
            pieces = np.searchsorted(self._gaps, starts)
            ready = num_prior == num_prior[np.searchsorted(pieces, pieces)]
            starts = starts[ready]
            ends = ends[ready]
            left = left[ready]
            right = right[ready]
            self._queue.push(self._pair_ranks[positions], positions)
        removed = next_pos[starts]
        ids[starts], ids[removed], self._pair_ranks[removed] = (
            rank,
            _MERGED_SYMBOL,
            _NO_RANK,
        )
        next_pos[starts], prev_pos[ends] = ends, starts
        self._pair_ranks[starts] = right
        self._pair_ranks[prev_pos[starts]] = left
        changed = np.concatenate([prev_pos[starts], starts])
        self._queue.push(self._pair_ranks[changed], changed)

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in `aaaa`, by keeping every other one from the left."""
        overlaps = self._following[starts[:-1]] == starts[1:]
        if not overlaps.any():
            return starts
        indices = np.arange(len(starts))
        chain_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return starts[(indices - chain_starts) % 2 == 0]
