"""An LSH index for finding text windows within a small edit distance of a set of patterns.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string: each
step emits the current byte, and a random bit for that step and byte decides whether to advance.
With shared random bits, walks over similar strings quickly resynchronize after an edit, so a small
edit distance becomes a small Hamming distance. Embeddings are searched by bit sampling: each hash
table is keyed on a few fixed random steps. Multiple walks with multiple tables each improve recall.

Patterns are grouped into size classes, and each text has a window of each size every `STRIDE`
bytes. Patterns are indexed at every shift below the stride, so each occurrence aligns with a
window and exact matches always collide.
"""

import random
from collections.abc import Iterator, Sequence

import numpy as np

from chartlake.llm.arrays import distinct, expand_ranges

STRIDE = 8
# Pattern length limits in bytes. Walks over longer patterns too often fail to resynchronize.
MIN_PATTERN, MAX_PATTERN = 16, 512

_WINDOW_SIZES = np.array([int(1.25**power) for power in range(10, 28)])
_TABLES, _SAMPLED_STEPS = 16, 8
# A walk averages two steps per byte, so at this rate nearly all walks stay inside their window.
_STEPS_PER_BYTE = 1.75
_WALK_BATCH_SIZE = 512
_WALKS_TRIED = (2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64)
_TRIALS = 400
_GRAM_SIZES = (12, 8, 4)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CgkIndex:
    """LSH tables for matching patterns with up to `edit_rate` edits per byte."""

    def __init__(self, patterns: Sequence[bytes], edit_rate: float, walks: int):
        lengths = np.array([len(pattern) for pattern in patterns])
        sizes = _WINDOW_SIZES[
            np.searchsorted(_WINDOW_SIZES, lengths - STRIDE + 1, "right") - 1
        ]
        self._sizes, size_classes = np.unique(sizes, return_inverse=True)
        self._edits = np.zeros(len(self._sizes), np.int64)
        np.maximum.at(self._edits, size_classes, (lengths * edit_rate).astype(np.int64))
        self._steps = (self._sizes * _STEPS_PER_BYTE).astype(np.int64)

        rng = np.random.default_rng(0)
        self._coins = rng.integers(
            2, size=(self._steps[-1], walks * 256), dtype=np.uint8
        )
        permutations = (
            rng.random((walks, _TABLES, steps)).argsort() for steps in self._steps
        )
        self._samples = [steps[..., :_SAMPLED_STEPS].copy() for steps in permutations]

        data, bounds = self._lay_out(patterns)
        self._filter = _QGramFilter(data, self._sizes, self._edits)
        starts = (bounds[:-1, None] + np.arange(STRIDE)).ravel()
        class_mask = np.arange(len(self._sizes))[:, None] == np.repeat(
            size_classes, STRIDE
        )
        windows, keys = map(
            np.concatenate, zip(*self._window_keys(data, starts, class_mask))
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = windows[order].astype(np.int32)
        self._known_keys = _HashPrefixFilter(keys, 8)

    def candidates(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield LSH collisions as (text index, pattern index, approximate offset in the text)."""
        data, bounds = self._lay_out(texts)
        starts = np.arange(0, bounds[-1], STRIDE)
        rows = np.repeat(np.arange(len(texts)), np.diff(bounds) // STRIDE)
        in_bounds = self._sizes[:, None] <= bounds[rows + 1] - starts
        mask = in_bounds & self._filter.may_match(data, len(starts))
        for windows, keys in self._window_keys(data, starts, mask):
            maybe_indexed = self._known_keys.may_hold(keys)
            windows, keys = windows[maybe_indexed], keys[maybe_indexed]
            low, high = (
                np.searchsorted(self._keys, keys, side) for side in ("left", "right")
            )
            query_indices, entry_indices = expand_ranges(low, high - low)
            pairs = distinct(
                windows[query_indices] << 32 | self._entries[entry_indices]
            )
            windows, (patterns, shifts) = pairs >> 32, np.divmod(
                pairs & (2**32 - 1), STRIDE
            )
            offsets = starts[windows] - bounds[rows[windows]] - shifts
            yield from zip(rows[windows].tolist(), patterns.tolist(), offsets.tolist())

    def _lay_out(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pack the texts into one array and return it with their stride-aligned boundary offsets.

        Each text is padded so that a window can extend past an occurrence shortened by deletions.
        """
        padding = int(self._edits.max()) + STRIDE
        padded = [
            text.ljust((len(text) + padding) // STRIDE * STRIDE, b"\0")
            for text in texts
        ]
        data = np.frombuffer(b"".join([*padded, bytes(2 * MAX_PATTERN)]), np.uint8)
        return data, np.cumsum([0, *map(len, padded)])

    def _window_keys(
        self, data: np.ndarray, starts: np.ndarray, mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (indices into `starts`, LSH keys) for the sizes and starts in `mask`.

        The embedding of a short window is a prefix of that of a longer one, so one walk from each
        start covers all sizes.
        """
        selected = np.flatnonzero(mask.any(axis=0))
        steps = (mask[:, selected] * self._steps[:, None]).max(axis=0, initial=0)
        order = np.argsort(steps)
        for batch_start in range(0, len(selected), _WALK_BATCH_SIZE):
            batch = order[batch_start : batch_start + _WALK_BATCH_SIZE]
            symbols, passed = embed(
                data, starts[selected[batch]], self._coins[: steps[batch[-1]]]
            )
            for size_class in np.flatnonzero(mask[:, selected[batch]].any(axis=1)):
                lanes = np.flatnonzero(mask[size_class, selected[batch]])
                keys = self._sample(size_class, symbols, passed, lanes)
                yield np.broadcast_to(
                    selected[batch][lanes], keys.shape
                ).ravel(), keys.ravel()

    def _sample(
        self,
        size_class: int,
        symbols: np.ndarray,
        passed: np.ndarray,
        lanes: np.ndarray,
    ) -> np.ndarray:
        """Return LSH keys indexed by (walk, table, lane). Symbols past the window end are zero."""
        steps = self._samples[size_class]
        walks = np.arange(len(steps))[:, None, None]
        sampled = symbols[steps, walks] * (
            passed[steps, walks] < self._sizes[size_class]
        )
        table_ids = np.arange(len(steps) * _TABLES) * len(self._sizes) + size_class
        keys = table_ids.reshape(-1, _TABLES, 1).astype(np.uint64) * _HASH_MULTIPLIER
        for step in range(_SAMPLED_STEPS):
            keys = (keys + sampled[:, :, step, lanes]) * _HASH_MULTIPLIER
        return keys


def embed(
    data: np.ndarray, starts: np.ndarray, random_bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the CGK embeddings of `data` from each start offset.

    Returns the emitted bytes and the number of bytes consumed, both indexed by (step, walk, start).
    `random_bits` has one row per step, with 256 bits for each walk.
    """
    num_steps = len(random_bits)
    num_walks = random_bits.shape[1] // 256
    symbols = np.empty((num_steps, num_walks, len(starts)), np.uint8)
    consumed = np.zeros((num_steps + 1, num_walks, len(starts)), np.int16)
    positions = np.tile(starts, (num_walks, 1))
    walk_offsets = 256 * np.arange(num_walks)[:, None]
    for step in range(num_steps):
        symbols[step] = data.take(positions)
        advances = random_bits[step].take(walk_offsets + symbols[step])
        consumed[step + 1] = consumed[step] + advances
        positions += advances
    return symbols, consumed


def walks_for_recall(patterns: Sequence[bytes], edit_rate: float, recall: float) -> int:
    """Return the smallest tested walk count that reaches `recall` on maximally edited patterns."""
    rng = random.Random(0)
    sample = rng.sample(patterns, min(len(patterns), _TRIALS))
    sources = [trial % len(sample) for trial in range(_TRIALS)]
    prefixes = (bytes(rng.randrange(STRIDE)) for _ in sources)
    trials = [
        next(prefixes) + _apply_random_edits(sample[source], edit_rate, rng)
        for source in sources
    ]
    for walks in _WALKS_TRIED:
        collisions = CgkIndex(sample, edit_rate, walks).candidates(trials)
        found = {trial for trial, pattern, _ in collisions if pattern == sources[trial]}
        if len(found) >= recall * _TRIALS:
            return walks
    raise ValueError(
        f"At {edit_rate} edits per byte, recall ends at {len(found) / _TRIALS}."
    )


def _apply_random_edits(pattern: bytes, edit_rate: float, rng: random.Random) -> bytes:
    text = bytearray(pattern)
    for _ in range(int(len(pattern) * edit_rate)):
        pos, (removed, added) = rng.randrange(len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text[pos : pos + removed] = rng.choices(pattern, k=added)
    return bytes(text)


class _HashPrefixFilter:
    """A membership filter on hash prefixes. It allows false positives but no false negatives."""

    def __init__(self, hashes: np.ndarray, slots_per_hash: int):
        bits = (slots_per_hash * len(hashes)).bit_length()
        self._shift = np.uint64(64 - bits)
        self._table = np.zeros(2**bits, bool)
        self._table[(hashes >> self._shift).view(np.int64)] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._table.take((hashes >> self._shift).view(np.int64))


class _QGramFilter:
    """A q-gram count filter that avoids embedding windows that cannot match any pattern.

    An edit changes at most q of a window's q-grams, so a matching window shares all the rest with
    the patterns. The filter does not identify which pattern matches, and has no false negatives.
    """

    def __init__(self, patterns: np.ndarray, sizes: np.ndarray, edits: np.ndarray):
        self._tests = []
        for size, max_edits in zip(sizes, edits):
            selective_sizes = (
                q for q in _GRAM_SIZES if size + 1 - q * (max_edits + 1) > size / 8
            )
            q = next(selective_sizes, _GRAM_SIZES[-1])
            self._tests.append((q, size - q + 1, q * max_edits))
        self._grams = {
            q: _HashPrefixFilter(_hash_qgrams(patterns, q), 16)
            for q, _, _ in self._tests
        }

    def may_match(self, data: np.ndarray, num_windows: int) -> np.ndarray:
        """Return a (size class, window) mask of the strided windows that share enough q-grams."""
        hits = {}
        for q, gram_filter in self._grams.items():
            hits[q] = np.zeros(
                len(is_hit := gram_filter.may_hold(_hash_qgrams(data, q))) + 1, "i4"
            )
            np.cumsum(is_hit, out=hits[q][1:])
        return np.array(
            [
                hits[q][num_grams::STRIDE][:num_windows]
                - hits[q][::STRIDE][:num_windows]
                >= num_grams - max_misses
                for q, num_grams, max_misses in self._tests
            ]
        )


def _hash_qgrams(data: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at every position except the last few. `q` must be at most 16."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    if q <= 8:
        return (words & np.uint64(256**q - 1)) * _HASH_MULTIPLIER
    return (words[: 8 - q] * _HASH_MULTIPLIER + words[q - 8 :]) * _HASH_MULTIPLIER
