"""Split texts into fragments so that identical byte windows can be partitioned to the same shard.

Each window has an anchor: a content-defined substring a little over half its length (the
mod-minimizer of Groot Koerkamp and Pibiri, 2024). Identical windows therefore have identical
anchors. Adjacent windows usually share an anchor and can be shuffled as one fragment. Hashes are
used only for partitioning, never to test equality.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stintworks.llm.arrays import changes, lengths_to_offsets, concat_ranges

MIN_WINDOW = 10

_SEED_BYTES = 5
_CHUNK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of consecutive windows, each with a start offset, a window count and a hash key."""

    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray

    def where(self, mask: np.ndarray) -> "Runs":
        return self._make(field[mask] for field in self)


@dataclass(frozen=True)
class JoinedTexts:
    """Concatenated texts with sliding windows of `width` bytes that never cross a text boundary."""

    data: bytes
    offsets: np.ndarray
    width: int

    @classmethod
    def of(cls, texts: list[bytes], width: int) -> "JoinedTexts":
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        return cls(b"".join([*texts, bytes(8)]), lengths_to_offsets(lengths), width)

    @property
    def windows_per_fragment(self) -> int:
        """Maximum number of windows per anchor, capped so that their bitmask fits in a long."""
        return min((self.width - _SEED_BYTES + 1) // 2, 62)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def anchored_runs(self) -> Runs:
        """Group all windows into maximal runs that share an anchor."""
        num_windows = max(int(self.offsets[-1]) - self.width + 1, 0)
        lengths = np.diff(self.offsets)
        window_counts = np.maximum(lengths - self.width + 1, 0)
        spans_texts = np.zeros(self.offsets[-1], bool)
        spans_texts[
            concat_ranges(self.offsets[:-1] + window_counts, lengths - window_counts)
        ] = True

        chunk_runs = [np.empty((2, 0), np.int64)]
        for start in range(0, num_windows, _CHUNK_SIZE):
            stop = min(start + _CHUNK_SIZE, num_windows)
            anchors = self._anchor_positions(start, stop)
            anchors[spans_texts[start:stop]] = -1
            change_indices = np.flatnonzero(changes(anchors))
            chunk_runs.append(
                np.stack([start + change_indices, anchors[change_indices]])
            )
        starts, anchors = np.concatenate(chunk_runs, axis=1)

        is_valid = anchors >= 0
        keys = self._hash(
            anchors * is_valid, self.width - self.windows_per_fragment + 1
        )
        is_run_start = changes(keys) | changes(is_valid)
        starts = starts[is_run_start]
        keys = keys[is_run_start]
        is_valid = is_valid[is_run_start]
        return Runs(
            starts[is_valid],
            np.diff(starts, append=num_windows)[is_valid],
            keys[is_valid],
        )

    def fragments(self, runs: Runs, is_skewed: np.ndarray) -> Runs:
        """Split runs into fragments.

        Skewed runs are split into single windows, each keyed by a hash of the full window.
        """
        steps = np.where(is_skewed, 1, self.windows_per_fragment)
        fragment_counts = -(-runs.windows // steps)
        run_ids = np.repeat(np.arange(len(fragment_counts)), fragment_counts)
        offsets = (
            concat_ranges(np.zeros_like(fragment_counts), fragment_counts)
            * steps[run_ids]
        )
        starts = runs.start[run_ids] + offsets
        keys = runs.key[run_ids]
        needs_rehash = is_skewed[run_ids]
        keys[needs_rehash] = self._hash(starts[needs_rehash], self.width)
        return Runs(
            starts, np.minimum(steps[run_ids], runs.windows[run_ids] - offsets), keys
        )

    def _words(self) -> np.ndarray:
        """Return a view of the little-endian 64-bit word starting at each byte offset."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def _anchor_positions(self, start: int, stop: int) -> np.ndarray:
        num_seeds = self.width - _SEED_BYTES + 1
        min_hashes = self._words()[start : stop + num_seeds - 1] << np.uint64(
            64 - 8 * _SEED_BYTES
        )
        min_hashes *= _ODD_MULTIPLIER
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        span = 1
        while span < num_seeds:
            step = min(span, num_seeds - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span += step
        window_indices = np.arange(stop - start, dtype=np.int32)
        seed_offsets = (min_hashes & _POSITION_MASK).astype(np.int32) - window_indices
        anchor_offsets = start + np.arange(num_seeds) % self.windows_per_fragment
        return anchor_offsets.take(seed_offsets) + window_indices

    def _hash(self, starts: np.ndarray, length: int) -> np.ndarray:
        words = self._words()
        hashes = np.zeros(len(starts), np.uint64)
        for offset in [*range(0, length - 8, 8), length - 8]:
            hashes = (hashes ^ words[starts + offset]) * _ODD_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        return (hashes * _ODD_MULTIPLIER >> np.uint64(1)).astype(np.int64)
