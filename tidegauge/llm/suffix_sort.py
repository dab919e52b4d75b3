"""NumPy routines that run inside suffix-array deduplication tasks: anchor selection and per-bucket sorting.

A window is the first `length` bytes of a suffix. Its anchor is the minimizer of its first `width` positions, which
depends only on the window's content, so equal windows are anchored at equal offsets. Consecutive windows usually share
an anchor and are shuffled as one bundle: the bytes they cover `before` and `after` that anchor.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tidegauge.llm.groups import find_runs
from tidegauge.llm.texts import GOLDEN_RATIO_64, eight_byte_grams, mix64

_POSITION_BITS = 20
_SEGMENT_WINDOWS = 1 << 19
_MAX_ANCHOR_WIDTH = 1 << 10


class Anchors(NamedTuple):
    """The anchor position, covered span and prefix hash of each bundle in a text."""

    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class WindowShape:
    """The window `length` and the `width` of the range of candidate anchor positions."""

    length: int
    width: int

    @classmethod
    def of_length(cls, length: int) -> WindowShape:
        """Return the widest shape that leaves at least a third of the window for the prefix."""
        if length < 16:
            raise ValueError("repeats must be at least 16 bytes long")
        return cls(
            length, min(_MAX_ANCHOR_WIDTH, 1 << ((2 * length // 3).bit_length() - 1))
        )

    @property
    def leading(self) -> int:
        """Prefix length: the number of bytes, starting at the anchor, that every window in a bundle contains."""
        return self.length - self.width + 1

    def anchors(self, data: bytes) -> Anchors:
        """Anchor each window at the 8-byte n-gram with the minimum hash, choosing the leftmost on ties."""
        ngrams = eight_byte_grams(data)
        n_windows = len(data) - self.length + 1
        segments = [np.empty((3, 0), np.int64)]
        for segment_start in range(0, n_windows, _SEGMENT_WINDOWS):
            count = min(_SEGMENT_WINDOWS, n_windows - segment_start) + self.width - 1
            minimizers = (
                ngrams[segment_start : segment_start + count] * GOLDEN_RATIO_64
                >> _POSITION_BITS
                << _POSITION_BITS
            )
            minimizers |= np.arange(count, dtype=np.uint64)
            for level in range(self.width.bit_length() - 1):
                minimizers = np.minimum(
                    minimizers[: -(1 << level)], minimizers[1 << level :]
                )
            starts, sizes = find_runs(minimizers)
            positions = (minimizers[starts] % (1 << _POSITION_BITS)).astype(np.int64)
            segments.append(
                segment_start
                + np.array([positions, starts, starts + sizes + self.length - 1])
            )
        positions, starts, ends = np.concatenate(segments, axis=1)
        offsets = np.arange(0, self.leading - 7, 8)
        keys = mix64(
            ngrams[positions[:, None] + offsets]
            + GOLDEN_RATIO_64 * offsets.astype(np.uint64)
        ).sum(axis=1)
        return Anchors(positions, starts, ends, keys)

    def repeated_reach(
        self, before: Sequence[bytes], after: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return how far the windows that each bundle shares with another extend left and right of its anchor.

        Both extents are 0 if it shares none. The suffixes at the anchors and the reversed bytes before them are sorted
        separately. Two windows at the same offset are equal if, in both orders, they fall in the same run of
        sufficiently long common prefixes.
        """
        right_rank, right_lcp = _compute_ranks_and_lcp(after, self.length)
        left_rank, left_lcp = _compute_ranks_and_lcp(
            [data[::-1] for data in before], self.width
        )
        max_offsets = np.fromiter(map(len, before), np.int64)
        min_offsets = self.length - np.fromiter(map(len, after), np.int64)
        has_unique_prefix = (
            np.maximum(right_lcp, np.append(right_lcp[1:], 0))[right_rank]
            < self.leading
        )
        max_offsets[has_unique_prefix] = -1
        left_extents, right_extents = np.zeros((2, len(before)), np.int64)
        for offset in range(self.width):
            rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
            right_run = np.cumsum(right_lcp < self.length - offset)[right_rank[rows]]
            left_run = np.cumsum(left_lcp < offset)[left_rank[rows]]
            _, window_ids, counts = np.unique(
                right_run << 32 | left_run, return_inverse=True, return_counts=True
            )
            repeated_rows = rows[counts[window_ids] > 1]
            left_extents[repeated_rows] = offset
            right_extents[repeated_rows] = np.maximum(
                right_extents[repeated_rows], self.length - offset
            )
        return left_extents, right_extents


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows of tokens, using three-way radix quicksort (Bentley and Sedgewick, 1997).

    Each iteration processes all unsorted groups at once. A group is partitioned around a pivot token at its current
    depth, and only rows equal to the pivot advance to the next token.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    active_indices = np.arange(len(keys))
    group_ids, depth = np.zeros((2, len(keys)), np.int64)
    while len(active_indices):
        starts, sizes = find_runs(group_ids)
        tokens = keys[order[active_indices], depth]
        pivots = np.repeat(tokens[starts + rng.integers(sizes)], sizes)
        partition_ids = (
            np.repeat(3 * starts, sizes) + (tokens >= pivots) + (tokens > pivots)
        )
        permutation = np.argsort(partition_ids, kind="stable")
        order[active_indices], group_ids = (
            order[active_indices[permutation]],
            partition_ids[permutation],
        )
        depth = depth + (group_ids % 3 == 1)
        _, sizes = find_runs(group_ids)
        is_active = np.repeat(sizes > 1, sizes) & (depth < keys.shape[1])
        active_indices = active_indices[is_active]
        group_ids = group_ids[is_active]
        depth = depth[is_active]
    return order


def _compute_ranks_and_lcp(
    strings: Sequence[bytes], max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank of each zero-padded string, and each rank's longest common prefix (LCP) with its predecessor."""
    padded_length = -(-max_length // 8) * 8
    padded = (
        np.array(strings, f"S{padded_length}").view(np.uint8).reshape(-1, padded_length)
    )
    order = multikey_quicksort(padded.view(">u8").astype(np.uint64))
    padded = padded[order]
    mismatches = padded[1:] != padded[:-1]
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return ranks, np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), padded_length)
    )
