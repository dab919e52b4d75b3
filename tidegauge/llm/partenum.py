"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for sets of word shingles.

Two sets with a Jaccard similarity of at least t differ in at most k = n (1 - t) / t elements, where n is the size of
the smaller. The domain of shingles is partitioned into more than k / (e + 1) groups, so that some group holds at most e
differences. Each group is partitioned again, and every combination of all but e of its parts gives one signature: a
hash of the set's elements in those parts. Similar sets are therefore guaranteed to share a signature.

Set sizes are bucketed into bands. A pair is matched in the band of its smaller set, and that band's upper bound
determines the partitioning.
"""

from __future__ import annotations

import bisect
import itertools
import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.llm.texts import GOLDEN_RATIO_64, hash_patterns, hash_words, mix64

_BAND_BITS = 6
_BAND_RATIO = 1.5
_MAX_SET_SIZE = 1 << 31
# Using more than the minimum number of groups allows each set's most frequent signatures to be pruned.
_SURPLUS = 1.15


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's shingles of `shingle_size` words.

    Words are split on ASCII whitespace, with A-Z lowercased. A non-empty text with fewer words forms a single shingle.
    """
    word_hashes = hash_words(text.lower().split())
    hashes = np.sort(
        hash_patterns(word_hashes, range(min(shingle_size, len(word_hashes)) or 1))
    )
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


class PartEnum:
    """Generates signatures for a Jaccard threshold of `percent`, each omitting `n_omitted` of a group's `n_parts`."""

    def __init__(self, percent: int, n_parts: int = 3, n_omitted: int = 1):
        if not 1 <= percent <= 100 or not 0 <= n_omitted < n_parts:
            raise ValueError(
                "percent must be from 1 to 100, and left_out less than parts"
            )
        self.percent = percent
        self._parts = n_parts
        self._left_out = n_omitted
        self._choices = np.array(
            list(itertools.combinations(range(n_parts), n_parts - n_omitted))
        )
        self._band_tops = [1]
        while self._band_tops[-1] < _MAX_SET_SIZE:
            self._band_tops.append(math.ceil(self._band_tops[-1] * _BAND_RATIO))
        max_distances = (
            max_size * (100 - percent) // percent for max_size in self._band_tops
        )
        self._groups = [
            math.ceil(_SURPLUS * (distance + 1) / (n_omitted + 1))
            for distance in max_distances
        ]

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        """Return a set's signatures for its own band and those of smaller potential matches. An empty set has none."""
        bands = self._bands(len(elements)) if len(elements) else ()
        return np.concatenate(
            [elements[:0], *(self._signatures_in(band, elements) for band in bands)]
        )

    def signatures_per_element(self) -> float:
        """Estimate the maximum number of signatures per element for a large set."""
        size = self._band_tops[20] + 1
        return (
            sum(self._groups[band] for band in self._bands(size))
            * len(self._choices)
            / size
        )

    def band_of(self, signature: Column) -> Column:
        """Extract the band from a signature's low bits."""
        return F.pmod(signature, F.lit(1 << _BAND_BITS)).cast("int")

    def least_shared(self, band: Column, size: Column) -> Column:
        """Return the minimum number of signatures that a set of `size` shares with any similar set in `band`."""
        smaller_size = F.least(size, F.lit(self._band_tops)[band])
        max_distance = F.floor(smaller_size * (100 - self.percent) / self.percent)
        return (self._left_out + 1) * F.lit(self._groups)[band].cast(
            "long"
        ) - max_distance

    def _bands(self, size: int) -> range:
        min_match_size = -(-size * self.percent // 100)
        first, last = (
            bisect.bisect_left(self._band_tops, value)
            for value in (min_match_size, size)
        )
        return range(first, last + 1)

    def _signatures_in(self, band: int, elements: np.ndarray) -> np.ndarray:
        part_sums = np.zeros(self._groups[band] * self._parts, np.uint64)
        np.add.at(
            part_sums, (elements % np.uint64(len(part_sums))).astype(np.intp), elements
        )
        subset_sums = (
            part_sums.reshape(-1, self._parts).T[self._choices].sum(axis=1).ravel()
        )
        return mix64(
            subset_sums + GOLDEN_RATIO_64 * np.arange(len(subset_sums), dtype=np.uint64)
        ) << _BAND_BITS | np.uint64(band)
