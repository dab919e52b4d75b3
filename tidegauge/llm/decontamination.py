"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A document overlaps a benchmark item if a window of its words aligns with the item up to a few substitutions. A seed
hashes only the words at the 1 positions of a mask. The masks guarantee that every allowed substitution pattern leaves
at least one seed intact, so there are no false negatives. Documents and items are joined on the seed hash, and each
hit is verified against its surrounding words. Case and ASCII punctuation are ignored.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.groups import batch_by_weight
from tidegauge.llm.rows import ROW_KEY, attach, select_keyed_texts, temp_column_name
from tidegauge.llm.texts import (
    hash_patterns,
    hash_words,
    tokenize_words,
    iter_batch_rows,
    utf8_bytes,
)
from tidegauge.llm.workspace import persist_result
from tidegauge.operators.lookup import write_lookup

MAX_FILTER_WORDS = 1 << 22

_FILTER_SHIFTS = (34, 40, 46, 52, 58)
_SEEDS_PER_BATCH = 50_000
# Sentinels for out-of-bounds word positions. They differ so that item and document padding never match.
_ITEM_PADDING, _DOCUMENT_PADDING = 0, 1


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks used to find matches.

    An item with fewer than `window - substitutions` words must match in full. An item shorter than the shortest mask
    is treated as too common a phrase to indicate contamination and never matches.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        if not self.masks or not all(
            re.fullmatch("1([01]*1)?", mask) for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of ones and zeros, and begins and ends with a one"
            )
        if not 0 <= self.substitutions < self.window or self.reach + self.window > 63:
            raise ValueError(
                "the window is too long, or has no word left that must agree"
            )
        for replaced in map(
            set, itertools.combinations(range(self.window), self.substitutions)
        ):
            placements = (
                (start, offsets)
                for offsets in self.offsets
                for start in range(self.window - offsets[-1])
            )
            if not any(
                replaced.isdisjoint(start + offset for offset in offsets)
                for start, offsets in placements
            ):
                raise ValueError(
                    f"the masks would miss substitutions at words {sorted(replaced)}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The offsets of the 1 bits in each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum number of words by which a window can start before a seed it contains."""
        return self.window - min(map(len, self.masks))


STANDARD_SEEDS = SpacedSeeds()


def with_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = STANDARD_SEEDS,
    name: str = "overlaps",
) -> DataFrame:
    """Add a column `name` to `documents` (`doc_id`, `text`) listing overlaps with `benchmark` (`item_id`, `text`).

    Each overlap holds the `item_id` and the zero-based positions of the first and last matching document words in one
    alignment (`first_word`, `last_word`). The array is sorted and deduplicated. Null and empty texts on either side
    never match. Each row is evaluated on its own text, regardless of its ID. Other columns are preserved, and an
    existing `name` column is replaced.

    A size-capped Bloom filter removes almost all corpus seeds before the join. Its false positive rate rises for very
    large benchmarks, but it has no false negatives.
    """
    items = benchmark.select("item_id", utf8_bytes("text").alias("data")).distinct()
    item_seeds = _extract_seeds(
        items, seeds, _ITEM_PADDING, lambda hashes: np.arange(len(hashes))
    )
    item_columns = ["item_id", "item_words", "item_place", "item_context"]
    lookup = write_lookup(
        item_seeds.toDF(*item_columns, "seed"), ["seed"], "benchmark_seeds"
    )
    doc_seeds = _extract_seeds(
        select_keyed_texts(documents),
        seeds,
        _DOCUMENT_PADDING,
        _build_bloom_filter(lookup.table),
    )
    overlaps = (
        _verify_hits(lookup.join(doc_seeds, item_columns), seeds)
        .groupBy(*ROW_KEY, "item_id", F.col("place") - F.col("item_place"))
        .agg(
            F.min(F.array_min("words")).alias("first_word"),
            F.max(F.array_max("words")).alias("last_word"),
        )
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(
                F.collect_set(F.struct("item_id", "first_word", "last_word"))
            ).alias(name)
        )
    )
    return attach(documents, persist_result(overlaps, "benchmark_overlaps"), name)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = STANDARD_SEEDS
) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving all columns."""
    temp_col = temp_column_name("overlaps")
    return (
        with_benchmark_overlaps(documents, benchmark, seeds, temp_col)
        .filter(F.size(temp_col) == 0)
        .drop(temp_col)
    )


def _extract_seeds(
    texts: DataFrame,
    seeds: SpacedSeeds,
    padding: int,
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return one row per selected seed, replacing `data` with `n_words`, `place`, `context` and the `seed` hash."""
    key_schema = texts.drop("data").schema
    mask_offsets = seeds.offsets
    key_columns = key_schema.fieldNames()
    context_offsets = np.arange(-seeds.reach, seeds.window)

    def iter_seed_chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        for row, (data,) in enumerate(iter_batch_rows(batch.select(["data"]))):
            tokens = hash_words(
                tokenize_words(data.decode(errors="replace").casefold().encode())
            )
            for offsets in mask_offsets:
                hashes = hash_patterns(tokens, offsets)
                selected = seed_filter(hashes)
                for start in range(0, len(selected), _SEEDS_PER_BATCH):
                    pos = selected[start : start + _SEEDS_PER_BATCH]
                    context_pos = (pos[:, None] + context_offsets).ravel()
                    in_bounds = (context_pos >= 0) & (context_pos < len(tokens))
                    context = np.where(
                        in_bounds, tokens.take(context_pos, mode="clip"), padding
                    )
                    yield np.full_like(pos, row), np.full_like(
                        pos, len(tokens)
                    ), pos, context, hashes[pos]

    def iter_seed_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunks in batch_by_weight(
                iter_seed_chunks(batch), lambda chunk: len(chunk[0]), _SEEDS_PER_BATCH
            ):
                rows, sizes, pos, context, hashes = (
                    np.concatenate(arrays).view(np.int64) for arrays in zip(*chunks)
                )
                contexts = pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1) * len(context_offsets), context
                )
                seed_columns = {
                    "n_words": sizes,
                    "place": pos,
                    "context": contexts,
                    "seed": hashes,
                }
                yield pa.record_batch(
                    {column: batch[column].take(rows) for column in key_columns}
                    | seed_columns
                )

    return texts.mapInArrow(
        iter_seed_batches,
        f"{key_schema.toDDL()}, n_words long, place long, context array<long>, seed long",
    )


def _build_bloom_filter(item_seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter on `seed` that returns the indices of possible hits. Each key sets five bits of one word."""
    size = min(MAX_FILTER_WORDS, 1 << (4 * item_seeds.count()).bit_length())
    seed = F.col("seed")
    bits = _bitwise_or_all(
        _bit_mask(F.shiftrightunsigned(seed, shift).bitwiseAND(63))
        for shift in _FILTER_SHIFTS
    )
    nonzero_words = (
        item_seeds.groupBy(seed.bitwiseAND(size - 1)).agg(F.bit_or(bits)).toArrow()
    )
    bitset = np.zeros(size, np.int64)
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()

    def probe_filter(hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.view(np.int64)
        word = bitset[hashes & (size - 1)]
        might_contain = 1
        for shift in _FILTER_SHIFTS:
            might_contain = might_contain & (word >> (hashes >> shift & 63))
        return np.flatnonzero(might_contain)

    return probe_filter


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def _bitwise_or_all(values: Iterator[Column]) -> Column:
    return functools.reduce(lambda left, right: left.bitwiseOR(right), values)


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep hits that lie in a window with enough matching words, and add their document positions as `words`."""
    positions = range(seeds.reach + seeds.window)
    match_mask = _bitwise_or_all(
        F.shiftleft(
            (F.col("context")[pos] == F.col("item_context")[pos]).cast("long"), pos
        )
        for pos in positions
    )
    min_matches = F.least(F.lit(seeds.window - seeds.substitutions), "item_words")
    windows = (
        F.col("agreement").bitwiseAND(((1 << seeds.window) - 1) << start)
        for start in range(seeds.reach + 1)
    )
    confirmed = _bitwise_or_all(
        F.when(F.bit_count(window) >= min_matches, window).otherwise(0)
        for window in windows
    )
    matched_positions = F.filter(
        F.lit(list(positions)), lambda place: F.bit_get("confirmed", place) == 1
    )
    compared = hits.select(
        *ROW_KEY,
        "place",
        "item_id",
        "item_place",
        "item_words",
        match_mask.alias("agreement"),
    )
    # The aggregation stops the optimiser from inlining the large comparison into the filter once per window.
    checked = compared.groupBy(*ROW_KEY, "place", "item_id", "item_place").agg(
        F.bit_or(confirmed).alias("confirmed")
    )
    word_positions = F.transform(
        matched_positions, lambda place: F.col("place") - seeds.reach + place
    )
    return checked.filter(F.col("confirmed") != 0).withColumn("words", word_positions)
