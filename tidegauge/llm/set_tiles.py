"""Exact Jaccard comparisons within groups of sets, using bounded-size tiles to avoid materializing pairs as rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tidegauge.llm.groups import with_group_aggregates

SHINGLES_PER_BLOCK = 1 << 17
SETS_PER_BLOCK = 400

# Small enough that every sum in a matrix product is exact in float32.
_CELLS_PER_PRODUCT = 1 << 21


@dataclass(frozen=True)
class TiledSetJoin:
    """Links group members whose `sets` (`doc_id`, `shingles`) have a Jaccard similarity of at least `percent`.

    Members are rows (`doc_id`, `n_shingles`, `probes`). Probe rows, flagged by `probes`, are compared with the rest of
    their group. Both sides are split into blocks of about `block_size` shingles or `SETS_PER_BLOCK` sets, whichever is
    smaller, and a task holds one block from each side at a time. The shingle limit bounds task memory, and the two
    limits together bound its runtime.
    """

    sets: DataFrame
    percent: int
    block_size: int = SHINGLES_PER_BLOCK

    def spanning_links(self, members: DataFrame, group_col: str) -> DataFrame:
        """Return edges between `component` values that connect all similar members, as a spanning forest per tile."""
        percent = self.percent
        tiles = self._tiles(members, group_col, "component")
        return tiles.applyInArrow(
            lambda tile: _find_spanning_links(tile, percent),
            "component long, other long",
        )

    def linked_copies(self, members: DataFrame, group_col: str) -> DataFrame:
        """For each probe `doc_id`, sum `copies` over the similar non-probe members."""
        percent = self.percent
        tiles = self._tiles(members, group_col, "copies")
        partial_sums = tiles.applyInArrow(
            lambda tile: _count_linked_copies(tile, percent), "doc_id long, copies long"
        )
        return partial_sums.groupBy("doc_id").agg(
            F.sum("copies").alias("linked_copies")
        )

    def _tiles(self, members: DataFrame, group_col: str, value_col: str) -> GroupedData:
        is_probe = F.col("probes")
        weight = F.greatest("n_shingles", F.lit(self.block_size / SETS_PER_BLOCK))
        side_aggs = {
            "probing": (F.sum, F.when(is_probe, weight)),
            "probed": (F.sum, F.when(~is_probe, weight)),
        }
        with_totals = with_group_aggregates(
            members, group_col, "doc_id", **side_aggs
        ).dropna(subset=list(side_aggs))

        def count_blocks(is_probe_side: Column) -> Column:
            return F.ceil(
                F.when(is_probe_side, F.col("probing")).otherwise(F.col("probed"))
                / self.block_size
            )

        block = F.pmod(F.xxhash64("doc_id"), count_blocks(is_probe))
        other_block = F.col("other")
        replicated = with_totals.join(self.sets.select("doc_id", "shingles"), "doc_id")
        replicated = replicated.withColumn(
            "other", F.explode(F.sequence(F.lit(0), count_blocks(~is_probe) - 1))
        )
        tile_id = F.when(
            is_probe, block * count_blocks(~is_probe) + other_block
        ).otherwise(other_block * count_blocks(is_probe) + block)
        return replicated.select(
            group_col, tile_id.alias("tile"), "doc_id", "probes", value_col, "shingles"
        ).groupBy(group_col, "tile")


def _find_similar_rows(
    tile: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each probe row's index with a mask of the tile rows that meet the similarity threshold."""
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    elements = (
        pc.list_flatten(tile["shingles"])
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    probe_rows = np.flatnonzero(tile["probes"].to_numpy())
    intersections = _intersection_sizes(elements, sizes, probe_rows)
    return zip(
        probe_rows,
        100 * intersections
        >= percent * (sizes + sizes[probe_rows, None] - intersections),
    )


def _intersection_sizes(
    elements: np.ndarray, sizes: np.ndarray, probe_rows: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each probe set with every set, from flattened, dictionary-encoded `elements`.

    Multiplies incidence matrices in column chunks. Elements that occur in only one set need no column.
    """
    has_column = np.bincount(elements) > 1
    is_shared = has_column[elements]
    n_columns = has_column.sum()
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = np.cumsum(has_column)[elements[is_shared]] - 1
    intersections = np.zeros((len(probe_rows), len(sizes)), np.int64)
    width = max(1, _CELLS_PER_PRODUCT // len(sizes))
    for start in range(0, n_columns, width):
        in_chunk = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(sizes), min(width, n_columns - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence[probe_rows] @ incidence.T).astype(np.int64)
    intersections[np.arange(len(probe_rows)), probe_rows] = sizes[probe_rows]
    return intersections


def _find_spanning_links(tile: pa.Table, percent: int) -> pa.Table:
    components = tile["component"].to_numpy().copy()
    links = []
    for row, is_similar in _find_similar_rows(tile, percent):
        if (needs_merge := is_similar & (components != components[row])).any():
            to_merge = np.unique(components[needs_merge])
            links += [(components[row], other) for other in to_merge]
            components[np.isin(components, to_merge)] = components[row]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 2).T), ["component", "other"]
    )


def _count_linked_copies(tile: pa.Table, percent: int) -> pa.Table:
    doc_ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy() * ~tile["probes"].to_numpy()
    sums = [
        (doc_ids[row], copies[is_similar].sum())
        for row, is_similar in _find_similar_rows(tile, percent)
    ]
    return pa.table(
        list(np.array(sums, np.int64).reshape(-1, 2).T), ["doc_id", "copies"]
    )
