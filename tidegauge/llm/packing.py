"""Best-fit bin packing of documents into training sequences, with source and duplicate conflict constraints."""

from __future__ import annotations

import bisect
import math
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidegauge.llm.texts import make_row_udf, iter_batch_rows, utf8_bytes
from tidegauge.llm.workspace import persist_result

BIN_CAPACITY = 1024
CHUNKS_PER_SHARD = 2048

_BIN_BITS = 24
_CONFLICT_WEIGHTS = (0, 0.75, 3)


@dataclass(slots=True)
class _Bin:
    """Bitmaps of the sources and duplicate clusters in a bin."""

    sources: int = 0
    clusters: int = 0


def best_fit(
    items: Iterable[tuple[int, Hashable, Hashable]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset for each item (size, source, cluster), packing items in input order.

    Open bins are sorted by residual capacity, with ties broken by creation order. Each item goes into the first bin
    that has enough capacity and contains neither its source nor its cluster. A source or cluster of `None` never
    conflicts.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    source_bits, cluster_bits = {None: 0}, {None: 0}
    for size, source, cluster in items:
        source_bit = source_bits.setdefault(source, 1 << len(source_bits))
        cluster_bit = cluster_bits.setdefault(cluster, 1 << len(cluster_bits))
        for i in range(bisect.bisect_left(open_bins, (size, 0)), len(open_bins)):
            candidate = bins[open_bins[i][1]]
            if (
                not candidate.sources & source_bit
                and not candidate.clusters & cluster_bit
            ):
                residual, bin_id = open_bins.pop(i)
                break
        else:
            residual, bin_id = capacity, len(bins)
            bins.append(_Bin())
        bins[bin_id].sources |= source_bit
        bins[bin_id].clusters |= cluster_bit
        if residual > size:
            bisect.insort(open_bins, (residual - size, bin_id))
        yield bin_id, capacity - residual


def count_tokens(text_col: str = "text", tokenizer_file: str | None = None) -> Column:
    """Count tokens in the full text using a `tokenizers` JSON file, or words if none is given. Null counts as 0."""
    if tokenizer_file is None:
        return make_row_udf("long", lambda data: len(data.split()))(
            utf8_bytes(text_col)
        )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(data: bytes) -> int:
        return len(
            tokenizer.encode(data.decode(errors="replace"), add_special_tokens=False)
        )

    return make_row_udf("long", count)(utf8_bytes(text_col))


def pack_documents(
    documents: DataFrame,
    capacity: int = BIN_CAPACITY,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Apply `pack` to documents (`doc_id`, `text`, `source`), treating identical texts as a duplicate cluster."""
    n_tokens = count_tokens("text", tokenizer_file).alias("n_tokens")
    return pack(
        documents.select(
            "doc_id",
            n_tokens,
            "source",
            F.xxhash64(utf8_bytes("text")).alias("cluster"),
        ),
        capacity,
    )


def pack(
    items: DataFrame,
    capacity: int = BIN_CAPACITY,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Pack items (`doc_id`, `n_tokens`, `source`, `cluster`) so that no source or cluster repeats within a bin.

    Only items longer than `capacity` are split, into full chunks and a remainder. Each chunk produces one row:
    `doc_id`, `source`, `cluster`, `piece` (chunk index), `first_token` (offset in the item), `n_tokens`, `bin_id` and
    `bin_offset`.

    An item with a zero, null or negative token count produces one row with 0 tokens and a null bin. A null source or
    cluster never conflicts, and duplicate rows are treated as separate items. Other columns are ignored.

    Chunks are hash-partitioned into shards of about `pieces_per_shard`, which spreads a skewed source or cluster across
    all shards. Ties are broken by id, so the result does not depend on the input's partitioning.
    """
    if capacity < 1:
        raise ValueError("a bin must hold at least one token")
    n_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    first_token = F.col("first_token")
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(n_tokens - 1, F.lit(0)), F.lit(capacity)
    )
    exploded_df = items.select(
        "doc_id",
        "source",
        "cluster",
        F.posexplode(chunk_starts).alias("piece", "first_token"),
        "n_tokens",
    )
    chunks_df = persist_result(
        exploded_df.withColumn(
            "n_tokens", F.least(n_tokens - first_token, F.lit(capacity))
        ),
        "pieces",
    )
    n_shards = max(1, math.ceil(chunks_df.count() / pieces_per_shard))
    sharded_df = chunks_df.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "cluster", "piece"), F.lit(n_shards))
    )
    schema = (
        chunks_df.schema.toNullable().add("bin_id", "long").add("bin_offset", "long")
    )
    return sharded_df.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity), schema
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    base_bin_id = shard["shard"][0].as_py() << _BIN_BITS
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "piece", "source", "cluster")
    ]
    shard = shard.drop_columns("shard").sort_by(
        [("n_tokens", "descending"), *tie_breakers]
    )
    items = [
        item
        for item in iter_batch_rows(shard.select(["n_tokens", "source", "cluster"]))
        if item[0]
    ]
    packings = (
        dict(zip(order, best_fit([items[i] for i in order], capacity)))
        for order in _candidate_orderings(items, capacity)
    )
    best_packing = min(
        packings, key=lambda packing: len({bin_id for bin_id, _ in packing.values()})
    )
    null_padding = [None] * (len(shard) - len(items))
    bin_ids = pa.array(
        [base_bin_id + best_packing[i][0] for i in range(len(items))] + null_padding,
        pa.int64(),
    )
    offsets = pa.array(
        [best_packing[i][1] for i in range(len(items))] + null_padding, pa.int64()
    )
    return shard.append_column("bin_id", bin_ids).append_column("bin_offset", offsets)


def _candidate_orderings(items: Sequence[tuple], capacity: int) -> Iterator[list[int]]:
    """Yield longest-first orderings that give progressively higher priority to items with many conflicts.

    Sorting by length alone puts the short items of a dominant source last, when every open bin conflicts with them.
    """
    source_counts, cluster_counts = (
        Counter(item[field] for item in items if item[field] is not None)
        for field in (1, 2)
    )
    conflict_rates = [
        (source_counts[source] + cluster_counts[cluster]) / len(items)
        for _, source, cluster in items
    ]
    for weight in _CONFLICT_WEIGHTS:
        priorities = [
            item[0] / capacity + weight * rate
            for item, rate in zip(items, conflict_rates)
        ]
        yield sorted(range(len(items)), key=priorities.__getitem__, reverse=True)
