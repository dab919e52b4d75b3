"""Approximate nearest-neighbour search by cosine similarity, using learned partitions.

A router (see `learned_partitions`) is fitted on a bounded sample and assigns every vector to one partition. Each query
probes its most probable partitions, where candidates are reranked using the original vectors in double precision. The
number of probes needed depends on the data, so it is calibrated against brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.llm.groups import find_runs
from tidegauge.llm.learned_partitions import Router
from tidegauge.llm.model_files import load_model, save_model
from tidegauge.llm.texts import make_batch_udf
from tidegauge.llm.training import bounded_sample
from tidegauge.llm.workspace import persist_result

TARGET_RECALL = 0.97
VECTORS_PER_BLOCK = 4096

_QUERY_BATCH_SIZE = 256
_MIN_SAMPLES_PER_PARTITION = 32
_SCORE_TOLERANCE = 1e-12
_HIT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class NeighbourIndex:
    """A persisted table of `rows` (`vec_id`, `embedding`, `partition`) with its router and partition sizes."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        block_size: int = VECTORS_PER_BLOCK,
    ) -> DataFrame:
        """Return the top `k` hits (`query_id`, `rank`, `vec_id`, `score`) for each query (`vec_id`, `embedding`).

        Each query searches `probes` partitions, or more if those contain too few rows, and never matches its own id.
        Ranks start at 1, with ties broken by ascending id. Invalid queries (see `build_index`) produce no rows.

        Each partition's rows and queries are split into blocks of about `block_size`, and a task compares one pair of
        blocks at a time, even when duplicate vectors skew a partition. Partitions that no query probes are filtered
        out at scan time.
        """
        router, sizes = self.router, self.sizes

        def route_queries(vectors: list[list[float]]) -> list[np.ndarray]:
            ranking = router.ranking(_l2_normalize(np.array(vectors)))
            probe_counts = np.maximum(
                probes, (np.cumsum(sizes[ranking], axis=1) <= k).sum(axis=1) + 1
            )
            return [
                partition_ids[:count]
                for partition_ids, count in zip(ranking, probe_counts)
            ]

        probed_partitions = make_batch_udf("array<long>", route_queries)("embedding")
        routed_df = persist_result(
            _filter_and_deduplicate(queries, router.dimensions).withColumn(
                "partition", probed_partitions
            ),
            "routed_queries",
        )
        routed_df = routed_df.withColumn("partition", F.explode("partition"))
        query_counts = _count_partition_rows(routed_df, router)
        candidates_df = self.rows.filter(
            F.col("partition").isin(np.flatnonzero(query_counts).tolist())
        )
        n_query_blocks, n_row_blocks = (
            F.lit(np.maximum(1, -(-counts // block_size)).tolist())[
                F.col("partition").cast("int")
            ]
            for counts in (query_counts, sizes)
        )
        query_tiles = _tiles(
            routed_df, "query_block", n_query_blocks, "row_block", n_row_blocks
        )
        row_tiles = _tiles(
            candidates_df, "row_block", n_row_blocks, "query_block", n_query_blocks
        )
        return _rank_top_k(
            query_tiles.cogroup(row_tiles).applyInArrow(
                lambda left, right: _exact_knn(left, right, k), _HIT_SCHEMA
            ),
            k,
        )

    def recall_by_probes(
        self, queries: DataFrame, k: int, max_queries: int = 256
    ) -> np.ndarray:
        """Return recall at 1, 2, ... probes, measured on up to `max_queries` queries against a full brute-force scan."""
        sample = bounded_sample(
            _filter_and_deduplicate(queries, self.router.dimensions),
            max_queries,
            "vec_id",
        ).toArrow()

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _exact_knn(sample, pa.table(batch), k).to_batches()

        nearest_df = _rank_top_k(self.rows.mapInArrow(search_batches, _HIT_SCHEMA), k)
        ground_truth = (
            self.rows.join(F.broadcast(nearest_df), "vec_id")
            .select("query_id", "partition")
            .collect()
        )
        if not ground_truth:
            return np.ones(self.router.partitions)
        partition_ranks = dict(
            zip(
                sample["vec_id"].to_pylist(),
                np.argsort(self.router.ranking(_l2_normalize(_to_matrix(sample)))),
            )
        )
        probe_idx = [
            partition_ranks[query_id][partition] for query_id, partition in ground_truth
        ]
        return np.cumsum(
            np.bincount(probe_idx, minlength=self.router.partitions)
        ) / len(ground_truth)

    def save(self, path: str) -> None:
        """Write the index to a new directory, sorted by partition so that searches can skip unprobed partitions."""
        sorted_df = self.rows.repartitionByRange(
            "partition", "vec_id"
        ).sortWithinPartitions("partition")
        sorted_df.write.parquet(f"{path}/rows")
        save_model(self.rows.sparkSession, self.router, f"{path}/router")


def load_index(spark: SparkSession, path: str) -> NeighbourIndex:
    """Load an index saved to `path` by this application or an earlier one."""
    router = load_model(spark, Router, f"{path}/router")
    index_df = spark.read.parquet(f"{path}/rows")
    return NeighbourIndex(index_df, router, _count_partition_rows(index_df, router))


def build_index(vectors: DataFrame, max_sample: int = 16_384) -> NeighbourIndex:
    """Index all valid rows of `vectors` (`vec_id`, `embedding`), fitting the router on at most `max_sample` of them.

    A row is invalid if its id or vector is null, or if the vector is all zeros, has a null or non-finite component, or
    differs from the most common length. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    Other columns are ignored.
    """
    length_counts_df = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimensions, n_rows = length_counts_df.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    valid_df = _filter_and_deduplicate(vectors, dimensions)
    sample = _to_matrix(
        bounded_sample(valid_df, max_sample, "vec_id", n_rows).toArrow()
    ).reshape(-1, dimensions)
    target_partitions = min(
        math.sqrt(n_rows) / 2, len(sample) / _MIN_SAMPLES_PER_PARTITION
    )
    router = Router.fit(
        _l2_normalize(sample), halvings=int(math.log2(max(1, target_partitions)))
    )
    assign_partition = make_batch_udf(
        "long",
        lambda embeddings: router.ranking(_l2_normalize(np.array(embeddings)))[:, 0],
    )
    index_df = persist_result(
        valid_df.withColumn("partition", assign_partition("embedding")),
        "neighbour_index",
    )
    return NeighbourIndex(index_df, router, _count_partition_rows(index_df, router))


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, min_recall: float = TARGET_RECALL
) -> DataFrame:
    """Index `vectors` and search them with the fewest probes whose measured recall is at least `min_recall`."""
    if k < 1 or not 0 <= min_recall <= 1:
        raise ValueError("k must be at least 1, and the recall from 0 to 1")
    index = build_index(vectors)
    return index.search(
        queries,
        k,
        probes=int(np.searchsorted(index.recall_by_probes(queries, k), min_recall)) + 1,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _filter_and_deduplicate(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors).filter(F.size("embedding") == dimensions)
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _count_partition_rows(df: DataFrame, router: Router) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(router.partitions)]
    )


def _tiles(
    df: DataFrame,
    block_col: str,
    n_blocks: Column,
    other_block_col: str,
    n_other_blocks: Column,
) -> GroupedData:
    """Hash each row into a block and replicate it for every block on the other side of the cogroup."""
    return df.select(
        "vec_id",
        "embedding",
        "partition",
        F.pmod(F.hash("vec_id"), n_blocks).alias(block_col),
        F.explode(F.sequence(F.lit(0), n_other_blocks - 1)).alias(other_block_col),
    ).groupBy("partition", "query_block", "row_block")


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return values.reshape(len(table), -1 if len(table) else 1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosine similarity exactly and avoids overflow on squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _top_k_per_group(
    group_ids: np.ndarray, sorted_idx: np.ndarray, k: int
) -> np.ndarray:
    """Return the first `k` indices per group from `sorted_idx`, which must be ordered by group."""
    starts, sizes = find_runs(group_ids[sorted_idx])
    return sorted_idx[np.arange(len(sorted_idx)) - np.repeat(starts, sizes) < k]


def _exact_knn(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's exact `k` nearest neighbours among `candidates`.

    Rounding in a matrix product varies with position, so the product is only used to build a shortlist. Shortlisted
    pairs are rescored individually, which gives identical vectors identical scores in every task.
    """
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    ids, vectors = candidates["vec_id"].to_numpy(), _rescale_vectors(
        _to_matrix(candidates)
    )
    _, duplicate_groups = np.unique(
        vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True
    )
    # Ties are broken by ascending id, so only the lowest-id duplicates of a vector can reach the top k.
    eligible_idx = _top_k_per_group(
        duplicate_groups, np.lexsort((ids, duplicate_groups)), k + 1
    )
    ids, vectors = ids[eligible_idx], vectors[eligible_idx]
    norms = np.linalg.norm(vectors, axis=1)
    kth = -min(k, len(ids))
    for start in range(0, len(queries) if len(ids) else 0, _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_ids, query_vectors = batch["vec_id"].to_numpy(), _rescale_vectors(
            _to_matrix(batch)
        )
        is_not_self = query_ids[:, None] != ids
        approx_scores = np.where(
            is_not_self, _l2_normalize(query_vectors) @ vectors.T / norms, -np.inf
        )
        query_idx, row_idx = np.nonzero(
            is_not_self
            & (
                approx_scores
                >= np.partition(approx_scores, kth)[:, [kth]] - _SCORE_TOLERANCE
            )
        )
        pair_batches = np.array_split(
            np.array([query_idx, row_idx]),
            len(query_idx) // VECTORS_PER_BLOCK + 1,
            axis=1,
        )
        dot_products = np.concatenate(
            [
                (query_vectors[left] * vectors[right]).sum(axis=1)
                for left, right in pair_batches
            ]
        )
        scores = dot_products / (
            np.linalg.norm(query_vectors, axis=1)[query_idx] * norms[row_idx]
        )
        top_k = _top_k_per_group(
            query_idx, np.lexsort((ids[row_idx], -scores, query_idx)), k
        )
        hits.append((query_ids[query_idx[top_k]], ids[row_idx[top_k]], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)],
        ["query_id", "vec_id", "score"],
    )
