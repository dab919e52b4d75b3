from __future__ import annotations

import math

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.helpers import frame
from tests.llm.corpus import write_corpus
from tidegauge.llm.learned_partitions import partition_graph, build_knn_graph
from tidegauge.llm.neighbours import build_index, find_nearest_neighbours, load_index
from tidegauge.llm.queries import embedding_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(count, spread):
    rng = np.random.default_rng(0)
    return rng.normal(size=(32, 16))[np.arange(count) % 32] + spread * rng.normal(
        size=(count, 16)
    )


def brute_force_neighbours(vectors, query_ids, k):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, 1)
        )


def test_graph_partitions_are_balanced_with_small_edge_cut():
    vectors = make_clustered_vectors(1027, 0.3)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = build_knn_graph(vectors)
    partitions = partition_graph(vectors, graph, 3, np.random.default_rng(0))
    assert (
        set(np.bincount(partitions)) == {128, 129}
        and (partitions[graph] != partitions[:, None]).mean() < 0.1
    )


@pytest.mark.parametrize("spread", [0.5, 100])
def test_recall_is_high_and_scores_are_exact_with_or_without_clusters(
    spark, tmp_path, spread
):
    vectors = make_clustered_vectors(3000, spread).astype(np.float32).astype(np.float64)
    result = collect_sorted_rows(
        embedding_neighbours(
            spark, write_corpus(tmp_path, embeddings=list(enumerate(vectors.tolist())))
        )
    )
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(
            vectors, range(0, 3000, 50), 5
        )
    }
    hit_errors = [
        score - expected[query_id, vec_id]
        for query_id, _, vec_id, score in result
        if (query_id, vec_id) in expected
    ]
    assert (
        len(result) == len(expected)
        and len(hit_errors) >= 0.95 * len(expected)
        and np.abs(hit_errors).max() < 1e-14
    )


def test_few_probes_give_high_recall_and_all_probes_match_brute_force_with_duplicates(
    spark,
):
    vectors = make_clustered_vectors(1200, 0.2)
    vectors[::3] = vectors[0]
    df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(df, max_sample=600)
    query_df = df.filter("vec_id % 20 = 0")
    assert (
        index.sizes.sum() == 1200
        and len(index.sizes) == 16
        and index.recall_by_probes(query_df, 5)[2] >= 0.9
    )
    result = index.search(query_df, 5, probes=16, block_size=40)
    assert_rows_equal(result, brute_force_neighbours(vectors, range(0, 1200, 20), 5))


def test_saved_index_returns_same_results_and_scans_only_probed_partitions(
    spark, tmp_path, capsys
):
    df = frame(
        spark, VECTOR_SCHEMA, enumerate(make_clustered_vectors(600, 0.2).tolist())
    )
    index = build_index(df)
    query_df = df.filter("vec_id = 7")
    index.save(str(tmp_path))
    result = load_index(spark, str(tmp_path)).search(query_df, 5, probes=2)
    assert_rows_equal(result, collect_sorted_rows(index.search(query_df, 5, probes=2)))
    result.explain("formatted")
    assert (
        result.count() == 5
        and "PushedFilters: [In(partition" in capsys.readouterr().out
    )
    assert index.search(query_df.filter("false"), 5, probes=2).isEmpty()


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1e300, 0.0]),
        (1, [1e-300, 1e-300]),
        (2, [-3.0, 0.0]),
        (2, [-3.0, 0.0]),
    ]
    df = frame(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
    )
    df = df.selectExpr("*", "1 AS partition", "2 AS score")
    result = find_nearest_neighbours(df, df.filter("vec_id NOT IN (1, 2)"), k=5)
    assert_rows_equal(result, [(0, 1, 1, math.sqrt(0.5)), (0, 2, 2, -1.0)])
