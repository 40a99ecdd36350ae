import math

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm.neighbours import GraphIndex, recall
from barflow.llm.pruned_graph import PrunedGraph
from tests.llm.support import table


def embeddings(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def test_search_reaches_90_percent_recall_with_noise_tight_cluster_and_duplicates(
    spark,
):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 48)) * rng.uniform(0.1, 10, size=(3000, 1))
    vectors[:500] = vectors[0] + rng.normal(size=(500, 48)) * 0.01
    vectors[500:1000] = vectors[500]
    input_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = GraphIndex.build(input_df, vectors_per_shard=1500)
    queries_df = input_df.filter("vec_id % 20 = 0")
    approx_df = index.search(queries_df, 5, per_block=60).cache()
    exact_df = index.search_exactly(queries_df, 5).cache()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = (unit_vectors @ unit_vectors.T - 3 * np.eye(3000)).round(13)
    assert sorted(exact_df.select("query_id", "rank", "vec_id").collect()) == [
        (query_id, rank, vec_id)
        for query_id in range(0, 3000, 20)
        for rank, vec_id in enumerate(
            np.argsort(-cosines[query_id], kind="stable")[:5], 1
        )
    ]
    assert approx_df.count() == 5 * 150 and recall(approx_df, exact_df) >= 0.9
    assert all(
        math.isclose(row.score, cosines[row.query_id, row.vec_id], abs_tol=1e-12)
        for row in approx_df.collect()
    )


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
        (3, [0.0, 2.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        *enumerate(
            [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]], 10
        ),
    ]
    input_df = embeddings(spark, rows)
    results = sorted(GraphIndex.build(input_df).search(input_df, 5).collect())
    cos_45 = pytest.approx(0.5**0.5)
    assert [tuple(row) for row in results] == [
        (1, 1, 2, cos_45),
        (1, 2, 3, 0),
        (2, 1, 1, cos_45),
        (2, 2, 3, cos_45),
        (3, 1, 2, cos_45),
        (3, 2, 1, 0),
    ]


def test_empty_index_returns_no_results(spark):
    assert (
        GraphIndex.build(embeddings(spark, []))
        .search(embeddings(spark, [(1, [1.0])]), 5)
        .isEmpty()
    )


def test_relaxed_pruning_keeps_more_edges_and_all_points_are_reachable():
    points = np.random.default_rng(7).normal(size=(400, 4)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    strict_graph, relaxed_graph, low_degree_graph = (
        PrunedGraph.build(points, degree, 20, alpha)
        for degree, alpha in ((16, 1.0), (16, 1.3), (2, 1.0))
    )
    assert (relaxed_graph.edges >= 0).sum() > 1.3 * (strict_graph.edges >= 0).sum()
    assert sorted(low_degree_graph.search(points[:1], beam=400)[0][0]) == list(
        range(400)
    )
