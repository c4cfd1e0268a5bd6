"""Test the vector index against brute-force nearest neighbour search."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderlake.llm import jobs, neighbours
from orderlake.llm.centroids import (
    CentroidGraph,
    assign_to_lists,
    fit_balanced_centroids,
    find_nearest_centroids,
)
from orderlake.llm.neighbours import IndexSettings, build_index, find_nearest_neighbours
from tests.helpers import collect_rows
from tests.llm.corpora import create_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(n: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(30, 16))[rng.zipf(1.5, n) % 30] + 0.4 * rng.normal(
        size=(n, 16)
    )


def compute_recall(result_df, vectors: np.ndarray) -> float:
    """Check scores and order, and return recall@5 for every 50th vector. IDs are row indices."""
    unit_vectors = unit(vectors)
    rows = sorted(result_df.collect())
    n_hits = 0
    expected_keys = [
        (query_id, rank)
        for query_id in range(0, len(vectors), 50)
        for rank in range(1, 6)
    ]
    assert [row[:2] for row in rows] == expected_keys
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    for row in rows:
        similarities = unit_vectors @ unit_vectors[row.query_id]
        assert row.score == pytest.approx(similarities[row.vec_id], abs=1e-14)
        similarities[row.query_id] = -2
        n_hits += row.vec_id in np.argsort(-similarities.round(12), kind="stable")[:5]
    return n_hits / len(rows)


def test_posting_lists_are_balanced_and_only_boundary_vectors_are_replicated():
    vectors = unit(generate_clustered_vectors(8000, 1)).astype(np.float32)
    centroids = fit_balanced_centroids(vectors, 100)
    centroid_ids, distances = find_nearest_centroids(vectors, centroids, 2)
    assert np.bincount(centroid_ids[:, 0]).max() <= 3 * 80
    row_ids, list_ids = assign_to_lists(
        vectors, centroids, max_replicas=3, boundary_ratio=1.2
    )
    replica_counts = np.bincount(row_ids)
    assert (replica_counts.min(), replica_counts.max()) == (1, 3)
    assert (replica_counts[distances[:, 1] > 1.2 * distances[:, 0]] == 1).all()
    assert (
        list_ids[np.cumsum(replica_counts) - replica_counts] == centroid_ids[:, 0]
    ).all()


def test_centroid_graph_finds_posting_lists_within_distance_ratio():
    centroids, queries = np.split(unit(generate_clustered_vectors(2100, 2)), [2000])
    graph = CentroidGraph.over(centroids)
    n_hits = 0
    n_expected = 0
    for query in queries:
        distances = 1 - centroids @ query
        expected = set(np.flatnonzero(distances <= 1.5 * distances.min()))
        n_hits += len(expected.intersection(graph.lists_for(query, 1.5, 1)))
        n_expected += len(expected)
    assert n_hits >= 0.95 * n_expected
    assert len(graph.lists_for(queries[0], np.inf, 1)) == 2000


def test_recall_with_skew_small_training_sample_and_many_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_POSTINGS", 500)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 16)
    vectors = generate_clustered_vectors(9000, 3)
    vectors[::3] = vectors[0]
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors_df, IndexSettings(fitting_sample=2000))
    assert index.postings.select("vec_id").distinct().count() == len(vectors)
    assert index.recall >= 0.97 and index.ratio < 4
    assert (
        compute_recall(index.search(vectors_df.where("vec_id % 50 = 0")), vectors)
        >= 0.9
    )


def test_recall_on_sample(spark, large_sample):
    table = pq.read_table(f"{large_sample}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(jobs.find_nearest_embeddings(spark, large_sample), vectors)
        >= 0.9
    )


def test_handles_edge_case_vectors_ties_and_column_name_collisions(spark):
    rows = [
        (0, [1.0, 0.0]),
        (4, [1e300, 0.0]),
        *[(3, [2.0, 0.0])] * 2,
        (2, [-1e-300, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, -np.inf],
        [1.0, 0.0, 0.0],
    ]
    rows += [(50 * i, vector) for i, vector in enumerate(invalid, 1)] + [
        (None, [1.0, 0.0])
    ]
    vectors_df = create_df(
        spark, rows, VECTORS_SCHEMA, "score", "rank", "list_no", "shard"
    )
    result_df = find_nearest_neighbours(vectors_df, vectors_df.where("vec_id % 50 = 0"))
    assert sorted(collect_rows(result_df).elements()) == [
        (0, 1, 3, 1.0),
        (0, 2, 4, 1.0),
        (0, 3, 2, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [-1.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, rows):
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(vectors_df, vectors_df.where("vec_id = 0"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert result_df.isEmpty()
