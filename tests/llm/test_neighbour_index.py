"""Test the HNSW index against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from levyline.llm import jobs, neighbour_index, vectors
from levyline.llm.small_world import NO_NODE, HnswGraph
from tests.compare import get_data_dir, table, collect_sorted_tuples
from tests.llm.corpus import read_generated_table, create_edge_case_embeddings


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def generate_clustered_vectors(rng, count, spread):
    return rng.normal(size=(30, 32))[rng.integers(30, size=count)] + rng.normal(
        0, spread, (count, 32)
    )


def brute_force_knn(matrix, query_ids, k=5):
    similarities = l2_normalize(matrix[query_ids]) @ l2_normalize(matrix).T
    similarities[range(len(query_ids)), query_ids] = -2
    return similarities, {
        (query_id, vec_id)
        for query_id, row in zip(query_ids, similarities)
        for vec_id in np.argsort(-row, kind="stable")[:k]
    }


def create_directed_vectors(spark, matrix):
    embeddings = table(
        spark, "vec_id bigint, embedding array<double>", enumerate(matrix.tolist())
    )
    return neighbour_index.prepare_nonzero_vectors(embeddings)


@pytest.fixture(scope="module")
def graph():
    return HnswGraph.build(
        l2_normalize(np.random.default_rng(1).normal(size=(5000, 8))).astype(
            np.float32
        ),
        8,
        32,
    )


def test_upper_layers_are_smaller_and_edges_are_unique_and_stay_within_layer(graph):
    levels = np.diff(graph.offsets) // graph.links - 2
    assert levels[0] == levels.max() >= 2 and np.mean(levels > 0) == pytest.approx(
        1 / 8, rel=0.2
    )
    for node, slots in enumerate(np.split(graph.neighbours, graph.offsets[1:-1])):
        for layer, layer_slots in enumerate(np.split(slots, range(16, len(slots), 8))):
            neighbours = layer_slots[layer_slots != NO_NODE]
            assert (
                len(set(neighbours) - {node})
                == len(neighbours)
                >= min(8, np.sum(levels >= layer) - 1)
            )
            assert (levels[neighbours] >= layer).all()


def test_search_finds_every_node_with_few_visits(graph, monkeypatch):
    visit_counts = []
    original_entries = HnswGraph._entries
    monkeypatch.setattr(
        HnswGraph,
        "_entries",
        lambda *args: visit_counts.append(args[1].size) or original_entries(*args),
    )
    assert (graph.search(graph.points, beam=8)[:, 0] == np.arange(5000)).all()
    assert sum(visit_counts) < 0.1 * 5000**2


def test_search_does_not_get_stuck_on_duplicate_points():
    points = l2_normalize(np.random.default_rng(4).normal(size=(3000, 8))).astype(
        np.float32
    )
    points[::3] = points[0]
    nearest = HnswGraph.build(points, 8, 32).search(points, beam=32)[:, 0]
    assert np.mean((points[nearest] == points).all(axis=1)) > 0.99


def test_shard_falls_back_to_full_scan_when_graph_misses_recall_target(spark):
    matrix = np.random.default_rng(5).normal(size=(400, 6))
    vectors_df = create_directed_vectors(spark, matrix)
    edgeless_index = neighbour_index.build_index(vectors_df).withColumn(
        "neighbours", F.expr("transform(neighbours, n -> -1)")
    )
    result = neighbour_index.search(edgeless_index, vectors_df.filter("vec_id < 20"))
    assert (
        set(collect_sorted_tuples(result, "query_id", "vec_id"))
        == brute_force_knn(matrix, range(20))[1]
    )


@pytest.mark.parametrize("spread", [1e-5, 0.1, 100])
def test_minimum_beam_width_has_high_recall_on_near_duplicate_clustered_and_uniform_vectors(
    spark, spread
):
    matrix = generate_clustered_vectors(np.random.default_rng(2), 16_000, spread)
    vectors_df = create_directed_vectors(spark, matrix)
    index = neighbour_index.build_index(vectors_df)
    queries = vectors_df.filter("vec_id % 50 = 0")
    result = spark.createDataFrame(
        neighbour_index.search(index, queries, min_recall=0).toArrow()
    )
    _, ground_truth = brute_force_knn(matrix, range(0, len(matrix), 50))
    recall = len(
        ground_truth & set(collect_sorted_tuples(result, "query_id", "vec_id"))
    ) / len(ground_truth)
    assert result.count() == len(ground_truth) and recall > 0.95
    assert neighbour_index.measure_recall(index, queries, result) == pytest.approx(
        recall
    )
    assert neighbour_index.measure_recall(
        index, queries, result.filter("rank > 1")
    ) == pytest.approx(recall - 0.2)
    assert collect_sorted_tuples(index, "explode(vec_ids)") == list(
        zip(range(len(matrix)))
    )


def test_heavily_duplicated_vectors_rank_by_id_without_reducing_recall(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(vectors, "_QUERIES_PER_BLOCK", 50)
    matrix = np.random.default_rng(3).normal(size=(3000, 6))
    matrix[::3] = matrix[0]
    vectors_df = create_directed_vectors(spark, matrix)
    neighbour_index.build_index(vectors_df, shard_rows=300).write.parquet(
        f"{tmp_path}/index"
    )
    index = spark.read.parquet(f"{tmp_path}/index")
    result = neighbour_index.search(
        index.repartition(3), vectors_df.filter("vec_id < 120")
    )
    assert (
        set(collect_sorted_tuples(result, "query_id", "vec_id"))
        == brute_force_knn(matrix, range(120))[1]
    )
    assert index.count() == 2000 + 10


def test_job_returns_exact_scores_and_reports_recall(spark):
    embeddings = sorted(
        read_generated_table("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    similarities, ground_truth = brute_force_knn(
        np.array([row["embedding"] for row in embeddings]),
        range(0, len(embeddings), 50),
    )
    actual = collect_sorted_tuples(
        jobs.approximate_neighbours(spark, get_data_dir("sf0.1"))
    )
    assert [rank for _, rank, *_ in actual] == [1, 2, 3, 4, 5] * len(similarities)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        abs(score - similarities[query_id // 50, vec_id]) < 1e-14
        for query_id, _, vec_id, score, _ in actual
    )
    assert (
        actual[0][4]
        == len(
            ground_truth & {(query_id, vec_id) for query_id, _, vec_id, *_ in actual}
        )
        / len(ground_truth)
        > 0.95
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [3.0, 4.0], 0),
        (0, [3.0, 4.0], 0),
        (1, [1e-40], None),
        (2, [1e38], 0),
        (3, [0.0, -1.0, 0.0], 0),
    ]
    embeddings = create_edge_case_embeddings(
        spark, [*valid_rows, (None, [1.0], 0), (50, [0.0, -0.0], 0), (100, [], 0)]
    )
    vectors_df = neighbour_index.prepare_nonzero_vectors(embeddings)
    result = neighbour_index.search(
        neighbour_index.build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0")
    )
    assert collect_sorted_tuples(result) == [
        (0, 1, 1, 0.6),
        (0, 2, 2, 0.6),
        (0, 3, 3, -0.8),
    ]


def test_cosine_similarity_is_stable_when_squares_overflow_or_underflow(spark):
    vectors_df = create_directed_vectors(spark, np.array([[1e300, 1e300], [1e-300, 0]]))
    result = neighbour_index.search(neighbour_index.build_index(vectors_df), vectors_df)
    assert [
        score for (score,) in collect_sorted_tuples(result, "score")
    ] == pytest.approx([math.sqrt(0.5)] * 2)


@pytest.mark.parametrize(
    "usable", [[], [(0, [1.0], 0)], [(1, [1.0], 0), (2, [1.0], 0)]]
)
def test_result_is_empty_without_queries_or_candidates(spark, tmp_path, usable):
    create_edge_case_embeddings(spark, usable).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert jobs.approximate_neighbours(spark, str(tmp_path)).isEmpty()
