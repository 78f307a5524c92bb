"""Test pivot-based search against brute-force scoring of every candidate."""

import math

import duckdb
import numpy as np
import pytest

from levyline.llm import jobs, pivot_search, plain_sql
from tests.compare import get_data_dir, table, collect_sorted_tuples


def test_ranking_matches_full_scan_with_ties_duplicates_and_unequal_lengths(spark):
    rng = np.random.default_rng(1)
    vectors = [
        (rng.integers(-3, 4, rng.integers(2, 4)) * 10 ** (n % 9)).tolist()
        for n in range(600)
    ]
    vectors += [[5, 5]] * 300
    vectors_df = table(spark, "vec_id bigint, vector array<bigint>", enumerate(vectors))
    expected = []
    for query_id in range(0, 900, 37):
        dot_products = [
            sum(map(math.prod, zip(vectors[query_id], candidate)))
            for candidate in vectors
        ]
        scores = sorted(
            (-product, vec_id)
            for vec_id, product in enumerate(dot_products)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:10], 1)
        ]
    result = pivot_search.search(
        pivot_search.build_pivot_table(vectors_df),
        vectors_df.filter("vec_id % 37 = 0"),
        block_rows=400,
    )
    assert collect_sorted_tuples(result) == expected


def test_prunes_most_clustered_candidates_before_scoring():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-1000, 1000, (40, 32)).repeat(100, axis=0) + rng.integers(
        -30, 30, (4000, 32)
    )
    distances = pivot_search.compute_pivot_distances(vectors, vectors[::125])
    block = pivot_search.CandidateBlock(np.arange(4000), vectors, distances)
    ids, _, num_scored = block.best(-1, vectors[7], distances[7], 10)
    assert list(ids) == list(np.argsort(-vectors @ vectors[7], kind="stable")[:10])
    assert num_scored < 400


def test_prunes_most_blocks_on_clustered_data_and_returns_exact_results(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    visited_fractions = []
    original_against_each_block = pivot_search.against_each_block
    vectors = rng.integers(-1000, 1000, (40, 32)).repeat(100, axis=0) + rng.integers(
        -30, 30, (4000, 32)
    )

    def record_block_visits(queries, candidates, num_blocks, *args):
        visited_fractions.append(
            queries.selectExpr("avg(size(blocks))").first()[0] / num_blocks
        )
        return original_against_each_block(queries, candidates, num_blocks, *args)

    monkeypatch.setattr(pivot_search, "against_each_block", record_block_visits)
    vectors_df = table(
        spark, "vec_id bigint, vector array<bigint>", enumerate(vectors.tolist())
    )
    result = pivot_search.search(
        pivot_search.build_pivot_table(vectors_df), vectors_df.filter("vec_id % 50 = 0")
    )
    rankings = {
        query_id: np.argsort(-vectors @ vectors[query_id], kind="stable")
        for query_id in range(0, 4000, 50)
    }
    expected = [
        (query_id, *hit)
        for query_id, order in rankings.items()
        for hit in enumerate(order[order != query_id][:10], 1)
    ]
    assert (
        collect_sorted_tuples(result, "query_id", "rank", "vec_id") == expected
        and sum(visited_fractions) < 0.25
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (0, [1.0, -0.0001]),
        (1, [0.5, 0.5]),
        (2, []),
        (None, [1.0]),
        (100, None),
    ]
    rows += [
        (10 + n, [1.0, invalid])
        for n, invalid in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    embeddings = table(spark, "vec_id bigint, embedding array<float>", rows)
    vectors_df = pivot_search.quantize(
        embeddings.selectExpr("*", "1 AS vector", "1 AS score")
    )
    result = pivot_search.search(
        pivot_search.build_pivot_table(vectors_df),
        vectors_df.filter("vec_id % 100 = 0"),
    )
    assert collect_sorted_tuples(result) == [(0, 1, 1, 1023 * 512), (0, 2, 2, 0)]
    assert pivot_search.search(
        pivot_search.build_pivot_table(vectors_df.limit(0)), vectors_df
    ).isEmpty()


def test_supports_large_magnitudes_and_raises_only_on_bigint_overflow(spark):
    def search(query_id, *extra_rows):
        rows = [
            (0, [1.0, 0.0]),
            (1, [2.9e6, 0.0]),
            (2, [3e6, 0.0]),
            (3, [-1.0, 4e15]),
            (4, [0.0, 3e15]),
            *extra_rows,
        ]
        vectors_df = pivot_search.quantize(
            table(spark, "vec_id bigint, embedding array<float>", rows)
        )
        result = pivot_search.search(
            pivot_search.build_pivot_table(vectors_df),
            vectors_df.filter(f"vec_id = {query_id}"),
        )
        return collect_sorted_tuples(result, "rank", "vec_id", "score")

    assert search(0) == [
        (1, 2, 3e6 * 2**20),
        (2, 1, 2.9e6 * 2**20),
        (3, 4, 0),
        (4, 3, -(2**20)),
    ]
    with pytest.raises(Exception, match="query 3 does not fit a bigint"):
        search(3)
    with pytest.raises(Exception, match="too large for an integer vector"):
        search(0, (5, [1.0, 1e30]))


def test_job_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.1")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = sorted(connection.sql(plain_sql.NEAREST_EMBEDDINGS).fetchall())
    assert collect_sorted_tuples(jobs.nearest_embeddings(spark, data_dir)) == expected
