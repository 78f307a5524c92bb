"""Tests for packed dot products and hard negative mining against a brute-force Python reference."""

import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from levyline.llm import hard_negatives, jobs, plain_sql, vectors
from levyline.llm.hard_negatives import MiningConfig
from levyline.llm.packed_products import PackedCandidates
from tests.compare import get_data_dir, table, collect_sorted_tuples
from tests.llm.corpus import read_generated_table, create_edge_case_embeddings

VECTOR_SCHEMA = "vec_id bigint, label string, vector array<bigint>"


def dot_product(left, right):
    return sum(map(math.prod, zip(left, right)))


def brute_force_hard_negatives(anchors, rows, config):
    for anchor_id, anchor_label, anchor in anchors:
        ranked = sorted(
            (-dot_product(anchor, vector), vec_id, label)
            for vec_id, label, vector in rows
            if vec_id != anchor_id
        )
        positives = [
            (vec_id, -score) for score, vec_id, label in ranked if label == anchor_label
        ][: config.positives]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in positives:
            in_range = [
                n
                for n in negatives
                if config.lowest_percent * positive_score
                <= 100 * n[1]
                <= config.highest_percent * positive_score
            ]
            for rank, (negative_id, score) in enumerate(
                in_range[: config.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 61),
    st.integers(0, 61),
    st.integers(1, 40),
    st.integers(1, 5),
    st.integers(0, 99),
)
def test_packed_scores_are_exact_for_components_of_any_magnitude(
    candidate_bits, anchor_bits, num_vectors, dim, seed
):
    rng = np.random.default_rng(seed)
    candidates, anchors = (
        rng.choice([-(2**bits), -1, 0, 2**bits // 3, 2**bits], (num_vectors, dim))
        for bits in (candidate_bits, anchor_bits)
    )
    packed = PackedCandidates(candidates, anchors)
    assert packed.fields > 1
    for anchor in anchors:
        assert packed.scores(anchor).tolist() == [
            dot_product(anchor.tolist(), candidate) for candidate in candidates.tolist()
        ]


def test_packs_three_unit_embeddings_per_machine_word():
    quantized = np.floor(
        256 * np.array([row["embedding"] for row in read_generated_table("embeddings")])
    ).astype(np.int64)
    assert PackedCandidates(quantized, quantized).fields == 3


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(positives=2, negatives=9, lowest_percent=33, highest_percent=95),
    ],
)
def test_triples_match_brute_force_with_ties_duplicates_and_label_skew(
    spark, monkeypatch, mining
):
    monkeypatch.setattr(vectors, "_QUERIES_PER_BLOCK", 20)
    rng = np.random.default_rng(1)
    embeddings = (
        [rng.integers(-4, 5, rng.integers(2, 5)).tolist() for _ in range(400)]
        + [[3, 3]] * 200
        + [[0]] * 9
    )
    rows = [
        (n - 50, str(rng.choice(list("aaaaabcd"))) if n % 29 else f"{n % 58}", v)
        for n, v in enumerate(embeddings)
    ]
    labelled_df = table(spark, VECTOR_SCHEMA, rows)
    triples_df = hard_negatives.mine_hard_negatives(
        labelled_df.filter("vec_id % 9 = 0"), labelled_df, mining, block_rows=60
    )
    expected = sorted(
        brute_force_hard_negatives(
            [row for row in rows if row[0] % 9 == 0], rows, mining
        )
    )
    assert collect_sorted_tuples(triples_df) == expected and len(expected) > 500


def test_score_bounds_are_inclusive_and_positive_scoring_below_zero_has_no_negatives(
    spark,
):
    rows = [(0, "a", [1]), (1, "a", [100]), (2, "a", [0]), (3, "a", [-10])]
    rows += [
        (10 + n, "b", [score])
        for n, score in enumerate([101, 100, 80, 79, 0, -8, -9, -10])
    ]
    labelled_df = table(spark, VECTOR_SCHEMA, rows)
    triples_df = hard_negatives.mine_hard_negatives(
        labelled_df.filter("vec_id = 0"), labelled_df
    )
    assert collect_sorted_tuples(triples_df) == [
        (0, 1, 1, 11, 100, 100),
        (0, 1, 2, 12, 100, 80),
        (0, 2, 1, 14, 0, 0),
    ]


def test_large_vectors_raise_only_when_positive_score_overflows_bigint(spark):
    rows = [
        (0, "a", [2**31]),
        (1, "a", [2**31]),
        (2, "b", [2**31 - 1]),
        (3, "b", [2**60]),
    ]
    labelled_df = table(spark, VECTOR_SCHEMA, rows)
    triples_df = hard_negatives.mine_hard_negatives(
        labelled_df.filter("vec_id = 0"), labelled_df
    )
    assert collect_sorted_tuples(triples_df) == [(0, 1, 1, 2, 2**62, 2**62 - 2**31)]
    with pytest.raises(Exception, match="anchor 3 does not fit a bigint"):
        hard_negatives.mine_hard_negatives(
            labelled_df.filter("vec_id = 3"), labelled_df
        )


def test_ignores_invalid_rows_and_removes_duplicates(spark):
    valid_rows = [
        (0, [1.0, 0.0], 1),
        (0, [1.0, 0.0], 1),
        (1, [0.5], 1),
        (2, [0.5, 9.0], 0),
        (2, [0.5, 9.0], 0),
        (3, [], 0),
    ]
    embeddings_df = create_edge_case_embeddings(
        spark, [*valid_rows, (None, [0.5], 0), (4, [0.5], None), (100, [1.0], None)]
    )
    assert collect_sorted_tuples(jobs.training_triples(embeddings_df)) == [
        (0, 1, 1, 2, 256 * 128, 256 * 128)
    ]
    assert jobs.training_triples(embeddings_df.limit(0)).isEmpty()


def test_job_matches_reference_sql(spark):
    path = f"{get_data_dir('sf0.1')}/embeddings.parquet"
    with duckdb.connect() as connection:
        connection.read_parquet(path).create_view("labelled")
        expected = sorted(connection.sql(plain_sql.TRAINING_TRIPLES).fetchall())
    assert (
        collect_sorted_tuples(jobs.training_triples(spark.read.parquet(path)))
        == expected
    )
