"""Test the factorization machine against an explicit pairwise sum, and quality scores against held-out labels."""

from itertools import combinations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from levyline.llm import jobs, quality
from levyline.llm.factorization_machine import FactorizationMachine, SparseFeatures
from levyline.llm.training import is_held_out
from tests.compare import get_data_dir, table, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    read_generated_table,
    create_edge_case_documents,
)
from tests.llm.gradients import assert_gradients


def test_scores_match_explicit_pairwise_sum_and_gradients_are_correct():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(12, 3, np.float64)
    for parameter in model.parameters:
        parameter[:] = rng.normal(0, 0.4, parameter.shape)
    rows = [
        SparseFeatures(rng.choice(12, count, replace=False), rng.normal(size=count))
        for count in (1, 4, 7)
    ]
    for row, probability in zip(rows, model.probabilities(rows), strict=True):
        terms = [value * model.factors[:, index] for index, value in zip(*row)]
        interaction_sum = sum(a @ b for a, b in combinations(terms, 2))
        logit = model.bias[0] + model.weights[row.slots] @ row.values + interaction_sum
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)))

    labels = np.array([1, 0, 1])
    assert_gradients(
        lambda: -np.log(abs(1 - labels - model.probabilities(rows))).mean(),
        model.parameters,
        model.gradients(rows, labels),
    )


def test_factorization_machine_learns_xor_interaction():
    rows = [
        SparseFeatures(np.array([a, b]), np.ones(2)) for a in (0, 1) for b in (2, 3)
    ]
    model = FactorizationMachine(4, 2)
    labels = np.array([0, 1, 1, 0])
    model.fit(rows, labels, steps=300, penalty=0.001, seed=0)
    assert model.probabilities(rows) == pytest.approx(labels, abs=0.1)


def test_extracted_features_match_hand_computed_values():
    (features,) = quality._extract_features(
        pa.array(["A a a b!\n42,\n42,"]), pa.array([[7]]), slots=1014
    )
    char_ratios = [count / 16 for count in (1, 4, 3, 2, 2, 1, 0)]
    statistics = [
        np.log(7),
        np.log1p(16 / 6),
        3 / 6,
        3 / 6,
        3 / 6,
        1 / 6,
        1 / 3,
        *char_ratios,
    ]
    word_features = {
        14 + zlib.crc32(word) % 1000: (count / 6) ** 0.5
        for word, count in [(b"a", 3), (b"b!", 1), (b"42,", 2)]
    }
    assert dict(zip(*features, strict=True)) == pytest.approx(
        dict(enumerate(statistics)) | word_features | {14 + 7: 1}
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    scores = collect_sorted_tuples(jobs.quality_scores(spark, data_dir))
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_generated_table("labels", "sf0.01")
    }
    for label in (0, 1):
        correct = [
            prediction == label
            for doc_id, held_out, _, prediction in scores
            if held_out and labels.get(doc_id) == label
        ]
        assert np.mean(correct) > 0.94

    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    overrides = {
        "labels": {"quality": flipped_label},
        "documents": {"lang": F.lit("xx"), "source": F.lit("other")},
    }
    for name, columns in overrides.items():
        jobs.read_corpus_table(spark, data_dir, name).withColumns(
            columns
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_sorted_tuples(jobs.quality_scores(spark, str(tmp_path))) == scores


def test_scores_all_edge_case_rows_and_untrained_model_returns_one_half(spark):
    docs = create_edge_case_documents(spark)
    metadata = [F.col("n_chars")]
    label_rows = [(1, 0), (2, 0), (4, 1), (4, 0), (5, 1), (6, None), (None, 1), (-9, 1)]
    labels = table(spark, "doc_id bigint, label int", label_rows)
    score = quality.train_quality_model(docs, labels, metadata, steps=60).score(
        F.col("text"), metadata
    )
    scores = collect_sorted_tuples(docs.select("doc_id", score))
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= value <= 1 for _, value in scores
    )
    assert dict(scores)[1] < 0.5 < dict(scores)[6]
    assert docs.filter("doc_id > 99").select(score).isEmpty()
    untrained_score = quality.train_quality_model(docs.limit(0), labels).score(
        F.col("text")
    )
    assert set(collect_sorted_tuples(docs.select(untrained_score))) == {(0.5,)}
