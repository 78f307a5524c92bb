"""Tests for language identification, including GRU gradient checks and accuracy on held-out documents."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from levyline.llm import jobs, language_id
from levyline.llm.byte_gru import ByteGru
from levyline.llm.training import is_held_out
from tests.compare import get_data_dir, table, collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    read_generated_table,
    create_edge_case_documents,
    generate_text,
)
from tests.llm.gradients import assert_gradients


@pytest.fixture(scope="module")
def model(spark):
    return language_id.train_language_model(create_edge_case_documents(spark), steps=30)


def test_bidirectional_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteGru(3, 4, rng, np.float64)
    labels = np.array([0, 3, 3])
    windows = rng.integers(250, 256, (7, 3), np.uint8)
    weights = rng.random((7, 3))
    assert_gradients(
        lambda: -(
            weights * np.log(network.probabilities(windows)[:, labels, range(3)])
        ).sum(),
        network.parameters,
        network.gradients(windows, labels, weights),
    )


def test_forward_pass_matches_byte_by_byte_reference():
    network = ByteGru(3, 2, np.random.default_rng(2), np.float64)
    text = "Grüße".encode()

    def compute_logits(direction, sequence):
        state = np.zeros(3)
        for byte in sequence:
            input_proj, recurrent_weights = network.inputs[direction, :, byte].reshape(
                3, 3
            ), network.recurrent[direction].reshape(3, 3, 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - recurrent_weights[gate] @ state))
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * (recurrent_weights[2] @ state)
            )
            yield network.outputs[direction] @ state

    scores = np.exp(
        np.array([*compute_logits(0, text)])
        + [*compute_logits(1, text[::-1])][::-1]
        + network.bias.T
    )
    pooled = language_id.LanguageModel(
        ("aa", "zz"), network, len(text)
    ).pooled_probabilities([text])
    assert pooled[0] == pytest.approx(
        (scores / scores.sum(axis=1, keepdims=True)).mean(axis=0)
    )


def test_training_windows_are_sampled_uniformly_from_long_text(spark):
    long_text_df = table(
        spark,
        "lang string, text string",
        [("aa", "".join(letter * 20_000 for letter in "abcdefghij"))],
    )
    ((_, windows),) = language_id._sample_training_windows(
        long_text_df, max_rows=10, total_windows=5000, window_bytes=48, seed=0
    ).collect()
    assert sorted(Counter(window[0] for window in windows).values()) == pytest.approx(
        [500] * 10, rel=0.2
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    docs_df = jobs.read_corpus_table(spark, get_data_dir("sf0.001"))
    mislabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    )
    baseline_model, mislabelled_model = map(
        jobs.learn_languages, (docs_df, mislabelled_df)
    )
    assert baseline_model.languages == mislabelled_model.languages
    assert all(
        map(
            np.array_equal,
            baseline_model.network.parameters,
            mislabelled_model.network.parameters,
        )
    )


def test_breaks_ties_by_first_language_and_handles_empty_input(spark):
    uniform_model = language_id.LanguageModel(
        ("aa", "zz"), ByteGru(3, 2, np.random.default_rng(0)), 8
    )
    uniform_model.network.outputs[:] = 0
    docs_df = documents(spark, ["any text"])
    assert collect_sorted_tuples(
        docs_df.select(uniform_model.predict(F.col("text")).alias("found")), "found.*"
    ) == [("aa", 0.5)]
    assert language_id.filter_by_language(
        docs_df.filter("doc_id < 0"), uniform_model
    ).isEmpty()


def test_held_out_accuracy_exceeds_threshold(spark):
    true_languages = {
        doc["doc_id"]: doc["lang"]
        for doc in read_generated_table("documents", "sf0.01")
    }
    predictions = collect_sorted_tuples(
        jobs.document_languages(spark, get_data_dir("sf0.01"))
    )
    assert len(predictions) == len(true_languages)
    assert (
        np.mean(
            [
                lang == true_languages[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        > 0.98
    )


def test_pooling_covers_full_text_and_is_independent_of_batch(model):
    # Synthetic text that mixes the two synthetic languages.
    mixed_text = (
        f"{generate_text(1, 10_000)} {generate_text(2, 30_000, 'qrstuvwxyz')}".encode()
    )
    single_probs = model.pooled_probabilities([mixed_text])
    batch_probs = model.pooled_probabilities([b"ab", b"", mixed_text])
    assert single_probs[0] == pytest.approx([0.25, 0.75], abs=0.03)
    assert batch_probs[2] == pytest.approx(single_probs[0])


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs_df = create_edge_case_documents(spark)
    undetermined_df = docs_df.select(
        "doc_id", model.predict(F.col("text")).alias("found")
    ).filter("found.lang = 'und'")
    assert collect_sorted_tuples(undetermined_df, "doc_id", "found.score") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert collect_sorted_tuples(
        language_id.filter_by_language(docs_df, model)
    ) == collect_sorted_tuples(docs_df.filter("n_chars > 10"))


def test_training_is_independent_of_row_order(spark, model):
    retrained_model = language_id.train_language_model(
        create_edge_case_documents(spark).repartition(3), steps=30
    )
    assert all(
        map(
            np.array_equal, retrained_model.network.parameters, model.network.parameters
        )
    )


def test_predicts_undetermined_when_training_set_is_empty(spark):
    docs_df = create_edge_case_documents(spark)
    untrained_model = language_id.train_language_model(docs_df.limit(0))
    assert set(
        collect_sorted_tuples(
            docs_df.select(untrained_model.predict(F.col("text"))["lang"])
        )
    ) == {("und",)}
