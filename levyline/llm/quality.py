"""Document quality scoring with a factorization machine.

Each document's features are its hashed words, structural statistics of its full text and categorical metadata.
The model learns pairwise feature interactions, such as between a symbol and the text length. Features are
computed on the executors, and scoring needs no shuffle.
"""

import math
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.llm.batches import batch_by_size, limit_arrow_batch_size, iter_utf8_bytes
from levyline.llm.factorization_machine import FactorizationMachine, SparseFeatures
from levyline.llm.training import bounded_sample, take_by_sample_key

# Byte classes whose relative frequencies are used as features: uppercase letters, digits, spaces and tabs,
# newlines, sentence punctuation and other symbols.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES], np.int64
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 7
_MAX_Z_SCORE = 4
_BATCH_FEATURES = 50_000


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine, with the means and standard deviations used to scale the text statistics."""

    machine: FactorizationMachine
    means: np.ndarray
    deviations: np.ndarray

    def score(self, text: Column, metadata: Sequence[Column] = ()) -> Column:
        """Predict the probability of label 1. ``metadata`` must match training, and null text is treated as empty."""

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            rows = map(
                self.standardize,
                _extract_features(texts, metadata_hashes, len(self.machine.weights)),
            )
            batches = batch_by_size(
                rows, _BATCH_FEATURES, size=lambda row: len(row.slots)
            )
            return pa.array(
                np.concatenate([np.empty(0), *map(self.machine.probabilities, batches)])
            )

        return predict_quality(text, _hash_metadata(metadata))

    def standardize(self, row: SparseFeatures) -> SparseFeatures:
        """Return the row with its text statistics (the leading features) converted to clipped z-scores."""
        values = row.values.copy()
        z_scores = (values[:_NUM_STATISTICS] - self.means) / self.deviations
        values[:_NUM_STATISTICS] = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
        return SparseFeatures(row.slots, values)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_rows: int = 10_000,
    slots: int = 1 << 15,
    rank: int = 8,
    steps: int = 400,
    penalty: float = 0.003,
    seed: int = 0,
) -> QualityModel:
    """Train on a sample of at most ``max_rows`` documents with a ``label`` of 0 or 1, joined on ``doc_id``.

    ``metadata`` holds expressions over ``docs`` that are treated as categorical features, with null as its own
    category. Other labels and null ids are ignored, and an id with both labels gets a target of 0.5. With no
    training data, every score is 0.5. Training is deterministic.
    """

    @F.arrow_udf("slots array<int>, values array<float>")
    def featurize(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        feature_type = pa.struct(
            {"slots": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
        )
        return pa.array(
            list(_extract_features(texts, metadata_hashes, slots)), feature_type
        )

    limit_arrow_batch_size(docs.sparkSession)
    targets_df = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("(min(label) + max(label)) / 2 AS label"))
    )
    sampled_targets_df = bounded_sample(
        targets_df.join(docs.select("doc_id"), "doc_id", "left_semi"), max_rows
    )
    features_df = (
        docs.select("doc_id", "text", _hash_metadata(metadata).alias("tags"))
        .join(F.broadcast(sampled_targets_df), "doc_id")
        .select("label", featurize("text", "tags").alias("features"))
    )
    # Apply the limit again because duplicate ids can fan out in the join.
    sample = (
        take_by_sample_key(features_df, max_rows)
        .select("label", "features.*")
        .toArrow()
    )

    machine = FactorizationMachine(slots, rank)
    if not sample.num_rows:
        return QualityModel(
            machine, np.zeros(_NUM_STATISTICS), np.ones(_NUM_STATISTICS)
        )
    rows = [
        SparseFeatures(*(cell.values.to_numpy() for cell in row))
        for row in zip(sample["slots"], sample["values"])
    ]
    statistics = np.stack([row.values[:_NUM_STATISTICS] for row in rows])
    model = QualityModel(
        machine, statistics.mean(axis=0), statistics.std(axis=0) + 0.01
    )
    machine.fit(
        [model.standardize(row) for row in rows],
        sample["label"].to_numpy(),
        steps,
        penalty,
        seed,
    )
    return model


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    return F.array(
        *(F.xxhash64(F.lit(index), column) for index, column in enumerate(metadata))
    ).cast("array<bigint>")


def _extract_features(
    texts: pa.Array, metadata_hashes: pa.Array, slots: int
) -> Iterator[SparseFeatures]:
    """Yield sparse features per text, with statistics in the first slots and words and metadata hashed into the rest."""
    for data, doc_metadata in zip(
        iter_utf8_bytes(texts), metadata_hashes.to_pylist(), strict=True
    ):
        words = np.fromiter(map(zlib.crc32, data.lower().split()), np.int64)
        indices = (
            np.concatenate([words, np.array(doc_metadata, np.int64)])
            % (slots - _NUM_STATISTICS)
            + _NUM_STATISTICS
        )
        word_slots, counts = np.unique(indices[: len(words)], return_counts=True)
        values = [
            _compute_text_statistics(data, words),
            np.sqrt(counts / max(len(words), 1)),
            np.ones(len(doc_metadata)),
        ]
        yield SparseFeatures(
            np.concatenate(
                [np.arange(_NUM_STATISTICS), word_slots, indices[len(words) :]],
                dtype=np.int32,
            ),
            np.concatenate(values, dtype=np.float32),
        )


def _compute_text_statistics(data: bytes, words: np.ndarray) -> list[float]:
    """Compute log word count, log bytes per word, type-token ratio, four repetition ratios and byte class frequencies."""
    num_words = max(len(words), 1)
    lines = data.split(b"\n")
    counts = np.unique_counts(words).counts
    bigrams = np.sort(words[1:] << 31 ^ words[:-1])
    return [
        math.log1p(len(words)),
        math.log1p(len(data) / num_words),
        len(counts) / num_words,
        counts.max(initial=0) / num_words,
        np.count_nonzero(words[1:] == words[:-1]) / num_words,
        np.count_nonzero(bigrams[1:] == bigrams[:-1]) / num_words,
        1 - len(set(lines)) / len(lines),
        *(
            _BYTE_CLASS_MASKS
            @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            / max(len(data), 1)
        ),
    ]
