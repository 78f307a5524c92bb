"""Language identification with a byte-level recurrent network.

Each text is split into windows, which run through the network in batches. The per-byte probabilities are
mean-pooled into document probabilities. Scoring requires no shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.llm.batches import (
    batch_by_size,
    limit_arrow_batch_size,
    offsets,
    iter_utf8_bytes,
)
from levyline.llm.byte_gru import ByteGru
from levyline.llm.training import Adam, lot, take_by_sample_key

UNDETERMINED = "und"
_TRAIN_BATCH_WINDOWS = 128
_INFERENCE_BATCH_WINDOWS = 1024
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, the language of each output class, and the window size in bytes."""

    languages: tuple[str, ...]
    network: ByteGru
    window_bytes: int

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely ``lang`` and its probability as ``score``, breaking ties by name.

        Returns ``und`` and 0 if the text is null or has no letters, or if the model has no languages.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined

        @F.arrow_udf("lang string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            batches = batch_by_size(iter_utf8_bytes(texts), _BATCH_BYTES)
            pooled = np.concatenate(
                [
                    np.empty((0, len(self.languages))),
                    *map(self.pooled_probabilities, batches),
                ]
            )
            predictions = pa.array(self.languages).take(pooled.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predictions, pa.array(pooled.max(axis=1).clip(0, 1))],
                ["lang", "score"],
            )

        return F.when(_has_letter(text), identify_language(text)).otherwise(
            undetermined
        )

    def pooled_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes."""
        lengths = np.array([len(text) for text in texts])
        window_bytes = self.window_bytes
        window_counts = -(-lengths // window_bytes)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        remaining_bytes = (
            lengths[text_indices]
            - (np.arange(len(text_indices)) - offsets(window_counts)[text_indices])
            * window_bytes
        )
        windows = _to_window_matrix(
            (
                text.ljust(count * window_bytes)
                for text, count in zip(texts, window_counts, strict=True)
            ),
            window_bytes,
        )
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_indices), _INFERENCE_BATCH_WINDOWS):
            batch = slice(start, start + _INFERENCE_BATCH_WINDOWS)
            probabilities = self.network.probabilities(windows[:, batch])
            probabilities *= _sequence_mask(remaining_bytes[batch], window_bytes)[
                :, None
            ]
            np.add.at(sums, text_indices[batch], probabilities.sum(axis=0).T)
        return sums / np.maximum(lengths, 1)[:, None]


def train_language_model(
    labelled_docs: DataFrame,
    max_rows: int = 20_000,
    hidden_size: int = 12,
    steps: int = 300,
    window_bytes: int = 48,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of at most ``max_rows`` sampled rows.

    The row limit is split equally across languages. Windows for all steps are sampled from any offset in the
    selected texts. ``window_bytes`` is the network's context length for both training and inference.
    Rows with a null language or no letters are skipped. Training is deterministic.
    """
    limit_arrow_batch_size(labelled_docs.sparkSession)
    windows_by_lang: dict[str, list[bytes]] = {}
    for lang, windows in _sample_training_windows(
        labelled_docs, max_rows, steps * _TRAIN_BATCH_WINDOWS, window_bytes, seed
    ).collect():
        windows_by_lang.setdefault(lang, []).extend(map(bytes, windows))
    languages = tuple(sorted(windows_by_lang))
    rng = np.random.default_rng(seed)
    network = ByteGru(hidden_size, len(languages), rng)
    optimizer = Adam(network.parameters, rate=0.05, steps=steps)
    for _ in range(steps if len(languages) > 1 else 0):
        labels = rng.integers(len(languages), size=_TRAIN_BATCH_WINDOWS)
        samples = [
            _slice_training_window(windows_by_lang[languages[label]], *draws)
            for label, draws in zip(labels, rng.random((len(labels), 2)))
        ]
        is_text = _sequence_mask(
            np.array([len(sample) for sample in samples]), window_bytes
        )
        windows = _to_window_matrix(
            (sample.ljust(window_bytes) for sample in samples), window_bytes
        )
        optimizer.step(network.gradients(windows, labels, is_text / is_text.sum()))
    return LanguageModel(languages, network, window_bytes)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows whose text is in one of ``languages`` (by default, any the model knows), preserving all columns."""
    prediction = model.predict(F.col("text"))
    allowed_languages = model.languages if languages is None else languages
    return docs.filter(
        prediction["lang"].isin([*allowed_languages])
        & (prediction["lang"] != UNDETERMINED)
        & (prediction["score"] >= min_score)
    )


def _sample_training_windows(
    labelled_docs: DataFrame,
    max_rows: int,
    total_windows: int,
    window_bytes: int,
    seed: int,
) -> DataFrame:
    """Return ``lang`` and ``windows`` for a stratified sample. Languages with fewer rows get more windows per row."""
    valid_df = labelled_docs.select("lang", "text").filter("lang IS NOT NULL")
    # Safe to collect: there is only one row per model class.
    lang_counts = valid_df.groupBy("lang").count().collect() or [("", 1)]
    lang_count = F.create_map(
        *(F.lit(value) for entry in lang_counts for value in entry)
    )[F.col("lang")]
    sample_size = F.least(lang_count, F.lit(max_rows / len(lang_counts)))
    sampled_df = valid_df.filter(
        (lot(F.lit(seed), "text") < sample_size / lang_count)
        & _has_letter(F.col("text"))
    ).select(
        "lang",
        F.expr("binary(text) AS bytes"),
        F.array_repeat(
            F.xxhash64("text"),
            F.ceil(total_windows / len(lang_counts) / sample_size).cast("int"),
        ).alias("lots"),
    )
    start_expr = f"int(pmod(xxhash64(lot, number), greatest(length(bytes) - {window_bytes}, 0) + 1)) + 1"
    windows_expr = f"transform(lots, (lot, number) -> substring(bytes, {start_expr}, {window_bytes})) AS windows"
    return take_by_sample_key(
        sampled_df.selectExpr("lang", windows_expr).distinct(), max_rows
    )


def _slice_training_window(
    windows: list[bytes], index_draw: float, length_draw: float
) -> bytes:
    """Select a training window, truncating it a quarter of the time to mimic the last window of a text."""
    window = windows[int(index_draw * len(windows))]
    return window[: 1 + int(4 * length_draw * len(window))]


def _to_window_matrix(padded_texts: Iterable[bytes], window_bytes: int) -> np.ndarray:
    return np.frombuffer(b"".join(padded_texts), np.uint8).reshape(-1, window_bytes).T


def _sequence_mask(lengths: np.ndarray, window_bytes: int) -> np.ndarray:
    """Return a mask over window positions that is true for text and false for padding."""
    return np.arange(window_bytes)[:, None] < lengths


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
