"""URL filtering with allow and block rules, falling back to a trained classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path. Classification reads
only the URL column and needs no shuffle.
"""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.llm.batches import batch_by_size
from levyline.llm.training import Adam, bounded_sample, sigmoid

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_CHARS = 1 << 18


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hashed n-gram feature, plus a bias."""

    weights: np.ndarray
    bias: np.ndarray

    def block_probability(self, url: Column) -> Column:
        """Return the predicted probability that the URL should be blocked."""

        @F.arrow_udf("double")
        def classify(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            hosts_and_paths = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
            batches = batch_by_size(
                hosts_and_paths,
                _BATCH_CHARS,
                size=lambda pair: len(pair[0]) + len(pair[1]),
            )
            scores = (
                self._probabilities(*_hash_ngrams(batch, len(self.weights)), len(batch))
                for batch in batches
            )
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return classify(extract_host(url), extract_path(url))

    def _probabilities(
        self, url_indices: np.ndarray, feature_indices: np.ndarray, n_urls: int
    ) -> np.ndarray:
        return sigmoid(
            self.bias + np.bincount(url_indices, self.weights[feature_indices], n_urls)
        )


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if there is none."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty for a null URL or one without ``://``."""
    return _extract_url_part(url, 2)


def train_url_model(
    labelled_df: DataFrame,
    max_rows: int = 20_000,
    n_features: int = 1 << 18,
    steps: int = 150,
    l2_penalty: float = 0.001,
) -> UrlModel:
    """Train on a sample of at most ``max_rows`` distinct pairs of ``url`` and ``blocked`` label.

    Rows with a null in either column are dropped. With no training data, the model always predicts 0.5.
    """
    sample_df = bounded_sample(
        labelled_df.select("url", "blocked").dropna().distinct(), max_rows
    )
    rows = sample_df.select(
        extract_host(F.col("url")),
        extract_path(F.col("url")),
        F.col("blocked").cast("int"),
    ).collect()
    weights = np.zeros(n_features, np.float32)
    bias = np.zeros(1)
    if rows:
        labels = np.array([row[2] for row in rows])
        url_indices, feature_indices = _hash_ngrams(
            [row[:2] for row in rows], n_features
        )
        active_features, feature_indices = np.unique(
            feature_indices, return_inverse=True
        )
        compact_model = UrlModel(np.zeros(len(active_features)), bias)
        optimizer = Adam([compact_model.weights, bias], rate=0.2, steps=steps)
        for _ in range(steps):
            errors = (
                compact_model._probabilities(url_indices, feature_indices, len(rows))
                - labels
            ) / len(rows)
            weight_gradients = np.bincount(
                feature_indices, errors[url_indices], len(active_features)
            )
            optimizer.step(
                [
                    weight_gradients + l2_penalty * compact_model.weights,
                    errors.sum(keepdims=True),
                ]
            )
        weights[active_features] = compact_model.weights
    return UrlModel(weights, bias)


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` columns based on the ``url`` column.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches, a URL is blocked
    when its score exceeds the threshold. A null or malformed URL has an empty host and path, and is scored like
    any other. No rows are dropped, and existing columns with any of the five names are overwritten. Empty input
    produces empty output.
    """
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule,
            ),
        )
    ]
    no_rule = F.lit(None).cast("struct<name string, verdict string>")
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return (
        pages_df.withColumns(
            {
                "host": extract_host(url),
                "path": extract_path(url),
                "block_score": model.block_probability(url),
            }
        )
        .withColumn("rule", F.coalesce(*rule_matches, no_rule))
        .withColumns(
            {
                "rule": F.col("rule.name"),
                "verdict": F.coalesce("rule.verdict", model_verdict),
            }
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))


def _hash_ngrams(
    hosts_and_paths: Iterable[tuple[str, str]], n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (URL index, feature index) pairs as two arrays. Host and path n-grams use different hash seeds."""
    parts = [f"^{part.lower()}$" for pair in hosts_and_paths for part in pair]
    code_points = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")
    part_indices = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
    hashes = (part_indices % 2).astype(np.uint64) << np.uint64(32)
    encoded_pairs = []
    for length in range(1, max(_NGRAM_LENGTHS) + 1):
        last_chars = code_points[length - 1 :]
        hashes = (hashes[: len(last_chars)] ^ last_chars) * _HASH_MULTIPLIER
        if length in _NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(
                part_indices[: len(last_chars)] == part_indices[length - 1 :]
            )
            encoded_pairs.append(
                part_indices[valid_starts] // 2 * n_features
                + (hashes[valid_starts] >> np.uint64(32)).astype(np.int64) % n_features
            )
    return np.divmod(np.unique_counts(np.concatenate(encoded_pairs)).values, n_features)
