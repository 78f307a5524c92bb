"""A second-order factorization machine for binary classification (Rendle, 2010).

The interaction weight of two features is the inner product of their latent factors. The sum over all pairs is half
the difference between the squared sum and the sum of squares, so scoring a row is linear in its feature count.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from levyline.llm.batches import offsets
from levyline.llm.training import Adam, sigmoid

_MINIBATCH_SIZE = 64


class SparseFeatures(NamedTuple):
    """The indices (``slots``) and values of a row's non-zero features. Each row must have at least one."""

    slots: np.ndarray
    values: np.ndarray


class FactorizationMachine:
    """A model with a bias, plus a linear weight and ``rank`` latent factors per feature. Predicts 0.5 until fitted."""

    def __init__(self, slots: int, rank: int, dtype: type = np.float32):
        self.bias = np.zeros(1, dtype)
        self.weights = np.zeros(slots, dtype)
        self.factors = np.zeros((rank, slots), dtype)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as ``gradients``."""
        return [self.bias, self.weights, self.factors]

    def probabilities(self, rows: Sequence[SparseFeatures]) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(*_stack_features(rows))[0]

    def fit(
        self,
        rows: Sequence[SparseFeatures],
        labels: np.ndarray,
        steps: int,
        penalty: float,
        seed: int,
    ) -> None:
        """Minimize the mean log loss plus ``penalty`` times half the squared L2 norm of the weights and factors."""
        rng = np.random.default_rng(seed)
        self.factors[:] = rng.normal(0, 0.01, self.factors.shape)
        optimizer = Adam(self.parameters, rate=0.03, steps=steps)
        for batch_indices in rng.integers(len(rows), size=(steps, _MINIBATCH_SIZE)):
            d_bias, d_weights, d_factors = self.gradients(
                [rows[i] for i in batch_indices], labels[batch_indices]
            )
            optimizer.step(
                [
                    d_bias,
                    d_weights + penalty * self.weights,
                    d_factors + penalty * self.factors,
                ]
            )

    def gradients(
        self, rows: Sequence[SparseFeatures], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the mean log loss over the rows."""
        indices, values, row_offsets = _stack_features(rows)
        probs, terms, sums = self._forward(indices, values, row_offsets)
        d_logits = (probs - labels) / len(rows)
        lengths = np.diff(row_offsets)
        d_linear = np.repeat(d_logits, lengths) * values
        cross_terms = np.repeat(sums, lengths, axis=1) - terms

        def sum_by_feature(grads: np.ndarray) -> np.ndarray:
            return np.bincount(indices, grads, len(self.weights)).astype(
                self.weights.dtype
            )

        return [
            d_logits.sum(keepdims=True),
            sum_by_feature(d_linear),
            np.stack([sum_by_feature(d_linear * term) for term in cross_terms]),
        ]

    def _forward(
        self, slots: np.ndarray, values: np.ndarray, row_offsets: np.ndarray
    ) -> tuple:
        terms = self.factors.take(slots, axis=1) * values
        sums = np.add.reduceat(terms, row_offsets[:-1], axis=1)
        unary_terms = np.add.reduceat(
            self.weights[slots] * values - 0.5 * (terms**2).sum(axis=0),
            row_offsets[:-1],
        )
        return (
            sigmoid(
                (self.bias + unary_terms + 0.5 * (sums**2).sum(axis=0)).astype(
                    np.float64
                )
            ),
            terms,
            sums,
        )


def _stack_features(
    rows: Sequence[SparseFeatures],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    indices, values = zip(*rows, strict=True)
    return (
        np.concatenate(indices, dtype=np.intp),
        np.concatenate(values),
        offsets(map(len, indices)),
    )
