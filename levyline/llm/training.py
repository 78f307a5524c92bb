"""Shared classifier training utilities: the holdout split, bounded sampling and the optimizer."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Return whether a document is in the fixed 25% holdout set that no model trains on. False for a null id."""
    return F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")


def lot(*columns: Column | str) -> Column:
    """Return a deterministic pseudorandom sample key in [0, 1), hashed from the column values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Apply ``take_by_sample_key`` to input of any size, filtering out rows with a negligible chance map-side."""
    return take_by_sample_key(
        df.filter(lot(*df.columns) * df.count() < 2 * max_rows + 100), max_rows
    )


def take_by_sample_key(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows in sample key order, so the result is independent of partitioning.

    Intended for input that is not much larger than ``max_rows``.
    """
    return df.orderBy(lot(*df.columns)).limit(max_rows)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015), with in-place updates and linear learning rate decay to zero."""

    def __init__(self, parameters: list[np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._taken = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one optimization step to every parameter."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for parameter, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
