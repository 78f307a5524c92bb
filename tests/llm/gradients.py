"""Finite-difference checks for analytic gradients."""

from collections.abc import Callable

import numpy as np
import pytest


def assert_gradients(
    loss_fn: Callable[[], float],
    parameters: list[np.ndarray],
    gradients: list[np.ndarray],
) -> None:
    """Assert that each parameter's gradient matches the central difference of the loss along a random direction."""
    rng = np.random.default_rng(0)
    for parameter, gradient in zip(parameters, gradients, strict=True):
        step = 1e-6 * rng.normal(size=parameter.shape)
        parameter += step
        loss_plus = loss_fn()
        parameter -= 2 * step
        loss_minus = loss_fn()
        parameter += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )
