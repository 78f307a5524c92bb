"""A bidirectional GRU that classifies every byte of a window (Cho et al., 2014).

The batch dimension (windows) is the last axis, so each time step is a few large vectorized operations.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from levyline.llm.training import sigmoid

_DIRECTIONS = (slice(None), slice(None, None, -1))


class _StepCache(NamedTuple):
    previous: np.ndarray
    reset: np.ndarray
    keep: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class ByteGru:
    """A byte-level GRU with one set of weights per direction. ``windows`` are bytes of shape (seq_len, batch_size)."""

    def __init__(
        self,
        hidden_size: int,
        num_classes: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ):
        self.inputs = rng.normal(0, 0.1, (2, 3 * hidden_size, 256)).astype(dtype)
        self.recurrent = rng.normal(
            0, hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ).astype(dtype)
        self.outputs = rng.normal(
            0, hidden_size**-0.5, (2, num_classes, hidden_size)
        ).astype(dtype)
        self.bias = np.zeros((num_classes, 1), dtype)
        # Bias the update gate toward the previous state so gradients propagate over long sequences.
        self.inputs[:, hidden_size : 2 * hidden_size] += 1

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as ``gradients``."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return per-byte class probabilities of shape (seq_len, num_classes, batch_size)."""
        return self._label(
            windows, [self._steps(direction, windows) for direction in range(2)]
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, loss_weights: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate the cross-entropy loss through time, given a label per window and a loss weight per byte."""
        caches = [list(self._steps(direction, windows)) for direction in range(2)]
        d_logits = self._label(windows, caches)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= loss_weights[:, None]
        direction_grads = [
            self._backpropagate(
                direction, caches[direction], windows[order], d_logits[order]
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return [
            *map(np.stack, zip(*direction_grads, strict=True)),
            d_logits.sum(axis=(0, 2))[:, None],
        ]

    def _steps(self, direction: int, windows: np.ndarray) -> Iterator[_StepCache]:
        w_input = self.inputs[direction]
        w_recurrent = self.recurrent[direction]
        hidden_size = w_recurrent.shape[1]
        state = np.zeros((hidden_size, windows.shape[1]), w_input.dtype)
        for byte_ids in windows[_DIRECTIONS[direction]]:
            input_proj = w_input.take(byte_ids, axis=1, mode="clip")
            hidden_proj = w_recurrent @ state
            gates = sigmoid(
                input_proj[: 2 * hidden_size] + hidden_proj[: 2 * hidden_size]
            )
            reset = gates[:hidden_size]
            update = gates[hidden_size:]
            hidden_proj = hidden_proj[2 * hidden_size :]
            candidate = np.tanh(input_proj[2 * hidden_size :] + reset * hidden_proj)
            prev_state = state
            state = candidate + update * (state - candidate)
            yield _StepCache(prev_state, reset, update, hidden_proj, candidate, state)

    def _label(self, windows: np.ndarray, caches: list) -> np.ndarray:
        scores = np.tile(self.bias, (windows.shape[0], 1, windows.shape[1]))
        for w_output, order, cache in zip(
            self.outputs, _DIRECTIONS, caches, strict=True
        ):
            for step_scores, step in zip(scores[order], cache, strict=True):
                step_scores += w_output @ step.state
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def _backpropagate(
        self,
        direction: int,
        cache: list[_StepCache],
        windows: np.ndarray,
        d_logits: np.ndarray,
    ) -> tuple:
        """Compute the gradients of the input, recurrent and output weights for one direction."""
        d_w_recurrent = np.zeros_like(self.recurrent[direction])
        d_w_output = np.zeros_like(self.outputs[direction])
        d_input_proj = np.empty((self.inputs.shape[1], *windows.shape), d_logits.dtype)
        d_state_next = 0
        for t in reversed(range(len(cache))):
            step = cache[t]
            d_state = self.outputs[direction].T @ d_logits[t] + d_state_next
            d_candidate = d_state * (1 - step.keep) * (1 - step.proposal**2)
            d_update = (
                d_state * (step.previous - step.proposal) * step.keep * (1 - step.keep)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * step.reset]
            )
            d_input_proj[:, t] = np.concatenate([d_reset, d_update, d_candidate])
            d_w_recurrent += d_hidden_proj @ step.previous.T
            d_w_output += d_logits[t] @ step.state.T
            d_state_next = (
                d_state * step.keep + self.recurrent[direction].T @ d_hidden_proj
            )
        byte_ids = windows.ravel().astype(np.intp)
        d_w_input = np.stack(
            [np.bincount(byte_ids, d_unit.ravel(), 256) for d_unit in d_input_proj]
        )
        return d_w_input.astype(d_logits.dtype), d_w_recurrent, d_w_output
