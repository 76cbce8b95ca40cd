"""Byte-level CNN classifier with multiple filter widths, max pooling and a softmax output (Kim, EMNLP 2014).

Inputs are one-hot encoded, so each convolution reduces to a sum of weight lookups, one per byte in the receptive field.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from stationmart.llm.batches import lengths_to_offsets, concat_ranges

WIDTHS = (2, 3, 5)
WINDOW = 64
# Overlap windows so that every receptive field of the widest filter is fully contained in one window.
STRIDE = WINDOW - max(WIDTHS) + 1
# This byte never occurs in valid UTF-8.
PADDING = b"\xff"


class Windows(NamedTuple):
    """Fixed-length byte windows, with the source text index and unpadded length of each."""

    data: np.ndarray
    text_of: np.ndarray
    lengths: np.ndarray

    @classmethod
    def cover(cls, texts: Sequence[bytes]) -> Windows:
        """Split each text into one or more windows, lowercasing A-Z and prepending a space as a start marker."""
        lengths = np.array([len(text) + 1 for text in texts])
        counts = np.maximum(-(-(lengths - WINDOW) // STRIDE), 0) + 1
        text_indices = np.repeat(np.arange(len(texts)), counts)
        offsets = STRIDE * concat_ranges(0 * counts, counts)
        buffer = np.frombuffer(
            b"".join(b" " + text + PADDING * WINDOW for text in texts).lower(), np.uint8
        )
        data = np.lib.stride_tricks.sliding_window_view(buffer, WINDOW)[
            lengths_to_offsets(lengths + WINDOW)[text_indices] + offsets
        ]
        return cls(
            data, text_indices, np.minimum(lengths[text_indices] - offsets, WINDOW)
        )


class ByteCNN(NamedTuple):
    """Byte-level CNN. `filters` holds one weight array per width, with shape (width, 256, n_filters)."""

    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def predict(self, windows: np.ndarray, batch_size: int = 128) -> np.ndarray:
        """Return the class probabilities for each window."""
        batches = (
            windows[start : start + batch_size]
            for start in range(0, len(windows), batch_size)
        )
        return self._softmax(
            np.vstack([_max_pool(self._convolve(batch)) for batch in batches])
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss for each array in `filters`, then `dense` and `bias`."""
        feature_maps = self._convolve(windows)
        pooled = _max_pool(feature_maps)
        logit_grads = (self._softmax(pooled) - np.eye(len(self.bias))[labels]) / len(
            windows
        )
        pooled_grads = np.hsplit(
            (logit_grads @ self.dense.T) * (pooled > 0), len(self.filters)
        )
        filter_grads = []
        for kernel, feature_map, pooled_grad in zip(
            self.filters, feature_maps, pooled_grads
        ):
            # Max pooling propagates the gradient only to the receptive field of each filter's maximum activation.
            max_positions = feature_map.argmax(axis=0)
            n_filters = kernel.shape[2]
            offsets = np.arange(len(kernel))[:, None, None]
            input_bytes = windows[
                np.arange(len(windows))[:, None], max_positions + offsets
            ]
            flat_indices = np.ravel_multi_index(
                (offsets, input_bytes, np.arange(n_filters)), kernel.shape
            ).ravel()
            filter_grads.append(
                np.bincount(
                    flat_indices, np.tile(pooled_grad.ravel(), len(kernel)), kernel.size
                ).reshape(kernel.shape)
            )
        return [*filter_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per filter width, with shape (n_positions, n_windows, n_filters)."""
        bytes_by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for kernel in self.filters:
            n_positions = WINDOW - len(kernel) + 1
            feature_maps.append(kernel[0].take(bytes_by_position[:n_positions], axis=0))
            for offset in range(1, len(kernel)):
                feature_maps[-1] += kernel[offset].take(
                    bytes_by_position[offset : offset + n_positions], axis=0
                )
        return feature_maps

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    n_filters: int,
    n_steps: int,
    batch_size: int = 128,
) -> ByteCNN:
    """Train the model using Adam with linear learning rate decay. Training is deterministic."""
    rng = np.random.default_rng(0)
    n_classes = labels.max() + 1
    filters = [
        rng.normal(0, 0.1, (width, 256, n_filters)).astype(np.float32)
        for width in WIDTHS
    ]
    model = ByteCNN(
        filters,
        rng.normal(0, 0.1, (len(WIDTHS) * n_filters, n_classes)),
        np.zeros(n_classes),
    )
    parameters = [*filters, model.dense, model.bias]
    first_moments, second_moments = (
        [np.zeros(parameter.shape) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(windows), size=batch_size)
        # Randomly truncate about a third of the windows so the model also learns to classify short texts.
        padding_mask = np.arange(WINDOW) >= rng.integers(
            6, 3 * WINDOW, size=(batch_size, 1)
        )
        gradients = model.gradients(
            np.where(padding_mask, PADDING[0], windows[batch_indices]),
            labels[batch_indices],
        )
        learning_rate = (
            0.03
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _max_pool(feature_maps: list[np.ndarray]) -> np.ndarray:
    return np.maximum(
        np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
    )
