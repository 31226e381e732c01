"""A small CNN classifier for byte windows (Kim, 2014) with multiple filter widths, max pooling and softmax."""

from typing import NamedTuple

import numpy as np

from lookalike.llm.arrays import Lists

PADDING = 256
_VOCAB_SIZE = 257
# Small enough for a batch's convolution outputs to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 32


class NetworkSettings(NamedTuple):
    """Architecture and training hyperparameters. Increase the filters and steps for corpora with many languages."""

    window: int = 64
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 600
    batch: int = 128
    learning_rate: float = 0.02
    seed: int = 0

    def span(self) -> int:
        """Return the input length in bytes: the window size plus the overhang of the widest filter."""
        return self.window + max(self.widths) - 1


class ByteNetwork(NamedTuple):
    """Model weights. The convolution kernel ``taps[offset, byte, filter]`` is zero where offset >= filter width.

    Inputs are one-hot bytes, so convolution reduces to a sum of table lookups with no multiplication.
    """

    taps: np.ndarray
    filter_bias: np.ndarray
    dense: np.ndarray
    class_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution outputs with shape (position, window, filter)."""
        by_position = np.ascontiguousarray(windows.T, np.intp)
        n_positions = len(by_position) - len(self.taps) + 1
        outputs = self.taps[0].take(by_position[:n_positions], axis=0)
        for offset in range(1, len(self.taps)):
            outputs += self.taps[offset].take(
                by_position[offset : offset + n_positions], axis=0
            )
        return outputs

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden features and class probabilities for max-pooled convolution outputs."""
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = np.einsum("wf,fc->wc", features, self.dense) + self.class_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window."""
        batch_starts = range(0, len(windows), _WINDOW_BATCH_SIZE)
        pooled = [
            self.responses(windows[start : start + _WINDOW_BATCH_SIZE]).max(axis=0)
            for start in batch_starts
        ]
        return self.classify(np.concatenate(pooled))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute gradients of the mean cross-entropy loss. Max pooling backpropagates only to the argmax position."""
        conv_outputs = self.responses(windows)
        features, d_logits = self.classify(conv_outputs.max(axis=0))
        d_logits[np.arange(len(windows)), labels] -= 1
        d_logits /= len(windows)
        d_pooled = np.einsum("wc,fc->wf", d_logits, self.dense) * (features > 0)
        max_positions = conv_outputs.argmax(axis=0)
        d_taps = np.zeros_like(self.taps)
        for offset, d_tap in enumerate(d_taps):
            input_bytes = np.take_along_axis(windows, max_positions + offset, axis=1)
            np.add.at(d_tap, (input_bytes, np.arange(d_tap.shape[1])), d_pooled)
        return ByteNetwork(
            d_taps,
            d_pooled.sum(axis=0),
            np.einsum("wf,wc->fc", features, d_logits),
            d_logits.sum(axis=0),
        )


def extract_byte_windows(
    texts: Lists, text_ids: np.ndarray, offsets: np.ndarray, span: int
) -> np.ndarray:
    """Extract a window of ``span`` bytes for each (text index, offset) pair, padding past the end of the text."""
    indices = (texts.bounds[text_ids] + offsets)[:, None] + np.arange(span)
    return np.where(
        indices < texts.bounds[text_ids + 1, None],
        texts.values.take(indices, mode="clip"),
        np.int16(PADDING),
    )


def train_network(
    windows: np.ndarray, labels: np.ndarray, settings: NetworkSettings
) -> ByteNetwork:
    """Train the network with Adam. About a quarter of each batch is truncated so it generalises to short texts."""
    rng = np.random.default_rng(settings.seed)
    widths = np.repeat(settings.widths, settings.filters_per_width)
    tap_mask = (np.arange(widths.max())[:, None] < widths)[:, None, :]
    n_classes = labels.max() + 1
    initial_weights = (
        rng.normal(0, 0.1, (widths.max(), _VOCAB_SIZE, len(widths))) * tap_mask,
        np.zeros(len(widths)),
        rng.normal(0, len(widths) ** -0.5, (len(widths), n_classes)),
        np.zeros(n_classes),
    )
    network = ByteNetwork(*(weights.astype(np.float32) for weights in initial_weights))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, settings.steps + 1):
        batch_indices = rng.integers(len(windows), size=settings.batch)
        lengths = rng.integers(1, 4 * settings.span(), size=(settings.batch, 1))
        batch = np.where(
            np.arange(settings.span()) < lengths, windows[batch_indices], PADDING
        )
        gradients = network.gradients(batch, labels[batch_indices])
        gradients.taps[...] *= tap_mask
        lr = (
            settings.learning_rate
            * (1 - (step - 1) / settings.steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= lr * m / (np.sqrt(v) + 1e-6)
    return network
