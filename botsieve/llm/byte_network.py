"""A convolutional classifier for byte windows, implemented in NumPy.

The network consists of a byte embedding, convolution filters of several widths, global max pooling
and a softmax output layer. See Kim, "Convolutional Neural Networks for Sentence Classification",
EMNLP 2014.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Pads short windows. This byte never occurs in UTF-8.
PADDING = b"\xff"

_WINDOWS_PER_PASS = 32


def as_windows(texts: Sequence[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return padded windows of ``length`` bytes and each text's window count (at least one)."""
    counts = [max(1, -(-len(text) // length)) for text in texts]
    padded = (
        text.ljust(n * length, PADDING) for text, n in zip(texts, counts, strict=True)
    )
    return np.frombuffer(b"".join(padded), np.uint8).reshape(-1, length), np.array(
        counts
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ByteNetwork:
    """A byte-level CNN. All filters share one matrix, with narrower filters zero-padded."""

    def __init__(
        self,
        n_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        embedding_size: int,
        rng: np.random.Generator,
    ):
        def randn(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape, np.float32)

        self._span = max(widths)
        fan_in = np.repeat(widths, filters_per_width) * embedding_size
        self._reach = np.arange(self._span * embedding_size)[:, None] < fan_in
        self.embeddings = randn(256, embedding_size) / 2
        self.filters = (
            randn(*self._reach.shape) * self._reach / np.sqrt(fan_in, dtype=np.float32)
        )
        self.filter_biases = np.zeros(len(fan_in), np.float32)
        self.weights = randn(len(fan_in), n_classes) / len(fan_in)
        self.biases = np.zeros(n_classes, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.filter_biases,
            self.weights,
            self.biases,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        starts = range(0, len(windows), _WINDOWS_PER_PASS)
        outputs = (
            self._convolve(windows[start : start + _WINDOWS_PER_PASS])
            for start in starts
        )
        pooled = np.concatenate(
            [feature_maps.max(axis=0) for _, _, feature_maps in outputs]
        )
        return softmax(
            np.maximum(pooled + self.filter_biases, 0) @ self.weights + self.biases
        )

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in :meth:`parameters` order."""
        ngrams, patches, feature_maps = self._convolve(windows)
        max_indices = feature_maps.argmax(axis=0)[None]
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_biases, 0)
        grad_logits = softmax(pooled @ self.weights + self.biases)
        grad_logits[np.arange(len(targets)), targets] -= 1
        grad_logits /= len(targets)
        grad_pooled = grad_logits @ self.weights.T * (pooled > 0)
        grad_conv = np.zeros_like(feature_maps)
        np.put_along_axis(grad_conv, max_indices, grad_pooled[None], axis=0)
        grad_conv = grad_conv.reshape(len(patches), -1)
        grad_embed = (grad_conv @ self.filters.T).reshape(ngrams.size, -1)
        return [
            np.stack(
                [np.bincount(ngrams.ravel(), column, 256) for column in grad_embed.T],
                axis=1,
            ),
            patches.T @ grad_conv * self._reach,
            grad_pooled.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings and the feature maps, in position-major order."""
        padded = np.full(
            (windows.shape[1] + self._span - 1, len(windows)), PADDING[0], np.intp
        )
        padded[: windows.shape[1]] = windows.T
        ngrams = np.ascontiguousarray(sliding_window_view(padded, self._span, axis=0))
        patches = self.embeddings.take(ngrams, axis=0).reshape(windows.size, -1)
        return ngrams, patches, (patches @ self.filters).reshape(*windows.T.shape, -1)
