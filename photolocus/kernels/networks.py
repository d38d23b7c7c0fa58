"""Image models. Each task receives a model and runs it on one mean-centred 3x224x224 tensor at a time."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
from pyspark import Broadcast

TILE_SIZE = 8
TILE_VALUES = 3 * TILE_SIZE * TILE_SIZE


class Network(Protocol):
    """Model interface required by the image jobs. Classes are ordered by ascending id."""

    class_ids: Sequence[int]
    class_names: Sequence[str]

    def __call__(self, tensor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pooled features and one logit per class."""


@dataclass
class TileNetwork:
    """A single convolution over 8x8 tiles, followed by ReLU, global average pooling and a linear classifier."""

    filter_weights: np.ndarray
    filter_biases: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray
    class_ids: Sequence[int]
    class_names: Sequence[str]

    def __call__(self, tensor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, height, width = tensor.shape
        grid = tensor.reshape(
            3, height // TILE_SIZE, TILE_SIZE, width // TILE_SIZE, TILE_SIZE
        )
        tiles = grid.transpose(1, 3, 0, 2, 4).reshape(-1, TILE_VALUES)
        features = np.maximum(
            tiles @ self.filter_weights.T + self.filter_biases, 0
        ).mean(axis=0)
        # Use row sums rather than a matrix product so that classes with equal weights get exactly equal logits.
        return features, (self.class_weights * features).sum(axis=1) + self.class_biases


@dataclass
class OnnxNetwork:
    """Wrapper for a broadcast, serialised ONNX model whose first two outputs are the features and the logits."""

    model: Broadcast
    class_ids: Sequence[int]
    class_names: Sequence[str]
    channels_first: bool = True

    @cached_property
    def _session(self):
        # Import lazily so that onnxruntime is only required when an ONNX model is used.
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.model.value, options, ["CPUExecutionProvider"]
        )

    def __call__(self, tensor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        batch = np.ascontiguousarray(
            tensor if self.channels_first else tensor.transpose(1, 2, 0), np.float32
        )[None]
        features, logits, *_ = self._session.run(
            None, {self._session.get_inputs()[0].name: batch}
        )
        if logits.size != len(self.class_ids):
            raise ValueError(
                f"The model scores {logits.size} classes, but {len(self.class_ids)} are named"
            )
        return features.ravel().astype(float), logits.ravel().astype(float)
