"""Architecture of the convolutional classifier and layout of its flat weight vector."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

CHANNELS = 3
KERNEL_SIDE = 3
NORM_TENSORS = ("gamma", "beta", "mean", "variance")

# Upper bounds on the initial gain of each dense layer input and on the sum of those gains.
DENSE_GAIN = 0.1
TOTAL_DENSE_GAIN = 500

# Weights are broadcast, along with two Adam moments during training: 384 MiB in total at this limit.
MAX_PARAMETERS = 2**25


@dataclass(frozen=True)
class Architecture:
    """Blocks of 3x3 convolution, ReLU, batch normalisation and 2x2 pooling, then a dense layer and a logit.

    Input height and width default to ``image_size``, unless overridden by ``image_height`` or ``image_width``.
    """

    image_size: int = 128
    conv_filters: tuple[int, ...] = (32, 64, 128)
    dense_units: int = 128
    dropout_rate: float = 0.5
    image_height: int | None = None
    image_width: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "conv_filters", tuple(self.conv_filters))
        if not self.conv_filters or min(*self.conv_filters, self.dense_units) < 1:
            raise ValueError(
                "the network needs at least one block, and positive filter and unit counts"
            )
        if not 0 <= self.dropout_rate < 1:
            raise ValueError(f"dropout_rate must be in [0, 1), not {self.dropout_rate}")
        if min(self.final_sides) < 1:
            raise ValueError(
                f"an input of {self.sides} is too small for {len(self.conv_filters)} blocks"
            )
        if self.parameter_count > MAX_PARAMETERS:
            raise ValueError(
                f"{self.parameter_count} parameters exceed the broadcast limit of {MAX_PARAMETERS}"
            )

    @property
    def sides(self) -> tuple[int, int]:
        """Height and width of the input."""
        return tuple(
            self.image_size if dim is None else dim
            for dim in (self.image_height, self.image_width)
        )

    @property
    def final_sides(self) -> tuple[int, int]:
        """Height and width of the feature map passed to the dense layer."""
        dims = self.sides
        for _ in self.conv_filters:
            dims = tuple((dim - KERNEL_SIDE + 1) // 2 for dim in dims)
        return dims

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Shape of every tensor, in the order of the flat weight vector."""
        shapes = {}
        channels = CHANNELS
        for block, filters in enumerate(self.conv_filters, start=1):
            shapes[f"conv{block}/kernel"] = (
                KERNEL_SIDE,
                KERNEL_SIDE,
                channels,
                filters,
            )
            shapes[f"conv{block}/bias"] = (filters,)
            shapes.update({f"bn{block}/{name}": (filters,) for name in NORM_TENSORS})
            channels = filters
        return shapes | {
            "dense1/kernel": (math.prod(self.final_sides) * channels, self.dense_units),
            "dense1/bias": (self.dense_units,),
            "output/kernel": (self.dense_units, 1),
            "output/bias": (1,),
        }

    @property
    def parameter_count(self) -> int:
        """Total number of parameters, including batch normalisation statistics."""
        return sum(math.prod(shape) for shape in self.shapes.values())

    def tensors(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Return named tensor views into a flat weight vector."""
        end_offsets = np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        parts = np.split(weights, end_offsets[:-1])
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self.shapes.items(), parts)
        }

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialise Glorot-uniform kernels and zero biases, with two adjustments that save several epochs.

        Half of the first-layer filters are zero-centred across channels, so they respond to stain colour rather than
        brightness. The last block starts with a small gain: Adam updates all weights by a similar amount, so with many
        large inputs its first steps would deactivate most units of the dense layer.
        """
        rng = np.random.default_rng(seed)
        weights = np.zeros(self.parameter_count, np.float32)
        tensors = self.tensors(weights)
        for name, tensor in tensors.items():
            if name.endswith("/kernel"):
                limit = math.sqrt(
                    6 / (math.prod(tensor.shape[:-2]) * sum(tensor.shape[-2:]))
                )
                tensor[...] = rng.uniform(-limit, limit, tensor.shape)
            elif name.endswith(("/gamma", "/variance")):
                tensor[...] = 1
        colour_filters = tensors["conv1/kernel"][..., 1::2]
        colour_filters -= colour_filters.mean(axis=2, keepdims=True)
        dense_fan_in = len(tensors["dense1/kernel"])
        tensors[f"bn{len(self.conv_filters)}/gamma"] *= min(
            DENSE_GAIN, TOTAL_DENSE_GAIN / dense_fan_in
        )
        return weights
