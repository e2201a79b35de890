"""Forward and backward passes of the classifier over a mini-batch of images.

Convolutions are evaluated per pooling tile and laid out as (tile corner, tile and filter), so pooling is a maximum
over four contiguous rows. Batch normalisation is monotonic per filter, so it is applied after pooling, to a quarter
of the values. Each block processes images in strips of tiles to keep temporary arrays in the CPU cache.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby, product
from operator import call

import numpy as np

from smearlab.kernels.architecture import NORM_TENSORS, Architecture
from smearlab.kernels.buffers import (
    aligned_copy,
    get_buffer,
    buffered_matmul,
    thread_local_key,
    reused_buffers,
)
from smearlab.kernels.cores import side_by_side

BLOCK_DROPOUT = 0.25
NORM_EPSILON = 1e-3

_STRIP_VALUES = 160_000
_PIECE_VALUES = 40_000
_DRAWS = 8_000
# Kernel gradients from worker threads are buffered until they are summed, so blocks above this limit run serially.
_MAX_PENDING_VALUES = 2**25

# Winograd's F(2x2, 3x3) turns a 4x4 input tile into one pooling tile with 16 multiplications instead of 36
# (Lavin and Gray, "Fast Algorithms for Convolutional Neural Networks", 2016).
_INPUT_TRANSFORM, _KERNEL_TRANSFORM, _OUTPUT_TRANSFORM = (
    np.kron(matrix, matrix).astype(np.float32)
    for matrix in (
        [[1, 0, -1, 0], [0, 1, 1, 0], [0, -1, 1, 0], [0, 1, 0, -1]],
        [[1, 0, 0], [0.5, 0.5, 0.5], [0.5, -0.5, 0.5], [0, 0, 1]],
        [[1, 1, 1, 0], [0, 1, -1, -1]],
    )
)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to float64 probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits.astype(np.float64)))


class _ConvBlock:
    """Convolution, ReLU, batch norm and max pooling. The first block has too few channels to benefit from Winograd."""

    def __init__(
        self, tensors: dict[str, np.ndarray], number: int, input_size: tuple[int, int]
    ) -> None:
        self.number = number
        self.direct = number == 1
        self.rows, self.columns = ((size - 2) // 2 for size in input_size)
        self.gamma, self.beta, self.mean, self.variance = (
            tensors[f"bn{number}/{name}"] for name in NORM_TENSORS
        )
        kernel = tensors[f"conv{number}/kernel"]
        self.channels, self.filters = kernel.shape[2:]
        self.kernel = kernel.reshape(-1, self.filters)
        if not self.direct:
            self.kernel = (_KERNEL_TRANSFORM @ kernel.reshape(9, -1)).reshape(
                16, self.channels, self.filters
            )
        self.kernel = aligned_copy(self.kernel)
        self.bias = self._per_tile(tensors[f"conv{number}/bias"])
        self.zeros = aligned_copy(np.zeros_like(self.bias))
        self.ones = np.ones_like(self.bias)
        self.falling = np.flatnonzero(self._per_tile(self.gamma < 0))
        self._fold_statistics()

    def _per_tile(self, per_filter: np.ndarray) -> np.ndarray:
        return aligned_copy(np.tile(per_filter.astype(self.gamma.dtype), self.columns))

    def _per_filter(self, values: np.ndarray) -> np.ndarray:
        values = values.reshape(-1, self.filters)
        if len(ones := self.ones) < len(values):
            ones = self.ones = np.ones(len(values), values.dtype)
        return ones[: len(values)] @ values

    def _fold_statistics(self) -> None:
        self.deviation = np.sqrt(self.variance + NORM_EPSILON)
        self.scale = self._per_tile(self.gamma / self.deviation)
        self.shift = self._per_tile(self.beta - self.mean * self.gamma / self.deviation)

    def _strips(self, n_images: int) -> Iterator[tuple[tuple, tuple]]:
        """Yield the output tile and input pixel slices of each strip, which spans tile rows or whole images."""
        strip_rows = max(
            1, _STRIP_VALUES // (self.bias.size * (4 if self.direct else 16))
        )
        images_per_strip = max(1, strip_rows // self.rows)
        strip_rows = math.ceil(self.rows / math.ceil(self.rows / strip_rows))
        for image, row in product(
            range(0, n_images, images_per_strip), range(0, self.rows, strip_rows)
        ):
            batch = slice(image, image + images_per_strip)
            yield (batch, slice(row, row + strip_rows)), (
                batch,
                slice(2 * row, 2 * (row + strip_rows) + 3),
            )

    def _patches(self, pixels: np.ndarray, strip_index: int = 0) -> np.ndarray:
        """Extract input patches: im2col for direct convolution, transformed 4x4 tiles for Winograd."""
        image, row, column, _ = pixels.strides
        grid_shape = (len(pixels), pixels.shape[1] // 2 - 1, self.columns)
        if self.direct:
            # In a band three pixels wide, each patch is contiguous in memory.
            shape = (len(pixels), 2 * self.columns, pixels.shape[1])
            bands = _gather("partial", pixels, shape, (image, column, row), 3 * column)
            image, column, row = bands.strides
            patches = _gather(
                "tiles",
                bands,
                (2, 2, *grid_shape),
                (row, column, image, 2 * row, 2 * column),
                3 * row,
            )
            return patches.view(pixels.dtype).reshape(4, -1, 9 * self.channels)
        patches = _gather(
            "tiles",
            pixels,
            (4, 4, *grid_shape),
            (row, column, image, 2 * row, 2 * column),
            column,
        )
        patches = patches.view(pixels.dtype)
        patches = buffered_matmul(
            ("patches", self.number, strip_index),
            _INPUT_TRANSFORM,
            patches.reshape(16, -1),
        )
        return patches.reshape(16, -1, self.channels)

    def _activate(
        self, patches: np.ndarray, pooled: np.ndarray, strip_index: int = 0
    ) -> np.ndarray:
        """Return the activations after convolution and ReLU, and max-pool them into ``pooled``.

        Filters with negative gamma use the minimum, which becomes the maximum after normalisation.
        """
        buffer_key = ("active", self.number, strip_index)
        activations = buffered_matmul(
            buffer_key if self.direct else thread_local_key("tiles"),
            patches,
            self.kernel,
        )
        activations = (
            activations
            if self.direct
            else buffered_matmul(
                buffer_key, _OUTPUT_TRANSFORM, activations.reshape(16, -1)
            )
        )
        activations = activations.reshape(4, *pooled.shape)
        activations += self.bias
        np.maximum(activations, self.zeros, out=activations)
        np.maximum(activations[0], activations[1], out=pooled)
        np.maximum(pooled, activations[2], out=pooled)
        np.maximum(pooled, activations[3], out=pooled)
        if self.falling.size:
            pooled[..., self.falling] = activations[..., self.falling].min(axis=0)
        return activations

    def _normalised(
        self, pooled: np.ndarray, keep_mask: np.ndarray | None = None
    ) -> np.ndarray:
        output = get_buffer(("output", self.number), pooled.shape, pooled.dtype)

        def normalise(batch: slice) -> None:
            chunk = np.multiply(pooled[batch], self.scale, out=output[batch])
            chunk += self.shift
            if keep_mask is not None:
                _apply_dropout(chunk, keep_mask[batch], BLOCK_DROPOUT)

        _run_in_chunks(normalise, pooled)
        return output.reshape(-1, self.rows, self.columns, self.filters)

    def infer(self, images: np.ndarray) -> np.ndarray:
        pooled = get_buffer(
            ("pooled", self.number),
            (len(images), self.rows, self.bias.size),
            self.bias.dtype,
        )
        for tiles, pixels in self._strips(len(images)):
            self._activate(self._patches(images[pixels]), pooled[tiles])
        return self._normalised(pooled)

    def forward(
        self, images: np.ndarray, rng: np.random.Generator | None = None
    ) -> np.ndarray:
        """Run the forward pass using batch statistics and store them. Apply dropout if ``rng`` is given."""
        self.images = images
        self.count = 4 * self.rows * self.columns * len(images)
        self.pooled = get_buffer(
            ("pooled", self.number),
            (len(images), self.rows, self.bias.size),
            self.bias.dtype,
        )
        jobs = [
            partial(self._forward_strip, index, *slices)
            for index, slices in enumerate(self._strips(len(images)))
        ]
        jobs.append(
            lambda: rng
            and _dropout_mask(rng, self.pooled.shape, BLOCK_DROPOUT, self.number)
        )
        *strip_results, self.survivors = side_by_side(call, jobs)
        self.kept = []
        sums, square_sums = np.zeros((2, self.filters))
        for strip_sums, strip_square_sums, strip_cache in strip_results:
            sums += strip_sums
            square_sums += strip_square_sums
            self.kept.append(strip_cache)
        self.mean[:] = sums / self.count
        self.variance[:] = np.maximum(
            square_sums / self.count - (sums / self.count) ** 2, 0
        )
        self._fold_statistics()
        return self._normalised(self.pooled, self.survivors)

    def _forward_strip(
        self, strip_index: int, tiles: tuple, pixels: tuple
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Convolve and pool a strip. Return its activation sums, sums of squares and cache for the backward pass."""
        patches = self._patches(self.images[pixels], strip_index)
        activations = self._activate(patches, self.pooled[tiles], strip_index)
        sums = self._per_filter(activations)
        square_sums = self._per_filter(
            np.square(
                activations,
                out=get_buffer(
                    thread_local_key("tiles"), activations.shape, activations.dtype
                ),
            )
        )
        return (
            sums,
            square_sums,
            (tiles, pixels, None if self.direct else patches, activations),
        )

    def backward(
        self, d_output: np.ndarray, gradients: dict[str, np.ndarray]
    ) -> np.ndarray | None:
        """Populate ``gradients``. Except in the first block, overwrite the input with its gradient and return it."""
        d_output = d_output.reshape(self.pooled.shape)
        _run_in_chunks(
            lambda batch: _apply_dropout(
                d_output[batch], self.survivors[batch], BLOCK_DROPOUT
            ),
            d_output,
        )
        d_beta = self._per_filter(d_output)
        d_gamma = (
            self._per_filter(np.einsum("nrt,nrt->t", d_output, self.pooled))
            - self.mean * d_beta
        )
        d_gamma /= self.deviation
        # The batch statistics give every activation a gradient term that is linear in its own value.
        slope = -self.gamma * d_gamma / self.deviation**2 / self.count
        offset = -self.gamma * d_beta / self.deviation / self.count - slope * self.mean
        slope, offset = self._per_tile(slope), self._per_tile(offset)
        d_kernel = get_buffer("d_kernel", self.kernel.shape, self.kernel.dtype)
        d_kernel.fill(0)
        kernel_t = aligned_copy(self.kernel.swapaxes(-1, -2))

        def backpropagate_group(
            group: tuple[slice, list],
        ) -> list[tuple[np.ndarray, np.ndarray]]:
            batch, strips = group
            if not self.direct:
                self.images[batch].fill(0)
            return [
                self._backward_strip(strip, d_output, slope, offset, kernel_t)
                for strip in strips
            ]

        # Strips of the same image overlap, so they must run on the same thread.
        by_image = [
            (batch, list(strips))
            for batch, strips in groupby(reversed(self.kept), lambda strip: strip[0][0])
        ]
        map_fn = (
            side_by_side
            if len(self.kept) * d_kernel.size <= _MAX_PENDING_VALUES
            else map
        )
        for strip_d_bias, strip_d_kernel in chain.from_iterable(
            map_fn(backpropagate_group, by_image)
        ):
            gradients[f"conv{self.number}/bias"] += strip_d_bias
            d_kernel += strip_d_kernel
        if not self.direct:
            d_kernel = _KERNEL_TRANSFORM.T @ d_kernel.reshape(16, -1)
        gradients[f"conv{self.number}/kernel"][...] = d_kernel.reshape(
            3, 3, self.channels, self.filters
        )
        gradients[f"bn{self.number}/gamma"][...] = d_gamma
        gradients[f"bn{self.number}/beta"][...] = d_beta
        return None if self.direct else self.images

    def _backward_strip(
        self,
        strip_cache: tuple,
        d_output: np.ndarray,
        slope: np.ndarray,
        offset: np.ndarray,
        kernel_t: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bias and kernel gradients for one strip.

        Except in the first block, also accumulate the input gradient in place.
        """
        tiles, pixels, patches, activations = strip_cache
        d_pooled = d_output[tiles]
        d_pooled *= self.scale
        d_conv = _unpool(activations, self.pooled[tiles], d_pooled, slope, offset)
        d_bias = self._per_filter(d_conv)
        if self.direct:
            patches = self._patches(self.images[pixels])
            return d_bias, (
                patches.swapaxes(1, 2) @ d_conv.reshape(4, -1, self.filters)
            ).sum(axis=0)
        d_products = buffered_matmul(
            thread_local_key("tiles"), _OUTPUT_TRANSFORM.T, d_conv.reshape(4, -1)
        )
        d_products = d_products.reshape(16, -1, self.filters)
        d_kernel = patches.swapaxes(1, 2) @ d_products
        d_patches = buffered_matmul(thread_local_key("partial"), d_products, kernel_t)
        d_patches = buffered_matmul(
            thread_local_key("tiles"), _INPUT_TRANSFORM.T, d_patches.reshape(16, -1)
        )
        self._add_overlapping(d_patches, self.images[pixels])
        return d_bias, d_kernel

    def _add_overlapping(self, d_patches: np.ndarray, d_pixels: np.ndarray) -> None:
        """Accumulate the gradients of overlapping 4x4 patches (stride 2) into ``d_pixels``."""
        n_images = len(d_pixels)
        rows = d_pixels.shape[1] // 2 - 1
        columns = self.columns
        quadrants = d_patches.reshape(2, 2, 2, 2, n_images, rows, columns, -1)
        total = get_buffer(
            thread_local_key("partial"),
            (2, 2, n_images, rows + 1, columns + 1, self.channels),
            d_pixels.dtype,
        )
        total.fill(0)
        total[..., :rows, :columns, :] = quadrants[0, :, 0]
        for row, column in ((0, 1), (1, 0), (1, 1)):
            shifted = total[..., row : row + rows, column : column + columns, :]
            shifted += quadrants[row, :, column]
        covered = d_pixels[:, : 2 * rows + 2, : 2 * columns + 2]
        covered += total.transpose(2, 3, 0, 4, 1, 5).reshape(covered.shape)


def _gather(
    buffer_name: str, values: np.ndarray, shape: tuple, strides: tuple, run: int
) -> np.ndarray:
    """Copy strided blocks of ``run`` bytes into a contiguous buffer, treating each block as one element for speed."""
    strided_view = np.ndarray(shape, f"V{run}", values, 0, strides)
    gathered = get_buffer(thread_local_key(buffer_name), shape, strided_view.dtype)
    gathered[...] = strided_view
    return gathered


def _unpool(
    activations: np.ndarray,
    pooled: np.ndarray,
    d_pooled: np.ndarray,
    slope: np.ndarray,
    offset: np.ndarray,
) -> np.ndarray:
    """Overwrite ``activations`` with the pre-ReLU gradient, processing tile corners in cache-sized chunks."""
    pool_mask = _max_pool_mask(activations, pooled)
    relu_mask = activations > 0
    activations *= slope
    chunk_size = 4 if activations.size <= _PIECE_VALUES else 1
    chunk, relu_derivative = get_buffer(
        thread_local_key("tiles"), (2, chunk_size, *pooled.shape), activations.dtype
    )
    for start in range(0, 4, chunk_size):
        corners = activations[start : start + chunk_size]
        chunk[...] = pool_mask[start : start + chunk_size]
        chunk *= d_pooled
        chunk += offset
        relu_derivative[...] = relu_mask[start : start + chunk_size]
        chunk *= relu_derivative
        corners += chunk
    return activations


def _max_pool_mask(activations: np.ndarray, pooled: np.ndarray) -> np.ndarray:
    """Mark the first corner of each tile that equals the pooled value. Ties are common on uniform backgrounds."""
    mask = activations == pooled
    first = mask[0]
    second = mask[1]
    third = mask[2]
    fourth = mask[3]
    np.greater(second, first, out=second)
    matched = first | second
    np.greater(third, matched, out=third)
    matched |= third
    np.greater(fourth, matched, out=fourth)
    return mask


def _build_blocks(
    architecture: Architecture, tensors: dict[str, np.ndarray]
) -> list[_ConvBlock]:
    blocks = []
    for number in range(1, len(architecture.conv_filters) + 1):
        blocks.append(
            _ConvBlock(
                tensors,
                number,
                (blocks[-1].rows, blocks[-1].columns) if blocks else architecture.sides,
            )
        )
    return blocks


def _run_in_chunks(func: Callable[[slice], None], values: np.ndarray) -> None:
    """Call ``func`` on slices of the batch that are sized to fit in the CPU cache."""
    chunk_size = max(1, _STRIP_VALUES // values[0].size)
    list(
        side_by_side(
            func,
            (
                slice(start, start + chunk_size)
                for start in range(0, len(values), chunk_size)
            ),
        )
    )


def _dropout_mask(
    rng: np.random.Generator, shape: tuple[int, ...], rate: float, layer: int | str
) -> np.ndarray:
    """Return a mask of the values that dropout keeps. Each 64-bit random draw supplies four mask entries."""
    keep_mask = get_buffer(("survivors", layer), (math.prod(shape),), np.dtype(bool))
    for start in range(0, len(keep_mask), 4 * _DRAWS):
        chunk = keep_mask[start : start + 4 * _DRAWS]
        draws = rng.bit_generator.random_raw(-(-len(chunk) // 4)).view(np.uint16)[
            : len(chunk)
        ]
        np.greater_equal(draws, int(rate * 2**16), out=chunk)
    return keep_mask.reshape(shape)


def _apply_dropout(values: np.ndarray, keep_mask: np.ndarray, rate: float) -> None:
    factors = get_buffer(thread_local_key("tiles"), values.shape, values.dtype)
    factors[...] = keep_mask
    factors *= values.dtype.type(1 / (1 - rate))
    values *= factors


class Scorer:
    """Run inference with the stored batch norm statistics and dropout disabled."""

    def __init__(self, architecture: Architecture, weights: np.ndarray) -> None:
        self.tensors = architecture.tensors(weights)
        self.blocks = _build_blocks(architecture, self.tensors)
        self.dense = self.tensors["dense1/kernel"].astype(np.float64)
        self.memory = {}

    def __call__(self, images: np.ndarray) -> np.ndarray:
        """Score images scaled to [0, 1]. The head sums in float64, so scores do not depend on batch composition."""
        features = np.ascontiguousarray(images, np.float32)
        with reused_buffers(self.memory):
            for block in self.blocks:
                features = block.infer(features)
        features = features.reshape(len(images), -1)
        hidden = np.maximum(features @ self.dense + self.tensors["dense1/bias"], 0)
        return sigmoid(
            (
                hidden @ self.tensors["output/kernel"] + self.tensors["output/bias"]
            ).astype(np.float32)[:, 0]
        )


def calibrate_batch_norm(
    architecture: Architecture, weights: np.ndarray, images: np.ndarray
) -> None:
    """Update the batch norm statistics in ``weights`` from ``images``, with dropout disabled to match inference."""
    for block in _build_blocks(architecture, architecture.tensors(weights)):
        images = block.forward(images)


def compute_scores_and_gradient(
    architecture: Architecture,
    weights: np.ndarray,
    images: np.ndarray,
    labels: np.ndarray,
    loss_weights: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return training-mode scores and the gradient of the summed cross-entropy, weighted by ``loss_weights``."""
    tensors = architecture.tensors(weights)
    gradient = np.zeros(weights.shape, weights.dtype)
    gradients = architecture.tensors(gradient)
    blocks = _build_blocks(architecture, tensors)
    features = np.ascontiguousarray(images, weights.dtype)
    for block in blocks:
        features = block.forward(features, rng)
    features = features.reshape(len(images), -1)
    hidden = features @ tensors["dense1/kernel"] + tensors["dense1/bias"]
    mask = (hidden > 0).astype(weights.dtype)
    _apply_dropout(
        mask,
        _dropout_mask(rng, mask.shape, architecture.dropout_rate, "dense1"),
        architecture.dropout_rate,
    )
    hidden *= mask
    scores = sigmoid((hidden @ tensors["output/kernel"] + tensors["output/bias"])[:, 0])

    # Clip saturated scores to avoid slow subnormal arithmetic in the backward pass.
    d_logits = (loss_weights * (np.maximum(scores, 1e-9) - labels)).astype(
        weights.dtype
    )[:, None]
    d_hidden = d_logits * tensors["output/kernel"].T * mask
    for layer, inputs, d_outputs in (
        ("output", hidden, d_logits),
        ("dense1", features, d_hidden),
    ):
        np.matmul(inputs.T, d_outputs, out=gradients[f"{layer}/kernel"])
        gradients[f"{layer}/bias"][...] = d_outputs.sum(axis=0)
    d_features = np.matmul(d_hidden, tensors["dense1/kernel"].T, out=features)
    for block in reversed(blocks):
        d_features = block.backward(d_features, gradients)
    return scores, gradient
