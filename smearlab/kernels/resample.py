"""Nearest-neighbour and bilinear resampling of RGB images."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

# Clip transform coefficients to keep their products finite. Larger values would only sample edge pixels anyway.
_MAX_MAGNITUDE = 1e100

# The side length of a square image, or (height, width).
Size = int | tuple[int, int]


def get_height_width(size: Size) -> tuple[int, int]:
    """Return ``size`` as a ``(height, width)`` tuple."""
    return size if isinstance(size, tuple) else (size, size)


def resize(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize an image using nearest-neighbour sampling at the centre of each output pixel."""
    rows = (2 * np.arange(height) + 1) * image.shape[0] // (2 * height)
    columns = (2 * np.arange(width) + 1) * image.shape[1] // (2 * width)
    return image.take(rows, axis=0).take(columns, axis=1)


def warp(
    image: np.ndarray, settings: Sequence[float], dtype: type = np.float64
) -> np.ndarray:
    """Zoom, shear, shift, rotate and flip an image in one bilinear interpolation pass, replicating edge pixels."""
    return _warp_batch(image[None], [settings], dtype)[0]


def _warp_matrix(settings: Sequence[float], height: int, width: int) -> np.ndarray:
    """Build the 2x3 affine matrix mapping output ``(row, column, 1)`` to source coordinates, relative to the centre."""
    rotation, shift_rows, shift_cols, shear, zoom_rows, zoom_cols, flip = settings
    angle = math.radians(rotation)
    shear = math.radians(shear)
    column_scale = -zoom_cols if flip else zoom_cols
    source_row = (zoom_rows, -column_scale * math.sin(shear), shift_rows * height)
    source_column = (0, column_scale * math.cos(shear), shift_cols * width)
    unrotated = np.array([source_row, source_column]).clip(
        -_MAX_MAGNITUDE, _MAX_MAGNITUDE
    )
    return [
        [math.cos(angle), -math.sin(angle)],
        [math.sin(angle), math.cos(angle)],
    ] @ unrotated


def _warp_batch(
    images: np.ndarray, settings: Sequence[Sequence[float]], dtype: type
) -> np.ndarray:
    """Apply :func:`warp` to a batch of images, each with its own settings."""
    n_images, height, width, _ = images.shape
    matrices = np.array(
        [_warp_matrix(params, height, width) for params in settings]
    ).transpose(1, 2, 0)[..., None, None]
    rows = np.arange(height)[:, None] - (height - 1) / 2
    columns = np.arange(width) - (width - 1) / 2
    top_left, fractions = [], []
    for (row_coeff, column_coeff, shift), axis_size in zip(matrices, (height, width)):
        position = (
            (row_coeff * rows + (shift + (axis_size - 1) / 2)) + column_coeff * columns
        ).ravel()
        top_left.append(np.floor(position.clip(0, axis_size - 1, out=position)))
        position -= top_left[-1]
        fractions.append(position.astype(dtype, copy=False))
    flat_indices = (
        (top_left[0] * width + top_left[1]).astype(np.intp).reshape(n_images, -1)
    )
    flat_indices[1:] += np.arange(1, n_images)[:, None] * (height * width)
    # One 8-byte read fetches a pixel and its right neighbour. An out-of-bounds neighbour always has weight 0.
    pairs = np.ndarray(
        (n_images * height + 1) * width,
        np.uint64,
        images.tobytes() + bytes(3 * width + 8),
        0,
        (3,),
    ).copy()
    interpolated_rows = []
    for row_offset in (0, width):
        values = (
            pairs[row_offset:]
            .take(flat_indices)
            .view(np.uint8)
            .reshape(-1, 8)
            .T[:6]
            .astype(dtype, order="C")
        )
        interpolated_rows.append(_lerp(values[:3], values[3:], fractions[1]))
    return np.stack(_lerp(*interpolated_rows, fractions[0]), axis=1).reshape(
        images.shape
    )


def _lerp(start: np.ndarray, end: np.ndarray, fraction: np.ndarray) -> np.ndarray:
    end -= start
    end *= fraction
    end += start
    return end


def to_tensor(
    image: np.ndarray,
    size: Size,
    settings: Sequence[float] | None,
    dtype: type = np.float32,
) -> np.ndarray:
    """Convert an image to a network input: resize, warp if settings are given, and scale to [0, 1]."""
    if image.shape[:2] != get_height_width(size):
        image = resize(image, *get_height_width(size))
    values = image.astype(dtype) if settings is None else warp(image, settings, dtype)
    values /= 255
    return values


def to_tensors(
    images: Sequence[np.ndarray], size: Size, settings: Sequence[Sequence[float] | None]
) -> np.ndarray:
    """Apply :func:`to_tensor` to a batch of images, using vectorised operations when all of them have settings."""
    if any(params is None for params in settings):
        return np.array(
            [to_tensor(image, size, params) for image, params in zip(images, settings)]
        )
    target_shape = get_height_width(size)
    resized = np.array(
        [
            image if image.shape[:2] == target_shape else resize(image, *target_shape)
            for image in images
        ]
    )
    values = _warp_batch(resized, settings, np.float32)
    values /= 255
    return values
