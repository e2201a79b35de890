"""Resize, rescale and warp the ``image`` column.

Each operator drops invalid images and passes other columns through. Validation and transform parameters are Spark
expressions; only pixel resampling runs in NumPy, in one narrow stage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from smearlab.batches import (
    WARP_COLUMN,
    get_image_batch_size,
    map_batches,
    array_to_image,
    images_to_arrays,
    get_warp_settings,
)
from smearlab.constants import IMAGE_SIZE, SEED
from smearlab.functions.images import (
    IMAGE_TYPE,
    ROW_WARP,
    Augmentation,
    Warp,
    is_valid_image,
)
from smearlab.functions.numbers import ColumnOrName, to_column
from smearlab.kernels import resample

# Sums of unrounded warped pixel values: all channels, red only, and all weighted by 1-based row and column index.
# They measure how much intensity a warp preserved and where it moved.
MOMENTS_TYPE = (
    "struct<pixel_sum: double, red_sum: double, row_moment: double, col_moment: double>"
)


def resize_images(
    images_df: DataFrame, height: int = IMAGE_SIZE, width: int = IMAGE_SIZE
) -> DataFrame:
    """Resize images with nearest-neighbour interpolation, without preserving the aspect ratio."""
    if min(height, width) < 1:
        raise ValueError(f"cannot resize to {height}x{width}")

    def resize_batch(batch: pa.RecordBatch) -> dict:
        return {
            "image": [
                array_to_image(resample.resize(image, height, width))
                for image in images_to_arrays(batch["image"])
            ]
        }

    return map_batches(
        images_df.filter(is_valid_image()), resize_batch, f"image {IMAGE_TYPE}"
    )


def shrink_images(images_df: DataFrame, height: int, width: int) -> DataFrame:
    """Downsample only axes above the target size. Resizing the result to that size equals resizing the original."""

    def shrink_batch(batch: pa.RecordBatch) -> dict:
        images = images_to_arrays(batch["image"])
        return {
            "image": [
                array_to_image(
                    resample.resize(image, *map(min, image.shape, (height, width)))
                )
                for image in images
            ]
        }

    return map_batches(
        images_df.filter(is_valid_image()), shrink_batch, f"image {IMAGE_TYPE}"
    )


def rescale_pixels(images_df: DataFrame, factor: float = 1 / 255) -> DataFrame:
    """Replace ``image`` with ``height``, ``width`` and ``pixels``, which holds each byte multiplied by ``factor``."""
    lookup_table = (np.arange(256) * factor).astype(np.float32)

    def rescale_batch(batch: pa.RecordBatch) -> dict:
        return {
            "pixels": [
                lookup_table[image.ravel()]
                for image in images_to_arrays(batch["image"])
            ]
        }

    with_size_df = images_df.filter(is_valid_image()).withColumns(
        {"height": col("image.height"), "width": col("image.width")}
    )
    return map_batches(
        with_size_df, rescale_batch, "pixels array<float>", drop=["image"]
    )


def flip_images(images_df: DataFrame, condition: ColumnOrName) -> DataFrame:
    """Flip images horizontally where ``condition`` is true, and add a ``flipped`` flag."""

    def flip_batch(batch: pa.RecordBatch) -> dict:
        pairs = zip(images_to_arrays(batch["image"]), batch["flipped"].to_pylist())
        return {
            "image": [
                array_to_image(image[:, ::-1] if flipped else image)
                for image, flipped in pairs
            ]
        }

    flagged_df = images_df.filter(is_valid_image()).withColumn(
        "flipped", coalesce(to_column(condition), lit(False))
    )
    return map_batches(flagged_df, flip_batch, f"image {IMAGE_TYPE}")


def warp_images(images_df: DataFrame, warp: Warp) -> DataFrame:
    """Resample each image once with bilinear interpolation and edge padding, and add the result's ``moments``."""

    def warp_batch(batch: pa.RecordBatch) -> dict:
        columns = {"image": [], "moments": []}
        for pixels in map(
            resample.warp, images_to_arrays(batch["image"]), get_warp_settings(batch)
        ):
            columns["moments"].append(_compute_moments(pixels))
            columns["image"].append(array_to_image((pixels + 0.5).astype(np.uint8)))
        return columns

    with_warp_df = images_df.filter(is_valid_image()).withColumn(
        WARP_COLUMN, warp.settings()
    )
    return map_batches(
        with_warp_df, warp_batch, f"image {IMAGE_TYPE}, moments {MOMENTS_TYPE}"
    )


def rotate_images(images_df: DataFrame, degrees: ColumnOrName) -> DataFrame:
    """Rotate images about their centre."""
    return warp_images(images_df, Warp(rotation=degrees))


def shift_images(
    images_df: DataFrame, shift_rows: ColumnOrName, shift_cols: ColumnOrName
) -> DataFrame:
    """Translate images by fractions of their height and width."""
    return warp_images(images_df, Warp(shift_rows=shift_rows, shift_cols=shift_cols))


def shear_images(images_df: DataFrame, degrees: ColumnOrName) -> DataFrame:
    """Shear images about their centre."""
    return warp_images(images_df, Warp(shear=degrees))


def zoom_images(
    images_df: DataFrame, zoom_rows: ColumnOrName, zoom_cols: ColumnOrName
) -> DataFrame:
    """Scale each axis about the centre; factors above 1 shrink the content."""
    return warp_images(images_df, Warp(zoom_rows=zoom_rows, zoom_cols=zoom_cols))


def add_augmentation_params(
    df: DataFrame,
    id_col: str,
    epoch: ColumnOrName,
    seed: int = SEED,
    augmentation: Augmentation = Augmentation(),
) -> DataFrame:
    """Add the seven warp parameters sampled for each image and epoch."""
    return df.withColumns(augmentation.draw(seed, to_column(epoch), id_col))


def augment_images(
    images_df: DataFrame,
    id_col: str,
    epoch: int,
    seed: int = SEED,
    augmentation: Augmentation = Augmentation(),
) -> DataFrame:
    """Return one randomly augmented version of each image for the epoch, along with the parameters used."""
    return warp_images(
        add_augmentation_params(images_df, id_col, lit(epoch), seed, augmentation),
        ROW_WARP,
    ).drop("moments")


def to_tensors(
    images_df: DataFrame, size: int = IMAGE_SIZE, warp: Warp | None = None
) -> DataFrame:
    """Replace ``image`` with the model input (resized, warped without rounding, and rescaled) and its ``moments``.

    ``tensor`` holds size x size x 3 little-endian float32 values.
    """

    def convert_batch(batch: pa.RecordBatch) -> dict:
        columns = {"tensor": [], "moments": []}
        for image, settings in zip(
            images_to_arrays(batch["image"]), get_warp_settings(batch)
        ):
            tensor = resample.to_tensor(image, size, settings, np.float64)
            columns["moments"].append(_compute_moments(tensor))
            columns["tensor"].append(tensor.astype("<f4").tobytes())
        return columns

    valid_df = images_df.filter(is_valid_image())
    input_df = valid_df.withColumn(WARP_COLUMN, warp.settings()) if warp else valid_df
    return map_batches(
        input_df,
        convert_batch,
        f"tensor binary, moments {MOMENTS_TYPE}",
        ["image"],
        get_image_batch_size(size),
    )


def _compute_moments(pixels: np.ndarray) -> tuple[float, float, float, float]:
    row_sums = pixels.reshape(len(pixels), -1).sum(axis=1)
    column_sums = pixels.sum(axis=0)
    first_moments = (
        sums @ np.arange(1, len(sums) + 1)
        for sums in (row_sums, column_sums.sum(axis=1))
    )
    return row_sums.sum(), column_sums[:, 0].sum(), *first_moments
