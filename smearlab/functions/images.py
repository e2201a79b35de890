"""Expressions for the ``image`` column and for warp settings.

An image is a struct of height, width, channels and data, where data holds unsigned RGB bytes in row-major (HWC) order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, lit, nvl

from smearlab.functions.numbers import ColumnOrName, to_column, finite_or_null, uniform
from smearlab.kernels.architecture import CHANNELS

IMAGE_TYPE = "struct<height: int, width: int, channels: int, data: binary>"


def is_valid_image() -> Column:
    """Check that the image has positive dimensions, three channels and a data length that matches its shape."""
    return expr(
        f"image.height > 0 AND image.width > 0 AND image.channels = {CHANNELS} "
        f"AND octet_length(image.data) / {CHANNELS} = bigint(image.height) * image.width"
    )


@dataclass(frozen=True)
class Warp:
    """Columns that define a per-row affine warp. Missing, null or non-finite settings default to the identity.

    Rotation and shear are in degrees; shifts are fractions of the height or width. A zoom above 1 shrinks the content.
    """

    rotation: ColumnOrName | None = None
    shift_rows: ColumnOrName | None = None
    shift_cols: ColumnOrName | None = None
    shear: ColumnOrName | None = None
    zoom_rows: ColumnOrName | None = None
    zoom_cols: ColumnOrName | None = None
    flip: ColumnOrName | None = None

    def settings(self) -> Column:
        """Return the seven settings as one array of finite doubles."""
        provided = {
            name: value for name, value in vars(self).items() if value is not None
        }
        finite = {
            name: finite_or_null(to_column(value).cast("double"))
            for name, value in provided.items()
        }
        return array(
            *(
                nvl(finite.get(name, lit(None)), lit(value))
                for name, value in _IDENTITY_WARP.items()
            )
        )


_IDENTITY_WARP = {
    field.name: 1.0 if field.name.startswith("zoom") else 0.0 for field in fields(Warp)
}
WARP_SETTINGS = tuple(_IDENTITY_WARP)

# A warp that reads each setting from the column of the same name.
ROW_WARP = Warp(*WARP_SETTINGS)


@dataclass(frozen=True)
class Augmentation:
    """Maximum deviation of each random setting from the identity, in the units of :class:`Warp`."""

    rotation: float = 20.0
    shift_rows: float = 0.2
    shift_cols: float = 0.2
    shear: float = 0.2
    zoom: float = 0.15
    flip: bool = True

    def __post_init__(self) -> None:
        if (
            not all(0 <= limit < math.inf for limit in vars(self).values())
            or self.zoom >= 1
        ):
            raise ValueError(
                "augmentation ranges must be finite and not negative, and the zoom must be below 1"
            )

    def draw(
        self, seed: int, epoch: Column, image_id: ColumnOrName
    ) -> dict[str, Column]:
        """Sample independent, uniform settings that depend only on the seed, epoch and image ID."""
        keys = (epoch.cast("long"), to_column(image_id))
        samples = {name: uniform(seed, name, *keys) for name in WARP_SETTINGS}
        return {
            "rotation": samples["rotation"] * self.rotation,
            "shift_rows": samples["shift_rows"] * self.shift_rows,
            "shift_cols": samples["shift_cols"] * self.shift_cols,
            "shear": samples["shear"] * self.shear,
            "zoom_rows": 1 + samples["zoom_rows"] * self.zoom,
            "zoom_cols": 1 + samples["zoom_cols"] * self.zoom,
            "flip": (samples["flip"] < 0) & self.flip,
        }
