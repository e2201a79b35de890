"""Synthetic test images and simple, unoptimized reference implementations of the image operations."""

import math
import struct
import zlib

import numpy as np

from smearlab.sources.tables import SCHEMAS


def generate_cell_image(rng, infected, size=24):
    """Generate a noisy pale disc on a black background, with a purple spot if infected."""
    rows, columns = np.indices((size, size)) - (size - 1) / 2
    image = np.zeros((size, size, 3))
    image[np.hypot(rows, columns) < 0.45 * size] = rng.uniform(
        (170, 130, 140), (210, 160, 180)
    )
    if infected:
        row, column = rng.uniform(-0.15, 0.15, 2) * size
        image[np.hypot(rows - row, columns - column) < 0.15 * size] = (130, 40, 130)
    return (image + rng.normal(0, 3, image.shape)).clip(0, 255).astype(np.uint8)


def to_image_struct(image):
    return (*image.shape, image.tobytes())


def to_image_array(row):
    return np.frombuffer(row["data"], np.uint8).reshape(row["height"], row["width"], 3)


def make_cell_df(spark, count, seed=0):
    """Create a DataFrame of ``count`` cell images, with two in every five infected."""
    rng = np.random.default_rng(seed)
    labels = [int(index % 5 < 2) for index in range(count)]
    rows = [
        (index, label, to_image_struct(generate_cell_image(rng, label, 20 + index % 9)))
        for index, label in enumerate(labels)
    ]
    return spark.createDataFrame(rows, SCHEMAS["image_pixels"])


def encode_png(samples, filters=(0,), palette=None):
    """Encode a height x width x channels (1 to 4) array as an 8-bit PNG, cycling through ``filters`` by scanline."""
    height, width, channels = samples.shape
    padded = np.pad(samples.astype(int), ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    neighbours = np.array([left, up, upper_left])
    paeth = np.choose(
        np.abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
    )
    predictions = [0 * left, left, up, (left + up) // 2, paeth]
    scanlines = b""
    for row in range(height):
        filter_type = filters[row % len(filters)]
        scanlines += (
            bytes([filter_type])
            + (samples[row] - predictions[filter_type][row]).astype(np.uint8).tobytes()
        )
    colour_type = {1: 0, 2: 4, 3: 2, 4: 6}[channels] if palette is None else 3
    compressed = zlib.compress(scanlines)
    chunks = [
        (b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0))
    ]
    chunks += [] if palette is None else [(b"PLTE", palette.tobytes())]
    chunks += [(b"IDAT", compressed[:7]), (b"IDAT", compressed[7:]), (b"IEND", b"")]
    return encode_png_chunks(chunks)


def encode_png_chunks(chunks):
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
        for chunk_type, body in chunks
    )


def write_tree(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def write_cell_images(root, class_counts, seed=0):
    rng = np.random.default_rng(seed)
    files = {
        f"{class_name}/cell_{index:04d}.png": encode_png(
            generate_cell_image(rng, class_name == "Parasitized")
        )
        for class_name, count in class_counts.items()
        for index in range(count)
    }
    return write_tree(root, files)


def reference_resize(image, height, width):
    rows = [(2 * row + 1) * image.shape[0] // (2 * height) for row in range(height)]
    columns = [
        (2 * column + 1) * image.shape[1] // (2 * width) for column in range(width)
    ]
    return image[np.ix_(rows, columns)]


def reference_warp(image, settings):
    """Apply an affine warp with bilinear interpolation, followed by an optional horizontal flip."""

    def get_setting(name, default=0.0):
        value = settings.get(name)
        return value if value is not None and math.isfinite(value) else default

    height, width, _ = image.shape
    r, c = (
        np.indices((height, width))
        - np.array([height - 1, width - 1])[:, None, None] / 2
    )
    rotation = math.radians(get_setting("rotation"))
    shear = math.radians(get_setting("shear"))
    u = (
        get_setting("zoom_rows", 1) * r
        - get_setting("zoom_cols", 1) * c * math.sin(shear)
        + get_setting("shift_rows") * height
    )
    v = (
        get_setting("zoom_cols", 1) * c * math.cos(shear)
        + get_setting("shift_cols") * width
    )
    y = np.clip(
        u * math.cos(rotation) - v * math.sin(rotation) + (height - 1) / 2,
        0,
        height - 1,
    )
    x = np.clip(
        u * math.sin(rotation) + v * math.cos(rotation) + (width - 1) / 2, 0, width - 1
    )
    result = sum(
        image[row.astype(int), column.astype(int)]
        * (row_weight * column_weight)[..., None]
        for row, row_weight in ((np.floor(y), 1 - y % 1), (np.ceil(y), y % 1))
        for column, column_weight in ((np.floor(x), 1 - x % 1), (np.ceil(x), x % 1))
    )
    return result[:, ::-1] if settings.get("flip") else result


def reference_score(tensors, pixels):
    """Run a float64 forward pass on one image, which must match the model's input size and have values up to 255."""
    x, block = pixels / 255, 1
    while f"conv{block}/kernel" in tensors:
        height, width, kernel = (
            x.shape[0] - 2,
            x.shape[1] - 2,
            tensors[f"conv{block}/kernel"].astype(float),
        )
        x = sum(
            x[i : i + height, j : j + width] @ kernel[i, j]
            for i in range(3)
            for j in range(3)
        )
        x = np.maximum(x + tensors[f"conv{block}/bias"], 0)
        gamma, beta, mean, variance = (
            tensors[f"bn{block}/{name}"]
            for name in ("gamma", "beta", "mean", "variance")
        )
        x = gamma * (x - mean) / np.sqrt(variance + 0.001) + beta
        rows, columns = height // 2, width // 2
        x = (
            x[: 2 * rows, : 2 * columns]
            .reshape(rows, 2, columns, 2, -1)
            .max(axis=(1, 3))
        )
        block = block + 1
    hidden = np.maximum(
        x.ravel() @ tensors["dense1/kernel"] + tensors["dense1/bias"], 0
    )
    return 1 / (
        1 + math.exp(-(hidden @ tensors["output/kernel"] + tensors["output/bias"])[0])
    )
