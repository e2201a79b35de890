"""Vectorised token hashing for Arrow text batches, using NumPy to avoid creating a Python object per token."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Process texts in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 2**18
ROW_OVERHEAD_BYTES = 64
SMALL_BATCH_BYTES = 2**22

# Byte class lookup tables. A token is a run of bytes of the same class; class 0 marks delimiters.
WHITE_SPACE = b" \t\n\v\f\r"
NON_WHITESPACE_BYTE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
WORD_BYTE_CLASSES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
WORD_AND_PUNCT_BYTE_CLASSES = bytes(
    is_non_space + is_word
    for is_non_space, is_word in zip(NON_WHITESPACE_BYTE_CLASSES, WORD_BYTE_CLASSES)
)

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the size of Arrow batches sent to Python, since several copies of each are held off-heap."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``SLICE_BYTES`` each. An oversized text is never split."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    return pairwise([0, *boundaries.tolist(), len(texts)])


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of texts and any extra columns. Null texts become empty."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        arrays = (columns[0].fill_null(""), *columns[1:])
        return pa.concat_arrays(
            [
                func(*(array[start:end] for array in arrays))
                for start, end in slice_bounds(arrays[0])
            ]
        )

    return arrow_udf(apply_in_slices, return_type)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split flat values into a list array with the given list sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key differs from its previous value."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def hash_tokens(
    texts: pa.Array, byte_classes: bytes, max_bytes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all tokens in order, with A-Z lower-cased, and the token count of each text.

    If ``max_bytes`` is set, only a prefix of at most that many bytes (the token's stem) is hashed.
    """
    data, offsets = utf8_bytes(texts)
    classes = np.frombuffer(data.translate(byte_classes) + b"\0", np.uint8)
    is_boundary = run_starts(classes)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(classes[boundaries])
    starts = boundaries[token_runs]
    lengths = (boundaries[token_runs + 1] - starts).clip(0, max_bytes)

    # Read tokens in 8-byte chunks. Later chunks are mixed with their offset and added to the first chunk's hash.
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", data.lower() + bytes(8), strides=(1,)
    )
    hashes = splitmix64(
        uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_tokens = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_tokens] - 1) // 8
    token_indices = np.repeat(long_tokens, extra_chunk_counts)
    chunk_offsets = 8 * (segment_positions(extra_chunk_counts) + 1)
    chunks = (
        uint64_view[starts[token_indices] + chunk_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[token_indices] - chunk_offsets, 8)]
    )
    np.add.at(
        hashes,
        token_indices,
        splitmix64(splitmix64(chunks) + chunk_offsets.view(np.uint64)),
    )
    return splitmix64(hashes), np.diff(np.searchsorted(starts, offsets))
