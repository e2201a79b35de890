"""Process Arrow batches with NumPy, for pixel operations that have no built-in Spark expression."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smearlab.kernels.architecture import CHANNELS
from smearlab.kernels.resample import Size, get_height_width

# Spark limits the byte size of input batches, but decoding or resizing can make a row 100 times larger.
MAX_BATCH_ROWS = 64
MAX_BATCH_PIXELS = 2**17
BYTES_PER_PARTITION = 2**24
IMAGES_PER_TASK = 20_000
MAX_TASKS = 2**19

# Internal column that passes warp settings to a task; always dropped from the output.
WARP_COLUMN = "_warp"


def get_num_partitions(
    spark: SparkSession, num_rows: int, rows_per_task: int = IMAGES_PER_TASK
) -> int:
    """Return the shuffle partition count for compute-heavy rows, which AQE would coalesce by byte size alone."""
    return max(
        spark.sparkContext.defaultParallelism,
        min(math.ceil(num_rows / rows_per_task), MAX_TASKS),
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a stream or a scan with too few splits across all cores; larger scans are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if df.isStreaming or df.rdd.getNumPartitions() <= cores
        else df
    )


def get_image_batch_size(size: Size) -> int:
    """Return how many images of this size to convert to floats at once without overflowing the CPU cache."""
    return max(1, MAX_BATCH_PIXELS // math.prod(get_height_width(size)))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Sequence | pa.Array]],
    added_schema: str,
    drop: Sequence[str] = (),
    rows_per_call: int = MAX_BATCH_ROWS,
    get_splits: Callable[[pa.RecordBatch], Iterable[int]] = lambda batch: (),
) -> DataFrame:
    """Apply ``func`` to each chunk of rows, adding or replacing the columns declared in ``added_schema``.

    Columns in ``drop`` are passed to ``func`` but omitted from the output. ``get_splits`` returns additional row
    offsets within a batch at which a new chunk must start.
    """
    new_fields = StructType.fromDDL(added_schema)
    new_types = to_arrow_schema(new_fields)
    keep_cols = [
        name
        for name in df.columns
        if name not in (*drop, WARP_COLUMN, *new_fields.names)
    ]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                sorted(
                    {
                        *range(0, len(batch), rows_per_call),
                        *get_splits(batch),
                        len(batch),
                    }
                )
            ):
                chunk = batch[start:end]
                values = func(chunk)
                new_arrays = [
                    pa.array(values[field.name], field.type) for field in new_types
                ]
                yield pa.record_batch(
                    [*chunk.select(keep_cols).columns, *new_arrays],
                    [*keep_cols, *new_types.names],
                )

    return df.mapInArrow(
        map_partition,
        StructType([*(df.schema[name] for name in keep_cols), *new_fields]),
    )


@contextmanager
def distribute(
    spark: SparkSession, table: pa.Table, schema: str
) -> Iterator[DataFrame]:
    """Yield a local table, bounded by the model size, as a DataFrame backed by a broadcast destroyed on exit."""
    bc_table = spark.sparkContext.broadcast(
        table.cast(to_arrow_schema(StructType.fromDDL(schema)))
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in batch["id"].to_pylist():
                yield from bc_table.value.take([row_index]).to_batches()

    try:
        yield spark.range(
            len(table), numPartitions=1 + table.nbytes // BYTES_PER_PARTITION
        ).mapInArrow(fetch, schema)
    finally:
        bc_table.destroy()


def images_to_arrays(images: pa.StructArray) -> list[np.ndarray | None]:
    """Convert images to height x width x 3 arrays, preserving nulls. Non-null images must be valid."""
    return [
        image
        and np.frombuffer(image["data"], np.uint8).reshape(
            image["height"], image["width"], CHANNELS
        )
        for image in images.to_pylist()
    ]


def array_to_image(pixels: np.ndarray) -> tuple:
    """Convert a height x width x 3 byte array to an image column value."""
    return (*pixels.shape, pixels.tobytes())


def get_warp_settings(batch: pa.RecordBatch) -> list[list[float] | None]:
    """Return each row's warp settings, or None for every row if the batch has no warp column."""
    return (
        batch[WARP_COLUMN].to_pylist()
        if WARP_COLUMN in batch.column_names
        else [None] * batch.num_rows
    )
