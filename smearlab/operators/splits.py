"""Exact stratified splits, per-epoch shuffling and batch assignment."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from smearlab.constants import (
    BATCH_SIZE,
    NEGATIVE,
    POSITIVE,
    SEED,
    SUBSETS,
    TEST,
    TRAINING,
    VALIDATION,
    VALIDATION_FRACTION,
)
from smearlab.functions.images import is_valid_image
from smearlab.functions.numbers import ColumnOrName, random_key
from smearlab.functions.scores import is_labelled
from smearlab.operators.classes import dataset_counts
from smearlab.operators.ordering import SortRanges, add_row_numbers, sort_key


def build_subset_expr(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    validation: float = VALIDATION_FRACTION,
    test: float = 0.0,
) -> Column:
    """Build a column expression that assigns each labelled row to a subset.

    Within each class, sorted by the unique key ``order_by``, the first ``validation`` fraction goes to validation, the
    next ``test`` fraction to test, and the rest to training. The validation and test sizes are floored independently.
    Only their boundary keys are looked up, so the expression applies to wide rows without a sort, join or shuffle.
    """
    fractions = {VALIDATION: _to_fraction(validation), TEST: _to_fraction(test)}
    if min(fractions.values()) < 0 or sum(fractions.values()) > 1:
        raise ValueError("shares must not be negative, nor add up to more than 1")
    df = df.filter(is_labelled())
    counts = dataset_counts(df).first()
    boundary_ranks = {}
    for label, class_size in (
        (NEGATIVE, counts.negatives),
        (POSITIVE, counts.positives),
    ):
        rank = 0
        for subset, fraction in fractions.items():
            if subset_size := math.floor(fraction * class_size):
                rank += subset_size
                boundary_ranks[label, rank] = subset
    boundary_keys = SortRanges(df, ["label"], order_by, counts.total).keys_at(
        df, boundary_ranks
    )
    when_exprs = []
    for (label, rank), subset in boundary_ranks.items():
        upper_bound = sort_key([lit(value) for value in boundary_keys[label, rank]])
        when_exprs.append(
            when((col("label") == label) & (sort_key(order_by) <= upper_bound), subset)
        )
    return coalesce(*when_exprs, lit(TRAINING))


def stratified_split(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    validation: float = VALIDATION_FRACTION,
    test: float = 0.0,
) -> DataFrame:
    """Return the labelled rows with a ``subset`` column; see :func:`build_subset_expr`."""
    return df.filter(is_labelled()).withColumn(
        "subset", build_subset_expr(df, order_by, validation, test)
    )


def shuffled_split(
    df: DataFrame,
    id_column: str,
    validation: float = VALIDATION_FRACTION,
    test: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Return a seeded random split with the same exact subset sizes as :func:`stratified_split`."""
    return stratified_split(
        df, [random_key(seed, "split", id_column), id_column], validation, test
    )


def split_images(
    images_df: DataFrame,
    id_column: str,
    validation: float = VALIDATION_FRACTION,
    test: float = 0.0,
) -> DataFrame:
    """Split the valid, labelled images in ID order.

    Validating an image requires reading it, so the valid IDs are cached while the subset boundaries are computed.
    """
    valid_df = images_df.filter(is_valid_image() & is_labelled())
    ids_df = valid_df.select(id_column, "label").persist()
    try:
        return valid_df.withColumn(
            "subset", build_subset_expr(ids_df, [id_column], validation, test)
        )
    finally:
        ids_df.unpersist()


def select_subset(df: DataFrame, subset: str) -> DataFrame:
    """Filter to one subset. An unknown name raises ``ValueError`` rather than returning an empty result."""
    if subset not in SUBSETS:
        raise ValueError(f"unknown subset {subset!r}; choose from {', '.join(SUBSETS)}")
    return df.filter(col("subset") == subset)


def split_summary(
    df: DataFrame, validation: float = VALIDATION_FRACTION, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute the size, class balance and steps per epoch of both subsets from class counts, without sorting."""
    fraction = _to_fraction(validation)
    classes = ("positives", "negatives")
    val_counts = {
        name: _integer_divide(col(name) * fraction.numerator, fraction.denominator)
        for name in classes
    }
    subset_counts = {
        VALIDATION: val_counts,
        TRAINING: {name: col(name) - val_counts[name] for name in classes},
    }
    subset_structs = (
        struct(
            lit(subset).alias("subset"),
            *(count.alias(name) for name, count in class_counts.items()),
        )
        for subset, class_counts in subset_counts.items()
    )
    image_count = col("positives") + col("negatives")
    steps = _integer_divide(image_count + (batch_size - 1), batch_size)
    subsets_df = dataset_counts(df).select(inline(array(*subset_structs)))
    return subsets_df.select(
        "subset", image_count.alias("images"), *classes, steps.alias("steps")
    )


def assign_batches(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add a zero-based ``position`` and ``batch_id`` within each group. Only a group's last batch may be partial."""
    if batch_size < 1:
        raise ValueError(f"batch_size must be positive, not {batch_size}")
    numbered_df = add_row_numbers(df, "position", order_by, by, start=0)
    return numbered_df.withColumn(
        "batch_id", _integer_divide(col("position"), batch_size)
    )


def shuffle_key(seed: int, epoch: Column, id_column: str) -> Column:
    """Return a seeded random sort key that reshuffles the rows for each epoch."""
    return random_key(seed, "order", epoch.cast("long"), id_column)


def replicate_per_epoch(df: DataFrame, epochs: int) -> DataFrame:
    """Replicate each row once per epoch, adding a one-based ``epoch`` column."""
    return df.withColumn("epoch", explode(sequence(lit(1), lit(epochs), lit(1))))


def assign_epoch_batches(
    split_df: DataFrame,
    id_column: str,
    order_by: Sequence[str],
    epochs: int,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Assign positions and batches per epoch. Training rows are reshuffled; the rest are sorted by ``order_by``."""
    is_training = col("subset") == TRAINING
    keyed_df = replicate_per_epoch(split_df, epochs).select(
        "epoch",
        id_column,
        "subset",
        when(is_training, shuffle_key(seed, col("epoch"), id_column)).alias(
            "_shuffled"
        ),
        when(~is_training, sort_key(order_by)).alias("_fixed"),
    )
    batched_df = assign_batches(
        keyed_df, ["_shuffled", "_fixed", id_column], ["epoch", "subset"], batch_size
    )
    return batched_df.drop("_shuffled", "_fixed")


def _to_fraction(value: float) -> Fraction:
    """Convert a float to its intended fraction, e.g. 0.15 to 3/20, to avoid floating-point error."""
    return Fraction(value).limit_denominator(10**6)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
