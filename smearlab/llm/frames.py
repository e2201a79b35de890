"""Shared DataFrame helpers for the text operators: keys, size-checked broadcast joins and bounded sampling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    create_map,
    expr,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from smearlab.operators.joins import is_small

MAX_CLASSES = 256
SIEVE_WORDS = 2**19


def document_key() -> Column:
    """Return a key that distinguishes documents even with duplicate or null IDs. Structs with null fields compare equal."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does no subexpression elimination in array functions."""
    return transform(array(value), lambda bound: func(bound))[0]


def uniform_draw(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def join_on_hash(
    df: DataFrame, lookup_df: DataFrame, hash_col: str, how: str = "inner"
) -> DataFrame:
    """Inner or semi join to a materialized lookup table on a 64-bit hash, where most rows of ``df`` have no match.

    If the table is too large to broadcast, a Bloom filter of ``SIEVE_WORDS`` words prunes those rows before the shuffle.
    """
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), hash_col, how)
    return _apply_bloom_filter(df, lookup_df, hash_col).join(lookup_df, hash_col, how)


def count_on_hash(df: DataFrame, lookup_df: DataFrame, hash_col: str) -> DataFrame:
    """Return the row ``count`` for each 64-bit hash in the materialized lookup table that occurs in ``df``.

    Map-side aggregation means each task shuffles one row per hash, however skewed the data is.
    """
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), hash_col, "semi").groupBy(hash_col).count()
    return (
        _apply_bloom_filter(df, lookup_df, hash_col)
        .groupBy(hash_col)
        .count()
        .join(lookup_df, hash_col, "semi")
    )


def _apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, hash_col: str
) -> DataFrame:
    """Keep all rows whose hash is in the lookup table, plus a few Bloom filter false positives."""
    word_index = pmod(hash_col, lit(SIEVE_WORDS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("sieve_slot")).agg(
        bit_or(bitmask).alias("sieve_bits")
    )
    may_match = (word_index == col("sieve_slot")) & (
        col("sieve_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_filter), may_match, "semi")


def sample_per_class(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows per non-null label, selected by a hash of the whole row.

    Each class is downsampled to roughly that size map-side, so a majority class is never shuffled in full.
    Raises ValueError if there are more than ``MAX_CLASSES`` labels.
    """
    labelled = df.filter(col(label_col).isNotNull())
    class_counts = (
        labelled.groupBy(label_col)
        .count()
        .orderBy(label_col)
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} distinct values")
    if not class_counts:
        return labelled
    fractions = create_map(
        *(
            lit(item)
            for label, count in class_counts
            for item in (label, (1.1 * size + 50) / count)
        )
    )
    sample_key = uniform_draw(*df.columns)
    rank_col = unique_column_name(df, "rank")
    sampled = labelled.filter(sample_key < fractions[col(label_col)]).distinct()
    ranked = sampled.withColumn(
        rank_col, row_number().over(Window.partitionBy(label_col).orderBy(sample_key))
    )
    return ranked.filter(col(rank_col) <= size).drop(rank_col)
