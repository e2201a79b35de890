"""Class counts, class weights and class name lookups for any DataFrame with a ``label`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from smearlab.constants import CLASS_NAMES, LABELS, NEGATIVE, POSITIVE


def filter_label(df: DataFrame, label: int) -> DataFrame:
    """Return the rows with the given label."""
    return df.filter(col("label") == label)


def dataset_counts(df: DataFrame) -> DataFrame:
    """Return one row with the total, positive, negative and unlabelled (null or unexpected label) row counts."""
    counts_df = df.agg(
        F.count("*").alias("total"),
        count_if(col("label") == POSITIVE).alias("positives"),
        count_if(col("label") == NEGATIVE).alias("negatives"),
    )
    return counts_df.withColumn(
        "unlabelled", col("total") - col("positives") - col("negatives")
    )


def balanced_weight(class_count: Column, total_count: Column) -> Column:
    """Return the per-row weight that gives a class half of the total weight, or null for an empty class."""
    return try_divide(total_count, len(LABELS) * class_count)


def profile_classes(
    df: DataFrame, class_names: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Compute the row count and balanced weight of both classes in one pass, including empty classes."""
    class_counts = {NEGATIVE: col("negatives"), POSITIVE: col("positives")}
    class_structs = (
        struct(
            lit(label).alias("label"),
            lit(class_names[label]).alias("class_name"),
            count.alias("images"),
        )
        for label, count in class_counts.items()
    )
    profile_df = dataset_counts(df).select(
        inline(array(*class_structs)), sum(class_counts.values()).alias("total_images")
    )
    return profile_df.withColumn(
        "weight", balanced_weight(col("images"), col("total_images"))
    )


def class_weights(df: DataFrame) -> DataFrame:
    """Return the row count and balanced weight of each non-empty class (at most two rows)."""
    return (
        profile_classes(df)
        .filter(col("images") > 0)
        .select("label", "images", "weight")
    )


def attach_weights(df: DataFrame, population_df: DataFrame) -> DataFrame:
    """Add each row's class ``weight``, computed from ``population_df``. The broadcast table has at most two rows."""
    return df.join(
        broadcast(class_weights(population_df).select("label", "weight")),
        "label",
        "left",
    )


def attach_class_names(
    df: DataFrame,
    class_names_df: DataFrame,
    label_column: str = "label",
    name_column: str = "class_name",
) -> DataFrame:
    """Look up the class name for ``label_column``, null if unmatched. No rows are dropped or duplicated."""
    lookup_df = class_names_df.groupBy(col("label").alias(label_column)).agg(
        F.min("class_name").alias(name_column)
    )
    return df.join(lookup_df, label_column, "left")


def class_distribution(df: DataFrame, class_names_df: DataFrame) -> DataFrame:
    """Return the count and share of every observed label, including null and unexpected labels."""
    counts_df = df.groupBy("label").agg(F.count("*").alias("images"))
    share = col("images") / counts_df.agg(F.sum("images")).scalar()
    return attach_class_names(counts_df, class_names_df).select(
        "label", "class_name", "images", share.alias("share")
    )
