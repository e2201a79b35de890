"""Class statistics, split and batch queries on ``image_manifest``, the labelled image archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smearlab.constants import POSITIVE, SEED, TEST_FRACTION, TRAINING, VALIDATION
from smearlab.operators import classes, pixels, splits
from smearlab.sources.outputs import OutputTable
from smearlab.sources.tables import read_table
from smearlab.sources.workspace import make_unique_path

# Paths may be duplicated, so image_id is the tiebreaker.
FILE_ORDER = ("image_path", "image_id")


def filter_label(
    spark: SparkSession, data_dir: str, label: int = POSITIVE
) -> DataFrame:
    """Return the images with the given label."""
    return classes.filter_label(_read_manifest(spark, data_dir), label)


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, positive (infected), negative (uninfected) and unlabelled image counts."""
    return classes.dataset_counts(_read_manifest(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class name, image count and proportion of images for each label."""
    return classes.class_distribution(
        _read_manifest(spark, data_dir), read_table(spark, data_dir, "class_names")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights."""
    return classes.class_weights(_read_manifest(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the first 20% of each class, in file order, for validation."""
    return split_manifest(spark, data_dir).select(
        "image_id", "image_path", "label", "subset"
    )


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split into training, validation and test subsets so that model selection and evaluation use different images."""
    split_df = splits.stratified_split(
        _read_manifest(spark, data_dir), FILE_ORDER, test=TEST_FRACTION
    )
    return split_df.select("image_id", "label", "subset")


def shuffled_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Hold out a seeded random 20% of each class for validation."""
    return splits.shuffled_split(
        _read_manifest(spark, data_dir).select("image_id", "label"),
        "image_id",
        seed=seed,
    )


def select_subset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    subset: str = VALIDATION,
) -> DataFrame:
    """Write the split partitioned by subset, then read one subset back using partition pruning."""
    table = OutputTable(
        spark,
        f"{output or make_unique_path(spark, 'archive')}/split",
        partition_by="subset",
    )
    stored_df = table.replace(split_manifest(spark, data_dir)).read()
    return splits.select_subset(stored_df, subset).drop("subset")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, class balance and steps per epoch of the training and validation subsets."""
    return splits.split_summary(_read_manifest(spark, data_dir))


def attach_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training images with class weights computed over all labelled images."""
    split_df = split_manifest(spark, data_dir)
    return classes.attach_weights(
        splits.select_subset(split_df, TRAINING), split_df
    ).select("image_id", "label", "weight")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the images in each subset to numbered batches in file order."""
    batched_df = splits.assign_batches(
        split_manifest(spark, data_dir), FILE_ORDER, by=["subset"]
    )
    return batched_df.select("image_id", "subset", "position", "batch_id")


def epoch_order(spark: SparkSession, data_dir: str, epochs: int = 3) -> DataFrame:
    """Assign positions and batches per epoch. Training images are reshuffled; validation images stay in file order."""
    return splits.assign_epoch_batches(
        split_manifest(spark, data_dir), "image_id", FILE_ORDER, epochs
    )


def augmentation_params(
    spark: SparkSession, data_dir: str, epochs: int = 2
) -> DataFrame:
    """Generate random augmentation parameters for each image and epoch."""
    image_epochs_df = splits.replicate_per_epoch(
        _read_manifest(spark, data_dir).select("image_id"), epochs
    )
    return pixels.add_augmentation_params(image_epochs_df, "image_id", "epoch")


def split_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled images with all manifest columns plus ``subset``."""
    return splits.stratified_split(_read_manifest(spark, data_dir), FILE_ORDER)


def _read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_manifest")
