"""Schemas and readers for the lab's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smearlab.functions.images import IMAGE_TYPE

SCHEMAS = {
    "image_files": "file_path string, slide_id bigint, modified_at timestamp, content binary",
    "image_manifest": "image_id bigint, image_path string, label int, slide_id bigint",
    "image_pixels": f"image_id bigint, label int, image {IMAGE_TYPE}",
    "warp_settings": (
        "warp_id bigint, image_id bigint, rotation double, shift_rows double, shift_cols double, shear double, "
        "zoom_rows double, zoom_cols double, flip boolean"
    ),
    "outside_scores": "image_id bigint, score double, scored_at timestamp",
    "train_runs": (
        "run_id bigint, started_at timestamp, finished_at timestamp, image_size int, conv_filters array<int>, "
        "dense_units int, dropout_rate double, batch_size int, learning_rate double"
    ),
    "run_history": (
        "run_id bigint, epoch int, train_loss double, train_accuracy double, train_precision double, "
        "train_recall double, train_auc double, val_loss double, val_accuracy double, val_precision double, "
        "val_recall double, val_auc double, elapsed_s double, logged_at timestamp"
    ),
    "run_scores": "run_id bigint, image_id bigint, label int, score double, scored_at timestamp",
    "epoch_scores": "run_id bigint, epoch int, subset string, image_id bigint, label int, score double",
    "model_weights": "tensor string, shape array<int>, weights array<float>",
    "class_names": "class_name string, label int",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir`` using the named table's schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(input_dir)
    )
