"""Tests for training: convergence, determinism under any partitioning, exact resumption and input validation."""

import math
import threading
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from smearlab.kernels.architecture import Architecture
from smearlab.ml.model import CellClassifierModel
from smearlab.operators.roc import evaluate
from smearlab.operators.splits import select_subset, split_images
from smearlab.sources.tables import read_table
from smearlab.sources.workspace import materialize
from tests.pictures import make_cell_df
from tests.support import collect_rows

SMALL_CONFIG = {
    "image_size": 16,
    "conv_filters": (16, 32),
    "dense_units": 64,
    "batch_size": 16,
    "learning_rate": 0.003,
}
SMALL_CONFIG |= {"replicas": 2}


@pytest.fixture(scope="module")
def split(spark):
    return split_images(make_cell_df(spark, 300), "image_id").persist()


def collect_metrics(history_df):
    return collect_rows(
        history_df.drop("attempt", "elapsed_s", "logged_at").orderBy("epoch")
    )


@pytest.fixture(scope="module")
def thousand_dir(spark, large_dir, tmp_path_factory):
    """Write a dataset with just over 1,000 training images, which must still be enough to train a usable model."""
    output_dir = str(tmp_path_factory.mktemp("thousand"))
    images_df = (
        read_table(spark, large_dir, "image_pixels").orderBy("image_id").limit(1320)
    )
    images_df.write.parquet(f"{output_dir}/image_pixels.parquet")
    read_table(spark, large_dir, "model_weights").write.parquet(
        f"{output_dir}/model_weights.parquet"
    )
    assert (
        1000
        <= select_subset(split_images(images_df, "image_id"), "training").count()
        < 1025
    )
    return output_dir


@pytest.mark.parametrize(("image_size", "together"), [(64, 32), (224, 16), (512, 4)])
def test_large_images_are_batched_to_amortize_dense_kernel_reads(
    spark, monkeypatch, image_size, together
):
    architecture = Architecture(image_size, (1,), 1)
    monkeypatch.setattr(
        "smearlab.ml.model.Scorer",
        lambda *_: lambda tensors: [len(tensors)] * len(tensors),
    )
    model = CellClassifierModel(architecture, architecture.initial_weights(1))
    assert [
        row.score for row in model.score(make_cell_df(spark, 32).coalesce(1)).collect()
    ] == [together] * 32
