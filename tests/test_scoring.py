"""Tests for scoring with the stored model against the reference implementation, and for model persistence."""

from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import reverse

from smearlab.kernels.architecture import Architecture
from smearlab.ml.model import CellClassifierModel
from smearlab.sources.tables import read_table
from tests.pictures import reference_resize, reference_score
from tests.support import load_valid_images, load_model_weights


@cache
def plain_scores(folder):
    tensors = load_model_weights(folder)
    return {
        key: (label, reference_score(tensors, reference_resize(image, 64, 64)))
        for key, (label, image) in load_valid_images(folder).items()
    }


def cells(labelled_scores):
    counts = Counter((label, score > 0.5) for label, score in labelled_scores)
    return {
        "tn": counts[0, False],
        "fp": counts[0, True],
        "fn": counts[1, False],
        "tp": counts[1, True],
    }


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda df: df.filter("tensor != 'bn2/mean'"), "bn2/mean is missing"),
        (
            lambda df: df.union(df.filter("tensor = 'output/bias'")),
            "output/bias is repeated",
        ),
        (
            lambda df: df.withColumn("shape", reverse("shape")),
            "conv1/kernel is misshapen",
        ),
        (
            lambda df: df.withColumn("weights", F.slice("weights", 1, 20_000)),
            "conv3/kernel is misshapen",
        ),
    ],
)
def test_from_table_rejects_invalid_tensors(spark, tiny_dir, spoil, complaint):
    with pytest.raises(ValueError, match=complaint):
        CellClassifierModel.from_table(
            spoil(read_table(spark, tiny_dir, "model_weights")), Architecture(64)
        )


def test_load_returns_latest_save_and_ignores_partial_save(spark, tmp_path):
    for architecture in (Architecture(8, (2,), 3), Architecture(12, (2, 3), 4, 0.3)):
        weights = architecture.initial_weights(5)
        weights[:3] = (-0.0, 1e-42, np.inf)
        CellClassifierModel(architecture, weights).write().overwrite().save(
            str(tmp_path)
        )
    # Simulate an interrupted save.
    (tmp_path / "data" / "_staging" / "0").mkdir()
    (tmp_path / "data" / "_staging" / "0" / "part-0.parquet").write_bytes(b"PAR1")
    with pytest.raises(FileExistsError):
        CellClassifierModel(architecture, weights * 2).save(str(tmp_path))

    loaded = CellClassifierModel.load(str(tmp_path))
    assert loaded.architecture == architecture
    assert loaded.weights.tobytes() == weights.tobytes()
    with pytest.raises(FileNotFoundError):
        CellClassifierModel.load(f"{tmp_path}/elsewhere")
