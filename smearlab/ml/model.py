"""MLlib model for the trained classifier, persisted as a table of tensors."""

from __future__ import annotations

import hashlib
import json
import math
import time
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    forall,
    from_json,
    lit,
    when,
)

from smearlab.batches import (
    WARP_COLUMN,
    distribute,
    get_image_batch_size,
    map_batches,
    images_to_arrays,
    get_warp_settings,
)
from smearlab.functions.images import Warp, is_valid_image
from smearlab.functions.scores import prediction
from smearlab.kernels.architecture import Architecture
from smearlab.kernels.network import Scorer
from smearlab.kernels.resample import to_tensor
from smearlab.sources.outputs import OutputTable
from smearlab.sources.tables import SCHEMAS

_SAVED_SCHEMA = f"{SCHEMAS['model_weights']}, architecture string"

# Each forward pass reads the whole dense kernel, which grows with the input size, so even large images are batched.
_IMAGES_PER_READ = 16
_MAX_INFERENCE_BATCH_PIXELS = 2**20


class CellClassifierModel(Model, MLReadable, MLWritable):
    """Predicts the infection probability of each ``image``. The architecture bounds the weight broadcast's size."""

    def __init__(self, architecture: Architecture, weights: np.ndarray) -> None:
        super().__init__()
        if weights.shape != (architecture.parameter_count,):
            raise ValueError(
                f"{architecture} has {architecture.parameter_count} weights, not {weights.shape}"
            )
        self.architecture = architecture
        self.weights = weights.astype(np.float32, copy=False)
        self._shared: dict[str, Broadcast] = {}

    @property
    def fingerprint(self) -> str:
        """A hash of the input size and weights that identifies which model produced a stored score."""
        return hashlib.sha256(
            repr(self.architecture.sides).encode() + self.weights.tobytes()
        ).hexdigest()[:16]

    @classmethod
    def from_table(
        cls, tensors_df: DataFrame, architecture: Architecture
    ) -> CellClassifierModel:
        """Load a model from ``tensor, shape, weights`` rows, failing on a missing, duplicate or malformed tensor."""
        table = validate_tensors(tensors_df, architecture).toArrow()
        values = dict(zip(table["tensor"].to_pylist(), table["weights"]))
        return cls(
            architecture,
            np.concatenate(
                [values[name].values.to_numpy() for name in architecture.shapes]
            ),
        )

    def to_arrow(self) -> pa.Table:
        """Return one row per tensor, with its values flattened in row-major order."""
        tensors = self.architecture.tensors(self.weights)
        columns = {
            "tensor": list(tensors),
            "shape": [tensor.shape for tensor in tensors.values()],
            "weights": [tensor.ravel() for tensor in tensors.values()],
        }
        return pa.table(columns)

    def score(
        self, images_df: DataFrame, warp: Warp | None = None, keep_image: bool = False
    ) -> DataFrame:
        """Add a ``score`` column, null for invalid images. If given, ``warp`` is applied after resizing."""
        sc = images_df.sparkSession.sparkContext
        if sc.applicationId not in self._shared:
            self._shared = {sc.applicationId: sc.broadcast(self.weights)}
        return score_images(
            images_df,
            self.architecture,
            self._shared[sc.applicationId],
            warp,
            keep_image,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.score(dataset, keep_image=True).withColumn(
            "prediction", prediction()
        )

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


def score_images(
    images_df: DataFrame,
    architecture: Architecture,
    weights: Broadcast,
    warp: Warp | None = None,
    keep_image: bool = False,
) -> DataFrame:
    """Score images with weights broadcast by the caller. Resizing, warping and inference run in one narrow stage."""
    size = architecture.sides
    scorer = None

    def score_batch(batch: pa.RecordBatch) -> dict:
        nonlocal scorer
        scorer = scorer or Scorer(architecture, weights.value)
        pairs = list(zip(images_to_arrays(batch["_sound"]), get_warp_settings(batch)))
        tensors = [
            to_tensor(image, size, settings)
            for image, settings in pairs
            if image is not None
        ]
        scores = iter(scorer(np.array(tensors)) if tensors else ())
        return {
            "score": [None if image is None else next(scores) for image, _ in pairs]
        }

    input_df = images_df.withColumn("_sound", when(is_valid_image(), col("image")))
    if warp:
        input_df = input_df.withColumn(WARP_COLUMN, warp.settings())
    input_df = input_df if keep_image else input_df.drop("image")
    batch_size = max(
        get_image_batch_size(size),
        min(_IMAGES_PER_READ, _MAX_INFERENCE_BATCH_PIXELS // math.prod(size)),
    )
    return map_batches(input_df, score_batch, "score double", ["_sound"], batch_size)


def validate_tensors(tensors_df: DataFrame, architecture: Architecture) -> DataFrame:
    """Return the tensor rows the architecture requires. Raise ValueError if any is missing, duplicated or malformed."""
    shapes = architecture.shapes
    required_df = tensors_df.filter(col("tensor").isin(*shapes)).select(
        "tensor", "shape", "weights"
    )
    expected_shape = from_json(lit(json.dumps(shapes)), "map<string, array<int>>")[
        col("tensor")
    ]
    expected_size = aggregate(expected_shape, lit(1), lambda acc, dim: acc * dim)
    is_valid = (
        (col("shape") == expected_shape)
        & (F.size("weights") == expected_size)
        & forall("weights", lambda value: value.isNotNull())
    )
    tensor_stats = (
        required_df.groupBy("tensor").agg(count("*"), count_if(is_valid)).collect()
    )
    counts_by_tensor = {
        name: (row_count, valid_count) for name, row_count, valid_count in tensor_stats
    }
    for name, shape in shapes.items():
        row_count, valid_count = counts_by_tensor.get(name, (0, 0))
        if row_count != 1:
            raise ValueError(
                f"tensor {name} is {'repeated' if row_count else 'missing'}"
            )
        if not valid_count:
            raise ValueError(
                f"tensor {name} is misshapen: it must hold all values of {shape}"
            )
    return required_df


class ModelFolder:
    """A saved model directory: MLlib ``metadata`` and a ``data`` table of tensors, each with the architecture JSON."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.data = OutputTable(spark, f"{folder}/data", schema=_SAVED_SCHEMA)
        self.metadata = OutputTable(spark, f"{folder}/metadata", file_format="text")

    def save(self, model: CellClassifierModel) -> None:
        """Save a model, replacing any existing one."""
        with distribute(
            self.spark, model.to_arrow(), SCHEMAS["model_weights"]
        ) as tensors_df:
            self.save_tensors(tensors_df, model.architecture, model.uid)

    def save_tensors(
        self,
        tensors_df: DataFrame,
        architecture: Architecture,
        uid: str = "CellClassifierModel",
    ) -> None:
        """Save a model from a DataFrame of tensors, replacing the weights and architecture atomically."""
        self.data.replace(
            tensors_df.withColumn("architecture", lit(json.dumps(asdict(architecture))))
        )
        if not self.metadata.exists():
            metadata = {
                "class": f"{CellClassifierModel.__module__}.{CellClassifierModel.__name__}",
                "timestamp": int(time.time() * 1000),
                "sparkVersion": self.spark.version,
                "uid": uid,
                "paramMap": {},
                "defaultParamMap": {},
            }
            metadata_col = lit(json.dumps(metadata)).alias("value")
            self.metadata.replace(
                self.spark.range(1, numPartitions=1).select(metadata_col)
            )

    def load(self) -> CellClassifierModel:
        """Load the most recently saved model."""
        tensors_df = self.data.read()
        architecture = Architecture(
            **json.loads(tensors_df.select("architecture").first()[0])
        )
        return CellClassifierModel.from_table(tensors_df, architecture)


class _ModelWriter(MLWriter):
    def __init__(self, model: CellClassifierModel) -> None:
        super().__init__()
        self.model = model

    def save(self, path: str) -> None:
        """Save the model. Unlike MLlib's writers, overwriting replaces the model without deleting the directory."""
        folder = ModelFolder(self.sparkSession, path)
        if folder.data.exists() and not self.shouldOverwrite:
            raise FileExistsError(
                f"{path} holds a model already; use write().overwrite().save(path)"
            )
        folder.save(self.model)


class _ModelReader(MLReader):
    def load(self, path: str) -> CellClassifierModel:
        return ModelFolder(self.sparkSession, path).load()
