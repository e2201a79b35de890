"""MLlib estimator for the cell classifier, for use as a pipeline stage."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from smearlab.functions.images import is_valid_image
from smearlab.ml.model import CellClassifierModel
from smearlab.ml.settings import TrainingSettings
from smearlab.ml.training import fit_classifier
from smearlab.operators.splits import split_images

_CONVERTERS = {
    bool: TypeConverters.toBoolean,
    float: TypeConverters.toFloat,
    tuple: TypeConverters.toListInt,
}


class CellClassifier(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Trains on rows with an ID, a ``label`` and an ``image``, splitting the data if it has no ``subset`` column.

    Every key in ``TrainingSettings().flat()`` is also exposed as a parameter with the same default.
    """

    id_column = Param(
        Params._dummy(),
        "id_column",
        "column that identifies an image",
        TypeConverters.toString,
    )
    output = Param(
        Params._dummy(),
        "output",
        "folder for states, models and the history",
        TypeConverters.toString,
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        for name, default in TrainingSettings().flat().items():
            converter = _CONVERTERS.get(type(default), TypeConverters.toInt)
            setattr(
                self,
                name,
                Param(
                    self, name, f"see TrainingSettings (default: {default})", converter
                ),
            )
        self._setDefault(id_column="image_id")
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> CellClassifierModel:
        param_values = {
            param.name: value for param, value in self.extractParamMap().items()
        }
        id_column = param_values.pop("id_column")
        output = param_values.pop("output", None)
        settings = TrainingSettings().changed(**param_values)
        if "subset" in dataset.columns:
            split_df = dataset.filter(is_valid_image())
        else:
            split_df = split_images(
                dataset, id_column, settings.validation_share, settings.test_share
            )
        return fit_classifier(split_df, id_column, settings, output).model
