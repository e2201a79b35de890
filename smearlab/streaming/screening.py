"""Streaming inference for image screening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from smearlab.batches import ensure_min_partitions
from smearlab.functions.images import is_valid_image
from smearlab.functions.scores import prediction
from smearlab.ml.model import CellClassifierModel
from smearlab.streaming.sinks import AVAILABLE_NOW_TRIGGER, StreamingTable, Trigger


def score_image_stream(
    images_df: DataFrame,
    model: CellClassifierModel,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    id_column: str = "image_id",
) -> StreamingTable:
    """Append a ``score`` and a ``prediction`` for each incoming image to ``<output>/verdicts``, exactly once.

    The query is stateless. Invalid images are written to the ``sound=false`` partition in the same commit.
    """
    validated_df = ensure_min_partitions(images_df).select(
        id_column, "image", coalesce(is_valid_image(), lit(False)).alias("sound")
    )
    predictions_df = model.score(validated_df).withColumn("prediction", prediction())
    writer = (
        predictions_df.writeStream.format("parquet")
        .partitionBy("sound")
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", f"{output}/checkpoint").start(
        f"{output}/verdicts"
    )

    def read_output() -> DataFrame:
        output_df = images_df.sparkSession.read.schema(predictions_df.schema).parquet(
            f"{output}/verdicts"
        )
        return output_df.filter("sound").drop("sound")

    return StreamingTable(query, read_output)
