"""Run model inference over a directory tree of image files in resumable batches."""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from smearlab.batches import ensure_min_partitions
from smearlab.functions.scores import prediction
from smearlab.ml.model import CellClassifierModel
from smearlab.operators.decoding import decode_files, is_decoded, rejected_files
from smearlab.operators.joins import broadcast_if_small
from smearlab.operators.listing import filter_extensions
from smearlab.sources.outputs import OutputTable
from smearlab.sources.workspace import materialize, scratch_folder

FILES_PER_BATCH = 10_000_000


def score_files(files_df: DataFrame, model: CellClassifierModel) -> DataFrame:
    """Replace each file's bytes with ``status``, a ``decoded`` flag and, if decoded, ``score`` and ``prediction``."""
    images_df = decode_files(files_df, model.architecture.sides).drop(
        "image_format", "height", "width"
    )
    return model.score(images_df.withColumn("decoded", is_decoded())).withColumn(
        "prediction", prediction()
    )


def screen_files(
    df: DataFrame,
    model: CellClassifierModel,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally score every image file, in any folder, into ``<output_dir>/verdicts`` and return the table.

    A stored result is reused only if its path, ``modified_at`` and model fingerprint all match, so a restart loses at
    most the batch in progress. Results for deleted files are removed.
    """
    table = OutputTable(df.sparkSession, f"{output_dir}/verdicts", ["file_path"])
    images_df = filter_extensions(df).withColumns(
        {"_part": _batch_key(df), "model": lit(model.fingerprint)}
    )
    key = struct("file_path", "modified_at", "model").alias("stamp")
    pending_df = images_df.select(key, "_part")
    with scratch_folder(df.sparkSession, "screening") as scratch_dir:
        if is_resuming := table.exists():
            existing_df = table.read()
            pending_df = materialize(
                pending_df.join(existing_df.select(key), "stamp", "anti"),
                f"{scratch_dir}/due",
            )
            stale_df = (
                existing_df.select(key)
                .join(images_df.select(key), "stamp", "anti")
                .select("stamp.file_path")
            )
            if not (
                stale_df := materialize(stale_df, f"{scratch_dir}/stale")
            ).isEmpty():
                table.upsert(existing_df.limit(0), removed=stale_df)
        num_batches = max(
            math.ceil(pending_df.count() / files_per_batch), 0 if is_resuming else 1
        )
        for batch_index in range(num_batches):
            is_in_batch = pmod("_part", lit(num_batches)) == batch_index
            batch_df = images_df.filter(is_in_batch)
            if is_resuming:
                paths_df = pending_df.filter(is_in_batch).select("stamp.file_path")
                batch_df = batch_df.join(
                    broadcast_if_small(paths_df), "file_path", "semi"
                )
            table.append(
                score_files(ensure_min_partitions(batch_df.drop("_part")), model)
            )
    return table.read()


def screen_slides(
    files_df: DataFrame, model: CellClassifierModel, output_dir: str
) -> DataFrame:
    """Score files and return the fraction of infected cells and the highest-scoring cell for each ``slide_id``.

    Writes ``verdicts``, ``rejected`` and the returned ``slides`` table to ``output_dir``. Files with a null slide ID
    form one group. The fraction and top cell are null for a slide with no decodable files.
    """
    spark = files_df.sparkSession
    scored_df = screen_files(files_df, model, output_dir)
    OutputTable(spark, f"{output_dir}/rejected").replace(rejected_files(scored_df))
    sort_key = when(
        col("decoded"), struct((-col("score")).alias("rank"), "file_path", "score")
    )
    slides_df = scored_df.groupBy("slide_id").agg(
        count("*").alias("files"),
        count_if("decoded").alias("cells"),
        count_if(col("prediction") == 1).alias("infected"),
        avg("prediction").alias("infected_share"),
        F.min(sort_key)["score"].alias("top_score"),
        F.min(sort_key)["file_path"].alias("top_file_path"),
    )
    return OutputTable(spark, f"{output_dir}/slides").replace(slides_df).read()


def _batch_key(files_df: DataFrame) -> Column:
    """Return the hash that assigns rows to batches, by source file if available so each scan skips other files."""
    try:
        return xxhash64(files_df.metadataColumn("_metadata")["file_path"])
    except AnalysisException:
        return xxhash64("file_path")
