"""Join scores with the manifest on ``image_id``.

Scores are aggregated to one row per image, or per run and image, before each join, so a frequently scored image does
not become a hot key. An image scored by many runs is distributed across tasks by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from smearlab.constants import POSITIVE, THRESHOLD
from smearlab.functions.scores import is_scored
from smearlab.operators.joins import lookup_join
from smearlab.operators.metrics import CONFUSION_CELLS, confusion_counts, metric_exprs
from smearlab.operators.ordering import SortRanges


def get_latest_scores(scores_df: DataFrame) -> DataFrame:
    """Return the latest valid score per image. A null ``scored_at`` sorts oldest, and ties take the highest score."""
    valid_df = scores_df.filter(col("image_id").isNotNull() & is_scored())
    latest_df = valid_df.groupBy("image_id").agg(
        F.max(struct("scored_at", "score")).alias("latest")
    )
    return latest_df.select("image_id", "latest.score", "latest.scored_at")


def align_predictions(scores_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Full outer join manifest labels with the latest scores, adding a ``status`` that identifies any missing side."""
    labels_df = manifest_df.select("image_id", "label", lit(True).alias("listed"))
    status = (
        when(col("listed").isNull(), "unknown_image")
        .when(col("score").isNull(), "no_score")
        .otherwise("matched")
    )
    joined_df = labels_df.join(get_latest_scores(scores_df), "image_id", "full")
    return joined_df.select(
        "image_id", status.alias("status"), "label", "score", "scored_at"
    )


def metrics_by_slide(
    scores_df: DataFrame, manifest_df: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute metrics per run and slide. Unknown images and those without a slide fall under a null ``slide_id``."""
    group_cols = ["run_id", "slide_id"]
    image_counts_df = confusion_counts(scores_df, ["run_id", "image_id"], threshold)
    joined_df = lookup_join(
        image_counts_df,
        manifest_df.select("image_id", "slide_id"),
        "image_id",
        "run_id",
    )
    slide_counts_df = joined_df.groupBy(*group_cols).agg(
        *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
    )
    image_count = sum(map(col, CONFUSION_CELLS)).alias("images")
    return slide_counts_df.select(
        *group_cols,
        image_count,
        *CONFUSION_CELLS,
        *metric_exprs("accuracy", "recall", "specificity"),
    )


def get_false_negatives(
    scores_df: DataFrame, manifest_df: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each run's false negatives (infected cells predicted healthy) with paths, ranked by ascending score."""
    false_negatives_df = scores_df.filter(
        (col("label") == POSITIVE) & col("score").between(0.0, threshold)
    )
    min_scores_df = false_negatives_df.groupBy("run_id", "image_id").agg(
        F.min("score").alias("score")
    )
    ranked_df = SortRanges(
        false_negatives_df, ["run_id"], ["score", "image_id"]
    ).number(min_scores_df, "miss_rank")
    joined_df = lookup_join(
        ranked_df, manifest_df.select("image_id", "image_path"), "image_id", "run_id"
    )
    return joined_df.select("run_id", "image_id", "image_path", "score", "miss_rank")
