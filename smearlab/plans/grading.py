"""Evaluation queries on stored scores from training runs, individual epochs and an external classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smearlab.functions.scores import prediction
from smearlab.operators import classes, matching, metrics, roc
from smearlab.plans.archive import split_manifest
from smearlab.sources.tables import read_table
from smearlab.sources.workspace import materialize

_RUN_KEYS = ("run_id",)


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scores to predicted labels."""
    return metrics.apply_threshold(_read_run_scores(spark, data_dir).drop("scored_at"))


def attach_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted class names for each scored image."""
    class_names_df = read_table(spark, data_dir, "class_names")
    df = _read_run_scores(spark, data_dir)
    df = classes.attach_class_names(
        df.withColumn("prediction", prediction()),
        class_names_df,
        "label",
        "actual_name",
    )
    df = classes.attach_class_names(df, class_names_df, "prediction", "predicted_name")
    return df.select("run_id", "image_id", "actual_name", "predicted_name")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run."""
    return metrics.confusion_matrix(_read_run_scores(spark, data_dir), _RUN_KEYS)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, precision, recall, specificity, F1, error rate and false negative rate."""
    return metrics.binary_metrics(_read_run_scores(spark, data_dir), _RUN_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall, F1 and support, per class and averaged."""
    return metrics.classification_report(_read_run_scores(spark, data_dir), _RUN_KEYS)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean cross-entropy, both unweighted and weighted by the archive's class weights."""
    return metrics.log_loss(
        _read_run_scores(spark, data_dir),
        _RUN_KEYS,
        population=_read_manifest(spark, data_dir),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run across thresholds to show the trade-off between false negatives and false positives."""
    return metrics.threshold_sweep(_read_run_scores(spark, data_dir), _RUN_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve, dropping redundant points."""
    return roc.roc_curve(_read_run_scores(spark, data_dir), _RUN_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC."""
    return roc.roc_auc(_read_run_scores(spark, data_dir), _RUN_KEYS)


def bucketed_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC AUC on a grid of 200 thresholds, with an error bound."""
    return roc.bucketed_auc(_read_run_scores(spark, data_dir), _RUN_KEYS)


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's training history from its per-epoch scores."""
    return roc.epoch_metrics(read_table(spark, data_dir, "epoch_scores"))


def metrics_by_slide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per run and slide to identify the smears on which a run performs poorly."""
    return matching.metrics_by_slide(
        _read_run_scores(spark, data_dir), _read_manifest(spark, data_dir)
    )


def missed_infections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's false negatives, ranked by ascending score."""
    return matching.get_false_negatives(
        _read_run_scores(spark, data_dir), _read_manifest(spark, data_dir)
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the external classifier's scores to the true labels, flagging unmatched rows on either side."""
    return matching.align_predictions(
        read_table(spark, data_dir, "outside_scores"), _read_manifest(spark, data_dir)
    )


def evaluate_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the external classifier's coverage and metrics on the archive's training and validation subsets."""
    joined_df = split_manifest(spark, data_dir).join(
        _read_latest_external_scores(spark, data_dir), "image_id", "left"
    )
    metrics_df = roc.evaluate(
        materialize(joined_df.select("subset", "label", "score")), ["subset"]
    )
    num_scored = (col("positives") + col("negatives")).alias("scored")
    return metrics_df.select(
        "subset",
        "images",
        num_scored,
        *metrics.CONFUSION_CELLS,
        *metrics.MAIN_METRICS,
        "roc_auc",
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the external classifier's ROC curve over the whole archive with 99 points."""
    return roc.approx_roc_curve(
        _read_manifest(spark, data_dir).join(
            _read_latest_external_scores(spark, data_dir), "image_id"
        )
    )


def _read_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_scores")


def _read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_manifest")


def _read_latest_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.get_latest_scores(read_table(spark, data_dir, "outside_scores"))
