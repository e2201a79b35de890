"""Queries on ``train_runs`` and ``run_history`` that summarize past runs and replay their training rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smearlab.functions.scores import has_label_and_score
from smearlab.jobs import report
from smearlab.operators import history, runs
from smearlab.operators.roc import evaluate
from smearlab.sources.tables import read_table
from smearlab.sources.workspace import make_unique_path


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's epoch count, total training time and mean time per epoch."""
    return history.training_summary(_read_history(spark, data_dir))


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's early stopping epoch (validation loss, patience of five) and the best epoch to restore."""
    return history.early_stopping(_read_history(spark, data_dir))


def plateau_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the learning rate for each epoch, halving it on every validation loss plateau."""
    return history.plateau_rates(
        _read_history(spark, data_dir), _read_runs(spark, data_dir)
    )


def checkpoint_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epochs at which each run reached a new best validation accuracy and saved a checkpoint."""
    return history.checkpoint_epochs(_read_history(spark, data_dir))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best epoch by validation loss and by validation accuracy."""
    return history.best_epoch(_read_history(spark, data_dir))


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's training and validation curves for accuracy, loss, precision and recall."""
    return history.learning_curves(_read_history(spark, data_dir))


def replay_training_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping, learning rate reduction and checkpointing together for each run."""
    return history.replay_training_rules(_read_history(spark, data_dir))


def overfitting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each run's training and validation metrics."""
    return history.overfitting_gap(_read_history(spark, data_dir))


def rank_logged_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged combinations of learning rate and batch size by best validation loss."""
    return runs.rank_logged_settings(
        _read_runs(spark, data_dir), _read_history(spark, data_dir)
    )


def setting_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loss, accuracy, best epoch and epoch time by each hyperparameter separately."""
    return runs.setting_effects(
        _read_runs(spark, data_dir), _read_history(spark, data_dir)
    )


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output shape, parameter count and memory size of every layer in each run's network."""
    return runs.network_summary(_read_runs(spark, data_dir))


def write_run_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a nested JSON report for each finished run and return the reports flattened to one column per field."""
    metrics_df = evaluate(
        read_table(spark, data_dir, "run_scores").filter(has_label_and_score()),
        ["run_id"],
    )
    output = output or make_unique_path(spark, "runs")
    reports_df = report.write_run_reports(
        _read_runs(spark, data_dir), _read_history(spark, data_dir), metrics_df, output
    )
    return runs.flatten_reports(reports_df)


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_runs")


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_history")
