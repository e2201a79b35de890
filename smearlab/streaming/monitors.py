"""Streaming monitors for class weights, metrics and training decisions.

Each monitor takes a stream and an output directory, and resumes from the checkpoint there on restart. Rows are
pre-aggregated before every shuffle, and the state per key is bounded. There is no watermark because late data must still
be counted, so state grows with the number of keys; large deployments should use the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from smearlab.constants import HISTORY_PREFIXES, LABELS, EARLY_STOPPING_PATIENCE
from smearlab.functions.numbers import finite_or_null
from smearlab.functions.scores import cross_entropy, has_label_and_score, prediction
from smearlab.functions.times import utc_date
from smearlab.operators.classes import balanced_weight
from smearlab.operators.history import latest_epochs, stop_decisions
from smearlab.operators.listing import build_manifest
from smearlab.operators.metrics import confusion_counts, metric_exprs
from smearlab.operators.roc import bucketed_auc_expr
from smearlab.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    StreamingTable,
    Trigger,
    upsert_changes,
    upsert_rollups,
)


def watch_class_weights(
    files: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingTable:
    """Track the image count, latest modification time and balanced weight of each class with at least one image."""

    def build_class_stats(label: int) -> Column:
        is_in_class = col("label") == label
        return struct(
            lit(label).alias("label"),
            count_if(is_in_class).alias("images"),
            F.max(when(is_in_class, col("modified_at"))).alias("newest_at"),
            balanced_weight(count_if(is_in_class), count("*")).alias("weight"),
        )

    # Each new image changes both weights, so both classes share a single state row.
    class_stats_df = (
        build_manifest(files)
        .agg(array(*map(build_class_stats, LABELS)).alias("classes"))
        .select(inline("classes"))
    )
    return upsert_changes(
        class_stats_df.filter(col("images") > 0), ["label"], output, trigger
    )


def watch_daily_metrics(
    scores: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingTable:
    """Track confusion matrix counts, accuracy, sensitivity and specificity per run and UTC day."""
    keys = ["run_id", "scored_on"]
    daily_counts_df = confusion_counts(
        scores.withColumn("scored_on", utc_date("scored_at")), keys
    )
    return upsert_changes(
        daily_counts_df.select("*", *metric_exprs("accuracy", "recall", "specificity")),
        keys,
        output,
        trigger,
    )


def watch_epoch_metrics(
    scores: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingTable:
    """Track sample count ``n``, loss, accuracy and bucketed AUC per run, epoch and subset as scores arrive."""
    keys = ["run_id", "epoch", "subset"]
    valid_df = scores.filter(
        has_label_and_score() & col("subset").isin(*HISTORY_PREFIXES)
    )
    metrics_df = valid_df.groupBy(*keys).agg(
        count("*").alias("n"),
        avg(cross_entropy()).alias("loss"),
        avg((prediction() == col("label")).cast("int")).alias("accuracy"),
        bucketed_auc_expr().alias("auc"),
    )
    return upsert_changes(metrics_df, keys, output, trigger)


def watch_best_checkpoint(
    history: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingTable:
    """Track each run's log row with the highest validation accuracy, breaking ties by earliest epoch, then log time.

    A row remains eligible even if its epoch is logged again later, because its checkpoint was still saved.
    """
    sort_key = struct(
        (-col("val_accuracy")).alias("shortfall"), "epoch", "logged_at", "val_accuracy"
    )
    best_df = (
        history.filter(finite_or_null("val_accuracy").isNotNull())
        .groupBy("run_id")
        .agg(F.min(sort_key).alias("best"))
    )
    checkpoints_df = best_df.select(
        "run_id", "best.epoch", "best.val_accuracy", "best.logged_at"
    )
    return upsert_changes(checkpoints_df, ["run_id"], output, trigger)


def watch_early_stopping(
    history: DataFrame,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> StreamingTable:
    """Track each run's epoch count, stopping epoch and patience counter, recomputing on late or corrected epochs."""

    def deduplicate_epochs(batch_df: DataFrame) -> DataFrame:
        latest_exprs = (
            max_by("val_loss", "logged_at").alias("val_loss"),
            F.max("logged_at").alias("logged_at"),
        )
        return batch_df.groupBy("run_id", "epoch").agg(*latest_exprs)

    def evaluate_early_stopping(history_df: DataFrame) -> DataFrame:
        decisions_df = stop_decisions(latest_epochs(history_df, "val_loss"), patience)
        return decisions_df.select("run_id", "epochs_seen", "stop_epoch", "misses")

    losses_df = history.select("run_id", "epoch", "val_loss", "logged_at")
    return upsert_rollups(
        losses_df,
        "run_id",
        deduplicate_epochs,
        evaluate_early_stopping,
        output,
        trigger,
    )
