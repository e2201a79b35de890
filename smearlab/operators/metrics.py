"""Per-group threshold metrics and loss for scored images, each computed in one pass with partial aggregation.

Inputs have ``label`` and ``score`` columns. Rows without a label of 0 or 1 or a score in [0, 1] are dropped, and
duplicates are all counted. Without ``by`` there is always one group, even for empty input.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from smearlab.constants import CLASS_NAMES, NEGATIVE, POSITIVE, THRESHOLD
from smearlab.functions.scores import (
    VALID_SCORE_SQL,
    cross_entropy,
    is_scored,
    has_label_and_score,
    prediction,
)
from smearlab.operators.classes import balanced_weight, dataset_counts

# Actual and predicted label of each cell of the confusion matrix.
CONFUSION_CELLS = {
    "tn": (NEGATIVE, NEGATIVE),
    "fp": (NEGATIVE, POSITIVE),
    "fn": (POSITIVE, NEGATIVE),
    "tp": (POSITIVE, POSITIVE),
}

# When the denominator is zero, accuracy, error rate and miss rate are null; the other metrics are 0.
METRIC_EXPRESSIONS = {
    "accuracy": "try_divide(tp + tn, tn + fp + fn + tp)",
    "precision": "tp / greatest(tp + fp, 1)",
    "recall": "tp / greatest(tp + fn, 1)",
    "specificity": "tn / greatest(tn + fp, 1)",
    "f1_score": "2 * tp / greatest(2 * tp + fp + fn, 1)",
    "error_rate": "try_divide(fp + fn, tn + fp + fn + tp)",
    "miss_rate": "try_divide(fn, tp + fn)",
}
MAIN_METRICS = ("accuracy", "precision", "recall", "specificity", "f1_score")


def apply_threshold(scores_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep rows with a valid score, labelled or not, and add a ``prediction`` column."""
    return scores_df.filter(is_scored()).withColumn("prediction", prediction(threshold))


def confusion_count_exprs(threshold: float = THRESHOLD) -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    prediction_sql = f"int(score > {float(threshold)}D)"
    return [
        expr(
            f"count_if(label = {actual} AND {VALID_SCORE_SQL} AND {prediction_sql} = {predicted}) AS {name}"
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def class_count_exprs() -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives``."""
    return [
        expr(f"count_if(label = {POSITIVE}) AS positives"),
        expr(f"count_if(label = {NEGATIVE}) AS negatives"),
    ]


def metric_exprs(*names: str) -> list[Column]:
    """Return expressions that compute the named metrics from the four confusion count columns."""
    return [expr(f"{METRIC_EXPRESSIONS[name]} AS {name}") for name in names]


def confusion_counts(
    scores_df: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row per group with the four confusion counts as columns. Also supports streaming DataFrames."""
    return (
        scores_df.filter(has_label_and_score())
        .groupBy(*by)
        .agg(*confusion_count_exprs(threshold))
    )


def confusion_matrix(
    scores_df: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Return four rows per group with ``actual``, ``predicted`` and ``n``, including zero counts."""
    cells = (
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(name).alias("n"),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return confusion_counts(scores_df, by, threshold).select(*by, inline(array(*cells)))


def binary_metrics(
    scores_df: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row per group with its row count ``n``, confusion counts and all threshold metrics."""
    row_count = sum(map(col, CONFUSION_CELLS)).alias("n")
    return confusion_counts(scores_df, by, threshold).select(
        *by, row_count, *CONFUSION_CELLS, *metric_exprs(*METRIC_EXPRESSIONS)
    )


def classification_report(
    scores_df: DataFrame,
    by: Sequence[str] = (),
    threshold: float = THRESHOLD,
    classes: Sequence[str] = CLASS_NAMES,
) -> DataFrame:
    """Return five rows per group: per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    negatives = "(tn + fp)"
    positives = "(tp + fn)"
    total = "(tn + fp + fn + tp)"
    metric_names = ("precision", "recall", "f1_score")
    pos_metrics = [METRIC_EXPRESSIONS[name] for name in metric_names]
    neg_metrics = [
        "tn / greatest(tn + fn, 1)",
        METRIC_EXPRESSIONS["specificity"],
        "2 * tn / greatest(2 * tn + fp + fn, 1)",
    ]
    weighted_metrics = [
        f"({a} * {negatives} + {b} * {positives}) / greatest({total}, 1)"
        for a, b in zip(neg_metrics, pos_metrics)
    ]

    def build_entry(title: str, formulas: Sequence[str], support: str) -> Column:
        metric_cols = (
            expr(f"double({formula}) AS {name}")
            for name, formula in zip(metric_names, formulas)
        )
        return struct(
            lit(title).alias("entry"), *metric_cols, expr(f"{support} AS support")
        )

    entries = array(
        build_entry(classes[NEGATIVE], neg_metrics, negatives),
        build_entry(classes[POSITIVE], pos_metrics, positives),
        build_entry(
            "accuracy", ["NULL", "NULL", METRIC_EXPRESSIONS["accuracy"]], total
        ),
        build_entry(
            "macro avg",
            [f"({a} + {b}) / 2" for a, b in zip(neg_metrics, pos_metrics)],
            total,
        ),
        build_entry("weighted avg", weighted_metrics, total),
    )
    return confusion_counts(scores_df, by, threshold).select(*by, inline(entries))


def log_loss(
    scores_df: DataFrame, by: Sequence[str] = (), population: DataFrame | None = None
) -> DataFrame:
    """Compute the row count ``n`` and mean cross-entropy ``loss`` of each group.

    If ``population`` is given, ``weighted_loss`` applies balanced class weights derived from it and still divides by
    ``n``, as in training. It is null unless the population contains both classes.
    """
    class_labels = {"negatives": NEGATIVE, "positives": POSITIVE}
    loss_sums = (
        F.sum(when(col("label") == label, cross_entropy()).otherwise(0.0))
        for label in class_labels.values()
    )
    totals_df = (
        scores_df.filter(has_label_and_score())
        .groupBy(*by)
        .agg(count("*").alias("n"), *loss_sums)
        .toDF(*by, "n", *class_labels)
    )
    loss_cols = [try_divide(sum(map(col, class_labels)), "n").alias("loss")]
    if population is not None:
        population_counts = (
            dataset_counts(population).select(struct(*class_labels)).scalar()
        )
        totals_df = totals_df.withColumn("sizes", population_counts)
        class_counts = {name: col("sizes")[name] for name in class_labels}
        weighted_sum = sum(
            col(name) * balanced_weight(class_counts[name], sum(class_counts.values()))
            for name in class_labels
        )
        loss_cols.append(try_divide(weighted_sum, "n").alias("weighted_loss"))
    return totals_df.select(*by, "n", *loss_cols)


def threshold_sweep(
    scores_df: DataFrame,
    by: Sequence[str] = (),
    percents: Iterable[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute confusion counts, precision, recall and specificity per group at each threshold ``percent`` / 100."""
    point_structs = (
        f"struct({percent:d} AS percent, count_if(label = {NEGATIVE} AND score > {percent} / 100) AS fp, "
        f"count_if(label = {POSITIVE} AND score > {percent} / 100) AS tp)"
        for percent in percents
    )
    points_expr = expr(f"array({', '.join(point_structs)}) AS points")
    counts_df = (
        scores_df.filter(has_label_and_score())
        .groupBy(*by)
        .agg(points_expr, *class_count_exprs())
        .select("*", inline("points"))
    )
    counts_df = counts_df.selectExpr(
        "*", "negatives - fp AS tn", "positives - tp AS fn"
    )
    return counts_df.select(
        *by,
        "percent",
        *CONFUSION_CELLS,
        *metric_exprs("precision", "recall", "specificity"),
    )
