"""ROC curves and AUC, computed from counts per score. Row pairs are counted without being materialized.

AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as half. It is
null unless both classes are present. Inputs are filtered as in :mod:`smearlab.operators.metrics`.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    element_at,
    explode,
    expr,
    from_json,
    inline,
    lit,
    percentile_approx,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from smearlab.constants import HISTORY_PREFIXES, NEGATIVE, POSITIVE, THRESHOLD
from smearlab.functions.scores import (
    NUM_GRID_THRESHOLDS,
    cross_entropy,
    grid_bucket,
    has_label_and_score,
)
from smearlab.operators.metrics import (
    CONFUSION_CELLS,
    METRIC_EXPRESSIONS,
    confusion_count_exprs,
    class_count_exprs,
    metric_exprs,
)
from smearlab.operators.ordering import RANGE_ID_COLUMN, SortRanges

HISTORY_METRICS = ("loss", "accuracy", "precision", "recall", "auc")

# The approximate curve estimates rates from this many quantiles per class, each with rank error 1 / SKETCH_ACCURACY.
SKETCH_QUANTILES = 2_000
SKETCH_ACCURACY = 5_000

_SUM_COLUMNS = ("images", "loss_sum", *CONFUSION_CELLS, "half_tied")

# Pairs are counted in doubles, because a few billion rows per class would overflow a long.
_PAIR_COUNT_SQL = "double(tp + fn) * (tn + fp)"


def evaluate(
    scores_df: DataFrame,
    by: Sequence[str] = (),
    threshold: float = THRESHOLD,
    row_count: int | None = None,
) -> DataFrame:
    """Compute confusion counts, threshold metrics, mean ``loss`` and exact ``roc_auc`` for each group.

    ``images`` counts all rows in a group; ``positives`` and ``negatives`` count only those with a valid label and
    score. Pairs are counted within score ranges and then across ranges, so a large group is spread over many tasks.
    """
    ranges = SortRanges(scores_df, by, ["score"], row_count)
    points_df = ranges.assign(
        scores_df.groupBy(*by, "score").agg(*_partial_agg_exprs(threshold))
    )
    if ranges.count > 1:
        partials_df = _count_pairs(
            _with_tied_pairs(ranges.partition(points_df)),
            [*by, RANGE_ID_COLUMN],
            "score",
        )
        totals_df = _count_pairs(partials_df, by, RANGE_ID_COLUMN)
    else:
        totals_df = _count_pairs(
            _with_tied_pairs(points_df), by, "score", within=by or [RANGE_ID_COLUMN]
        )
    return totals_df.select(
        *by, *_summary_exprs(), _pair_fraction_expr("won", "roc_auc")
    )


def roc_auc(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the class counts and exact AUC of each group."""
    return evaluate(scores_df.filter(has_label_and_score()), by).select(
        *by, "positives", "negatives", "roc_auc"
    )


def roc_curve(
    scores_df: DataFrame, by: Sequence[str] = (), drop_intermediate: bool = True
) -> DataFrame:
    """Compute the exact ROC curve per group: the origin, then each distinct score as a ``threshold``, descending.

    ``tp`` and ``fp`` count the rows scoring at or above the threshold. ``drop_intermediate`` omits interior points
    whose incoming and outgoing steps are equal.
    """
    valid_df = scores_df.filter(has_label_and_score())
    ranges = SortRanges(valid_df, by, [-col("score")])
    points_df = ranges.keep(
        ranges.assign(valid_df.groupBy(*by, "score").agg(*class_count_exprs()))
    )
    step = struct("positives", "negatives")
    is_first = expr("tp + fp = positives + negatives")
    sums = {"tp": col("positives"), "fp": col("negatives")}
    points_df = ranges.accumulate(points_df, sums, leads={"next_step": step})
    if drop_intermediate:
        points_df = ranges.keep(
            points_df.filter(is_first | ~step.eqNullSafe(col("next_step"))).drop(
                "next_step"
            )
        )
    point_cols = ("point_no", "threshold", "fp", "tp")
    point = struct("point_no", col("score").alias("threshold"), "fp", "tp")
    origin = struct(
        *(lit(value).alias(name) for name, value in zip(point_cols, (0, None, 0, 0)))
    )
    with_origin = when(is_first, array(origin, point)).otherwise(array(point))
    curve_df = ranges.number(points_df, "point_no").select(
        *by, inline(with_origin), "fp_total", "tp_total"
    )
    rates = (
        try_divide("fp", "fp_total").alias("fpr"),
        try_divide("tp", "tp_total").alias("tpr"),
    )
    return curve_df.select(*by, *point_cols, *rates)


def bucketed_auc(
    scores_df: DataFrame,
    by: Sequence[str] = (),
    num_thresholds: int = NUM_GRID_THRESHOLDS,
) -> DataFrame:
    """Compute approximate AUC and its error bound on a fixed threshold grid, which avoids sorting the scores."""
    metrics_df = _compute_bucketed_metrics(
        _aggregate_by_bucket(scores_df, by, num_thresholds), by
    )
    return metrics_df.select(*by, col("auc").alias("bucketed_auc"), "max_error")


def bucketed_auc_expr(num_thresholds: int = NUM_GRID_THRESHOLDS) -> Column:
    """Return bucketed AUC as a single aggregate over valid rows, since streaming queries cannot use window functions.

    The state is a count per bucket and label. ``approx_top_k`` is exact here because its capacity covers every
    possible value. In ascending order, a bucket's negatives come immediately before its positives.
    """
    max_items = 2 * (num_thresholds - 1)
    counts = call_function(
        "approx_top_k",
        2 * grid_bucket(num_thresholds) + col("label"),
        lit(max_items),
        lit(max_items),
    )

    def merge(acc: Column, entry: Column) -> Column:
        count = entry["count"].cast("double")
        tied_negatives = when(entry["item"] == acc["item"] + 1, acc["size"]).otherwise(
            0.0
        )
        positives = count * (entry["item"] % 2)
        return struct(
            (acc["won"] + positives * (acc["negatives"] - tied_negatives / 2)).alias(
                "won"
            ),
            (acc["positives"] + positives).alias("positives"),
            (acc["negatives"] + count - positives).alias("negatives"),
            entry["item"].alias("item"),
            count.alias("size"),
        )

    initial_value = expr(
        "named_struct('won', 0D, 'positives', 0D, 'negatives', 0D, 'item', 0, 'size', 0D)"
    )
    return aggregate(
        sort_array(counts),
        initial_value,
        merge,
        lambda acc: try_divide(acc["won"], acc["positives"] * acc["negatives"]),
    )


def epoch_metrics(
    scores_df: DataFrame, by: Sequence[str] = ("run_id", "epoch")
) -> DataFrame:
    """Build a training history with loss, accuracy, precision, recall and bucketed AUC for both ``subset`` values."""
    group_cols = [*by, "subset"]
    buckets_df = _aggregate_by_bucket(
        scores_df.filter(col("subset").isin(*HISTORY_PREFIXES)), group_cols
    )
    pivot_exprs = (
        expr(f"max({metric}) FILTER (WHERE subset = '{subset}') AS {prefix}_{metric}")
        for subset, prefix in HISTORY_PREFIXES.items()
        for metric in HISTORY_METRICS
    )
    return (
        _compute_bucketed_metrics(buckets_df.repartition(*by), group_cols)
        .groupBy(*by)
        .agg(*pivot_exprs)
    )


def approx_roc_curve(scores_df: DataFrame) -> DataFrame:
    """Approximate 99 ROC points, one per ``percent`` of false positive rate, from single-pass quantile sketches.

    Each ``threshold`` is the score of a negative example, and both rates are accurate to within 0.002. The result is
    empty unless both classes are present.
    """
    midpoints = [(index + 0.5) / SKETCH_QUANTILES for index in range(SKETCH_QUANTILES)]
    quantile_levels = from_json(lit(json.dumps(midpoints)), "array<double>")
    sketches_df = scores_df.filter(has_label_and_score()).agg(
        *(
            percentile_approx(
                when(col("label") == label, col("score")),
                quantile_levels,
                SKETCH_ACCURACY,
            ).alias(name)
            for name, label in (("negatives", NEGATIVE), ("positives", POSITIVE))
        )
    )
    points_df = sketches_df.dropna().withColumn(
        "percent", explode(sequence(lit(1), lit(99)))
    )
    points_df = points_df.withColumn(
        "threshold",
        element_at("negatives", -col("percent") * (SKETCH_QUANTILES // 100)),
    )

    def estimate_rate(quantiles_col: str) -> Column:
        return (
            size(F.filter(quantiles_col, lambda score: score >= col("threshold")))
            / SKETCH_QUANTILES
        )

    return points_df.select(
        "percent",
        "threshold",
        estimate_rate("negatives").alias("fpr"),
        estimate_rate("positives").alias("tpr"),
    )


def _aggregate_by_bucket(
    scores_df: DataFrame, by: Sequence[str], num_thresholds: int = NUM_GRID_THRESHOLDS
) -> DataFrame:
    return (
        scores_df.filter(has_label_and_score())
        .groupBy(*by, grid_bucket(num_thresholds).alias("bucket"))
        .agg(*_partial_agg_exprs(THRESHOLD))
    )


def _compute_bucketed_metrics(buckets_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the :func:`evaluate` metrics from per-bucket aggregates; ``auc`` is within ``max_error`` of exact AUC."""
    totals_df = _count_pairs(_with_tied_pairs(buckets_df), by, "bucket")
    return totals_df.select(
        *by,
        *_summary_exprs(),
        _pair_fraction_expr("won", "auc"),
        _pair_fraction_expr("half_tied", "max_error"),
    )


def _partial_agg_exprs(threshold: float) -> list[Column]:
    loss = F.sum(when(has_label_and_score(), cross_entropy()))
    return [
        F.count("*").alias("images"),
        loss.alias("loss_sum"),
        *confusion_count_exprs(threshold),
    ]


def _pair_fraction_expr(count_col: str, output_col: str) -> Column:
    return expr(f"try_divide({count_col}, {_PAIR_COUNT_SQL}) AS {output_col}")


def _with_tied_pairs(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumns(
        dict.fromkeys(("won", "half_tied"), expr(f"{_PAIR_COUNT_SQL} / 2"))
    )


def _count_pairs(
    partials_df: DataFrame,
    by: Sequence[str],
    order_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Merge ordered partial aggregates per group; each one's positives are concordant with all preceding negatives."""
    preceding_window = (
        Window.partitionBy(*(within or by))
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partials_df = partials_df.withColumn(
        "beaten", expr("sum(tn + fp)").over(preceding_window)
    )
    sums = {name: name for name in _SUM_COLUMNS} | {
        "won": "won + double(tp + fn) * coalesce(beaten, 0)"
    }
    return partials_df.groupBy(*by).agg(
        *(expr(f"coalesce(sum({value}), 0) AS {name}") for name, value in sums.items())
    )


def _summary_exprs() -> list[Column]:
    count_exprs = (
        "images",
        "tp + fn AS positives",
        "tn + fp AS negatives",
        *CONFUSION_CELLS,
    )
    return [
        *map(expr, count_exprs),
        *metric_exprs(*METRIC_EXPRESSIONS),
        expr("try_divide(loss_sum, tn + fp + fn + tp) AS loss"),
    ]
