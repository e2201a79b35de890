"""Test metrics against hand-computed values and independent implementations."""

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from smearlab.functions.scores import grid_bucket
from smearlab.operators import metrics, roc
from smearlab.plans import grading
from tests.support import collect_by_key, collect_rows


def make_scores_df(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores)), "label int, score double")


@pytest.fixture(scope="module")
def tied(spark):
    return make_scores_df(
        spark, [1, 1, 1, 1, 0, 0, 1, 0], [1.0, 0.9, 0.8, 0.5, 0.5, 0.3, 0.2, 0.0]
    )


@pytest.fixture(scope="module")
def many(spark):
    labelled_df = spark.range(60_000).selectExpr(
        "int(id % 5 < 2) AS label", "pmod(xxhash64(id), 70001) AS noise"
    )
    return labelled_df.selectExpr("label", "(noise + 30000 * label) / 100000 AS score")


def test_metrics_and_report_for_known_confusion_matrix(spark):
    samples = (
        [(0, 0.1)] * 1_698 + [(0, 0.9)] * 219 + [(1, 0.1)] * 17 + [(1, 0.9)] * 2_738
    )
    df = make_scores_df(spark, *zip(*samples))
    expected = (
        4_672,
        1_698,
        219,
        17,
        2_738,
        0.949486,
        0.925938,
        0.993829,
        0.885759,
        0.958683,
        0.050514,
        0.006171,
    )
    assert tuple(metrics.binary_metrics(df).first()) == pytest.approx(
        expected, abs=1e-6
    )
    report = {row.entry: row[1:] for row in metrics.classification_report(df).collect()}
    assert report == {
        "Uninfected": pytest.approx((0.9901, 0.8858, 0.9350, 1_917), abs=1e-4),
        "Parasitized": pytest.approx((0.9259, 0.9938, 0.9587, 2_755), abs=1e-4),
        "accuracy": pytest.approx((None, None, 0.9495, 4_672), abs=1e-4),
        "macro avg": pytest.approx((0.9580, 0.9398, 0.9469, 4_672), abs=1e-4),
        "weighted avg": pytest.approx((0.9523, 0.9495, 0.9490, 4_672), abs=1e-4),
    }


def test_tied_scores_and_score_equal_to_threshold(tied):
    row = roc.evaluate(tied).first()
    assert (row.tn, row.fp, row.fn, row.tp) == (3, 0, 2, 3)
    assert (row.roc_auc, row.loss) == pytest.approx((0.833333, 0.460114), abs=1e-6)
    assert metrics.log_loss(tied).first().loss == pytest.approx(row.loss)
    assert metrics.binary_metrics(tied, threshold=0.25).first()[1:5] == (1, 2, 1, 4)


@pytest.mark.parametrize("thinned", [True, False])
def test_roc_points(tied, thinned):
    points = collect_by_key(roc.roc_curve(tied, drop_intermediate=thinned), "point_no")
    expected = [
        (0, 0),
        (0, 1),
        *([] if thinned else [(0, 2)]),
        (0, 3),
        (1, 4),
        (2, 4),
        (2, 5),
        (3, 5),
    ]
    assert [
        (points[point_no]["fp"], points[point_no]["tp"])
        for point_no in range(len(points))
    ] == expected


def test_undefined_metrics_for_single_class_and_empty_input(tied):
    single_class = roc.evaluate(tied.where("label = 0")).first()
    assert (
        single_class.accuracy,
        single_class.precision,
        single_class.recall,
        single_class.f1_score,
    ) == (1, 0, 0, 0)
    assert (single_class.miss_rate, single_class.roc_auc) == (None, None)
    empty = roc.evaluate(tied.where("label = 5")).first()
    assert (
        empty.images,
        empty.tp,
        empty.specificity,
        empty.accuracy,
        empty.roc_auc,
    ) == (0, 0, 0, None, None)
    assert [
        row.n for row in metrics.confusion_matrix(tied.where("label = 5")).collect()
    ] == [0, 0, 0, 0]
    assert (
        metrics.log_loss(tied.where("label = 1"), population=tied.where("label = 1"))
        .first()
        .weighted_loss
        is None
    )


def test_exact_auc_matches_mllib_and_bucketed_auc_is_within_error_bound(
    many, small_ranges
):
    expected_auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(many)
    assert roc.roc_auc(many).first().roc_auc == pytest.approx(expected_auc, abs=1e-12)
    bucketed = roc.bucketed_auc(many).first()
    assert 0 < abs(bucketed.bucketed_auc - expected_auc) <= bucketed.max_error < 0.01
    curve = roc.roc_curve(many).toPandas().sort_values("point_no")
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(expected_auc, abs=1e-12)


def test_auc_expression_matches_bucketed_auc_with_all_buckets_populated(spark):
    df = spark.range(200_000, numPartitions=20).selectExpr(
        "int(id % 2) AS label", "pmod(xxhash64(id), 1001) AS n"
    )
    df = df.selectExpr("label", "pow(n / 1000, 1.5 - label / 2) AS score")
    assert df.select("label", grid_bucket()).distinct().count() == 2 * 199
    assert (
        df.agg(roc.bucketed_auc_expr()).first()[0]
        == roc.bucketed_auc(df).first().bucketed_auc
    )


def test_grid_bucket_boundary_values(spark):
    scores = [
        math.nextafter(step / 199, towards)
        for step in range(200)
        for towards in (0, step / 199, 1)
    ]
    for score, bucket in (
        make_scores_df(spark, [0] * len(scores), scores)
        .select("score", grid_bucket())
        .collect()
    ):
        assert bucket == sum(score > step / 199 for step in range(1, 199))


def assert_sketch_is_close(points, labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    negatives = scores[labels == 0]
    positives = scores[labels == 1]
    points = sorted(points, key=lambda point: point["percent"])
    assert [point["percent"] for point in points] == (
        list(range(1, 100)) if len(negatives) * len(positives) else []
    )
    for point in points:
        threshold = point["threshold"]
        target_fpr = point["percent"] / 100
        assert threshold in negatives
        assert (
            np.mean(negatives > threshold) - 0.002
            <= target_fpr
            <= np.mean(negatives >= threshold) + 0.002
        )
        assert point["fpr"] == pytest.approx(np.mean(negatives >= threshold), abs=0.002)
        assert point["tpr"] == pytest.approx(np.mean(positives >= threshold), abs=0.002)
    for a, b in zip(points, points[1:]):
        assert (
            a["threshold"] >= b["threshold"]
            and a["fpr"] <= b["fpr"]
            and a["tpr"] <= b["tpr"]
        )


def test_approx_roc_curve_on_large_small_and_single_class_inputs(many, tied):
    for df in (many.repartition(40), tied, tied.where("label = 0")):
        assert_sketch_is_close(
            collect_rows(roc.approx_roc_curve(df)), *zip(*df.collect())
        )


def test_approx_roc_curve_on_external_scores(spark, any_dir):
    matched = (
        grading.align_predictions(spark, any_dir)
        .where("status = 'matched' AND label IN (0, 1)")
        .toPandas()
    )
    assert_sketch_is_close(
        collect_rows(grading.approx_roc_curve(spark, any_dir)),
        matched.label,
        matched.score,
    )
