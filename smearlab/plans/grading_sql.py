"""DuckDB reference SQL for the exact :mod:`smearlab.plans.grading` queries. AUC is computed from rank sums."""

from smearlab.plans.archive_sql import CLASS_WEIGHTS, RANKED_MANIFEST

VALID_ROW_FILTER = "label IN (0, 1) AND score BETWEEN 0 AND 1"

CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND score <= 0.5) AS tn, count(*) FILTER (label = 0 AND score > 0.5) AS fp,
    count(*) FILTER (label = 1 AND score <= 0.5) AS fn, count(*) FILTER (label = 1 AND score > 0.5) AS tp
"""
ACCURACY = "(tp + tn) / nullif(tn + fp + fn + tp, 0) AS accuracy"
PRECISION = "coalesce(tp / nullif(tp + fp, 0), 0) AS precision"
RECALL = "coalesce(tp / nullif(tp + fn, 0), 0) AS recall"
SPECIFICITY = "coalesce(tn / nullif(tn + fp, 0), 0) AS specificity"
F1_SCORE = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"
MAIN_METRICS = f"{ACCURACY}, {PRECISION}, {RECALL}, {SPECIFICITY}, {F1_SCORE}"

_CLIPPED_SCORE = "least(greatest(score, 1e-7), 1 - 1e-7)"
_LOSS = f"-ln(CASE label WHEN 1 THEN {_CLIPPED_SCORE} ELSE 1 - {_CLIPPED_SCORE} END)"
_BUCKET = "len([i FOR i IN range(1, 199) IF score > i / 199])"
_PAIR_COUNT = "nullif(sum(label) * sum(1 - label), 0)"
AUC = f"(sum(label * midrank) - sum(label) * (sum(label) + 1) / 2) / {_PAIR_COUNT}"

RUN_SCORES = f"(SELECT * FROM run_scores WHERE {VALID_ROW_FILTER})"

_LATEST_SCORES = """(
    SELECT image_id, score, scored_at FROM outside_scores WHERE image_id IS NOT NULL AND score BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY scored_at DESC NULLS LAST, score DESC) = 1
)"""


def with_midranks(relation: str, partition_by: str, order_by: str = "score") -> str:
    """Build a subquery that adds ``midrank``, the rank by ``order_by`` within each partition with ties averaged."""
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY ranked)
                  + (count(*) OVER (PARTITION BY {partition_by}, ranked) - 1) / 2 AS midrank
        FROM (SELECT *, {order_by} AS ranked FROM {relation})
    )"""


APPLY_THRESHOLD = """
    SELECT run_id, image_id, label, score, CAST(score > 0.5 AS INTEGER) AS prediction
    FROM run_scores WHERE score BETWEEN 0 AND 1
"""

ATTACH_CLASS_NAMES = """
    SELECT run_id, image_id, actual.class_name AS actual_name, predicted.class_name AS predicted_name
    FROM run_scores
    LEFT JOIN class_names actual ON actual.label = run_scores.label
    LEFT JOIN class_names predicted
           ON predicted.label = CASE WHEN score BETWEEN 0 AND 1 THEN CAST(score > 0.5 AS INTEGER) END
"""

CONFUSION_MATRIX = f"""
    SELECT run_id, actual, predicted, count(*) FILTER (label = actual AND (score > 0.5) = (predicted = 1)) AS n
    FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM {RUN_SCORES})
    GROUP BY run_id, actual, predicted
"""

BINARY_METRICS = f"""
    SELECT run_id, count(*) AS n, {CONFUSION_COUNTS}, {MAIN_METRICS},
           (fp + fn) / n AS error_rate, fn / nullif(tp + fn, 0) AS miss_rate
    FROM {RUN_SCORES} GROUP BY run_id
"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT run_id, own, count(*) FILTER (label = own) AS support, count(*) FILTER (predicted = own) AS called,
               count(*) FILTER (label = own AND predicted = own) AS hits,
               coalesce(hits / nullif(called, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM (SELECT *, CAST(score > 0.5 AS INTEGER) AS predicted, unnest([0, 1]) AS own FROM {RUN_SCORES})
        GROUP BY run_id, own
    )
    SELECT run_id, ['Uninfected', 'Parasitized'][own + 1] AS entry, p AS precision, r AS recall, f AS f1_score, support
    FROM classes
    UNION ALL
    SELECT run_id, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes GROUP BY run_id
    UNION ALL
    SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY run_id
    UNION ALL
    SELECT run_id, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
           sum(f * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY run_id
"""

LOG_LOSS = f"""
    WITH weights AS (SELECT * FROM ({CLASS_WEIGHTS}) QUALIFY count(*) OVER () = 2)
    SELECT run_id, count(*) AS n, avg({_LOSS}) AS loss, sum(weight * {_LOSS}) / n AS weighted_loss
    FROM {RUN_SCORES} LEFT JOIN weights USING (label) GROUP BY run_id
"""

THRESHOLD_SWEEP = f"""
    SELECT run_id, "percent", {CONFUSION_COUNTS.replace("0.5", '"percent" / 100')}, {PRECISION}, {RECALL}, {SPECIFICITY}
    FROM (SELECT *, CAST(unnest(range(5, 100, 5)) AS INTEGER) AS "percent" FROM {RUN_SCORES})
    GROUP BY run_id, "percent"
"""

ROC_CURVE = f"""
    WITH steps AS (SELECT run_id, score, sum(label) AS p, sum(1 - label) AS n FROM {RUN_SCORES} GROUP BY run_id, score),
    points AS (
        SELECT run_id, score AS threshold, sum(n) OVER falling AS fp, sum(p) OVER falling AS tp FROM steps
        WINDOW falling AS (PARTITION BY run_id ORDER BY score DESC)
        QUALIFY row_number() OVER falling = 1 OR [p, n] IS DISTINCT FROM lead([p, n]) OVER falling
        UNION ALL SELECT DISTINCT run_id, NULL, 0, 0 FROM steps
    )
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY fp + tp) - 1 AS point_no, threshold,
           fp::BIGINT AS fp, tp::BIGINT AS tp,
           fp / nullif(max(fp) OVER (PARTITION BY run_id), 0) AS fpr,
           tp / nullif(max(tp) OVER (PARTITION BY run_id), 0) AS tpr
    FROM points
"""

ROC_AUC = f"""
    SELECT run_id, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives, {AUC} AS roc_auc
    FROM {with_midranks(RUN_SCORES, "run_id")} GROUP BY run_id
"""

BUCKETED_AUC = f"""
    SELECT run_id, {AUC} AS bucketed_auc, sum(label * tied) / 2 / {_PAIR_COUNT} AS max_error
    FROM (
        SELECT *, sum(1 - label) OVER (PARTITION BY run_id, ranked) AS tied
        FROM {with_midranks(RUN_SCORES, "run_id", _BUCKET)}
    )
    GROUP BY run_id
"""

_EPOCH_SCORES = f"(SELECT * FROM epoch_scores WHERE {VALID_ROW_FILTER} AND subset IN ('training', 'validation'))"

SUBSET_METRICS = f"""
    SELECT run_id, epoch, subset, count(*) AS n, avg({_LOSS}) AS loss, {CONFUSION_COUNTS}, {MAIN_METRICS}, {AUC} AS auc
    FROM {with_midranks(_EPOCH_SCORES, "run_id, epoch, subset", _BUCKET)} GROUP BY run_id, epoch, subset
"""

EPOCH_METRICS = f"""
    WITH subsets AS ({SUBSET_METRICS})
    SELECT run_id, epoch,
           t.loss AS train_loss, t.accuracy AS train_accuracy, t.precision AS train_precision,
           t.recall AS train_recall, t.auc AS train_auc,
           v.loss AS val_loss, v.accuracy AS val_accuracy, v.precision AS val_precision,
           v.recall AS val_recall, v.auc AS val_auc
    FROM (FROM subsets WHERE subset = 'training') t
    FULL JOIN (FROM subsets WHERE subset = 'validation') v USING (run_id, epoch)
"""

METRICS_BY_SLIDE = f"""
    SELECT run_id, slide_id, count(*) AS images, {CONFUSION_COUNTS}, {ACCURACY}, {RECALL}, {SPECIFICITY}
    FROM {RUN_SCORES} LEFT JOIN (SELECT image_id, slide_id FROM image_manifest) USING (image_id)
    GROUP BY run_id, slide_id
"""

FALSE_NEGATIVES = f"""
    WITH misses AS (
        SELECT run_id, image_id, min(score) AS score FROM {RUN_SCORES} WHERE label = 1 AND score <= 0.5 GROUP BY ALL
    )
    SELECT run_id, image_id, image_path, score,
           row_number() OVER (PARTITION BY run_id ORDER BY score, image_id) AS miss_rank
    FROM misses LEFT JOIN image_manifest USING (image_id)
"""

ALIGN_PREDICTIONS = f"""
    SELECT image_id,
           CASE WHEN image_path IS NULL THEN 'unknown_image' WHEN score IS NULL THEN 'no_score' ELSE 'matched' END
               AS status,
           label, score, timezone('UTC', scored_at) AS scored_at
    FROM image_manifest FULL JOIN {_LATEST_SCORES} USING (image_id)
"""

EVALUATE_EXTERNAL_SCORES = f"""
    WITH paired AS (SELECT subset, label, score FROM ({RANKED_MANIFEST}) LEFT JOIN {_LATEST_SCORES} USING (image_id)),
    counts AS (
        SELECT subset, count(*) AS images, count(score) AS scored, {CONFUSION_COUNTS}, {MAIN_METRICS} FROM paired GROUP BY subset
    ),
    areas AS (
        SELECT subset, {AUC} AS roc_auc
        FROM {with_midranks("(FROM paired WHERE score IS NOT NULL)", "subset")} GROUP BY subset
    )
    SELECT * FROM counts LEFT JOIN areas USING (subset)
"""
