"""DuckDB reference queries for the expected output of :mod:`smearlab.streaming.monitors` once all input is processed."""

from smearlab.plans.corpus_sql import CLASS_IMAGES
from smearlab.plans.grading_sql import (
    ACCURACY,
    CONFUSION_COUNTS,
    RECALL,
    RUN_SCORES,
    SPECIFICITY,
    SUBSET_METRICS,
)
from smearlab.plans.runs_sql import RULE_REPLAY_CTE

CLASS_WEIGHTS = f"""
    SELECT label, count(*) AS images, timezone('UTC', max(modified_at)) AS newest_at,
           sum(images) OVER () / (2 * images) AS weight
    FROM ({CLASS_IMAGES}) GROUP BY label
"""

DAILY_METRICS = f"""
    SELECT run_id, CAST(timezone('UTC', scored_at) AS DATE) AS scored_on, {CONFUSION_COUNTS}, {ACCURACY}, {RECALL}, {SPECIFICITY}
    FROM {RUN_SCORES} GROUP BY run_id, scored_on
"""

EPOCH_METRICS = (
    f"SELECT run_id, epoch, subset, n, loss, accuracy, auc FROM ({SUBSET_METRICS})"
)

BEST_CHECKPOINT = """
    SELECT run_id, epoch, val_accuracy, timezone('UTC', logged_at) AS logged_at FROM run_history
    WHERE isfinite(val_accuracy)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_accuracy DESC, epoch, logged_at) = 1
"""

EARLY_STOPPING = f"""
    WITH {RULE_REPLAY_CTE}
    SELECT run_id, count(*)::INTEGER AS epochs_seen, stop AS stop_epoch, arg_max(misses, epoch) AS misses
    FROM walked GROUP BY run_id, stop
"""
