"""DuckDB reference SQL for :mod:`smearlab.plans.runs`. A recursive CTE replays the training rules epoch by epoch."""

from smearlab.plans.grading_sql import (
    AUC,
    CONFUSION_COUNTS,
    MAIN_METRICS,
    RUN_SCORES,
    with_midranks,
)

_METRICS = "COLUMNS('^(train_|val_|elapsed_)')"

_EPOCHS_CTE = f"""epochs AS (
    SELECT run_id, epoch, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS step,
           CASE WHEN isfinite({_METRICS}) THEN {_METRICS} END
    FROM (FROM run_history QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1)
)"""

RULE_REPLAY_CTE = f"""RECURSIVE {_EPOCHS_CTE},
walk(run_id, step, lowest, misses, target, waited, rate) AS (
    SELECT run_id, 0::BIGINT, 'inf'::DOUBLE, 0, 'inf'::DOUBLE, 0,
           CASE WHEN isfinite(learning_rate) AND learning_rate > 0 THEN learning_rate ELSE 1e-3 END
    FROM (SELECT DISTINCT run_id FROM epochs) LEFT JOIN train_runs USING (run_id)
    UNION ALL
    SELECT w.run_id, e.step, least(lowest, val_loss), CASE WHEN val_loss < lowest THEN 0 ELSE misses + 1 END,
           CASE WHEN val_loss < target - 1e-4 THEN val_loss ELSE target END,
           CASE WHEN val_loss < target - 1e-4 THEN 0 ELSE waited % 3 + 1 END AS now_waited,
           CASE WHEN now_waited = 3 AND rate > 1e-7 THEN greatest(rate / 2, 1e-7) ELSE rate END
    FROM walk w JOIN epochs e ON e.run_id = w.run_id AND e.step = w.step + 1
),
walked AS (
    SELECT *, min(epoch) FILTER (misses = 5) OVER (PARTITION BY run_id) AS stop, coalesce(epoch <= stop, true) AS ran
    FROM walk JOIN epochs USING (run_id, step)
)"""

_OUTCOMES_CTE = f"""{_EPOCHS_CTE},
outcomes AS (
    SELECT * FROM train_runs JOIN (
        SELECT *, sum(elapsed_s) OVER run AS seconds, count(elapsed_s) OVER run AS timed FROM epochs
        WINDOW run AS (PARTITION BY run_id)
        QUALIFY val_loss IS NOT NULL AND row_number() OVER (run ORDER BY val_loss NULLS LAST, epoch) = 1
    ) USING (run_id)
)"""

TRAINING_SUMMARY = f"""
    WITH {_EPOCHS_CTE}
    SELECT run_id, count(*)::INTEGER AS epochs_trained, max(epoch) AS last_epoch, sum(elapsed_s) AS total_seconds,
           total_seconds / 60 AS total_minutes, avg(elapsed_s) AS seconds_per_epoch
    FROM epochs GROUP BY run_id
"""

EARLY_STOPPING = f"""
    WITH {RULE_REPLAY_CTE}
    SELECT run_id, stop IS NOT NULL AS stopped, stop AS stop_epoch,
           max(epoch) FILTER (ran AND misses = 0) AS best_epoch, min(val_loss) FILTER (ran) AS best_val_loss
    FROM walked GROUP BY run_id, stop
"""

PLATEAU_RATES = f"""
    WITH {RULE_REPLAY_CTE}
    SELECT e.run_id, e.epoch, previous.rate AS learning_rate, e.rate AS next_rate
    FROM walked e JOIN walk previous ON previous.run_id = e.run_id AND previous.step = e.step - 1
"""

CHECKPOINT_EPOCHS = f"""
    WITH {_EPOCHS_CTE}
    SELECT run_id, epoch, val_accuracy, lag(val_accuracy) OVER run AS previous_best,
           lead(epoch) OVER run IS NULL AS is_final
    FROM epochs e
    WHERE val_accuracy IS NOT NULL AND NOT EXISTS (
        FROM epochs o WHERE o.run_id = e.run_id AND o.epoch < e.epoch AND o.val_accuracy >= e.val_accuracy
    )
    WINDOW run AS (PARTITION BY run_id ORDER BY epoch)
"""

BEST_EPOCH = f"""
    WITH {_EPOCHS_CTE}
    SELECT run_id, monitor, epoch, best_value
    FROM epochs UNPIVOT (best_value FOR monitor IN (val_loss, val_accuracy))
    QUALIFY row_number() OVER (
        PARTITION BY run_id, monitor ORDER BY CASE monitor WHEN 'val_loss' THEN best_value ELSE -best_value END, epoch
    ) = 1
"""

LEARNING_CURVES = f"""
    WITH {_EPOCHS_CTE}
    SELECT run_id, epoch, CASE WHEN series LIKE 'train%' THEN 'training' ELSE 'validation' END AS subset,
           split_part(series, '_', 2) AS metric, value
    FROM epochs UNPIVOT INCLUDE NULLS (value FOR series IN (
        train_accuracy, train_loss, train_precision, train_recall, val_accuracy, val_loss, val_precision, val_recall
    ))
"""

REPLAY_TRAINING_RULES = f"""
    WITH {RULE_REPLAY_CTE}
    SELECT run_id, coalesce(stop, max(epoch)) AS end_epoch,
           first(epoch ORDER BY val_loss, epoch) FILTER (ran AND val_loss IS NOT NULL) AS restored_epoch,
           first(epoch ORDER BY val_accuracy DESC, epoch) FILTER (ran AND val_accuracy IS NOT NULL) AS saved_epoch,
           CAST(count(*) FILTER (ran AND waited = 3) AS INTEGER) AS rate_cuts,
           restored_epoch = saved_epoch AS same_model, CAST(count(*) FILTER (NOT ran) AS INTEGER) AS epochs_spared
    FROM walked GROUP BY run_id, stop
"""

OVERFITTING_GAP = f"""
    WITH {_EPOCHS_CTE}
    SELECT run_id, epoch, val_loss - train_loss AS loss_gap, train_accuracy - val_accuracy AS accuracy_gap,
           val_loss - min(val_loss) OVER (PARTITION BY run_id) AS val_loss_rise
    FROM epochs WHERE loss_gap IS NOT NULL AND accuracy_gap IS NOT NULL
    QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
"""

RANK_LOGGED_SETTINGS = f"""
    WITH {_OUTCOMES_CTE}
    SELECT learning_rate, batch_size, count(*) AS runs, avg(val_loss) AS mean_best_loss, min(val_loss) AS best_loss,
           first(run_id ORDER BY val_loss, run_id) AS best_run_id,
           CAST(row_number() OVER (ORDER BY best_loss, best_run_id) AS INTEGER) AS place
    FROM outcomes WHERE isfinite(learning_rate) AND batch_size IS NOT NULL GROUP BY learning_rate, batch_size
"""

SETTING_EFFECTS = f"""
    WITH {_OUTCOMES_CTE}
    SELECT setting, setting_value, count(*) AS runs, avg(val_loss) AS mean_best_loss, avg(epoch) AS mean_best_epoch,
           avg(val_accuracy) AS mean_accuracy, sum(seconds) / nullif(sum(timed), 0) AS mean_epoch_seconds
    FROM outcomes
    UNPIVOT (setting_value FOR setting IN (learning_rate, batch_size, dropout_rate, image_size, dense_units))
    WHERE isfinite(setting_value) GROUP BY setting, setting_value
"""

_CONV_BLOCKS_CTE = """RECURSIVE blocks(run_id, block, side, channels, parameters) AS (
    SELECT run_id, 0, image_size::BIGINT, 3::BIGINT, 0::BIGINT FROM train_runs
    UNION ALL
    SELECT run_id, block + 1, (side - 2) // 2, conv_filters[block + 1] AS filters,
           parameters + 9 * channels * filters + 5 * filters
    FROM blocks JOIN train_runs USING (run_id) WHERE conv_filters[block + 1] > 0 AND side >= 4
),
sizes AS (
    SELECT run_id, parameters + side * side * channels * dense_units + 2 * dense_units + 1 AS total_parameters
    FROM blocks JOIN train_runs USING (run_id) WHERE block = len(conv_filters) AND block > 0 AND dense_units > 0
)"""

NETWORK_SUMMARY = f"""
    WITH {_CONV_BLOCKS_CTE},
    inputs AS (
        SELECT *, conv_filters[block + 1] AS filters, side * side * channels AS features
        FROM blocks JOIN train_runs USING (run_id) JOIN sizes USING (run_id)
    ),
    layers AS (
        SELECT *, unnest([1, 2, 3, 4]) AS step, unnest(['conv', 'bn', 'pool', 'dropout']) || (block + 1) AS layer,
               unnest([[(side - 2) // pool, (side - 2) // pool, filters] FOR pool IN [1, 1, 2, 2]]) AS output_shape,
               unnest([(9 * channels + 1) * filters, 4 * filters, 0, 0]) AS size
        FROM inputs WHERE filters IS NOT NULL
        UNION ALL
        SELECT *, unnest([1, 2, 3, 4]), unnest(['flatten', 'dense1', 'dense_dropout', 'output']),
               unnest([[features], [dense_units], [dense_units], [1]]),
               unnest([0, (features + 1) * dense_units, 0, dense_units + 1])
        FROM inputs WHERE filters IS NULL
    )
    SELECT run_id, 4 * block + step AS layer_no, layer, output_shape, size AS parameters,
           size / total_parameters AS share, 4 * size / 1024 / 1024 AS megabytes
    FROM layers
"""

WRITE_RUN_REPORTS = f"""
    WITH {_CONV_BLOCKS_CTE},
    performance AS (
        SELECT run_id, {CONFUSION_COUNTS}, {MAIN_METRICS}, {AUC} AS roc_auc
        FROM {with_midranks(RUN_SCORES, "run_id")} GROUP BY run_id
    )
    SELECT run_id, conv_filters, dense_units, dropout_rate, total_parameters,
           epochs_trained, total_seconds AS training_time_seconds, batch_size, learning_rate,
           accuracy, precision, recall, specificity, f1_score, roc_auc,
           tp AS true_positives, tn AS true_negatives, fp AS false_positives, fn AS false_negatives,
           strftime(timezone('UTC', finished_at), '%Y-%m-%d %H:%M:%S') AS timestamp
    FROM train_runs JOIN ({TRAINING_SUMMARY}) USING (run_id) JOIN performance USING (run_id)
    LEFT JOIN sizes USING (run_id) WHERE finished_at IS NOT NULL
"""
