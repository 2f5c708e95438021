-- All metrics of every run, per fold and, with a null fold, pooled.
WITH scored AS (
    SELECT *, {'model_run_id': model_run_id, 'fold': unnest([fold, NULL])} AS unit FROM model_predictions
)
SELECT unit.*, * EXCLUDE (unit) FROM {{group_metrics}}
