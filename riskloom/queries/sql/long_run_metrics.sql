-- One row per run, fold and defined metric.
SELECT model_run_id, fold, metric_name, metric_value
FROM {{run_metrics}}
UNPIVOT (metric_value FOR metric_name IN (accuracy, precision, recall, f1, roc_auc, pr_auc, brier_score))
