-- Each run's totals once all its predictions have arrived.
SELECT model_run_id, model_type, n, tn, fp, fn, tp, accuracy, precision, recall, f1, brier_score, last_created_at
FROM {{run_metrics}}
JOIN (SELECT model_run_id, max(created_at) AS last_created_at FROM model_predictions GROUP BY ALL) USING (model_run_id)
LEFT JOIN model_runs USING (model_run_id)
WHERE fold IS NULL
