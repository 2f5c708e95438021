-- Each model type's highest run id.
SELECT model_type, max(model_run_id) AS model_run_id FROM model_runs GROUP BY model_type
