-- The one run that started last.
SELECT model_run_id, model_type, run_timestamp FROM model_runs ORDER BY run_timestamp DESC, model_run_id DESC LIMIT 1
