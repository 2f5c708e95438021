-- The pooled metrics of every registered run.
SELECT model_run_id, model_type, random_seed, run_timestamp, metric_name, metric_value
FROM {{long_run_metrics}} JOIN model_runs USING (model_run_id)
WHERE fold IS NULL
