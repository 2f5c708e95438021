-- The metrics of the latest runs.
SELECT model_type, fold, metric_name, metric_value FROM {{long_run_metrics}} JOIN {{latest_runs}} USING (model_run_id)
