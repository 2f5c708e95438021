-- The pooled metrics of each model type's latest run.
SELECT * FROM {{run_metrics}} JOIN {{latest_runs}} USING (model_run_id) WHERE fold IS NULL
