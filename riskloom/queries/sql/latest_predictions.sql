-- The predictions of each model type's latest run.
SELECT * FROM model_predictions JOIN {{latest_runs}} USING (model_run_id)
