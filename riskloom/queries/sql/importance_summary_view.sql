-- The feature ranking of the newest run.
SELECT model_run_id, model_type, run_timestamp, feature_name, mean_abs_shap, rank_position
FROM {{stream_importance}} JOIN {{newest_run}} USING (model_run_id)
