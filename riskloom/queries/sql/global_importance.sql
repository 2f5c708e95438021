-- The feature ranking of the latest runs.
SELECT model_type, feature_name, mean_abs_shap, rank_position
FROM {{stream_importance}} JOIN {{latest_runs}} USING (model_run_id)
