-- The eight strongest features of every registered run.
SELECT model_run_id, model_type, run_timestamp, rank_position, feature_name,
       coalesce(feature_label, feature_name) AS display_name, help_text, mean_abs_shap
FROM {{stream_importance}} JOIN model_runs USING (model_run_id) LEFT JOIN feature_glossary USING (feature_name)
WHERE rank_position <= 8
