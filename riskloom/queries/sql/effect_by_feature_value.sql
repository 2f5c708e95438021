-- The contributions of each value of each feature.
SELECT model_run_id, model_type, feature_name, feature_value, count(*) AS n,
       count(*) FILTER (shap_value > 0) AS n_increases, count(*) FILTER (shap_value < 0) AS n_decreases,
       count(*) FILTER (shap_value = 0) AS n_neutral, sum(shap_value)::DECIMAL(20, 6) AS sum_shap,
       min(shap_value) AS min_shap, median(shap_value::DOUBLE) AS median_shap, max(shap_value) AS max_shap
FROM patient_attributions JOIN model_runs USING (model_run_id)
WHERE feature_value IS NOT NULL
GROUP BY ALL
