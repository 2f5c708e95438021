-- The feature ranking of every run.
SELECT model_run_id, feature_name, count(*) AS n, count(*) FILTER (shap_value > 0) AS n_increases,
       (sum(abs(shap_value)) * 1000000)::BIGINT / (n * 1000000) AS mean_abs_shap,
       (row_number() OVER (PARTITION BY model_run_id ORDER BY mean_abs_shap DESC, feature_name))::INT AS rank_position
FROM patient_attributions
GROUP BY model_run_id, feature_name
