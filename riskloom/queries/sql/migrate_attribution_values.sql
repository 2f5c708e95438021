-- The contributions with missing feature values taken from the cohort.
SELECT shap_id, model_run_id, patient_id, feature_name, coalesce(a.feature_value, v.feature_value) AS feature_value,
       shap_value, a.feature_value IS NULL AND v.feature_value IS NOT NULL AS was_filled
FROM patient_attributions AS a LEFT JOIN {{feature_values}} AS v USING (patient_id, feature_name)
