-- One contribution per run, patient and feature.
SELECT * FROM patient_attributions
QUALIFY shap_id = max(shap_id) OVER (PARTITION BY model_run_id, patient_id, feature_name)
