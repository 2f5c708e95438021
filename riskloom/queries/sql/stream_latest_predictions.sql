-- Each patient's prediction from the highest run of each model type.
SELECT model_type, patient_id, model_run_id, fold, predicted_class, predicted_probability, true_label
FROM {{current_predictions}} JOIN model_runs USING (model_run_id)
QUALIFY model_run_id = max(model_run_id) OVER (PARTITION BY model_type, patient_id)
