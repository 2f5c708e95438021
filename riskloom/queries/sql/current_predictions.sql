-- One prediction per run and patient.
SELECT * FROM model_predictions QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY model_run_id, patient_id)
