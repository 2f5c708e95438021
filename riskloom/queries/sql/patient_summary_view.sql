-- Every patient beside the newest run's prediction.
SELECT patient_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal,
       target_binary AS true_label, predicted_class, predicted_probability, fold AS prediction_fold,
       model_run_id AS latest_model_run_id, model_type AS latest_model_type, run_timestamp AS latest_run_timestamp
FROM patient_records
LEFT JOIN {{newest_run}} ON true
LEFT JOIN {{current_predictions}} USING (model_run_id, patient_id)
